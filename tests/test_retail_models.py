"""The reorder policy replayed, the choice of models, and arriving exports, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from plancast.plans.replay import replay_policy
from plancast.sources.exports import good_lines
from plancast.sources.tables import RAW_SCHEMAS
from plancast.studies.retail_nightly import load_sales_exports

DAY = dt.date(2024, 1, 1)


def replayed(y: list[float]) -> tuple:
    """The policy as a plain loop."""
    target = []
    for t in range(27, len(y)):
        month = y[t - 27 : t + 1]
        s50, s90 = sum(month[-7:]), sum(max(month[d::7]) for d in range(7))
        target.append(s50 + 1.64 * (s90 - s50))
    stock, orders, lost, outs, held = target[0], {}, 0.0, 0, 0.0
    for t in range(28, len(y)):
        stock += orders.pop(t, 0.0)
        missed = max(y[t] - stock, 0.0)
        stock = max(stock - y[t], 0.0)
        lost, outs = (lost + missed, outs + 1) if missed >= 1e-6 else (lost, outs)
        orders[t + 7] = max(target[t - 27] - stock - sum(orders.values()), 0.0)
        held += stock
    days = len(y) - 28
    return days, sum(y[28:]), lost, outs, held / days, 1 - outs / days


def test_replay_equals_a_plain_loop(spark):
    rng = random.Random(3)
    sales = {n: [rng.choice([0.0, 0.0, 1.0, 2.5, 9.0, rng.uniform(0, 40)]) for _ in range(n)] for n in (5, 28, 29, 40, 130, 400)}
    sales[60] = [0.0] * 60
    rows = [(n, DAY + dt.timedelta(days=d), v) for n, y in sales.items() for d, v in enumerate(y)]
    rng.shuffle(rows)
    found = {r.n: r for r in replay_policy(spark.createDataFrame(rows, "n int, day date, y double"), ["n"], "day").collect()}
    assert set(found) == {29, 40, 60, 130, 400}
    for n, r in found.items():
        want = replayed(sales[n])
        assert tuple(r)[1:7] == (*want[:1], *[pytest.approx(v) for v in want[1:]]) and r.reached == (want[5] >= 0.95)


HEADER = "id,date,store_nbr,item_nbr,unit_sales,onpromotion\n"


def test_exports_are_loaded_once_and_broken_lines_kept(spark):
    folder, base = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="loaded-")

    def land(name: str, lines: list[str]) -> None:
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(HEADER + "".join(line + "\n" for line in lines))

    load = lambda: load_sales_exports(spark, folder, base).collect()
    assert load() == []
    broken = ["2,n/a,1,7,1.5,True", "3,2024-01-01,1,7", '4,2024-01-01,1,7,x,"a ""b"",\r\nc"', "5,2024-01-01,1,7,1.5,True,x", ',2024-01-01,1,7,1.5,"a\nb"', "word", '""', "9.5,2024-01-01,1,7,,"]
    good = ["1,2024-01-01,1,7,1.5,True", "1,2024-01-01,1,7,1.5,True", '6,2024-01-01,1,7,,"say ""yes"",\r\n now "', "7,2024-01-01,1,7,-2, t", '8,2024-01-01,1,7,0,""']
    land("a.csv", broken + good)
    rows = load()
    assert {r.file for r in rows} == {"a.csv"} and sorted(r.raw for r in rows if r.raw is not None) == sorted(broken)
    assert all(r.id is r.date is r.onpromotion is None for r in rows if r.raw is not None)
    kept = sorted(((r.id, r.unit_sales, r.onpromotion) for r in rows if r.raw is None), key=str)
    assert kept == [(1, 1.5, "True"), (1, 1.5, "True"), (6, None, 'say "yes",\r\n now '), (7, -2.0, " t"), (8, 0.0, None)]
    land("b.csv", ["11,2024-02-01,1,7,1,"])
    os.utime(os.path.join(folder, "b.csv"), (1e9, 1e9))  # arrives late, with an old time
    assert len(load()) == len(rows) + 1 and len(load()) == len(rows) + 1


def test_good_lines_are_parsed_once_and_each_broken_line_is_kept_once(spark):
    folder, base = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="loaded-")
    # Lines damaged on purpose: too many fields, missing keys, and both at once.
    broken = ["1,2024-01-01,1,7,1.5,True,", ",2024-01-01,1,7,1.5,True,", ",2024-01-01,1,7,x,True", '"",2024-01-01,1,7,1.5,', "2,2024-01-01,,7,1.5,", ",,,,,", ',2024-01-01,1,7,1.5,"a\nb"']
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(HEADER + "".join(line + "\n" for line in [*broken, "3,2024-01-01,1,7,1.5,"]))
    rows = load_sales_exports(spark, folder, base).collect()
    assert sorted(r.raw for r in rows if r.raw is not None) == sorted(broken)
    assert [(r.id, r.unit_sales, r.onpromotion) for r in rows if r.raw is None] == [(3, 1.5, None)]
    plan = good_lines(spark, folder, RAW_SCHEMAS["sales_history"], ["id"])._jdf.queryExecution().analyzed().toString()
    assert "from_csv" not in plan
