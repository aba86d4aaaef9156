"""Allocation laws: demand conserved per store, capacity respected, minimum cost reached."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from plancast.operators.allocation import UNFILLED, allocate, interval_overlap


def _frames(spark, demand, capacity):
    d = spark.createDataFrame([(s, h, float(q)) for s, (h, q) in demand.items()], "store_nbr BIGINT, home STRING, demand DOUBLE")
    c = spark.createDataFrame([(w, float(q)) for w, q in capacity.items()], "warehouse STRING, capacity DOUBLE")
    return d, c


def _check_laws(rows, demand, capacity, method):
    per_store = {}
    per_wh = {}
    for r in rows:
        assert r.qty > 0 and r.method == method
        per_store[r.store_nbr] = per_store.get(r.store_nbr, 0.0) + r.qty
        if r.warehouse != UNFILLED:
            per_wh[r.warehouse] = per_wh.get(r.warehouse, 0.0) + r.qty
            assert r.is_primary == (r.warehouse == demand[r.store_nbr][0])
    for s, (_, q) in demand.items():
        assert per_store.get(s, 0.0) == pytest.approx(q if q > 0 else 0.0, abs=1e-6)
    for w, q in per_wh.items():
        assert q <= capacity.get(w, 0.0) + 1e-6


def _min_cost(demand, capacity):
    D = sum(q for _, q in demand.values() if q > 0)
    T = min(sum(capacity.values()), D)
    P = sum(min(c, sum(q for h, q in demand.values() if h == w and q > 0)) for w, c in capacity.items())
    return 10 * D - 8.5 * T - 0.5 * P


def _cost(rows, demand):
    return sum(r.qty * (10 if r.warehouse == UNFILLED else 1.0 if r.warehouse == demand[r.store_nbr][0] else 1.5) for r in rows)


CASES = {
    "enough": ({1: ("A", 5), 2: ("A", 3), 3: ("B", 4)}, {"A": 10, "B": 10}),
    "one_short_warehouse": ({1: ("A", 8), 2: ("A", 6), 3: ("B", 1)}, {"A": 5, "B": 12}),
    "overall_shortage": ({1: ("A", 8), 2: ("B", 6), 3: ("B", 7)}, {"A": 4, "B": 5}),
    "zero_demand_and_ties": ({1: ("A", 0), 2: ("A", 4), 3: ("B", 4), 4: ("B", -2)}, {"A": 3, "B": 3}),
}


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("method", ["min_cost", "priority"])
def test_allocation_laws(spark, case, method):
    demand, capacity = CASES[case]
    d, c = _frames(spark, demand, capacity)
    rows = allocate(d, c, method).collect()
    _check_laws(rows, demand, capacity, method)
    if method == "min_cost":
        assert _cost(rows, demand) == pytest.approx(_min_cost(demand, capacity), abs=1e-6)


def test_priority_filled_totals_follow_demand_order(spark):
    demand, capacity = CASES["overall_shortage"]
    d, c = _frames(spark, demand, capacity)
    unfilled = {r.store_nbr: r.qty for r in allocate(d, c, "priority").collect() if r.warehouse == UNFILLED}
    # Order by demand: store 1 (8), store 3 (7), store 2 (6); capacity 9 fills 8 then 1.
    assert unfilled == {3: pytest.approx(6.0), 2: pytest.approx(6.0)}


def test_min_cost_on_random_cases(spark):
    rng = random.Random(7)
    for _ in range(6):
        whs = ["A", "B", "C"][: rng.randint(1, 3)]
        demand = {s: (rng.choice(whs), rng.randint(0, 9)) for s in range(1, rng.randint(2, 7))}
        capacity = {w: rng.randint(0, 12) for w in whs}
        d, c = _frames(spark, demand, capacity)
        rows = allocate(d, c, "min_cost").collect()
        _check_laws(rows, demand, capacity, "min_cost")
        assert _cost(rows, demand) == pytest.approx(_min_cost(demand, capacity), abs=1e-6)


def test_interval_overlap_matches_brute_force(spark):
    rng = random.Random(3)
    left, right, a, c = [], [], 0.0, 0.0
    for i in range(20):
        w = rng.choice([0.0, 0.5, 1.0, 3.0, 7.0])
        left.append((i, a, a + w))
        a += w
    for j in range(6):
        w = rng.choice([0.0, 2.0, 5.0, 11.0])
        right.append((f"w{j}", c, c + w))
        c += w
    ldf = spark.createDataFrame(left, "l BIGINT, a DOUBLE, b DOUBLE")
    rdf = spark.createDataFrame(right, "r STRING, c DOUBLE, d DOUBLE")
    got = {(x.l, x.r): x.qty for x in interval_overlap(ldf, rdf, "l", "r").collect()}
    want = {}
    for l, la, lb in left:
        for r, rc, rd in right:
            q = min(lb, rd) - max(la, rc)
            if q > 0:
                want[(l, r)] = q
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])
