"""The packed panel, the audit of nightly outputs, and the error monitor, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import tempfile

import pytest

from plancast.sources import publish
from plancast.streaming.cpu_rollup import run_cpu_rollup
from plancast.studies import retail_nightly

DAY = dt.date(2024, 1, 1)  # a Monday
STAGE = "store_nbr long, item_nbr long, date date, unit_sales double, onpromotion boolean"


def staged(pairs: int):
    return [(1, item, DAY + dt.timedelta(days=d), float(item + d), d == 2) for item in range(pairs) for d in (2, 0, 5)]


def versions(root: str) -> list[str]:
    return sorted(n for n in os.listdir(root) if n.startswith("version-"))


def test_panel_is_rebuilt_only_when_outdated_or_partial(spark):
    base = tempfile.mkdtemp(prefix="panel-")
    stage, root = os.path.join(base, "stage"), os.path.join(base, "packed")
    write = lambda pairs: spark.createDataFrame(staged(pairs), STAGE).repartition(3).write.mode("overwrite").parquet(stage)
    write(4)
    first = {r.item_nbr: r for r in retail_nightly.refresh_panel(spark, stage, root).collect()}
    assert len(first) == 4 and first[3].n == 3 and first[3].unit_sales == [3, 5, 8] and first[3].onpromotion == [False, True, False]
    assert first[3].dates == [DAY + dt.timedelta(days=d) for d in (0, 2, 5)]
    kept = versions(root)
    retail_nightly.refresh_panel(spark, stage, root)
    assert versions(root) == kept  # fresh
    write(5)
    assert retail_nightly.refresh_panel(spark, stage, root).count() == 5 and len(versions(root)) == 2
    wrong = spark.createDataFrame(staged(2), STAGE).select("store_nbr", "item_nbr")
    publish.publish(wrong.limit(1), root, publish.write_version(spark, stage))
    assert retail_nightly.refresh_panel(spark, stage, root).count() == 5


def test_a_build_that_stops_halfway_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    broken = spark.range(5).selectExpr("CASE WHEN id = 3 THEN raise_error('stop') ELSE id END AS id")
    with pytest.raises(Exception, match="stop"):
        publish.publish(broken, root, 1)
    assert publish.current(spark, root) is None
    path = publish.publish(spark.range(2), root, 1)
    with pytest.raises(Exception, match="stop"):
        publish.publish(broken, root, 2)
    assert publish.current(spark, root) == {"path": path, "source": 1} and spark.read.parquet(path).count() == 2


def test_audit_sees_missing_short_and_surplus_tables(spark):
    base = tempfile.mkdtemp(prefix="audit-")
    for name, rows in {"forecast_h7": 14, "forecast_h14": 27, "forecast_h30": 60, "inventory_policy": 3, "submission": 9, "validation_metrics": 1}.items():
        spark.range(rows).write.parquet(os.path.join(base, name))
    report = {r.table_name: r for r in retail_nightly.audit_nightly_outputs(spark, base, pairs=2, requests=9, floors={"forecast_h30": 61}).collect()}
    assert len(report) == 9 and {n for n, r in report.items() if r.status == "PASS"} == {"forecast_h7", "submission", "validation_metrics"}
    assert (report["forecast_h16"].rows, report["forecast_h16"].expected_rows, report["forecast_h30"].min_rows) == (0, 32, 61)


def test_nightly_outputs_are_complete(spark, small_root):
    report = retail_nightly.retail_output_audit(spark, small_root, floors={}, base=tempfile.mkdtemp(prefix="nightly-"))
    assert {r.status for r in report.collect()} == {"PASS"}


def test_monitor_skips_weeks_without_an_error_and_raises_an_alert(spark):
    # Sales of 10 a day and forecasts that are off by a known amount; two weeks without sales; the last week jumps.
    off = [1, 2, 1, 2, None, 1, 2, None, 1, 2, 1.5, 9]
    days = [(w, DAY + dt.timedelta(days=7 * w + d)) for w in range(len(off)) for d in range(7)]
    grid = spark.createDataFrame([(1, 7, day, 10.0 if off[w] else 0.0) for w, day in days] + [(1, 8, DAY, 4.0)], "store_nbr long, item_nbr long, date date, y double")
    told = spark.createDataFrame([(1, 7, day, 10.0 + off[w] if off[w] else 0.0) for w, day in days] + [(1, 8, DAY, 5.0)], "store_nbr long, item_nbr long, date date, point double")
    items = spark.createDataFrame([(7, "FOOD")], "item_nbr long, family string")
    found = retail_nightly.monitor_errors(grid, items, told).orderBy("family", "week_start").collect()
    food = [r for r in found if r.family == "FOOD"]
    errors = [o and o / 10 for o in off]
    assert [r.wmape for r in food] == [None if e is None else pytest.approx(e) for e in errors] and {r.rows for r in food} == {7}
    assert [r.baseline is None for r in food] == [True] * 10 + [False] * 2 and [r.alert for r in food] == [False] * 11 + [True]
    recent = [e for e in errors[:11] if e is not None][-8:]
    assert (food[11].baseline, food[11].spread) == (pytest.approx(statistics.mean(recent)), pytest.approx(statistics.stdev(recent)))
    assert [(r.family, r.rows, r.wmape) for r in found if r.family != "FOOD"] == [("unknown", 1, 0.25)]
    default = retail_nightly.monitor_errors(grid, items).where("family = 'FOOD'").orderBy("week_start").first()
    assert (default.week_start, default.wmape) == (DAY + dt.timedelta(days=7), 0)


def test_rollup_appends_each_bucket_once(spark):
    source, state = tempfile.mkdtemp(prefix="cpu-"), tempfile.mkdtemp(prefix="cpu-state-")
    schema = "server_id STRING, ts TIMESTAMP_NTZ, cpu_pct DOUBLE"
    at = lambda minute: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    land = lambda rows: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
    run = lambda **how: {(r.bucket, r.readings, r.cpu_mean) for r in run_cpu_rollup(spark, source, schema, state, **how).collect()}
    land([("a", at(1), 10.0), ("a", at(12), 40.0)])
    assert run(close=False) == set()  # stopped before the input ended
    land([("a", at(2), 30.0), ("a", at(3), float("nan"))])
    first = run()
    assert first == {(at(0), 2, 20.0), (at(10), 1, 40.0)} and run() == first
    land([("a", at(4), 90.0), ("a", at(21), 170.0)])  # the first of these is too late
    assert run() == first | {(at(20), 1, 100.0)}
