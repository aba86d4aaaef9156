"""Series operators on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plancast.functions.calendar import holiday_calendar
from plancast.functions.timegrid import DAILY, FIVE_MINUTES
from plancast.operators import baselines
from plancast.operators.censoring import censoring_cutoff, trim_censored
from plancast.operators.grid import fill_carry, fill_linear, regular_grid
from plancast.operators.runs import run_length, true_intervals

D = dt.date


def test_regular_grid_own_and_shared_span(spark):
    df = spark.createDataFrame(
        [("a", D(2024, 1, 1), 1.0), ("a", D(2024, 1, 4), 4.0), ("b", D(2024, 1, 3), 3.0), ("b", D(2024, 1, 5), 5.0)],
        "k STRING, ts DATE, y DOUBLE",
    )
    own = regular_grid(df, ["k"], "ts", DAILY).orderBy("k", "ts").collect()
    assert [(r.k, r.ts.day, r.y, r.filled) for r in own] == [
        ("a", 1, 1.0, False), ("a", 2, None, True), ("a", 3, None, True), ("a", 4, 4.0, False),
        ("b", 3, 3.0, False), ("b", 4, None, True), ("b", 5, 5.0, False),
    ]
    shared = regular_grid(df, ["k"], "ts", DAILY, span="shared").groupBy("k").agg(F.min("ts"), F.max("ts"), F.count("*")).orderBy("k").collect()
    assert [(r[0], r[1].day, r[2].day, r[3]) for r in shared] == [("a", 1, 5, 5), ("b", 1, 5, 5)]


def test_one_row_series_grid(spark):
    df = spark.createDataFrame([("a", D(2024, 1, 1), 1.0)], "k STRING, ts DATE, y DOUBLE")
    assert regular_grid(df, ["k"], "ts", DAILY).count() == 1


def test_fill_linear_edges_and_all_null(spark):
    rows = [("a", 0, None), ("a", 1, 1.0), ("a", 2, None), ("a", 3, None), ("a", 4, 4.0), ("a", 5, None), ("z", 0, None), ("z", 1, None)]
    df = spark.createDataFrame(rows, "k STRING, pos INT, y DOUBLE")
    out = {(r.k, r.pos): r.y for r in fill_linear(df, ["k"], "pos", ["y"]).collect()}
    assert [out[("a", p)] for p in range(6)] == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert out[("z", 0)] is None and out[("z", 1)] is None


def test_fill_carry_forward_then_backward_then_fallback(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5.0), ("a", 3, None), ("b", 1, None)], "k STRING, t INT, c DOUBLE")
    out = {(r.k, r.t): r.c for r in fill_carry(df, ["k"], "t", "c", F.lit(-1.0)).collect()}
    assert out == {("a", 1): 5.0, ("a", 2): 5.0, ("a", 3): 5.0, ("b", 1): -1.0}


def _windows(spark, values, key="s", anchor=D(2024, 1, 31)):
    n = len(values)
    rows = [(key, anchor, i - (n - 1), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k STRING, anchor DATE, step INT, y DOUBLE")


def test_seasonal_naive_tiles_without_reading_the_future(spark):
    w = _windows(spark, list(range(1, 15)))  # steps -13..0 hold 1..14
    out = {r.step: r.point for r in baselines.seasonal_naive(w, ["k"], 16, 7).collect()}
    assert [out[h] for h in range(1, 17)] == [8, 9, 10, 11, 12, 13, 14, 8, 9, 10, 11, 12, 13, 14, 8, 9]


def test_seasonal_naive_short_context_falls_back_to_naive(spark):
    w = _windows(spark, [3, 5])
    out = {r.step: r.point for r in baselines.seasonal_naive(w, ["k"], 9, 7).collect()}
    assert set(out.values()) == {5.0} and len(out) == 9


def test_seasonal_band_skips_absent_weeks(spark):
    w = _windows(spark, list(range(1, 11)))  # steps -9..0 hold 1..10
    b = {r.step: r for r in baselines.seasonal_band(w, ["k"], 7, 7, 4).collect()}
    assert (b[1].phase_values, b[1].point, b[1].low, b[1].high) == (1, 4, 4, 4)
    assert (b[7].phase_values, b[7].point, b[7].low, b[7].high) == (2, 10, 3, 10)


def test_run_length_counts_false_runs(spark):
    flags = [True, True, False, True, True, True]
    df = spark.createDataFrame([("m", i, f) for i, f in enumerate(flags)], "k STRING, step INT, f BOOLEAN")
    out = [r.r for r in run_length(df, ["k"], "step", "f", "r").orderBy("step").collect()]
    assert out == [1, 2, 1, 1, 2, 3]
    iv = true_intervals(df, ["k"], "step", "f").where(F.col("run_id").isNotNull()).groupBy("run_id").count().collect()
    assert sorted(r["count"] for r in iv) == [2, 3]


def _daily(spark, values, start=D(2020, 1, 1)):
    return spark.createDataFrame([(start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)], "day DATE, orders DOUBLE")


def test_censoring_no_collapse(spark):
    d = _daily(spark, [10] * 400)
    r = censoring_cutoff(d, [], "day", "orders").first()
    assert r.cutoff is None and r.trigger_day is None


def test_censoring_collapse_and_trim(spark):
    d = _daily(spark, [10] * 450 + [1] * 50)
    r = censoring_cutoff(d, [], "day", "orders").first()
    assert r.trigger_day is not None and r.cutoff == r.trigger_day - dt.timedelta(days=1)
    assert r.ratio_value < 0.25
    kept = trim_censored(d, censoring_cutoff(d, [], "day", "orders"), [], "day")
    assert kept.agg(F.max("day")).first()[0] == r.cutoff


def test_censoring_collapse_with_short_history_keeps_everything(spark):
    d = _daily(spark, [10] * 200 + [1] * 50)
    cut = censoring_cutoff(d, [], "day", "orders")
    assert cut.first().cutoff is not None
    assert trim_censored(d, cut, [], "day").count() == 250


def test_holiday_calendar_observed_dates(spark):
    years = spark.createDataFrame([(2021,), (2022,), (2024,)], "year INT")
    cal = {r.date: r.holiday for r in holiday_calendar(spark, years).collect()}
    assert cal[D(2024, 5, 27)] == "Memorial Day"
    assert cal[D(2024, 6, 19)] == "Juneteenth"
    assert cal[D(2024, 7, 4)] == "Independence Day"
    assert cal[D(2024, 11, 28)] == "Thanksgiving"
    assert cal[D(2021, 12, 31)] == "New Year's Day"  # 2022-01-01 is a Saturday
    assert cal[D(2021, 6, 18)] == "Juneteenth"  # 2021-06-19 is a Saturday
    assert D(2020, 6, 19) not in cal


def test_five_minute_floor_and_grid(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 7, 30),)], "ts TIMESTAMP_NTZ")
    r = df.select(FIVE_MINUTES.floor("ts").alias("b"), FIVE_MINUTES.on_grid(F.lit(dt.datetime(2024, 1, 1, 10, 2, 30)).cast("timestamp_ntz"), "ts").alias("g")).first()
    assert r.b == dt.datetime(2024, 1, 1, 10, 5) and r.g is True


def test_null_key_is_one_more_series_through_windows_forecast_and_scores(spark):
    from plancast.operators.evaluation import attach_actuals
    from plancast.operators.forecaster import quantile_forecast
    from plancast.operators.windows import anchors_by_offset, series_extent, split_windows

    rows = [(k, D(2024, 1, 1) + dt.timedelta(days=i), float(i % 7 + (10 if k else 0))) for k in ("a", None) for i in range(40)]
    s = spark.createDataFrame(rows, "k STRING, ts DATE, y DOUBLE")
    anchors = anchors_by_offset(series_extent(s, ["k"], "ts"), ["k"], (7,), 21, 7, DAILY).where("valid")
    w = split_windows(s, anchors, ["k"], "ts", "y", 21, 7, DAILY)
    assert {(r.k, r.n) for r in w.groupBy("k").agg(F.count("*").alias("n")).collect()} == {("a", 28), (None, 28)}
    fc = quantile_forecast(w, ["k"], 7, 7).withColumn("model", F.lit("m"))
    scored = attach_actuals(fc, w, ["k"]).collect()
    assert len(scored) == 14 and all(r.point is not None for r in scored)
    # A weekly pattern is forecast exactly, for the NULL-keyed series as well.
    assert all(r.point == pytest.approx(r.actual, abs=1e-9) for r in scored)


def test_grid_then_carry_fills_null_and_absent_days(spark):
    # A small daily sales series with two null days (01-14, 02-09) and two
    # absent days (01-31, 03-01); each gap takes the last observed value.
    observed = {
        D(2026, 1, 12): 130.0, D(2026, 1, 13): 131.0, D(2026, 1, 14): None, D(2026, 1, 15): 132.0,
        D(2026, 1, 29): 146.0, D(2026, 1, 30): 145.0, D(2026, 2, 1): 147.0,
        D(2026, 2, 8): 153.0, D(2026, 2, 9): None, D(2026, 2, 10): 154.0,
        D(2026, 2, 27): 168.0, D(2026, 2, 28): 170.0, D(2026, 3, 2): 171.0,
    }
    df = spark.createDataFrame([("s", d, v) for d, v in observed.items()], "k STRING, ds DATE, y DOUBLE")
    grid = regular_grid(df, ["k"], "ds", DAILY)
    filled = {r.ds: r.y for r in fill_carry(grid, ["k"], "ds", "y").collect()}
    gaps = {D(2026, 1, 14): 131.0, D(2026, 1, 31): 145.0, D(2026, 2, 9): 153.0, D(2026, 3, 1): 170.0}
    assert {d: filled[d] for d in gaps} == gaps
    assert all(filled[d] == v for d, v in observed.items() if v is not None)
    assert len(filled) == (D(2026, 3, 2) - D(2026, 1, 12)).days + 1
