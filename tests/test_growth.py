"""Work that must stay bounded per task, or be done once, however long the tables are."""

from __future__ import annotations

import datetime as dt
import posixpath

import pytest
from pyspark.sql import functions as F

from plancast import session
from plancast.operators.baselines import seasonal_band
from plancast.operators.forecaster import quantile_forecast
from plancast.streaming.sensor_alerts import retained
from plancast.streaming.sales_upsert import DELTA_SCHEMA, staged_table
from plancast.studies import cloud, retail


def _sales(spark, root: str, days: int) -> None:
    rows = spark.range(days * 4).select(
        "id", F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") / 4).cast("int")).alias("date"), (F.col("id") % 2).alias("store_nbr"),
        (F.col("id") % 4).alias("item_nbr"), F.lit(1.5).alias("unit_sales"), F.lit("True").alias("onpromotion"),
    )
    rows.write.parquet(posixpath.join(root, "sales_history.parquet"))


def test_covariate_windows_are_kept_compressed(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(1, "F", 1, 0)], "item_nbr BIGINT, family STRING, class INT, perishable INT").write.parquet(f"{root}/item_master.parquet")
    spark.createDataFrame([(1, "Q", "A", 2)], "store_nbr BIGINT, city STRING, store_type STRING, cluster INT").write.parquet(f"{root}/store_master.parquet")
    windows = retail.checkpointed_windows(spark, root, spark.createDataFrame([(1, 1, 0.5)], "store_nbr BIGINT, item_nbr BIGINT, y DOUBLE"))
    assert all(f.endswith(".zstd.parquet") for f in windows.inputFiles()) and windows.first().cluster == 2


def test_servers_are_dealt_into_more_parts_as_their_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 10)
    ts = F.timestamp_add("MINUTE", (F.col("id") / 3).cast("int") * 5, F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz"))
    readings = spark.range(300).select((F.col("id") % 3).cast("string").alias("server_id"), ts.alias("ts"), F.lit(20.0).alias("cpu_pct"))
    readings.write.parquet(str(tmp_path / "server_cpu.parquet"))
    grid = cloud.server_cpu_grid(spark, str(tmp_path))
    assert grid.rdd.getNumPartitions() == 30 and grid.count() == 300


def test_seasonal_band_reads_its_contexts_once(spark):
    rows = [("long", 9, s, float(s)) for s in range(-3, 1)] + [("short", 9, 0, 7.0)]
    band = seasonal_band(spark.createDataFrame(rows, "k STRING, anchor INT, step INT, y DOUBLE"), ["k"], 3, 2, 2)
    assert "Union" not in band._jdf.queryExecution().executedPlan().toString()
    found = sorted((r.k, r.step, r.point, r.low, r.high, r.phase_values) for r in band.collect())
    assert found == [
        ("long", 1, -1.0, -3.0, -1.0, 2), ("long", 2, 0.0, -2.0, 0.0, 2), ("long", 3, -1.0, -3.0, -1.0, 2),
        ("short", 1, 7.0, 7.0, 7.0, 1), ("short", 2, 7.0, 7.0, 7.0, 1), ("short", 3, 7.0, 7.0, 7.0, 1),
    ]


def test_sales_series_are_dealt_into_more_parts_as_their_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 10)
    _sales(spark, str(tmp_path), 50)
    grid = retail.retail_daily_grid(spark, str(tmp_path))
    assert grid.rdd.getNumPartitions() == 20 and grid.count() == 200


def test_recent_means_are_taken_in_more_parts_as_the_history_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 10)
    _sales(spark, str(tmp_path), 50)
    means = retail.recent_mean_forecast(spark.read.parquet(str(tmp_path / "sales_history.parquet")))
    assert means.rdd.getNumPartitions() == 20 and {r.point for r in means.collect()} == {1.5}


def test_staged_sales_are_merged_in_more_parts_as_they_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 10)
    rows = [(1, i % 50, dt.date(2024, 1, 1), 1.0, True, i // 50) for i in range(100)]
    spark.createDataFrame(rows, DELTA_SCHEMA).write.partitionBy("batch").parquet(str(tmp_path / "deltas"))
    staged = staged_table(spark, str(tmp_path))
    assert staged.rdd.getNumPartitions() == 10 and {r.unit_sales for r in staged.collect()} == {2.0}


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_repeated_sales_lines_go_without_sorting_them(spark, tmp_path):
    _sales(spark, str(tmp_path), 5)
    assert "SortAggregate" not in _plan(retail.clean_daily_sales(spark.read.parquet(f"{tmp_path}/sales_history.parquet")))


def test_a_forecast_reads_its_contexts_once(spark):
    windows = spark.range(40).select(F.lit("a").alias("k"), F.lit(0).alias("anchor"), (F.col("id") - 39).cast("int").alias("step"), F.sin("id").alias("y"))
    forecast = quantile_forecast(windows, ["k"], 7, 7)
    assert _plan(forecast).count("Range (") == 1 and forecast.count() == 7


def test_a_forecast_sorts_no_contexts_in_windows(spark):
    values = [3.0, 1.0, None, 4.0, 1.0, 5.0, 9.0, 2.0]
    rows = [("gap", 9, i - 7, v) for i, v in enumerate(values)] + [("one", 9, 0, 6.0)]
    forecast = quantile_forecast(spark.createDataFrame(rows, "k STRING, anchor INT, step INT, y DOUBLE"), ["k"], 2, 2)
    assert "Window" not in _plan(forecast)
    found = {(r.k, r.step): r["mean"] for r in forecast.collect()}
    # By hand: means 13/3 at step -11/3 and 3 at step -3, slope 14/29 within both.
    assert found == pytest.approx({("gap", 1): 13 / 3 + 14 / 29 * 14 / 3, ("gap", 2): 3 + 14 / 29 * 5, ("one", 1): 6.0, ("one", 2): 6.0})


def test_minutes_kept_of_all_machines_do_not_pass_through_the_driver(spark):
    rows = spark.range(100).select(F.lit("m").alias("machine_id"), F.timestamp_add("MINUTE", F.col("id"), F.lit("2024-01-01").cast("timestamp_ntz")).alias("ts"), F.lit(1.0).alias("t"))
    kept = retained(rows, ["t"], ["machine_id"], minutes=10)
    assert kept.count() == 11 and "BroadcastHashJoin" not in _plan(kept)


def _days(spark, *rows):
    """Sales of item 1 in store 1 on days of January 2024."""
    return spark.createDataFrame([(1, 1, dt.date(2024, 1, d), y, True) for d, y in rows], "store_nbr LONG, item_nbr LONG, date DATE, unit_sales DOUBLE, onpromotion BOOLEAN")


def test_days_without_sales_join_a_context_without_a_join(spark):
    context = retail.extended_context(_days(spark, (1, 5.0), (4, 7.0), (6, 2.0)), 4)
    assert "Join" not in _plan(context)
    assert sorted((r.step, r.date.day, r.y) for r in context.collect()) == [(-3, 3, 0.0), (-2, 4, 7.0), (-1, 5, 0.0), (0, 6, 2.0)]


def test_holdout_sums_series_before_it_scores_their_days(spark):
    scored = retail.holdout_baselines(_days(spark, (1, 5.0), (3, 7.0), (4, 2.0), (6, 1.0)), horizon=3, season=2)
    assert "Window" not in _plan(scored)
    found = sorted((r.model, r.step, r.actual, r.point) for r in scored.collect())
    assert found == [("naive", 1, 2.0, 7.0), ("naive", 3, 1.0, 7.0), ("seasonal_naive", 1, 2.0, 0.0), ("seasonal_naive", 3, 1.0, 0.0)]


def test_covariate_windows_join_sales_once_with_the_wanted_pairs(spark):
    daily = _days(spark, (2, 5.0), (4, 7.0), (5, 2.0))
    last = daily.agg(F.max("date").alias("anchor"))
    windows = retail.covariate_windows(daily, daily.select("store_nbr", "item_nbr").distinct(), last, 3, 1, None, (0, 2, 4))
    assert windows._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    found = sorted((r.anchor.day, r.step, r.y, r.promo) for r in windows.collect())
    assert found == [(3, -1, 5.0, 1.0), (3, 0, 0.0, 0.0), (3, 1, 7.0, 1.0), (5, -2, 0.0, 0.0), (5, -1, 7.0, 1.0), (5, 0, 2.0, 1.0), (5, 1, None, 0.0)]
