"""Jobs over the generated tables: laws, error bounds, idempotent reruns and restarts."""

from __future__ import annotations

import glob
import os
import tempfile
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plancast.sources.tables import RAW_SCHEMAS
from plancast.streaming.cpu_rollup import run_cpu_rollup
from plancast.streaming.sales_upsert import run_sales_upsert
from plancast.streaming.sensor_alerts import run_sensor_alerts
from plancast.studies import atm, audit, retail, sensor, warehouse
from plancast.studies.airline import booking_date_parse, route_daily_grid_top30, route_demand_wide
from plancast.studies.streams import stream_server_cpu_rollup
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def mid_root():
    return data_dir("sf0.01")


def test_quantile_forecast_acceptance(spark, mid_root):
    fc = atm.atm_quantile_forecast(spark, mid_root)
    windows = atm.backtest_windows(spark, mid_root).where("step >= 1").select("atm_id", "anchor_date", "step", F.col("y").alias("actual"))
    j = fc.join(windows, on=["atm_id", "anchor_date", "step"])
    stats = j.agg(
        F.avg(F.abs(F.col("point") - F.col("actual"))).alias("mae"),
        F.avg(((F.col("actual") >= F.col("q10")) & (F.col("actual") <= F.col("q90"))).cast("double")).alias("cov"),
        F.min("q10").alias("lo"),
        F.sum(F.when(F.col("point") != F.col("q50"), 1).otherwise(0)).alias("bad_point"),
        F.sum(F.when((F.col("q10") > F.col("q20")) | (F.col("q80") > F.col("q90")), 1).otherwise(0)).alias("unordered"),
    ).first()
    sn = atm.baseline_summary(spark, mid_root).where("horizon = 30 AND model = 'seasonal_naive'").first().mae
    assert stats.lo >= 0 and stats.bad_point == 0 and stats.unordered == 0
    assert stats.mae <= 1.10 * sn
    assert 0.60 <= stats.cov <= 0.95


def test_approximate_distinct_orders_within_bounds(spark, mid_root):
    exact = {r.day: r.orders for r in warehouse.warehouse_daily_orders(spark, mid_root).collect()}
    est = {r.day: r.orders_est for r in warehouse.approx_daily_distinct_orders(spark, mid_root).collect()}
    assert exact.keys() == est.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.06 * n + 3
        if n == 0:
            assert est[d] == 0


def test_approximate_thresholds_rank_bound(spark, mid_root):
    fill = sensor.sensor_minute_fill(spark, mid_root)
    approx = {r.machine_id: r for r in sensor.approx_alert_thresholds(spark, mid_root).collect()}
    for m, r in approx.items():
        vals = sorted(x.oil_temperature for x in fill.where(F.col("machine_id") == m).orderBy(F.col("minute").desc()).limit(10080).collect() if x.oil_temperature is not None)
        n = len(vals)
        assert r.observations == n
        for level, q in ((r.warning, 0.990), (r.critical, 0.995)):
            target = q * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == level]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.001 * n + 1


def test_allocations_under_shortage_keep_their_laws(spark, mid_root):
    for method in (retail.allocate_by_priority, retail.allocate_min_cost):
        rows = method(spark, mid_root, factor=0.8)
        cap = {r.warehouse: r.capacity for r in retail.warehouse_capacity(spark, mid_root, factor=0.8).collect()}
        per_wh = rows.where("warehouse <> 'UNFILLED'").groupBy("warehouse").agg(F.sum("qty").alias("q")).collect()
        assert all(r.q <= cap[r.warehouse] + 1e-6 for r in per_wh)
        assert rows.where("warehouse = 'UNFILLED'").count() > 0


def test_strict_quality_profile_fails_on_dirty_rows(spark):
    with pytest.raises(ValueError):
        retail.sales_quality_profile(spark, data_dir("odd"), strict=True)


def test_horizon_slice_rejects_long_horizons(spark, small_root):
    with pytest.raises(ValueError):
        atm.horizon_slice(spark, small_root, h=31)
    with pytest.raises(ValueError):
        atm.horizon_slice(spark, small_root, h=0)


def test_audit_reports_missing_tables(spark, small_root):
    out = {r.table_name: r for r in audit.table_row_audit(spark, small_root, [("atm_days", 1), ("no_such_table", 1)]).collect()}
    assert out["atm_days"].status == "PASS"
    assert out["no_such_table"].present is False and out["no_such_table"].status == "FAIL"
    assert out["TOTAL"].status == "FAIL" and out["TOTAL"].min_rows == 2


def test_booking_parse_quarantines_unreadable_rows(spark, odd_root):
    path = tempfile.mkdtemp(prefix="quarantine-")
    parsed = booking_date_parse(spark, odd_root, quarantine_path=os.path.join(path, "q"))
    bad = parsed.where("NOT parsed").count()
    q = spark.read.parquet(os.path.join(path, "q"))
    assert q.count() == bad and "book_date" in q.columns


def test_report_export_reruns_to_the_same_rows(spark, small_root):
    root = tempfile.mkdtemp(prefix="reports-")
    first = sorted(atm.report_export(spark, small_root, out_root=root).collect())
    second = sorted(atm.report_export(spark, small_root, out_root=root).collect())
    assert first == second
    assert spark.read.text(os.path.join(root, "_summary.json")).count() == 1


def _split(path, out_dir, parts):
    table = pq.read_table(path)
    n = table.num_rows
    for i in range(parts):
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def test_sales_upsert_restart_does_not_double_count(spark, odd_root):
    src = tempfile.mkdtemp(prefix="sales-src-")
    state = tempfile.mkdtemp(prefix="sales-state-")
    work = tempfile.mkdtemp(prefix="sales-parts-")
    _split(os.path.join(odd_root, "sales_history.parquet"), work, 5)
    parts = sorted(glob.glob(os.path.join(work, "*.parquet")))
    for p in parts[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    run_sales_upsert(spark, src, RAW_SCHEMAS["sales_history"], state, max_files=1)  # stops after the first two files
    for p in parts[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    os.link(parts[0], os.path.join(src, "again-" + os.path.basename(parts[0])))  # a repeated delivery
    staged = run_sales_upsert(spark, src, RAW_SCHEMAS["sales_history"], state, max_files=2)
    batch = retail.clean_daily_sales(spark.read.schema(RAW_SCHEMAS["sales_history"]).parquet(os.path.join(odd_root, "sales_history.parquet")))
    keys = ["store_nbr", "item_nbr", "date"]
    diff = staged.alias("s").join(batch.alias("b"), on=keys, how="full_outer").where(
        F.col("s.unit_sales").isNull() | F.col("b.unit_sales").isNull()
        | (F.abs(F.col("s.unit_sales") - F.col("b.unit_sales")) > 1e-9) | (F.col("s.onpromotion") != F.col("b.onpromotion"))
    )
    assert diff.count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_cpu_rollup_equals_batch_aggregation(spark, dataset):
    small_root = data_dir(dataset)
    state = tempfile.mkdtemp(prefix="cpu-state-")
    got = stream_server_cpu_rollup(spark, small_root, state_root=state)
    raw = spark.read.schema(RAW_SCHEMAS["server_cpu"]).parquet(os.path.join(small_root, "server_cpu.parquet"))
    ok = raw.where(F.col("cpu_pct").isNotNull() & ~F.isnan("cpu_pct"))
    bucket = F.timestamp_add("MINUTE", F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts")) / 5) * 5, F.lit("1970-01-01").cast("timestamp_ntz"))
    want = ok.groupBy("server_id", bucket.alias("bucket")).agg(F.count("*").alias("n"), F.avg("cpu_pct").alias("m"))
    j = got.join(want, on=["server_id", "bucket"], how="full_outer")
    bad = j.where(F.col("readings").isNull() | F.col("m").isNull() | (F.col("readings") != F.col("n")) | (F.abs(F.col("cpu_mean") - F.least(F.greatest("m", F.lit(0.0)), F.lit(100.0))) > 1e-9))
    assert bad.count() == 0
    again = run_cpu_rollup(spark, small_root, RAW_SCHEMAS["server_cpu"], state, pattern="server_cpu.parquet")
    assert again.count() == got.count()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_sensor_alert_stream_ends_at_the_batch_schedule(spark, dataset):
    # Readings arrive in three files, one per micro-batch; once all are in, each
    # machine's latest schedule must equal the schedule computed in one batch,
    # although the stream keeps only each machine's recent minutes.
    root = data_dir(dataset)
    src = tempfile.mkdtemp(prefix="sensor-src-")
    state = tempfile.mkdtemp(prefix="sensor-state-")
    _split(os.path.join(root, "sensor_readings.parquet"), src, 3)
    got = run_sensor_alerts(spark, src, RAW_SCHEMAS["sensor_readings"], state, max_files=1)
    want = sensor.sensor_maintenance_schedule(spark, root)
    assert sorted(got.columns) == sorted(want.columns)
    got = got.select(*want.columns)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_route_demand_wide_unpivots_to_the_route_grid(spark, odd_root):
    long = route_daily_grid_top30(spark, odd_root).select("booking_day", "route", "legs")
    wide = route_demand_wide(spark, odd_root)
    routes = [c for c in wide.columns if c != "booking_day"]
    assert set(routes) == {r.route for r in long.select("route").distinct().collect()}
    back = wide.unpivot(["booking_day"], routes, "route", "legs").where(F.col("legs").isNotNull())
    assert back.exceptAll(long).count() == 0 and long.exceptAll(back).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_retained_minutes_fill_like_the_whole_history(spark, dataset):
    from pyspark.sql import Window

    from plancast.functions.cleaning import not_nan
    from plancast.functions.timegrid import MINUTELY
    from plancast.sources.tables import read_table
    from plancast.streaming.sensor_alerts import RETAINED_MINUTES, retained, window_fill

    keys, sensors = list(sensor.KEYS), list(sensor.SENSORS)
    raw = read_table(spark, data_dir(dataset), "sensor_readings").where(F.col("ts").isNotNull())
    raw = raw.withColumn("first_minute", F.min(MINUTELY.floor("ts")).over(Window.partitionBy(*keys)))
    got = window_fill(retained(raw, sensors, keys), sensors, keys, [F.avg(not_nan(c)).alias(c) for c in sensors])
    whole = sensor.minute_fill(sensor.minute_means(raw))
    start = MINUTELY.add(F.max("minute").over(Window.partitionBy(*keys)), -(RETAINED_MINUTES - 1))
    want = whole.withColumn("__start", start).where(F.col("minute") >= F.col("__start")).drop("__start")
    assert got.count() == want.count() == RETAINED_MINUTES
    j = got.alias("g").join(want.alias("w"), on=[*keys, "minute"], how="full_outer")
    bad = j.where(reduce(lambda a, b: a | b, [
        (F.col(f"g.{c}").isNull() != F.col(f"w.{c}").isNull()) | (F.abs(F.col(f"g.{c}") - F.col(f"w.{c}")) > 1e-9) for c in sensors
    ]))
    assert bad.count() == 0



def test_sensor_stream_keeps_machines_a_batch_did_not_touch(spark):
    # Made-up readings: two machines, one a minute for nine days; the second file
    # holds only machine A's last two days, so machine B is untouched by batch 1.
    import datetime as dt

    from plancast.plans.alerts import maintenance_windows, persistent_alerts

    start = dt.datetime(2024, 6, 1)
    rows = []
    for m, base in (("A", 60.0), ("B", 70.0)):
        for i in range(9 * 1440):
            temp = base + 5.0 * ((i // 60) % 24 >= 20) + (8.0 if m == "A" and i > 8 * 1440 + 1200 else 0.0)
            rows.append((m, start + dt.timedelta(minutes=i, seconds=7), temp, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0))
    cols = RAW_SCHEMAS["sensor_readings"]
    df = spark.createDataFrame(rows, cols)
    src = tempfile.mkdtemp(prefix="sensor-two-")
    cut = start + dt.timedelta(days=7)
    df.where((F.col("ts") < cut) | (F.col("machine_id") == "B")).coalesce(1).write.parquet(os.path.join(src, "a"))
    df.where((F.col("ts") >= cut) & (F.col("machine_id") == "A")).coalesce(1).write.parquet(os.path.join(src, "b"))
    for i, part in enumerate(("a", "b")):
        for f in glob.glob(os.path.join(src, part, "*.parquet")):
            os.rename(f, os.path.join(src, f"part-{i}.parquet"))
    got = run_sensor_alerts(spark, src, cols, tempfile.mkdtemp(prefix="sensor-two-state-"), max_files=1)
    fill = sensor.minute_fill(sensor.minute_means(df))
    th = sensor.alert_thresholds(fill).withColumnRenamed("warning", "warning_level").withColumnRenamed("critical", "critical_level")
    want = maintenance_windows(persistent_alerts(sensor.day_ago_forecast(fill), th, sensor.KEYS), df, sensor.KEYS)
    got = got.select(*want.columns)
    assert {r.machine_id for r in got.collect()} == {"A", "B"}
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
