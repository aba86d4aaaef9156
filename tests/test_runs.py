"""End-to-end study runs on the smallest tables: shapes, bounds and the plan formulas they apply."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from plancast.functions.calendar import holidays_for
from plancast.sources.tables import read_table
from plancast.studies import airline, atm, batch, cloud, events, hospital, retail, sensor, warehouse
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def small_root(request):
    """The smallest generated tables and their dirty copy (nulls, repeated rows and keys)."""
    return data_dir(request.param)


def _ordered(r) -> bool:
    return r.q10 <= r.point + 1e-9 and r.point <= r.q90 + 1e-9


def test_web_autoscale_run(spark, small_root):
    rows = events.web_autoscale_run(spark, small_root).collect()
    types = {r.event_type for r in rows}
    assert types and len(rows) == 168 * len(types)
    assert all(sorted(r.step for r in rows if r.event_type == t) == list(range(1, 169)) for t in types)
    assert all(_ordered(r) and r.servers >= 1 for r in rows)
    assert {r.action for r in rows} <= {"scale_up", "scale_down", "hold"}
    assert {r.risk for r in rows} <= {"low", "medium", "high"}


def test_reserve_run_applies_the_floor(spark, small_root):
    rows = events.electricity_reserve_run(spark, small_root).collect()
    assert sorted(r.step for r in rows) == list(range(1, 169))
    for r in rows:
        assert r.reserve == pytest.approx(max(r.q90 - r.point, 250.0))
        assert r.commitment == pytest.approx(r.point + r.reserve)


def test_reserve_run_tells_what_wrong_forecasts_would_have_cost(spark, small_root):
    rows = events.electricity_reserve_run(spark, small_root).collect()
    load = [r.y for r in events.hourly_load(events.read_table(spark, small_root, "events")).orderBy("ts").collect()]
    naive = seasonal = 0.0
    for offset in (336, 168):
        anchor = len(load) - 1 - offset
        for step in range(1, 169):
            actual = load[anchor + step]
            for_naive, for_seasonal = load[anchor] - actual, load[anchor - 23 + (step - 1) % 24] - actual
            naive += 35 * for_naive if for_naive > 0 else -180 * for_naive
            seasonal += 35 * for_seasonal if for_seasonal > 0 else -180 * for_seasonal
    for r in rows:
        assert (r.naive_cost, r.seasonal_naive_cost) == (pytest.approx(naive), pytest.approx(seasonal))
        assert r.forecaster_cost > 0


@pytest.mark.parametrize(
    ("job", "tables", "plan_rows"),
    [(events.payments_capacity_run, {"rate", "plan", "kpis"}, 168), (warehouse.warehouse_operations_run, {"plan", "kpis"}, 30)],
)
def test_capacity_runs_write_plan_and_kpis(spark, small_root, job, tables, plan_rows):
    written = {r.table_name: r for r in job(spark, small_root).collect()}
    assert set(written) == tables and written["plan"].rows == plan_rows
    kpis = {r.metric: r.value for r in spark.read.parquet(written["kpis"].path).collect()}
    assert len(kpis) == written["kpis"].rows and all(v is not None and math.isfinite(v) for v in kpis.values())
    plan = spark.read.parquet(written["plan"].path).collect()
    assert next(v for k, v in kpis.items() if k.startswith("expected_")) == pytest.approx(sum(r.point for r in plan))


def test_payments_run_counts_flagged_events(spark, small_root):
    written = {r.table_name: r.path for r in events.payments_capacity_run(spark, small_root).collect()}
    rate = spark.read.parquet(written["rate"]).agg(F.sum("transactions"), F.sum("flagged")).first()
    raw = read_table(spark, small_root, "events").where("ts IS NOT NULL")
    assert tuple(rate) == (raw.count(), raw.where("event_type = 'error'").count())


def test_hospital_run_tells_the_past_error_on_holidays(spark, small_root):
    told = {r.priority: r.holiday_mae for r in hospital.hospital_staffing_run(spark, small_root).collect()}
    past: dict = {}
    for r in hospital.holiday_backtest(spark, small_root).collect():
        past.setdefault(r.priority, []).append((r.n, r.mae))
    assert past and set(past) <= set(told)
    for priority, mae in told.items():
        errors = past.get(priority)
        assert mae == (pytest.approx(sum(n * m for n, m in errors) / sum(n for n, _ in errors)) if errors else None)


def test_hospital_run_sizes_staff_on_the_upper_quantile(spark, small_root):
    rows = hospital.hospital_staffing_run(spark, small_root).collect()
    nxt = [r for r in rows if r.view == "next_14_days"]
    priorities = {r.priority for r in nxt}
    assert priorities and len(nxt) == 14 * len(priorities)
    for r in rows:
        assert (r.doctors, r.nurses, r.beds) == (math.ceil(r.q90 / 35), math.ceil(r.q90 / 12), math.ceil(1.05 * r.q90))
    orders = read_table(spark, small_root, "orders").select(F.to_date("o_orderdate").alias("d"))
    calendar = {r.date for r in holidays_for(spark, orders, "d").collect()}
    assert all(r.date in calendar for r in rows if r.view == "holiday")


def test_cloud_run_costs(spark, small_root):
    rows = cloud.cloud_capacity_run(spark, small_root).collect()
    assert len(rows) == 288 and all(r.instances >= 1 for r in rows)
    assert len({(r.static_cost, r.scaled_cost) for r in rows}) == 1
    assert all(r.savings == pytest.approx(r.static_cost - r.scaled_cost) for r in rows)


def test_sensor_run_windows(spark, small_root):
    rows = sensor.sensor_maintenance_run(spark, small_root).collect()
    machines = {r.machine_id for r in read_table(spark, small_root, "sensor_readings").select("machine_id").distinct().collect()}
    assert {r.machine_id for r in rows} == machines
    for r in rows:
        assert r.priority in {"High", "Medium", "Low"}
        if r.start_ts is not None:
            assert r.window_start == r.start_ts - dt.timedelta(minutes=20)
            assert r.window_end == r.end_ts + dt.timedelta(minutes=10)


def test_atm_run_trips(spark, small_root):
    rows = atm.atm_cash_run(spark, small_root).collect()
    assert rows
    for r in rows:
        assert r.sum_point_7 <= r.sum_q90_7 + 1e-6
        assert r.triggered_trips <= r.fixed_trips
        if r.fixed_trips:
            assert r.trip_reduction == pytest.approx(1 - r.triggered_trips / r.fixed_trips)


def test_airline_run_crews(spark, small_root):
    rows = airline.airline_route_run(spark, small_root).collect()
    routes = {r.route for r in rows}
    assert routes and len(routes) <= 30 and len(rows) == 14 * len(routes)
    assert all(_ordered(r) and r.crew_pairs == 2 * r.aircraft and r.crew_members == 2 * r.crew_pairs for r in rows)


def test_retail_run_writes_every_table(spark, small_root):
    written = retail.retail_forecast_run(spark, small_root).collect()
    assert {r.table_name for r in written} == {
        "forecast", "baseline_scores", "inventory_policy", "allocation_priority", "allocation_min_cost", "request_answers",
    }
    for r in written:
        assert r.rows > 0 and spark.read.parquet(r.path).count() == r.rows


def test_study_batch_passes_its_audit(spark, small_root):
    rows = batch.study_batch_run(spark, small_root).collect()
    assert rows and all(r.present and r.status == "PASS" and r.rows >= r.min_rows for r in rows)
