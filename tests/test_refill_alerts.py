"""Refill balances and persistent alerts on rows built here."""

from __future__ import annotations

import datetime as dt

from plancast.plans.alerts import maintenance_windows, persistent_alerts
from plancast.plans.refill import compare_policies, refill_plan


def test_refill_full_on_refill_day_and_demand_above_capacity(spark):
    fc = spark.createDataFrame([("m", d, 50.0 if d != 4 else 150.0, 60.0) for d in range(1, 8)], "atm_id STRING, step INT, point DOUBLE, q90 DOUBLE")
    terms = spark.createDataFrame([("m", 100.0, 30.0, 100.0)], "atm_id STRING, capacity DOUBLE, safety DOUBLE, start_cash DOUBLE")
    plan = {(r.policy, r.day): r for r in refill_plan(fc, terms, ["atm_id"]).collect()}
    day1 = plan[("fixed", 1)]
    assert day1.refill == 0.0 and not day1.trip and day1.cash_end == 50.0  # already full on a refill day
    assert plan[("fixed", 2)].cash_end == 0.0
    assert plan[("fixed", 3)].refill == 100.0 and plan[("fixed", 3)].trip
    day4 = plan[("fixed", 4)]
    assert day4.shortage and day4.cash_end == 0.0  # demand above capacity: shortage, reset to 0
    assert plan[("triggered", 2)].trip  # 50 - 60 < 30 triggers a refill
    comp = {r.atm_id: r for r in compare_policies(refill_plan(fc, terms, ["atm_id"]), ["atm_id"]).collect()}
    assert comp["ALL"].fixed_trips == comp["m"].fixed_trips


def _alerts(spark, points, q90s):
    rows = [("m", i + 1, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i + 1), p, q) for i, (p, q) in enumerate(zip(points, q90s))]
    fc = spark.createDataFrame(rows, "machine_id STRING, step INT, ts TIMESTAMP_NTZ, point DOUBLE, q90 DOUBLE")
    th = spark.createDataFrame([("m", 10.0, 20.0)], "machine_id STRING, warning_level DOUBLE, critical_level DOUBLE")
    return persistent_alerts(fc, th, ["machine_id"])


def test_critical_runs_of_four_and_five(spark):
    q = [25.0] * 4 + [0.0] + [25.0] * 5
    out = [r.abnormal for r in _alerts(spark, [0.0] * 10, q).orderBy("step").collect()]
    assert out == [False] * 9 + [True]


def test_warning_runs_of_fourteen_and_fifteen_reaching_the_last_step(spark):
    p = [11.0] * 14 + [0.0] + [11.0] * 15
    a = _alerts(spark, p, [0.0] * 30)
    out = [r.abnormal for r in a.orderBy("step").collect()]
    assert out == [False] * 29 + [True]
    machines = spark.createDataFrame([("m",), ("quiet",)], "machine_id STRING")
    sched = {r.machine_id: r for r in maintenance_windows(a, machines, ["machine_id"]).collect()}
    assert sched["m"].duration == 1 and sched["m"].priority == "Medium"
    assert sched["m"].window_start == sched["m"].start_ts - dt.timedelta(minutes=20)
    assert sched["quiet"].priority == "Low" and sched["quiet"].start_ts is None
