"""Planning formulas reproduce the source study's published plan rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plancast.plans import capacity


def one(spark, **cols):
    names = list(cols)
    return spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} DOUBLE" for n in names))


def test_fleet_and_crew(spark):
    r = capacity.fleet_and_crew(one(spark, q90=495.7805)).first()
    assert (r.aircraft, r.crew_pairs, r.crew_members) == (4, 8, 16)


def test_growth_class_maintain(spark):
    a, f = 2368 / 7, 4723.3378 / 14
    growth = (f - a) / (a + 1e-6)
    assert growth == pytest.approx(-0.0026736, abs=1e-6)
    r = spark.range(1).select(capacity.growth_class(F.lit(growth)).alias("p")).first()
    assert r.p == "maintain"


def test_cluster_instances(spark):
    r = spark.range(1).select(capacity.cluster_instances(F.lit(8), F.lit(30.915963)).alias("i")).first()
    assert r.i == 5
    assert min(30.915963 * 8 / 5, 100) == pytest.approx(49.465541, rel=1e-6)


def test_reserve(spark):
    r = capacity.reserve_schedule(one(spark, point=26206.172, q90=27452.602)).first()
    assert r.reserve == pytest.approx(1246.43, abs=1e-3)
    assert r.commitment == pytest.approx(27452.602, abs=1e-3)


def test_staffing(spark):
    r = capacity.staffing(one(spark, q90=45565.277)).first()
    assert (r.doctors, r.nurses, r.beds) == (1302, 3798, 47844)


def test_fulfilment(spark):
    r = capacity.fulfilment(one(spark, q90=105.662315)).first()
    assert r.labour_hours == pytest.approx(4.7548046, rel=1e-6)
    assert (r.staff, r.picker_hours, r.stations) == (1, 8, 1)
    assert r.capacity_gap == pytest.approx(1227.671, abs=1e-3)
    assert r.delay_risk == "normal"


def test_web_autoscale(spark):
    fc = one(spark, point=2157.6492, q90=2690.3704, recent_peak=6000.0 * 0.65 * 2)
    r = capacity.web_autoscale(fc, "recent_peak").first()
    assert (r.servers, r.baseline_servers, r.action, r.risk) == (1, 2, "scale_down", "low")
    assert r.utilization == pytest.approx(0.359608, rel=1e-5)
    assert r.latency_ms == pytest.approx(147.40302, rel=1e-6)


def test_web_autoscale_reaches_every_branch_with_small_capacity(spark):
    rows = [(3.0, 1.0, 0.5), (1.0, 5.0, 1.0), (1.0, 1.0, 10.0), (1.6, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "point DOUBLE, q90 DOUBLE, recent_peak DOUBLE")
    out = [(r.action, r.risk) for r in capacity.web_autoscale(df, "recent_peak", capacity=2.0).orderBy("point", "q90", "recent_peak").collect()]
    assert out == [("scale_down", "low"), ("scale_up", "low"), ("hold", "medium"), ("hold", "high")]


def test_transaction_capacity(spark):
    fc = one(spark, point=37.46667, q90=45.46594, recent_mean=37.46667)
    r = capacity.transaction_capacity(fc, "recent_mean").first()
    assert (r.nodes, r.analysts, r.risk, r.action) == (1, 1, "low", "hold_shift_coverage")
    assert r.utilization == pytest.approx(0.0832593, rel=1e-5)
    assert r.latency_ms == pytest.approx(91.18941, rel=1e-6)
