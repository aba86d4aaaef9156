"""Results do not depend on how Spark partitions the work.

Each job is run with a small and a large shuffle partition count, and with
adaptive execution off, and must return the same rows every time.
"""

from __future__ import annotations

import pytest

from plancast.studies import airline, atm, cloud, retail, sensor, warehouse
from tests.oracle import assert_same_rows

JOBS = {
    "baseline_summary": atm.baseline_summary,
    "atm_refill_plan": atm.atm_refill_plan,
    "retail_weighted_scores": retail.retail_weighted_scores,
    "allocate_min_cost": retail.allocate_min_cost,
    "route_daily_grid_top30": airline.route_daily_grid_top30,
    "server_cpu_grid": cloud.server_cpu_grid,
    "persistent_alerts": sensor.sensor_persistent_alerts,
    "warehouse_trim_censored": warehouse.warehouse_trim_censored,
}

SETTINGS = [
    {"spark.sql.shuffle.partitions": "3"},
    {"spark.sql.shuffle.partitions": "29", "spark.sql.adaptive.enabled": "false"},
]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_for_any_partitioning(spark, odd_root, name):
    reference = JOBS[name](spark, odd_root).toPandas()
    for settings in SETTINGS:
        saved = {k: spark.conf.get(k) for k in settings}
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            again = JOBS[name](spark, odd_root)
            assert_same_rows(again, reference)
        finally:
            for k, v in saved.items():
                spark.conf.set(k, v)
