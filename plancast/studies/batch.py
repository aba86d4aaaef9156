"""Run every case study in turn and audit their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plancast.studies import airline, atm, cloud, events, hospital, retail, sensor, warehouse
from plancast.studies.audit import run_and_audit

STUDY_RUNS = {
    "retail": retail.retail_forecast_run,
    "airline": airline.airline_route_run,
    "atm": atm.atm_cash_run,
    "cloud": cloud.cloud_capacity_run,
    "electricity": events.electricity_reserve_run,
    "payments": events.payments_capacity_run,
    "hospital": hospital.hospital_staffing_run,
    "sensor": sensor.sensor_maintenance_run,
    "warehouse": warehouse.warehouse_operations_run,
    "web": events.web_autoscale_run,
}

# Minimum output rows per study: one per step of the planning horizon where it is fixed.
ROW_FLOORS = {"cloud": 288, "electricity": 168, "web": 168, "payments.plan": 168, "warehouse.plan": 30}


def study_batch_run(spark: SparkSession, root: str) -> DataFrame:
    return run_and_audit(spark, root, STUDY_RUNS, ROW_FLOORS)
