"""Streaming jobs over the input tables, with state kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plancast.session import shared_dir
from plancast.sources.tables import RAW_SCHEMAS, table_path
from plancast.streaming.cpu_rollup import run_cpu_rollup
from plancast.streaming.sales_upsert import run_sales_upsert
from plancast.streaming.sensor_alerts import run_sensor_alerts
from plancast.studies.audit import run_key



def _arriving(root: str, name: str) -> str:
    """A table's files as a stream source; the glob makes a single file and a folder of files read alike."""
    return table_path(root, name)[:-1] + "[t]"


def stream_sales_upsert(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    state = state_root or shared_dir(spark, "streams", run_key(root), "sales_upsert")
    staged = run_sales_upsert(spark, _arriving(root, "sales_history"), RAW_SCHEMAS["sales_history"], state)
    return staged.select("store_nbr", "item_nbr", "date", "unit_sales", "onpromotion")


def stream_server_cpu_rollup(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    state = state_root or shared_dir(spark, "streams", run_key(root), "cpu_rollup")
    return run_cpu_rollup(spark, _arriving(root, "server_cpu"), RAW_SCHEMAS["server_cpu"], state)


def stream_sensor_alerts(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    state = state_root or shared_dir(spark, "streams", run_key(root), "sensor_alerts")
    return run_sensor_alerts(spark, _arriving(root, "sensor_readings"), RAW_SCHEMAS["sensor_readings"], state)
