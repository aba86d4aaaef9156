"""Warehouse orders: daily distinct orders, censored-tail trimming and a labour plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.timegrid import DAILY
from plancast.operators import baselines, forecaster
from plancast.operators.censoring import censoring_cutoff, trim_censored
from plancast.operators.resample import distinct_per_bucket
from plancast.operators.stats import kpi_table
from plancast.operators.windows import latest_context
from plancast.plans import capacity
from plancast.session import materialize, shared_dir
from plancast.sources.files import write_tables
from plancast.sources.tables import read_table
from plancast.studies.audit import run_key

HORIZON = 30


def daily_orders(orders: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Distinct order ids per purchase day, first to last day, empty days 0.

    Repeated rows and repeated ids collapse in the distinct count, whose
    (day, order) dedup runs map-side before the shuffle.
    """
    out = "orders" if approx_rsd is None else "orders_est"
    return distinct_per_bucket(
        orders.select("order_id", "order_purchase_timestamp"), [], "order_purchase_timestamp", "order_id", DAILY,
        bucket="day", out=out, approx_rsd=approx_rsd,
    )


def warehouse_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    return daily_orders(read_table(spark, root, "warehouse_orders")).select("day", "orders")


def approx_daily_distinct_orders(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day (relative standard error ``rsd``); empty days 0."""
    return daily_orders(read_table(spark, root, "warehouse_orders"), approx_rsd=rsd).select("day", "orders_est")


def warehouse_censoring_cutoff(spark: SparkSession, root: str) -> DataFrame:
    d = warehouse_daily_orders(spark, root)
    return censoring_cutoff(d, [], "day", "orders").select("cutoff", "trigger_day", "ratio_value", "last_day")


def trimmed_orders(spark: SparkSession, root: str) -> DataFrame:
    d = materialize(warehouse_daily_orders(spark, root))
    return trim_censored(d, censoring_cutoff(d, [], "day", "orders"), [], "day")


def warehouse_trim_censored(spark: SparkSession, root: str) -> DataFrame:
    return trimmed_orders(spark, root).select("day", "orders")


def _plan_columns(plan: DataFrame) -> DataFrame:
    return plan.select(
        "date", "point", "q90", "labour_hours", "staff", "picker_hours", "stations", "capacity_gap", "delay_risk"
    )


def fulfilment_plan(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-naive point and four-week same-weekday max as q90, sized into labour."""
    s = trimmed_orders(spark, root).select(F.col("day").alias("ts"), F.col("orders").cast("double").alias("y"))
    ctx = latest_context(s, [], "ts", 28)
    band = baselines.seasonal_band(ctx, [], HORIZON, 7, 4)
    fc = band.select(F.date_add("anchor", F.col("step")).alias("date"), "point", F.col("high").alias("q90"))
    return _plan_columns(capacity.fulfilment(fc))


def warehouse_kpis() -> list:
    """What the month's staffing needs to know, as (metric name, aggregate) pairs: hours to hire, the fullest day, and
    the orders that the present shift cannot handle."""
    return [
        ("expected_orders", F.sum("point")),
        ("labour_hours", F.sum("labour_hours")),
        ("picker_hours", F.sum("picker_hours")),
        ("staff_on_fullest_day", F.max("staff")),
        ("orders_beyond_shift", F.sum(F.greatest(-F.col("capacity_gap"), F.lit(0.0)))),
    ]


def warehouse_operations_run(spark: SparkSession, root: str, context: int = 180) -> DataFrame:
    """Orders → daily distinct counts → trimmed tail → decile forecast → labour and station plan → KPI table.

    Writes the tables ``plan`` (a row per day) and ``kpis``; returns ``(table_name, path, rows)``.
    """
    s = trimmed_orders(spark, root).select(F.col("day").alias("ts"), F.col("orders").cast("double").alias("y"))
    ctx = latest_context(s, [], "ts", context)
    fc = forecaster.quantile_forecast(ctx, [], HORIZON, 7).withColumn("date", F.date_add("anchor", F.col("step")))
    plan = materialize(_plan_columns(capacity.fulfilment(fc)))
    kpis = kpi_table(plan.withColumn("__k", F.lit(1)), ["__k"], warehouse_kpis()).drop("__k")
    return write_tables(spark, {"plan": plan, "kpis": kpis}, shared_dir(spark, "runs", run_key(root), "warehouse"))
