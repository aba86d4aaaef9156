"""Hourly event volumes: web autoscaling, payment capacity and load reserve.

Events are counted per clock hour with partial aggregation, placed on a
shared hourly grid, and forecast from the last week of context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.timegrid import HOURLY
from plancast.operators import baselines, evaluation, forecaster
from plancast.operators.joins import join_on_keys, with_constants
from plancast.operators.resample import asof_values, event_rate, resample_filled
from plancast.operators.stats import kpi_table
from plancast.operators.windows import anchors_by_offset, latest_context, series_extent, split_windows
from plancast.plans import capacity
from plancast.session import materialize, shared_dir
from plancast.sources.files import write_tables
from plancast.sources.tables import read_table
from plancast.studies.audit import run_key

HORIZON = 168
DAY = 24
WEEK = 168


def hourly_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Events per clock hour (and key) on a shared first-to-last-hour grid, gaps 0."""
    return resample_filled(
        events.select(*keys, "ts"), keys, "ts", HOURLY, [F.count(F.lit(1)).alias("y")], zero_cols=("y",), span="shared"
    ).withColumn("y", F.col("y").cast("double"))


def hourly_load(events: DataFrame) -> DataFrame:
    """Summed event value per clock hour on a first-to-last-hour grid, gaps 0."""
    return resample_filled(events, [], "ts", HOURLY, [F.sum("value").alias("y")], zero_cols=("y",)).withColumn(
        "y", F.col("y").cast("double")
    )


def weekly_profile_forecast(series: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """From each series' last week: seasonal-naive point (m = 24), q90 = max of the
    seven same-hour values, the week's peak and mean, and the target ``ts``."""
    ctx = materialize(latest_context(series, keys, "ts", WEEK))
    band = baselines.seasonal_band(ctx, keys, horizon, DAY, 7)
    recent = ctx.groupBy(*keys).agg(F.max("y").alias("recent_peak"), F.avg("y").alias("recent_mean"), F.max("anchor").alias("anchor"))
    fc = join_on_keys(band, recent, [*keys, "anchor"])
    return fc.select(
        *keys,
        HOURLY.add(F.col("anchor"), F.col("step")).alias("ts"),
        F.col("step").cast("int").alias("step"),
        "point",
        F.col("high").alias("q90"),
        "recent_peak",
        "recent_mean",
    )


# ---------------------------------------------------------------- web
def web_autoscale_plan(spark: SparkSession, root: str, server_capacity: float = 6000.0) -> DataFrame:
    counts = hourly_counts(read_table(spark, root, "events"), ["event_type"])
    fc = weekly_profile_forecast(counts, ["event_type"])
    plan = capacity.web_autoscale(fc, "recent_peak", capacity=server_capacity)
    return plan.select(
        "event_type", "ts", "point", "q90", "servers", "baseline_servers", "action", "utilization", "latency_ms", "risk"
    )


def web_kpis() -> list:
    """(metric name, aggregate) pairs of the KPI table."""
    return [
        ("forecast_horizon_hours", F.count(F.lit(1))),
        ("avg_p50_traffic_per_hour", F.avg("point")),
        ("avg_q90_traffic_per_hour", F.avg("q90")),
        ("max_q90_traffic_per_hour", F.max("q90")),
        ("baseline_servers", F.max("baseline_servers")),
        ("avg_servers_needed_q90", F.avg("servers")),
        ("max_servers_needed_q90", F.max("servers")),
        ("scale_up_hours", F.sum(F.when(F.col("action") == "scale_up", 1).otherwise(0))),
        ("high_risk_hours", F.sum(F.when(F.col("risk") == "high", 1).otherwise(0))),
        ("avg_estimated_p95_latency_ms", F.avg("latency_ms")),
        ("max_estimated_p95_latency_ms", F.max("latency_ms")),
    ]


def web_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpi_table(web_autoscale_plan(spark, root), ["event_type"], web_kpis())


def web_autoscale_run(spark: SparkSession, root: str, server_capacity: float = 6000.0, context: int = 2 * WEEK) -> DataFrame:
    """Hourly counts per type → last two weeks → decile forecast (m = 24) → server plan.

    Uses the trend-and-season forecaster for q90 and the week's peak as the
    baseline sizing.
    """
    counts = hourly_counts(read_table(spark, root, "events"), ["event_type"])
    ctx = materialize(latest_context(counts, ["event_type"], "ts", context))
    fc = forecaster.quantile_forecast(ctx, ["event_type"], HORIZON, DAY)
    peak = ctx.where(F.col("step") > -WEEK).groupBy("event_type").agg(F.max("y").alias("recent_peak"))
    fc = join_on_keys(fc, peak, ["event_type"]).withColumn("ts", HOURLY.add(F.col("anchor"), F.col("step")))
    plan = capacity.web_autoscale(fc, "recent_peak", capacity=server_capacity)
    return plan.select(
        "event_type", "ts", "step", "point", "q10", "q90", "servers", "baseline_servers", "action", "utilization", "latency_ms", "risk"
    )


# ---------------------------------------------------------------- payments
def payments_rate(events: DataFrame) -> DataFrame:
    """Every event is a transaction; ``error`` events are the flagged ones."""
    return event_rate(events.select("ts", "event_type"), [], "ts", F.col("event_type") == "error", HOURLY, bucket="hour")


def payments_event_rate(spark: SparkSession, root: str) -> DataFrame:
    return payments_rate(read_table(spark, root, "events")).select("hour", "transactions", "flagged", "rate")


def transaction_capacity_plan(spark: SparkSession, root: str) -> DataFrame:
    counts = hourly_counts(read_table(spark, root, "events"), [])
    fc = weekly_profile_forecast(counts, [])
    plan = capacity.transaction_capacity(fc, "recent_mean")
    return plan.select(
        "ts", "point", "q90", "nodes", "analysts", "utilization", "latency_ms", "risk", "load_index", "action"
    )


def observed_covariate_asof(
    spark: SparkSession, root: str, context: int = WEEK, horizon: int = DAY, offsets=(336, 168)
) -> DataFrame:
    """The flagged-rate covariate over each backtest window, never read past the anchor.

    Context steps read the rate at their own hour; future steps carry the
    anchor hour's rate forward (the latest earlier rate if the anchor hour is
    absent, else 0).
    """
    rate = materialize(payments_rate(read_table(spark, root, "events")).withColumnRenamed("hour", "ts"))
    ext = series_extent(rate, [], "ts")
    anchors = anchors_by_offset(ext, [], offsets, context, horizon, HOURLY).where(F.col("anchor").isNotNull())
    steps = F.explode(F.sequence(F.lit(-context + 1), F.lit(horizon))).alias("step")
    frame = anchors.select(F.col("anchor").alias("anchor_hour"), steps).withColumn(
        "hour", HOURLY.add(F.col("anchor_hour"), F.col("step"))
    ).withColumn("lookup", F.when(F.col("step") <= 0, F.col("hour")).otherwise(F.col("anchor_hour")))
    j = asof_values(frame, rate, [], "lookup", "ts", "rate", "__rate")
    return j.select("anchor_hour", F.col("step").cast("int").alias("step"), "hour", F.coalesce("__rate", F.lit(0.0)).alias("rate_used"))


def payment_kpis() -> list:
    """What next week's budget and roster need to know, as (metric name, aggregate) pairs.

    Nodes are paid and analysts rostered by the hour, contracts cap the nodes that run at once, and the spread between
    the busy and the expected case tells how much of the budget is a reserve.
    """
    return [
        ("expected_transactions", F.sum("point")),
        ("reserve_transactions", F.sum(F.col("q90") - F.col("point"))),
        ("node_hours", F.sum("nodes")),
        ("most_nodes_at_once", F.max("nodes")),
        ("analyst_hours", F.sum("analysts")),
        ("share_of_hours_at_risk", F.avg((F.col("risk") == "high").cast("double"))),
    ]


def payments_capacity_run(spark: SparkSession, root: str, context: int = 2 * WEEK) -> DataFrame:
    """Hourly transactions and flagged rate → decile forecast → node and analyst plan → KPI table.

    Writes the tables ``rate`` (a row per past hour), ``plan`` (a row per hour of next week) and
    ``kpis``; returns ``(table_name, path, rows)``.
    """
    rate = materialize(payments_rate(read_table(spark, root, "events")).select("hour", "transactions", "flagged", "rate"))
    volume = rate.select(F.col("hour").alias("ts"), F.col("transactions").cast("double").alias("y"))
    ctx = materialize(latest_context(volume, [], "ts", context))
    fc = forecaster.quantile_forecast(ctx, [], HORIZON, DAY).withColumn("ts", HOURLY.add(F.col("anchor"), F.col("step")))
    mean = ctx.where(F.col("step") > -WEEK).agg(F.avg("y").alias("recent_mean"))
    plan = capacity.transaction_capacity(with_constants(fc, mean), "recent_mean")
    plan = materialize(plan.select("ts", "point", "q90", "nodes", "analysts", "utilization", "latency_ms", "risk", "action"))
    kpis = kpi_table(plan.withColumn("__all", F.lit("payments")), ["__all"], payment_kpis()).drop("__all")
    return write_tables(spark, {"rate": rate, "plan": plan, "kpis": kpis}, shared_dir(spark, "runs", run_key(root), "payments"))


# ---------------------------------------------------------------- electricity load
def load_backtest(load: DataFrame, context: int = WEEK, horizon: int = HORIZON, offsets=(336, 168), deciles: bool = False) -> DataFrame:
    """Naive and seasonal-naive (m = 24) forecasts with actuals on each valid anchor.

    ``deciles`` adds the decile forecaster's point forecasts as the model ``forecaster``.
    """
    ext = series_extent(load, [], "ts")
    anchors = anchors_by_offset(ext, [], offsets, context, horizon, HOURLY).where("valid")
    windows = materialize(split_windows(load, anchors, [], "ts", "y", context, horizon, HOURLY))
    nv = baselines.naive(windows, [], horizon).withColumn("model", F.lit("naive"))
    sn = baselines.seasonal_naive(windows, [], horizon, DAY).withColumn("model", F.lit("seasonal_naive"))
    models = nv.unionByName(sn)
    if deciles:
        own = forecaster.quantile_forecast(windows, [], horizon, DAY).withColumn("model", F.lit("forecaster"))
        models = models.unionByName(own.select(models.columns))
    return evaluation.attach_actuals(models, windows, [])


def imbalance_cost(spark: SparkSession, root: str) -> DataFrame:
    scored = load_backtest(materialize(hourly_load(read_table(spark, root, "events"))))
    return evaluation.imbalance_cost(scored).select("model", "over", "under", "cost", "saving")


def reserve_schedule(spark: SparkSession, root: str, floor: float = 250.0) -> DataFrame:
    fc = weekly_profile_forecast(hourly_load(read_table(spark, root, "events")), [])
    return capacity.reserve_schedule(fc, floor).select("ts", "step", "point", "q90", "reserve", "commitment")


def electricity_reserve_run(spark: SparkSession, root: str, context: int = 2 * WEEK) -> DataFrame:
    """Load → decile forecast → reserve schedule, with backtested imbalance costs.

    Every hour carries the cost of the forecaster and of both baselines over the same past
    weeks (``forecaster_cost``, ``naive_cost``, ``seasonal_naive_cost``); they are null where
    the history is too short for a backtest.
    """
    load = materialize(hourly_load(read_table(spark, root, "events")))
    ctx = materialize(latest_context(load, [], "ts", context))
    fc = forecaster.quantile_forecast(ctx, [], HORIZON, DAY).withColumn("ts", HOURLY.add(F.col("anchor"), F.col("step")))
    plan = capacity.reserve_schedule(fc).select("ts", "step", "point", "q10", "q90", "reserve", "commitment")
    cost = evaluation.imbalance_cost(load_backtest(load, context, deciles=True))
    models = ("forecaster", "naive", "seasonal_naive")
    per_model = cost.agg(*[F.max(F.when(F.col("model") == m, F.col("cost"))).alias(f"{m}_cost") for m in models])
    return with_constants(plan, materialize(per_model))
