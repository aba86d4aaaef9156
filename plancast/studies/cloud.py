"""Server CPU: cleaning, per-server 5-minute grids, cluster instance plan and savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.operators.joins import with_constants

from plancast.functions.calendar import intraday_calendar_columns
from plancast.functions.cleaning import clip, usable
from plancast.functions.timegrid import FIVE_MINUTES
from plancast.operators import baselines, forecaster
from plancast.operators.grid import fill_linear
from plancast.operators.windows import latest_context
from plancast.plans.capacity import cluster_instances
from plancast.session import in_parts, materialize
from plancast.sources.tables import read_table

KEYS = ["server_id"]
DAY_STEPS = 288
HOURLY_PRICE = 0.096


def clean_cpu(raw: DataFrame) -> DataFrame:
    """One reading per (server, ts): usable values only, the smallest on repeats, clipped to 0..100."""
    ok = raw.where(usable("cpu_pct"))
    return ok.groupBy("server_id", "ts").agg(F.min("cpu_pct").alias("cpu_pct")).withColumn(
        "cpu_pct", clip("cpu_pct", 0.0, 100.0)
    )


def cpu_grid(clean: DataFrame) -> DataFrame:
    """Each server's own-phase 5-minute grid from its first to its last reading.

    Readings exactly on the grid are kept, others dropped; gaps are filled by
    linear interpolation on grid position (nearest value at the ends); values
    are clipped to 0..100.  Grid rows are generated from each on-grid reading
    and its successor, so no join is needed.
    """
    w = Window.partitionBy(*KEYS)
    x = clean.withColumn("__first", F.min("ts").over(w)).withColumn("__last", F.max("ts").over(w))
    x = x.withColumn("pos", FIVE_MINUTES.diff(F.col("__first"), F.col("ts")))
    on = x.where(FIVE_MINUTES.on_grid(F.col("__first"), F.col("ts")))
    last_pos = FIVE_MINUTES.diff(F.col("__first"), F.col("__last"))
    nxt = F.lead("pos").over(Window.partitionBy(*KEYS).orderBy("pos"))
    on = on.withColumn("__to", F.coalesce(nxt - 1, last_pos))
    g = on.select(*KEYS, "__first", "pos", "cpu_pct", F.explode(F.sequence(F.col("pos"), F.col("__to"))).alias("__p"))
    g = g.select(
        *KEYS,
        FIVE_MINUTES.add(F.col("__first"), F.col("__p")).alias("ts"),
        F.col("__p").alias("pos"),
        F.when(F.col("__p") == F.col("pos"), F.col("cpu_pct")).alias("cpu_pct"),
        (F.col("__p") != F.col("pos")).alias("filled"),
    )
    g = fill_linear(g, KEYS, "pos", ["cpu_pct"])
    return g.withColumn("cpu_pct", clip("cpu_pct", 0.0, 100.0))


def server_cpu_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_cpu(read_table(spark, root, "server_cpu")).select("server_id", "ts", "cpu_pct")


def server_cpu_grid(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "server_cpu")
    return cpu_grid(in_parts(clean_cpu(raw), KEYS, raw.count())).select("server_id", "ts", "cpu_pct", "filled")


def calendar_features_intraday(spark: SparkSession, root: str) -> DataFrame:
    g = server_cpu_grid(spark, root)
    return g.select("server_id", "ts", *intraday_calendar_columns("ts"))


def cluster_plan(fc: DataFrame, target: float = 0.60) -> DataFrame:
    """Mean point and q90 across servers per step, instances and scaled q90.

    ``fc`` has ``server_id, anchor, step, point, q90``.  Servers are averaged
    by step, not by time; ts counts from the earliest first forecast time.
    """
    fc = materialize(fc)
    n = fc.agg(F.count_distinct("server_id").alias("servers"), F.min(FIVE_MINUTES.add(F.col("anchor"), 1)).alias("__t0"))
    per = fc.groupBy("step").agg(F.avg("point").alias("mean_point"), F.avg("q90").alias("mean_q90"))
    j = with_constants(per, n)
    inst = cluster_instances(F.col("servers"), F.col("mean_q90"), target)
    return j.select(
        F.col("step").cast("int").alias("step"),
        FIVE_MINUTES.add(F.col("__t0"), F.col("step") - 1).alias("ts"),
        "servers",
        "mean_point",
        "mean_q90",
        inst.alias("instances"),
    ).withColumn("scaled_q90", F.least(F.col("mean_q90") * F.col("servers") / F.col("instances"), F.lit(100.0)))


def cluster_capacity_plan(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in forecast: yesterday's value as point, max of the last two days as q90."""
    g = server_cpu_grid(spark, root).withColumnRenamed("cpu_pct", "y")
    ctx = latest_context(g, KEYS, "ts", 2 * DAY_STEPS)
    band = baselines.seasonal_band(ctx, KEYS, DAY_STEPS, DAY_STEPS, 2)
    fc = band.select("server_id", "anchor", "step", "point", F.col("high").alias("q90"))
    return cluster_plan(fc).select("step", "ts", "servers", "mean_point", "mean_q90", "instances", "scaled_q90")


def savings(plan: DataFrame, steps: int = DAY_STEPS, price: float = HOURLY_PRICE, hot: float = 85.0) -> DataFrame:
    """Static fleet cost against the autoscaled plan over the first day, and hot steps."""
    d = plan.where(F.col("step") <= steps)
    return d.agg(
        F.max("servers").alias("servers"),
        (F.max("servers") * F.lit(price * 24)).alias("static_cost"),
        (F.sum("instances") * F.lit(price * 5 / 60)).alias("scaled_cost"),
        F.count(F.when(F.col("mean_q90") > hot, 1)).alias("hot_before"),
        F.count(F.when(F.col("scaled_q90") > hot, 1)).alias("hot_after"),
    ).select("servers", "static_cost", "scaled_cost", (F.col("static_cost") - F.col("scaled_cost")).alias("savings"), "hot_before", "hot_after")


def autoscale_savings(spark: SparkSession, root: str) -> DataFrame:
    return savings(cluster_capacity_plan(spark, root))


def cloud_capacity_run(spark: SparkSession, root: str, context: int = 576) -> DataFrame:
    """Grid → decile forecast (C = 576, H = 288, daily season) → cluster plan with savings."""
    g = server_cpu_grid(spark, root).withColumnRenamed("cpu_pct", "y")
    ctx = latest_context(g, KEYS, "ts", context)
    fc = forecaster.quantile_forecast(ctx, KEYS, DAY_STEPS, DAY_STEPS)
    fc = fc.select("server_id", "anchor", "step", F.least("point", F.lit(100.0)).alias("point"), F.least("q90", F.lit(100.0)).alias("q90"))
    plan = cluster_plan(fc)
    s = savings(plan)
    return with_constants(plan, s.select("static_cost", "scaled_cost", "savings"))
