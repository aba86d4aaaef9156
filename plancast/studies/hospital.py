"""Daily census per priority: 90-day forecast and staffing for the next two weeks and holidays.

The census stand-in is the daily count of distinct orders per order priority.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.calendar import holidays_for
from plancast.functions.timegrid import DAILY
from plancast.operators import baselines, evaluation, forecaster
from plancast.operators.joins import join_on_keys
from plancast.operators.resample import distinct_per_bucket
from plancast.operators.windows import anchors_by_offset, latest_context, series_extent, split_windows
from plancast.plans import capacity
from plancast.session import materialize
from plancast.sources.tables import read_table

KEYS = ["priority"]
HORIZON = 90


def census(orders: DataFrame) -> DataFrame:
    """Distinct orders per priority and day on each priority's own daily grid, gaps 0."""
    o = orders.select(F.col("o_orderpriority").alias("priority"), "o_orderkey", "o_orderdate")
    d = distinct_per_bucket(o, KEYS, "o_orderdate", "o_orderkey", DAILY, bucket="ts", out="y")
    return d.withColumn("y", F.col("y").cast("double"))


def daily_census(spark: SparkSession, root: str) -> DataFrame:
    """The census, checkpointed: forecasts, extents and the holiday calendar's
    year span all read it, and the orders table is scanned once."""
    return materialize(census(read_table(spark, root, "orders")))


def staffing_views(spark: SparkSession, fc: DataFrame, series: DataFrame, next_days: int = 14) -> DataFrame:
    """'next_14_days' rows for steps 1..14 and 'holiday' rows for forecast days that are
    holidays of the calendar over the census years plus the next year."""
    plan = capacity.staffing(fc)
    cal = holidays_for(spark, series, "ts").select("date")
    nxt = plan.where(F.col("step") <= next_days).withColumn("view", F.lit("next_14_days"))
    hol = plan.join(F.broadcast(cal), on="date", how="left_semi").withColumn("view", F.lit("holiday"))
    return nxt.unionByName(hol).select("priority", "view", "date", "point", "q90", "doctors", "nurses", "beds")


def hospital_staffing_plan(spark: SparkSession, root: str) -> DataFrame:
    s = daily_census(spark, root)
    ctx = latest_context(s, KEYS, "ts", 28)
    band = baselines.seasonal_band(ctx, KEYS, HORIZON, 7, 4)
    fc = band.select("priority", "step", F.date_add("anchor", F.col("step")).alias("date"), "point", F.col("high").alias("q90"))
    return staffing_views(spark, fc, s)


def hospital_staffing_run(spark: SparkSession, root: str, context: int = 365) -> DataFrame:
    """Census → decile forecast (C = 365, H = 90) → staffing views, with the past error on holidays.

    ``holiday_mae`` is the mean absolute error of the seasonal baseline over the holidays of all
    backtest windows of a priority; null where the history is too short for a backtest.
    """
    s = daily_census(spark, root)
    ctx = latest_context(s, KEYS, "ts", context)
    fc = forecaster.quantile_forecast(ctx, KEYS, HORIZON, 7).withColumn("date", F.date_add("anchor", F.col("step")))
    past = holiday_errors(spark, s).groupBy(*KEYS).agg((F.sum(F.col("mae") * F.col("n")) / F.sum("n")).alias("holiday_mae"))
    return join_on_keys(staffing_views(spark, fc, s), past, KEYS, "left")


def holiday_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-naive error on holiday dates per priority and anchor."""
    return holiday_errors(spark, daily_census(spark, root))


def holiday_errors(spark: SparkSession, s: DataFrame, offsets=(300, 240, 180, 120, 90), context: int = 365) -> DataFrame:
    anchors = anchors_by_offset(series_extent(s, KEYS, "ts"), KEYS, offsets, context, HORIZON, DAILY).where("valid")
    windows = split_windows(s, anchors, KEYS, "ts", "y", context, HORIZON, DAILY)
    fc = baselines.seasonal_naive(windows, KEYS, HORIZON, 7)
    scored = evaluation.attach_actuals(fc, windows, KEYS).withColumn("date", F.date_add("anchor", F.col("step")))
    cal = holidays_for(spark, s, "ts").select("date")
    hol = scored.join(F.broadcast(cal), on="date", how="left_semi")
    ae = F.abs(F.col("point") - F.col("actual"))
    return hol.groupBy(*KEYS, "anchor").agg(
        F.count(F.lit(1)).alias("n"), F.avg(ae).alias("mae"),
        (F.sum(ae) / (F.sum(F.abs("actual")) + F.lit(evaluation.WMAPE_EPS))).alias("wmape"),
    )
