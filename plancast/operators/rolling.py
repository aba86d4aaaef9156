"""Backtests of series that differ in context, horizon and season, in one pass.

Each row carries its series' settings in the columns ``context``, ``horizon``, ``season`` and ``offsets``, so that
hourly, daily and monthly series share one set of windows, one forecast and one scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.operators.forecaster import quantile_forecast
from plancast.operators.joins import join_on_keys

SETTINGS = ["horizon", "season"]


def numbered(series: DataFrame, keys: Sequence[str], ts: str = "ts", y: str = "y") -> DataFrame:
    """Adds each row's position ``pos`` (from 0) and its series' length ``n``; series with a null value are left out."""
    own = Window.partitionBy(*keys)
    rows = series.withColumn("pos", F.row_number().over(own.orderBy(ts)) - 1).withColumn("n", F.count(F.lit(1)).over(own))
    return rows.withColumn("__valued", F.count(y).over(own)).where(F.col("__valued") == F.col("n")).drop("__valued")


def offset_windows(rows: DataFrame) -> DataFrame:
    """Context (``step`` <= 0) and future rows of every anchor that lies ``offset`` rows before its series' end.

    An anchor counts only if the series holds its whole context and future.  Every row picks the anchors that it
    belongs to, so nothing is joined.
    """
    end = lambda offset: F.col("n") - 1 - offset
    start = lambda offset: end(offset) - F.col("context") + 1

    def holds(offset):
        valid = (start(offset) >= 0) & (end(offset) + F.col("horizon") < F.col("n"))
        return valid & (F.col("pos") >= start(offset)) & (F.col("pos") <= end(offset) + F.col("horizon"))

    picked = rows.withColumn("offset", F.explode(F.filter("offsets", holds)))
    return picked.withColumn("step", (F.col("pos") - end(F.col("offset"))).cast("int")).drop("pos", "n", "offsets")


def forecast_windows(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The future rows of ``offset_windows`` with the forecasts that their contexts allow.

    Adds to ``keys``, settings, ``offset``, ``anchor_ts`` and ``step``: the ``actual`` value, ``naive`` (the last
    context value), ``seasonal`` (the last season, repeated), and ``model`` with its ``q90``.
    """
    per = [*keys, *SETTINGS, "offset"]
    step, season, value = F.col("step"), F.col("season"), F.struct("step", "y")
    packed = windows.groupBy(*per).agg(
        F.max(F.when(step == 0, F.col("ts"))).alias("anchor_ts"),
        F.max(F.when(step == 0, F.col("y"))).alias("naive"),
        F.array_sort(F.collect_list(F.when((step <= 0) & (step > -season), value))).alias("__last"),
        F.array_sort(F.collect_list(F.when(step >= 1, value))).alias("__future"),
    )
    rows = packed.select(*per, "anchor_ts", "naive", "__last", F.inline("__future")).withColumnRenamed("y", "actual")
    rows = rows.withColumn("seasonal", F.col("__last")[((step - 1) % season).cast("int")]["y"]).drop("__last")
    model = quantile_forecast(windows, [*keys, *SETTINGS], "horizon", "season", anchor="offset")
    return join_on_keys(rows, model.select(*per, "step", F.col("point").alias("model"), "q90"), [*per, "step"])
