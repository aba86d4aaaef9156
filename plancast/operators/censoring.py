"""Detection and trimming of a collapsing (censored) tail in a daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.operators.joins import with_constants


def censoring_cutoff(
    daily: DataFrame,
    keys: Sequence[str],
    ts: str,
    y: str,
    ratio: float = 0.25,
    lookback: int = 180,
    recent: int = 14,
    prior: int = 90,
    eps: float = 1e-6,
) -> DataFrame:
    """Per series: the day before the first collapse on or after ``last - lookback``.

    ``r(t) = mean(last recent days) / (mean(prior days before those) + eps)``,
    defined only when both frames are complete.  Returns ``keys, cutoff,
    trigger_day, ratio_value, last_day`` (cutoff NULL when nothing collapses).
    The series is daily and aggregated, so the frames are cheap row frames.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    rec = w.rowsBetween(-(recent - 1), 0)
    pri = w.rowsBetween(-(recent + prior - 1), -recent)
    x = daily.select(
        *keys,
        ts,
        F.avg(y).over(rec).alias("__ra"),
        F.count(y).over(rec).alias("__rn"),
        F.avg(y).over(pri).alias("__pa"),
        F.count(y).over(pri).alias("__pn"),
        F.max(ts).over(Window.partitionBy(*keys)).alias("last_day"),
    )
    r = F.when((F.col("__rn") == recent) & (F.col("__pn") == prior), F.col("__ra") / (F.col("__pa") + F.lit(eps)))
    x = x.withColumn("__r", r)
    hit = (F.col("__r") < ratio) & (F.col(ts) >= F.date_sub(F.col("last_day"), lookback))
    return x.groupBy(*keys).agg(
        F.min(F.when(hit, F.col(ts))).alias("trigger_day"),
        F.min_by(F.when(hit, F.col("__r")), F.when(hit, F.col(ts))).alias("ratio_value"),
        F.max("last_day").alias("last_day"),
    ).select(*keys, F.date_sub("trigger_day", 1).alias("cutoff"), "trigger_day", "ratio_value", "last_day")


def trim_censored(daily: DataFrame, cutoffs: DataFrame, keys: Sequence[str], ts: str, min_rows: int = 365) -> DataFrame:
    """Drop rows after the cutoff unless fewer than ``min_rows`` would remain."""
    c = cutoffs.select(*keys, "cutoff")
    j = daily.join(c, on=list(keys), how="left") if keys else with_constants(daily, c)
    kept = F.sum(F.when(F.col(ts) <= F.col("cutoff"), 1).otherwise(0)).over(Window.partitionBy(*keys))
    j = j.withColumn("__kept", kept)
    trim = F.col("cutoff").isNotNull() & (F.col("__kept") >= min_rows)
    return j.where(~trim | (F.col(ts) <= F.col("cutoff"))).drop("cutoff", "__kept")
