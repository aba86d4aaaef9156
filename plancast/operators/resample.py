"""Bucketed aggregation of event rows onto a clock-aligned step.

Aggregates run as partial (map-side) then final aggregation, so a hot key or
bucket never ships its raw rows through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.timegrid import Freq
from plancast.operators.grid import regular_grid


def resample(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    freq: Freq,
    aggs: Sequence[Column],
    bucket: str = "ts",
) -> DataFrame:
    """One row per (keys, left-closed, left-labelled bucket) with the given aggregates.

    Rows without a timestamp belong to no bucket and are left out.
    """
    return df.where(F.col(ts).isNotNull()).groupBy(*keys, freq.floor(ts).alias(bucket)).agg(*aggs)


def resample_filled(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    freq: Freq,
    aggs: Sequence[Column],
    zero_cols: Sequence[str] = (),
    bucket: str = "ts",
    span: str = "own",
) -> DataFrame:
    """``resample`` plus empty buckets; ``zero_cols`` are 0 in empty buckets, others NULL."""
    r = resample(df, keys, ts, freq, aggs, bucket)
    g = regular_grid(r, keys, bucket, freq, span=span, filled_col=None)
    for c in zero_cols:
        g = g.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return g


def event_rate(df: DataFrame, keys: Sequence[str], ts: str, flag: Column, freq: Freq, bucket: str = "ts") -> DataFrame:
    """Per bucket: events, flagged events and ``flagged / max(events, 1)``; empty buckets 0."""
    r = resample_filled(
        df,
        keys,
        ts,
        freq,
        [F.count(F.lit(1)).alias("transactions"), F.sum(F.when(flag, 1).otherwise(0)).cast("long").alias("flagged")],
        zero_cols=("transactions", "flagged"),
        bucket=bucket,
    )
    return r.withColumn("rate", F.col("flagged") / F.greatest(F.col("transactions"), F.lit(1)))


def distinct_per_bucket(df: DataFrame, keys: Sequence[str], ts: str, id_col: str, freq: Freq, bucket: str, out: str, approx_rsd: float | None = None) -> DataFrame:
    """Distinct ids per bucket, exact or HyperLogLog++ with relative error ``approx_rsd``."""
    agg = F.count_distinct(id_col) if approx_rsd is None else F.approx_count_distinct(id_col, rsd=approx_rsd)
    return resample_filled(df, keys, ts, freq, [agg.alias(out)], zero_cols=(out,), bucket=bucket)


def asof_values(
    frame: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    lookup: str,
    ts: str,
    value: str,
    out: str,
) -> DataFrame:
    """As-of join: for each ``frame`` row, the latest ``series`` value at or before ``lookup``.

    Frame rows and observations are unioned and sorted within each key, and a
    running ``last(..., ignorenulls)`` carries the latest observation forward,
    so no range join or per-row search is needed.  Frame rows travel as one
    struct column and come back unchanged.
    """
    row_type = frame.schema
    obs = series.select(
        *keys,
        F.col(ts).alias("__t"),
        F.col(value).cast("double").alias("__v"),
        F.lit(0).alias("__frame"),
        F.lit(None).cast(row_type).alias("__row"),
    )
    probe = frame.select(
        *keys,
        F.col(lookup).alias("__t"),
        F.lit(None).cast("double").alias("__v"),
        F.lit(1).alias("__frame"),
        F.struct(*[F.col(c) for c in frame.columns]).alias("__row"),
    )
    w = Window.partitionBy(*keys).orderBy("__t", "__frame").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = obs.unionByName(probe).withColumn(out, F.last("__v", ignorenulls=True).over(w))
    return u.where(F.col("__frame") == 1).select("__row.*", out)
