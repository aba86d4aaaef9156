"""Forecast origins and backtest windows.

The Windows table contract is ``(keys…, anchor, step, ts, y)``: context rows
have ``step <= 0`` (the anchor is step 0) and future rows ``1..H``.  Series
given to these operators are regular grids, so a position maps to a time by
``first + pos × step`` and no lookup join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.timegrid import Freq


def _kw(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def series_extent(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Per series: ``n`` rows, ``first_ts`` and ``last_ts``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )


def latest_context(
    df: DataFrame, keys: Sequence[str], ts: str, context: int, anchor: str = "anchor"
) -> DataFrame:
    """The last ``context`` rows of each series with ``step`` 0 at its last row.

    Adds ``anchor`` (the series' last ``ts``) and ``step`` (0, -1, ...).  The
    rank filter is planned as a per-partition group limit.
    """
    desc = _kw(keys).orderBy(F.col(ts).desc())
    return (
        df.withColumn("__rn", F.row_number().over(desc))
        .where(F.col("__rn") <= context)
        .withColumn(anchor, F.max(ts).over(_kw(keys)))
        .withColumn("step", (F.lit(1) - F.col("__rn")).cast("int"))
        .drop("__rn")
    )


def anchors_by_offset(
    extent: DataFrame,
    keys: Sequence[str],
    offsets: Sequence[int],
    context: int,
    horizon: int,
    freq: Freq,
    anchor: str = "anchor",
) -> DataFrame:
    """Backtest anchors at fixed offsets from each series' end, rejected ones kept.

    ``extent`` has ``keys, n, first_ts``.  Anchor position ``e = n - 1 - offset``;
    valid when ``e - C + 1 >= 0`` and ``e + H < n``.  ``reason`` is
    ``short_context`` or ``no_future`` for rejected anchors.
    """
    offs = F.array(*[F.lit(int(o)) for o in offsets])
    e = F.col("n") - 1 - F.col("offset")
    short = e - context + 1 < 0
    no_future = e + horizon >= F.col("n")
    return extent.select(*keys, "n", "first_ts", F.explode(offs).alias("offset")).select(
        *keys,
        F.col("offset").cast("int").alias("offset"),
        e.cast("int").alias("anchor_pos"),
        F.when(e >= 0, freq.add(F.col("first_ts"), e)).alias(anchor),
        (~short & ~no_future).alias("valid"),
        F.when(short, F.lit("short_context")).when(no_future, F.lit("no_future")).alias("reason"),
    )


def anchors_by_stride(
    extent: DataFrame,
    keys: Sequence[str],
    count: int,
    stride: int,
    context: int,
    horizon: int,
    freq: Freq,
    anchor: str = "anchor",
) -> DataFrame:
    """Rolling-origin anchors: context starts at ``n - C - H - i × stride`` for ``i < count``.

    Only starts ``>= 0`` are kept; ``anchor_pos`` is the last context position.
    """
    s = F.col("n") - context - horizon - F.col("i") * stride
    return (
        extent.select(*keys, "n", "first_ts", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("i"))
        .where(s >= 0)
        .select(
            *keys,
            F.col("i").cast("int").alias("i"),
            s.cast("int").alias("context_start"),
            (s + context - 1).cast("int").alias("anchor_pos"),
            freq.add(F.col("first_ts"), s + context - 1).alias(anchor),
        )
    )


def split_windows(
    series: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    ts: str,
    y: str,
    context: int,
    horizon: int,
    freq: Freq,
    anchor: str = "anchor",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Context and future rows for every series and anchor.

    An equi-join on the keys with a range condition on the step.  Anchors per
    series are few, so each series row meets only a handful of anchors; the
    anchor table is broadcast by AQE only when its measured size allows.
    """
    a = anchors.select(*[F.col(k).alias(f"__a_{k}") for k in keys], F.col(anchor).alias("__anchor"))
    lo = freq.add(F.col("__anchor"), -(context - 1))
    hi = freq.add(F.col("__anchor"), horizon)
    cond = [F.col(k).eqNullSafe(F.col(f"__a_{k}")) for k in keys] + [F.col(ts) >= lo, F.col(ts) <= hi]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    # With no keys there is one series and a handful of anchors: broadcast them.
    joined = series.join(a if keys else F.broadcast(a), on=cond_all, how="inner")
    return joined.select(
        *keys,
        F.col("__anchor").alias(anchor),
        freq.diff(F.col("__anchor"), F.col(ts)).cast("int").alias("step"),
        F.col(ts),
        F.col(y),
        *extra,
    )
