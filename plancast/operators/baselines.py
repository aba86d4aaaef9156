"""Naive forecasts computed from context rows without joins.

Each context row emits the future steps it forecasts (``explode`` of a step
sequence), so a forecast never leaves the series' partition.  Inputs follow
the Windows contract ``(keys…, anchor, step, y)``; outputs have
``(keys…, anchor, step, point, …)`` for steps ``1..H``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _context(windows: DataFrame, keys: Sequence[str], anchor: str) -> DataFrame:
    ctx = windows.where(F.col("step") <= 0)
    return ctx.withColumn(
        "__n_ctx", F.count(F.lit(1)).over(Window.partitionBy(*keys, anchor))
    )


def naive(windows: DataFrame, keys: Sequence[str], horizon: int, y: str = "y", anchor: str = "anchor") -> DataFrame:
    """Repeat the anchor's value for steps ``1..H``."""
    return windows.where(F.col("step") == 0).select(
        *keys,
        anchor,
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        F.col(y).cast("double").alias("point"),
    )


def seasonal_naive(
    windows: DataFrame,
    keys: Sequence[str],
    horizon: int,
    season: int,
    y: str = "y",
    anchor: str = "anchor",
) -> DataFrame:
    """Tile the last ``season`` context values over steps ``1..H``.

    Step h takes context step ``((h - 1) mod m) - m + 1``.  A context shorter
    than m falls back to the naive forecast.  Unlike ``lag(m)`` this never
    reads a future value when ``h > m``.
    """
    return seasonal_band(windows, keys, horizon, season, 1, y=y, anchor=anchor).select(
        *keys, anchor, "step", "point"
    )


def seasonal_band(
    windows: DataFrame,
    keys: Sequence[str],
    horizon: int,
    season: int,
    seasons: int,
    y: str = "y",
    anchor: str = "anchor",
) -> DataFrame:
    """Seasonal-naive point plus the spread of the last ``seasons`` same-phase values.

    For step h the same-phase context steps are ``((h - 1) mod m) - m·k + 1``
    for ``k = 1..seasons``; ``point`` is the latest of them, ``low`` and
    ``high`` their minimum and maximum, ``phase_values`` their count (absent
    ones skipped).  Contexts shorter than m use the naive value for all three.
    """
    m = season
    ctx = _context(windows, keys, anchor).where(F.col("step") > -m * seasons)
    first_h = F.pmod(F.col("step") - 1, F.lit(m)) + 1
    # One pass over the contexts: a union of long and short ones would compute them twice.
    steps = F.when(F.col("__n_ctx") >= m, F.sequence(first_h, F.greatest(first_h, F.lit(horizon)), F.lit(m))).when(
        F.col("step") == 0, F.sequence(F.lit(1), F.lit(horizon))
    )
    sources = ctx.select(
        *keys, anchor, F.col("step").alias("__src"), F.col(y).cast("double").alias("__v"), F.explode(steps).alias("step")
    ).where(F.col("step") <= horizon)
    return sources.groupBy(*keys, anchor, "step").agg(
        F.max_by("__v", "__src").alias("point"),
        F.min("__v").alias("low"),
        F.max("__v").alias("high"),
        F.count("__v").alias("phase_values"),
    )


def drift(
    windows: DataFrame,
    keys: Sequence[str],
    horizon: int,
    y: str = "y",
    anchor: str = "anchor",
    floor_zero: bool = False,
) -> DataFrame:
    """Straight line through the first and last context values, extended H steps."""
    ctx = windows.where(F.col("step") <= 0)
    ends = ctx.groupBy(*keys, anchor).agg(
        F.max_by(y, "step").alias("__last"),
        F.min_by(y, "step").alias("__first"),
        F.min("step").alias("__start"),
    )
    slope = F.when(F.col("__start") < 0, (F.col("__last") - F.col("__first")) / (-F.col("__start"))).otherwise(
        F.lit(0.0)
    )
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    out = ends.select(*keys, anchor, F.col("__last"), slope.alias("__slope"), h)
    point = F.col("__last") + F.col("step") * F.col("__slope")
    if floor_zero:
        point = F.greatest(point, F.lit(0.0))
    return out.select(*keys, anchor, "step", point.cast("double").alias("point"))


def context_mean(
    windows: DataFrame,
    keys: Sequence[str],
    horizon: int,
    y: str = "y",
    anchor: str = "anchor",
    last_n: int | None = None,
) -> DataFrame:
    """Mean of the last ``last_n`` context values (all if None) for every step."""
    ctx = windows.where(F.col("step") <= 0)
    if last_n is not None:
        ctx = ctx.where(F.col("step") > -last_n)
    return ctx.groupBy(*keys, anchor).agg(F.avg(y).alias("point")).select(
        *keys, anchor, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "point"
    )
