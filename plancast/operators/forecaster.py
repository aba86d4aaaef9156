"""Quantile forecasts computed entirely with Spark aggregates.

The forecaster is a linear trend with seasonal intercepts fitted to each
context on its own (no separate training step): for a context of n rows,
``t = step`` and ``phase = pmod(t, m)`` (m = 1 when n < 2m),

1. per phase the means of t and y; a pooled within-phase slope b;
2. ``fit(t) = ybar[phase] + b (t - tbar[phase])`` and in-context residuals;
3. ``mean(h) = fit(h)``, ``q_k(h) = fit(h) + P_k(residual) sqrt(1 + h/n)``;
4. ``point = q50``, then deciles are made non-decreasing and floored at 0
   when the whole context is non-negative.

Scaling a context by c > 0 scales every output by c.  Spark gathers each
context by ``(keys, anchor)``, which the keys' partitioning already satisfies,
so the forecast adds no shuffle of its own; whole Arrow batches of contexts
are then fitted at once with NumPy.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

# Ship this module's Python code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECILES = [f"q{k}0" for k in range(1, 10)]
_LEVELS = [k / 10.0 for k in range(1, 10)]


def _value(setting: int | str) -> Column:
    return F.col(setting) if isinstance(setting, str) else F.lit(setting)


_FIT = StructType().add("__n", LongType()).add("__m", LongType()).add("__b", DoubleType()).add("__ymin", DoubleType())
_FIT = _FIT.add("__pct", ArrayType(DoubleType())).add("__tbar", ArrayType(DoubleType())).add("__ybar", ArrayType(DoubleType()))


@F.arrow_udf(_FIT)
def _fit(steps: pa.Array, values: pa.Array, season: pa.Array) -> pa.Array:
    """Length, season, slope, least value and residual deciles of each context, and the means of its phases.

    The contexts of a batch lie behind one another; phases without a row have null means.
    """
    n = steps.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    own = np.repeat(np.arange(len(n)), n)
    t, y = (x.flatten().to_numpy(zero_copy_only=False) for x in (steps, values))
    order = np.lexsort((t, own))
    t, y = t[order], y[order]
    m = season.to_numpy(zero_copy_only=False).astype(np.int64)
    m = np.where(n >= 2 * m, m, 1)
    first = np.append(0, np.cumsum(m))
    place = first[own] + t % m[own]
    with np.errstate(all="ignore"):
        rows = np.bincount(place, minlength=first[-1])
        tbar, ybar = (np.bincount(place, x, first[-1]) / rows for x in (t, y))
        dt = t - tbar[place]
        sxy, sxx = (np.bincount(own, dt * x, len(n)) for x in (y - ybar[place], dt))
        b = np.where(sxx > 0, sxy / sxx, 0.0)
        residual = y - (ybar[place] + b[own] * dt)
        residual = residual[np.lexsort((residual, own))]
        begin = np.append(0, np.cumsum(n))[:-1]
        at = (n - 1)[:, None] * np.array(_LEVELS)
        low, high = np.floor(at), np.ceil(at)
        below, above = (residual[begin[:, None] + x.astype(np.int64)] for x in (low, high))
        pct = np.where(below == above, below, (high - at) * below + (at - low) * above)
        pct = np.where(low == high, below, pct)
        ymin = np.fmin.reduceat(y, begin) if len(n) else b
    lists = lambda x, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), x)
    means = (lists(pa.array(x, mask=rows == 0), first) for x in (tbar, ybar))
    deciles = lists(pa.array(pct.ravel()), np.arange(len(n) + 1) * len(_LEVELS))
    return pa.StructArray.from_arrays([pa.array(n), pa.array(m), pa.array(b), pa.array(ymin), deciles, *means], _FIT.names)


def _phase_means(step: Column) -> tuple[Column, Column]:
    """Means of step and value in the phase of ``step``, null where the context has no row in it."""
    phase = F.pmod(step.cast("long"), F.col("__m")).cast("int")
    return F.get("__tbar", phase), F.get("__ybar", phase)


def context_fit(
    windows: DataFrame,
    keys: Sequence[str],
    season: int | str,
    y: str = "y",
    anchor: str = "anchor",
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Fit the trend-and-season model to every context.

    Returns (context rows with ``__t``, ``__y``, ``fit``, ``residual`` and the
    columns ``carry``; per-context slope, length, season, residual deciles and
    the means of its phases).
    """
    rows = windows.where((F.col("step") <= 0) & F.col(y).isNotNull())
    row = F.struct(F.col("step").cast("long").alias("__t"), F.col(y).cast("double").alias("__y"), *carry)
    packed = rows.groupBy(*keys, anchor).agg(F.collect_list(row).alias("__rows"))
    fit = _fit(F.col("__rows.__t"), F.col("__rows.__y"), _value(season))
    per_series = packed.withColumn("__fit", fit).select(*keys, anchor, "__rows", "__fit.*")
    ctx = per_series.select(*keys, anchor, "__m", "__b", "__tbar", "__ybar", F.inline("__rows"))
    tbar, ybar = _phase_means(F.col("__t"))
    ctx = ctx.withColumn("fit", ybar + F.col("__b") * (F.col("__t") - tbar)).withColumn("residual", F.col("__y") - F.col("fit"))
    return ctx.drop("__m", "__b", "__tbar", "__ybar"), per_series.drop("__rows")


def quantile_forecast(
    windows: DataFrame,
    keys: Sequence[str],
    horizon: int | str,
    season: int | str,
    y: str = "y",
    anchor: str = "anchor",
    constrain: bool = True,
) -> DataFrame:
    """Point, mean and nine deciles for steps ``1..H`` of every (series, anchor).

    Only context rows (``step <= 0``) are read, so future values in
    ``windows`` can never leak into a forecast.  Horizon and season may name
    key columns, so that series of different kinds share one forecast.
    """
    _, per_series = context_fit(windows, keys, season, y, anchor)
    future = per_series.withColumn("step", F.explode(F.sequence(F.lit(1), _value(horizon))))
    tbar, ybar = _phase_means(F.col("step"))
    fit = ybar + F.col("__b") * (F.col("step") - tbar)
    widen = F.sqrt(F.lit(1.0) + F.col("step") / F.col("__n"))
    qs = [(fit + F.col("__pct")[i] * widen).alias(name) for i, name in enumerate(DECILES)]
    raw = future.select(*keys, anchor, F.col("step").cast("int").alias("step"), fit.alias("mean"), *qs, "__ymin")
    out = constrain_deciles(raw, non_negative=F.col("__ymin") >= 0) if constrain else raw.withColumn("point", F.col("q50"))
    return out.select(*keys, anchor, "step", "point", "mean", *DECILES)


def constrain_deciles(fc: DataFrame, non_negative: Column | None = None) -> DataFrame:
    """Sort the nine deciles ascending, floor them (and ``mean``) at 0 where
    ``non_negative`` holds, and set ``point`` to the resulting q50."""
    arr = F.array_sort(F.array(*[F.col(c).cast("double") for c in DECILES]))
    out = fc.withColumn("__sorted", arr)
    for i, c in enumerate(DECILES):
        v = F.col("__sorted")[i]
        if non_negative is not None:
            v = F.when(non_negative, F.greatest(v, F.lit(0.0))).otherwise(v)
        out = out.withColumn(c, v)
    if non_negative is not None and "mean" in fc.columns:
        out = out.withColumn("mean", F.when(non_negative, F.greatest("mean", F.lit(0.0))).otherwise(F.col("mean")))
    return out.withColumn("point", F.col("q50")).drop("__sorted")


def forecast_table(
    packed: DataFrame,
    keys: Sequence[str],
    anchor: str,
    point_col: str,
    quantiles_col: str,
    freq,
    ts: str = "ts",
) -> DataFrame:
    """Per-series arrays to one row per series and step.

    ``point_col`` is an array of H points; ``quantiles_col`` an array of H
    arrays of 10 slots (slot 0 the mean, 1..9 the deciles).  Output has
    ``step`` 1..H, ``ts = anchor + step × freq``, point, q10/q50/q90 (slots 1,
    5, 9) and ``uncertainty_band = q90 - q10``.
    """
    z = packed.select(
        *keys,
        anchor,
        F.posexplode(F.arrays_zip(F.col(point_col).alias("p"), F.col(quantiles_col).alias("q"))).alias("__i", "__z"),
    )
    q = F.col("__z.q")
    return z.select(
        *keys,
        (F.col("__i") + 1).cast("int").alias("step"),
        freq.add(F.col(anchor), F.col("__i") + 1).alias(ts),
        F.col("__z.p").cast("double").alias("point"),
        q[1].cast("double").alias("q10"),
        q[5].cast("double").alias("q50"),
        q[9].cast("double").alias("q90"),
        (q[9] - q[1]).cast("double").alias("uncertainty_band"),
    )
