"""Regular grids and gap filling (no joins: gaps are generated from each row's successor)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.operators.joins import with_constants

from plancast.functions.timegrid import Freq


def _keys_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def regular_grid(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    freq: Freq,
    *,
    span: str = "own",
    filled_col: str | None = "filled",
) -> DataFrame:
    """Add a row for every missing step of each series.

    ``df`` is unique on ``(keys, ts)`` with ``ts`` on the series' step.  With
    ``span='own'`` each series runs from its first to its last row; with
    ``span='shared'`` every series runs from the overall first to the overall
    last ``ts``, with ``span='open'`` from its own first to the overall last.  Added rows carry NULL in every other column and
    ``filled_col`` = true.

    Each observed row emits itself and the missing steps up to its successor,
    so the grid needs no join and stays in the keys' partitioning.
    """
    order = _keys_window(keys).orderBy(ts)
    nxt = F.lead(ts).over(order)
    prv = F.lag(ts).over(order)
    gap_after = F.coalesce(freq.diff(F.col(ts), nxt) - 1, F.lit(0))
    lo = F.lit(0)
    hi = gap_after
    work = df
    if span in ("shared", "open"):
        bounds = df.agg(F.min(ts).alias("__lo"), F.max(ts).alias("__hi"))
        work = with_constants(df, bounds)
        if span == "shared":
            lo = F.when(prv.isNull(), -freq.diff(F.col("__lo"), F.col(ts))).otherwise(F.lit(0))
        hi = F.when(nxt.isNull(), freq.diff(F.col(ts), F.col("__hi"))).otherwise(gap_after)
    elif span != "own":
        raise ValueError(f"unknown span {span!r}")
    others = [c for c in df.columns if c not in set(keys) | {ts}]
    bounded = work.select(
        *keys, F.col(ts), *others, lo.cast("long").alias("__a"), hi.cast("long").alias("__b")
    )
    exploded = bounded.select(
        *keys, F.col(ts), *others, F.explode(F.sequence("__a", "__b")).alias("__k")
    )
    cols: list[Column] = [F.col(k) for k in keys]
    cols.append(freq.add(F.col(ts), F.col("__k")).alias(ts))
    for c in others:
        cols.append(F.when(F.col("__k") == 0, F.col(c)).alias(c))
    if filled_col:
        cols.append((F.col("__k") != 0).alias(filled_col))
    return exploded.select(*cols)


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL (and NaN in numeric columns) with a constant per column."""
    out = df
    for c, v in values.items():
        expr = F.col(c)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            expr = F.when(F.isnan(expr), F.lit(None)).otherwise(expr)
        out = out.withColumn(c, F.coalesce(expr, F.lit(v)))
    return out


def carry_values(keys: Sequence[str], order: str, col: str) -> tuple[Column, Column]:
    """(previous non-null, next non-null) value of ``col`` within each series.

    The backward value uses a reversed running frame rather than a frame ending
    at UNBOUNDED FOLLOWING, which would be quadratic in the series length.
    """
    fwd = _keys_window(keys).orderBy(F.col(order).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bwd = _keys_window(keys).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.last(col, ignorenulls=True).over(fwd), F.last(col, ignorenulls=True).over(bwd)


def fill_carry(
    df: DataFrame, keys: Sequence[str], order: str, col: str, fallback: Column | None = None
) -> DataFrame:
    """Forward fill, then backward fill, then ``fallback``."""
    prev_v, next_v = carry_values(keys, order, col)
    parts = [F.col(col), prev_v, next_v]
    if fallback is not None:
        parts.append(fallback)
    return df.withColumn(col, F.coalesce(*parts))


def fill_linear(
    df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str]
) -> DataFrame:
    """Linear interpolation by grid position, per column.

    Inner gaps interpolate between the nearest non-null neighbours; leading
    and trailing gaps take the nearest value; an all-null column stays NULL.
    """
    fwd = _keys_window(keys).orderBy(F.col(pos).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bwd = _keys_window(keys).orderBy(F.col(pos).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = df
    for c in cols:
        point = F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))
        out = out.withColumn(f"__prev_{c}", F.last(point, ignorenulls=True).over(fwd)).withColumn(
            f"__next_{c}", F.last(point, ignorenulls=True).over(bwd)
        )
    for c in cols:
        p, n = F.col(f"__prev_{c}"), F.col(f"__next_{c}")
        span = (n["p"] - p["p"]).cast("double")
        inner = p["v"] + (n["v"] - p["v"]) * (F.col(pos) - p["p"]).cast("double") / span
        out = out.withColumn(
            c,
            F.coalesce(
                F.col(c),
                F.when(p.isNotNull() & n.isNotNull(), inner),
                p["v"],
                n["v"],
            ),
        ).drop(f"__prev_{c}", f"__next_{c}")
    return out


def step_positions(df: DataFrame, keys: Sequence[str], ts: str, freq: Freq, pos: str = "pos") -> DataFrame:
    """Integer step position of each row from its series' first ``ts`` (0-based)."""
    first = F.min(ts).over(_keys_window(keys))
    return df.withColumn(pos, freq.diff(first, F.col(ts)))
