"""Per-series statistics, packing, wide reshaping and KPI tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_stats(df: DataFrame, keys: Sequence[str], ts: str, y: str, mean_n: int = 14, sum_n: int = 7) -> DataFrame:
    """Trailing mean of the last ``mean_n`` rows, sum and max of the last ``sum_n``,
    last value and median of all rows, per series."""
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(ts).desc()))
    x = df.withColumn("__rn", rn)
    return x.groupBy(*keys).agg(
        F.max(ts).alias("last_date"),
        F.avg(F.when(F.col("__rn") <= mean_n, F.col(y))).alias(f"mean{mean_n}"),
        F.sum(F.when(F.col("__rn") <= sum_n, F.col(y))).alias(f"sum{sum_n}"),
        F.max(F.when(F.col("__rn") <= sum_n, F.col(y))).alias(f"max{sum_n}"),
        F.max_by(y, ts).alias("last_value"),
        F.median(y).alias("median_all"),
    )


def pack_series(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """One row per series with time-ordered lists of ``ts`` and ``cols``.

    ``collect_list`` order is not guaranteed, so the structs are sorted by
    time inside the array.  A series is bounded by its time span.
    """
    s = F.sort_array(F.collect_list(F.struct(F.col(ts).alias("__t"), *[F.col(c).alias(c) for c in cols])))
    packed = df.groupBy(*keys).agg(s.alias("__s"))
    return packed.select(
        *keys,
        F.size("__s").cast("int").alias("n"),
        F.col("__s")[0]["__t"].alias("first_" + ts if ts != "date" else "first_date"),
        F.element_at("__s", -1)["__t"].alias("last_" + ts if ts != "date" else "last_date"),
        F.col("__s.__t").alias(ts + "s" if ts != "date" else "dates"),
        *[F.col(f"__s.{c}").alias(c) for c in cols],
    )


def kpi_table(df: DataFrame, keys: Sequence[str], metrics: Sequence[tuple[str, Column]]) -> DataFrame:
    """Aggregate named metrics per key and return ``(keys…, metric, value)`` rows as doubles."""
    agg = df.groupBy(*keys).agg(*[c.cast("double").alias(name) for name, c in metrics])
    return agg.unpivot(list(keys), [name for name, _ in metrics], "metric", "value")


def to_wide(df: DataFrame, index: str, column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Pivot ``index`` × ``column``; pass ``values`` to skip the distinct-values job."""
    g = df.groupBy(index)
    p = g.pivot(column, list(values)) if values is not None else g.pivot(column)
    return p.agg(F.first(value)).orderBy(index)
