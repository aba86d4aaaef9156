"""Run lengths and gaps-and-islands over ordered flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_length(df: DataFrame, keys: Sequence[str], order: str, flag: str, out: str) -> DataFrame:
    """1-based position of each row within its current run of equal ``flag`` values.

    A run starts where the flag differs from the previous row; false runs are
    counted too.  The run start is carried forward with a running ``max``.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    starts = F.when(F.lag(flag).over(w).isNull() | (F.lag(flag).over(w) != F.col(flag)), rn)
    return (
        df.withColumn("__rn", rn)
        .withColumn("__start", starts)
        .withColumn("__start", F.max("__start").over(running))
        .withColumn(out, (F.col("__rn") - F.col("__start") + 1).cast("int"))
        .drop("__rn", "__start")
    )


def true_intervals(df: DataFrame, keys: Sequence[str], order: str, flag: str) -> DataFrame:
    """Collapse each maximal run of consecutive true ``flag`` rows to one group id.

    Adds ``run_id`` (constant within a run, NULL on false rows); group by
    ``(keys, run_id)`` to get each interval.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.coalesce(F.lag(flag).over(w) != F.col(flag), F.lit(True)).cast("int")
    return df.withColumn("__chg", change).withColumn("__grp", F.sum("__chg").over(running)).withColumn(
        "run_id", F.when(F.col(flag), F.col("__grp"))
    ).drop("__chg", "__grp")
