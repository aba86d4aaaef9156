"""Staged tables that are rebuilt only when stale, so reruns resume cheaply."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.sources.files import is_committed, write_json_summary


def refresh_if_stale(
    spark: SparkSession,
    source: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    path: str,
    date_col: str,
    beside: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> tuple[DataFrame, dict]:
    """Rebuild the stage at ``path`` from ``source`` unless it is fresh.

    Fresh means a committed, non-empty stage whose largest ``date_col`` is at
    least the source's.  A stale stage is overwritten in full, then tables in
    ``beside`` (name → builder from the stage) are written next to it, and a
    JSON summary with row counts and paths.  Returns the stage as read back
    and the summary.
    """
    src_max = source.agg(F.max(date_col)).first()[0]
    fresh = False
    if is_committed(spark, path):
        stats = spark.read.parquet(path).agg(F.count(F.lit(1)), F.max(date_col)).first()
        fresh = stats[0] > 0 and stats[1] is not None and (src_max is None or stats[1] >= src_max)
    if not fresh:
        build(source).write.mode("overwrite").parquet(path)
    stage = spark.read.parquet(path)
    summary = {"stage_path": path, "refreshed": not fresh, "source_max_date": src_max, "stage_rows": stage.count()}
    parent = posixpath.dirname(path.rstrip("/"))
    base = posixpath.basename(path.rstrip("/"))
    for name, fn in (beside or {}).items():
        side = posixpath.join(parent, f"{base}_{name}")
        if not fresh or not is_committed(spark, side):
            fn(stage).write.mode("overwrite").parquet(side)
        summary[f"{name}_path"] = side
        summary[f"{name}_rows"] = spark.read.parquet(side).count()
    write_json_summary(spark, summary, posixpath.join(parent, f"{base}_summary.json"))
    return stage, summary
