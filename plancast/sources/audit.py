"""Table checks: each required table exists, is non-empty and meets its row floor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.sources.files import is_committed


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def audit_tables(spark: SparkSession, expectations: Sequence[tuple[str, str, int]]) -> DataFrame:
    """One row per ``(table_name, path, min_rows)`` plus a ``TOTAL`` row.

    A table passes when it is present and has at least ``max(min_rows, 1)``
    rows.  Counts come from the Parquet footers via ``count()``; a missing
    table counts 0 rows.
    """
    rows = []
    for name, path, floor in expectations:
        present = path_exists(spark, path) and (not path.endswith("/") or is_committed(spark, path))
        n = spark.read.parquet(path).count() if present else 0
        rows.append((name, int(n), int(floor), bool(present)))
    df = spark.createDataFrame(rows, "table_name STRING, rows BIGINT, min_rows BIGINT, present BOOLEAN")
    df = df.withColumn(
        "status", F.when(F.col("present") & (F.col("rows") >= F.greatest(F.col("min_rows"), F.lit(1))), "PASS").otherwise("FAIL")
    )
    total = df.agg(
        F.lit("TOTAL").alias("table_name"),
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("min_rows"),
        F.bool_and("present").alias("present"),
        F.when(F.bool_and(F.col("status") == "PASS"), "PASS").otherwise("FAIL").alias("status"),
    )
    return df.unionByName(total)
