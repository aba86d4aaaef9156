"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stream(spark: SparkSession, folder: str, schema: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>``, replacing it on replay."""
    out = posixpath.join(path, f"batch={batch_id}")
    df.write.mode("overwrite").parquet(out)


def batches_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of all earlier batches (empty when none were written yet)."""
    try:
        df = spark.read.schema(schema).parquet(path)
        return df.where(F.col("batch") < batch_id).drop("batch")
    except Exception as err:  # the table does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
