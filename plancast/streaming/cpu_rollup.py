"""Rolling 5-minute CPU means per server from a stream of readings.

Readings are averaged per bucket in the stream's state.  A bucket is appended to the rollup table once, when the
watermark passes its end, and never changes.  When a bounded input has ended, a closing mark moves the watermark past
the last reading, so that the buckets that are still open are appended as well and their state is released.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.cleaning import clip, usable
from plancast.functions.timegrid import instant_to_ntz, ntz_to_instant
from plancast.streaming.common import file_stream, run_available

MARKS = "server_id STRING, ts TIMESTAMP_NTZ, cpu_pct DOUBLE"
ROLLUP = "server_id STRING, bucket TIMESTAMP_NTZ, readings BIGINT, cpu_mean DOUBLE"


def rollup_stream(readings: DataFrame, lateness: str, bucket: str = "5 minutes") -> DataFrame:
    """Watermarked 5-minute windows; NTZ times are handled as UTC instants."""
    valid = readings.where(usable("cpu_pct")).withColumn("__event", ntz_to_instant("ts")).withWatermark("__event", lateness)
    return valid.groupBy("server_id", F.window("__event", bucket).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("cpu_pct").alias("__mean")
    ).select(
        "server_id", instant_to_ntz(F.col("w.start")).alias("bucket"), "readings", clip("__mean", 0.0, 100.0).alias("cpu_mean")
    )


def run_cpu_rollup(
    spark: SparkSession,
    source_folder: str,
    schema: str,
    state_root: str,
    pattern: str = "*.parquet",
    lateness: str = "36500 days",
    close: bool = True,
) -> DataFrame:
    """Process every available reading file and return the rollup table.

    ``lateness`` is the watermark delay; the default accepts any late reading until the input has ended.  With
    ``close`` the input counts as ended: open buckets are appended, and readings that reach them later are too late.
    Without it they stay open for the next run.
    """
    out, marks = posixpath.join(state_root, "buckets"), posixpath.join(state_root, "closing")
    spark.createDataFrame([], MARKS).write.mode("append").parquet(marks)
    arriving = file_stream(spark, source_folder, schema, pattern).select("server_id", "ts", "cpu_pct")
    buckets = rollup_stream(arriving.unionByName(file_stream(spark, marks, MARKS)), lateness)
    writer = buckets.writeStream.outputMode("append").format("parquet").option("path", out)
    run_available(writer, posixpath.join(state_root, "_checkpoint"))
    if close:
        readings = spark.read.schema(schema).option("pathGlobFilter", pattern).parquet(source_folder).where(usable("cpu_pct"))
        # The mark's own bucket lies so far ahead that it is never appended.
        end = readings.agg(F.max("ts").alias("ts")).where("ts IS NOT NULL").withColumn("ts", F.expr(f"ts + INTERVAL {lateness} + INTERVAL 5 minutes"))
        end.select(F.lit("").alias("server_id"), "ts", F.lit(0.0).alias("cpu_pct")).write.mode("append").parquet(marks)
        run_available(writer, posixpath.join(state_root, "_checkpoint"))
    return spark.read.schema(ROLLUP).parquet(out)
