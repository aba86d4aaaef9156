"""Upsert of streamed sales lines into the staged daily table, idempotent by line id.

Repeated line ids are dropped by the stream itself (``dropDuplicates`` on
``id``): the ids seen so far live in the streaming state store, hashed over
the executors and versioned with the query's checkpoint, so a micro-batch
looks up only its own ids and a replayed batch sees exactly the state it
saw the first time.  Each micro-batch writes its per-key cleaned
quantities and flags as a delta partition (replaced on replay); the staged
table is the sum of all deltas per (store, item, date) - a merge on read -
so batching, stops and restarts never change it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.cleaning import clean_quantity, truthy
from plancast.session import in_parts
from plancast.streaming.common import file_stream, run_available, write_batch_partition

KEYS = ["store_nbr", "item_nbr", "date"]
DELTA_SCHEMA = "store_nbr BIGINT, item_nbr BIGINT, date DATE, unit_sales DOUBLE, onpromotion BOOLEAN, batch BIGINT"


def apply_batch(lines: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch of new lines as its delta partition."""
    delta = lines.groupBy(*KEYS).agg(
        F.sum(clean_quantity("unit_sales")).alias("unit_sales"), F.bool_or(truthy("onpromotion")).alias("onpromotion")
    )
    write_batch_partition(delta, posixpath.join(root, "deltas"), batch_id)


def staged_table(spark: SparkSession, root: str) -> DataFrame:
    """The staged daily table: all deltas merged per (store, item, date)."""
    d = spark.read.schema(DELTA_SCHEMA).parquet(posixpath.join(root, "deltas"))
    return in_parts(d, KEYS, d.count()).groupBy(*KEYS).agg(F.sum("unit_sales").alias("unit_sales"), F.bool_or("onpromotion").alias("onpromotion"))


def run_sales_upsert(
    spark: SparkSession,
    source_folder: str,
    schema: str,
    state_root: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Process every available file of ``source_folder`` and return the staged table."""
    stream = file_stream(spark, source_folder, schema, pattern, max_files)
    fresh = stream.dropDuplicates(["id"])
    writer = fresh.writeStream.foreachBatch(lambda df, bid: apply_batch(df, state_root, bid))
    run_available(writer, posixpath.join(state_root, "_checkpoint"))
    return staged_table(spark, state_root)
