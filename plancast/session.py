"""Session settings and the shared folder used for checkpoints and staged tables."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package is written for.  AQE re-plans joins and
# partition counts at run time, and splits skewed join partitions.  Streaming
# state (such as the line ids a stream has applied) lives in RocksDB on the
# executors' disks rather than in their heaps, with changelog checkpoints.
# Checkpoint files of intermediate tables are removed by Spark's cleaner once
# nothing refers to them, so repeated runs do not fill the shared folder.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "plancast",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the session does not name one yet;
    on a cluster the shared folder comes from ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not _checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The context's checkpoint directory, set from ``spark.checkpoint.dir`` if needed."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir()
    return None


def _durable_root(spark: SparkSession) -> str | None:
    """The configured shared folder itself, stable across sessions.

    The context's checkpoint directory is a fresh sub-folder per session, so
    state that must survive a restart (staged tables, stream checkpoints)
    lives beside it, under the folder the cluster named.
    """
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    current = _checkpoint_dir(spark)
    return posixpath.dirname(current.rstrip("/")) if current else None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared folder (``spark.checkpoint.dir``).

    Staged tables, reports and streaming checkpoints live there so that they
    survive the loss of any executor and a restart of the job.
    """
    root = _durable_root(spark)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return posixpath.join(root, "plancast", *parts)


def materialize(df):
    """Cut the lineage of a table that several later steps reuse.

    The rows are written to the shared checkpoint folder (a reliable
    checkpoint), so a lost executor never forces a recomputation from the
    raw tables.
    """
    return df.checkpoint(eager=True)


def stored(rows: DataFrame) -> DataFrame:
    """Writes rows to the shared folder and reads them back: for texts and long tables, which a checkpoint keeps uncompressed."""
    path = shared_dir(rows.sparkSession, "rows", uuid.uuid4().hex)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


#: Table rows whose series one task holds.
PART_ROWS = 200_000


def in_parts(rows: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """``rows`` dealt by ``keys`` into a number of parts that grows with ``total``, the rows of the table behind them.

    Narrow rows compress so well that adaptive execution joins their shuffle partitions into a few, whose sorts and
    windows then take more memory the longer the table is.  A stated number of parts is left as it is.
    """
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // PART_ROWS)), *keys)
