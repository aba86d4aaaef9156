"""Tables published as a whole: readers see the old version or the new one, never a part.

A version is written into a folder of its own.  Only when it is complete does a numbered marker name it as the current
one, together with the version of the source it was built from.  A run that stops halfway leaves no marker and so
changes nothing.  Old versions stay, as a reader may still use them.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_version(spark: SparkSession, path: str) -> int | None:
    """When the table at ``path`` was last completed (milliseconds), None if it never was."""
    _, where, files = _file_system(spark, posixpath.join(path, "_SUCCESS"))
    return files.getFileStatus(where).getModificationTime() if files.exists(where) else None


def _markers(spark: SparkSession, root: str) -> list[str]:
    _, where, files = _file_system(spark, posixpath.join(root, "_current"))
    names = [s.getPath().getName() for s in files.listStatus(where)] if files.exists(where) else []
    return sorted(n for n in names if n.isdigit())


def current(spark: SparkSession, root: str) -> dict | None:
    """``path`` and ``source`` of the published version, None before the first."""
    if not (names := _markers(spark, root)):
        return None
    return json.loads(spark.read.text(posixpath.join(root, "_current", names[-1]), wholetext=True).first()[0])


def publish(table: DataFrame, root: str, source: object) -> str:
    """Writes ``table`` aside, then makes it the current version; returns its path."""
    spark = table.sparkSession
    path = posixpath.join(root, f"version-{uuid.uuid4().hex}")
    table.write.parquet(path)
    names = _markers(spark, root)
    number = int(names[-1]) + 1 if names else 1
    jvm, aside, files = _file_system(spark, posixpath.join(root, "_current", f".{uuid.uuid4().hex}"))
    stream = files.create(aside)
    try:
        stream.write(bytearray(json.dumps({"path": path, "source": source}).encode()))
    finally:
        stream.close()
    if not files.rename(aside, jvm.org.apache.hadoop.fs.Path(posixpath.join(root, "_current", f"{number:012d}"))):
        raise RuntimeError(f"Another run published to {root} at the same time")
    return path
