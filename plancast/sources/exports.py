"""CSV exports that keep arriving: each file is loaded once into a typed table, and broken lines are set aside."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from plancast.sources.audit import path_exists
from plancast.streaming.common import run_available

#: Fields may be quoted, with quotes doubled inside, and may then hold commas and line breaks.
CSV = {"escape": '"', "multiLine": "true"}
BROKEN = "file STRING, raw STRING"


def record_stream(spark: SparkSession, folder: str, columns: str, pattern: str = "*.csv") -> DataFrame:
    """``file``, ``columns`` and ``raw`` of every record in files with a header that arrive in ``folder``.

    ``raw`` is the unchanged text of records that do not fit ``columns`` in number or value, and null for others.
    A file is read by one task, as only its beginning tells which line breaks are quoted.
    """
    reader = spark.readStream.schema(f"{columns}, raw STRING").options(
        header=True, pathGlobFilter=pattern, columnNameOfCorruptRecord="raw", maxFileAge="36500d", **CSV
    )
    return reader.csv(folder).select(F.col("_metadata.file_name").alias("file"), "*")


def lacks(required: Sequence[str]) -> Column:
    return reduce(or_, (F.col(c).isNull() for c in required), F.lit(False))


def good_lines(spark: SparkSession, folder: str, schema: str, required: Sequence[str]) -> DataFrame:
    """``file`` and the columns of records that fit ``schema`` and have all ``required`` values; empty texts are null."""
    value = lambda f: F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
    kept = record_stream(spark, folder, schema).where(F.col("raw").isNull() & ~lacks(required))
    return kept.select("file", *map(value, StructType.fromDDL(schema).fields))


def broken_lines(spark: SparkSession, folder: str, schema: str, required: Sequence[str]) -> DataFrame:
    """``file`` and ``raw`` of all other records.

    The reader keeps no text of records that fit.  Those that only lack a ``required`` value are read as texts with one
    column too many, which they do not fit.
    """
    columns = StructType.fromDDL(schema).names
    # Only values of columns that are asked for are checked, so the text names them all.
    text = F.coalesce("raw", F.concat_ws(",", *columns)).alias("raw")
    misfits = record_stream(spark, folder, schema).where("raw IS NOT NULL").select("file", text)
    texts = ", ".join(f"`{c}` STRING" for c in columns)
    how = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__misfit", **CSV}
    fits = F.from_csv("raw", f"{schema}, __misfit STRING", how)["__misfit"].isNull()
    lacking = record_stream(spark, folder, f"{texts}, __more STRING").where(F.col("raw").isNotNull() & lacks(required))
    return misfits.unionAll(lacking.where(fits).select("file", "raw"))


def load_exports(spark: SparkSession, folder: str, schema: str, required: Sequence[str], base: str) -> tuple[DataFrame, DataFrame]:
    """Loads the files of ``folder`` that are new, and returns the tables of all good and all broken lines.

    Each table is a stream's output: its log names the files that count, so a run that stopped halfway leaves nothing
    half-loaded and is finished by the next.  A file counts as loaded by its name, whatever happens to it later.
    A record is broken if its number of fields or a value does not fit ``schema``, or a ``required`` column is missing.
    """
    tables = {
        "lines": (good_lines(spark, folder, schema, required), f"file STRING, {schema}"),
        "quarantine": (broken_lines(spark, folder, schema, required), BROKEN),
    }
    found = []
    for name, (rows, columns) in tables.items():
        path = posixpath.join(base, name)
        run_available(rows.writeStream.format("parquet").option("path", path), posixpath.join(base, f"_checkpoint_{name}"))
        found.append(spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns))
    return found[0], found[1]
