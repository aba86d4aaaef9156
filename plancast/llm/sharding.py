"""Packs documents into shards that are alike in bytes, tokens and rows at once.

Copies of one text form a group, and a group is a vector of three shares of the corpus.  Each group goes to
the shard whose residual capacity has the highest dot product with it.  Groups that matter by themselves
are placed one by one; the many small ones are first bundled by hash.  The number of vectors so placed is
bounded by the number of shards, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.llm.corpus import SPACES, read_documents
from plancast.session import materialize

SHARDS = 8
#: Bundles of small groups per shard; a group larger than the mean bundle is placed by itself.
BUNDLES = 500
#: Share of a shard above which a group of copies is cut, as it could not be balanced otherwise.
WHOLE_SHARE = 0.5
#: Rows that get their slots in one task.
SLOT_ROWS = 50_000
SHARES = ["size", "tokens", "one"]


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each vector of shares: the heaviest first, each where its dot product with the residual is highest.

    Shards that a vector would overfill in any dimension are only taken if there is no other; then the one
    that keeps the most room is chosen.
    """
    left = np.full((shards, vectors.shape[1]), 1 / shards)
    out = np.zeros(len(vectors), np.int64)
    for at in np.argsort(-vectors.max(axis=1), kind="stable"):
        after = left - vectors[at]
        fits = (after >= 0).all(axis=1)
        out[at] = np.where(fits, left @ vectors[at], -np.inf).argmax() if fits.any() else after.min(axis=1).argmax()
        left[out[at]] = after[out[at]]
    return out


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per document with its ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length plus one, ``tokens`` the number of words, ``slot`` a gapless number from 0
    within the shard.  Null texts count as empty and form a group like any other text.  Equal texts share a
    shard unless their group exceeds half a shard; then it is cut into pieces by document.  Repeated rows
    each get a slot; other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.size(F.array_remove(F.split(text, SPACES), "")).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        F.lit(1).cast("long").alias("one"),
    ))
    totals = [max(t or 0, 1) for t in rows.agg(*(F.sum(c) for c in SHARES)).first()]
    share = F.greatest(*(F.col(c) / total for c, total in zip(SHARES, totals)))
    by_text = rows.groupBy("text_key").agg(*(F.sum(c).alias(c) for c in SHARES))
    # At most 3 * shards * BUNDLES groups can have that share, so the list is small at any scale.
    large = by_text.where(share > 1 / (shards * BUNDLES)).select("text_key", F.ceil(share * shards / WHOLE_SHARE).cast("int").alias("cuts"))
    large = F.broadcast(materialize(large))
    bundle = F.pmod(F.xxhash64("text_key", F.lit("bundle")), F.lit(shards * BUNDLES))
    keyed = rows.join(large, "text_key", "left").withColumns({
        "bundle": F.when(F.col("cuts").isNull(), bundle).otherwise(F.col("text_key")),
        "piece": F.when(F.col("cuts").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("cuts"))),
    })
    vectors = keyed.groupBy("bundle", "piece").agg(*(F.sum(c).alias(c) for c in SHARES)).orderBy("bundle", "piece").collect()
    shard = pack(np.array([[r[c] / t for c, t in zip(SHARES, totals)] for r in vectors]).reshape(-1, len(SHARES)), shards)
    placed = docs.sparkSession.createDataFrame([(r.bundle, r.piece, int(s)) for r, s in zip(vectors, shard)], "bundle long, piece long, shard int")
    sharded = materialize(keyed.join(F.broadcast(placed), ["bundle", "piece"]).select("doc_id", "size", "tokens", "text_crc32", "shard"))
    return with_slots(sharded, totals[-1])


def with_slots(rows: DataFrame, n_rows: int, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Numbers the rows of each ``shard`` from 0: counted within parts, which begin where the parts before them end."""
    part = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(n_rows // slot_rows + 1))
    parted = rows.withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parted.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return parted.withColumn("nth", within).join(begins, ["shard", "part"]).withColumn("slot", (F.col("begin") + F.col("nth") - 1).cast("long")).drop("part", "nth", "begin")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards of near equal size for all documents of the corpus."""
    return assign_shards(read_documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens"
    )
