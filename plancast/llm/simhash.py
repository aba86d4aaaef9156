"""Near-duplicate documents by 64-bit SimHash, found around the anchor points of a covering code.

Fingerprints are cut into three parts.  If two fingerprints differ in at most ``d`` bits, some part of
them differs in at most ``d // 3``.  The anchors of a part are the 4,096 words of the perfect binary
Golay code: every 23-bit value lies within 3 bits of exactly one of them, its home.  A fingerprint is
copied to all anchors within 3 + d // 3 bits of its part, so it meets, at the other's home anchor, every
fingerprint that is close to it in that part.  Only there are whole fingerprints compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm.components import connected_components
from plancast.llm.corpus import read_documents
from plancast.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code of length 23.
GENERATOR = 0b101011100011
CODE_LENGTH, COVERING_RADIUS = 23, 3
PARTS = ((0, 21), (21, 21), (42, 22))

#: Rows of one anchor that a single task compares; larger anchors are compared tile by tile.
TILE_ROWS = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, each hashed with XXH64 (seed 42); 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: lowers A-Z and splits at ASCII space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), ">u8", len(stops))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, for every document."""

    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator; code words have remainder 0."""
    left = values.copy()
    for bit in range(CODE_LENGTH - 1, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def _shifts(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """By remainder, the changes of up to ``radius`` bits that lead to a code word: offsets and changes, lightest first."""
    every = np.arange(1 << CODE_LENGTH, dtype=np.int64)
    weight = np.bitwise_count(every)
    near = every[weight <= radius]
    near = near[np.argsort(np.bitwise_count(near), kind="stable")]
    remainder = _syndromes(near)
    order = np.argsort(remainder, kind="stable")
    return np.searchsorted(remainder[order], np.arange(2049)), near[order]


def anchor_rows(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp`` once for every anchor it has to be compared at: ``anchor`` and whether it is its ``home``."""
    offsets, changes = _shifts(COVERING_RADIUS + max_bits // len(PARTS))

    def run(batches):
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, (low, width) in enumerate(PARTS):
                part = (fp >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
                remainder = _syndromes(part)
                first, copies = offsets[remainder], offsets[remainder + 1] - offsets[remainder]
                row = np.repeat(np.arange(len(fp)), copies)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                anchor = part[row] ^ changes[first[row] + nth]
                columns = [anchor * len(PARTS) + number, fp[row].view(np.int64), nth == 0]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "fp", "home"])

    return fps.select("fp").mapInArrow(run, "anchor long, fp long, home boolean")


def _links_at_anchor(max_bits: int):
    def run(group: pa.Table) -> pa.Table:
        home = group.column("home").to_numpy()
        fp = np.unique(group.column("fp").to_numpy().view(np.uint64))
        label = np.arange(len(fp))
        for one in np.searchsorted(fp, np.unique(group.column("fp").to_numpy()[home].view(np.uint64))):
            near = label[np.bitwise_count(fp ^ fp[one]) <= max_bits]
            if near.min() != near.max():
                label[np.isin(label, near)] = near.min()
        linked = np.flatnonzero(label != np.arange(len(fp)))
        return pa.table({"u": fp[linked].view(np.int64), "v": fp[label[linked]].view(np.int64)})

    return run


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` of each other.

    ``fps`` holds distinct fingerprints.  Each anchor reports one link for a fingerprint that others
    reach there, not all pairs, so groups of thousands of near copies stay as small as their members.
    An anchor with more than ``tile_rows`` rows is dealt out: each home row meets every other row in
    exactly one of its tiles.
    """
    rows = anchor_rows(fps, max_bits)
    large = rows.groupBy("anchor").count().where(F.col("count") > tile_rows)
    large = large.select("anchor", F.ceil(F.col("count") / tile_rows).cast("int").alias("cuts"))
    own = F.pmod(F.xxhash64("fp"), F.col("cuts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    cut = rows.join(large, "anchor", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    homes = cut.where("home").select("anchor", own.alias("i"), others.alias("j"), "fp", "home")
    guests = cut.select("anchor", others.alias("i"), own.alias("j"), "fp", F.lit(False).alias("home"))
    return homes.unionByName(guests).groupBy("anchor", "i", "j").applyInArrow(_links_at_anchor(max_bits), "u long, v long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document with its ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the least id that can be reached over links of at most ``max_bits`` differing
    bits.  A null, empty or blank text has fingerprint zero and is linked like any other; repeated ids
    keep their rows.  Equal fingerprints are merged before any comparison, so exact copies cost nothing
    there.  Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    first = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    found = connected_components(near_links(first, max_bits))
    of_fp = first.join(found.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "least_id", F.coalesce("component", "fp").alias("component"))
    ids = of_fp.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = of_fp.join(ids, "component").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicates(read_documents(spark, root))
