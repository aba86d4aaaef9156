"""What the text operators share: the documents table, the training split and table stand-ins."""

from __future__ import annotations

import posixpath
import re

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.session import materialize

#: White space that separates words: space and the ASCII controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, "documents.parquet"))


def held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """True for documents that a model must not learn from: one fold of a hash of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


#: What is no part of a word at its beginning or end.
EDGES = re.compile(r"^\W+|\W+$")
#: Written words that a task remembers before it starts anew.
MEMORY_WORDS = 400_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words without the signs around them."""
    return [w for w in (EDGES.sub("", w) for w in (text or "").lower().split()) if w]


class Terms:
    """Numbers the words of a small vocabulary from 1 and translates whole texts; other words are 0."""

    def __init__(self, vocabulary: set[str]):
        self.number = {w: n for n, w in enumerate(sorted(vocabulary), 1)}
        self.met: dict[str, int] = {}  # by the word as written; -1 without a letter or digit

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        new = {w for w in words if w not in self.met}
        if len(self.met) + len(new) > MEMORY_WORDS:
            self.met, new = {}, set(words)
        for word in new:
            plain = words_of(word)
            self.met[word] = self.number.get(plain[0], 0) if plain else -1
        found = np.fromiter(map(self.met.__getitem__, words), np.int64, len(words))
        return found[found >= 0]


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """UTF-8 bytes of all texts, by which jobs choose how many parts they work in."""
    return docs.agg(F.sum(F.octet_length(F.col(text_col)).cast("long"))).first()[0] or 0


#: Rows of ids or short lists that may be sent to every executor; as many take some 50 MB there.
BROADCAST_ROWS = 1_000_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """Hints a broadcast of narrow ``rows``, so that the texts they join stay in place, if there are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``."""
    ids = materialize(ids.select("doc_id").distinct())
    return docs.join(sent_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def slices(batches, text_bytes: int, column: str = "text"):
    """Parts of Arrow batches with about so many bytes of text each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // text_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(edges, edges[1:]):
            if begin < end:
                yield batch.slice(begin, end - begin)
