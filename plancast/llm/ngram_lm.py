"""Scores texts with a bigram model whose counts lie in a log-frequency Bloom filter.

Counts of words and word pairs are summed over the training documents and entered into a filter that grows with
them.  Every executor gets the filter; if it is too large for that, the texts' pairs are taken to its segments.
A token's probability is smoothed from the counts that repeated membership probes give back: the pair's share among
its first word's followers, backed by the word's own share; the counts of the commonest words are sent along exactly.
Beside it stands a baseline from exact word counts, where those of the rarer words are joined.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import bloom
from plancast.llm.corpus import held_out, read_documents, text_bytes
from plancast.session import materialize

#: Weight of the word's own share, in tokens.
SMOOTHING = 300.0
#: Words whose exact counts every executor gets; the others' are joined.
COMMON_WORDS = 400_000
#: Distinct words that a task remembers before it starts anew.
MEMORY_WORDS = 500_000
#: Text whose words and pairs are looked up together in a filter that is not sent.
PART_BYTES = 4 << 20
END, START = (np.uint64(xxhash.xxh64_intdigest(mark, 1)) for mark in (b" end", b" start"))


class Words:
    """64-bit hashes of a text's lower-cased words, with the end as a last token."""

    def __init__(self):
        self.met: dict[bytes, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # bytes: lowers A-Z and splits at ASCII space only
        new = {w for w in words if w not in self.met}
        if len(self.met) + len(new) > MEMORY_WORDS:
            self.met, new = {}, set(words)
        for word in new:
            self.met[word] = xxhash.xxh64_intdigest(word, 42)
        out = np.empty(len(words) + 1, np.uint64)
        out[:-1] = np.fromiter(map(self.met.__getitem__, words), np.uint64, len(words))
        out[-1] = END
        return out


def _pairs(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it; texts begin at ``starts``."""
    before = np.roll(tokens, 1)
    before[starts] = START
    x = (before * np.uint64(0x9E3779B97F4A7C15) ^ before >> np.uint64(31)) + tokens * np.uint64(0xC2B2AE3D27D4EB4F)
    return (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)


def _tokens(words: Words, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    each = [words.of(t) for t in texts]
    sizes = np.array([len(e) for e in each])
    return np.concatenate(each), np.cumsum(sizes) - sizes


def _slices(batches, rows: int = 2_000):
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def train_filter(texts: DataFrame) -> DataFrame:
    """Segments of a filter with the counts of all words and word pairs."""

    def run(batches):
        words = Words()
        for batch in _slices(batches, 5_000):
            tokens, starts = _tokens(words, batch.column(0).to_pylist())
            before = np.full(len(starts), START)  # counted as often as texts begin
            yield bloom.packed(np.concatenate([tokens, before, _pairs(tokens, starts)]))

    return bloom.build(texts.mapInArrow(run, bloom.PACKED))


def word_counts(texts: DataFrame) -> DataFrame:
    """Exact counts ``n`` by hash of the ``word``, ends included."""

    def run(batches):
        words, sums = Words(), Counter()
        for batch in _slices(batches):
            unique, counts = np.unique(_tokens(words, batch.column(0).to_pylist())[0], return_counts=True)
            sums.update(dict(zip(unique.view(np.int64).tolist(), counts.tolist())))
            if len(sums) > MEMORY_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array(sums.values(), pa.int64())], ["word", "n"])
                sums = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array(sums.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    smoothing: float = SMOOTHING,
    common_words: int = COMMON_WORDS,
    sent_bytes: int = bloom.SENT_BYTES,
) -> DataFrame:
    """Log10 probabilities of every text under the bigram model and under the unigram baseline.

    ``training`` holds the texts to learn from in the same column.  Returns ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` and ``score``.  Null texts
    count as empty: an end only.  Repeated rows are scored each; other columns are ignored.  Without any
    training text all tokens are unknown and both scores follow from smoothing alone.  A filter of more than
    ``sent_bytes`` stays where it is; the scores are the same.
    """
    spark = docs.sparkSession
    texts = training.select(F.col(text_col).cast("string").alias("text"))
    counts = materialize(word_counts(texts))
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    common = counts.orderBy(F.desc("n"), "word").limit(common_words).toPandas().sort_values("word")
    segments = train_filter(texts)
    whole = bloom.gathered(segments, sent_bytes)
    sent = spark.sparkContext.broadcast((whole, common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))
    space = float(total + distinct + 1)
    names = ["doc_id", "text_key", "n_tokens", "known", "logs", "score", "rare"]

    def scored(batch: pa.RecordBatch, words: Words, seen) -> pa.RecordBatch:
        _, word, times = sent.value
        tokens, starts = _tokens(words, batch.column(2).to_pylist())
        unique, place = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(word, unique.view(np.int64)), max(len(word) - 1, 0))
        exact = np.where(word[at] == unique.view(np.int64), times[at], 0) if len(word) else np.zeros(len(unique), np.int64)
        count = exact.astype(float)
        count[exact == 0] = bloom.MEAN_COUNT[seen.levels(unique[exact == 0])]
        own = (count[place] + 1) / space
        before = np.roll(count[place], 1)
        before[starts] = bloom.MEAN_COUNT[seen.levels(np.full(1, START))][0]
        pairs, met = np.unique(_pairs(tokens, starts), return_inverse=True)  # common pairs need most probes
        pair = np.minimum(bloom.MEAN_COUNT[seen.levels(pairs)][met], before)
        score = np.log10((pair + smoothing * own) / (before + smoothing))
        exact = exact[place]
        ends = np.append(starts[1:], len(tokens))
        rare = np.flatnonzero(exact == 0)
        columns = [batch.column(0), batch.column(1), pa.array(ends - starts)]
        columns += [pa.array(np.add.reduceat(x, starts)) for x in ((exact > 0).astype(np.int64), np.log10(exact + 1.0), score)]
        columns.append(pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(rare, starts), len(rare)), pa.int32()), pa.array(tokens[rare].view(np.int64))))
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches):
        words = Words()
        for batch in _slices(batches, 1_000):
            yield scored(batch, words, sent.value[0])

    def ask(part: pa.Table) -> pa.Table:
        asked = bloom.AskedKeys()
        scored(part.combine_chunks().to_batches()[0], Words(), asked)
        out = pa.Table.from_batches([bloom.packed(np.concatenate(asked.keys))])
        return out.select(["segment", "keys"]).add_column(0, "part", pa.array(np.full(len(out), part.column("part")[0].as_py())))

    def answer(part: pa.Table, found: pa.Table) -> pa.Table:
        return pa.Table.from_batches([scored(part.combine_chunks().to_batches()[0], Words(), bloom.FoundLevels(found))])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    schema = "doc_id long, text_key long, n_tokens long, known long, logs double, score double, rare array<long>"
    if whole is not None:
        rows = materialize(keyed.mapInArrow(run, schema))
    else:
        parts = text_bytes(keyed) // PART_BYTES + 1
        parted = keyed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(parts)))
        found = bloom.look_up(parted.groupBy("part").applyInArrow(ask, "part long, segment int, keys binary"), segments)
        rows = materialize(parted.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(answer, schema))
    # Copies of a text have the same rare words, so these are joined once per text.
    rare = rows.where(F.size("rare") > 0).groupBy("text_key").agg(F.first("rare").alias("rare")).select("text_key", F.explode("rare").alias("word"))
    tail = rare.join(counts, "word").groupBy("text_key").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    full = rows.join(tail, "text_key", "left").fillna(0, ["more", "more_logs"])
    base = F.col("logs") + F.col("more_logs") - F.col("n_tokens") * F.log10(F.lit(space))
    return full.select("doc_id", "n_tokens", (F.col("known") + F.col("more")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model and baseline score of every document; every seventh fold stays out of the training."""
    docs, out = read_documents(spark, root), held_out(F.col("doc_id"), 7)
    scored = score_texts(docs, docs.where(~out))
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
