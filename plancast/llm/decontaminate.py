"""Finds test items that leaked into training texts.

Test items are the documents of a BM25 inverted index, and every passage of the corpus is a query against
it.  Scores are divided by the score that an item gets for its own words, so 1.0 means that the passage
has them all.  Block-max WAND returns every item above the threshold: blocks of items whose upper bounds
for the passage's words do not add up to the threshold are skipped, the items of the others are scored.
Bounds are summed for many passages at once.  Items found are then verified by the overlap of word
sequences, for question and answer alike.
"""

from __future__ import annotations

import posixpath
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm.corpus import Terms, read_documents, words_of
from plancast.session import materialize

K1, B = 1.2, 0.75
#: Share of an item's own score from which a passage is looked at.
MIN_SCORE = 0.5
#: Words in a sequence, and the share of an item's sequences that a leak contains.
SHINGLE_WORDS, MIN_OVERLAP = 5, 0.8
#: Neighbouring items that share one upper bound.
BLOCK_ITEMS = 4
#: Items in one index, which every executor holds; more items are searched index by index.
INDEX_ITEMS = 20_000


def overlap(part: list, passage: list) -> float:
    """Share of the part's word sequences that the passage has; 1 for a part without words.

    A part with fewer words than a sequence has to occur in the passage as a whole.
    """
    size = min(SHINGLE_WORDS, len(part))
    own, other = ({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} for words in (part, passage))
    return len(own & other) / len(own) if part else 1.0


class ItemIndex:
    """Postings of normalised BM25 impacts by term, with their greatest value per block of items.

    ``spread`` (items by word), ``total`` and ``mean_words`` describe all items, of which these may be a part.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], spread: dict[str, int], total: int, mean_words: float):
        parts = [(i, words_of(q), words_of(a)) for i, q, a in items]
        self.items = [x for x in parts if x[1] or x[2]]
        counts = [Counter(q + a) for _, q, a in self.items]
        sizes = np.array([c.total() for c in counts], float)
        self.longest = int(sizes.max()) if len(sizes) else 0
        weight = {w: np.log(1 + (total - n + 0.5) / (n + 0.5)) for w, n in spread.items()}
        self.terms = Terms(set(spread))
        number_of = self.terms.number
        self.items = [(i, *([number_of[w] for w in part] for part in qa)) for i, *qa in self.items]
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in range(len(number_of) + 1)]
        for number, own in enumerate(counts):
            damp = K1 * (1 - B + B * sizes[number] / mean_words)
            impact = {w: weight[w] * n * (K1 + 1) / (n + damp) for w, n in own.items()}
            total = sum(impact.values())
            for word, value in impact.items():
                at = self.postings[number_of[word]]
                at[0].append(number)
                at[1].append(value / total)
        self.blocks = -(-len(counts) // BLOCK_ITEMS)
        self.in_block: list[dict[int, list[tuple[int, float]]]] = [{} for _ in range(self.blocks)]
        for term, (numbers, values) in enumerate(self.postings):
            for number, value in zip(numbers, values):
                self.in_block[number // BLOCK_ITEMS].setdefault(term, []).append((number, value))
        # Upper bounds by term: blocks and greatest impacts from offsets[term] to offsets[term + 1].
        bounds = sorted((term, block, max(v for _, v in own)) for block, terms in enumerate(self.in_block) for term, own in terms.items())
        self.offsets = np.searchsorted([b[0] for b in bounds], np.arange(len(self.postings) + 1))
        self.block_of, self.bound_of = np.array([b[1] for b in bounds], np.int64), np.array([b[2] for b in bounds], float)

    def search(self, terms: set[int], blocks: list[int], least: float) -> list[tuple[int, float]]:
        """Numbers and scores of the items in these blocks that reach ``least`` for a passage with these terms."""
        scores: Counter[int] = Counter()
        for block in blocks:
            own = self.in_block[block]
            for term in own.keys() & terms:
                for number, value in own[term]:
                    scores[number] += value
        return [(n, s) for n, s in scores.items() if s >= least]

    def leaks(self, texts: list[str | None], least: float, min_overlap: float) -> list[tuple[int, int, float, float, float]]:
        """Per leak: number of the text, item id, score, overlap of the question and of the answer."""
        if not self.items:
            return []
        # Passages are twice as long as the longest item and begin every half, so that each leak lies whole in one.
        half = self.longest
        words = [self.terms.of(t) for t in texts]
        halves = np.array([max(1, -(-len(w) // half)) for w in words])
        starts = np.cumsum(halves) - halves
        place = np.concatenate([np.arange(len(w)) // half + s for w, s in zip(words, starts)])
        term = np.concatenate(words)
        size = len(self.postings)
        place, term = np.divmod(np.unique((place * size + term)[term > 0]), size)
        # Upper bounds of all blocks for all halves at once: where none reaches the threshold, no search begins.
        copies = self.offsets[term + 1] - self.offsets[term]
        row = np.repeat(np.arange(len(term)), copies)
        entry = np.arange(len(row)) + np.repeat(self.offsets[term] - np.cumsum(copies) + copies, copies)
        bounds = np.bincount(place[row] * self.blocks + self.block_of[entry], self.bound_of[entry], halves.sum() * self.blocks).reshape(-1, self.blocks)
        bounds[:-1] += np.where(np.isin(np.arange(1, len(bounds)), starts)[:, None], 0, bounds[1:])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for spot in np.flatnonzero(bounds.max(axis=1) >= least).tolist():
            text = int(np.searchsorted(starts, spot, "right")) - 1
            at = (spot - int(starts[text])) * half
            passage = words[text][at : at + 2 * half].tolist()
            for number, score in self.search(set(passage), np.flatnonzero(bounds[spot] >= least).tolist(), least):
                item, question, answer = self.items[number]
                shared = overlap(question, passage), overlap(answer, passage)
                if min(shared) >= min_overlap:
                    best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score, *shared))
        return [(*k, *v) for k, v in best.items()]


def item_words(items: DataFrame) -> DataFrame:
    """``part``, ``words`` (different ones) and ``size`` (all) of every item with a word."""

    def run(batches):
        for batch in batches:
            own = [words_of(q) + words_of(a) for q, a in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            words = pa.array([sorted(set(w)) for w in own], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), words, pa.array(map(len, own), pa.int64())], ["part", "words", "size"])

    return items.select("part", "question", "answer").mapInArrow(run, "part long, words array<string>, size long").where("size > 0")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_score: float = MIN_SCORE,
    min_overlap: float = MIN_OVERLAP,
    index_items: int = INDEX_ITEMS,
) -> DataFrame:
    """Every pair of a text and a test item that it contains.

    ``items`` has ``item_id``, ``question`` and ``answer``; either part may be null, items without any word
    are never found.  Returns ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and
    ``answer_overlap``, one row per pair, the best passage's.  Null and empty texts contain nothing; a
    repeated item is reported once per row of the text.  Case and punctuation do not matter.  Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    own = items.select(F.col("item_id").cast("long"), F.col("question").cast("string"), F.col("answer").cast("string")).where("item_id IS NOT NULL")
    parts = max(1, -(-own.count() // index_items))
    own = own.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
    # Words weigh the same in every index: they are counted over all items.
    words = materialize(item_words(own))
    total, mean_words = words.agg(F.count("*"), F.avg("size")).first()
    each = words.select("part", F.explode("words").alias("word"))
    spread = each.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    spread = materialize(spread) if parts > 1 else spread
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def search(number: int) -> DataFrame:
        here = sorted(tuple(r) for r in own.where(F.col("part") == number).drop("part").fillna("").collect())
        known = {r.word: r.n for r in spread.where(F.array_contains("parts", F.lit(number).cast("long"))).select("word", "n").collect()}
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(here, known, total, mean_words))

        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    some = batch.slice(at, 200)
                    ids = some.column(0).to_pylist()
                    found = [(ids[t], *rest) for t, *rest in index.value.leaks(some.column(1).to_pylist(), min_score, min_overlap)]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], schema=arrow)

        names = [c.split()[0] for c in schema.split(", ")]
        arrow = pa.schema([(n, pa.int64() if n.endswith("_id") else pa.float64()) for n in names])
        return rows.mapInArrow(run, schema)

    found = search(0)
    for number in range(1, parts):
        found = found.unionByName(search(number))
    return found


def read_items(spark: SparkSession, root: str) -> DataFrame:
    """Test items of the ``benchmark`` table: the last sentence is the answer, what precedes it the question."""
    text = F.trim("text")
    split = r"(?s)^(.*[.!?])\s+(\S.*)$"
    items = spark.read.parquet(posixpath.join(root, "benchmark.parquet"))
    question = F.when(text.rlike(split), F.regexp_extract(text, split, 1)).otherwise(text)
    return items.select("item_id", question.alias("question"), F.regexp_extract(text, split, 2).alias("answer"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in the corpus's documents."""
    return find_leaks(read_documents(spark, root), read_items(spark, root))
