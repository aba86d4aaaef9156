"""Phrases whose words stand together more often than their parts would by chance.

Counts of phrases are kept as sorted streams, as large language models are estimated: in prefix order every phrase
stands right behind its own beginnings, in suffix order behind its endings.  One pass in each order therefore gives a
phrase the counts of its left and right parts and of the longest phrases that extend it, without looking anything up.

Only phrases that occur often enough are ever written out: a phrase cannot be more frequent than a shorter one in it,
so filters of frequent short phrases keep the long tail of the longer ones away from the count.
"""

from __future__ import annotations

from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.llm import bloom
from plancast.llm.corpus import read_documents, sent_if_small, slices
from plancast.session import materialize

#: Words of the longest phrase.
LONGEST = 5
#: Occurrences that a phrase needs.
LEAST_COUNT = 100
#: Phrases reported per language.
BEST = 2_000
#: Text whose phrases a task counts together, and the distinct words it remembers before it starts anew.
PART_BYTES, MEMORY_WORDS = 4 << 20, 400_000
#: Counted phrases that a task holds before it hands them on.
HELD_PHRASES = 1_000_000
#: Signs that end a piece of text become line ends, tabs spaces.
SIGNS = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"\n" * 10 + b" ")

#: The same result in SQL over a view ``documents``, for small tables.
REFERENCE_SQL = files(__package__).joinpath("phrases.sql").read_text()


class Numbered:
    """Numbers the words of every language; the same word of two languages has two numbers."""

    def __init__(self):
        self.known: dict[str, dict[bytes, int]] = {}
        self.words: list[bytes] = []
        self.langs: list[str] = []
        self.hashes: list[int] = []

    def of(self, lang: str, text: bytes) -> np.ndarray:
        """Numbers of a text's words, and -1 wherever a piece ends."""
        words = text.lower().translate(SIGNS).replace(b"\n", b" . ").split()  # bytes: lowers A-Z only
        known = self.known.setdefault(lang, {b".": -1})
        for word in set(words).difference(known):
            known[word] = len(self.words)
            self.words.append(word)
            self.langs.append(lang)
            self.hashes.append(xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang)))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def distinct_phrases(ids: np.ndarray, hashes: np.ndarray, longest: int, frequent=lambda size, keys: np.ones(len(keys), bool)):
    """For each size: a place, the count and the key of every distinct phrase in ``ids``.

    Phrases that ``frequent`` rejects are left out, with all longer ones that contain them.
    """
    number, keys = ids, hashes  # at each place, the phrase of the last size that begins there, or -1
    for size in range(1, longest + 1):
        if size == 1:
            at = np.flatnonzero(ids >= 0)
            code = ids[at]
        else:
            at = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0))
            code = number[at] * len(hashes) + ids[at + size - 1]
        code, first, own, counts = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        if size == 1:
            keys = hashes[code]
        else:
            keys = (keys[code // len(hashes)] ^ np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) + hashes[code % len(hashes)]
            keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
        kept = frequent(size, keys)
        number = np.full(len(ids), -1)
        number[at] = np.where(kept, np.arange(len(code)), -1)[own]
        yield size, at[first[kept]], counts[kept], keys[kept]


class Tally:
    """Sums the counts of phrases over the texts of a task, so that a phrase is handed on once and not once per part."""

    def __init__(self):
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.held = 0
        self.totals: Counter[str] = Counter()
        self.words: Numbered | None = None

    def add(self, keys: np.ndarray, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Counts of ``phrases``: a row of word numbers each, filled up with -1."""
        self.found.append((keys, phrases, counts))
        self.held += len(keys)

    def merge(self) -> None:
        keys, phrases, counts = (np.concatenate(x) for x in zip(*self.found))
        order = np.argsort(keys)
        keys, phrases, counts = keys[order], phrases[order], counts[order]
        # Two phrases with the same key stay apart, as their words differ.
        new = np.append(True, (keys[1:] != keys[:-1]) | (phrases[1:] != phrases[:-1]).any(axis=1))[: len(keys)]
        starts = np.flatnonzero(new)
        self.found = [(keys[starts], phrases[starts], np.add.reduceat(counts, starts) if len(starts) else counts)]
        self.held = len(starts)

    def rows(self):
        """All that is held, as ``lang``, ``phrase`` and ``f``; the tally is empty afterwards."""
        told = [(lang, b"", n) for lang, n in self.totals.items()]
        if self.found:
            self.merge()
            _, phrases, counts = self.found[0]
            for at in range(0, len(counts), 100_000):
                some = phrases[at : at + 100_000]
                sizes = (some >= 0).sum(axis=1).tolist()
                word, lang = self.words.words, self.words.langs
                told += [(lang[p[0]], b" ".join([word[i] for i in p[:n]]), f) for p, n, f in zip(some.tolist(), sizes, counts[at : at + 100_000].tolist())]
                yield self._batch(told)
                told = []
        if told:
            yield self._batch(told)
        self.found, self.held = [], 0
        self.totals.clear()

    @staticmethod
    def _batch(told: list[tuple[str, bytes, int]]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*told), (pa.string(), pa.binary(), pa.int64()))]
        columns[1] = columns[1].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f"])


def _parts(batches):
    """Some texts at a time: their languages' words, the joined numbers, and the hashes of all words."""
    words = Numbered()
    for part in slices(batches, PART_BYTES):
        if len(words.words) > MEMORY_WORDS:
            words = Numbered()
        langs = part.column("lang").to_pylist()
        texts = [np.append(words.of(lang, text), -1) for lang, text in zip(langs, part.column("text").to_pylist())]
        yield words, langs, texts, np.array(words.hashes, np.uint64)


def _count_filter(texts: DataFrame, shortest: int, longest: int, least: int, sent_bytes: int, shorter=None) -> bloom.CountFilter | None:
    """A filter of all phrases of these sizes with ``least`` occurrences, or None if it is too large to send."""

    def run(batches):
        seen = shorter and shorter.value
        for _, _, texts, hashes in _parts(batches):
            test = lambda size, keys: seen.levels(keys, 1) > 0 if seen and size < shortest else np.ones(len(keys), bool)
            found = [(keys, counts) for size, _, counts, keys in distinct_phrases(np.concatenate(texts), hashes, longest, test) if size >= shortest]
            yield bloom.packed(*(np.concatenate(x) for x in zip(*found)))

    return bloom.gathered(bloom.build(texts.mapInArrow(run, bloom.PACKED), least, most_levels=1), sent_bytes)


def count_batches(batches, longest: int, frequent):
    """``lang``, ``phrase`` and ``f`` of the phrases in a task's texts, each once as long as the task can hold them."""
    tally = Tally()
    for words, langs, texts, hashes in _parts(batches):
        if words is not tally.words:  # its numbers mean other words
            yield from tally.rows()
            tally.words = words
        ids = np.concatenate(texts)
        for lang, text in zip(langs, texts):
            tally.totals[lang] += int((text >= 0).sum())
        for size, places, counts, keys in distinct_phrases(ids, hashes, longest, frequent):
            phrases = np.full((len(places), longest), -1, np.int32)
            phrases[:, :size] = ids[places[:, None] + np.arange(size)]
            tally.add(keys, phrases, counts)
        if tally.held > HELD_PHRASES:
            tally.merge()
            if tally.held > HELD_PHRASES // 2:
                yield from tally.rows()
    yield from tally.rows()


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, sent_bytes: int = bloom.SENT_BYTES) -> DataFrame:
    """Exact occurrences ``f`` of every phrase with ``least`` or more, per ``lang``; the phrase '' counts all words.

    ``docs`` has ``lang`` and ``text`` (binary).  Filters of more than ``sent_bytes`` are done without: then all
    phrases are counted, with the same result.
    """
    spark = docs.sparkSession
    short = _count_filter(docs, 1, min(2, longest), least, sent_bytes)
    short_sent = spark.sparkContext.broadcast(short)
    long = _count_filter(docs, 3, longest, least, sent_bytes, short_sent) if short and longest > 2 else None
    sent = spark.sparkContext.broadcast((short, long))

    def run(batches):
        def test(size, keys):
            seen = sent.value[size > 2]
            return seen.levels(keys, 1) > 0 if seen else np.ones(len(keys), bool)

        return count_batches(batches, longest, test)

    counts = docs.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return counts.where((F.col("f") >= least) | (F.col("phrase") == ""))


def _in_order(rows: DataFrame, words: Column, side: str, longest: int) -> DataFrame:
    """Adds the counts of each phrase's beginnings of two words and more, and of its most frequent extension.

    The rows are dealt out by their first two ``words`` and sorted once; every window reads on in that order.
    """
    names = [f"{side}_{i}" for i in range(longest)]
    rows = rows.select("*", *(F.get(words, F.lit(i)).alias(name) for i, name in enumerate(names)))
    size, more = F.size("words"), F.lit(None).cast("long")
    for n in range(2, longest):
        same = Window.partitionBy("lang", *names[:n])
        rows = rows.withColumn(f"{side}_f{n}", F.max(F.when(size == n, F.col("f"))).over(same))
        rows = rows.withColumn(f"{side}_e{n}", F.max(F.when(size == n + 1, F.col("f"))).over(same))
        more = F.when(size == n, F.col(f"{side}_e{n}")).otherwise(more)
    return rows.withColumn(f"{side}_more", more)


def score_phrases(counts: DataFrame, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """Scores the phrases of ``count_phrases`` at their weakest cut and ranks the best of each language."""
    rows = counts.where("phrase <> ''").select("lang", "phrase", "f", F.split("phrase", " ").alias("words"))
    single = rows.where(F.size("words") == 1).select("lang", F.col("phrase").alias("word"), F.col("f").alias("word_f"))
    phrases = _in_order(rows.where(F.size("words") > 1), F.col("words"), "left", longest)
    phrases = _in_order(phrases, F.reverse("words"), "right", longest)
    for side in ("left", "right"):
        phrases = phrases.join(single.select("lang", F.col("word").alias(f"{side}_0"), F.col("word_f").alias(f"{side}_f1")), ["lang", f"{side}_0"])
    total = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    phrases = phrases.where(F.greatest(F.coalesce("left_more", F.lit(0)), F.coalesce("right_more", F.lit(0))) < F.col("f")).join(sent_if_small(total), "lang")

    wide = lambda name: F.col(name).cast("decimal(20,0)")

    def cut(size: int, k: int) -> Column:
        left, right = f"left_f{k}", f"right_f{size - k}"
        # Whole-number division of 38 digits: no rounding.
        score = F.call_function("div", wide("f") * wide("n") * F.lit(1000).cast("decimal(4,0)"), wide(left) * wide(right))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    weakest = F.coalesce(*(F.when(F.size("words") == n, F.array_min(F.array(*(cut(n, k) for k in range(1, n))))) for n in range(2, longest + 1)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = phrases.select("lang", "phrase", F.col("f").alias("a"), "n", weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    best: int = BEST,
    sent_bytes: int = bloom.SENT_BYTES,
) -> DataFrame:
    """The ``best`` phrases of each language, by how much more often their words meet than by chance.

    A phrase has 2 to ``longest`` words of one piece of text (pieces end at ``.,;:!?`` and line ends), A-Z lower-cased,
    and at least ``least`` occurrences ``a``.  Its weakest cut into parts with ``l`` and ``r`` occurrences gives the score
    ``1000 a n / (l r)``, rounded down, where ``n`` counts all words of the language.  Phrases that always occur within
    the same longer one are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    Null texts are empty; a null language is ``und``; repeated rows count each; equal scores go by ``a``, then by
    phrase; other columns are ignored; an empty table gives no phrases.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    counts = materialize(count_phrases(docs.select(lang.alias("lang"), text.alias("text")), longest, least, sent_bytes))
    return score_phrases(counts, longest, best)


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Set phrases of every language in the documents."""
    return mine_phrases(read_documents(spark, root))
