"""Finds licence texts in documents by patience alignment.

Words that occur once in a passage and once in a template are anchors.  The longest run of anchors in the
same order on both sides is kept, and the gaps between them are aligned in the same way.  The share of the
template's words so matched is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm.corpus import Terms, read_documents, words_of
from plancast.llm.license_texts import TEMPLATES

#: Share of a template's words that has to be found; one-line templates need every word.
MIN_COVERAGE = 0.9
ONE_LINE_WORDS = 15


def longest_increasing(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence, found by dealing the values onto piles."""
    tops: list[int] = []  # value on top of each pile
    places: list[int] = []
    below = [-1] * len(values)
    for at, value in enumerate(values):
        pile = bisect_left(tops, value)
        below[at] = places[pile - 1] if pile else -1
        tops[pile : pile + 1], places[pile : pile + 1] = [value], [at]
    out, at = [], places[-1] if places else -1
    while at >= 0:
        out.append(at)
        at = below[at]
    return out[::-1]


def _common_subsequence(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """A longest common subsequence of two short stretches without anchors."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return out


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Matched places of text and template, in order on both sides."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        if a == b or c == d:
            continue
        here, there = text[a:b], template[c:d]
        times, own = Counter(here), Counter(there)
        place = {w: j for j, w in enumerate(there) if own[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(here) if times[w] == 1 and w in place]
        if not anchors:
            if times.keys() & own.keys():
                found += [(a + i, c + j) for i, j in _common_subsequence(here, there)]
            continue
        anchors = [anchors[at] for at in longest_increasing([j for _, j in anchors])]
        found += [(a + i, c + j) for i, j in anchors]
        edges = [(-1, -1), *anchors, (b - a, d - c)]
        gaps += [(a + i + 1, a + k, c + j + 1, c + m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


class Templates:
    """Licence texts as numbered words."""

    def __init__(self, texts: dict[str, str]):
        words = {name: own for name, text in sorted(texts.items()) if (own := words_of(text))}
        self.terms = Terms({w for own in words.values() for w in own})
        self.names = list(words)
        self.words = [[self.terms.number[w] for w in own] for own in words.values()]
        size = len(self.terms.number) + 1
        self.counts = np.array([np.bincount(w, minlength=size) for w in self.words]).reshape(-1, size)
        self.sizes = self.counts.sum(axis=1)

    def scan(self, text: str | None, least: float) -> list[tuple[str, float, int, int]]:
        """Licence, coverage, and first and last word of the best passage, for each licence found."""
        words = self.terms.of(text)
        has = np.bincount(words, minlength=self.counts.shape[1])
        has[0] = 0
        passages, leasts = [], np.where(self.sizes <= ONE_LINE_WORDS, 1.0, least)
        for t in np.flatnonzero(np.minimum(self.counts, has).sum(axis=1) >= leasts * self.sizes).tolist():
            # Passages of twice the template's length hold every copy whole, so that another one elsewhere hides no anchor.
            size = int(self.sizes[t])
            for at in range(0, len(words), size):
                part = words[at : at + 2 * size]
                if np.minimum(self.counts[t], np.bincount(part, minlength=len(has))).sum() >= leasts[t] * size:
                    pairs = align(part.tolist(), self.words[t])
                    if pairs and len(pairs) >= leasts[t] * size:
                        passages.append((t, len(pairs) / size, [at + i for i, _ in pairs]))
        best: dict[int, tuple[float, int, int]] = {}
        for t, coverage, places in self._told_apart(passages):
            best[t] = max(best.get(t, (0.0, 0, 0)), (coverage, -places[0], places[-1]))
        return [(self.names[t], c, -first, last) for t, (c, first, last) in sorted(best.items())]

    def _told_apart(self, passages: list[tuple[int, float, list[int]]]) -> list[tuple[int, float, list[int]]]:
        """Passages less those that match another licence better.

        Sister licences share most of their words.  Where texts, or references, of several match the same words, the
        one with the most matched words holds, then the one with the highest coverage.
        """
        owner: dict[tuple[bool, int], int] = {}
        kept = []
        for t, coverage, places in sorted(passages, key=lambda p: (-len(p[2]), -p[1], p[0], p[2][0])):
            short = bool(self.sizes[t] <= ONE_LINE_WORDS)
            if 2 * sum(owner.get((short, at), t) != t for at in places) <= len(places):
                kept.append((t, coverage, places))
                for at in places:
                    owner.setdefault((short, at), t)
        return kept


def find_licenses(
    docs: DataFrame,
    texts: dict[str, str] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row per document and licence found in it: ``license``, ``coverage``, ``first_word`` and ``last_word``.

    Words count from 0, without those that have no letter or digit.  The passage with the highest coverage is
    told, the earliest of equals; a passage counts for the licence that it matches best.  Case and punctuation do not matter.  Null and empty texts have no licence;
    repeated rows are reported each; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])

    def run(batches):
        templates = Templates(texts)
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            rows = [(doc_id, *found) for doc_id, text in pairs for found in templates.scan(text, min_coverage)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, license string, coverage double, first_word long, last_word long")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and references in the corpus's documents."""
    return find_licenses(read_documents(spark, root))
