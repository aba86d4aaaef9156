"""Phrase mining against a brute-force version on texts made up for this test, and against its SQL on the tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from plancast.llm import phrases

WORDS = "the of river stone light New York city hall ÉTÉ".split()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    text = lambda: "".join(rng.choice([*WORDS, "new york city", "city hall of", "of the river stone light"]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\x1c"]) for _ in range(60))
    made = [(n, text(), ["en", "de", None][n % 3], "x") for n in range(40)]
    return made + [made[3], (100, None, "en", "x"), (101, "", "en", "x"), (102, " .,\n ", "fr", "x"), (103, "a b " * 30_000, "fr", "x"), (104, "one two", "it", "x")]


def brute_force(rows, least: int, best: int, longest: int = 5) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, own in counts.items():
        n, found = sum(f for p, f in own.items() if len(p) == 1), []
        frequent = {p: f for p, f in own.items() if len(p) > 1 and f >= least}
        swallowed = {q[i : i + k] for q, f in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if f >= own[q[i : i + k]]}
        for p, a in frequent.items():
            if p not in swallowed:
                score, _, left, right = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1)}
    return out


@pytest.mark.parametrize(("best", "sent"), [(2_000, 1 << 20), (7, 0)])  # 0: filters too large to send
def test_phrases_equal_brute_force(spark, rows, best, sent):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(3)
    found = {tuple(r) for r in phrases.mine_phrases(docs, least=6, best=best, sent_bytes=sent).collect()}
    assert found == brute_force(rows, 6, best) and {r[0] for r in found} == {"en", "de", "und", "fr"}


@pytest.mark.parametrize("held", [1_000_000, 50])  # 50: handed on early
def test_a_task_hands_on_each_phrase_once(rows, monkeypatch, held):
    monkeypatch.setattr(phrases, "PART_BYTES", 200)
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    texts = [(lang or "und", (text or "").encode()) for _, text, lang, _ in rows[:40]]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*texts)], ["lang", "text"])
    told = [(r["lang"], r["phrase"], r["f"]) for b in phrases.count_batches([batch], 5, lambda size, keys: keys == keys) for r in b.to_pylist()]
    counts = Counter()
    for lang, phrase, f in told:
        counts[lang, phrase] += f
    assert counts["en", ""] == sum(f for (lang, phrase), f in counts.items() if lang == "en" and phrase and " " not in phrase) > 0
    assert (len(told) == len(counts)) == (held > 50)


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_phrases_equal_their_sql(spark, small_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_root}/documents.parquet'")
    assert {tuple(r) for r in phrases.document_phrases(spark, small_root).collect()} == set(con.execute(phrases.REFERENCE_SQL).fetchall())
