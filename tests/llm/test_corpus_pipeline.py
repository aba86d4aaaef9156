"""Every stage of the pipeline on odd rows, and the precision and recall of the secret scan; all texts are made up."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

import corpus_pipeline
from plancast.llm import secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, hidden_places string"
ENGLISH, GERMAN = "the house and garden of an old town were green".split(), "das haus und der garten einer alten stadt waren grün".split()


def prose(seed: int, words: list[str], n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "e", "n", "st"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, prose(n, GERMAN if n % 2 else ENGLISH), "de" if n % 2 else "en", "web") for n in range(60)]
    rows += [(100, None, None, None), (101, "", "en", "web"), (102, "12 34 !", None, "web"), (103, rows[4][1] + " ", "en", "web"), (7, rows[7][1], "de", "web")]
    rows += [(104, rows[8][1] + f' token = "{hashlib.sha1(b"made up").hexdigest()}" ' + prose(900, ENGLISH), "en", "web")]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in rows], SCHEMA).repartition(3).cache()


def test_stages_on_odd_rows(spark, docs, small_root):
    odd = {100, 101, 102}
    ids = lambda rows: sorted(r.doc_id for r in rows.collect())
    every = ids(docs)
    kept = {name: stage(spark, docs, small_root) for name, stage in corpus_pipeline.STAGES}
    assert ids(kept["language"]) == [i for i in every if i not in odd]
    # The texts without words are copies of one another.
    assert ids(kept["near copies"]) == [i for i in every if i not in (101, 103)]
    assert ids(kept["benchmark leaks"]) == ids(kept["secrets"]) == ids(kept["tokens"]) == every
    assert all(kept[name].columns == docs.columns for name in list(kept)[:-1])
    clean = kept["secrets"].where("doc_id = 104").first()
    assert '"[SECRET]"' in clean.text and clean.n_chars == len(clean.text)
    assert corpus_pipeline.hide_secrets(spark, docs.drop("n_chars"), small_root).count() == len(every)


def test_stages_on_an_empty_table(spark, docs, small_root):
    assert all(stage(spark, docs.limit(0), small_root).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_precision_and_recall_on_planted_keys(spark):
    key = lambda n: hashlib.sha256(str(n).encode()).digest()
    shown = lambda n: base64.b64encode(key(n)).decode().replace("=", "A") if n % 2 else key(n).hex()[:40]
    rows = [(n, f'{prose(n, ENGLISH, 8)} api_key = "{shown(n)}" and more') for n in range(60)]
    rows += [(100 + n, f"write to {random.Random(n).choice(ENGLISH)}.garden{1990 + n}@example{n}.org or call 0049-30-{n:08d}") for n in range(60)]
    rows += [(200 + n, f"see house/garden/old_town{n}/green{'.txt' if n % 2 else ''} or www{n}.garden.example.net") for n in range(60)]
    planted = [(1000 + n, f"{prose(n, ENGLISH, 8)} {shown(5000 + n)} and more") for n in range(40)]  # no rule labels these
    found = secrets.find_secrets(spark.createDataFrame([(*r, "a/b") for r in rows + planted], "doc_id long, text string, source string")).toPandas()
    true = found.doc_id.lt(100) | found.doc_id.ge(1000)
    recall = found.doc_id[found.doc_id >= 1000].nunique() / len(planted)
    assert recall >= 0.9 and true.mean() >= 0.95, (recall, true.mean(), found[~true].value.head().tolist())
