"""Token alignment against a byte-by-byte version, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plancast.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
LONG = "The internationalisation of 12,345 näive  words\t<|endoftext|> isn't ‹trivial› — 日本語 <s> <0x0A>. "
TEXTS = {0: None, 1: "", 2: " ", 3: "a▁b", 4: LONG, 5: LONG, 6: "\x00 nul\r\n\n", 7: LONG * 900, 8: "x" * 3000 + " y", 9: "ﬁ é   ", 10: "hello world, hello worlds"}


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    byte, piece = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte.encode_special_tokens = True
    groups: dict[int, list] = {}
    sizes = {}
    for i, text in texts.items():
        groups[i], sizes[i] = [], (0, 0)
        if not text:
            continue
        coded = byte.encode(" " + text, add_special_tokens=False)
        chars = {c: b for b, c in zip(range(256), _byte_letters())}
        a = [(n, len(bytes(chars[c] for c in t))) for n, t in zip(coded.ids, coded.tokens)]
        b = [(n, 1 if piece.is_byte(n) else len(piece.id_to_piece(n).replace("▁", " ").encode())) for n in piece.encode(text)]
        if "▁" in text:
            continue
        sizes[i] = len(a), len(b)
        ends = [set(), set()]
        for side, own in enumerate((a, b)):
            at = 0
            for _, size in own:
                at += size
                ends[side].add(at)
        shared = ends[0] & ends[1]
        groups[i] = [([], []) for _ in shared]
        for side, own in enumerate((a, b)):
            at = number = 0
            for n, size in own:
                at += size
                groups[i][number][side].append(n)
                number += at in shared
    links = {i: [(a[-1], b[-1]) for a, b in own] for i, own in groups.items()}
    counts = Counter(p for own in links.values() for p in own)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = {}
    for i, own in groups.items():
        told = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        out[i] = (*sizes[i], len(own), len(own), sum(counts[p] == best[p[1]] for p in links[i]), sum(counts[p] for p in links[i]), hashlib.sha256(told.encode()).hexdigest() if told else "")
    return out


def _byte_letters() -> list[str]:
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in prints else next(hidden)) for b in range(256)]


@pytest.mark.parametrize("common", [400_000, 5])
def test_alignment_equals_brute_force(spark, common):
    rows = [(i, t, "a", "b") for i, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, rare string").repartition(3)
    aligned = alignment.align_texts(docs, *FILES).withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).cache()
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in alignment.weigh_links(aligned, common).collect()}
    assert found == brute_force(TEXTS)
    assert found[4] == found[5] and found[7][0] > 900 * 20 and found[3] == (0, 0, 0, 0, 0, 0, "")


def test_alignment_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align_texts(nothing, *FILES)).count() == 0


def test_long_texts_are_encoded_as_if_whole(monkeypatch):
    whole = Tokenizer.from_file(FILES[0])
    whole.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as file:
        coder = alignment.ByteCoder(file.read())
    monkeypatch.setattr(alignment, "CHUNK", 7)
    for text in (LONG * 3, "\n" * 300_000 + "end of it"):
        parts = alignment.chunks(text)
        assert "".join(parts) == " " + text and all(p[0] == " " for p in parts)
        assert coder.encode(parts) == whole.encode(" " + text, add_special_tokens=False).ids
