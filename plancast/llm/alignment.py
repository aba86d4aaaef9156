"""Alignment of two tokenizers over whole texts, and how often their tokens stand for each other.

Both tokenizers encode the full text.  Wherever a token of each begins with a space at the same byte, the text falls
into windows of token ids, one or a few words long.  The same windows return all over a corpus, so each is aligned once
and remembered by its ids.  Within a window, tokens are cut into groups at the bytes where both tokenizers end one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.llm.corpus import read_documents, slices
from plancast.session import materialize, stored

#: How byte-level vocabularies of this kind split a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between words: no token of either vocabulary reaches across it.
BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")
#: Characters encoded at a time, and the longest run that the faster of two equal encoders takes.
CHUNK, LONG_RUN = 50_000, 200_000
#: Text that a task aligns at a time, and the windows it remembers before it starts anew.
PART_BYTES, MEMORY_WINDOWS = 1 << 20, 120_000
#: Token pairs whose counts every executor gets; the others' are joined.
COMMON_PAIRS = 400_000


def chunks(text: str) -> list[str]:
    """A text with a space before it, cut before single spaces between words into parts that begin with a space."""
    text, cuts = " " + text, [0]
    while len(text) - cuts[-1] > CHUNK and (found := BETWEEN_WORDS.search(text, cuts[-1] + CHUNK)):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], None])]


class ByteCoder:
    """A byte-level BPE vocabulary in the tokenizers library's JSON format; special tokens count as plain text."""

    def __init__(self, file_text: str):
        told = json.loads(file_text)["model"]
        prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in prints]
        byte_of = {chr(b): b for b in prints} | {chr(256 + n): b for n, b in enumerate(hidden)}
        ids = told["vocab"]
        merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in told["merges"]]
        if merged != sorted(merged):
            raise ValueError("The ids of a byte-level vocabulary must follow the order of its merges")
        self.bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        ranks = {self.bytes[i]: i for i in {*merged, *(i for token, i in ids.items() if len(token) == 1)}}
        self.fast = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tokenizers.Tokenizer.from_str(file_text)
        self.whole.encode_special_tokens = True

    def encode(self, parts: list[str]) -> list[int]:
        """Token ids of a text that came in ``chunks``; they always spell it out."""
        ids: list[int] = []
        for part in parts:
            ids += self.fast.encode_ordinary(part) if len(part) <= LONG_RUN else self.whole.encode(part, add_special_tokens=False).ids
        return ids


class PieceCoder:
    """A SentencePiece model, which adds the first space by itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, parts: list[str]) -> list[int]:
        return list(chain.from_iterable(self.model.encode(p[1:]) for p in parts))


def _table(content: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Length of each token in bytes, and whether it begins with a space."""
    return np.array([len(token) for token in content]), np.array([token.startswith(b" ") for token in content])


class Aligner:
    """Cuts encoded texts into groups of tokens that cover the same bytes."""

    def __init__(self, first: ByteCoder, second: PieceCoder):
        self.coders = first, second
        self.tables = _table(first.bytes), _table(second.bytes)
        sizes = [len(sizes) for sizes, _ in self.tables]
        # How a token is written out: within its group, at the end of its side, and at the end of its window.
        self.names = [f"{i}{sign}" for size, signs in zip(sizes, (",|", ",;\n")) for i in range(size) for sign in signs]
        self.forget()

    def forget(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.told: list[str] = []  # by window: its groups, as written out
        self.stops = np.zeros(1, np.int64)  # and where its links end in ``links``
        self.links = np.empty(0, np.int64)

    def _learn(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Aligns windows of token ids that were not met before, all at once."""
        a, b = (np.frombuffer(b"".join(side), np.int32).astype(np.int64) for side in zip(*windows))
        ends = [np.cumsum(sizes[own]) for own, (sizes, _) in zip((a, b), self.tables)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group_a, group_b = (np.searchsorted(shared, e) for e in ends)
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
        window_ends = np.cumsum([len(w[1]) // 4 for w in windows]) - 1
        name_a, name_b = 2 * a + last_a, 2 * len(self.tables[0][0]) + 3 * b + last_b
        name_b[window_ends] += 1
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = name_a
        written[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = name_b
        self.known.update(zip(windows, range(len(self.told), len(self.told) + len(windows))))
        self.told += "".join(map(self.names.__getitem__, written.tolist())).split("\n")[:-1]
        self.stops = np.append(self.stops, len(self.links) + group_b[window_ends] + 1)
        self.links = np.append(self.links, a[last_a] << 32 | b[last_b])

    def _encode(self, text: str | None) -> list[list[int]]:
        """Token ids by each tokenizer, none unless both spell the text out."""
        if text:
            parts = chunks(text)
            ids = [coder.encode(parts) for coder in self.coders]
            if b"".join(map(self.coders[1].bytes.__getitem__, ids[1])) == b" " + text.encode():
                return ids
        return [[], []]

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, np.ndarray]]:
        """Per text: its tokens by each tokenizer, its groups, and its linked pairs in order.

        A text that is null, empty or not spelled out exactly by both tokenizers has none.
        """
        if len(self.told) > MEMORY_WINDOWS:
            self.forget()
        coded = [self._encode(text) for text in texts]
        joined = [np.fromiter(chain.from_iterable(c[side] for c in coded), np.int64) for side in (0, 1)]
        begins = [np.cumsum(sizes[own]) - sizes[own] for own, (sizes, _) in zip(joined, self.tables)]
        marked = [np.flatnonzero(spaced[own]) for own, (_, spaced) in zip(joined, self.tables)]
        _, *cuts = np.intersect1d(*(b[m] for b, m in zip(begins, marked)), assume_unique=True, return_indices=True)
        cuts = [np.append(m[c], len(own)) for m, c, own in zip(marked, cuts, joined)]
        sides = []
        for own, cut in zip(joined, cuts):
            ids, at = own.astype(np.int32).tobytes(), (4 * cut).tolist()
            sides.append([ids[i:j] for i, j in zip(at, at[1:])])
        windows = list(zip(*sides))
        if new := list(dict.fromkeys(w for w in windows if w not in self.known)):
            self._learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, windows), np.int64, len(windows))
        counts = self.stops[numbers + 1] - self.stops[numbers]
        links_to = np.cumsum(np.append(0, counts))
        links = self.links[np.arange(links_to[-1]) + np.repeat(self.stops[numbers] - links_to[:-1], counts)]
        told = list(map(self.told.__getitem__, numbers.tolist()))
        # Every text begins with a space in both encodings, so its windows are its own.
        starts = np.searchsorted(cuts[0][:-1], np.cumsum([0, *(len(c[0]) for c in coded)])).tolist()
        return [(len(ids[0]), len(ids[1]), ";".join(told[i:j]), links[links_to[i] : links_to[j]]) for ids, i, j in zip(coded, starts, starts[1:])]


_OPEN: dict[str, Aligner] = {}


def _open_aligner(vocabulary: str, model: bytes) -> Aligner:
    """One aligner per Python process and pair of vocabularies, so that later tasks know the windows of earlier ones."""
    name = hashlib.sha256(vocabulary.encode() + model).hexdigest()
    if name not in _OPEN:
        _OPEN.clear()
        _OPEN[name] = Aligner(ByteCoder(vocabulary), PieceCoder(model))
    return _OPEN[name]


def align_texts(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text in both vocabularies, cut into groups that cover the same bytes.

    ``byte_vocabulary`` is a byte-level BPE vocabulary (JSON), which encodes the text behind a space; ``piece_model`` a
    SentencePiece model, which adds that space.  Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (such as
    ``1,2|7;3|8,9``), and the linked pairs, those that end a group together: the distinct ``pairs`` (64-bit, the first
    id in the upper half) with their ``times`` (32-bit).  Texts that are null, empty or not spelled out by both
    vocabularies have no tokens.  Repeated rows stay; other columns are ignored; an empty table gives none.
    """
    with open(byte_vocabulary, encoding="utf-8") as file, open(piece_model, "rb") as binary:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), binary.read()))

    def run(batches):
        aligner = _open_aligner(*shared.value)
        for part in slices(batches, PART_BYTES):
            rows = []
            for n_a, n_b, groups, links in aligner.align(part.column("text").to_pylist()):
                pairs, times = np.unique(links, return_counts=True)
                rows.append((n_a, n_b, len(links), groups, pairs.tobytes(), times.astype(np.int32).tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs binary, times binary")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links ``n`` of every ``pair`` in all texts, and whether no other pair of its second token has more (``top``)."""

    def run(batches):
        for batch in batches:
            pairs, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("pairs", np.int64), ("times", np.int32)))
            order = np.argsort(pairs)
            unique, starts = np.unique(pairs[order], return_index=True)
            counts = np.add.reduceat(times[order].astype(np.int64), starts) if len(pairs) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(unique), pa.array(counts)], ["pair", "n"])

    counts = aligned.select("pairs", "times").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))  # met by as many pairs as the first vocabulary has tokens
    return counts.withColumn("top", F.col("n") == F.max("n").over(Window.partitionBy(second)))


def weigh_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Adds how established each text's links are in all of ``aligned``, which should be a written table.

    ``n_links`` counts the links, ``n_best`` those whose pair is the most frequent of its second token, ties included,
    and ``count_sum`` adds up their pairs' counts.  The counts of the ``common_pairs`` most frequent pairs are sent along,
    those of rarer ones joined; ``pairs`` and ``times`` are dropped.
    """
    counts = materialize(pair_counts(aligned))
    common = counts.orderBy(F.desc("n"), "pair").limit(common_pairs).toPandas().sort_values("pair")
    sent = aligned.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy(t) for c, t in (("pair", np.int64), ("n", np.int64), ("top", bool))))

    def run(batches):
        pair, n, top = sent.value
        for batch in batches:
            rows = []
            for own, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist()):
                own, times = np.frombuffer(own, np.int64), np.frombuffer(times, np.int32).astype(np.int64)
                at = np.minimum(np.searchsorted(pair, own), len(pair) - 1)
                hit = pair[at] == own if len(pair) else np.zeros(len(own), bool)
                count = np.where(hit, n[at], 0) if len(pair) else times * 0
                best = times[hit & top[at]].sum() if len(pair) else 0
                rows.append((int(times.sum()), int(best), int(times @ count), [{"pair": p, "times": t} for p, t in zip(own[~hit].tolist(), times[~hit].tolist())]))
            added = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct({"pair": pa.int64(), "times": pa.int64()}))))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [*kept, "n_links", "n_best", "count_sum", "rare"])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    rows = aligned.mapInArrow(run, f"{schema}, n_links long, n_best long, count_sum long, rare array<struct<pair:long,times:long>>")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.inline("rare")).join(counts, "pair").groupBy("row")
    rare = rare.agg(F.sum(F.when(F.col("top"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    full = rows.join(rare, "row", "left").fillna(0, ["more_best", "more_sum"])
    return full.select(*kept, "n_links", (F.col("n_best") + F.col("more_best")).alias("n_best"), (F.col("count_sum") + F.col("more_sum")).alias("count_sum"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two public vocabularies, in the folder that TOKENIZER_DIR names, line up on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_texts(read_documents(spark, root), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    weighed = weigh_links(stored(aligned.withColumn("groups", digest)))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
