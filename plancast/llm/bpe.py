"""BPE encoding and decoding of whole texts with a memory-mapped word lexicon.

The corpus's most frequent words are encoded once and compiled into a minimal acyclic transducer: words
share prefixes and suffixes, and the numbers on the path of a word add up to its row in a table of token
ids.  Executors map the file into memory, so their Python processes share one copy.  Words outside the
lexicon are merged pair by pair, by the vocabulary's exact rules.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
import uuid
from array import array
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm.corpus import read_documents
from plancast.session import shared_dir

#: Words in the lexicon, the most frequent ones; the others are merged when met.
LEXICON_WORDS = 200_000
#: Bytes of remembered words and their tokens after which a process starts a new memory; it keeps the one before, too.
MEMORY_BYTES = 32 << 20
#: What Python needs for a remembered word beside its letters and tokens.
ENTRY_BYTES = 290

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Python splits at these controls, the vocabulary's pattern does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
NO_MERGE = 1 << 62
#: Bytes up to which pieces are merged together, a round for each pair.
LONG_PIECE = 40


class Vocabulary:
    """Merge rules and token strings of a byte-level BPE with word ends."""

    def __init__(self, file_text: str):
        told = json.loads(file_text)
        ids = told["model"]["vocab"]
        self.end = told["model"]["end_of_word_suffix"]
        self.tokens = {i: t for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        pairs = (p if isinstance(p, list) else p.split(" ") for p in told["model"]["merges"])
        self.merges = {ids[a] << 20 | ids[b]: rank << 20 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        # Bytes that print stand for themselves, the others for the characters from 256 on.
        prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = iter(range(256, 512))
        chars = [chr(b if b in prints else next(hidden)) for b in range(256)]
        self.inner, self.last = [ids[c] for c in chars], [ids[c + self.end] for c in chars]
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.rules = np.array([*map(self.merges.get, self.pairs.tolist()), NO_MERGE], np.int64)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: always the pair of lowest rank first, the leftmost of equals."""
        ids = [self.inner[b] for b in piece[:-1]] + [self.last[piece[-1]]]
        if len(ids) > 500:
            return self._merge_long(ids)
        rule = self.merges.get
        ranks = [rule(a << 20 | b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            at = ranks.index(best)
            ids[at : at + 2] = [best & 0xFFFFF]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rule(ids[at] << 20 | ids[at + 1], NO_MERGE)
            if at:
                ranks[at - 1] = rule(ids[at - 1] << 20 | ids[at], NO_MERGE)
        return ids

    def _rules_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and result of merging each pair of tokens, NO_MERGE where they do not merge."""
        pairs = left << 20 | right
        at = np.searchsorted(self.pairs, pairs)
        return self.rules[np.where(self.pairs[np.minimum(at, len(self.pairs) - 1)] == pairs, at, -1)] if len(self.pairs) else np.full(len(left), NO_MERGE)

    def merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` of many pieces at once: all token ids, and where those of each piece end.

        Every round merges one pair in each piece that still has one.
        """
        size = np.array([len(p) for p in pieces], np.int64)
        text = np.frombuffer(b"".join(pieces), np.uint8)
        ids, owner = np.array(self.inner)[text], np.repeat(np.arange(len(pieces)), size)
        final = np.cumsum(size) - 1
        ids[final] = np.array(self.last)[text[final]]
        rules = np.append(self._rules_of(ids[:-1], ids[1:]), NO_MERGE)[: len(ids)]
        rules[final] = NO_MERGE
        done = []
        while len(ids):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rules, starts), np.diff(np.append(starts, len(ids))))
            if not (merges := best != NO_MERGE).all():
                done.append((owner[~merges], ids[~merges]))
                ids, owner, rules, best = (x[merges] for x in (ids, owner, rules, best))
            at = np.flatnonzero(rules == best)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])[: len(at)]]  # the leftmost of equals
            ids[at] = rules[at] & 0xFFFFF
            rules[at] = rules[at + 1]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))  # places after the right halves are gone
            ids, owner, rules = ids[kept], owner[kept], rules[kept]
            after = at[at + 1 < len(ids)]
            after = after[owner[after] == owner[after + 1]]
            rules[after] = self._rules_of(ids[after], ids[after + 1])
            before = at[at > 0] - 1
            before = before[owner[before] == owner[before + 1]]
            rules[before] = self._rules_of(ids[before], ids[before + 1])
        owner, ids = (np.concatenate(x) for x in zip(*done)) if done else (owner, ids)
        return ids[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(pieces)))

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap, for pieces whose pairs are too many to search each time."""
        rule, size = self.merges.get, len(ids)
        after, before = [*range(1, size), -1], [*range(-1, size - 1)]
        heap = [(r, i) for i in range(size - 1) if (r := rule(ids[i] << 20 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if ids[at] < 0 or right < 0 or rule(ids[at] << 20 | ids[right]) != rank:
                continue
            ids[at], ids[right] = rank & 0xFFFFF, -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0 and (r := rule(ids[left] << 20 | ids[after[left]])) is not None:
                    heapq.heappush(heap, (r, left))
        return [i for i in ids if i >= 0]


def pieces_of(text: str) -> list[bytes]:
    """Normalised pieces of a text or word, within which tokens are merged."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final form of sigma
    text = text.lower()
    return [text.encode()] if text.isalpha() else [p.encode() for p in PIECES.findall(text)]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """A minimal acyclic transducer from words to token ids, as one flat block of bytes.

    Words are added in order; a state is frozen once no later word can pass through it, and states with
    equal continuations are merged.  An arc's number counts the words that sort before those behind it.
    """
    known: dict[tuple, int] = {}
    frozen: list[tuple[bool, tuple]] = []  # by state: final, arcs of (byte, target)

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(frozen)
            frozen.append(key)
        return known[key]

    words = sorted(w for w in entries if w)
    path: list[list] = [[False, []]]  # open states along the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            done = freeze(path.pop())
            path[-1][1].append((last[len(path) - 1], done))

    for word in words:
        shared = len(os.path.commonprefix((last, word)))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = freeze(path[0])
    behind = [0] * len(frozen)
    keys, targets, numbers = [], [], []
    for state, (final, arcs) in enumerate(frozen):  # targets are frozen before their sources
        count = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            numbers.append(count)
            count += behind[target]
        behind[state] = count
    finals = [final for final, _ in frozen]
    ends = np.cumsum([0, *(len(entries[w]) for w in words)])
    parts = [keys, targets, numbers, finals, ends, list(chain.from_iterable(entries[w] for w in words))]
    return np.concatenate([np.array([root, *map(len, parts)], np.int64), *(np.asarray(p, np.int64) for p in parts)]).tobytes()


class Lexicon:
    """Looks words up in a compiled lexicon, all words of a batch one byte at a time."""

    def __init__(self, cells: np.ndarray):
        self.root, *sizes = cells[:7].tolist()
        self.keys, self.targets, self.numbers, self.finals, self.ends, self.ids = np.split(cells[7:], np.cumsum(sizes)[:-1])

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """Token ids of each word, None for words that are not in the lexicon."""
        return [self.ids[self.ends[r] : self.ends[r + 1]].tolist() if r >= 0 else None for r in self.rows(words).tolist()]

    def rows(self, words: list[bytes]) -> np.ndarray:
        """Row of each word in the table of token ids, -1 for words that are not in the lexicon."""
        out = np.full(len(words), -1)
        if not len(self.keys):
            return out
        size = np.array([len(w) for w in words])
        live = np.argsort(-size, kind="stable")
        size, text = size[live], np.frombuffer(b"".join(words), np.uint8)
        start = (np.cumsum([0, *map(len, words)])[:-1])[live]
        state, row = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        for depth in range(int(size[0]) if len(size) else 0):
            there = np.flatnonzero((size > depth) & (state >= 0))
            if not len(there):
                break
            key = state[there] << 8 | text[start[there] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            state[there] = np.where(hit, self.targets[arc], -1)
            row[there] += np.where(hit, self.numbers[arc], 0)
        found = (state >= 0) & (self.finals[state] > 0)
        out[live[found]] = row[found]
        return out


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    cells = array("I", ids)
    if sys.byteorder == "big":
        cells.byteswap()
    return cells.tobytes()


class Encoder:
    """Encodes texts word by word and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.memory: dict[str, tuple[bytes, str]] = {}
        self.older: dict[str, tuple[bytes, str]] = {}
        self.bytes = 0
        self.split_special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def _tokens_of(self, pieces: list[bytes]) -> dict[bytes, tuple[bytes, str]]:
        """Packed token ids and token strings of distinct pieces, from the lexicon or merged now."""
        rows = self.lexicon.rows(pieces)
        known, new = np.flatnonzero(rows >= 0), [p for p, r in zip(pieces, rows.tolist()) if r < 0]
        begins, ends = self.lexicon.ends[rows[known]], self.lexicon.ends[rows[known] + 1]
        sizes = ends - begins
        places = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        short = [p for p in new if len(p) <= LONG_PIECE]
        merged, merged_ends = self.vocabulary.merge_all(short)
        ids = np.concatenate([self.lexicon.ids[places], merged])
        cells, names = ids.astype("<u4").tobytes(), [*map(self.vocabulary.tokens.__getitem__, ids.tolist())]
        ends = np.concatenate([np.cumsum(sizes), merged_ends + sizes.sum()]).tolist()
        order = [*[pieces[i] for i in known.tolist()], *short]
        out = {p: (cells[4 * a : 4 * b], " ".join(names[a:b])) for p, a, b in zip(order, [0, *ends], ends)}
        for piece in new:
            if len(piece) > LONG_PIECE:
                own = self.vocabulary.merge(piece)
                out[piece] = packed(own), " ".join([self.vocabulary.tokens[i] for i in own])
        return out

    def _learn(self, words: set[str]) -> None:
        """Remembers the tokens of all ``words``, and as many others as the limit allows."""
        if self.bytes > MEMORY_BYTES:
            self.memory, self.older, self.bytes = {}, self.memory, 0
        new = list(words.difference(self.memory))
        known = {w: self.older[w] for w in new if w in self.older}
        new = [w for w in new if w not in known]
        pieces = [pieces_of(w) for w in new]
        tokens = self._tokens_of(list(dict.fromkeys(chain.from_iterable(pieces))))
        name, special = self.vocabulary.tokens, self.vocabulary.special
        for word, own in zip(new, pieces):
            if word in special:
                known[word] = packed([special[word]]), name[special[word]]
            elif len(own) == 1:
                known[word] = tokens[own[0]]
            else:
                ids, names = zip(*[tokens[p] for p in own]) if own else ((), ())
                known[word] = b"".join(ids), " ".join(names)
        self.bytes += ENTRY_BYTES * len(known) + 2 * sum(map(len, known)) + sum([len(ids) for ids, _ in known.values()])
        self.memory |= known

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """Per text: its token ids as little-endian unsigned 32-bit integers, and the decoded text."""
        split = []
        for text in texts:
            parts = [text or ""]
            if self.split_special and "<|" in parts[0]:
                parts = self.split_special.split(parts[0])
            words: list[str] = []
            for at, part in enumerate(parts):
                if at % 2:
                    words.append(part)
                elif SEPARATORS.search(part):
                    words.extend(p.decode() for p in pieces_of(part))
                else:
                    words.extend(part.split())
            split.append(words)
        self._learn(set(chain.from_iterable(split)))
        out = []
        for words in split:
            found = [self.memory[w] for w in words]
            out.append((b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[1]])))
        return out


_OPEN: dict[str, Encoder] = {}


def _open_encoder(lexicon_name: str, vocabulary_text: str) -> Encoder:
    """One encoder per Python process, so that later tasks know the words of earlier ones."""
    if lexicon_name not in _OPEN:
        _OPEN.clear()  # frees the encoder of an earlier job before the new one takes its place
        _OPEN[lexicon_name] = Encoder(Vocabulary(vocabulary_text), Lexicon(np.memmap(SparkFiles.get(lexicon_name), np.int64, "r")))
    return _OPEN[lexicon_name]


def _frequent_pieces(texts: DataFrame, size: int) -> list[bytes]:
    def run(batches):
        for batch in batches:
            words, pieces = Counter(), Counter()
            for text in batch.column(0).to_pylist():
                words.update((text or "").split())
            for word, times in words.items():
                for piece in pieces_of(word):
                    pieces[piece] += times
            yield pa.RecordBatch.from_arrays([pa.array(pieces.keys(), pa.binary()), pa.array(pieces.values(), pa.int64())], ["piece", "n"])

    counts = texts.mapInArrow(run, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [bytes(r.piece) for r in counts.where("n > 1").orderBy(F.desc("n"), "piece").limit(size).collect()]


def _publish(spark: SparkSession, content: bytes) -> str:
    """Put a file where every executor gets a local copy of it; returns its name there."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(shared_dir(spark, "lexicons", name))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        for at in range(0, len(content), 1 << 20):
            stream.write(bytearray(content[at : at + (1 << 20)]))
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_decode(
    docs: DataFrame,
    vocabulary_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lexicon_words: int = LEXICON_WORDS,
) -> DataFrame:
    """Token ids and decoded text of every whole text.

    ``vocabulary_file`` is a BPE vocabulary in the tokenizers library's JSON format, of the kind with
    word ends and lower-cased text.  Returns ``doc_id``, ``n_tokens``, ``token_ids`` (unsigned 32-bit
    integers, little-endian, one after the other) and ``decoded`` (token strings joined by spaces, as
    the vocabulary names no decoder).  A null text counts as empty and has no tokens; repeated rows stay;
    other columns are ignored; an empty table gives none.  The lexicon changes the speed only, never a result.  Ids equal
    those of the tokenizers library but for letters that are newer than the Unicode tables of this Python.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        told = file.read()
    rules = Vocabulary(told)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    frequent = _frequent_pieces(rows.select("text"), lexicon_words)
    name = _publish(spark, compile_lexicon({p: rules.merge(p) for p in frequent}))
    shared = spark.sparkContext.broadcast(told)

    def run(batches):
        encoder = _open_encoder(name, shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # a few texts at a time bound the memory
                part = batch.slice(at, 500)
                ids, decoded = zip(*encoder.encode(part.column(1).to_pylist()))
                columns = [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "token_ids", "decoded"])

    return rows.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary, decoded string")


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and decoded text, to compare encodings between runs."""
    coded = encode_decode(read_documents(spark, root), default_vocabulary())
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
