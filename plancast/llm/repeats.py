"""Removes long byte strings that repeat across a corpus, found by merging Burrows-Wheeler transforms.

A string of 100 bytes can only repeat if its least 24-byte gram, by hash, does.  Stretches around repeated
least grams are therefore dealt out by gram, so that equal strings meet, and the rest of the text stays where
it is.  Each part sorts the suffixes of its shards by themselves and merges their transforms by refining the
interleave: every round compares the suffixes one symbol further, without sorting them anew.  A symbol is a
block of 20 bytes, so five rounds settle which suffixes share their first 100 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import bloom
from plancast.llm.corpus import read_documents, sent_if_small, text_bytes
from plancast.session import materialize, stored

LENGTH, GRAM, BLOCK = 100, 24, 20
#: Bytes of one shard whose suffixes are sorted together, and of the shards that one task merges.
SHARD_BYTES, PART_BYTES = 1 << 19, 1 << 21
#: Text whose grams are looked up together in a filter that is not sent.
ASKED_BYTES = 4 << 20
#: Different stretches with one least gram above which they are dealt out string by string.
HOT_STRETCHES = 20_000

PRIME = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hashes of all stretches of ``size`` bytes, joined from those of powers of two."""
    power = lambda n: np.uint64(pow(PRIME, n, 1 << 64))
    doubled, span, out, have = BYTE_CODES[text], 1, None, 0
    while True:
        if size & span:
            out = doubled if out is None else out[: len(text) - have - span + 1] * power(span) + doubled[have:]
            have += span
        if have == size:
            return out
        doubled = doubled[:-span] * power(span) + doubled[span:]
        span *= 2


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: len(values) - width + span], values[width - span :]) if width > span else values


def _least_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """The joined texts, the hashes of their grams, the least gram of every string, and which strings lie within one text."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    if len(joined) < LENGTH:
        return None
    grams = gram_hashes(joined, GRAM)
    grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    inside = np.ones(len(joined), bool)
    for end in np.cumsum([len(t) for t in texts]).tolist():
        inside[max(0, end - LENGTH + 1) : end] = False
    return joined, grams, _sliding(grams, LENGTH - GRAM + 1, np.minimum), inside[: len(joined) - LENGTH + 1]


def _texts(batches, rows: int = 200):
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, [t.encode() for t in part.column("text").to_pylist()]


def _count_grams(batches):
    for _, texts in _texts(batches, 5_000):
        keys = []
        for at in range(0, len(texts), 200):
            if (found := _least_grams(texts[at : at + 200])) is not None:
                _, grams, least, inside = found
                # A gram counts wherever it is the least of some string; strings across texts count as above all.
                wide = np.pad(np.where(inside, least, 0), LENGTH - GRAM)
                keys.append(grams[(_sliding(wide, LENGTH - GRAM + 1, np.maximum) == grams)])
        if keys:
            yield bloom.packed(np.concatenate(keys))


STRETCH = "doc_id long, text_key long, start long, strings long, gram long, content binary"


def _stretches(part: pa.RecordBatch, texts: list[bytes], repeated) -> pa.RecordBatch | None:
    """Runs of neighbouring strings with the same least gram, where that gram is in the filter ``repeated``."""
    if (found := _least_grams(texts)) is None:
        return None
    joined, _, least, inside = found
    begins = np.flatnonzero(inside & ~(np.append(False, inside[:-1]) & (least == np.append(least[:1], least[:-1]))))
    stops = np.flatnonzero(inside & ~(np.append(inside[1:], False) & (least == np.append(least[1:], least[-1:])))) + 1
    use = repeated.levels(least[begins], 1) > 0
    begins, stops = begins[use], stops[use]
    offsets = np.cumsum([0, *(len(t) for t in texts)])
    text = np.searchsorted(offsets, begins, "right") - 1
    whole = joined.tobytes()
    content = [whole[a : b + LENGTH - 1] for a, b in zip(begins.tolist(), stops.tolist())]
    ids = [part.column(c).take(pa.array(text)) for c in ("doc_id", "text_key")]
    columns = [*ids, *(pa.array(x) for x in (begins - offsets[text], stops - begins, least[begins].view(np.int64))), pa.array(content, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "strings", "gram", "content"])


NO_STRETCHES = pa.schema([*((c, pa.int64()) for c in ("doc_id", "text_key", "start", "strings", "gram")), ("content", pa.binary())]).empty_table()


def repeated_stretches(rows: DataFrame, sent_bytes: int) -> DataFrame:
    """All stretches whose least gram occurs more than once.

    The filter of repeated grams goes to every executor if it has ``sent_bytes`` at most; otherwise the texts'
    grams are taken to its segments, some texts at a time.
    """
    segments = bloom.build(rows.mapInArrow(_count_grams, bloom.PACKED), least=2, most_levels=1)
    whole = bloom.gathered(segments, sent_bytes)
    if whole is not None:
        repeated = rows.sparkSession.sparkContext.broadcast(whole)

        def run(batches):
            for part, texts in _texts(batches):
                if (found := _stretches(part, texts, repeated.value)) is not None:
                    yield found

        return rows.mapInArrow(run, STRETCH)

    def each(part: pa.Table, seen) -> pa.Table:
        found = [_stretches(slice_, texts, seen) for slice_, texts in _texts(part.combine_chunks().to_batches())]
        return pa.Table.from_batches([f for f in found if f is not None], NO_STRETCHES.schema)

    def ask(part: pa.Table) -> pa.Table:
        asked = bloom.AskedKeys()
        each(part, asked)
        out = pa.Table.from_batches([bloom.packed(np.concatenate([np.empty(0, np.uint64), *asked.keys]))])
        return out.select(["segment", "keys"]).add_column(0, "part", pa.array(np.full(len(out), part.column("part")[0].as_py())))

    def answer(part: pa.Table, found: pa.Table) -> pa.Table:
        return each(part, bloom.FoundLevels(found)) if len(part) and len(found) else NO_STRETCHES

    parted = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(text_bytes(rows) // ASKED_BYTES + 1)))
    found = bloom.look_up(parted.groupBy("part").applyInArrow(ask, "part long, segment int, keys binary"), segments)
    return parted.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(answer, STRETCH)


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    """Order by symbol that keeps equals in place, in two passes of 16 bits."""
    order = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((symbols[order] >> 16).astype(np.uint16), kind="stable")]


def shard_transform(symbols: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard's suffix order, and its transform: the symbol before each suffix in that order.

    ``symbols`` has the block that begins at each byte; suffixes and blocks run on from the shard's end to its
    beginning.  Sorting goes from the last of ``rounds`` symbols to the first.
    """
    order = np.arange(len(symbols))
    for _ in range(rounds):
        order = (order - BLOCK) % len(symbols)
        order = order[_stable_order(symbols[order])]
    return order, symbols[(order - BLOCK) % len(symbols)]


def merge_transforms(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard of each suffix in the merged order, and a number for each distinct beginning of ``rounds`` symbols.

    The n-th entry of a shard always stands for its n-th suffix.  A round takes the symbols before the suffixes as
    interleaved so far and deals the entries out by them, which puts all suffixes in order one symbol further.
    Beginnings differ where the new symbol does or where what follows it did in the round before.
    """
    shards = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    every = np.concatenate(transforms)
    begins, shard = np.zeros(len(every), np.int64), shards
    for _ in range(rounds):
        symbol = np.empty_like(every)
        symbol[np.argsort(shard, kind="stable")] = every
        order = _stable_order(symbol)
        symbol, followed, shard = symbol[order], begins[order], shard[order]
        begins = np.cumsum(np.append(False, (symbol[1:] != symbol[:-1]) | (followed[1:] != followed[:-1])))
    return shard, begins


def later_strings(contents: list[bytes], strings: np.ndarray, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """Places in the joined ``contents`` whose string of LENGTH bytes also begins at an earlier place.

    Only the first ``strings`` places of each content are strings.
    """
    text = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.array([len(c) for c in contents])
    ends = np.cumsum(sizes)
    cuts = np.unique(np.append(ends[np.flatnonzero(np.diff(ends // shard_bytes))], ends[-1]))
    bounds = list(zip(np.append(0, cuts[:-1]).tolist(), cuts.tolist()))
    blocks = [gram_hashes(np.append(text[a:b], np.resize(text[a:b], BLOCK - 1)), BLOCK) for a, b in bounds]
    symbols = np.unique(np.concatenate(blocks), return_inverse=True)[1]
    rounds = LENGTH // BLOCK
    sorted_shards = [shard_transform(symbols[a:b], rounds) for a, b in bounds]
    shard, begins = merge_transforms([t for _, t in sorted_shards], rounds)
    place = np.empty(len(text), np.int64)
    place[np.argsort(shard, kind="stable")] = np.concatenate([order + a for (order, _), (a, _) in zip(sorted_shards, bounds)])
    own = np.arange(len(text)) - np.repeat(ends - sizes, sizes) < np.repeat(strings, sizes)
    place, begins = place[own[place]], begins[own[place]]
    first = np.minimum.reduceat(place, np.flatnonzero(np.append(True, begins[1:] != begins[:-1])))
    number = np.cumsum(np.append(False, begins[1:] != begins[:-1]))
    return np.sort(place[place != first[number]])


SPAN = "doc_id long, text_key long, begin long, stop long"


def _merge_part(group: pa.Table) -> pa.Table:
    group = group.sort_by([("doc_id", "ascending"), ("text_key", "ascending"), ("start", "ascending")])
    contents = group.column("content").to_pylist()
    later = later_strings(contents, group.column("strings").to_numpy())
    offsets = np.cumsum([0, *map(len, contents)])
    row = np.searchsorted(offsets, later, "right") - 1
    fresh = np.append(True, (later[1:] != later[:-1] + 1) | (row[1:] != row[:-1]))[: len(later)]
    heads, tails = later[fresh], later[np.append(fresh[1:], True)[: len(later)]]
    row = row[fresh]
    begin = group.column("start").to_numpy()[row] - offsets[row]
    ids = {c: group.column(c).to_numpy()[row] for c in ("doc_id", "text_key")}
    return pa.table({**ids, "begin": begin + heads, "stop": begin + tails + LENGTH})


def repeated_spans(rows: DataFrame, sent_bytes: int = bloom.SENT_BYTES) -> DataFrame:
    """Byte spans covered by strings that also begin earlier; rows have ``doc_id``, ``text_key`` and ``text``, spans may overlap."""
    # Found twice, once to keep the places and once for the contents: cheaper than storing the contents of all copies.
    keyed = repeated_stretches(rows, sent_bytes).withColumn("content_key", F.xxhash64("content"))
    places = stored(keyed.drop("content", "gram"))
    place = F.struct("doc_id", "text_key", "start")

    def firsts(of: DataFrame) -> DataFrame:
        # Equal stretches are judged once, where they occur first: copies of a passage never pile up in a part.
        return of.groupBy("content_key").agg(F.min(place).alias("first"), *(F.first(c).alias(c) for c in ("strings", "gram", "content")))

    def later(of: DataFrame, first: DataFrame) -> DataFrame:
        again = of.join(first.select("content_key", "first"), "content_key").where(place > F.col("first"))
        return again.select("doc_id", "text_key", F.col("start").alias("begin"), (F.col("start") + F.col("strings") + LENGTH - 1).alias("stop"))

    first = stored(firsts(keyed))
    hot = materialize(first.groupBy("gram").count().where(F.col("count") > HOT_STRETCHES).select("gram"))
    at = F.explode(F.sequence(F.lit(0).cast("long"), F.col("strings") - 1))
    single = first.join(hot, "gram", "left_semi").select("first.*", "content", at.alias("at"))
    single = single.select("doc_id", "text_key", (F.col("start") + F.col("at")).alias("start"), F.lit(1).cast("long").alias("strings"), F.expr(f"substring(content, int(at) + 1, {LENGTH})").alias("content"))
    single = single.withColumn("content_key", F.xxhash64("content")).withColumn("gram", F.col("content_key"))
    total = first.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    part = F.pmod(F.xxhash64("gram"), F.lit(total // PART_BYTES + 1))
    merged = first.join(hot, "gram", "left_anti").select("first.*", "strings", "gram", "content")
    merged = merged.groupBy(part.alias("part")).applyInArrow(_merge_part, SPAN)
    return merged.unionByName(later(places, first)).unionByName(later(single, firsts(single)))


def _joined_spans(batches):
    """Overlapping and touching spans of a text made one."""
    for batch in batches:
        out = []
        for spans in batch.column("spans").to_pylist():
            removed: list[dict] = []
            for span in spans:
                if removed and span["begin"] <= removed[-1]["stop"]:
                    removed[-1]["stop"] = max(removed[-1]["stop"], span["stop"])
                else:
                    removed.append(span)
            out.append(removed)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, batch.schema.field("spans").type)], ["doc_id", "text_key", "spans"])


def _cut(batches):
    for part, texts in _texts(batches):
        out = []
        for text, spans in zip(texts, part.column("spans").to_pylist()):
            edges = [0, *(x for s in spans or () for x in (s["begin"], s["stop"])), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(text), len(text) - len(kept), len(spans or ()), kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sent_bytes: int = bloom.SENT_BYTES) -> DataFrame:
    """Every text without the bytes that strings of 100 bytes cover which begin earlier in the corpus.

    Earlier means a smaller id, or the same text at an earlier byte.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the remaining UTF-8 bytes, which may begin or end inside a
    character.  Null texts count as empty; rows that repeat an id with its text are treated alike and are not
    earlier than one another; other columns are ignored; an empty table gives none.  A filter of repeated grams
    above ``sent_bytes`` stays where it is; the result is the same.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    # A copy of a whole text goes completely, or not at all if it is shorter than a string.
    narrow = rows.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("stop"))
    first = narrow.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    copies = materialize(narrow.join(first, "text_key").where("doc_id > first_id").select("doc_id", "text_key", "stop").distinct())
    spans = repeated_spans(rows.join(sent_if_small(copies), ["doc_id", "text_key"], "left_anti"), sent_bytes)
    whole = copies.where(F.col("stop") >= LENGTH).select("doc_id", "text_key", F.lit(0).cast("long").alias("begin"), "stop")
    by_text = spans.unionByName(whole).groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("begin", "stop"))).alias("spans"))
    by_text = materialize(by_text.mapInArrow(_joined_spans, "doc_id long, text_key long, spans array<struct<begin:long,stop:long>>"))
    return rows.join(sent_if_small(by_text), ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once repeated strings are removed, as a digest."""
    return remove_repeats(read_documents(spark, root)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
