"""A Bloom filter of counts, built over a cluster and as large as its entries need.

A key seen ``c`` times is entered at level 1, 2, ... up to the logarithm of ``c``; a count is read back by
probing the levels in turn until one is missing.  Keys are dealt to segments by their first byte, and all
probes of a key stay in its segment, so segments are counted and filled independently.  A small filter can be
sent whole to every executor; keys are taken to the segments of a large one.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.session import materialize

SEGMENTS = 256
PROBES = 7
BITS_PER_ENTRY = 10
#: Count ratio between two levels.
BASE = 1.5
#: Greatest filter that is sent whole to every executor.
SENT_BYTES = 160 << 20
PACKED = "segment int, keys binary, counts binary"


def levels_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)


#: Mean count of a level, as counts within it are about equally frequent; 0 for level 0.
MEAN_COUNT = np.array([0.0, *((np.ceil(BASE**j) + max(np.ceil(BASE ** (j + 1)) - 1, np.ceil(BASE**j))) / 2 for j in range(80))])


def packed(keys: np.ndarray, times: np.ndarray | None = None) -> pa.RecordBatch:
    """The distinct 64-bit keys and their counts, one row per segment; 40 bits of each key are kept.

    A key counts once wherever it stands, or as often as ``times`` says.
    """
    if times is None:
        unique, counts = np.unique(keys >> np.uint64(24), return_counts=True)
    else:
        order = np.argsort(keys)
        unique, starts = np.unique(keys[order] >> np.uint64(24), return_index=True)
        counts = np.add.reduceat(times[order], starts) if len(keys) else times
    at = np.searchsorted(unique, np.arange(SEGMENTS + 1, dtype=np.uint64) << np.uint64(32))
    low, counts = unique.astype(np.uint32), counts.astype(np.uint32)
    used = [s for s in range(SEGMENTS) if at[s] < at[s + 1]]
    columns = [pa.array(used, pa.int32()), *(pa.array([x[at[s] : at[s + 1]].tobytes() for s in used], pa.binary()) for x in (low, counts))]
    return pa.RecordBatch.from_arrays(columns, ["segment", "keys", "counts"])


def _hashes(low: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 32-bit hashes of each key for a level, from which all its probes follow."""
    x = (low.astype(np.uint64) + np.uint64(level << 32)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x & np.uint64(0xFFFFFFFF), x >> np.uint64(32) | np.uint64(1)


def _place(first: np.ndarray, step: np.ndarray, probe: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    """Bit of a probe in segments of so many ``bits``, by scaling a 32-bit hash."""
    return ((first + np.uint64(probe) * step & np.uint64(0xFFFFFFFF)) * bits) >> np.uint64(32)


class CountFilter:
    """Bits of all segments in one array."""

    def __init__(self, segments):
        """``segments`` yields numbers and contents; segments that it lacks stay empty."""
        content = bytearray(1)
        self.begin, self.bits = np.zeros(SEGMENTS, np.uint64), np.full(SEGMENTS, 8, np.uint64)
        for segment, bits in segments:
            self.begin[segment], self.bits[segment] = len(content) * 8, len(bits) * 8
            content += bits
        self.content = np.frombuffer(content, np.uint8)

    def levels(self, keys: np.ndarray, most: int = 79) -> np.ndarray:
        """Level of each 64-bit key, 0 for keys that were not entered; rarely too high, never too low."""
        out = np.zeros(len(keys), np.int64)
        segment, low = (keys >> np.uint64(56)).astype(np.int64), (keys >> np.uint64(24)).astype(np.uint32)
        alive, begin, bits = np.arange(len(keys)), self.begin[segment], self.bits[segment]
        for level in range(1, most + 1):
            first, step = _hashes(low, level)
            for probe in range(PROBES):
                at = begin + _place(first, step, probe, bits)
                hit = self.content[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
                alive, begin, bits, low, first, step = (x[hit] for x in (alive, begin, bits, low, first, step))
            if not len(alive):
                break
            out[alive] = level
        return out


def build(rows: DataFrame, least: int = 1, most_levels: int = 79) -> DataFrame:
    """Sums the counts in ``rows`` of ``packed`` keys and enters the keys seen ``least`` times or more.

    Counts above ``most_levels`` levels read as that level; one level tells only whether a key is in.
    Returns the ``bits`` of each ``segment``, in proportion to its entries.
    """

    def fill(group: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([np.frombuffer(b, np.uint32) for b in group.column(c).to_pylist()]) for c in ("keys", "counts"))
        order = np.argsort(keys, kind="stable")
        keys, starts = np.unique(keys[order], return_index=True)
        counts = np.add.reduceat(counts[order].astype(np.int64), starts)
        keys, level = keys[counts >= least], np.minimum(levels_of(counts[counts >= least]), most_levels)
        size = int(level.sum()) * BITS_PER_ENTRY // 8 + 1
        flags = np.zeros(size * 8, bool)
        for j in range(1, int(level.max(initial=0)) + 1):
            first, step = _hashes(keys[level >= j], j)
            for probe in range(PROBES):
                flags[_place(first, step, probe, np.uint64(size * 8))] = True
        return pa.table({"segment": pa.array([group.column("segment")[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    return materialize(rows.groupBy("segment").applyInArrow(fill, "segment int, bits binary"))


def gathered(segments: DataFrame, most_bytes: int = SENT_BYTES) -> CountFilter | None:
    """The whole filter, or None if it has more than ``most_bytes``."""
    size = segments.agg(F.sum(F.octet_length("bits").cast("long"))).first()[0] or 0
    return CountFilter((r.segment, r.bits) for r in segments.toLocalIterator()) if size <= most_bytes else None


def look_up(asked: DataFrame, segments: DataFrame) -> DataFrame:
    """Adds the ``levels``, a byte each, of the ``keys`` in rows of ``part``, ``segment`` and ``keys``.

    Each segment comes ahead of the keys that are looked up in it, so a task holds one segment at a time.
    """

    def run(batches):
        held, seen = -1, CountFilter([])
        for batch in batches:
            out = []
            for segment, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[1]):
                rows = list(rows)
                if segment != held:
                    held, seen = segment, CountFilter([(segment, rows.pop(0)[2])] if rows[0][0] is None else [])
                low = np.frombuffer(b"".join(r[2] for r in rows), np.uint32).astype(np.uint64)
                found = seen.levels(np.uint64(segment << 56) | low << np.uint64(24)).astype(np.uint8).tobytes()
                at = 0
                for part, _, keys in rows:
                    out.append((part, segment, keys, found[at : at + len(keys) // 4]))
                    at += len(keys) // 4
            types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["part", "segment", "keys", "levels"])

    first = segments.select(F.lit(None).cast("long").alias("part"), "segment", F.col("bits").alias("keys"))
    dealt = first.unionAll(asked.select("part", "segment", "keys")).repartition(SEGMENTS, "segment").sortWithinPartitions("segment", F.asc_nulls_first("part"))
    return dealt.mapInArrow(run, "part long, segment int, keys binary, levels binary")


class FoundLevels:
    """Levels that were looked up for a set of keys, read like the filter itself."""

    def __init__(self, rows: pa.Table):
        own = sorted(zip(*(rows.column(c).to_pylist() for c in ("segment", "keys", "levels"))))
        self.keys = np.concatenate([np.frombuffer(k, np.uint32) + np.uint64(s << 32) for s, k, _ in own])
        self.found = np.frombuffer(b"".join(x for *_, x in own), np.uint8).astype(np.int64)

    def levels(self, keys: np.ndarray, most: int = 79) -> np.ndarray:
        return self.found[np.searchsorted(self.keys, keys >> np.uint64(24))]


class AskedKeys:
    """Notes the keys whose levels are asked for, and answers 0."""

    def __init__(self):
        self.keys: list[np.ndarray] = []

    def levels(self, keys: np.ndarray, most: int = 79) -> np.ndarray:
        self.keys.append(keys)
        return np.zeros(len(keys), np.int64)
