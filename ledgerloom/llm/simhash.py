"""Near-duplicate groups by SimHash fingerprints, found by hashing into a ball.

Two 64-bit fingerprints are linked when at most three bits differ. One of the
three falls into one of three bit blocks; with that block left out at most two
bits still differ, and then some value lies within one bit of both. So each
distinct fingerprint is sent to every value within half the distance, for each
block left out, and linked fingerprints meet at one of them. Those that meet
are compared in full, which makes the search exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.graph import connected_components
from ..sources.store import Stage
from .texts import map_texts

SEED = 42
BLOCKS = (range(0, 22), range(22, 43), range(43, 64))
MAX_BITS = 3
# Groups up to this size are compared pair by pair; in larger ones a spanning
# forest is grown, so that links stay fewer than fingerprints.
SMALL_GROUP = 12
HASHES_AT_ONCE = 65_536


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) > shingle:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths).tolist()
        pieces = map(joined.__getitem__, map(slice, starts, ends[shingle - 1 :].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), np.uint64)
    else:
        hashes = np.array([xxh64_intdigest(joined, SEED)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _meeting_points() -> list[tuple[int, int]]:
    """``(kept bits, flip)`` for every block left out and every value within one bit.

    The flip also marks the block in its own bits, which are all 0 otherwise."""
    points = []
    for block in BLOCKS:
        left_out = sum(1 << b for b in block)
        mark = 1 << block[0]
        flips = [0, *(1 << b for b in range(64) if b not in block)]
        points += [(_signed(~left_out & (1 << 64) - 1), _signed(flip | mark)) for flip in flips]
    return points


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether at most ``MAX_BITS`` bits differ; counted on unsigned values, as
    NumPy counts the bits of a negative number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS


def _forest(group: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join each fingerprint of ``group`` to its linked ones, without cycles."""
    left, right = [], []
    while len(group):
        frontier, group = [group[0]], group[1:]
        while frontier and len(group):
            one = frontier.pop()
            near = _near(group, one)
            found, group = group[near], group[~near]
            left.append(np.full(len(found), one))
            right.append(found)
            frontier.extend(found)
    return left, right


def _links(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs among fingerprints with equal keys; ``keys`` are sorted."""
    left, right = [prints[:0]], [prints[:0]]
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    for g in np.flatnonzero(sizes > SMALL_GROUP):
        a, b = _forest(prints[edges[g] : edges[g + 1]])
        left += a
        right += b
    small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
    keys, prints = keys[small], prints[small]
    for gap in range(1, SMALL_GROUP):
        near = (keys[gap:] == keys[:-gap]) & _near(prints[gap:], prints[:-gap])
        left.append(prints[:-gap][near])
        right.append(prints[gap:][near])
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """``src, dst``: links between the distinct fingerprints in column
    ``fingerprint``, enough to join all that are linked directly or in turn."""
    points = F.array(*[F.struct(F.lit(kept).alias("kept"), F.lit(flip).alias("flip")) for kept, flip in _meeting_points()])
    met = prints.select("fingerprint", F.explode(points).alias("p")).select(
        F.col("fingerprint").bitwiseAND(F.col("p.kept")).bitwiseXOR(F.col("p.flip")).alias("key"), "fingerprint"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            found = np.concatenate([found, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                left, right = _links(keys[:whole], found[:whole])
                yield pa.RecordBatch.from_pydict({"src": left, "dst": right})
                keys, found = keys[whole:], found[whole:]
        left, right = _links(keys, found)
        yield pa.RecordBatch.from_pydict({"src": left, "dst": right})

    return met.repartition("key").sortWithinPartitions("key").mapInArrow(run, "src long, dst long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per document row.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links. Texts without words, NULL ones
    included, have fingerprint 0 and are linked like any others. Repeated
    rows are in one group. A NULL ``doc_id`` never names a group.
    """
    spark = documents.sparkSession

    def work(names: list, texts: list) -> dict:
        return {"doc_id": names, "fingerprint": [fingerprint(text, shingle) for text in texts]}

    prints = Stage(spark, "fingerprints").keep(map_texts(documents, work, "doc_id long, fingerprint long", as_bytes=True))
    distinct = Stage(spark, "distinct").keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    parts = connected_components(distinct.select(F.col("fingerprint").alias("node")), fingerprint_links(distinct))
    members = distinct.join(parts, distinct["fingerprint"] == parts["node"]).select("fingerprint", "first", "component")
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = members.join(names, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
