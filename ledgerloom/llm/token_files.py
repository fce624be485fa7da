"""Token ids stored as word-aligned integer codes (Simple-8b).

A file is a Parquet data set, so Spark's committer keeps it whole when an
executor is lost and any store that Spark reaches can hold it. Each row is one
segment: the ids of consecutive documents, packed into 64-bit words. The top
four bits of a word select how many ids share its other 60 bits. Ids of
60 bits or more are escapes: their word holds an index into a list of plain
values. Every ``BLOCK`` ids start a new word, and the segment lists the word
offset of each block, so all blocks decode side by side and one block can be
read alone.

Segment bytes, little-endian: uint32 number of ids, uint32 number of words,
uint32 number of escapes; uint32 word offset per block; uint64 words; uint64
escaped values.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .texts import slices
from .word_tokens import WordTable, kept_table, single_token_words

BLOCK = 1024
# Bits per id for each selector; a word holds 60 // bits ids. The last selector marks an escape.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60], np.uint64)
COUNTS = (60 // WIDTHS).astype(np.int64)
ESCAPE = len(WIDTHS) - 1


def _selector_for(values: np.ndarray) -> np.ndarray:
    """The selector of the fewest bits that hold each value."""
    return np.searchsorted(np.uint64(1) << WIDTHS[:-1], values, side="right").astype(np.int8)


NEEDED = _selector_for(np.arange(1 << 16, dtype=np.uint64))
# Ids gathered before a segment is closed; a segment holds whole documents.
SEGMENT_IDS = 1 << 20


def pack(ids: np.ndarray) -> bytes:
    """The segment bytes of an array of unsigned integers."""
    ids = np.asarray(ids, np.uint64)
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    values = np.zeros((blocks, BLOCK), np.uint64)
    values.ravel()[:n] = ids
    escaped = values >> np.uint64(60) > 0
    escapes = values[escaped]
    values[escaped] = np.arange(len(escapes), dtype=np.uint64)
    if len(ids) and ids.max() < len(NEEDED):
        need = NEEDED[values.astype(np.uint16)]
    else:
        need = _selector_for(values)
    need[escaped] = ESCAPE
    # For each position, the selector under which most of the next ids fit in
    # one word. "highest" is the largest need among the next "covered" ids.
    selector = np.full(values.shape, ESCAPE, np.int8)
    highest, covered = np.concatenate([need, np.zeros((blocks, 60), np.int8)], axis=1), 1
    for s in range(ESCAPE - 1, -1, -1):
        further = int(COUNTS[s]) - covered
        if further:
            highest = np.maximum(highest[:, :-further], highest[:, further:])
            covered += further
        selector[highest[:, :BLOCK] <= s] = s
    # Walk all blocks together: each step takes one word of every unfinished block.
    taken, row, at = [], np.arange(blocks), np.zeros(blocks, np.int64)
    while len(row):
        chosen = selector[row, at]
        taken.append((row, at, chosen))
        at = at + COUNTS[chosen]
        row, at = row[at < BLOCK], at[at < BLOCK]
    if not taken:
        return np.zeros(3, np.uint32).tobytes()
    row, at, chosen = (np.concatenate(x) for x in zip(*taken, strict=True))
    start = row * BLOCK + at
    order = np.argsort(start)
    start, chosen = start[order], chosen[order].astype(np.int64)
    start, chosen = start[start < n], chosen[start < n]
    flat = np.concatenate([values.ravel(), np.zeros(60, np.uint64)])
    inside = np.minimum(start // BLOCK * BLOCK + BLOCK, n)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        of = np.flatnonzero(chosen == s)
        for j in range(COUNTS[s]):
            got = np.where(start[of] + j < inside[of], flat[start[of] + j], np.uint64(0))
            words[of] |= got << np.uint64(j * int(WIDTHS[s]))
    offsets = np.searchsorted(start, np.arange(blocks) * BLOCK).astype(np.uint32)
    head = np.array([n, len(words), len(escapes)], np.uint32)
    return head.tobytes() + offsets.tobytes() + words.tobytes() + escapes.tobytes()


def unpack(segment: bytes) -> np.ndarray:
    """The ids of a segment, all blocks decoded together."""
    n, n_words, n_escapes = (int(x) for x in np.frombuffer(segment, np.uint32, 3))
    blocks = -(-n // BLOCK)
    offsets = np.frombuffer(segment, np.uint32, blocks, 12).astype(np.int64)
    words = np.frombuffer(segment, np.uint64, n_words, 12 + 4 * blocks)
    escapes = np.frombuffer(segment, np.uint64, n_escapes, 12 + 4 * blocks + 8 * n_words)
    chosen = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[chosen])])
    lengths = np.diff(np.append(offsets, n_words))
    start = before[:-1] + np.repeat(np.arange(blocks) * BLOCK - before[offsets], lengths)
    out = np.zeros(blocks * BLOCK + 60, np.uint64)
    # A block's last word may be padded; writing block by block from the end
    # would undo that, so padding is cut at the block's edge instead.
    edge = np.repeat(np.minimum(np.arange(1, blocks + 1) * BLOCK, n), lengths)
    for s in np.unique(chosen):
        of = np.flatnonzero(chosen == s)
        width = int(WIDTHS[s])
        mask = np.uint64((1 << width) - 1)
        for j in range(COUNTS[s]):
            real = of[start[of] + j < edge[of]]
            got = words[real] >> np.uint64(j * width) & mask
            out[start[real] + j] = escapes[got.astype(np.int64)] if s == ESCAPE else got
    return out[:n]


def write_token_files(documents: DataFrame, vocabulary: str, path: str, end_id: int = 2) -> None:
    """Encode every document, append ``end_id`` and store the ids at ``path``.

    Documents are dealt to files by ranges of ``doc_id`` and stored in
    ascending order. A NULL text is encoded as empty and so holds only the end
    id. A NULL ``doc_id`` comes first; rows that repeat a ``doc_id`` are all
    stored, ordered by text. ``path`` must not exist yet.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, single_token_words(vocabulary)))
    end = np.int32(end_id).tobytes()
    job = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept_table(job, lambda: WordTable(*shared.value, convert=lambda ids: array("i", ids).tobytes()))
        shard, first = TaskContext.get().partitionId(), 0
        names: list = []
        coded: list[bytes] = []
        held = 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()),
                "first": [first],
                "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "lengths": [[len(c) // 4 for c in coded]],
                "ids": [pack(np.frombuffer(b"".join(coded), np.int32))],
            })

        for part in slices(batches):
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                names.append(doc_id)
                coded.append(b"".join(table.values_of(text)) + end)
                held += len(coded[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    first += held
                    names, coded, held = [], [], 0
        if names:
            yield segment()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "shard int, first long, doc_ids array<long>, lengths array<long>, ids binary"
    dealt.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of each stored document: ``start`` counts the ids
    of all documents before it, ``ids`` are little-endian unsigned 32-bit integers."""
    stored = spark.read.parquet(path)
    # One row per file, so the running total and its broadcast stay small.
    totals = stored.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, lengths, segment = (batch.column(c)[row] for c in range(4))
                ids = unpack(segment.as_py()).astype("<u4")
                lengths = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                data = pa.py_buffer(ids.tobytes())
                edges = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": names.values,
                    "start": start.as_py() + ends - lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), [None, edges, data]),
                })

    segments = stored.join(F.broadcast(before), "shard").select(F.col("before") + F.col("first"), "doc_ids", "lengths", "ids")
    return segments.mapInArrow(run, "doc_id long, start long, ids binary")
