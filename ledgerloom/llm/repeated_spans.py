"""Removing long byte strings that stand earlier in the corpus.

A 100-byte string that occurs twice has the same smallest 16-byte gram (by
hash) at the same place in it. Texts are therefore cut into runs of
neighbouring 100-byte windows that share this *anchor*, and only runs with
equal anchors can hold equal strings:

1. Runs meet by anchor. A run whose whole text came before is repeated in
   full. An anchor with only one run text has nothing else to compare.
2. What is left are places where copies begin, end or differ. Their texts are
   dealt by anchor to shards, and each shard sorts its suffixes by their first
   100 bytes (Larsson-Sadakane refinement). Suffixes of equal rank are equal
   strings; all but the earliest are repeated. Where one anchor fills several
   shards, strings of earlier shards are found by binary search.

A document is known by its ``doc_id`` and ``version``, a hash of its text, so
that documents that share an id, or have none, keep their places apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..sources.store import Stage
from .texts import slices

LENGTH = 100
GRAM = 16
PLACE = np.uint64((1 << 31) - 1)
SHARD_BYTES = 1 << 21
NO_ID = -(1 << 63)  # stands for a NULL doc_id, which so comes first


def anchor_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, start, stop`` of the runs of 100-byte windows that share an anchor."""
    windows = len(text) - LENGTH + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)).copy()
    gram = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    gram ^= gram >> np.uint64(29)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low bits makes the first of equal grams the smallest.
    least = gram & ~PLACE | np.arange(len(gram), dtype=np.uint64)
    width, target = 1, LENGTH - GRAM + 1
    while width < target:
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & PLACE).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return gram[place[start]].view(np.int64), start, np.append(start[1:], windows)


def equal_strings(text: np.ndarray) -> np.ndarray:
    """For each position, a rank that is equal for positions with the same next
    100 bytes. ``text`` is followed by 100 bytes of padding.

    Positions are ranked by 8 bytes, then by twice as many in each round;
    only positions that still share their rank are sorted again.
    """
    n = len(text) - LENGTH
    eight = np.ndarray((n,), ">u8", text.tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(eight, kind="stable").astype(np.int32)
    sorted_keys = eight[order]
    new = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    rank = np.zeros(n + LENGTH, np.int32)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    length = 8
    while length < LENGTH:
        step = min(length, LENGTH - length)
        alone = new & np.append(new[1:], True)
        shared = np.flatnonzero(~alone)
        if not len(shared):
            break
        at = order[shared]
        first, second = rank[at], rank[at + step]
        resort = np.lexsort((second, first))
        at, first, second = at[resort], first[resort], second[resort]
        order[shared] = at
        split = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        new[shared] = split
        rank[at] = shared[np.flatnonzero(split)[np.cumsum(split) - 1]]
        length += step
    return rank[:n]


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each text; of runs with equal texts only the first stays as such,
    the others are known to be repeated and carry no anchor."""
    for part in slices(batches):
        columns: list[list] = [[], [], [], [], []]
        names = list(zip(part.column(0).to_pylist(), part.column(2).to_pylist(), strict=True))
        documents = sorted(set(names))
        number = {name: k for k, name in enumerate(documents)}
        for name, text in zip(names, part.column(1).to_pylist(), strict=True):
            anchor, start, stop = anchor_runs(text)
            pieces = map(text.__getitem__, map(slice, start.tolist(), (stop + LENGTH - 1).tolist()))
            prints = np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(start)).view(np.int64)
            for column, values in zip(columns, (anchor, prints, np.full(len(start), number[name]), start, stop), strict=True):
                column.append(values)
        anchor, prints, owner, start, stop = map(np.concatenate, columns)
        order = np.lexsort((start, owner, prints, anchor))
        anchor, prints, owner, start, stop = (c[order] for c in (anchor, prints, owner, start, stop))
        known = np.zeros(len(order), bool)
        known[1:] = (anchor[1:] == anchor[:-1]) & (prints[1:] == prints[:-1])
        known[1:] &= (owner[1:] != owner[:-1]) | (start[1:] != start[:-1])
        doc_id, version = np.array(documents, np.int64).T
        first = owner[~known]
        yield _rows(anchor[~known], prints[~known], doc_id[first], version[first], start[~known], stop[~known])
        owner, start, stop = _merged(owner[known], start[known], stop[known])
        doc_id, version = doc_id[owner], version[owner]
        # These only pass through the shuffle; their own place spreads them.
        yield _rows((doc_id * 1_000_003 ^ version) + start, np.zeros_like(start), doc_id, version, -1 - start, stop)


def _rows(
    anchor: np.ndarray, prints: np.ndarray, doc_id: np.ndarray, version: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "anchor": anchor, "print": prints, "doc_id": doc_id, "version": version,
        "start": start.astype(np.int32), "stop": stop.astype(np.int32),
    })


def _merged(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring runs of windows joined into one."""
    order = np.lexsort((start, owner))
    owner, start, stop = owner[order], start[order], stop[order]
    first = np.ones(len(order), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (start[1:] > stop[:-1])
    return owner[first], start[first], stop[np.append(np.flatnonzero(first)[1:], len(order)).astype(int) - 1] if len(order) else stop


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read runs sorted by anchor, text and place. Gives repeated runs without
    an anchor, and with it the first run of each text where an anchor has
    several. Holds one batch and one row, however large a group is. The columns
    between print and start name the document."""
    last: np.ndarray | None = None  # the row before
    alone = False  # whether that anchor has had one text so far, not yet given

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in range(batch.num_columns)])
        names = batch.schema.names[2:]
        passing = rows[-2] < 0
        done = rows[2:, passing]
        done[-2] = -1 - done[-2]
        rows = rows[:, ~passing]
        if rows.shape[1]:
            held = last is not None
            joined = np.concatenate([last, rows], axis=1) if held else rows
            new_anchor = np.append(True, joined[0, 1:] != joined[0, :-1])
            new_text = new_anchor | np.append(True, joined[1, 1:] != joined[1, :-1])
            same_place = np.append(False, (joined[2:-1, 1:] == joined[2:-1, :-1]).all(axis=0))
            repeated = ~new_text & ~same_place
            # An anchor's first text counts only once a second one follows.
            firsts = np.flatnonzero(new_text)
            starts = new_anchor[firsts]
            several = ~starts
            several[:-1] |= ~starts[1:]
            give = firsts[several]
            if held:
                repeated[0] = False
                if not alone:  # the row before stands for an anchor whose texts are given already
                    give = give[give > 0]
            last_alone = bool(starts[-1]) and (alone or not held or len(firsts) > 1)
            alone = last_alone
            keep = firsts[-1] if alone else joined.shape[1] - 1
            following = joined[:, keep : keep + 1].copy()
            following[1] = joined[1, -1]
            last = following
            done = np.concatenate([done, joined[2:, repeated]], axis=1)
            yield _found(joined[0, give], names, joined[2:, give], True)
        yield _found(done[0], names, done, False)


def _found(anchor: np.ndarray, names: list[str], places: np.ndarray, unclear: bool) -> pa.RecordBatch:
    columns = dict(zip(names, places, strict=True))
    return pa.RecordBatch.from_pydict({"anchor": pa.array(anchor, mask=np.full(len(anchor), not unclear))} | columns | {
        "start": columns["start"].astype(np.int32), "stop": columns["stop"].astype(np.int32),
    })


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read texts of runs sorted by anchor and place; give the windows in them
    that stand earlier. The columns between anchor and start name the document;
    a row given again is the same place, not a copy."""
    earlier: dict = {"anchor": None, "strings": np.zeros(0, np.uint64)}

    def shard(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        sizes = np.array([len(row[-1]) for row in rows])
        offset = np.cumsum(sizes) - sizes
        text = b"".join(row[-1] for row in rows)
        rank = equal_strings(np.frombuffer(text + bytes(LENGTH), np.uint8))
        windows = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(rows)), windows)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = offset[owner] + inside
        # Rows are in order, so the first position of a rank is the earliest place.
        _, first = np.unique(rank[at], return_index=True)
        repeated = np.ones(len(at), bool)
        repeated[first] = False

        def strings(anchor: int) -> tuple[np.ndarray, np.ndarray]:
            own = np.flatnonzero(np.array([row[0] == anchor for row in rows])[owner])
            return own, np.fromiter((xxh3_64_intdigest(text[k : k + LENGTH]) for k in at[own].tolist()), np.uint64, len(own))

        if rows[0][0] == earlier["anchor"]:
            own, hashes = strings(rows[0][0])
            known = earlier["strings"]
            found = np.searchsorted(known, hashes)
            repeated[own] |= known[np.minimum(found, len(known) - 1)] == hashes
        else:
            earlier["strings"] = np.zeros(0, np.uint64)
        if rows[-1][0] != rows[0][0]:
            earlier["strings"] = np.zeros(0, np.uint64)
        earlier["anchor"] = rows[-1][0]
        # Only an anchor that goes on in the next shard needs its strings; the caller drops them otherwise.
        earlier["next"] = lambda: np.union1d(earlier["strings"], strings(rows[-1][0])[1])
        start = np.array([row[-2] for row in rows], np.int64)[owner[repeated]] + inside[repeated]
        number: dict[tuple, int] = {}
        document = np.array([number.setdefault(row[1:-2], len(number)) for row in rows])
        document, start, stop = _merged(document[owner[repeated]], start, start + 1)
        columns = dict(zip(names, np.array(list(number), np.int64)[document].T, strict=True))
        return pa.RecordBatch.from_pydict(columns | {"start": start.astype(np.int32), "stop": stop.astype(np.int32)})

    held: list[tuple] = []
    names: list[str] = []
    size = 0
    before = None  # the place of the last row
    for batch in batches:
        names = batch.schema.names[1:-2]
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row[:-1] == before:
                continue
            before = row[:-1]
            if size >= SHARD_BYTES:
                yield shard(held, names)
                if row[0] == earlier["anchor"]:
                    earlier["strings"] = earlier["next"]()
                held, size = [], 0
            held.append(row)
            size += len(row[-1])
    if held:
        yield shard(held, names)


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the runs listed with each document."""
    for part in slices(batches):
        rows = [
            (run["anchor"], doc_id, version, run["start"], text[run["start"] : run["stop"] + LENGTH - 1])
            for doc_id, text, version, runs in zip(*(part.column(c).to_pylist() for c in range(4)), strict=True)
            for run in runs
        ]
        columns = list(zip(*rows, strict=True)) or [[], [], [], [], []]
        yield pa.RecordBatch.from_pydict({
            "anchor": pa.array(columns[0], pa.int64()), "doc_id": pa.array(columns[1], pa.int64()),
            "version": pa.array(columns[2], pa.int64()), "start": pa.array(columns[3], pa.int32()),
            "text": pa.array(columns[4], pa.binary()),
        })


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        out = []
        for doc_id, text, windows in zip(*(part.column(c).to_pylist() for c in range(3)), strict=True):
            kept, at, removed, spans = [], 0, 0, 0
            end = 0
            for window in sorted(windows or [], key=lambda w: w["start"]):
                start, stop = window["start"], min(window["stop"] + LENGTH - 1, len(text))
                if start > end or not spans:
                    kept.append(text[at:start])
                    spans += 1
                    end = start
                removed += max(stop - end, 0)
                end = at = max(end, stop)
            kept.append(text[at:])
            out.append((None if doc_id == NO_ID else doc_id, len(text), removed, spans, b"".join(kept)))
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_pydict({n: pa.array(c, k) for n, c, k in zip(names, zip(*out, strict=True), kinds, strict=True)})


def remove_repeated(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each document row.

    Texts are UTF-8 bytes. Every byte is removed that lies in a 100-byte string
    which also starts earlier: in a document with a smaller ``doc_id``, or
    earlier in the same one. ``kept`` is what is left, ``n_spans`` counts the
    stretches removed. NULL and empty texts give 0 and nothing kept. A NULL
    ``doc_id`` counts as the smallest. Rows equal in ``doc_id`` and text are one
    document given several times, so they are not copies of each other. Rows that
    share only the ``doc_id`` are documents of their own, in the order of a hash
    of their texts.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).withColumn("version", F.xxhash64("text"))
    document = ["doc_id", "version"]
    place = "doc_id long, version long, start int"
    runs = texts.mapInArrow(_runs_of, f"anchor long, print long, {place}, stop int")
    met = runs.repartition("anchor").sortWithinPartitions("anchor", "print", *document, "start")
    compared = Stage(spark, "runs").keep(met.mapInArrow(_compare_runs, f"anchor long, {place}, stop int"))

    unclear = compared.filter("anchor is not null").groupBy(document).agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("runs"))
    cut = texts.join(unclear, document).select("doc_id", "text", "version", "runs").mapInArrow(_cut_runs, f"anchor long, {place}, text binary")
    strings = cut.repartition("anchor").sortWithinPartitions("anchor", *document, "start")
    found = strings.mapInArrow(_compare_strings, f"{place}, stop int")
    windows = compared.filter("anchor is null").select(*document, "start", "stop").unionByName(found)
    per_document = windows.groupBy(document).agg(F.collect_list(F.struct("start", "stop")).alias("windows"))
    return texts.join(per_document, document, "left").select("doc_id", "text", "windows").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
