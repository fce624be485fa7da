"""Ranked search of a corpus for the texts of given items, without an index of it.

All terms of the items stand in one Aho-Corasick automaton, each between two
blanks that guard its boundaries. A scan of the documents counts them straight
from the text: once for how many documents hold each term, and once to score
every document by BM25, in whole numbers, and keep the best of each item.
"""

from __future__ import annotations

import heapq
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import slices

TERM_CHARS = (string.ascii_letters + string.digits).encode()
# Capitals become small letters; whatever separates terms becomes a blank.
FOLD = bytes(ord(chr(b).lower()) if b in TERM_CHARS else b if b > 127 else 32 for b in range(256))
LENGTH_SHARE = 75  # how much, in percent, a document's length counts
MERGE_SHARDS = 64


def guarded(text: bytes) -> str:
    """The folded text between blanks, one character a byte."""
    return f" {text.translate(FOLD).decode('latin-1')} "


def count_terms(text: bytes) -> int:
    inside = np.frombuffer(text.translate(FOLD), np.uint8) != 32
    return int(np.count_nonzero(inside[1:] & ~inside[:-1])) + int(inside[:1].sum())


@dataclass
class Items:
    """The items of one broadcast: their terms, and which items hold each term."""

    ids: list[int | None]
    terms: list[str]
    starts: np.ndarray  # where each term's holders begin in ``holders``; one more at the end
    holders: np.ndarray
    repeats: np.ndarray  # how often the holder has the term

    @classmethod
    def of(cls, rows: list[tuple[int | None, str]]) -> Items:
        held: dict[str, list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(rows):
            for term, n in Counter(guarded(text.encode()).split()).items():
                held.setdefault(term, []).append((item, n))
        flat = np.array([pair for pairs in held.values() for pair in pairs], np.int64).reshape(-1, 2)
        starts = np.cumsum([0, *map(len, held.values())])
        return cls([item_id for item_id, _ in rows], list(held), starts, flat[:, 0], flat[:, 1])

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        out.add_word("\n", -1)  # an automaton can't be empty; folded texts have no line breaks
        for k, term in enumerate(self.terms):
            out.add_word(f" {term} ", k)
        out.make_automaton()
        return out

    def scores(self, terms: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Each item's sum of the ``points`` of its terms, repeats included."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
        out = np.zeros(len(self.ids), np.int64)
        np.add.at(out, self.holders[at], self.repeats[at] * np.repeat(points, sizes))
        return out


def _corpus_counts(texts: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each item term."""
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        filled = total = 0
        holding = np.zeros(len(shared.value.terms), np.int64)
        for part in slices(batches):
            for text in part.column(1).to_pylist():
                n = count_terms(text)
                filled, total = filled + (n > 0), total + n
                holding[list(set(map(itemgetter(1), automaton.iter(guarded(text)))))] += 1
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.append(seen, [-2, -1]), "n": np.append(holding[seen], [filled, total])})

    # One row per item term, whatever the size of the corpus.
    sums = dict(map(tuple, texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(k, 0) for k in range(len(items.terms))], np.int64)


def _search(texts: DataFrame, items: Items, best: int) -> DataFrame:
    """``item, item_id, doc_id, score`` of the best documents of each item in every task."""
    filled, total, holding = _corpus_counts(texts, items)
    weights = np.array([floor(1000 * log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        automaton = items.automaton()
        # Heaps of (score, order among equals, doc_id), the worst first.
        heaps: list[list[tuple[int, float | int, int | None]]] = [[] for _ in items.ids]
        least = np.ones(len(items.ids), np.int64)  # below this score a document can't enter
        for part in slices(batches):
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                counts = Counter(map(itemgetter(1), automaton.iter(guarded(text))))
                if not counts:
                    continue
                terms, often = np.array(list(counts), np.int64), np.array(list(counts.values()), np.int64)
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * count_terms(text) * filled // total
                scores = items.scores(terms, weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * length)))
                for item in np.flatnonzero(scores >= least).tolist():
                    entry = (int(scores[item]), float("-inf") if doc_id is None else -doc_id, doc_id)
                    if len(heaps[item]) < best:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                    if len(heaps[item]) == best:
                        least[item] = heaps[item][0][0]
        rows = [(item, items.ids[item], doc_id, score) for item, heap in enumerate(heaps) for score, _, doc_id in heap]
        for start in range(0, len(rows), 100_000):
            columns = zip(*rows[start : start + 100_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "item_id", "doc_id", "score"])

    return texts.mapInArrow(run, "item long, item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, best: int = 10, item_bytes: int = 8_000_000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each row of ``items`` (``item_id, text``).

    Terms are runs of ASCII letters, digits and any characters beyond ASCII.
    Documents of equal score are ranked by ``doc_id``, those without one last;
    repeated document rows are ranked each. Texts that are NULL, empty or
    without terms match nothing and don't count for the corpus measures. Item
    rows that repeat count once; items that share an id but not a text are ranked apart.

    The items' terms are broadcast. Items of over ``item_bytes`` of text are
    searched in parts; scores don't depend on the split.
    """
    asked = items.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    parts = ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / item_bytes) or 1
    found = None
    for part in range(parts):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        hits = _search(texts, Items.of([(r.item_id, r.text) for r in rows]), best).withColumn("part", F.lit(part))
        found = hits if found is None else found.unionByName(hits)

    # Every task gives its own best; they meet in shards first, so that no task gets all of an item's.
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    shard = Window.partitionBy("part", "item", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_SHARDS))).orderBy(*order)
    merged = found.withColumn("rank", F.row_number().over(shard)).filter(F.col("rank") <= best)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("part", "item").orderBy(*order)))
    return ranked.filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
