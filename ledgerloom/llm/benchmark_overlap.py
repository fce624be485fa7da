"""Finding benchmark items inside training documents.

Benchmark items are held in an inverted index with BM25 weights, divided by
each item's score for its own text, so that 1 means that all its terms are
present. Every passage of every document is a query. Block-max WAND skips
items that cannot reach the threshold, and the items found are verified: both
the question and the answer must stand in the passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from math import ceil, log
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import map_texts, plain_words

K1, B = 1.2, 0.75
BLOCKS = 64

def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words before and in the last line, or in the last sentence of a
    text of one line; a text of one sentence is both question and answer."""
    lines = [line for line in text.splitlines() if plain_words(line.encode())]
    if len(lines) < 2:
        marked = text.replace("?", "?\n").replace("!", "!\n").replace(". ", ".\n")
        lines = [line for line in marked.splitlines() if plain_words(line.encode())]
    answer = plain_words(lines[-1].encode()) if lines else []
    return plain_words(" ".join(lines[:-1]).encode()) or answer, answer


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[k : k + size]) for k in range(max(len(words) - size, 0) + 1)}


@dataclass
class Postings:
    """Items that hold a term, ascending, with their weights."""

    row: int
    items: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)


def item_terms(question: list[bytes], answer: list[bytes]) -> Counter:
    return Counter(question + answer if question is not answer else question)


@dataclass
class Measures:
    """What BM25 takes from a whole benchmark, whichever of its items an index holds."""

    items: int
    mean: float  # terms of an item
    longest: int
    frequency: dict[bytes, int]  # items that hold a term

    @classmethod
    def of(cls, texts: list[Counter]) -> Measures:
        sizes = [text.total() for text in texts]
        return cls(len(texts), sum(sizes) / max(len(sizes), 1), max(sizes, default=0), Counter(t for text in texts for t in text))


class BenchmarkIndex:
    """An index of ``items``, which may be a part of the benchmark with the given ``measures``."""

    def __init__(self, items: list[tuple[int, str]], measures: Measures | None = None):
        parts = [(item_id, *question_and_answer(text)) for item_id, text in items]
        # Items of like length stand together, so that a block's largest weights bound each of them closely.
        self.items = sorted((part for part in parts if part[2]), key=lambda part: len(part[1]) + len(part[2]))
        texts = [item_terms(q, a) for _, q, a in self.items]
        whole_benchmark = measures or Measures.of(texts)
        count, frequency = whole_benchmark.items, whole_benchmark.frequency
        self.longest = whole_benchmark.longest
        self.terms: dict[bytes, Postings] = {}
        for item, text in enumerate(texts):
            size = K1 * (1 - B + B * text.total() / whole_benchmark.mean)
            raw = {
                term: log(1 + (count - frequency[term] + 0.5) / (frequency[term] + 0.5)) * n * (K1 + 1) / (n + size)
                for term, n in text.items()
            }
            whole = sum(raw.values())
            for term, weight in raw.items():
                postings = self.terms.setdefault(term, Postings(len(self.terms)))
                postings.items.append(item)
                postings.weights.append(weight / whole)
        self.known = frozenset(self.terms)
        self.rows = {term: postings.row for term, postings in self.terms.items()}
        self.block = ceil(len(texts) / BLOCKS) or 1
        self.block_max = np.zeros((len(self.terms), BLOCKS), np.float32)
        for postings in self.terms.values():
            np.maximum.at(self.block_max[postings.row], np.array(postings.items) // self.block, postings.weights)
        self.most = self.block_max.max(axis=1)

    def search(self, terms: frozenset[bytes], threshold: float) -> list[tuple[int, float]]:
        """``(item, score)`` of all items that reach the threshold for the query ``terms``."""
        rows = list(map(self.rows.__getitem__, terms))
        bounds = self.block_max[rows].sum(axis=0) + 1e-4  # for rounding
        live = np.flatnonzero(bounds >= threshold).tolist()
        if not live:
            return []
        end, found = len(self.items), []
        # Current item, position in the postings, largest weight, postings.
        cursors = [[0, 0, float(self.most[row]), self.terms[term]] for term, row in zip(terms, rows, strict=True)]

        def move(cursors: list[list], item: int) -> None:
            for cursor in cursors:
                items = cursor[3].items
                cursor[1] = bisect_left(items, item, cursor[1])
                cursor[0] = items[cursor[1]] if cursor[1] < len(items) else end

        move(cursors, live[0] * self.block)
        while True:
            cursors.sort(key=itemgetter(0))
            reach, pivot = 1e-4, -1
            for k, cursor in enumerate(cursors):
                reach += cursor[2]
                if reach >= threshold:
                    pivot = k
                    break
            if pivot < 0 or (item := cursors[pivot][0]) == end:
                return found
            block = item // self.block
            if bounds[block] < threshold:  # no item of this block can reach it
                at = bisect_left(live, block)
                if at == len(live):
                    return found
                move(cursors, live[at] * self.block)
            elif cursors[0][0] == item:
                same = [cursor for cursor in cursors if cursor[0] == item]
                score = sum(cursor[3].weights[cursor[1]] for cursor in same)
                if score >= threshold:
                    found.append((item, score))
                move(same, item + 1)
            else:
                move(cursors[:pivot], item)


def _with_terms(items: DataFrame) -> DataFrame:
    """``size`` and distinct ``terms`` of each item with an answer."""

    def work(_: list, texts: list) -> dict:
        parts = [question_and_answer(text) for text in texts]
        counts = [item_terms(*part) for part in parts if part[1]]
        return {"size": [c.total() for c in counts], "terms": [list(c) for c in counts]}

    return map_texts(items.withColumnRenamed("item_id", "doc_id"), work, "size long, terms array<binary>")


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, shingle: int = 5, overlap: float = 0.8, threshold: float = 0.8,
    index_bytes: int = 8_000_000,
) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for each
    benchmark item (``item_id, text``) found in a document.

    Passages are twice as long as the longest item and start at every item's
    length, so that each item can lie wholly in one. An overlap is the share of
    the part's word shingles found in the passage; both must reach ``overlap``.
    The index is broadcast. A benchmark with over ``index_bytes`` of text is
    split by a hash of its items, and each part searches all documents. Weights
    and passage lengths are those of the whole benchmark, so the split changes nothing.
    Documents and items that are NULL, empty or without words match nothing;
    a match is given once however often it occurs or its rows repeat.
    """
    items = benchmark.filter(F.col("text").isNotNull() & F.col("item_id").isNotNull())
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = ceil(size / index_bytes) or 1
    totals = _with_terms(items).agg(F.count(F.lit(1)), F.avg("size"), F.max("size")).first()
    frequency = _with_terms(items).select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    found = None
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        own = _with_terms(chosen).select(F.explode("terms").alias("term")).distinct()
        rarity = {bytes(term): n for term, n in frequency.join(own, "term").collect()}  # no more than the part's terms
        measures = Measures(totals[0], totals[1] or 0.0, totals[2] or 0, rarity)
        index = BenchmarkIndex(sorted(map(tuple, chosen.collect())), measures)
        matches = _search(documents, index, shingle, overlap, threshold)
        found = matches if found is None else found.unionByName(matches)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _search(documents: DataFrame, index: BenchmarkIndex, size: int, overlap: float, threshold: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)
    columns = ("doc_id", "item_id", "score", "question_overlap", "answer_overlap")

    def work(names: list, texts: list) -> dict:
        index, rows = shared.value, []
        for doc_id, text in zip(names, texts, strict=True):
            words = plain_words(text)
            step = max(index.longest, 1)
            for start in range(0, max(len(words) - step, 1), step):
                passage = words[start : start + 2 * step]
                hits = index.search(index.known.intersection(passage), threshold)
                there: dict[int, set] = {}
                for item, score in hits:
                    item_id, *parts = index.items[item]
                    shares = []
                    for part in parts:
                        n = min(size, len(part))
                        if n not in there:
                            there[n] = shingles(passage, n)
                        own = shingles(part, n)
                        shares.append(len(own & there[n]) / len(own))
                    if min(shares) >= overlap:
                        rows.append((doc_id, item_id, score, *shares))
        return dict(zip(columns, map(list, zip(*rows, strict=True)), strict=True)) if rows else dict.fromkeys(columns, [])

    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    return map_texts(documents, work, schema, as_bytes=True)
