"""Hashed n-gram features of texts, labelled samples, and logistic regression."""

from __future__ import annotations

import string
from math import sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import map_texts

# Letters become "a" or "A" and digits "0", so that n-grams show how a text is written in any language.
SHAPE = bytes(
    ord("A") if chr(b) in string.ascii_uppercase else ord("a") if chr(b) in string.ascii_lowercase or b > 127
    else ord("0") if chr(b) in string.digits else b
    for b in range(256)
)
GRAM_BUCKETS = 1024
WORD_BUCKETS = 1024
WIDTH = 2 * GRAM_BUCKETS + WORD_BUCKETS + 1


def _grams(data: bytes, n: int) -> np.ndarray:
    """Counts of hashed byte n-grams."""
    values = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(values) < n:
        return np.zeros(GRAM_BUCKETS, np.int64)
    joined = values[: len(values) - n + 1].copy()
    for k in range(1, n):
        joined = joined * np.uint32(257) + values[k : len(values) - n + 1 + k]
    return np.bincount(joined * np.uint32(2654435761) >> np.uint32(22), minlength=GRAM_BUCKETS)


def text_features(text: bytes) -> np.ndarray:
    """Log counts, at length 1, of a text's character 3-grams, 4-grams of its
    written shape and words; last, the share of words that repeat the one
    before. Zeros if empty."""
    words = text.split()
    codes = np.fromiter(map(crc32, words), np.int64, len(words))
    out = np.empty(WIDTH, np.float32)
    out[:GRAM_BUCKETS] = _grams(text, 3)
    out[GRAM_BUCKETS : 2 * GRAM_BUCKETS] = _grams(text.translate(SHAPE), 4)
    out[2 * GRAM_BUCKETS : -1] = np.bincount(codes % WORD_BUCKETS, minlength=WORD_BUCKETS)
    out[-1] = 0
    np.log1p(out, out=out)
    out /= max(float(np.linalg.norm(out)), 1e-9)
    out[-1] = np.count_nonzero(codes[1:] == codes[:-1]) / max(len(codes), 1)
    return out


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from learning."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents outside
    the held-out fold, drawn by a hash of ``doc_id``.

    Rows without id or label are left out; of repeated labels one is used.
    """
    drawn = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id", folds, fold))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(drawn), "doc_id")  # at most ``rows`` short rows are broadcast


def sample_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature matrix and labels of a labelled sample, worked out on the executors."""
    coded = sample.select(F.struct("doc_id", "label").alias("key"), "doc_id", "label", "text")
    labels = {r.doc_id: r.label for r in coded.select("doc_id", "label").collect()}

    def work(names: list, texts: list) -> dict:
        return {"doc_id": names, "features": [text_features(t).astype(np.float16).tobytes() for t in texts]}

    rows = map_texts(coded.select("doc_id", "text"), work, "doc_id long, features binary", as_bytes=True).collect()
    rows.sort(key=lambda r: r.doc_id)
    matrix = np.frombuffer(b"".join(bytes(r.features) for r in rows), np.float16).reshape(-1, WIDTH)
    return matrix.astype(np.float32), np.array([labels[r.doc_id] for r in rows], np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, ridge: float, lasso: float = 0.0, changes: np.ndarray | None = None,
    change_weight: float = 0.0, steps: int = 200,
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by accelerated proximal steps.

    ``changes`` holds feature differences that should not move the score; the
    mean square of the moves they cause is added, ``change_weight`` times.
    Without rows of both labels, the weights are 0 and the intercept is the
    log odds of the smoothed share of label 1.
    """
    share = (float(y.sum()) + 1) / (len(y) + 2)
    w, b = np.zeros(x.shape[1], np.float32), float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return w, b
    top = np.ones(x.shape[1], np.float32)
    for _ in range(12):  # largest eigenvalue, for the step length
        top = x.T @ (x @ top)
        top /= np.linalg.norm(top)
    size = float(np.linalg.norm(x @ top) ** 2) / len(y) / 4 + 0.25 + ridge
    if changes is not None and len(changes):
        size += change_weight * float(np.square(changes).sum(axis=1).max())
    rate, at, at_b, speed = 1 / size, w.copy(), b, 1.0
    for _ in range(steps):
        error = (sigmoid(x @ at + at_b) - y) / len(y)
        slope = x.T @ error + ridge * at
        if changes is not None and len(changes):
            slope += change_weight / len(changes) * (changes.T @ (changes @ at))
        new = at - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * lasso, 0)
        new_b = at_b - rate * float(error.sum())
        faster = (1 + sqrt(1 + 4 * speed**2)) / 2
        at = new + (speed - 1) / faster * (new - w)
        at_b = new_b + (speed - 1) / faster * (new_b - b)
        w, b, speed = new, new_b, faster
    return w.astype(np.float32), b


def scored(documents: DataFrame, score: object, folds: int, fold: int, threshold: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` by ``score(texts)`` on batches of texts as bytes."""

    def work(names: list, texts: list) -> dict:
        return {"doc_id": names, "score": pa.array(np.clip(score(texts), 0, 1), pa.float64())}

    rows = map_texts(documents, work, "doc_id long, score double", as_bytes=True)
    return rows.select(
        "doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
