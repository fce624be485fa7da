"""Quality rules: countable limits, then a calibrated n-gram classifier."""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from .features import fit_logistic, labelled_sample, sample_features, sigmoid, text_features
from .texts import map_texts

BLANKS = b" \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"
FOLDS, HELD_OUT_FOLD = 5, 0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.3


def repeated_words(words: Sequence[bytes]) -> int:
    """How many words stand in a three-word window that the text has twice or more."""
    n = len(words)
    if n < 4:
        return 0
    # Equal windows have equal hashes, so most texts are settled without exact keys.
    code = np.fromiter(map(crc32, words), np.uint64, n)
    window = np.sort((code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + code[2:])
    if not (window[1:] == window[:-1]).any():
        return 0
    number: dict[bytes, int] = {}
    code = np.array([number.setdefault(word, len(number)) for word in words], np.int64)
    pair = np.unique(code[:-1] * len(number) + code[1:], return_inverse=True)[1]
    _, inverse, counts = np.unique(pair[:-1] * len(number) + code[2:], return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k : n - 2 + k] |= repeated
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    words = text.split()
    chars = len(text.decode()) - sum(map(text.count, (bytes([b]) for b in BLANKS)))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    symbols = sum(map(text.count, (bytes([b]) for b in SYMBOLS)))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def fit_calibrated(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights whose scores are probabilities: three quarters of the
    rows fit the weights, the rest a slope and offset for their scores."""
    rest = np.arange(len(y)) % 4 == 3
    w, b = fit_logistic(x[~rest], y[~rest], ridge=1e-5)
    if not 0 < y[rest].sum() < rest.sum():
        return w, b
    raw = x[rest] @ w + b
    spread = max(float(np.abs(raw).max()), 1e-6)
    slope, offset = fit_logistic((raw / spread)[:, None], y[rest], ridge=1e-4, steps=2000)
    return w * slope[0] / spread, b * float(slope[0]) / spread + offset


def apply_quality_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """Counts and verdict of each document row.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, probability``. Words lie between ASCII
    white space. A text fails on fewer than 50 words or with over half of its
    words in repeated three-word windows; any other is kept if the classifier
    gives it a probability of good quality of at least 0.3. The classifier
    learns from at most ``sample_rows`` labelled rows (``doc_id, quality``).
    NULL and empty texts count zeros and fail. Repeated rows are judged each.
    """
    sample = labelled_sample(documents, labels, "quality", FOLDS, HELD_OUT_FOLD, sample_rows)
    shared = documents.sparkSession.sparkContext.broadcast(fit_calibrated(*sample_features(sample)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def work(ids: list, texts: list) -> dict:
        counts = np.array([text_counts(text) for text in texts], np.int64)
        w, b = shared.value
        chance = sigmoid(np.array([float(text_features(text) @ w) + b for text in texts]))
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
        return {"doc_id": ids, **dict(zip(names, counts.T.copy(), strict=True)), "base_failed": failed,
                "kept": ~failed & (chance >= MIN_PROBABILITY), "probability": chance}

    columns = ", ".join(f"{name} long" for name in names)
    return map_texts(
        documents, work, f"doc_id long, {columns}, base_failed boolean, kept boolean, probability double", as_bytes=True
    )
