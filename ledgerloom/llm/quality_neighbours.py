"""Quality scores by the labels of the nearest documents in a latent space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from .features import labelled_sample, sample_features, scored, text_features

FOLDS, HELD_OUT_FOLD = 5, 0
THRESHOLD = 0.3


@dataclass
class LatentNeighbours:
    """Labelled documents as unit vectors in a latent semantic space."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, axes: int = 64, neighbours: int = 15) -> LatentNeighbours:
        """Weight features by their rarity and keep the strongest directions of
        the sample (truncated SVD, found by repeated projection)."""
        idf = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = x * idf
        found = np.random.default_rng(0).standard_normal((x.shape[1], min(axes, max(len(x), 1)))).astype(np.float32)
        for _ in range(5 if len(x) else 0):
            found, _ = np.linalg.qr(weighted.T @ (weighted @ found))
        model = cls(idf, found, np.zeros((0, found.shape[1]), np.float32), y, neighbours, (y.sum() + 1) / (len(y) + 2))
        model.vectors = model.project(x)
        return model

    def project(self, x: np.ndarray) -> np.ndarray:
        latent = (x * self.idf) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by
        similarity; cosine products with all of them, one block of rows at once."""
        if not len(self.labels):
            return np.full(len(x), self.prior)
        similar = self.project(x) @ self.vectors.T
        k = min(self.neighbours, similar.shape[1])
        nearest = np.argpartition(similar, -k, axis=1)[:, -k:]
        weights = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0).astype(np.float64) ** 8
        votes = (weights * self.labels[nearest]).sum(axis=1)
        # A little weight on the overall share settles texts without near neighbours.
        return (votes + 1e-3 * self.prior) / (weights.sum(axis=1) + 1e-3)


def quality_scores(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """``doc_id, held_out, score, predicted``, one row per document row.

    ``labels`` holds ``doc_id, quality``. At most ``sample_rows`` labelled
    documents outside the held-out fold are placed in the latent space and
    broadcast; every whole text is compared with all of them. NULL texts and those
    of white space alone hold nothing worth keeping and score 0. Without labels
    all others get the same score. Repeated rows are scored each; a NULL ``doc_id`` is kept.
    """
    sample = labelled_sample(documents, labels, "quality", FOLDS, HELD_OUT_FOLD, sample_rows)
    shared = documents.sparkSession.sparkContext.broadcast(LatentNeighbours.fit(*sample_features(sample)))

    def score(texts: list[bytes]) -> np.ndarray:
        out = np.empty(len(texts))
        for at in range(0, len(texts), 500):
            out[at : at + 500] = shared.value.score(np.array([text_features(t) for t in texts[at : at + 500]]))
        return np.where([not t or t.isspace() for t in texts], 0, out)

    return scored(documents, score, FOLDS, HELD_OUT_FOLD, THRESHOLD)
