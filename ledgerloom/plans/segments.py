"""Customer clusters by k-means on standardised recency-frequency-value features.

Standardisation uses one-row aggregates (means and population deviations)
joined by broadcast; clustering is Spark ML's distributed k-means with
k-means|| seeding, run to convergence for a few seeds, keeping the run with
the smallest within-cluster sum of squares.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import Stage

FEATURES = ["last_30d_transactions", "last_30d_volume", "total_balance_across_accounts"]


def standardise(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each column to mean 0 and deviation 1; a constant column becomes 0."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns],
    )
    joined = df.crossJoin(F.broadcast(stats))
    scaled = [
        F.when(F.col(f"_s_{c}") > 0, (F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .otherwise(F.lit(0.0)).alias(f"z_{c}")
        for c in columns
    ]
    return joined.select(*[c for c in df.columns], *scaled)


def kmeans_segments(segmentation: DataFrame, k: int = 5, seeds: tuple[int, ...] = (1, 2, 3), max_iter: int = 1000) -> DataFrame:
    """``customer_key, cluster`` for every customer of the segmentation report.

    Each start runs until no centre moves; one that still moves after
    ``max_iter`` rounds raises an error, so no unfinished clustering is returned.
    """
    z = standardise(segmentation.select("customer_key", *FEATURES), FEATURES)
    assembled = VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES], outputCol="features").transform(z)
    assembled = Stage(segmentation.sparkSession, "segments").keep(assembled.select("customer_key", "features"))
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(assembled)
        if model.summary.numIter >= max_iter:
            raise RuntimeError(f"clusters still change after {max_iter} rounds")
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    out = best[1].transform(assembled).select("customer_key", F.col("prediction").cast("int").alias("cluster"))
    return out
