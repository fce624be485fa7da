"""Removing repeated deliveries.

Raw transaction and device-event feeds can deliver a row twice; rows that
share an ``id`` are identical copies. Keeping one row per id is a single
hash shuffle on the id, which is evenly spread (no id repeats more than a
few times).

The row is picked with ``row_number() = 1`` over a window partitioned by the
key rather than with ``dropDuplicates``: the latter becomes an aggregate of
``first()`` values, which cannot use the hash aggregate for string columns
and falls back to sorting on both sides of the shuffle. Rows are dealt out by
key first, as Spark would otherwise sort each input split to look for repeats
there, of which there are few. Catalyst still prunes every column the caller never
reads, so only the needed columns travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def distinct_by_key(df: DataFrame, *keys: str, dealt_by: list[str] | None = None, tasks: int = 0) -> DataFrame:
    """One row per key; the rows of a key must be copies of each other.

    ``dealt_by`` may name columns by which the caller goes on to group. Copies share
    them as well, so one shuffle by them serves both steps. As the grouping then takes
    memory in the same tasks, these are as many as the session's shuffle partitions, or
    ``tasks`` if that is more, and small ones aren't merged.
    """
    cols = list(keys or ("id",))
    if dealt_by:
        partitions = max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        dealt, cols = df.repartition(partitions, *dealt_by), [*dealt_by, *cols]
    else:
        dealt = df.repartition(*cols)
    w = Window.partitionBy(*cols).orderBy(*cols)
    return dealt.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def batch_wins(base: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Combine two deliveries into one row per key where the batch row wins.

    Both sides are first reduced to one row per key; then the base keeps only
    keys the batch does not carry (an anti join, shuffling keys only) and the
    batch rows are appended.
    """
    base1 = distinct_by_key(base, key)
    batch1 = distinct_by_key(batch, key)
    kept = base1.join(batch1.select(key), on=key, how="left_anti")
    return kept.unionByName(batch1)
