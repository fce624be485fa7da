"""Joins that stay balanced when one key holds a large share of the rows.

One sending account can own a third of all transactions. A plain shuffle
join sends all of that key's rows to one task. :func:`salted_join` finds the
hot keys first and spreads only their rows:

1. Count rows per key on the large side (a map-side combined aggregate) and
   keep keys with more rows than one task should get. That is ``task_rows``, or a
   hundred-thousandth of all rows if that is more, so there are fewer than
   100,000 such keys and the list is safe to broadcast.
2. Each hot key gets as many buckets as it fills tasks. Its rows on the large
   side get a salt below that number from a hash of a row-unique column; every
   other row gets salt 0.
3. Rows of hot keys on the small side are replicated once per salt; other
   rows keep salt 0.
4. The join runs on (key, salt). Each large-side row meets exactly the
   small-side rows of its key, once, so inner and left-outer results are
   unchanged, and a hot key's work is split over as many tasks as it needs.

Where a key has many rows on both sides, the pairs are the work, not the rows.
:func:`pair_join` therefore deals out keys by their number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


TASK_ROWS = 100_000
MAX_HOT_KEYS = 100_000
# Pairs that one task puts out, unless that makes more than MAX_PAIR_TASKS tasks.
TASK_PAIRS = 5_000_000
MAX_PAIR_TASKS = 2_000
# Partners of a key that are kept in one list.
LIST_SIZE = 1_000


def hot_keys(df: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Keys with more rows than one task should get, and their number of ``_buckets``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .withColumn("_size", F.greatest(F.lit(float(task_rows)), F.col("_total") / MAX_HOT_KEYS))
        .filter(F.col("_n") > F.col("_size"))
        .select(key, F.ceil(F.col("_n") / F.col("_size")).cast("int").alias("_buckets"))
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    task_rows: int = TASK_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``key`` (same name on both sides) with hot keys salted.

    ``row_id`` is a column of ``large`` that differs between its rows (such
    as a transaction key); it spreads a hot key's rows over the buckets.
    ``how`` is ``inner`` or ``left`` (``large`` preserved). ``hot`` may pass
    a hot-key list from :func:`hot_keys`, for example
    counted from a one-column scan of the raw table: which keys are salted
    only changes where rows are processed, never the result.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot if hot is not None else hot_keys(large, key, task_rows))
    salted_small = small.join(hot, key, "left").withColumn("_salt", F.explode(salts(F.col("_buckets")))).drop("_buckets")
    return with_salt(large, hot, key, row_id).join(salted_small, [key, "_salt"], how).drop("_salt")


def with_salt(large: DataFrame, hot: DataFrame, key: str, row_id: str) -> DataFrame:
    """``large`` with the ``_salt`` that spreads the rows of each ``hot`` key over its buckets."""
    return large.join(hot, key, "left").withColumn(
        "_salt",
        F.coalesce(F.pmod(F.xxhash64(F.col(row_id)), F.col("_buckets")), F.lit(0)).cast("int"),
    ).drop("_buckets")


def salts(buckets: Column) -> Column:
    """All salts of a key with that many buckets; NULL means that it isn't hot."""
    return F.sequence(F.lit(0), F.coalesce(buckets, F.lit(1)) - 1)


def pair_join(
    rows: DataFrame,
    partners: DataFrame,
    key: str,
    row_id: str,
    row_counts: DataFrame | None = None,
    task_pairs: int = TASK_PAIRS,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Every pair of ``rows`` and ``partners`` with the same ``key``, as an inner join.

    The pairs of a key are cut into blocks: its partners into lists of about
    ``list_size``, and its rows by a hash of ``row_id``, so that no block has more than
    ``task_pairs`` pairs. Shuffled bytes say little about the pairs to come, so the number
    of tasks is set here and not left to adaptive execution.

    Within a block, each row is put out with the whole list before the next row. Spark
    holds all pairs of the row it is at, so that is one list at most. Columns of the row
    repeat in long runs and columns of the partners in short cycles, so stored pairs take
    a fraction of a byte each.

    ``row_counts`` may pass ``key, _rows`` counted elsewhere; it only decides where pairs are made.
    """
    spark = rows.sparkSession
    if row_counts is None:
        row_counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    sizes = partners.groupBy(key).agg(F.count(F.lit(1)).alias("_partners")).join(row_counts, key)
    pairs = F.col("_rows").cast("double") * F.col("_partners")
    total, listed = sizes.agg(F.sum(pairs), F.sum("_partners")).first()
    total = total or 0.0
    task_pairs = max(task_pairs, total / MAX_PAIR_TASKS)
    list_size = max(list_size, (listed or 0) / MAX_HOT_KEYS)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total / task_pairs))
    blocks = sizes.withColumn("_lists", F.ceil(F.col("_partners") / list_size).cast("int")).select(
        key, "_lists", F.ceil(pairs / F.col("_lists") / task_pairs).cast("int").alias("_buckets")
    )
    # At most MAX_HOT_KEYS keys have more than one list, and MAX_PAIR_TASKS keys more than one bucket.
    large = F.broadcast(blocks.filter("_lists > 1 OR _buckets > 1"))
    dealt = with_salt(rows, large, key, row_id).select(
        *rows.columns, "_salt", F.explode(salts(F.col("_lists"))).alias("_part")
    )
    columns = [c for c in partners.columns if c != key]
    part = F.pmod(F.xxhash64(*columns), F.col("_lists")).cast("int").alias("_part")
    lists = (
        partners.join(blocks, key)
        .groupBy(key, part, "_buckets").agg(F.collect_list(F.struct(*columns)).alias("_list"))
        .select(key, "_part", "_list", F.explode(salts(F.col("_buckets"))).alias("_salt"))
    )
    on = [key, "_salt", "_part"]
    # A merge join goes through the lists once per row of its left side.
    joined = dealt.repartition(tasks, *on).join(lists.repartition(tasks, *on).hint("merge"), on)
    return joined.select(*rows.columns, F.inline("_list"))
