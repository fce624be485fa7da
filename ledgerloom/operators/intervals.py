"""Joins on time: the nearest mark before or after a row, and rows inside intervals.

None uses a range condition as its only join condition, which Spark could
only run as a nested loop over all pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_before(rows: DataFrame, marks: DataFrame, key: str, at: str, mark: str) -> DataFrame:
    """Each row of ``rows`` with the latest mark of its ``key`` at or before its ``at``.

    ``marks`` has the columns ``key`` and ``at`` and any others; the mark is
    added to the row as the structure ``mark`` of ``at`` and those others, NULL
    where none comes before. Marks and rows of a key are put in one order, in
    which each mark is carried forward. One task orders all rows of a key, so
    rows of busy keys should be summed first, for example by day.
    """
    others = [c for c in marks.columns if c not in (key, at)]
    both = marks.select(key, at, F.struct(at, *others).alias(mark)).unionByName(
        rows.withColumn("_row", F.lit(True)), allowMissingColumns=True
    )
    # NULL sorts first, so a mark comes before the rows of its own time.
    order = Window.partitionBy(key).orderBy(at, "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(mark, F.last(mark, ignorenulls=True).over(order)).filter("_row").select(*rows.columns, mark)


def next_after(rows: DataFrame, marks: DataFrame, keys: list[str], at: str, mark: str) -> DataFrame:
    """Each row of ``rows`` with the first mark of its ``keys`` strictly after its ``at``.

    The reverse of :func:`latest_before`: marks are carried back in time. Of marks
    at one time the one with the smallest other columns, in their order, counts.
    """
    others = [c for c in marks.columns if c not in (*keys, at)]
    both = marks.select(*keys, at, F.struct(at, *others).alias(mark)).unionByName(
        rows.withColumn("_row", F.lit(True)), allowMissingColumns=True
    )
    # Rows come before the marks of their own time, and of those marks the smallest comes last.
    order = Window.partitionBy(*keys).orderBy(F.desc(at), F.desc_nulls_last("_row"), F.desc(mark))
    carried = F.last(mark, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn(mark, F.when(F.col(at).isNotNull(), carried)).filter("_row").select(*rows.columns, mark)


def time_bin(at: Column, length: dt.timedelta) -> Column:
    """Number of the time bin of ``length`` that holds ``at``."""
    micros = (at - F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")).cast("interval day to second")
    seconds = F.floor(F.extract(F.lit("DAY"), micros) * 86400 + F.extract(F.lit("HOUR"), micros) * 3600
                      + F.extract(F.lit("MINUTE"), micros) * 60 + F.extract(F.lit("SECOND"), micros))
    return F.floor(seconds / int(length.total_seconds())).cast("long")


def merged_spells(events: DataFrame, key: str, at: str, length: dt.timedelta) -> DataFrame:
    """``key, started_at, ended_at`` of the spells that events of a key make up.

    An event lasts for ``length``; events that overlap or touch are one spell.
    Events of one time bin of that length always do, so each bin is first
    reduced to its earliest and latest event. What one task then orders is
    bounded by the time covered, however many events a key has.
    """
    bins = events.groupBy(key, time_bin(F.col(at), length).alias("_bin")).agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    order = Window.partitionBy(key).orderBy("_bin")
    begins = F.coalesce(F.col("_first") > F.lag("_last").over(order) + F.lit(length), F.lit(True))
    numbered = bins.withColumn("_begins", begins).withColumn("_spell", F.sum(F.col("_begins").cast("long")).over(order))
    return numbered.groupBy(key, "_spell").agg(
        F.min("_first").alias("started_at"), (F.max("_last") + F.lit(length)).alias("ended_at")
    ).drop("_spell")


def within_spells(rows: DataFrame, spells: DataFrame, key: str, at: str, length: dt.timedelta) -> DataFrame:
    """``rows`` with ``started_at, ended_at`` of the spell of their ``key`` that holds
    their ``at``, both ends included; rows outside all spells are left out.

    Rows and spells meet by key and time bin, and the exact times decide.
    """
    first, last = time_bin(F.col("started_at"), length), time_bin(F.col("ended_at"), length)
    placed = spells.withColumn("_bin", F.explode(F.sequence(first, last)))
    met = rows.withColumn("_bin", time_bin(F.col(at), length)).join(placed, [key, "_bin"])
    return met.filter(F.col(at).between(F.col("started_at"), F.col("ended_at"))).drop("_bin")
