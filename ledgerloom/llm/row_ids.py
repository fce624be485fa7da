"""Ids that tell all documents of a table apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import Stage


def with_unique_ids(documents: DataFrame) -> DataFrame:
    """The documents with a different ``doc_id`` in every row, so that decisions on
    an id hold for one row.

    Of rows with equal id and text one stays, also where the id is NULL. If texts
    share an id, one of them keeps it. The others, and rows without id, get new
    negative ids below all that exist. Other columns stay. A table whose ids are
    all set and different is returned as it is.
    """
    ids = documents.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.count(F.lit(1)).alias("n"))
    if ids.filter("doc_id IS NULL OR n > 1").isEmpty():
        return documents
    longest = max(documents.columns, key=len)
    place, owner = f"{longest}_place", f"{longest}_owner"  # longer than any column, so they clash with none
    typed = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    # Stored, so that a row's place stays the same wherever it is read again.
    rows = Stage(documents.sparkSession, "unique-ids").keep(
        typed.dropDuplicates(["doc_id", "text"]).withColumn(place, F.monotonically_increasing_id())
    )
    shared = rows.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(place).alias(owner), F.count(F.lit(1)).alias("n"))
    lowest = min(rows.agg(F.min("doc_id")).first()[0] or 0, 0)
    is_new = F.col("doc_id").isNull() | (F.col(place) != F.coalesce(owner, place))
    return rows.join(shared.filter("n > 1").drop("n"), "doc_id", "left").withColumn(
        "doc_id", F.when(is_new, F.lit(lowest - 1) - F.col(place)).otherwise(F.col("doc_id"))
    ).select(*documents.columns)
