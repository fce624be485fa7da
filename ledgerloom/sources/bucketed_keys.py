"""The keys of a stored table, kept in buckets.

A job that adds rows again and again has to know which keys are stored. Read
from buckets, stored keys are already dealt out by hash, so a join shuffles only
the new rows, however many keys there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .store import is_complete, read_table, write_table


class BucketedKeys:
    """Keys of the column ``field`` in the folder ``path``.

    The number of buckets is the session's number of shuffle partitions when the
    first keys are stored, and then stays.
    """

    def __init__(self, spark: SparkSession, path: str, field: T.StructField):
        self.spark = spark
        self.path = path
        self.key = field.name
        self.type = field.dataType.simpleString()

    def exists(self) -> bool:
        return is_complete(self.spark, f"{self.path}/layout")

    def create(self) -> None:
        """Begin without keys, or go on with those stored."""
        if not self.exists():
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            write_table(self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1), f"{self.path}/layout")

    @contextmanager
    def opened(self) -> Iterator[tuple[str, int]]:
        """A table name for the stored keys, valid within the ``with`` block, and the number of buckets."""
        buckets = read_table(self.spark, f"{self.path}/layout").first()[0]
        name = f"ledgerloom_keys_{uuid.uuid4().hex[:10]}"
        self.spark.sql(
            f"CREATE TABLE {name} (`{self.key}` {self.type}) USING parquet CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) "
            f"INTO {buckets} BUCKETS LOCATION '{self.path}/keys'"
        )
        try:
            yield name, buckets
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, rows: DataFrame) -> None:
        """Store the keys of ``rows``, none of which may be stored yet."""
        with self.opened() as (name, buckets):
            rows.select(self.key).repartition(buckets, self.key).write.insertInto(name)

    def write_unknown(self, rows: DataFrame, path: str) -> None:
        """Store the ``rows`` whose key isn't among the stored ones at ``path``."""
        with self.opened() as (name, _):
            write_table(without_known(rows, self.spark.table(name), self.key), path)


def without_known(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    # The merge hint keeps Spark from sending all keys to every task.
    return rows.join(keys.hint("merge"), key, "left_anti")
