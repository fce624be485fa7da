"""Writing and reading stored tables.

Stored tables are Parquet folders. Date-partitioned facts are written with a
``rebalance`` hint on the partition column, so adaptive execution splits a
heavy day across several writers and merges light days, instead of one task
per day or one file per task and day.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import scratch_path


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "overwrite") -> None:
    """Store ``df`` as Parquet at ``path``, optionally partitioned by one column."""
    writer_df = df.hint("rebalance", partition_by) if partition_by else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions present in ``df``; others stay as they are.

    Rows that do not lie together by partition yet should come with a ``rebalance`` hint.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table, with its known schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table folder exists (through the cluster's file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a first write of the table at ``path`` has ended, by Spark's success marker."""
    option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    if not spark.sparkContext._jsc.hadoopConfiguration().getBoolean(option, True):
        raise ValueError(f"{option} must be on to tell whole tables from half-written ones")
    return table_exists(spark, os.path.join(path, "_SUCCESS"))


def publish(df: DataFrame, name: str, kind: str, location: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Expose a model as a stored table (``kind='table'``) or a temporary view.

    A stored table is written under ``location`` and read back, so later
    models read the stored result instead of recomputing it.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if location is None:
        raise ValueError("a stored table needs a location")
    path = os.path.join(location, name)
    write_table(df, path, partition_by)
    stored = read_table(df.sparkSession, path, df.schema if partition_by is None else _partitioned_schema(df, partition_by))
    return stored.select(*df.columns)


def _partitioned_schema(df: DataFrame, partition_by: str) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name != partition_by]
    fields += [f for f in df.schema.fields if f.name == partition_by]
    return T.StructType(fields)


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same call."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if fs.exists(hpath):
        fs.delete(hpath, True)


class Stage:
    """The latest result of an iterative job, held as a table in the shared folder.

    Each :meth:`keep` writes a new table, which every executor can read again
    after a loss, and then removes the table it wrote before, so that the
    rounds of a job do not pile up.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.path: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and return the stored rows; earlier results become invalid."""
        path = scratch_path(self.spark, self.name)
        write_table(df, path)
        before, self.path = self.path, path
        if before:
            remove_staging(self.spark, before)
        return read_table(self.spark, path, df.schema)


@contextmanager
def in_buckets(rows: DataFrame, name: str, keys: list[str], buckets: int) -> Iterator[DataFrame]:
    """``rows`` stored by a hash of ``keys``, for jobs that join them again and again.

    A join on these keys shuffles only the other side. The stored rows are valid
    within the ``with`` block and removed after it.
    """
    spark = rows.sparkSession
    path, table = scratch_path(spark, name), f"ledgerloom_buckets_{uuid.uuid4().hex[:10]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    clustered = ", ".join(f"`{key}`" for key in keys)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({clustered}) INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        rows.repartition(buckets, *keys).write.insertInto(table)
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
        remove_staging(spark, path)


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_by: str, values: list) -> None:
    """Empty the given partitions of a stored table with Spark's own overwrite.

    Dynamic partition overwrite only replaces partitions that receive rows,
    so a partition whose last rows moved elsewhere would keep them. Here each
    such partition is overwritten with no rows through a static-partition
    ``INSERT OVERWRITE`` on a temporary external table over ``path``.
    """
    if not values:
        return
    name = f"ledgerloom_clear_{uuid.uuid4().hex[:10]}"
    data_cols = [f for f in schema.fields if f.name != partition_by]
    part = next(f for f in schema.fields if f.name == partition_by)
    cols_sql = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + [part])
    spark.sql(f"CREATE TABLE {name} ({cols_sql}) USING parquet PARTITIONED BY (`{partition_by}`) LOCATION '{path}'")
    try:
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_by}` = "
                f"{part.dataType.simpleString().upper()} '{value}') SELECT {empty} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
