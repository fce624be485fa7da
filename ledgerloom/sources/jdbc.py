"""Exporting tables over JDBC.

Each table replaces its database table. Writes go through Spark's JDBC sink
with a bounded number of parallel connections (``numPartitions``), so a
large table does not open one connection per partition against the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    max_connections: int = 8,
    batch_size: int = 10000,
) -> int:
    """Replace ``table`` with ``df`` and return the number of rows in ``df``."""
    (
        df.write.mode("overwrite")
        .option("numPartitions", str(max_connections))
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .jdbc(url, table, properties=dict(properties or {}))
    )
    return df.count()


def write_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace one database table per entry; return ``table_name, row_count``."""
    spark = next(iter(tables.values())).sparkSession
    counts = [(name, write_jdbc(df, url, name, properties)) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count long")
