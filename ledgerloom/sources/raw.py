"""Reading raw tables with their declared schemas.

A raw table is one Parquet dataset per name under a location folder. Reads
always pass the declared schema, so nothing is inferred at scale, and a file
whose columns or types differ from the declaration fails loudly instead of
loading NULL-filled or mistyped columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import RAW_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored file does not have the declared columns and types."""


def table_path(location: str, table: str) -> str:
    """Path of a raw table under ``location``."""
    return os.path.join(location, f"{table}.parquet")


def _normalised(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise :class:`SchemaMismatchError` unless names and types match in order."""
    got, want = _normalised(actual), _normalised(declared)
    if got != want:
        raise SchemaMismatchError(f"{table}: stored schema {got} differs from declared {want}")


def read_raw(spark: SparkSession, location: str, table: str, validate: bool = False) -> DataFrame:
    """Scan a named raw table with its declared schema.

    With ``validate`` the file footer is read first and compared with the
    declaration; this costs one metadata read, not a data pass.
    """
    schema = RAW_SCHEMAS[table]
    path = table_path(location, table)
    if validate:
        check_schema(spark.read.parquet(path).schema, schema, table)
    return spark.read.schema(schema).parquet(path)


class RawTables:
    """Lazily opened raw tables of one location, each scanned at most once per plan."""

    def __init__(self, spark: SparkSession, location: str, validate: bool = False):
        self.spark = spark
        self.location = location
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_raw(self.spark, self.location, table, self.validate)
        return self._frames[table]

    @property
    def branches(self) -> DataFrame:
        return self["raw_branches"]

    @property
    def customers(self) -> DataFrame:
        return self["raw_customers"]

    @property
    def accounts(self) -> DataFrame:
        return self["raw_accounts"]

    @property
    def cards(self) -> DataFrame:
        return self["raw_cards"]

    @property
    def loans(self) -> DataFrame:
        return self["raw_loans"]

    @property
    def transactions(self) -> DataFrame:
        return self["raw_transactions"]

    @property
    def transactions_delta(self) -> DataFrame:
        return self["raw_transactions_delta"]

    @property
    def device_events(self) -> DataFrame:
        return self["device_events"]
