"""Helpers to compare a Spark result with a DuckDB statement of the same model."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from ledgerloom.sources.schemas import RAW_SCHEMAS


def duckdb_over(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table under ``location``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_SCHEMAS:
        path = os.path.join(location, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except Exception:
        pass
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel_tol: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal)."""
    cols = spark_df.columns
    got = _rows([tuple(r) for r in spark_df.collect()])
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want_raw = res.fetchall()
    problems = []
    if [c.lower() for c in want_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={cols} duckdb={want_cols}")
        return problems
    want = _rows(want_raw)
    if len(got) != len(want):
        problems.append(f"row count spark={len(got)} duckdb={len(want)}")
    mism = 0
    for a, b in zip(got, want):
        if a == b:
            continue
        ok = len(a) == len(b)
        if ok:
            for x, y in zip(a, b):
                if x == y:
                    continue
                if isinstance(x, float) and isinstance(y, (float, int)) and math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6):
                    continue
                ok = False
                break
        if not ok:
            mism += 1
            if mism <= 3:
                problems.append(f"row differs:\n  spark ={a}\n  duckdb={b}")
    if mism:
        problems.append(f"{mism} differing rows")
    return problems
