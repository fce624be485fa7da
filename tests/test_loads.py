"""Stored-table jobs: schema enforcement, idempotent merges, quarantine tables."""

from __future__ import annotations

import os
import shutil

import pytest

from ledgerloom import jobs
from ledgerloom.sources.schemas import RAW_SCHEMAS


def _copy_tables(src: str, dst: str, skip: str) -> None:
    os.makedirs(dst, exist_ok=True)
    for name in RAW_SCHEMAS:
        path = os.path.join(src, f"{name}.parquet")
        if name == skip:
            continue
        if os.path.exists(path):
            shutil.copy(path, os.path.join(dst, f"{name}.parquet"))


def test_full_build_reports_every_model_without_pin_codes(spark, small, scratch):
    target = os.path.join(scratch, "wh")
    counts = {r.model_name: r.row_count for r in jobs.warehouse_full_build(spark, small, target=target).collect()}
    assert len(counts) == 26
    for name in os.listdir(target):
        if name.startswith(("dim_", "fct_")):
            assert "pin_code" not in spark.read.parquet(os.path.join(target, name)).columns
