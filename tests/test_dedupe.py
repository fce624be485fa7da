"""Removing repeated rows."""

from __future__ import annotations

from ledgerloom.operators.dedupe import distinct_by_key


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_not_sorted_before_the_shuffle(spark):
    plan = _plan(distinct_by_key(spark.createDataFrame([(1, "a")], "id long, text string"), "id"))
    assert "Sort" not in plan[plan.index("Exchange"):]
