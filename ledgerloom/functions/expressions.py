"""Column expressions shared by the warehouse models.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 12, 31)

# Money is summed as fixed-point so totals do not depend on row order or
# partitioning; six places keep every stored amount exact.
MONEY = "decimal(24,6)"


def as_date(value: dt.date | str | None, default: dt.date = DEFAULT_AS_OF) -> dt.date:
    """Parse an ``as_of`` argument."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_run_ts(run_ts: dt.datetime | str | None, as_of: dt.date) -> dt.datetime:
    """Audit timestamp of a run: midnight of ``as_of`` unless given."""
    if run_ts is None:
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    if isinstance(run_ts, dt.datetime):
        return run_ts
    if isinstance(run_ts, dt.date):
        return dt.datetime(run_ts.year, run_ts.month, run_ts.day)
    return dt.datetime.fromisoformat(str(run_ts))


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal.

    Built from its text so neither the Python process's nor the session's
    time zone can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def r2(col: Column) -> Column:
    """Round half away from zero to two places, the way a database rounds a
    double converted to an exact numeric."""
    return F.round(col.cast("decimal(38,8)"), 2).cast("double")


def pct(numerator: Column, denominator: Column) -> Column:
    """``r2(numerator / denominator * 100)``; NULL when the denominator is 0 or NULL."""
    return r2(F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0))


def exact_sum(col: Column) -> Column:
    """Sum as fixed-point, returned as double: identical for any row order."""
    return F.sum(col.cast(MONEY)).cast("double")


def exact_mean(col: Column) -> Column:
    """Mean of the non-NULL values computed from the fixed-point sum."""
    return F.try_divide(F.sum(col.cast(MONEY)).cast("double"), F.count(col).cast("double"))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def flag(cond: Column) -> Column:
    """0/1 integer indicator; NULL conditions give 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def first_match(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """A CASE expression: the first true condition's label wins, NULL falls through."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def bands(value: Column, thresholds: Iterable[tuple[float, str]], default: str) -> Column:
    """Label by the first threshold the value reaches (``value >= t``)."""
    return first_match([(value >= F.lit(t), label) for t, label in thresholds], default)


def title_case(col: Column) -> Column:
    """Title case where every non-alphanumeric character starts a new word.

    ``anne-MARIE`` becomes ``Anne-Marie`` and ``o'neil`` becomes ``O'Neil``;
    blanks are kept. The string is split into runs of letters and digits and
    runs of anything else; each run gets an upper-case first character and a
    lower-case rest.
    """
    runs = F.regexp_extract_all(col, F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    capped = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def completed_years(start: Column, end: Column) -> Column:
    """Whole calendar years from ``start`` to ``end`` (dates or timestamps).

    Birthday arithmetic: a person born 2000-02-29 is 24 on 2025-02-28 and 25
    on 2025-03-01. Negative when ``start`` is after ``end``.
    """
    s, e = F.to_date(start), F.to_date(end)

    def forward(a: Column, b: Column) -> Column:
        before = (F.month(b) < F.month(a)) | ((F.month(b) == F.month(a)) & (F.dayofmonth(b) < F.dayofmonth(a)))
        return F.year(b) - F.year(a) - F.when(before, F.lit(1)).otherwise(F.lit(0))

    return F.when(s <= e, forward(s, e)).otherwise(-forward(e, s)).cast("int")


def day_field_of_age(start: Column, end: Column) -> Column:
    """The day component of the year-month-day calendar age from ``start`` to
    ``end``: ``day(end) - day(start)``, plus the length of ``start``'s month
    when negative. 2024-09-20 to 2024-12-31 gives 11. Negated when reversed."""
    s, e = F.to_date(start), F.to_date(end)

    def forward(a: Column, b: Column) -> Column:
        diff = F.dayofmonth(b) - F.dayofmonth(a)
        return F.when(diff < 0, diff + F.dayofmonth(F.last_day(a))).otherwise(diff)

    return F.when(s <= e, forward(s, e)).otherwise(-forward(e, s)).cast("int")


def day_of_week(col: Column) -> Column:
    """Weekday number with Sunday 0 to Saturday 6."""
    return (F.dayofweek(col) - 1).cast("int")


def day_name(col: Column) -> Column:
    """English weekday name right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(col, "EEEE"), 9, " ")


def month_name(col: Column) -> Column:
    """English month name right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(col, "MMMM"), 9, " ")


def date_key(col: Column) -> Column:
    """Integer ``yyyyMMdd`` of a date or timestamp."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def plain_number_text(col: Column) -> Column:
    """Shortest decimal text of a double without exponent; 40.0 gives ``40``."""
    text = F.regexp_replace(F.regexp_replace(col.cast("decimal(38,12)").cast("string"), "0+$", ""), r"\.$", "")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(text)


def comma_field_double(col: Column, index: int) -> Column:
    """Field ``index`` (1-based) of a comma-separated string as a double, blanks ignored."""
    return F.trim(F.split_part(col, F.lit(","), F.lit(index))).try_cast("double")
