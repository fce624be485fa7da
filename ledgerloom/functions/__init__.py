"""Column expressions shared by the warehouse models."""

from .expressions import (
    DEFAULT_AS_OF, MONEY, as_date, as_run_ts, bands, comma_field_double, completed_years,
    count_when, date_key, date_lit, day_field_of_age, day_name, day_of_week, exact_mean,
    exact_sum, first_match, flag, month_name, pct, plain_number_text, r2,
    title_case, ts_lit,
)

__all__ = [
    "DEFAULT_AS_OF", "MONEY", "as_date", "as_run_ts", "bands", "comma_field_double",
    "completed_years", "count_when", "date_key", "date_lit", "day_field_of_age", "day_name",
    "day_of_week", "exact_mean", "exact_sum", "first_match", "flag",
    "month_name", "pct", "plain_number_text", "r2", "title_case", "ts_lit",
]
