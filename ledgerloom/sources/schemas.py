"""Declared schemas of the raw banking tables.

Timestamps are wall-clock values without a time zone. Integer keys are
64-bit. Child tables point at a parent's numeric ``id``; the string codes
``customer_id`` and ``account_id`` on their own tables are different values.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_BRANCHES = _struct(
    ("id", _L), ("branch_code", _S), ("branch_name", _S), ("city", _S), ("state", _S),
    ("branch_type", _S), ("latitude", _D), ("longitude", _D),
)

RAW_CUSTOMERS = _struct(
    ("id", _L), ("customer_id", _S), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("phone", _S), ("date_of_birth", _TS), ("registration_date", _TS), ("customer_segment", _S),
    ("risk_profile", _S), ("credit_score", _I), ("annual_income", _D), ("employment_status", _S),
    ("branch_id", _L), ("is_active", _B),
)

RAW_ACCOUNTS = _struct(
    ("id", _L), ("account_id", _S), ("customer_id", _L), ("account_type", _S),
    ("account_status", _S), ("currency", _S), ("balance", _D), ("overdraft_limit", _D),
    ("interest_rate", _D), ("opening_date", _TS), ("branch_id", _L),
)

RAW_CARDS = _struct(
    ("id", _L), ("card_number", _S), ("account_id", _L), ("customer_id", _L), ("card_type", _S),
    ("card_network", _S), ("card_status", _S), ("issue_date", _TS), ("expiry_date", _TS),
    ("credit_limit", _D), ("available_credit", _D),
)

RAW_LOANS = _struct(
    ("id", _L), ("loan_id", _S), ("customer_id", _L), ("account_id", _L), ("loan_type", _S),
    ("loan_amount", _D), ("outstanding_balance", _D), ("interest_rate", _D), ("term_months", _I),
    ("monthly_payment", _D), ("start_date", _TS), ("loan_status", _S),
)

RAW_TRANSACTIONS = _struct(
    ("id", _L), ("transaction_id", _S), ("sender_account_id", _L), ("receiver_account_id", _L),
    ("transaction_amount", _D), ("transaction_type", _S), ("timestamp", _TS),
    ("transaction_status", _S), ("fraud_flag", _B), ("device_used", _S), ("network_slice_id", _S),
    ("latency_ms", _I), ("slice_bandwidth_mbps", _I), ("pin_code", _I), ("geolocation", _S),
)

DEVICE_EVENTS = _struct(
    ("id", _L), ("device_id", _S), ("country", _S), ("manufacturer", _S), ("model_line", _S),
    ("event_type", _S), ("event_ts", _TS),
)

GENERATOR_WEIGHTS = _struct(("id", _L), ("table_name", _S), ("column_name", _S), ("label", _S), ("weight", _L))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_branches": RAW_BRANCHES,
    "raw_customers": RAW_CUSTOMERS,
    "raw_accounts": RAW_ACCOUNTS,
    "raw_cards": RAW_CARDS,
    "raw_loans": RAW_LOANS,
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_transactions_delta": RAW_TRANSACTIONS,
    "device_events": DEVICE_EVENTS,
    "raw_transactions_delta2": RAW_TRANSACTIONS,
    "generator_weights": GENERATOR_WEIGHTS,
}

# The source tables that a raw load stores.
LOADED_TABLES = (
    "raw_branches", "raw_customers", "raw_accounts", "raw_cards", "raw_loans", "raw_transactions",
    "raw_transactions_delta", "device_events",
)

# The six tables the warehouse models and the declared checks read.
CORE_TABLES = (
    "raw_branches", "raw_customers", "raw_accounts", "raw_cards", "raw_loans", "raw_transactions",
)
