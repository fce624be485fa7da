"""Every job with a DuckDB statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest
from compare import compare, duckdb_over

from ledgerloom import jobs
from ledgerloom.plans import sql_definitions

STATEMENTS = {n: s for n, s in sql_definitions.statements().items() if hasattr(jobs, n)}

# Jobs that write tables or run streams take longer; they are checked on the
# smallest data set only.
STORED = {
    "fct_transactions", "incremental_transaction_load", "account_activity_upsert", "load_raw_tables",
    "warehouse_full_build", "quarantine_invalid_transactions", "streaming_transaction_ingest",
    "streaming_fraud_events", "streaming_account_daily_activity", "streaming_slice_latency_windows",
    "streaming_velocity_alerts", "fact_delivery_reconciliation", "streaming_transfer_returns",
}

# Models whose rules are sensitive to dirty values; also run on the odd tables.
DIRT_SENSITIVE = [
    "stg_customers", "stg_transactions", "stg_branches", "dim_accounts", "dim_customers",
    "fct_daily_account_balance", "fct_loan_payments", "credit_risk_assessment", "check_unique_keys",
    "check_accepted_values", "referential_integrity_check", "generated_rule_check", "email_duplicate_check",
    "device_consistency_check", "late_transaction_report", "quarantine_invalid_transactions",
    "transaction_volume_rollup", "account_session_windows", "customer_monthly_activity",
    "impossible_travel_alerts", "round_trip_transfers", "loan_repayment_forecast", "transaction_version_history",
    "loan_due_date_payments", "network_incident_impact",
]


@pytest.fixture(scope="module")
def small_db(small):
    return duckdb_over(small)


@pytest.fixture(scope="module")
def odd_db(odd):
    return duckdb_over(odd)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_small_tables(spark, small, small_db, name):
    problems = compare(getattr(jobs, name)(spark, small), small_db, STATEMENTS[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", DIRT_SENSITIVE)
def test_odd_tables(spark, odd, odd_db, name):
    problems = compare(getattr(jobs, name)(spark, odd), odd_db, STATEMENTS[name])
    assert not problems, "\n".join(problems)
