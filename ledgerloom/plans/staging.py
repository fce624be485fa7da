"""Staging models: one row in, one row out, renamed and enriched.

Every function takes the raw DataFrame and returns the staged DataFrame; no
staging model shuffles, except ``stg_transactions``, which first keeps one
row per repeated delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    as_date, as_run_ts, bands, comma_field_double, completed_years, date_lit, day_name,
    day_of_week, first_match, month_name, pct, plain_number_text, title_case, ts_lit,
)
from ..operators.dedupe import distinct_by_key

# Transaction types booked as money coming in or going out of the sender.
INFLOW_TYPES = ["Deposit", "Transfer", "Wire Transfer"]
OUTFLOW_TYPES = ["Withdrawal", "Payment", "ATM Withdrawal", "Bill Payment"]


def _run_ts(as_of, run_ts) -> Column:
    return ts_lit(as_run_ts(run_ts, as_date(as_of)))


def stg_branches(raw: DataFrame, as_of: dt.date | str | None = None, run_ts=None) -> DataFrame:
    """Branches with ``branch_pk`` and a ``"lat,lon"`` location string."""
    geo = F.concat(
        F.coalesce(plain_number_text(F.col("latitude")), F.lit("")),
        F.lit(","),
        F.coalesce(plain_number_text(F.col("longitude")), F.lit("")),
    )
    return raw.select(
        F.col("id").alias("branch_pk"), "branch_code", "branch_name", "city", "state", "branch_type",
        "latitude", "longitude", geo.alias("geolocation"), _run_ts(as_of, run_ts).alias("loaded_at"),
    )


def credit_rating(score: Column) -> Column:
    return bands(score, [(750, "Excellent"), (700, "Good"), (650, "Fair"), (600, "Poor")], "Very Poor")


def income_bracket(income: Column) -> Column:
    return bands(income, [(150000, "High"), (75000, "Medium")], "Low")


def stg_customers(raw: DataFrame, as_of: dt.date | str | None = None, run_ts=None) -> DataFrame:
    """Customers with normalised names and email, age, credit rating and income bracket."""
    asof = as_date(as_of)
    first = title_case(F.col("first_name"))
    last = title_case(F.col("last_name"))
    return raw.select(
        F.col("id").alias("customer_pk"),
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        F.lower(F.trim(F.col("email"))).alias("email"),
        F.col("phone").alias("phone_number"),
        "date_of_birth",
        completed_years(F.col("date_of_birth"), date_lit(asof)).alias("age"),
        "registration_date",
        "customer_segment",
        "risk_profile",
        "credit_score",
        credit_rating(F.col("credit_score")).alias("credit_rating"),
        "annual_income",
        income_bracket(F.col("annual_income")).alias("income_bracket"),
        "employment_status",
        "branch_id",
        "is_active",
        _run_ts(asof, run_ts).alias("loaded_at"),
    )


def account_category(account_type: Column) -> Column:
    return first_match(
        [
            (account_type.isin("Checking", "Savings"), "Deposit Account"),
            (account_type == "Credit Card", "Credit Account"),
            (account_type == "Loan", "Loan Account"),
        ],
        "Other",
    )


def stg_accounts(raw: DataFrame, as_of: dt.date | str | None = None, run_ts=None) -> DataFrame:
    """Accounts with age, overdraft state and category."""
    asof = as_date(as_of)
    balance = F.col("balance")
    return raw.select(
        F.col("id").alias("account_pk"),
        "account_id", "customer_id", "account_type", "account_status", "currency", "balance",
        "overdraft_limit", "interest_rate", "opening_date",
        completed_years(F.col("opening_date"), date_lit(asof)).alias("account_age_years"),
        "branch_id",
        F.coalesce(balance < 0, F.lit(False)).alias("is_overdrawn"),
        F.when(balance < 0, F.abs(balance)).otherwise(F.lit(0.0)).alias("overdrawn_amount"),
        account_category(F.col("account_type")).alias("account_category"),
        _run_ts(asof, run_ts).alias("loaded_at"),
    )


def stg_cards(raw: DataFrame, as_of: dt.date | str | None = None, run_ts=None) -> DataFrame:
    """Cards with expiry flags and credit utilisation."""
    asof = as_date(as_of)
    expiry = F.to_date(F.col("expiry_date"))
    limit, available = F.col("credit_limit"), F.col("available_credit")
    return raw.select(
        F.col("id").alias("card_pk"),
        "card_number", "account_id", "customer_id", "card_type", "card_network", "card_status",
        "issue_date", "expiry_date",
        F.coalesce(expiry < date_lit(asof), F.lit(False)).alias("is_expired"),
        F.coalesce(expiry < date_lit(asof + dt.timedelta(days=90)), F.lit(False)).alias("expires_soon"),
        "credit_limit", "available_credit",
        F.when(limit > 0, pct(limit - available, limit)).otherwise(F.lit(0.0)).alias("credit_utilization_percent"),
        _run_ts(asof, run_ts).alias("loaded_at"),
    )


def loan_health_status(status: Column, balance: Column) -> Column:
    return first_match(
        [
            ((status == "Active") & (balance > 0), "Current"),
            ((status == "Active") & (balance == 0), "Paid Off"),
            (status == "Defaulted", "Defaulted"),
            (status == "In Arrears", "Delinquent"),
        ],
        "Closed",
    )


def stg_loans(raw: DataFrame, as_of: dt.date | str | None = None, run_ts=None) -> DataFrame:
    """Loans with balance share, maturity date, age and health status."""
    asof = as_date(as_of)
    return raw.select(
        F.col("id").alias("loan_pk"),
        "loan_id", "customer_id", "account_id", "loan_type", "loan_amount", "outstanding_balance",
        pct(F.col("outstanding_balance"), F.col("loan_amount")).alias("balance_percent"),
        "interest_rate", "term_months", "monthly_payment", "start_date",
        F.add_months(F.to_date("start_date"), F.col("term_months")).cast("timestamp_ntz").alias("maturity_date"),
        completed_years(F.col("start_date"), date_lit(asof)).alias("loan_age_years"),
        "loan_status",
        loan_health_status(F.col("loan_status"), F.col("outstanding_balance")).alias("loan_health_status"),
        _run_ts(asof, run_ts).alias("loaded_at"),
    )


def time_of_day(hour: Column) -> Column:
    return first_match(
        [(hour.between(0, 5), "Night"), (hour.between(6, 11), "Morning"), (hour.between(12, 17), "Afternoon")],
        "Evening",
    )


DEVICE_CATEGORIES = ["Mobile", "Web", "ATM", "POS", "Branch"]


def device_category(device: Column) -> Column:
    return first_match(
        [
            (device.contains("Mobile"), "Mobile"),
            (device.contains("Web"), "Web"),
            (device.contains("ATM"), "ATM"),
            (device.contains("POS"), "POS"),
        ],
        "Branch",
    )


def latency_quality(latency: Column) -> Column:
    return first_match(
        [(latency < 50, "Excellent"), (latency < 100, "Good"), (latency < 200, "Fair")], "Poor"
    )


def transaction_direction(tx_type: Column) -> Column:
    return first_match([(tx_type.isin(*INFLOW_TYPES), "Inflow"), (tx_type.isin(*OUTFLOW_TYPES), "Outflow")], "Other")


def transaction_size(amount: Column) -> Column:
    return bands(amount, [(10000, "Large"), (1000, "Medium")], "Small")


def stage_transaction_rows(raw: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """Row-level staging of transactions without removing repeats."""
    ts = F.col("timestamp")
    hour = F.hour(ts)
    dow = day_of_week(ts)
    return raw.select(
        F.col("id").alias("transaction_pk"),
        "transaction_id", "sender_account_id", "receiver_account_id", "transaction_amount",
        "transaction_type",
        ts.alias("transaction_timestamp"),
        F.to_date(ts).alias("transaction_date"),
        F.year(ts).alias("transaction_year"),
        F.month(ts).alias("transaction_month"),
        F.dayofmonth(ts).alias("transaction_day"),
        hour.alias("transaction_hour"),
        dow.alias("day_of_week"),
        day_name(ts).alias("day_name"),
        month_name(ts).alias("month_name"),
        dow.isin(0, 6).alias("is_weekend"),
        time_of_day(hour).alias("time_of_day"),
        "transaction_status", "fraud_flag", "geolocation",
        comma_field_double(F.col("geolocation"), 1).alias("latitude"),
        comma_field_double(F.col("geolocation"), 2).alias("longitude"),
        "device_used",
        device_category(F.col("device_used")).alias("device_category"),
        "network_slice_id", "latency_ms",
        latency_quality(F.col("latency_ms")).alias("latency_quality"),
        "slice_bandwidth_mbps", "pin_code",
        transaction_direction(F.col("transaction_type")).alias("transaction_direction"),
        transaction_size(F.col("transaction_amount")).alias("transaction_size"),
        _run_ts(as_of, run_ts).alias("loaded_at"),
    )


def stg_transactions(
    raw: DataFrame, as_of=None, run_ts=None, dealt_by: list[str] | None = None, tasks: int = 0
) -> DataFrame:
    """Transactions, one row per id, with calendar parts, coordinates and classes.

    ``dealt_by`` may name staged columns by which the rows are grouped next; it and
    ``tasks`` are as in :func:`distinct_by_key`.
    """
    if dealt_by:
        return distinct_by_key(stage_transaction_rows(raw, as_of, run_ts), "transaction_pk", dealt_by=dealt_by, tasks=tasks)
    return stage_transaction_rows(distinct_by_key(raw, "id"), as_of, run_ts)
