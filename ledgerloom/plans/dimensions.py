"""Dimension models.

Activity measures are aggregated per sending account *before* any join, so a
very active account collapses to one partial row per input split instead of
dragging its transactions through a join shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (
    as_date, as_run_ts, bands, count_when, date_key, date_lit, day_name, day_of_week,
    exact_mean, exact_sum, first_match, month_name, r2, ts_lit,
)


def _audit(as_of, run_ts):
    ts = ts_lit(as_run_ts(run_ts, as_date(as_of)))
    return [ts.alias("dw_created_at"), ts.alias("dw_updated_at")]


def dim_date(spark: SparkSession, start: dt.date | str = "2024-01-01", end: dt.date | str = "2024-12-31") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    s, e = as_date(start), as_date(end)
    days = (e - s).days + 1
    d = F.date_add(date_lit(s), F.col("id").cast("int"))
    base = spark.range(0, days, 1, numPartitions=1).select(d.alias("d"))
    month = F.month("d")
    dom = F.dayofmonth("d")
    dow = day_of_week(F.col("d"))
    return base.select(
        date_key(F.col("d")).alias("date_key"),
        F.col("d").cast("timestamp_ntz").alias("date_actual"),
        F.year("d").alias("year"),
        F.quarter("d").alias("quarter"),
        month.alias("month"),
        F.weekofyear("d").alias("week_of_year"),
        dom.alias("day_of_month"),
        dow.alias("day_of_week"),
        day_name(F.col("d")).alias("day_name"),
        month_name(F.col("d")).alias("month_name"),
        F.date_format("d", "yyyy-MM").alias("year_month"),
        F.concat(F.year("d").cast("string"), F.lit("-"), F.quarter("d").cast("string")).alias("year_quarter"),
        dow.isin(0, 6).alias("is_weekend"),
        first_match(
            [(month.isin(12, 1, 2), "Winter"), (month.isin(3, 4, 5), "Spring"), (month.isin(6, 7, 8), "Summer")],
            "Fall",
        ).alias("season"),
        first_match([(dom <= 7, "Week 1"), (dom <= 14, "Week 2"), (dom <= 21, "Week 3")], "Week 4+").alias("week_of_month"),
    )


def dim_branches(stg_branches: DataFrame, stg_accounts: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """Branches with account totals and a traffic tier."""
    totals = stg_accounts.groupBy(F.col("branch_id").alias("branch_pk")).agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_accounts"),
        exact_sum(F.col("balance")).alias("total_deposits"),
    )
    joined = stg_branches.join(totals, "branch_pk", "left")
    customers = F.coalesce(F.col("total_customers"), F.lit(0)).cast("long")
    return joined.select(
        F.col("branch_pk").alias("branch_key"), "branch_code", "branch_name", "city", "state",
        "branch_type", "latitude", "longitude", "geolocation",
        customers.alias("total_customers"),
        F.coalesce(F.col("total_accounts"), F.lit(0)).cast("long").alias("total_accounts"),
        F.coalesce(F.col("total_deposits"), F.lit(0.0)).alias("total_deposits"),
        bands(customers, [(200, "High Traffic"), (100, "Medium Traffic")], "Low Traffic").alias("branch_traffic_tier"),
        *_audit(as_of, run_ts),
    )


def sender_activity(stg_tx: DataFrame) -> DataFrame:
    """Lifetime sending measures per sender account, over all statuses."""
    return stg_tx.groupBy(F.col("sender_account_id").alias("account_pk")).agg(
        F.count(F.lit(1)).alias("lifetime_transactions"),
        exact_sum(F.col("transaction_amount")).alias("lifetime_transaction_volume"),
        exact_mean(F.col("transaction_amount")).alias("avg_transaction_amount"),
        count_when(F.col("fraud_flag")).alias("fraud_count"),
        F.min("transaction_timestamp").alias("first_transaction_date"),
        F.max("transaction_timestamp").alias("last_transaction_date"),
    )


def account_activity_status(last, as_of: dt.date):
    t30 = ts_lit(dt.datetime.combine(as_of - dt.timedelta(days=30), dt.time()))
    t90 = ts_lit(dt.datetime.combine(as_of - dt.timedelta(days=90), dt.time()))
    return first_match([(last >= t30, "Active"), (last >= t90, "Low Activity"), (last.isNull(), "No Activity")], "Dormant")


def balance_tier(balance):
    return bands(
        balance,
        [(100000, "High Balance"), (10000, "Medium Balance"), (1000, "Low Balance"), (0, "Minimal Balance")],
        "Negative Balance",
    )


def finish_dim_accounts(joined: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """Defaults, labels and column order of the account dimension from
    staged accounts left-joined to their sender activity."""
    asof = as_date(as_of)
    last = F.col("last_transaction_date")
    return joined.select(
        F.col("account_pk").alias("account_key"), "account_id", "customer_id", "account_type",
        "account_category", "account_status", "currency", "balance", "overdraft_limit",
        "interest_rate", "opening_date", "account_age_years", "branch_id", "is_overdrawn",
        "overdrawn_amount",
        F.coalesce(F.col("lifetime_transactions"), F.lit(0)).cast("long").alias("lifetime_transactions"),
        F.coalesce(F.col("lifetime_transaction_volume"), F.lit(0.0)).alias("lifetime_transaction_volume"),
        "avg_transaction_amount",
        F.coalesce(F.col("fraud_count"), F.lit(0)).cast("long").alias("fraud_count"),
        "first_transaction_date", "last_transaction_date",
        account_activity_status(last, asof).alias("activity_status"),
        balance_tier(F.col("balance")).alias("balance_tier"),
        *_audit(asof, run_ts),
    )


def dim_accounts(stg_accounts: DataFrame, stg_tx: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """Accounts with lifetime sending activity, activity status and balance tier."""
    joined = stg_accounts.join(sender_activity(stg_tx), "account_pk", "left")
    return finish_dim_accounts(joined, as_of, run_ts)


def customer_holdings(stg_accounts: DataFrame) -> DataFrame:
    """Per owner: distinct accounts, distinct active accounts, summed balance.

    Reduced first to one row per (owner, account code), so both distinct
    counts become plain counts without Spark's row-multiplying Expand.
    """
    per_account = stg_accounts.groupBy("customer_id", "account_id").agg(
        F.max((F.col("account_status") == "Active").cast("int")).alias("_active"),
        F.sum(F.col("balance").cast("decimal(24,6)")).alias("_balance"),
    )
    return per_account.groupBy(F.col("customer_id").alias("customer_pk")).agg(
        F.count("account_id").alias("total_accounts"),
        F.count(F.when((F.col("_active") == 1) & F.col("account_id").isNotNull(), F.lit(1))).alias("active_accounts"),
        F.sum("_balance").cast("double").alias("total_balance_across_accounts"),
    )


def customer_activity(stg_accounts: DataFrame, stg_tx: DataFrame) -> DataFrame:
    """Sending activity rolled up by account, then by the account's owner."""
    per_sender = stg_tx.groupBy(F.col("sender_account_id").alias("account_pk")).agg(
        F.count(F.lit(1)).alias("_n"),
        count_when(F.col("fraud_flag")).alias("_fraud"),
        F.max("transaction_timestamp").alias("_last"),
    )
    owned = per_sender.join(stg_accounts.select("account_pk", "customer_id"), "account_pk", "inner")
    return owned.groupBy(F.col("customer_id").alias("customer_pk")).agg(
        F.sum("_n").alias("lifetime_transactions"),
        F.sum("_fraud").alias("lifetime_fraud_count"),
        F.max("_last").alias("last_transaction_date"),
    )


def customer_activity_status(last, as_of: dt.date):
    t30 = ts_lit(dt.datetime.combine(as_of - dt.timedelta(days=30), dt.time()))
    t90 = ts_lit(dt.datetime.combine(as_of - dt.timedelta(days=90), dt.time()))
    return first_match([(last >= t30, "Active"), (last >= t90, "Inactive"), (last.isNull(), "New")], "Dormant")


def customer_value_tier(segment, score):
    return first_match(
        [((segment == "VIP") & (score >= 750), "High Value"), (segment.isin("Premium", "VIP"), "Medium Value")],
        "Standard Value",
    )


def dim_customers(stg_customers: DataFrame, stg_accounts: DataFrame, stg_tx: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """Customers with holdings, sending activity across accounts, status and value tier."""
    asof = as_date(as_of)
    joined = (
        stg_customers.join(customer_holdings(stg_accounts), "customer_pk", "left")
        .join(customer_activity(stg_accounts, stg_tx), "customer_pk", "left")
    )
    last = F.col("last_transaction_date")
    return joined.select(
        F.col("customer_pk").alias("customer_key"), "customer_id", "full_name", "first_name",
        "last_name", "email", "phone_number", "date_of_birth", "age", "registration_date",
        "customer_segment", "risk_profile", "credit_score", "credit_rating", "annual_income",
        "income_bracket", "employment_status", "branch_id",
        F.col("is_active").alias("is_customer_active"),
        F.coalesce(F.col("total_accounts"), F.lit(0)).cast("long").alias("total_accounts"),
        F.coalesce(F.col("active_accounts"), F.lit(0)).cast("long").alias("active_accounts"),
        F.coalesce(F.col("total_balance_across_accounts"), F.lit(0.0)).alias("total_balance_across_accounts"),
        F.coalesce(F.col("lifetime_transactions"), F.lit(0)).cast("long").alias("lifetime_transactions"),
        F.coalesce(F.col("lifetime_fraud_count"), F.lit(0)).cast("long").alias("lifetime_fraud_count"),
        "last_transaction_date",
        customer_activity_status(last, asof).alias("customer_activity_status"),
        customer_value_tier(F.col("customer_segment"), F.col("credit_score")).alias("customer_value_tier"),
        *_audit(asof, run_ts),
    )


def utilization_tier(util):
    return bands(
        util, [(80, "High Utilization"), (50, "Medium Utilization"), (20, "Low Utilization")], "Minimal Utilization"
    )


def dim_cards(stg_cards: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """Cards with utilisation tier and health; expiry overrides the raw status."""
    health = F.when(F.col("is_expired"), F.lit("Expired")).when(F.col("expires_soon"), F.lit("Expiring Soon")).otherwise(
        F.col("card_status")
    )
    return stg_cards.select(
        F.col("card_pk").alias("card_key"), "card_number", "account_id", "customer_id", "card_type",
        "card_network", "card_status", "issue_date", "expiry_date", "is_expired", "expires_soon",
        "credit_limit", "available_credit", "credit_utilization_percent",
        utilization_tier(F.col("credit_utilization_percent")).alias("utilization_tier"),
        health.alias("card_health_status"),
        *_audit(as_of, run_ts),
    )


def dim_loans(stg_loans: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """Loans with size and rate bands and simple (non-amortised) interest."""
    interest = r2(F.col("loan_amount") * F.col("interest_rate") / 100 * F.col("term_months") / 12)
    return stg_loans.select(
        F.col("loan_pk").alias("loan_key"), "loan_id", "customer_id", "account_id", "loan_type",
        "loan_amount", "outstanding_balance", "balance_percent", "interest_rate", "term_months",
        "monthly_payment", "start_date", "maturity_date", "loan_age_years", "loan_status",
        "loan_health_status",
        bands(F.col("loan_amount"), [(200000, "Large Loan"), (50000, "Medium Loan")], "Small Loan").alias("loan_size_category"),
        bands(F.col("interest_rate"), [(10, "High Interest"), (5, "Medium Interest")], "Low Interest").alias("interest_rate_category"),
        interest.alias("total_interest_amount"),
        *_audit(as_of, run_ts),
    )
