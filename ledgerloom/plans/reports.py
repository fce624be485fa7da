"""Analytic reports over the dimensions and facts.

Every report aggregates its fact input down to the report's grain before it
joins a dimension, so the join moves one row per customer, branch or day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    MONEY, as_date, bands, count_when, date_lit, day_field_of_age, exact_mean, exact_sum,
    first_match, pct, r2,
)


def fraud_detection_report(fraud_events: DataFrame, stg_customers: DataFrame, as_of=None) -> DataFrame:
    """Customers with fraud events, graded by risk, with a recommended action."""
    asof = as_date(as_of)
    per_customer = fraud_events.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_fraud_attempts"),
        r2(F.sum(F.col("transaction_amount").cast(MONEY))).alias("total_fraud_amount"),
        count_when(F.col("fraud_action_taken") == "Blocked").alias("blocked_count"),
        count_when(F.col("fraud_action_taken") == "Completed - Investigate").alias("completed_fraud_count"),
        F.sort_array(F.collect_set("fraud_indicator")).alias("fraud_indicators"),
        F.sort_array(F.collect_set("device_category")).alias("devices_used"),
        F.min("transaction_timestamp").alias("first_fraud_attempt"),
        F.max("transaction_timestamp").alias("last_fraud_attempt"),
    )
    customers = stg_customers.select(
        F.col("customer_pk").alias("customer_id"), "full_name", "customer_segment", "risk_profile"
    )
    joined = per_customer.join(customers, "customer_id", "inner")
    attempts, completed = F.col("total_fraud_attempts"), F.col("completed_fraud_count")
    return joined.select(
        "customer_id", "full_name", "customer_segment", "risk_profile", "total_fraud_attempts",
        "total_fraud_amount", "blocked_count", "completed_fraud_count", "fraud_indicators",
        "devices_used", "first_fraud_attempt", "last_fraud_attempt",
        F.datediff(date_lit(asof), F.to_date("last_fraud_attempt")).alias("days_since_last_fraud"),
        first_match([(completed > 0, "High Risk"), (attempts >= 5, "Medium Risk")], "Low Risk").alias("fraud_risk_level"),
        first_match(
            [(completed > 0, "Immediate Investigation Required"), (attempts >= 3, "Enhanced Monitoring")],
            "Standard Monitoring",
        ).alias("recommended_action"),
    ).orderBy(F.desc("total_fraud_attempts"), F.desc("total_fraud_amount"), F.asc("customer_id"))


def customer_segmentation(dim_customers: DataFrame, daily_summary: DataFrame, as_of=None) -> DataFrame:
    """Every customer with 30-day frequency, monetary, recency and lifecycle segments."""
    asof = as_date(as_of)
    recent = (
        daily_summary.filter(F.col("transaction_date") >= date_lit(asof - dt.timedelta(days=30)))
        .groupBy("customer_key")
        .agg(
            F.sum("total_transactions").alias("_n"),
            F.sum(F.col("total_transaction_volume").cast(MONEY)).alias("_v"),
        )
    )
    joined = dim_customers.join(recent, "customer_key", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    v = F.coalesce(F.col("_v"), F.lit(0).cast(MONEY))
    status, segment = F.col("customer_activity_status"), F.col("customer_segment")
    accounts, score = F.col("total_accounts"), F.col("credit_score")
    return joined.select(
        "customer_key", "full_name", "customer_segment", "age", "credit_score", "annual_income",
        "total_accounts", "total_balance_across_accounts", "lifetime_transactions",
        n.alias("last_30d_transactions"),
        r2(v).alias("last_30d_volume"),
        "customer_activity_status",
        bands(n, [(20, "High Frequency"), (10, "Medium Frequency"), (1, "Low Frequency")], "Inactive").alias("frequency_segment"),
        bands(v, [(50000, "High Monetary"), (10000, "Medium Monetary"), (1000, "Low Monetary")], "Minimal Monetary").alias("monetary_segment"),
        first_match([(status == "Active", "Recent"), (status == "Inactive", "Lapsed")], "Dormant").alias("recency_segment"),
        first_match(
            [
                ((segment == "VIP") & (n >= 15), "Champions"),
                (segment.isin("Premium", "VIP") & (n >= 10), "Loyal Customers"),
                (n >= 20, "Power Users"),
                ((status == "Active") & (accounts >= 3), "Potential Loyalists"),
                (status == "Inactive", "At Risk"),
                (status == "Dormant", "Hibernating"),
            ],
            "Need Attention",
        ).alias("customer_lifecycle_segment"),
        first_match(
            [
                ((segment == "VIP") & (n >= 15), "Maintain Premium Service"),
                ((status == "Inactive") & (score >= 700), "Reactivation Campaign"),
                ((accounts == 1) & (n >= 10), "Cross-sell Opportunity"),
                (status == "Dormant", "Win-back Campaign"),
            ],
            "Standard Engagement",
        ).alias("recommended_strategy"),
    ).orderBy(F.desc("last_30d_volume"), F.asc("customer_key"))


def credit_risk_assessment(
    dim_customers: DataFrame, dim_loans: DataFrame, dim_cards: DataFrame, corrected: bool = False
) -> DataFrame:
    """Customer credit risk from loans, cards and fraud, with a credit decision.

    The established definition joins loans and cards to the customer before
    aggregating, which multiplies loan measures by the customer's card count
    and card measures by the loan count. Here each side is aggregated on its
    own and the multipliers are applied afterwards (unless ``corrected``),
    which gives the same numbers without building the cross product.
    """
    loans = dim_loans.groupBy(F.col("customer_id").alias("customer_key")).agg(
        F.count_distinct("loan_key").alias("_loans"),
        F.count(F.lit(1)).alias("_loan_rows"),
        F.sum(F.col("outstanding_balance").cast(MONEY)).alias("_balance"),
        exact_mean(F.col("interest_rate")).alias("avg_loan_interest_rate"),
        count_when(F.col("loan_health_status") == "Delinquent").alias("_delinquent"),
        count_when(F.col("loan_health_status") == "Defaulted").alias("_defaulted"),
    )
    cards = dim_cards.groupBy(F.col("customer_id").alias("customer_key")).agg(
        F.count(F.lit(1)).alias("_card_rows"),
        count_when(F.col("credit_utilization_percent") >= 80).alias("_high_util"),
    )
    joined = dim_customers.join(loans, "customer_key", "left").join(cards, "customer_key", "left")
    if corrected:
        card_mult = loan_mult = F.lit(1)
    else:
        card_mult = F.greatest(F.coalesce(F.col("_card_rows"), F.lit(0)), F.lit(1))
        loan_mult = F.greatest(F.coalesce(F.col("_loan_rows"), F.lit(0)), F.lit(1))
    balance = F.col("_balance") * card_mult.cast(MONEY)
    delinquent = (F.coalesce(F.col("_delinquent"), F.lit(0)) * card_mult).cast("long")
    defaulted = (F.coalesce(F.col("_defaulted"), F.lit(0)) * card_mult).cast("long")
    high_util = (F.coalesce(F.col("_high_util"), F.lit(0)) * loan_mult).cast("long")
    score = F.col("credit_score")
    fraud = F.col("lifetime_fraud_count")
    out = joined.select(
        "customer_key", "customer_id", "full_name", "credit_score", "credit_rating", "annual_income",
        "employment_status", "total_balance_across_accounts", "lifetime_fraud_count",
        F.coalesce(F.col("_loans"), F.lit(0)).cast("long").alias("total_loans"),
        balance.cast("double").alias("total_loan_balance"),
        "avg_loan_interest_rate",
        delinquent.alias("delinquent_loans"),
        defaulted.alias("defaulted_loans"),
        high_util.alias("high_utilization_cards"),
        pct(balance.cast("double"), F.col("annual_income")).alias("debt_to_income_ratio"),
    )
    d, q = F.col("defaulted_loans"), F.col("delinquent_loans")
    return out.select(
        "*",
        first_match(
            [
                ((fraud > 0) | (d > 0), "High Risk"),
                ((score < 600) | (q > 0), "Medium-High Risk"),
                (score < 700, "Medium Risk"),
                (score >= 750, "Low Risk"),
            ],
            "Medium-Low Risk",
        ).alias("overall_risk_level"),
        first_match(
            [
                (d > 0, "No New Credit"),
                ((score >= 750) & (q == 0), "Pre-Approved for Premium Products"),
                (score >= 700, "Standard Credit Approval"),
                (score >= 650, "Conditional Approval with Higher Rates"),
            ],
            "Credit Improvement Program",
        ).alias("credit_recommendation"),
    ).orderBy(F.asc("overall_risk_level"), F.desc("credit_score"), F.asc("customer_key"))


def account_health_dashboard(dim_accounts: DataFrame, stg_customers: DataFrame, as_of=None, corrected: bool = False) -> DataFrame:
    """Each owned account's health and next action.

    By default ``days_since_last_transaction`` is the day field of the
    calendar age, the report's established definition (a last transaction on
    2024-09-20 gives 11 at 2024-12-31); ``corrected`` gives elapsed days.
    """
    asof = as_date(as_of)
    owners = stg_customers.select(F.col("customer_pk").alias("_owner"), F.col("customer_id").alias("_code"), "full_name")
    joined = dim_accounts.join(owners, dim_accounts["customer_id"] == owners["_owner"], "inner")
    last = F.col("last_transaction_date")
    days = (
        F.datediff(date_lit(asof), F.to_date(last))
        if corrected
        else day_field_of_age(last, date_lit(asof))
    )
    over = F.col("is_overdrawn") & (F.col("overdrawn_amount") > F.col("overdraft_limit"))
    fraud, activity, balance = F.col("fraud_count"), F.col("activity_status"), F.col("balance")
    rank = first_match([(over, "1"), (fraud >= 3, "2"), (activity == "Dormant", "3")], "4")
    return joined.select(
        "account_key", "account_id", F.col("_code").alias("customer_id"), "full_name", "account_type",
        "account_status", F.col("balance").alias("current_balance"), "is_overdrawn",
        "overdrawn_amount", "balance_tier", "activity_status", "lifetime_transactions",
        "lifetime_transaction_volume", "fraud_count",
        F.when(last.isNotNull(), days).cast("int").alias("days_since_last_transaction"),
        first_match(
            [
                (over, "Critical"),
                (fraud >= 3, "High Risk"),
                ((activity == "Dormant") & (balance > 0), "Needs Attention"),
                ((activity == "Active") & (balance >= 10000), "Healthy"),
            ],
            "Normal",
        ).alias("account_health_status"),
        first_match(
            [
                (over, "Contact Customer - Overdraft"),
                (fraud >= 3, "Review Fraud Pattern"),
                ((activity == "Dormant") & (balance > 5000), "Reach Out - Inactive High Balance"),
                (F.col("account_status") == "Frozen", "Review Account Status"),
            ],
            "No Action Required",
        ).alias("recommended_action"),
        rank.alias("_rank"),
    ).orderBy(F.asc("_rank"), F.desc("current_balance"), F.asc("account_key")).drop("_rank")


def branch_performance(dim_branches: DataFrame, stg_accounts: DataFrame, fct: DataFrame, as_of=None) -> DataFrame:
    """Each branch's customers and 30-day activity of its accounts' sending."""
    asof = as_date(as_of)
    recent = fct.filter(F.col("transaction_date") >= date_lit(asof - dt.timedelta(days=30)))
    per_sender = recent.groupBy("sender_account_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("transaction_amount").cast(MONEY)).alias("_vol"),
        F.sum("is_fraud").alias("_fraud"),
    )
    branch_of = stg_accounts.select(F.col("account_pk").alias("sender_account_key"), F.col("branch_id").alias("branch_key"))
    per_branch = per_sender.join(branch_of, "sender_account_key", "inner").groupBy("branch_key").agg(
        F.sum("_n").alias("_n"), F.sum("_vol").alias("_vol"), F.sum("_fraud").alias("_fraud")
    )
    joined = dim_branches.join(per_branch, "branch_key", "left")
    customers = F.col("total_customers")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "branch_key", "branch_code", "branch_name", "city", "state", "branch_type",
        "total_customers", "total_accounts", "total_deposits", "branch_traffic_tier",
        n.alias("last_30d_transactions"),
        F.coalesce(F.col("_vol").cast("double"), F.lit(0.0)).alias("last_30d_volume"),
        F.coalesce(F.col("_fraud"), F.lit(0)).cast("long").alias("last_30d_fraud_count"),
        r2(F.try_divide(F.col("total_deposits"), F.nullif(customers, F.lit(0)).cast("double"))).alias("avg_deposit_per_customer"),
        first_match(
            [
                ((customers >= 200) & (n >= 5000), "High Performer"),
                ((customers >= 100) & (n >= 2000), "Good Performer"),
                (customers < 50, "Needs Growth"),
            ],
            "Average Performer",
        ).alias("performance_tier"),
    ).orderBy(F.desc("total_deposits"), F.asc("branch_key"))


def loan_portfolio_analysis(dim_loans: DataFrame) -> DataFrame:
    """Exposure, health counts, rates and default rate per loan type."""
    health = F.col("loan_health_status")
    agg = dim_loans.groupBy("loan_type").agg(
        F.count(F.lit(1)).alias("total_loans"),
        count_when(health == "Current").alias("current_loans"),
        count_when(health == "Delinquent").alias("delinquent_loans"),
        count_when(health == "Defaulted").alias("defaulted_loans"),
        F.sum(F.col("loan_amount").cast(MONEY)).alias("_amount"),
        F.sum(F.col("outstanding_balance").cast(MONEY)).alias("_balance"),
        exact_mean(F.col("interest_rate")).alias("avg_interest_rate"),
        F.avg(F.col("loan_age_years").cast("double")).alias("avg_loan_age_years"),
        exact_sum(F.col("total_interest_amount")).alias("total_interest_revenue"),
    )
    return agg.select(
        "loan_type", "total_loans", "current_loans", "delinquent_loans", "defaulted_loans",
        F.col("_amount").cast("double").alias("total_loan_amount"),
        F.col("_balance").cast("double").alias("total_outstanding_balance"),
        "avg_interest_rate", "avg_loan_age_years",
        pct(F.col("defaulted_loans"), F.col("total_loans")).alias("default_rate_percent"),
        pct(F.col("_balance").cast("double"), F.col("_amount").cast("double")).alias("avg_balance_percent"),
        "total_interest_revenue",
    ).orderBy(F.desc("total_outstanding_balance"), F.asc("loan_type"))


def transaction_trends(dim_date: DataFrame, fct: DataFrame, corrected: bool = False) -> DataFrame:
    """Daily volume and channel mix over the calendar.

    By default an empty calendar day reports one transaction, the report's
    established definition, which counts rows after a left join; ``corrected`` reports zero.
    Transactions are aggregated per day before meeting the calendar.
    """
    device = F.col("device_category")
    daily = fct.groupBy("transaction_date").agg(
        F.count_distinct("sender_account_key").alias("active_accounts"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("transaction_amount").cast(MONEY)).alias("_vol"),
        F.count("transaction_amount").alias("_vol_n"),
        F.sum("is_successful").alias("_ok"),
        F.sum("is_failed").alias("_failed"),
        F.sum("is_fraud").alias("_fraud"),
        count_when(device == "Mobile").alias("mobile_transactions"),
        count_when(device == "Web").alias("web_transactions"),
        count_when(device == "ATM").alias("atm_transactions"),
        F.sum(F.col("latency_ms").cast("long")).alias("_lat"),
        F.count("latency_ms").alias("_lat_n"),
    )
    cal = dim_date.select(
        "date_actual", "day_name", "is_weekend", "month_name", "week_of_month",
        F.to_date("date_actual").alias("transaction_date"),
    )
    joined = cal.join(daily, "transaction_date", "left")
    present = F.col("_n").isNotNull()
    if corrected:
        total = F.coalesce(F.col("_n"), F.lit(0))
        volume = F.coalesce(F.col("_vol"), F.lit(0).cast(MONEY)).cast("double")
        ok = F.coalesce(F.col("_ok"), F.lit(0))
        failed = F.coalesce(F.col("_failed"), F.lit(0))
        fraud = F.coalesce(F.col("_fraud"), F.lit(0))
    else:
        total = F.when(present, F.col("_n")).otherwise(F.lit(1))
        volume = F.col("_vol").cast("double")
        ok, failed, fraud = F.col("_ok"), F.col("_failed"), F.col("_fraud")
    mean_amount = F.try_divide(F.col("_vol").cast("double"), F.col("_vol_n").cast("double"))
    return joined.select(
        "date_actual", "day_name", "is_weekend", "month_name", "week_of_month",
        F.coalesce(F.col("active_accounts"), F.lit(0)).cast("long").alias("active_accounts"),
        total.cast("long").alias("total_transactions"),
        volume.alias("total_volume"),
        mean_amount.alias("avg_transaction_amount"),
        ok.cast("long").alias("successful_transactions"),
        failed.cast("long").alias("failed_transactions"),
        fraud.cast("long").alias("fraud_transactions"),
        F.coalesce(F.col("mobile_transactions"), F.lit(0)).cast("long").alias("mobile_transactions"),
        F.coalesce(F.col("web_transactions"), F.lit(0)).cast("long").alias("web_transactions"),
        F.coalesce(F.col("atm_transactions"), F.lit(0)).cast("long").alias("atm_transactions"),
        F.try_divide(F.col("_lat").cast("double"), F.col("_lat_n").cast("double")).alias("avg_latency_ms"),
        F.when(present, pct(F.col("_fraud"), total)).alias("fraud_rate_percent"),
        F.when(present, pct(F.col("_ok"), total)).alias("success_rate_percent"),
    ).orderBy("date_actual")


def network_performance_analysis(fct: DataFrame) -> DataFrame:
    """Latency, bandwidth, quality and fraud per network slice and device category."""
    quality = F.col("latency_quality")
    agg = fct.groupBy("network_slice_id", "device_category").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.avg("slice_bandwidth_mbps").alias("avg_bandwidth_mbps"),
        count_when(quality == "Excellent").alias("excellent_quality_count"),
        count_when(quality == "Poor").alias("poor_quality_count"),
        F.sum("is_fraud").cast("long").alias("fraud_transactions"),
        F.sum("is_failed").cast("long").alias("failed_transactions"),
    )
    lat = F.col("avg_latency_ms")
    return agg.select(
        "*",
        pct(F.col("excellent_quality_count"), F.col("total_transactions")).alias("excellent_quality_percent"),
        pct(F.col("fraud_transactions"), F.col("total_transactions")).alias("fraud_rate_percent"),
        first_match(
            [(lat < 50, "Excellent Performance"), (lat < 100, "Good Performance"), (lat < 200, "Fair Performance")],
            "Poor Performance - Needs Optimization",
        ).alias("network_health_status"),
    ).orderBy("network_slice_id", "avg_latency_ms", "device_category")
