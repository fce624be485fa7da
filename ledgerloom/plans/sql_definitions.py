"""DuckDB SQL statements of what the warehouse models return.

These are an independent, declarative statement of each model, written for
DuckDB over views named like the raw tables. The tests run them next to the
Spark jobs and compare the results. Each model is one common table
expression; :func:`statement` assembles a model and everything it depends on
into a single query. Defaults: ``as_of`` 2024-12-31, ``run_ts`` its midnight.
"""

from __future__ import annotations

import re

AS_OF = "DATE '2024-12-31'"
RUN_TS = "TIMESTAMP '2024-12-31 00:00:00'"


def _r2(x: str) -> str:
    return f"round(CAST({x} AS DECIMAL(38,8)), 2)::DOUBLE"


def _pct(a: str, b: str) -> str:
    return _r2(f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) * 100)")


def _msum(x: str) -> str:
    return f"sum(CAST({x} AS DECIMAL(24,6)))"


def _years(start: str, end: str) -> str:
    s, e = f"CAST({start} AS DATE)", f"CAST({end} AS DATE)"
    return (
        f"CAST(CASE WHEN {s} <= {e} THEN year({e}) - year({s}) - CASE WHEN month({e}) < month({s}) "
        f"OR (month({e}) = month({s}) AND day({e}) < day({s})) THEN 1 ELSE 0 END "
        f"ELSE -(year({s}) - year({e}) - CASE WHEN month({s}) < month({e}) "
        f"OR (month({s}) = month({e}) AND day({s}) < day({e})) THEN 1 ELSE 0 END) END AS INTEGER)"
    )


def _title(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({x}, '([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '') END"
    )


def _plain(x: str) -> str:
    return f"regexp_replace(CAST(CAST({x} AS DECIMAL(38,12)) AS VARCHAR), '\\.?0+$', '')"


def _since(days: int) -> str:
    return f"CAST({AS_OF} - INTERVAL {days} DAY AS TIMESTAMP)"


MODELS: dict[str, str] = {}

MODELS["tx"] = "SELECT DISTINCT * FROM raw_transactions"

MODELS["stg_branches"] = f"""
SELECT id AS branch_pk, branch_code, branch_name, city, state, branch_type, latitude, longitude,
  coalesce({_plain('latitude')}, '') || ',' || coalesce({_plain('longitude')}, '') AS geolocation,
  {RUN_TS} AS loaded_at
FROM raw_branches"""

MODELS["stg_customers"] = f"""
SELECT id AS customer_pk, customer_id, {_title('first_name')} AS first_name, {_title('last_name')} AS last_name,
  {_title('first_name')} || ' ' || {_title('last_name')} AS full_name,
  lower(trim(email)) AS email, phone AS phone_number, date_of_birth,
  {_years('date_of_birth', AS_OF)} AS age, registration_date, customer_segment, risk_profile, credit_score,
  CASE WHEN credit_score >= 750 THEN 'Excellent' WHEN credit_score >= 700 THEN 'Good'
       WHEN credit_score >= 650 THEN 'Fair' WHEN credit_score >= 600 THEN 'Poor' ELSE 'Very Poor' END AS credit_rating,
  annual_income,
  CASE WHEN annual_income >= 150000 THEN 'High' WHEN annual_income >= 75000 THEN 'Medium' ELSE 'Low' END AS income_bracket,
  employment_status, branch_id, is_active, {RUN_TS} AS loaded_at
FROM raw_customers"""

MODELS["stg_accounts"] = f"""
SELECT id AS account_pk, account_id, customer_id, account_type, account_status, currency, balance,
  overdraft_limit, interest_rate, opening_date, {_years('opening_date', AS_OF)} AS account_age_years, branch_id,
  CASE WHEN balance < 0 THEN true ELSE false END AS is_overdrawn,
  CASE WHEN balance < 0 THEN abs(balance) ELSE 0.0 END AS overdrawn_amount,
  CASE WHEN account_type IN ('Checking', 'Savings') THEN 'Deposit Account'
       WHEN account_type = 'Credit Card' THEN 'Credit Account'
       WHEN account_type = 'Loan' THEN 'Loan Account' ELSE 'Other' END AS account_category,
  {RUN_TS} AS loaded_at
FROM raw_accounts"""

MODELS["stg_cards"] = f"""
SELECT id AS card_pk, card_number, account_id, customer_id, card_type, card_network, card_status,
  issue_date, expiry_date,
  coalesce(CAST(expiry_date AS DATE) < {AS_OF}, false) AS is_expired,
  coalesce(CAST(expiry_date AS DATE) < {AS_OF} + INTERVAL 90 DAY, false) AS expires_soon,
  credit_limit, available_credit,
  CASE WHEN credit_limit > 0 THEN {_pct('credit_limit - available_credit', 'credit_limit')} ELSE 0.0 END
    AS credit_utilization_percent,
  {RUN_TS} AS loaded_at
FROM raw_cards"""

MODELS["stg_loans"] = f"""
SELECT id AS loan_pk, loan_id, customer_id, account_id, loan_type, loan_amount, outstanding_balance,
  {_pct('outstanding_balance', 'loan_amount')} AS balance_percent, interest_rate, term_months, monthly_payment,
  start_date, CAST(CAST(start_date AS DATE) + to_months(term_months) AS TIMESTAMP) AS maturity_date,
  {_years('start_date', AS_OF)} AS loan_age_years, loan_status,
  CASE WHEN loan_status = 'Active' AND outstanding_balance > 0 THEN 'Current'
       WHEN loan_status = 'Active' AND outstanding_balance = 0 THEN 'Paid Off'
       WHEN loan_status = 'Defaulted' THEN 'Defaulted'
       WHEN loan_status = 'In Arrears' THEN 'Delinquent' ELSE 'Closed' END AS loan_health_status,
  {RUN_TS} AS loaded_at
FROM raw_loans"""

MODELS["stg_transactions"] = f"""
SELECT id AS transaction_pk, transaction_id, sender_account_id, receiver_account_id, transaction_amount,
  transaction_type, "timestamp" AS transaction_timestamp, CAST("timestamp" AS DATE) AS transaction_date,
  CAST(year("timestamp") AS INTEGER) AS transaction_year, CAST(month("timestamp") AS INTEGER) AS transaction_month,
  CAST(day("timestamp") AS INTEGER) AS transaction_day, CAST(hour("timestamp") AS INTEGER) AS transaction_hour,
  CAST(dayofweek("timestamp") AS INTEGER) AS day_of_week,
  rpad(dayname("timestamp"), 9, ' ') AS day_name, rpad(monthname("timestamp"), 9, ' ') AS month_name,
  dayofweek("timestamp") IN (0, 6) AS is_weekend,
  CASE WHEN hour("timestamp") BETWEEN 0 AND 5 THEN 'Night' WHEN hour("timestamp") BETWEEN 6 AND 11 THEN 'Morning'
       WHEN hour("timestamp") BETWEEN 12 AND 17 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day,
  transaction_status, fraud_flag, geolocation,
  TRY_CAST(trim(split_part(geolocation, ',', 1)) AS DOUBLE) AS latitude,
  TRY_CAST(trim(split_part(geolocation, ',', 2)) AS DOUBLE) AS longitude,
  device_used,
  CASE WHEN contains(device_used, 'Mobile') THEN 'Mobile' WHEN contains(device_used, 'Web') THEN 'Web'
       WHEN contains(device_used, 'ATM') THEN 'ATM' WHEN contains(device_used, 'POS') THEN 'POS'
       ELSE 'Branch' END AS device_category,
  network_slice_id, latency_ms,
  CASE WHEN latency_ms < 50 THEN 'Excellent' WHEN latency_ms < 100 THEN 'Good' WHEN latency_ms < 200 THEN 'Fair'
       ELSE 'Poor' END AS latency_quality,
  slice_bandwidth_mbps, pin_code,
  CASE WHEN transaction_type IN ('Deposit', 'Transfer', 'Wire Transfer') THEN 'Inflow'
       WHEN transaction_type IN ('Withdrawal', 'Payment', 'ATM Withdrawal', 'Bill Payment') THEN 'Outflow'
       ELSE 'Other' END AS transaction_direction,
  CASE WHEN transaction_amount >= 10000 THEN 'Large' WHEN transaction_amount >= 1000 THEN 'Medium'
       ELSE 'Small' END AS transaction_size,
  {RUN_TS} AS loaded_at
FROM tx"""

MODELS["dim_date"] = f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS TIMESTAMP) AS date_actual,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(dayofweek(d) AS INTEGER) AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name,
  rpad(monthname(d), 9, ' ') AS month_name, strftime(d, '%Y-%m') AS year_month,
  CAST(year(d) AS VARCHAR) || '-' || CAST(quarter(d) AS VARCHAR) AS year_quarter,
  dayofweek(d) IN (0, 6) AS is_weekend,
  CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
       WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
  CASE WHEN day(d) <= 7 THEN 'Week 1' WHEN day(d) <= 14 THEN 'Week 2' WHEN day(d) <= 21 THEN 'Week 3'
       ELSE 'Week 4+' END AS week_of_month
FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d)"""

MODELS["dim_branches"] = f"""
SELECT b.branch_pk AS branch_key, b.branch_code, b.branch_name, b.city, b.state, b.branch_type, b.latitude,
  b.longitude, b.geolocation, coalesce(a.c, 0)::BIGINT AS total_customers, coalesce(a.n, 0)::BIGINT AS total_accounts,
  coalesce(a.dep, 0)::DOUBLE AS total_deposits,
  CASE WHEN coalesce(a.c, 0) >= 200 THEN 'High Traffic' WHEN coalesce(a.c, 0) >= 100 THEN 'Medium Traffic'
       ELSE 'Low Traffic' END AS branch_traffic_tier,
  {RUN_TS} AS dw_created_at, {RUN_TS} AS dw_updated_at
FROM stg_branches b LEFT JOIN (
  SELECT branch_id, count(DISTINCT customer_id) AS c, count(*) AS n, {_msum('balance')} AS dep
  FROM stg_accounts GROUP BY branch_id) a ON a.branch_id = b.branch_pk"""

MODELS["dim_accounts"] = f"""
SELECT a.account_pk AS account_key, a.account_id, a.customer_id, a.account_type, a.account_category,
  a.account_status, a.currency, a.balance, a.overdraft_limit, a.interest_rate, a.opening_date,
  a.account_age_years, a.branch_id, a.is_overdrawn, a.overdrawn_amount,
  coalesce(t.n, 0)::BIGINT AS lifetime_transactions, coalesce(t.vol, 0)::DOUBLE AS lifetime_transaction_volume,
  (t.vol::DOUBLE / NULLIF(t.vn, 0)::DOUBLE) AS avg_transaction_amount, coalesce(t.fraud, 0)::BIGINT AS fraud_count,
  t.first_ts AS first_transaction_date, t.last_ts AS last_transaction_date,
  CASE WHEN t.last_ts >= {_since(30)} THEN 'Active' WHEN t.last_ts >= {_since(90)} THEN 'Low Activity'
       WHEN t.last_ts IS NULL THEN 'No Activity' ELSE 'Dormant' END AS activity_status,
  CASE WHEN a.balance >= 100000 THEN 'High Balance' WHEN a.balance >= 10000 THEN 'Medium Balance'
       WHEN a.balance >= 1000 THEN 'Low Balance' WHEN a.balance >= 0 THEN 'Minimal Balance'
       ELSE 'Negative Balance' END AS balance_tier,
  {RUN_TS} AS dw_created_at, {RUN_TS} AS dw_updated_at
FROM stg_accounts a LEFT JOIN (
  SELECT sender_account_id, count(*) AS n, {_msum('transaction_amount')} AS vol, count(transaction_amount) AS vn,
    count(*) FILTER (WHERE fraud_flag) AS fraud, min(transaction_timestamp) AS first_ts,
    max(transaction_timestamp) AS last_ts
  FROM stg_transactions GROUP BY sender_account_id) t ON t.sender_account_id = a.account_pk"""

MODELS["dim_customers"] = f"""
SELECT c.customer_pk AS customer_key, c.customer_id, c.full_name, c.first_name, c.last_name, c.email,
  c.phone_number, c.date_of_birth, c.age, c.registration_date, c.customer_segment, c.risk_profile,
  c.credit_score, c.credit_rating, c.annual_income, c.income_bracket, c.employment_status, c.branch_id,
  c.is_active AS is_customer_active, coalesce(h.n, 0)::BIGINT AS total_accounts,
  coalesce(h.active, 0)::BIGINT AS active_accounts, coalesce(h.bal, 0)::DOUBLE AS total_balance_across_accounts,
  coalesce(x.n, 0)::BIGINT AS lifetime_transactions, coalesce(x.fraud, 0)::BIGINT AS lifetime_fraud_count,
  x.last_ts AS last_transaction_date,
  CASE WHEN x.last_ts >= {_since(30)} THEN 'Active' WHEN x.last_ts >= {_since(90)} THEN 'Inactive'
       WHEN x.last_ts IS NULL THEN 'New' ELSE 'Dormant' END AS customer_activity_status,
  CASE WHEN c.customer_segment = 'VIP' AND c.credit_score >= 750 THEN 'High Value'
       WHEN c.customer_segment IN ('Premium', 'VIP') THEN 'Medium Value' ELSE 'Standard Value' END
    AS customer_value_tier,
  {RUN_TS} AS dw_created_at, {RUN_TS} AS dw_updated_at
FROM stg_customers c
LEFT JOIN (
  SELECT customer_id, count(DISTINCT account_id) AS n,
    count(DISTINCT CASE WHEN account_status = 'Active' THEN account_id END) AS active,
    {_msum('balance')} AS bal
  FROM stg_accounts GROUP BY customer_id) h ON h.customer_id = c.customer_pk
LEFT JOIN (
  SELECT a.customer_id, count(*) AS n, count(*) FILTER (WHERE t.fraud_flag) AS fraud,
    max(t.transaction_timestamp) AS last_ts
  FROM stg_transactions t JOIN stg_accounts a ON a.account_pk = t.sender_account_id
  GROUP BY a.customer_id) x ON x.customer_id = c.customer_pk"""

MODELS["dim_cards"] = f"""
SELECT card_pk AS card_key, card_number, account_id, customer_id, card_type, card_network, card_status,
  issue_date, expiry_date, is_expired, expires_soon, credit_limit, available_credit, credit_utilization_percent,
  CASE WHEN credit_utilization_percent >= 80 THEN 'High Utilization'
       WHEN credit_utilization_percent >= 50 THEN 'Medium Utilization'
       WHEN credit_utilization_percent >= 20 THEN 'Low Utilization' ELSE 'Minimal Utilization' END
    AS utilization_tier,
  CASE WHEN is_expired THEN 'Expired' WHEN expires_soon THEN 'Expiring Soon' ELSE card_status END
    AS card_health_status,
  {RUN_TS} AS dw_created_at, {RUN_TS} AS dw_updated_at
FROM stg_cards"""

MODELS["dim_loans"] = f"""
SELECT loan_pk AS loan_key, loan_id, customer_id, account_id, loan_type, loan_amount, outstanding_balance,
  balance_percent, interest_rate, term_months, monthly_payment, start_date, maturity_date, loan_age_years,
  loan_status, loan_health_status,
  CASE WHEN loan_amount >= 200000 THEN 'Large Loan' WHEN loan_amount >= 50000 THEN 'Medium Loan'
       ELSE 'Small Loan' END AS loan_size_category,
  CASE WHEN interest_rate >= 10 THEN 'High Interest' WHEN interest_rate >= 5 THEN 'Medium Interest'
       ELSE 'Low Interest' END AS interest_rate_category,
  {_r2('loan_amount * interest_rate / 100 * term_months / 12')} AS total_interest_amount,
  {RUN_TS} AS dw_created_at, {RUN_TS} AS dw_updated_at
FROM stg_loans"""

MODELS["fct_transactions"] = f"""
SELECT transaction_pk AS transaction_key, transaction_id, sender_account_id AS sender_account_key,
  receiver_account_id AS receiver_account_key, CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
  transaction_timestamp, transaction_date, transaction_hour, day_of_week, is_weekend, time_of_day,
  transaction_amount, transaction_type, transaction_direction, transaction_size, transaction_status, fraud_flag,
  geolocation, latitude, longitude, device_used, device_category, network_slice_id, latency_ms, latency_quality,
  slice_bandwidth_mbps,
  CASE WHEN transaction_status = 'Completed' THEN 1 ELSE 0 END AS is_successful,
  CASE WHEN transaction_status = 'Failed' THEN 1 ELSE 0 END AS is_failed,
  CASE WHEN fraud_flag THEN 1 ELSE 0 END AS is_fraud,
  CASE WHEN device_category = 'Mobile' THEN 1 ELSE 0 END AS is_mobile_transaction,
  CASE WHEN device_category IN ('ATM', 'Branch') THEN 1 ELSE 0 END AS is_physical_transaction,
  CASE WHEN transaction_amount >= 10000 THEN 1 ELSE 0 END AS is_high_value,
  {RUN_TS} AS dw_loaded_at
FROM stg_transactions"""

MODELS["fct_fraud_events"] = f"""
SELECT t.transaction_key, t.transaction_id, t.sender_account_key, t.date_key, t.transaction_timestamp,
  t.transaction_amount, t.transaction_type, t.transaction_status, t.device_category, t.geolocation,
  t.network_slice_id, t.latency_ms, a.customer_id, c.customer_segment, c.risk_profile, c.credit_score,
  CASE WHEN t.transaction_amount >= 10000 THEN 'High Amount'
       WHEN t.transaction_status = 'Failed' THEN 'Transaction Failed'
       WHEN t.latency_ms > 300 THEN 'High Latency'
       WHEN t.is_weekend AND t.transaction_hour < 6 THEN 'Unusual Time' ELSE 'Other' END AS fraud_indicator,
  CASE WHEN t.transaction_status = 'Failed' THEN 'Blocked'
       WHEN t.transaction_status = 'Completed' THEN 'Completed - Investigate' ELSE 'Under Review' END
    AS fraud_action_taken,
  {RUN_TS} AS dw_created_at
FROM fct_transactions t JOIN stg_accounts a ON a.account_pk = t.sender_account_key
JOIN stg_customers c ON c.customer_pk = a.customer_id
WHERE t.fraud_flag"""

MODELS["fct_customer_daily_summary"] = f"""
SELECT a.customer_id AS customer_key, t.date_key, t.transaction_date,
  count(DISTINCT t.sender_account_key) AS active_accounts, count(*) AS total_transactions,
  {_msum('t.transaction_amount')}::DOUBLE AS total_transaction_volume,
  sum(t.is_fraud)::BIGINT AS fraud_transactions, sum(t.is_successful)::BIGINT AS successful_transactions,
  sum(t.is_failed)::BIGINT AS failed_transactions, count(DISTINCT t.device_category) AS unique_device_types,
  {_r2('avg(t.latency_ms)')} AS avg_latency_ms,
  {_pct('sum(t.is_fraud)', 'count(*)')} AS fraud_rate_percent,
  {_pct('sum(t.is_successful)', 'count(*)')} AS success_rate_percent,
  {RUN_TS} AS dw_created_at
FROM fct_transactions t JOIN stg_accounts a ON a.account_pk = t.sender_account_key
WHERE a.customer_id IN (SELECT customer_pk FROM stg_customers)
GROUP BY a.customer_id, t.date_key, t.transaction_date"""

MODELS["flows"] = f"""
SELECT sender_account_key, transaction_date, date_key,
  {_msum("CASE WHEN transaction_direction = 'Inflow' THEN transaction_amount ELSE 0 END")} AS inflow,
  {_msum("CASE WHEN transaction_direction = 'Outflow' THEN transaction_amount ELSE 0 END")} AS outflow,
  count(*) AS transaction_count, sum(is_fraud)::BIGINT AS fraud_count
FROM fct_transactions WHERE transaction_status = 'Completed'
GROUP BY sender_account_key, transaction_date, date_key"""

MODELS["fct_daily_account_balance"] = f"""
SELECT a.account_pk AS account_key, f.date_key, f.transaction_date, a.account_type, a.balance AS current_balance,
  coalesce(f.inflow, 0)::DOUBLE AS daily_inflow, coalesce(f.outflow, 0)::DOUBLE AS daily_outflow,
  (coalesce(f.inflow, 0) - coalesce(f.outflow, 0))::DOUBLE AS net_daily_change,
  coalesce(f.transaction_count, 0)::BIGINT AS transaction_count, coalesce(f.fraud_count, 0)::BIGINT AS fraud_count,
  {RUN_TS} AS dw_created_at
FROM stg_accounts a CROSS JOIN (SELECT DISTINCT transaction_date FROM fct_transactions) d
LEFT JOIN flows f ON f.sender_account_key = a.account_pk AND f.transaction_date = d.transaction_date"""

MODELS["fct_daily_account_balance_corrected"] = f"""
SELECT a.account_pk AS account_key, CAST(strftime(d.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
  d.transaction_date, a.account_type, a.balance AS current_balance,
  coalesce(f.inflow, 0)::DOUBLE AS daily_inflow, coalesce(f.outflow, 0)::DOUBLE AS daily_outflow,
  (coalesce(f.inflow, 0) - coalesce(f.outflow, 0))::DOUBLE AS net_daily_change,
  coalesce(f.transaction_count, 0)::BIGINT AS transaction_count, coalesce(f.fraud_count, 0)::BIGINT AS fraud_count,
  {RUN_TS} AS dw_created_at
FROM stg_accounts a CROSS JOIN (SELECT DISTINCT transaction_date FROM fct_transactions) d
LEFT JOIN flows f ON f.sender_account_key = a.account_pk AND f.transaction_date = d.transaction_date"""

MODELS["fct_loan_payments"] = f"""
SELECT l.loan_key, l.customer_id, p.transaction_key, p.date_key, p.transaction_date,
  p.transaction_amount AS payment_amount, l.monthly_payment AS scheduled_payment,
  p.transaction_amount - l.monthly_payment AS payment_variance,
  CASE WHEN p.transaction_amount >= l.monthly_payment THEN 'On Time'
       WHEN p.transaction_amount > 0 THEN 'Partial Payment' ELSE 'Missed Payment' END AS payment_status,
  l.outstanding_balance AS balance_after_payment, p.transaction_status, {RUN_TS} AS dw_created_at
FROM dim_loans l
LEFT JOIN (SELECT * FROM fct_transactions WHERE transaction_type IN ('Payment', 'Bill Payment', 'Direct Debit')) p
  ON p.sender_account_key = l.account_id
WHERE l.account_id IN (SELECT account_pk FROM stg_accounts)"""

MODELS["fct_card_transactions"] = f"""
SELECT c.card_key, c.customer_id, c.card_type, c.card_network, t.transaction_key, t.date_key, t.transaction_date,
  t.transaction_amount, t.transaction_type, t.transaction_status, t.device_category, t.fraud_flag, t.geolocation,
  {RUN_TS} AS dw_created_at
FROM dim_cards c JOIN fct_transactions t ON t.sender_account_key = c.account_id
WHERE t.device_category IN ('POS', 'Web', 'Mobile') AND c.account_id IN (SELECT account_pk FROM stg_accounts)"""

MODELS["fraud_detection_report"] = f"""
SELECT f.customer_id, c.full_name, c.customer_segment, c.risk_profile, count(*) AS total_fraud_attempts,
  {_r2(_msum('f.transaction_amount'))} AS total_fraud_amount,
  count(*) FILTER (WHERE f.fraud_action_taken = 'Blocked') AS blocked_count,
  count(*) FILTER (WHERE f.fraud_action_taken = 'Completed - Investigate') AS completed_fraud_count,
  list_sort(list_distinct(list(f.fraud_indicator))) AS fraud_indicators,
  list_sort(list_distinct(list(f.device_category))) AS devices_used,
  min(f.transaction_timestamp) AS first_fraud_attempt, max(f.transaction_timestamp) AS last_fraud_attempt,
  CAST({AS_OF} - CAST(max(f.transaction_timestamp) AS DATE) AS INTEGER) AS days_since_last_fraud,
  CASE WHEN count(*) FILTER (WHERE f.fraud_action_taken = 'Completed - Investigate') > 0 THEN 'High Risk'
       WHEN count(*) >= 5 THEN 'Medium Risk' ELSE 'Low Risk' END AS fraud_risk_level,
  CASE WHEN count(*) FILTER (WHERE f.fraud_action_taken = 'Completed - Investigate') > 0
       THEN 'Immediate Investigation Required'
       WHEN count(*) >= 3 THEN 'Enhanced Monitoring' ELSE 'Standard Monitoring' END AS recommended_action
FROM fct_fraud_events f JOIN stg_customers c ON c.customer_pk = f.customer_id
GROUP BY f.customer_id, c.full_name, c.customer_segment, c.risk_profile"""

MODELS["customer_segmentation"] = f"""
SELECT c.customer_key, c.full_name, c.customer_segment, c.age, c.credit_score, c.annual_income, c.total_accounts,
  c.total_balance_across_accounts, c.lifetime_transactions, coalesce(r.n, 0)::BIGINT AS last_30d_transactions,
  {_r2('coalesce(r.v, 0)')} AS last_30d_volume, c.customer_activity_status,
  CASE WHEN coalesce(r.n, 0) >= 20 THEN 'High Frequency' WHEN coalesce(r.n, 0) >= 10 THEN 'Medium Frequency'
       WHEN coalesce(r.n, 0) >= 1 THEN 'Low Frequency' ELSE 'Inactive' END AS frequency_segment,
  CASE WHEN coalesce(r.v, 0) >= 50000 THEN 'High Monetary' WHEN coalesce(r.v, 0) >= 10000 THEN 'Medium Monetary'
       WHEN coalesce(r.v, 0) >= 1000 THEN 'Low Monetary' ELSE 'Minimal Monetary' END AS monetary_segment,
  CASE WHEN c.customer_activity_status = 'Active' THEN 'Recent'
       WHEN c.customer_activity_status = 'Inactive' THEN 'Lapsed' ELSE 'Dormant' END AS recency_segment,
  CASE WHEN c.customer_segment = 'VIP' AND coalesce(r.n, 0) >= 15 THEN 'Champions'
       WHEN c.customer_segment IN ('Premium', 'VIP') AND coalesce(r.n, 0) >= 10 THEN 'Loyal Customers'
       WHEN coalesce(r.n, 0) >= 20 THEN 'Power Users'
       WHEN c.customer_activity_status = 'Active' AND c.total_accounts >= 3 THEN 'Potential Loyalists'
       WHEN c.customer_activity_status = 'Inactive' THEN 'At Risk'
       WHEN c.customer_activity_status = 'Dormant' THEN 'Hibernating' ELSE 'Need Attention' END
    AS customer_lifecycle_segment,
  CASE WHEN c.customer_segment = 'VIP' AND coalesce(r.n, 0) >= 15 THEN 'Maintain Premium Service'
       WHEN c.customer_activity_status = 'Inactive' AND c.credit_score >= 700 THEN 'Reactivation Campaign'
       WHEN c.total_accounts = 1 AND coalesce(r.n, 0) >= 10 THEN 'Cross-sell Opportunity'
       WHEN c.customer_activity_status = 'Dormant' THEN 'Win-back Campaign' ELSE 'Standard Engagement' END
    AS recommended_strategy
FROM dim_customers c LEFT JOIN (
  SELECT customer_key, sum(total_transactions) AS n, {_msum('total_transaction_volume')} AS v
  FROM fct_customer_daily_summary WHERE transaction_date >= {AS_OF} - INTERVAL 30 DAY GROUP BY customer_key
) r ON r.customer_key = c.customer_key"""

_CREDIT_BODY = """
SELECT c.customer_key, c.customer_id, c.full_name, c.credit_score, c.credit_rating, c.annual_income,
  c.employment_status, c.total_balance_across_accounts, c.lifetime_fraud_count,
  coalesce(l.loans, 0)::BIGINT AS total_loans, (l.bal * {card_mult})::DOUBLE AS total_loan_balance,
  l.rate AS avg_loan_interest_rate, (coalesce(l.delinquent, 0) * {card_mult})::BIGINT AS delinquent_loans,
  (coalesce(l.defaulted, 0) * {card_mult})::BIGINT AS defaulted_loans,
  (coalesce(k.high, 0) * {loan_mult})::BIGINT AS high_utilization_cards,
  {ratio} AS debt_to_income_ratio
FROM dim_customers c
LEFT JOIN (SELECT customer_id, count(DISTINCT loan_key) AS loans, count(*) AS rows_,
             sum(CAST(outstanding_balance AS DECIMAL(24,6))) AS bal,
             sum(CAST(interest_rate AS DECIMAL(24,6)))::DOUBLE / count(interest_rate) AS rate,
             count(*) FILTER (WHERE loan_health_status = 'Delinquent') AS delinquent,
             count(*) FILTER (WHERE loan_health_status = 'Defaulted') AS defaulted
           FROM dim_loans GROUP BY customer_id) l ON l.customer_id = c.customer_key
LEFT JOIN (SELECT customer_id, count(*) AS rows_, count(*) FILTER (WHERE credit_utilization_percent >= 80) AS high
           FROM dim_cards GROUP BY customer_id) k ON k.customer_id = c.customer_key"""


def _credit(card_mult: str, loan_mult: str) -> str:
    body = _CREDIT_BODY.format(
        card_mult=card_mult, loan_mult=loan_mult,
        ratio=_pct(f"(l.bal * {card_mult})::DOUBLE", "c.annual_income"),
    )
    return f"""
SELECT *,
  CASE WHEN lifetime_fraud_count > 0 OR defaulted_loans > 0 THEN 'High Risk'
       WHEN credit_score < 600 OR delinquent_loans > 0 THEN 'Medium-High Risk'
       WHEN credit_score < 700 THEN 'Medium Risk' WHEN credit_score >= 750 THEN 'Low Risk'
       ELSE 'Medium-Low Risk' END AS overall_risk_level,
  CASE WHEN defaulted_loans > 0 THEN 'No New Credit'
       WHEN credit_score >= 750 AND delinquent_loans = 0 THEN 'Pre-Approved for Premium Products'
       WHEN credit_score >= 700 THEN 'Standard Credit Approval'
       WHEN credit_score >= 650 THEN 'Conditional Approval with Higher Rates'
       ELSE 'Credit Improvement Program' END AS credit_recommendation
FROM ({body}) q"""


MODELS["credit_risk_assessment"] = _credit("greatest(coalesce(k.rows_, 0), 1)", "greatest(coalesce(l.rows_, 0), 1)")
MODELS["credit_risk_assessment_corrected_full"] = _credit("1", "1")
MODELS["credit_risk_assessment_corrected"] = """
SELECT customer_key, total_loans, total_loan_balance, delinquent_loans, defaulted_loans, high_utilization_cards,
  debt_to_income_ratio, overall_risk_level, credit_recommendation FROM credit_risk_assessment_corrected_full"""

_HEALTH = """
SELECT a.account_key, a.account_id, c.customer_id, c.full_name, a.account_type, a.account_status,
  a.balance AS current_balance, a.is_overdrawn, a.overdrawn_amount, a.balance_tier, a.activity_status,
  a.lifetime_transactions, a.lifetime_transaction_volume, a.fraud_count,
  CAST({days} AS INTEGER) AS days_since_last_transaction,
  CASE WHEN a.is_overdrawn AND a.overdrawn_amount > a.overdraft_limit THEN 'Critical'
       WHEN a.fraud_count >= 3 THEN 'High Risk'
       WHEN a.activity_status = 'Dormant' AND a.balance > 0 THEN 'Needs Attention'
       WHEN a.activity_status = 'Active' AND a.balance >= 10000 THEN 'Healthy' ELSE 'Normal' END
    AS account_health_status,
  CASE WHEN a.is_overdrawn AND a.overdrawn_amount > a.overdraft_limit THEN 'Contact Customer - Overdraft'
       WHEN a.fraud_count >= 3 THEN 'Review Fraud Pattern'
       WHEN a.activity_status = 'Dormant' AND a.balance > 5000 THEN 'Reach Out - Inactive High Balance'
       WHEN a.account_status = 'Frozen' THEN 'Review Account Status' ELSE 'No Action Required' END
    AS recommended_action
FROM dim_accounts a JOIN stg_customers c ON c.customer_pk = a.customer_id"""

_LAST = "CAST(a.last_transaction_date AS DATE)"
MODELS["account_health_dashboard"] = _HEALTH.format(
    days=f"CASE WHEN {_LAST} IS NULL THEN NULL WHEN day({AS_OF}) - day({_LAST}) < 0 "
    f"THEN day({AS_OF}) - day({_LAST}) + day(last_day({_LAST})) ELSE day({AS_OF}) - day({_LAST}) END"
)
MODELS["account_health_dashboard_corrected_full"] = _HEALTH.format(days=f"{AS_OF} - {_LAST}")
MODELS["account_health_dashboard_corrected"] = """
SELECT account_key, days_since_last_transaction, account_health_status, recommended_action
FROM account_health_dashboard_corrected_full"""

MODELS["branch_performance"] = f"""
SELECT b.branch_key, b.branch_code, b.branch_name, b.city, b.state, b.branch_type, b.total_customers,
  b.total_accounts, b.total_deposits, b.branch_traffic_tier, coalesce(t.n, 0)::BIGINT AS last_30d_transactions,
  coalesce(t.vol, 0)::DOUBLE AS last_30d_volume, coalesce(t.fraud, 0)::BIGINT AS last_30d_fraud_count,
  {_r2('b.total_deposits / NULLIF(b.total_customers, 0)')} AS avg_deposit_per_customer,
  CASE WHEN b.total_customers >= 200 AND coalesce(t.n, 0) >= 5000 THEN 'High Performer'
       WHEN b.total_customers >= 100 AND coalesce(t.n, 0) >= 2000 THEN 'Good Performer'
       WHEN b.total_customers < 50 THEN 'Needs Growth' ELSE 'Average Performer' END AS performance_tier
FROM dim_branches b LEFT JOIN (
  SELECT a.branch_id, count(DISTINCT f.transaction_key) AS n, {_msum('f.transaction_amount')} AS vol,
    sum(f.is_fraud) AS fraud
  FROM fct_transactions f JOIN stg_accounts a ON a.account_pk = f.sender_account_key
  WHERE f.transaction_date >= {AS_OF} - INTERVAL 30 DAY GROUP BY a.branch_id) t ON t.branch_id = b.branch_key"""

MODELS["loan_portfolio_analysis"] = f"""
SELECT loan_type, count(*) AS total_loans,
  count(*) FILTER (WHERE loan_health_status = 'Current') AS current_loans,
  count(*) FILTER (WHERE loan_health_status = 'Delinquent') AS delinquent_loans,
  count(*) FILTER (WHERE loan_health_status = 'Defaulted') AS defaulted_loans,
  {_msum('loan_amount')}::DOUBLE AS total_loan_amount, {_msum('outstanding_balance')}::DOUBLE AS total_outstanding_balance,
  {_msum('interest_rate')}::DOUBLE / count(interest_rate) AS avg_interest_rate,
  avg(loan_age_years)::DOUBLE AS avg_loan_age_years,
  {_pct("count(*) FILTER (WHERE loan_health_status = 'Defaulted')", 'count(*)')} AS default_rate_percent,
  {_pct(_msum('outstanding_balance') + '::DOUBLE', _msum('loan_amount') + '::DOUBLE')} AS avg_balance_percent,
  {_msum('total_interest_amount')}::DOUBLE AS total_interest_revenue
FROM dim_loans GROUP BY loan_type"""

MODELS["trend_days"] = f"""
SELECT transaction_date, count(DISTINCT sender_account_key) AS accts, count(*) AS n,
  {_msum('transaction_amount')} AS vol, count(transaction_amount) AS vol_n, sum(is_successful) AS ok,
  sum(is_failed) AS failed, sum(is_fraud) AS fraud,
  count(*) FILTER (WHERE device_category = 'Mobile') AS mobile,
  count(*) FILTER (WHERE device_category = 'Web') AS web,
  count(*) FILTER (WHERE device_category = 'ATM') AS atm, avg(latency_ms) AS lat
FROM fct_transactions GROUP BY transaction_date"""

MODELS["transaction_trends"] = f"""
SELECT d.date_actual, d.day_name, d.is_weekend, d.month_name, d.week_of_month,
  coalesce(t.accts, 0)::BIGINT AS active_accounts, coalesce(t.n, 1)::BIGINT AS total_transactions,
  t.vol::DOUBLE AS total_volume, t.vol::DOUBLE / t.vol_n AS avg_transaction_amount,
  t.ok::BIGINT AS successful_transactions, t.failed::BIGINT AS failed_transactions,
  t.fraud::BIGINT AS fraud_transactions, coalesce(t.mobile, 0)::BIGINT AS mobile_transactions,
  coalesce(t.web, 0)::BIGINT AS web_transactions, coalesce(t.atm, 0)::BIGINT AS atm_transactions,
  t.lat::DOUBLE AS avg_latency_ms, {_pct('t.fraud', 't.n')} AS fraud_rate_percent,
  {_pct('t.ok', 't.n')} AS success_rate_percent
FROM dim_date d LEFT JOIN trend_days t ON t.transaction_date = CAST(d.date_actual AS DATE)"""

MODELS["transaction_trends_corrected"] = f"""
SELECT d.date_actual, coalesce(t.n, 0)::BIGINT AS total_transactions, coalesce(t.vol, 0)::DOUBLE AS total_volume,
  coalesce(t.ok, 0)::BIGINT AS successful_transactions, coalesce(t.failed, 0)::BIGINT AS failed_transactions,
  coalesce(t.fraud, 0)::BIGINT AS fraud_transactions, t.vol::DOUBLE / t.vol_n AS avg_transaction_amount,
  {_pct('t.fraud', 't.n')} AS fraud_rate_percent, {_pct('t.ok', 't.n')} AS success_rate_percent
FROM dim_date d LEFT JOIN trend_days t ON t.transaction_date = CAST(d.date_actual AS DATE)"""

MODELS["network_performance_analysis"] = f"""
SELECT *, {_pct('excellent_quality_count', 'total_transactions')} AS excellent_quality_percent,
  {_pct('fraud_transactions', 'total_transactions')} AS fraud_rate_percent,
  CASE WHEN avg_latency_ms < 50 THEN 'Excellent Performance' WHEN avg_latency_ms < 100 THEN 'Good Performance'
       WHEN avg_latency_ms < 200 THEN 'Fair Performance' ELSE 'Poor Performance - Needs Optimization' END
    AS network_health_status
FROM (SELECT network_slice_id, device_category, count(*) AS total_transactions, avg(latency_ms) AS avg_latency_ms,
        min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms,
        avg(slice_bandwidth_mbps) AS avg_bandwidth_mbps,
        count(*) FILTER (WHERE latency_quality = 'Excellent') AS excellent_quality_count,
        count(*) FILTER (WHERE latency_quality = 'Poor') AS poor_quality_count,
        sum(is_fraud)::BIGINT AS fraud_transactions, sum(is_failed)::BIGINT AS failed_transactions
      FROM fct_transactions GROUP BY network_slice_id, device_category) g"""

MODELS["top_fraud_customers"] = """
SELECT customer_id, full_name, total_fraud_attempts, total_fraud_amount, fraud_risk_level, recommended_action
FROM fraud_detection_report WHERE fraud_risk_level = 'High Risk'
ORDER BY total_fraud_amount DESC, customer_id LIMIT 10"""

MODELS["lifecycle_distribution"] = f"""
SELECT customer_lifecycle_segment, count(*) AS customer_count,
  {_r2(_msum('last_30d_volume') + '::DOUBLE / count(last_30d_volume)')} AS avg_monthly_volume
FROM customer_segmentation GROUP BY customer_lifecycle_segment"""

MODELS["credit_watchlist"] = """
SELECT customer_key, full_name, credit_score, total_loans, debt_to_income_ratio, overall_risk_level,
  credit_recommendation
FROM credit_risk_assessment WHERE overall_risk_level IN ('High Risk', 'Medium-High Risk')"""

MODELS["weekday_profile"] = f"""
SELECT day_name, sum(total_transactions)::BIGINT AS total_txns,
  {_r2(_msum('total_volume') + '::DOUBLE / count(total_volume)')} AS avg_volume,
  {_r2(_msum('fraud_rate_percent') + '::DOUBLE / count(fraud_rate_percent)')} AS avg_fraud_rate
FROM transaction_trends GROUP BY day_name"""

MODELS["top_branches"] = """
SELECT branch_key, branch_name, city, total_customers, total_deposits, performance_tier
FROM branch_performance ORDER BY total_deposits DESC, branch_key LIMIT 10"""

MODELS["table_row_counts"] = """
SELECT 'raw_branches' AS table_name, count(*) AS row_count FROM raw_branches
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_accounts', count(*) FROM raw_accounts
UNION ALL SELECT 'raw_cards', count(*) FROM raw_cards
UNION ALL SELECT 'raw_loans', count(*) FROM raw_loans
UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions"""

MODELS["branch_daily_cash_flow"] = """
SELECT a.branch_id, f.transaction_date, sum(f.inflow)::DOUBLE AS inflow, sum(f.outflow)::DOUBLE AS outflow,
  (sum(f.inflow) - sum(f.outflow))::DOUBLE AS net, sum(f.transaction_count)::BIGINT AS transactions,
  count(DISTINCT f.sender_account_key) AS senders
FROM flows f JOIN stg_accounts a ON a.account_pk = f.sender_account_key
GROUP BY a.branch_id, f.transaction_date"""

MODELS["transaction_volume_rollup"] = f"""
SELECT strftime(transaction_date, '%Y-%m') AS month, transaction_type, device_category,
  CAST(grouping(strftime(transaction_date, '%Y-%m'), transaction_type, device_category) AS INTEGER) AS grouping_level,
  count(*) AS transactions, {_msum('transaction_amount')}::DOUBLE AS volume, sum(is_fraud)::BIGINT AS fraud_transactions
FROM fct_transactions GROUP BY CUBE (strftime(transaction_date, '%Y-%m'), transaction_type, device_category)"""

MODELS["customer_monthly_activity"] = f"""
SELECT customer_id, month, transactions, volume, completed_volume, fraud_transactions, accounts_used,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY month) AS INTEGER) AS months_active_so_far
FROM (SELECT a.customer_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, count(*) AS transactions,
        {_msum('t.transaction_amount')}::DOUBLE AS volume,
        coalesce({_msum("CASE WHEN t.transaction_status = 'Completed' THEN t.transaction_amount END")}, 0)::DOUBLE
          AS completed_volume,
        sum(t.is_fraud)::BIGINT AS fraud_transactions, count(DISTINCT t.sender_account_key) AS accounts_used
      FROM fct_transactions t JOIN stg_accounts a ON a.account_pk = t.sender_account_key
      GROUP BY 1, 2) m"""

MODELS["device_event_summary"] = """
SELECT country, manufacturer, event_type, count(*) AS events, count(DISTINCT device_id) AS devices,
  min(event_ts) AS first_event, max(event_ts) AS last_event
FROM (SELECT DISTINCT * FROM device_events) GROUP BY country, manufacturer, event_type"""

MODELS["fraud_by_channel_segment"] = f"""
SELECT c.customer_segment, t.device_category, count(*) AS transactions,
  count(*) FILTER (WHERE t.fraud_flag) AS fraud_transactions,
  coalesce({_msum('CASE WHEN t.fraud_flag THEN t.transaction_amount END')}, 0)::DOUBLE AS fraud_amount,
  {_pct('count(*) FILTER (WHERE t.fraud_flag)', 'count(*)')} AS fraud_rate_percent
FROM fct_transactions t JOIN stg_accounts a ON a.account_pk = t.sender_account_key
JOIN stg_customers c ON c.customer_pk = a.customer_id
GROUP BY c.customer_segment, t.device_category"""

MODELS["account_running_balance"] = """
SELECT f.sender_account_key AS account_key, f.transaction_date, (coalesce(f.inflow, 0) - coalesce(f.outflow, 0))::DOUBLE AS net_daily_change,
  sum(coalesce(f.inflow, 0) - coalesce(f.outflow, 0)) OVER (PARTITION BY f.sender_account_key ORDER BY f.transaction_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS running_net,
  a.balance AS start_balance
FROM flows f JOIN stg_accounts a ON a.account_pk = f.sender_account_key"""

MODELS["loan_payment_compliance"] = f"""
SELECT loan_key, any_value(customer_id) AS customer_id, count(*) AS payment_rows,
  count(*) FILTER (WHERE payment_status = 'On Time') AS on_time_count,
  count(*) FILTER (WHERE payment_status = 'Partial Payment') AS partial_count,
  count(*) FILTER (WHERE payment_status = 'Missed Payment') AS missed_count,
  coalesce({_msum('payment_amount')}, 0)::DOUBLE AS total_paid, any_value(scheduled_payment) AS scheduled_payment,
  max(transaction_date) AS last_payment_date
FROM fct_loan_payments GROUP BY loan_key"""

MODELS["dedupe_raw_transactions"] = "SELECT * FROM tx"

MODELS["late_transaction_report"] = """
SELECT d.id, d.transaction_id, d."timestamp",
  CAST(CAST((SELECT max("timestamp") FROM raw_transactions) AS DATE) - CAST(d."timestamp" AS DATE) AS INTEGER)
    AS days_late,
  b.id IS NOT NULL AS already_loaded,
  (b.id IS NOT NULL AND d.transaction_status IS DISTINCT FROM b.transaction_status) AS status_changed
FROM (SELECT DISTINCT id, transaction_id, "timestamp", transaction_status FROM raw_transactions_delta) d
LEFT JOIN (SELECT DISTINCT id, transaction_status FROM raw_transactions) b ON b.id = d.id
WHERE d."timestamp" <= (SELECT max("timestamp") FROM raw_transactions)"""

MODELS["check_credit_score_range"] = """
SELECT id, customer_id, credit_score FROM raw_customers
WHERE credit_score IS NOT NULL AND (credit_score < 300 OR credit_score > 850)"""

MODELS["email_duplicate_check"] = """
SELECT lower(trim(email)) AS email, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM raw_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

MODELS["device_consistency_check"] = """
SELECT device_id, count(*) AS events,
  count(DISTINCT coalesce(country, chr(0) || 'null')) AS countries,
  count(DISTINCT coalesce(manufacturer, chr(0) || 'null')) AS manufacturers,
  count(DISTINCT coalesce(model_line, chr(0) || 'null')) AS model_lines
FROM (SELECT DISTINCT * FROM device_events) GROUP BY device_id
HAVING countries > 1 OR manufacturers > 1 OR model_lines > 1"""

# Quality checks, stated per column.
_UNIQUE = [
    ("raw_branches", "id"), ("raw_customers", "id"), ("raw_customers", "customer_id"), ("raw_customers", "email"),
    ("raw_accounts", "id"), ("raw_accounts", "account_id"), ("raw_transactions", "id"),
    ("raw_transactions", "transaction_id"), ("raw_cards", "id"), ("raw_loans", "id"), ("raw_loans", "loan_id"),
]
_NOT_NULL = [
    ("raw_branches", "id"), ("raw_customers", "id"), ("raw_accounts", "id"), ("raw_transactions", "id"),
    ("raw_transactions", "transaction_amount"), ("raw_transactions", "fraud_flag"), ("raw_cards", "id"),
    ("raw_loans", "id"),
]
_ACCEPTED = [
    ("raw_accounts", "account_type", "'Checking', 'Savings', 'Money Market', 'Credit Card', 'Loan'"),
    ("raw_accounts", "account_status", "'Active', 'Dormant', 'Closed', 'Frozen'"),
    ("raw_transactions", "transaction_status", "'Completed', 'Pending', 'Failed', 'Cancelled'"),
    ("raw_cards", "card_type", "'Debit', 'Credit', 'Prepaid'"),
    ("raw_loans", "loan_type", "'Personal', 'Mortgage', 'Auto', 'Student', 'Business'"),
]

MODELS["check_unique_keys"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in _UNIQUE
)
MODELS["check_not_null_columns"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id AS row_id FROM {t} WHERE {c} IS NULL" for t, c in _NOT_NULL
)
MODELS["check_accepted_values"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}) GROUP BY {c}"
    for t, c, vals in _ACCEPTED
)
MODELS["raw_quality_suite"] = "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM (" + "\nUNION ALL\n".join(
    [f"SELECT 'unique_{t}_{c}' AS check_name, '{t}' AS table_name, '{c}' AS column_name, "
     f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
     for t, c in _UNIQUE]
    + [f"SELECT 'not_null_{t}_{c}', '{t}', '{c}', (SELECT count(*) FROM {t} WHERE {c} IS NULL)" for t, c in _NOT_NULL]
    + [f"SELECT 'accepted_values_{t}_{c}', '{t}', '{c}', "
       f"(SELECT count(DISTINCT {c}) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}))" for t, c, vals in _ACCEPTED]
    + ["SELECT 'range_raw_customers_credit_score', 'raw_customers', 'credit_score', "
       "(SELECT count(*) FROM raw_customers WHERE credit_score < 300 OR credit_score > 850)"]
) + ") s"

_RELATIONS = [
    ("raw_customers", "branch_id", "raw_branches"), ("raw_accounts", "branch_id", "raw_branches"),
    ("raw_accounts", "customer_id", "raw_customers"), ("raw_cards", "customer_id", "raw_customers"),
    ("raw_loans", "customer_id", "raw_customers"), ("raw_cards", "account_id", "raw_accounts"),
    ("raw_loans", "account_id", "raw_accounts"), ("raw_transactions", "sender_account_id", "raw_accounts"),
    ("raw_transactions", "receiver_account_id", "raw_accounts"),
]
MODELS["referential_integrity_check"] = "\nUNION ALL\n".join(
    f"SELECT '{ch}' AS child_table, '{c}' AS child_column, '{p}' AS parent_table, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE {c} NOT IN (SELECT id FROM {p})) AS orphan_rows, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN (SELECT id FROM {p})) AS orphan_keys "
    f"FROM {'(SELECT DISTINCT * FROM raw_transactions)' if ch == 'raw_transactions' else ch} x WHERE {c} IS NOT NULL"
    for ch, c, p in _RELATIONS
)

MODELS["generated_rule_check"] = """
  SELECT 'overdraft_non_checking' AS rule_name,
    count(*) FILTER (WHERE overdraft_limit <> 0 AND account_type IS DISTINCT FROM 'Checking') AS violations FROM raw_accounts
  UNION ALL SELECT 'card_limit_non_credit', count(*) FILTER (WHERE (credit_limit <> 0 OR available_credit <> 0)
    AND card_type IS DISTINCT FROM 'Credit') FROM raw_cards
  UNION ALL SELECT 'card_available_over_limit', count(*) FILTER (WHERE available_credit > credit_limit) FROM raw_cards
  UNION ALL SELECT 'loan_balance_over_amount', count(*) FILTER (WHERE outstanding_balance > loan_amount) FROM raw_loans
  UNION ALL SELECT 'receiver_on_cash_type', count(*) FILTER (WHERE receiver_account_id IS NOT NULL
    AND transaction_type IN ('Deposit', 'Withdrawal', 'ATM Withdrawal')) FROM tx
  UNION ALL SELECT 'amount_out_of_range', count(*) FILTER (WHERE transaction_amount IS NULL
    OR transaction_amount < 0.01 OR transaction_amount > 50000) FROM tx
  UNION ALL SELECT 'latency_out_of_range', count(*) FILTER (WHERE latency_ms NOT BETWEEN 10 AND 500) FROM tx"""

MODELS["quarantine_invalid_transactions"] = """
SELECT id, transaction_id, reason AS quarantine_reason, reason IS NULL AS is_valid FROM (
  SELECT t.id, t.transaction_id,
    CASE WHEN t.transaction_amount IS NULL THEN 'null_amount' WHEN t.fraud_flag IS NULL THEN 'null_fraud_flag'
         WHEN t.transaction_status IS NULL OR t.transaction_status NOT IN ('Completed', 'Pending', 'Failed', 'Cancelled')
           THEN 'bad_status'
         WHEN t.transaction_type IS NULL OR t.transaction_type NOT IN ('Transfer', 'Deposit', 'Withdrawal', 'Payment',
           'ATM Withdrawal', 'Online Purchase', 'Bill Payment', 'Mobile Payment', 'Wire Transfer', 'Direct Debit')
           THEN 'bad_type'
         WHEN t.sender_account_id NOT IN (SELECT id FROM raw_accounts WHERE id IS NOT NULL) THEN 'unknown_sender'
    END AS reason
  FROM tx t) q"""

# Stored or stream-fed jobs whose final table is stated directly.
MODELS["fct_transactions_stored"] = "SELECT * FROM fct_transactions"

MODELS["streaming_account_daily_activity"] = f"""
SELECT sender_account_id, CAST("timestamp" AS DATE) AS day, count(*) AS transactions,
  {_msum('transaction_amount')}::DOUBLE AS volume, count(*) FILTER (WHERE fraud_flag) AS fraud_transactions
FROM tx GROUP BY 1, 2"""

MODELS["streaming_slice_latency_windows"] = """
SELECT date_trunc('hour', "timestamp") AS window_start, network_slice_id, count(*) AS transactions,
  avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms,
  count(*) FILTER (WHERE latency_ms >= 200) AS poor_count
FROM tx GROUP BY 1, 2"""

MODELS["streaming_fraud_events"] = """
SELECT transaction_key, customer_id, transaction_amount, fraud_indicator, fraud_action_taken FROM fct_fraud_events"""

MODELS["account_session_windows"] = f"""
SELECT sender_account_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS transactions,
  {_msum('transaction_amount')}::DOUBLE AS volume, count(DISTINCT device_used) AS devices
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY sender_account_id ORDER BY "timestamp", id ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, lag("timestamp") OVER (PARTITION BY sender_account_id ORDER BY "timestamp", id) AS prev FROM tx))
GROUP BY sender_account_id, session"""

MODELS["streaming_velocity_alerts"] = f"""
SELECT sender_account_id, w AS window_start, count(*) AS transactions, {_msum('transaction_amount')}::DOUBLE AS volume
FROM (SELECT t.*, unnest(generate_series(date_trunc('minute', "timestamp") - INTERVAL 9 MINUTE,
        date_trunc('minute', "timestamp"), INTERVAL 1 MINUTE)) AS w FROM tx t)
GROUP BY 1, 2 HAVING count(*) >= 5"""

MODELS["load_raw_tables"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["raw_branches", "raw_customers", "raw_accounts", "raw_cards", "raw_loans", "raw_transactions",
              "raw_transactions_delta", "device_events"]
)

_INCREMENTAL_COLS = """transaction_key, transaction_id, sender_account_key, receiver_account_key, date_key,
  transaction_timestamp, transaction_amount, transaction_type, transaction_status, fraud_flag, is_fraud"""


def _fct_rows(source: str) -> str:
    return f"""SELECT id AS transaction_key, transaction_id, sender_account_id AS sender_account_key,
  receiver_account_id AS receiver_account_key, CAST(strftime("timestamp", '%Y%m%d') AS INTEGER) AS date_key,
  "timestamp" AS transaction_timestamp, transaction_amount, transaction_type, transaction_status, fraud_flag,
  CASE WHEN fraud_flag THEN 1 ELSE 0 END AS is_fraud FROM (SELECT DISTINCT * FROM {source})"""


MODELS["incremental_transaction_load"] = f"""
SELECT {_INCREMENTAL_COLS}, TIMESTAMP '2024-12-31 00:00:00' AS dw_loaded_at FROM ({_fct_rows('raw_transactions')}) b
WHERE transaction_key NOT IN (
  SELECT id FROM raw_transactions_delta WHERE "timestamp" > (SELECT max("timestamp") FROM raw_transactions))
UNION ALL
SELECT {_INCREMENTAL_COLS}, TIMESTAMP '2025-01-15 00:00:00' FROM ({_fct_rows('raw_transactions_delta')}) n
WHERE transaction_timestamp > (SELECT max("timestamp") FROM raw_transactions)"""

MODELS["account_activity_upsert"] = """
SELECT a.id AS account_key, coalesce(t.n, 0)::BIGINT AS lifetime_transactions,
  coalesce(t.vol, 0)::DOUBLE AS lifetime_transaction_volume, coalesce(t.fraud, 0)::BIGINT AS fraud_count,
  t.first_ts AS first_transaction_date, t.last_ts AS last_transaction_date,
  CASE WHEN t.last_ts >= TIMESTAMP '2024-12-15 00:00:00' THEN 'Active'
       WHEN t.last_ts >= TIMESTAMP '2024-10-16 00:00:00' THEN 'Low Activity'
       WHEN t.last_ts IS NULL THEN 'No Activity' ELSE 'Dormant' END AS activity_status
FROM raw_accounts a LEFT JOIN (
  SELECT sender_account_id, count(*) AS n, sum(CAST(transaction_amount AS DECIMAL(24,6))) AS vol,
    count(*) FILTER (WHERE fraud_flag) AS fraud, min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM (SELECT * FROM (SELECT DISTINCT * FROM raw_transactions_delta)
        UNION ALL
        SELECT * FROM (SELECT DISTINCT * FROM raw_transactions)
        WHERE id NOT IN (SELECT id FROM raw_transactions_delta))
  GROUP BY sender_account_id) t ON t.sender_account_id = a.id"""

MODELS["streaming_transaction_ingest"] = """
SELECT id AS transaction_key, transaction_id, sender_account_id AS sender_account_key,
  CAST(strftime("timestamp", '%Y%m%d') AS INTEGER) AS date_key, "timestamp" AS transaction_timestamp,
  transaction_amount, transaction_status, CASE WHEN fraud_flag THEN 1 ELSE 0 END AS is_fraud
FROM (SELECT * FROM (SELECT DISTINCT * FROM raw_transactions)
      UNION ALL
      SELECT * FROM (SELECT DISTINCT * FROM raw_transactions_delta)
      WHERE id NOT IN (SELECT id FROM raw_transactions))"""

_UNDIRECTED = """
SELECT DISTINCT sender_account_id AS src, receiver_account_id AS dst FROM raw_transactions
WHERE receiver_account_id IS NOT NULL AND receiver_account_id <> sender_account_id
UNION SELECT DISTINCT receiver_account_id, sender_account_id FROM raw_transactions
WHERE receiver_account_id IS NOT NULL AND receiver_account_id <> sender_account_id"""

MODELS["transfer_network_components"] = f"""
WITH RECURSIVE edges AS ({_UNDIRECTED}),
nodes AS (SELECT sender_account_id AS node FROM raw_transactions WHERE sender_account_id IS NOT NULL
          UNION SELECT receiver_account_id FROM raw_transactions WHERE receiver_account_id IS NOT NULL),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other)
SELECT node AS account_id, min(other) AS component_id, count(DISTINCT other) AS component_size
FROM reach GROUP BY node"""

MODELS["fraud_exposure_hops"] = f"""
WITH RECURSIVE edges AS ({_UNDIRECTED}),
seeds AS (SELECT DISTINCT sender_account_id AS node FROM raw_transactions WHERE fraud_flag),
walk(node, seed, hops) AS (
  SELECT node, node, 0 FROM seeds
  UNION SELECT e.dst, w.seed, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.hops < 3),
nearest AS (SELECT node, min(hops) AS hops FROM walk GROUP BY node)
SELECT n.node AS account_id, CAST(n.hops AS INTEGER) AS hops, count(DISTINCT w.seed) AS nearest_seeds
FROM nearest n JOIN walk w ON w.node = n.node AND w.hops = n.hops
GROUP BY n.node, n.hops"""


MODELS["impossible_travel_alerts"] = """
WITH placed AS (
  SELECT *, try_cast(trim(split_part(geolocation, ',', 1)) AS DOUBLE) AS lat,
         try_cast(trim(split_part(geolocation, ',', 2)) AS DOUBLE) AS lon
  FROM (SELECT DISTINCT * FROM raw_transactions) WHERE geolocation IS NOT NULL),
moves AS (
  SELECT id, sender_account_id, fraud_flag, lat, lon, lag(id) OVER w AS previous_id, lag(lat) OVER w AS lat0,
         lag(lon) OVER w AS lon0, (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 6e7 AS minutes_between
  FROM placed WINDOW w AS (PARTITION BY sender_account_id ORDER BY "timestamp", id)),
measured AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
         + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS distance_km
  FROM moves WHERE previous_id IS NOT NULL)
SELECT id, sender_account_id, previous_id, distance_km, minutes_between,
       CASE WHEN minutes_between > 0 THEN distance_km / minutes_between * 60 END AS speed_kmh, fraud_flag
FROM measured WHERE CASE WHEN minutes_between > 0 THEN distance_km / minutes_between * 60 > 900 ELSE distance_km > 0 END"""

MODELS["round_trip_transfers"] = """
WITH t AS (
  SELECT id, sender_account_id AS src, receiver_account_id AS dst, "timestamp" AS at, transaction_amount AS amount
  FROM (SELECT DISTINCT * FROM raw_transactions)
  WHERE transaction_status = 'Completed' AND receiver_account_id <> sender_account_id)
SELECT a.id AS first_id, b.id AS second_id, CAST(NULL AS BIGINT) AS third_id, a.src AS account_id,
       a.at AS started_at, b.at AS ended_at, a.amount AS amount_out, b.amount AS amount_back
FROM t a JOIN t b ON b.src = a.dst AND b.dst = a.src AND b.at > a.at AND b.at <= a.at + INTERVAL 720 HOUR
UNION ALL
SELECT a.id, b.id, c.id, a.src, a.at, c.at, a.amount, c.amount
FROM t a JOIN t b ON b.src = a.dst AND b.dst <> a.src AND b.at > a.at
JOIN t c ON c.src = b.dst AND c.dst = a.src AND c.at > b.at AND c.at <= a.at + INTERVAL 720 HOUR"""

MODELS["streaming_transfer_returns"] = """
WITH t AS (
  SELECT id, sender_account_id AS src, receiver_account_id AS dst, "timestamp" AS at, transaction_amount AS amount
  FROM (SELECT DISTINCT * FROM raw_transactions)
  WHERE transaction_status = 'Completed' AND receiver_account_id <> sender_account_id),
ranked AS (
  SELECT a.*, b.id AS return_id, b.at AS returned_at, b.amount AS amount_back,
         row_number() OVER (PARTITION BY a.id ORDER BY b.at, b.id) AS place
  FROM t a LEFT JOIN t b ON b.src = a.dst AND b.dst = a.src AND b.at > a.at AND b.at <= a.at + INTERVAL 720 HOUR)
SELECT id, src AS sender_account_id, dst AS receiver_account_id, amount AS transaction_amount, return_id, returned_at, amount_back
FROM ranked WHERE place = 1"""

MODELS["loan_due_date_payments"] = """
WITH due AS (
  SELECT id, account_id, monthly_payment, n, CAST(start_date + to_months(CAST(n AS INTEGER)) AS DATE) AS day
  FROM (SELECT *, unnest(range(1, term_months + 1)) AS n FROM raw_loans WHERE account_id IN (SELECT id FROM raw_accounts))),
spans AS (SELECT *, lead(day) OVER (PARTITION BY id ORDER BY n) AS next_day FROM due),
payments AS (
  SELECT DISTINCT id, sender_account_id, CAST("timestamp" AS DATE) AS day, transaction_amount AS amount
  FROM raw_transactions WHERE transaction_type IN ('Payment', 'Bill Payment', 'Direct Debit')),
sums AS (
  SELECT s.id, s.n, count(p.id) AS payments, coalesce(sum(CAST(p.amount AS DECIMAL(24,6))), 0) AS paid, min(p.day) AS first_day
  FROM spans s LEFT JOIN payments p ON p.sender_account_id = s.account_id AND p.day >= s.day
    AND (s.next_day IS NULL OR p.day < s.next_day)
  WHERE s.day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY s.id, s.n)
SELECT s.id AS loan_key, s.day AS due_date, CAST(s.n AS INTEGER) AS instalment, s.monthly_payment AS scheduled_payment,
       payments, paid::DOUBLE AS paid, first_day AS first_payment_date,
       CASE WHEN CAST(paid AS DECIMAL(24,2)) >= CAST(s.monthly_payment AS DECIMAL(24,2)) THEN 'On Time'
            WHEN CAST(paid AS DECIMAL(24,2)) > 0 THEN 'Partial Payment' ELSE 'Missed Payment' END AS payment_status
FROM sums JOIN spans s USING (id, n)"""

MODELS["fact_delivery_reconciliation"] = """
WITH a AS (SELECT DISTINCT * EXCLUDE (pin_code) FROM raw_transactions),
b AS (SELECT DISTINCT * EXCLUDE (pin_code) FROM raw_transactions_delta),
c AS (SELECT DISTINCT * EXCLUDE (pin_code) FROM raw_transactions_delta2),
b_new AS (SELECT * FROM b WHERE "timestamp" > (SELECT max("timestamp") FROM a)),
second AS (SELECT * FROM a WHERE id NOT IN (SELECT id FROM b_new) UNION ALL SELECT * FROM b_new),
c_new AS (SELECT * FROM c WHERE "timestamp" > (SELECT max("timestamp") FROM second)),
stored AS (SELECT * FROM second WHERE id NOT IN (SELECT id FROM c_new) UNION ALL SELECT * FROM c_new),
delivered AS (
  SELECT * FROM c UNION ALL SELECT * FROM b WHERE id NOT IN (SELECT id FROM c)
  UNION ALL SELECT * FROM a WHERE id NOT IN (SELECT id FROM b) AND id NOT IN (SELECT id FROM c))
SELECT d.id AS transaction_key, CASE WHEN s.id IS NULL THEN 'Missing' ELSE 'Outdated' END AS difference,
       CASE WHEN s.id IS NULL THEN 0 ELSE 1 END AS stored_rows, s.transaction_status AS stored_status,
       d.transaction_status AS delivered_status, s."timestamp" AS stored_timestamp, d."timestamp" AS delivered_timestamp
FROM delivered d LEFT JOIN stored s ON s.id = d.id WHERE s.id IS NULL OR s IS DISTINCT FROM d"""

MODELS["network_incident_impact"] = """
WITH t AS (SELECT DISTINCT * FROM raw_transactions),
slow AS (
  SELECT network_slice_id AS slice, "timestamp" AS seen,
         lag("timestamp") OVER (PARTITION BY network_slice_id ORDER BY "timestamp") + INTERVAL 30 MINUTE AS slow_until
  FROM t WHERE latency_ms > 300),
numbered AS (
  SELECT slice, seen, sum(CASE WHEN seen <= slow_until THEN 0 ELSE 1 END)
    OVER (PARTITION BY slice ORDER BY seen ROWS UNBOUNDED PRECEDING) AS n FROM slow),
incidents AS (SELECT slice, min(seen) AS started_at, max(seen) + INTERVAL 30 MINUTE AS ended_at FROM numbered GROUP BY slice, n)
SELECT i.slice AS network_slice_id, started_at, ended_at, count(*) FILTER (latency_ms > 300) AS slow_transactions,
       count(*) AS transactions, count(*) FILTER (transaction_status = 'Failed') AS failed_transactions,
       coalesce(sum(CAST(transaction_amount AS DECIMAL(24,6))) FILTER (transaction_status = 'Failed'), 0)::DOUBLE AS failed_amount,
       count(DISTINCT sender_account_id) AS affected_accounts, count(DISTINCT a.customer_id) AS affected_customers
FROM incidents i JOIN t ON t.network_slice_id = i.slice AND t."timestamp" BETWEEN started_at AND ended_at
LEFT JOIN raw_accounts a ON a.id = t.sender_account_id
GROUP BY ALL"""

MODELS["loan_repayment_forecast"] = """
WITH RECURSIVE owing AS (
  SELECT id, loan_type, outstanding_balance AS balance, interest_rate / 1200 AS rate,
         coalesce(monthly_payment, 0) AS payment, start_date, term_months
  FROM raw_loans WHERE loan_status IN ('Active', 'In Arrears') AND outstanding_balance > 0),
due AS (
  SELECT id, day, row_number() OVER (PARTITION BY id ORDER BY n) AS k, count(*) OVER (PARTITION BY id) AS months
  FROM (SELECT id, n, CAST(start_date + to_months(CAST(n AS INTEGER)) AS DATE) AS day
        FROM (SELECT *, unnest(range(1, term_months + 1)) AS n FROM owing)) WHERE day > DATE '2024-12-31'),
walk(id, k, owed) AS (
  SELECT id, CAST(1 AS BIGINT), balance FROM owing
  UNION ALL
  SELECT w.id, w.k + 1, w.owed * (1 + o.rate) - o.payment FROM walk w JOIN owing o ON o.id = w.id
  WHERE w.owed * (1 + o.rate) > o.payment AND w.k < 400)
SELECT date_trunc('month', d.day)::DATE AS due_month, o.loan_type, count(*) AS loans,
       sum(CASE WHEN d.id IS NULL THEN 0 ELSE w.owed * o.rate END) AS interest,
       sum(CASE WHEN d.id IS NULL THEN w.owed WHEN d.k = d.months THEN w.owed * (1 + o.rate)
                ELSE least(o.payment, w.owed * (1 + o.rate)) END) AS payments
FROM walk w JOIN owing o ON o.id = w.id LEFT JOIN due d ON d.id = w.id AND d.k = w.k
WHERE d.id IS NOT NULL OR (w.k = 1 AND o.id NOT IN (SELECT id FROM due))
GROUP BY 1, 2"""

MODELS["transaction_version_history"] = """
WITH compared AS (
  SELECT DISTINCT *, CAST(t AS VARCHAR) AS content, 1 AS delivery FROM raw_transactions t UNION ALL
  SELECT DISTINCT *, CAST(t AS VARCHAR), 2 FROM raw_transactions_delta t UNION ALL
  SELECT DISTINCT *, CAST(t AS VARCHAR), 3 FROM raw_transactions_delta2 t),
changes AS (
  SELECT *, lag(content) OVER (PARTITION BY id ORDER BY delivery) AS before FROM compared),
versions AS (SELECT * FROM changes WHERE before IS NULL OR before <> content)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, transaction_status, transaction_amount, "timestamp",
       delivery AS valid_from, lead(delivery) OVER w AS valid_to, lead(delivery) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY id ORDER BY delivery)"""


# Queries exposed as statements: each maps to the model that states it.
QUERY_MODELS = {
    name: name for name, body in MODELS.items()
    if body is not None and name not in {
        "tx", "flows", "trend_days", "credit_risk_assessment_corrected_full",
        "account_health_dashboard_corrected_full", "fct_transactions_stored",
    }
}

# Row counts of every model of the full build, stated from the statements above.
WAREHOUSE_MODELS = [
    "stg_branches", "stg_customers", "stg_accounts", "stg_cards", "stg_loans", "stg_transactions",
    "dim_date", "dim_branches", "dim_accounts", "dim_customers", "dim_cards", "dim_loans",
    "fct_transactions", "fct_fraud_events", "fct_customer_daily_summary",
    "fct_daily_account_balance", "fct_loan_payments", "fct_card_transactions",
    "fraud_detection_report", "customer_segmentation", "credit_risk_assessment",
    "account_health_dashboard", "branch_performance", "loan_portfolio_analysis",
    "transaction_trends", "network_performance_analysis",
]


def _deps(body: str) -> list[str]:
    words = set(re.findall(r"\b[a-z_][a-z0-9_]*\b", body))
    return [m for m in MODELS if m in words and MODELS[m] is not None]


def statement(name: str) -> str:
    """A single DuckDB query computing model ``name`` from the raw table views."""
    order: list[str] = []

    def visit(m: str, stack: tuple[str, ...] = ()) -> None:
        if m in order or m in stack:
            return
        for dep in _deps(MODELS[m]):
            if dep != m:
                visit(dep, stack + (m,))
        order.append(m)

    visit(name)
    ctes = [f"{m} AS ({MODELS[m]}\n)" for m in order if m != name]
    head = ("WITH " + ",\n".join(ctes) + "\n") if ctes else ""
    return head + MODELS[name]


def warehouse_row_counts() -> str:
    """Row count of every model of the full build, as one DuckDB query."""
    parts = [f"SELECT '{m}' AS model_name, (SELECT count(*) FROM ({statement(m)})) AS row_count" for m in WAREHOUSE_MODELS]
    return "\nUNION ALL\n".join(parts)


def statements() -> dict[str, str]:
    """Every query name with its single-statement DuckDB SQL."""
    out = {q: statement(m) for q, m in QUERY_MODELS.items()}
    out["warehouse_full_build"] = warehouse_row_counts()
    return out
