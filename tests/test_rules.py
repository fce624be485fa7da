"""Hand-computed cases for the model rules, on small tables built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.functions import completed_years, day_field_of_age, title_case
from ledgerloom.plans import dimensions as D
from ledgerloom.plans import facts as FX
from ledgerloom.plans import reports as R
from ledgerloom.plans import staging as S
from ledgerloom.sources.schemas import RAW_SCHEMAS

AS_OF = dt.date(2024, 12, 31)


def raw(spark, table, rows):
    schema = RAW_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(s):
    return dt.datetime.fromisoformat(s)


def tx_row(i, sender, when, amount=10.0, ttype="Transfer", status="Completed", fraud=False, device="POS Terminal",
           receiver=None, latency=20):
    return dict(id=i, transaction_id=f"TXN{i:015d}", sender_account_id=sender, receiver_account_id=receiver,
                transaction_amount=amount, transaction_type=ttype, timestamp=ts(when), transaction_status=status,
                fraud_flag=fraud, device_used=device, network_slice_id="Slice-001", latency_ms=latency,
                slice_bandwidth_mbps=100, pin_code=1234, geolocation="40.0,-70.5")


def account_row(i, customer, balance=100.0, atype="Checking", status="Active", overdraft=0.0, branch=0):
    return dict(id=i, account_id=f"ACC{i:012d}", customer_id=customer, account_type=atype, account_status=status,
                currency="USD", balance=balance, overdraft_limit=overdraft, interest_rate=1.0,
                opening_date=ts("2020-01-01"), branch_id=branch)


def customer_row(i, segment="Retail", score=700, income=100000.0):
    return dict(id=i, customer_id=f"CUST{i:012d}", first_name="ann", last_name="lee", email="a@x", phone="+1",
                date_of_birth=ts("1990-01-01"), registration_date=ts("2020-01-01"), customer_segment=segment,
                risk_profile="Low", credit_score=score, annual_income=income, employment_status="Employed",
                branch_id=0, is_active=True)


def test_title_case_and_ages(spark):
    df = spark.createDataFrame(
        [("anne-MARIE", "2000-02-29"), ("o'neil", "2000-02-29"), ("  Zeltan ", "2000-02-29"), (None, None),
         ("élodie", "2000-02-29")],
        "name string, born string",
    ).select(
        title_case(F.col("name")).alias("t"),
        completed_years(F.to_date("born"), F.lit(dt.date(2025, 2, 28))).alias("a1"),
        completed_years(F.to_date("born"), F.lit(dt.date(2025, 3, 1))).alias("a2"),
    )
    rows = df.collect()
    assert [r.t for r in rows] == ["Anne-Marie", "O'Neil", "  Zeltan ", None, "Élodie"]
    assert rows[0].a1 == 24 and rows[0].a2 == 25




def test_day_field_and_elapsed(spark):
    row = spark.range(1).select(
        day_field_of_age(F.lit(dt.date(2024, 9, 20)), F.lit(AS_OF)).alias("k"),
        F.datediff(F.lit(AS_OF), F.lit(dt.date(2024, 9, 20))).alias("d"),
    ).first()
    assert (row.k, row.d) == (11, 102)


def test_card_expiry_and_health(spark):
    cards = raw(spark, "raw_cards", [
        dict(id=i, card_number="1", account_id=0, customer_id=0, card_type="Debit", card_network="Visa",
             card_status="Active", issue_date=ts("2020-01-01"), expiry_date=ts(e), credit_limit=0.0, available_credit=0.0)
        for i, e in enumerate(["2024-12-30", "2024-12-31", "2025-03-30", "2025-03-31"])
    ] + [dict(id=9, card_number="1", account_id=0, customer_id=0, card_type="Credit", card_network="Visa",
              card_status="Lost", issue_date=ts("2020-01-01"), expiry_date=None, credit_limit=1000.0,
              available_credit=100.0)])
    out = D.dim_cards(S.stg_cards(cards, AS_OF)).orderBy("card_key").collect()
    assert [r.card_health_status for r in out] == ["Expired", "Expiring Soon", "Expiring Soon", "Active", "Lost"]
    assert out[4].is_expired is False and out[4].credit_utilization_percent == 90.0
    assert out[4].utilization_tier == "High Utilization"


def test_loan_maturity_and_health(spark):
    loans = raw(spark, "raw_loans", [dict(
        id=0, loan_id="L0", customer_id=0, account_id=0, loan_type="Auto", loan_amount=0.0, outstanding_balance=0.0,
        interest_rate=5.0, term_months=12, monthly_payment=10.0, start_date=ts("2024-02-29"), loan_status="Paid Off",
    ), dict(
        id=1, loan_id="L1", customer_id=0, account_id=0, loan_type="Auto", loan_amount=10000.0,
        outstanding_balance=5000.0, interest_rate=5.0, term_months=24, monthly_payment=10.0,
        start_date=ts("2024-01-01"), loan_status="Active",
    )])
    out = D.dim_loans(S.stg_loans(loans, AS_OF)).orderBy("loan_key").collect()
    assert out[0].maturity_date == ts("2025-02-28")
    assert out[0].balance_percent is None and out[0].loan_health_status == "Closed"
    assert out[1].total_interest_amount == 1000.0
    assert (out[1].loan_size_category, out[1].interest_rate_category) == ("Small Loan", "Medium Interest")
    assert out[1].loan_health_status == "Current"


def test_transaction_calendar_parts(spark):
    tx = raw(spark, "raw_transactions", [tx_row(1, 0, "2024-01-07 05:59:00")])
    r = S.stg_transactions(tx).first()
    assert (r.day_of_week, r.is_weekend, r.time_of_day, r.day_name) == (0, True, "Night", "Sunday   ")
    assert (r.latitude, r.longitude, r.device_category) == (40.0, -70.5, "POS")


def test_dim_date_iso_week(spark):
    r = D.dim_date(spark, "2024-12-30", "2024-12-30").first()
    assert (r.year, r.week_of_year, r.year_quarter, r.week_of_month) == (2024, 1, "2024-4", "Week 4+")
    assert r.date_key == 20241230


def test_account_activity_thresholds(spark):
    accounts = raw(spark, "raw_accounts", [account_row(i, 0) for i in range(5)])
    tx = raw(spark, "raw_transactions", [
        tx_row(1, 0, "2024-12-01 00:00:00"), tx_row(2, 1, "2024-11-30 23:59:00"),
        tx_row(3, 2, "2024-10-02 00:00:00"), tx_row(4, 3, "2024-10-01 23:00:00"),
    ])
    out = D.dim_accounts(S.stg_accounts(accounts, AS_OF), S.stg_transactions(tx), AS_OF).orderBy("account_key").collect()
    assert [r.activity_status for r in out] == ["Active", "Low Activity", "Low Activity", "Dormant", "No Activity"]
    assert out[4].lifetime_transactions == 0 and out[4].avg_transaction_amount is None


def _flows_case(spark):
    accounts = raw(spark, "raw_accounts", [account_row(0, 0), account_row(1, 0)])
    tx = raw(spark, "raw_transactions", [
        tx_row(1, 0, "2024-03-01 10:00:00", 100.0, "Transfer"),
        tx_row(2, 0, "2024-03-02 10:00:00", 40.0, "Payment"),
    ])
    return FX.fct_transactions(S.stg_transactions(tx)), S.stg_accounts(accounts, AS_OF)


def test_daily_balance_reproduces_null_dated_idle_rows(spark):
    fct, acc = _flows_case(spark)
    rows = FX.fct_daily_account_balance(fct, acc).collect()
    a = sorted((r.transaction_date, r.net_daily_change) for r in rows if r.account_key == 0)
    assert a == [(dt.date(2024, 3, 1), 100.0), (dt.date(2024, 3, 2), -40.0)]
    b = [r for r in rows if r.account_key == 1]
    assert len(b) == 2 and all(r.transaction_date is None and r.date_key is None for r in b)
    assert b[0] == b[1] and b[0].net_daily_change == 0.0


def test_daily_balance_corrected_dates_from_grid(spark):
    fct, acc = _flows_case(spark)
    rows = FX.fct_daily_account_balance(fct, acc, corrected=True).collect()
    b = sorted(r.transaction_date for r in rows if r.account_key == 1)
    assert b == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_daily_balance_of_odd_transactions(spark, scratch):
    """Repeated rows count once; rows without amount, sender, time or known account do no harm."""
    no_time = tx_row(8, 0, "2024-03-01 10:00:00") | {"timestamp": None}
    transactions = [
        tx_row(1, 0, "2024-03-01 10:00:00", 100.0), tx_row(1, 0, "2024-03-01 10:00:00", 100.0),
        tx_row(2, 0, "2024-03-01 12:00:00", 30.0, "Payment", fraud=True), tx_row(3, 0, "2024-03-01 13:00:00", None),
        tx_row(4, 1, "2024-03-02 10:00:00", None), tx_row(5, 1, "2024-03-03 10:00:00", 7.0, status="Failed"),
        tx_row(6, None, "2024-03-01 10:00:00", 5.0), tx_row(7, 9, "2024-03-01 10:00:00", 5.0), no_time,
    ]
    for table, rows in (("raw_accounts", [account_row(0, 0), account_row(1, 0)]), ("raw_transactions", transactions)):
        raw(spark, table, rows).write.parquet(f"{scratch}/{table}.parquet")

    def cells(name):
        found = getattr(jobs, name)(spark, scratch).filter("transaction_date IS NOT NULL OR transaction_count = 0").collect()
        return sorted((r.account_key, r.date_key or 0, r.net_daily_change, r.transaction_count, r.fraud_count) for r in found)

    active = [(0, 20240301, 70.0, 3, 1), (1, 20240302, 0.0, 1, 0)]
    idle = [(0, 20240302), (0, 20240303), (1, 20240301), (1, 20240303)]
    assert cells("fct_daily_account_balance_corrected") == sorted(active + [(*cell, 0.0, 0, 0) for cell in idle])
    assert [c for c in cells("fct_daily_account_balance") if c[1]] == active


def test_loan_payments_repeat_per_loan(spark):
    accounts = raw(spark, "raw_accounts", [account_row(0, 0), account_row(1, 0)])
    loans = raw(spark, "raw_loans", [
        dict(id=i, loan_id=f"L{i}", customer_id=0, account_id=acct, loan_type="Auto", loan_amount=1000.0,
             outstanding_balance=500.0, interest_rate=5.0, term_months=12, monthly_payment=pay,
             start_date=ts("2024-01-01"), loan_status="Active")
        for i, acct, pay in [(0, 0, 100.0), (1, 0, 200.0), (2, 1, 100.0)]
    ])
    tx = raw(spark, "raw_transactions", [tx_row(1, 0, "2024-05-01 10:00:00", 150.0, "Payment", "Failed")])
    out = FX.fct_loan_payments(D.dim_loans(S.stg_loans(loans)), S.stg_accounts(accounts), FX.fct_transactions(S.stg_transactions(tx)))
    got = sorted((r.loan_key, r.payment_status, r.payment_variance) for r in out.collect())
    assert got == [(0, "On Time", 50.0), (1, "Partial Payment", -50.0), (2, "Missed Payment", None)]


def test_card_transactions_card_channels_only(spark):
    accounts = raw(spark, "raw_accounts", [account_row(0, 0)])
    cards = raw(spark, "raw_cards", [
        dict(id=i, card_number="1", account_id=0, customer_id=0, card_type="Debit", card_network="Visa",
             card_status="Active", issue_date=ts("2020-01-01"), expiry_date=ts("2027-01-01"), credit_limit=0.0,
             available_credit=0.0) for i in range(2)
    ])
    tx = raw(spark, "raw_transactions", [tx_row(1, 0, "2024-05-01 10:00:00", device="POS Terminal"),
                                         tx_row(2, 0, "2024-05-01 11:00:00", device="ATM")])
    out = FX.fct_card_transactions(D.dim_cards(S.stg_cards(cards)), S.stg_accounts(accounts),
                                   FX.fct_transactions(S.stg_transactions(tx))).collect()
    assert sorted((r.card_key, r.transaction_key) for r in out) == [(0, 1), (1, 1)]


def test_fraud_report_three_blocked_events(spark):
    accounts = raw(spark, "raw_accounts", [account_row(0, 0)])
    customers = raw(spark, "raw_customers", [customer_row(0)])
    tx = raw(spark, "raw_transactions", [tx_row(i, 0, f"2024-05-0{i} 10:00:00", 50.0, status="Failed", fraud=True)
                                         for i in (1, 2, 3)])
    sc = S.stg_customers(customers, AS_OF)
    events = FX.fct_fraud_events(FX.fct_transactions(S.stg_transactions(tx)), S.stg_accounts(accounts), sc)
    r = R.fraud_detection_report(events, sc, AS_OF).first()
    assert (r.fraud_risk_level, r.recommended_action, r.blocked_count) == ("Low Risk", "Enhanced Monitoring", 3)
    assert r.fraud_indicators == ["Transaction Failed"]


def test_segmentation_of_customer_without_transactions(spark):
    customers = raw(spark, "raw_customers", [customer_row(0)])
    accounts = raw(spark, "raw_accounts", [account_row(0, 0)])
    tx = raw(spark, "raw_transactions", [tx_row(1, 5, "2024-05-01 10:00:00")])
    sc, sa, st = S.stg_customers(customers, AS_OF), S.stg_accounts(accounts, AS_OF), S.stg_transactions(tx)
    fct = FX.fct_transactions(st)
    dc = D.dim_customers(sc, sa, st, AS_OF)
    r = R.customer_segmentation(dc, FX.fct_customer_daily_summary(fct, sa, sc), AS_OF).first()
    assert (r.customer_activity_status, r.recency_segment, r.customer_lifecycle_segment) == ("New", "Dormant", "Need Attention")


def test_credit_risk_multiplication_and_corrected(spark):
    customers = raw(spark, "raw_customers", [customer_row(0, score=720, income=100000.0)])
    accounts = raw(spark, "raw_accounts", [account_row(0, 0)])
    tx = raw(spark, "raw_transactions", [tx_row(1, 0, "2024-05-01 10:00:00")])
    loans = raw(spark, "raw_loans", [
        dict(id=i, loan_id=f"L{i}", customer_id=0, account_id=0, loan_type="Auto", loan_amount=50000.0,
             outstanding_balance=b, interest_rate=5.0, term_months=12, monthly_payment=10.0,
             start_date=ts("2024-01-01"), loan_status="Active") for i, b in [(0, 10000.0), (1, 20000.0)]
    ])
    cards = raw(spark, "raw_cards", [
        dict(id=i, card_number="1", account_id=0, customer_id=0, card_type="Credit", card_network="Visa",
             card_status="Active", issue_date=ts("2020-01-01"), expiry_date=ts("2027-01-01"), credit_limit=1000.0,
             available_credit=a) for i, a in [(0, 100.0), (1, 900.0), (2, 900.0)]
    ])
    sc, sa, st = S.stg_customers(customers, AS_OF), S.stg_accounts(accounts, AS_OF), S.stg_transactions(tx)
    dc = D.dim_customers(sc, sa, st, AS_OF)
    dl, dk = D.dim_loans(S.stg_loans(loans, AS_OF)), D.dim_cards(S.stg_cards(cards, AS_OF))
    r = R.credit_risk_assessment(dc, dl, dk).first()
    assert (r.total_loan_balance, r.debt_to_income_ratio, r.high_utilization_cards, r.total_loans) == (90000.0, 90.0, 2, 2)
    c = R.credit_risk_assessment(dc, dl, dk, corrected=True).first()
    assert (c.total_loan_balance, c.debt_to_income_ratio, c.high_utilization_cards) == (30000.0, 30.0, 1)


def test_health_dashboard_day_field(spark):
    customers = raw(spark, "raw_customers", [customer_row(0)])
    accounts = raw(spark, "raw_accounts", [account_row(0, 0)])
    tx = raw(spark, "raw_transactions", [tx_row(1, 0, "2024-09-20 10:00:00")])
    sc, sa, st = S.stg_customers(customers, AS_OF), S.stg_accounts(accounts, AS_OF), S.stg_transactions(tx)
    da = D.dim_accounts(sa, st, AS_OF)
    assert R.account_health_dashboard(da, sc, AS_OF).first().days_since_last_transaction == 11
    assert R.account_health_dashboard(da, sc, AS_OF, corrected=True).first().days_since_last_transaction == 102


def test_trends_empty_day(spark):
    tx = raw(spark, "raw_transactions", [tx_row(1, 0, "2024-01-01 10:00:00")])
    fct = FX.fct_transactions(S.stg_transactions(tx))
    cal = D.dim_date(spark, "2024-01-01", "2024-01-02")
    rows = R.transaction_trends(cal, fct).collect()
    empty = rows[1]
    assert (empty.total_transactions, empty.active_accounts, empty.total_volume) == (1, 0, None)
    fixed = R.transaction_trends(cal, fct, corrected=True).collect()[1]
    assert (fixed.total_transactions, fixed.total_volume, fixed.fraud_rate_percent) == (0, 0.0, None)


def test_no_mart_carries_pin_code(spark):
    tx = raw(spark, "raw_transactions", [tx_row(1, 0, "2024-06-01 10:00:00")])
    assert "pin_code" not in FX.fct_transactions(S.stg_transactions(tx)).columns
