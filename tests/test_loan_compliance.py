from __future__ import annotations

import datetime as dt

from ledgerloom.plans import analyst as A
from ledgerloom.plans import facts as FX
from pyspark.sql import functions as F

DAY = dt.date(2024, 5, 1)
LOANS = "loan_key long, customer_id long, account_id long, monthly_payment double, outstanding_balance double"
PAYMENTS = "account_id long, transaction_key long, transaction_date date, payment_amount double"


def _graded_pairs(loans, payments):
    """The same sums by way of every pair of a loan and a payment."""
    pairs = loans.join(payments, "account_id", "left").withColumn(
        "status", FX.payment_status(F.col("payment_amount"), F.col("monthly_payment"))
    )
    rows = pairs.groupBy("loan_key").agg(
        F.count("*"), *[F.count(F.when(F.col("status") == s, 1)) for s in ("On Time", "Partial Payment", "Missed Payment")],
        F.coalesce(F.sum("payment_amount"), F.lit(0.0)), F.max("transaction_date"),
    )
    return sorted(tuple(r) for r in rows.collect())


def _compliance(loans, payments, band_rows):
    out = A.loan_payment_compliance(loans, payments, band_rows).select(
        "loan_key", "payment_rows", "on_time_count", "partial_count", "missed_count", "total_paid", "last_payment_date"
    )
    return sorted(tuple(r) for r in out.collect())


def test_payments_are_counted_across_amount_bands(spark):
    amounts = [None, -5.0, 0.0, 10.0, 10.0, 20.0, 30.0, 30.0, 30.0, 45.0, 99.0, float(2**40)]
    payments = spark.createDataFrame(
        [(a, 100 * a + i, DAY + dt.timedelta(i), v) for a in (1, 2) for i, v in enumerate(amounts[: 12 // a])], PAYMENTS
    )
    monthly = [None, -5.0, -1.0, 0.0, 10.0, 25.0, 30.0, 100.0, 1e15]
    loans = spark.createDataFrame([(10 * a + i, a, a, m, 1.0) for a in (1, 2, 3) for i, m in enumerate(monthly)], LOANS)
    expected = _graded_pairs(loans, payments)
    assert _compliance(loans, payments, 2) == expected
    assert _compliance(loans, payments, 1000) == expected


def test_loans_and_payments_of_one_account_are_not_paired(spark):
    # 200,000 loans and as many payments would make 40 billion pairs.
    n = 200_000
    loans = spark.range(n).selectExpr("id AS loan_key", "id AS customer_id", "1L AS account_id", "double(id) AS monthly_payment", "1D AS outstanding_balance")
    payments = spark.range(n).selectExpr("1L AS account_id", "id AS transaction_key", "date'2024-05-01' AS transaction_date", "double(id) AS payment_amount")
    out = A.loan_payment_compliance(loans, payments, 20_000)
    assert out.filter(F.col("on_time_count") != n - F.col("loan_key")).count() == 0
    assert out.agg(F.sum("payment_rows")).first()[0] == n * n
