"""The model graph: raw tables to staging, dimensions, facts and reports.

:class:`Models` wires the model functions together for one set of raw tables,
one ``as_of`` date and one audit timestamp. Each property is a lazy
DataFrame built once per instance; nothing runs until an action. A report
pulls in only the models it depends on, and Catalyst prunes the columns
each one does not read.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import as_date, as_run_ts
from ..sources.raw import RawTables
from . import dimensions as D
from . import facts as FX
from . import reports as R
from . import staging as S

MODEL_NAMES = [
    "stg_branches", "stg_customers", "stg_accounts", "stg_cards", "stg_loans", "stg_transactions",
    "dim_date", "dim_branches", "dim_accounts", "dim_customers", "dim_cards", "dim_loans",
    "fct_transactions", "fct_fraud_events", "fct_customer_daily_summary",
    "fct_daily_account_balance", "fct_loan_payments", "fct_card_transactions",
    "fraud_detection_report", "customer_segmentation", "credit_risk_assessment",
    "account_health_dashboard", "branch_performance", "loan_portfolio_analysis",
    "transaction_trends", "network_performance_analysis",
]


class Models:
    """Lazy DataFrames of every warehouse model over one set of raw tables."""

    def __init__(
        self,
        raw: RawTables,
        as_of: dt.date | str | None = None,
        run_ts: dt.datetime | str | None = None,
        calendar: tuple[str, str] = ("2024-01-01", "2024-12-31"),
        transactions: DataFrame | None = None,
        fact: DataFrame | None = None,
        sent: DataFrame | None = None,
    ):
        """``transactions`` replaces the raw ones. ``fact`` is a stored transaction
        fact that the other facts and the reports then read. ``sent`` holds the staged
        transactions that the activity columns of the dimensions are taken from."""
        self.raw = raw
        self.spark = raw.spark
        self.as_of = as_date(as_of)
        self.run_ts = as_run_ts(run_ts, self.as_of)
        self.calendar = calendar
        self._transactions = transactions if transactions is not None else raw.transactions
        self._fact = fact
        self._sent = sent

    def _kw(self):
        return {"as_of": self.as_of, "run_ts": self.run_ts}

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    # staging
    @cached_property
    def stg_branches(self) -> DataFrame:
        return S.stg_branches(self.raw.branches, **self._kw())

    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stg_customers(self.raw.customers, **self._kw())

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return S.stg_accounts(self.raw.accounts, **self._kw())

    @cached_property
    def stg_cards(self) -> DataFrame:
        return S.stg_cards(self.raw.cards, **self._kw())

    @cached_property
    def stg_loans(self) -> DataFrame:
        return S.stg_loans(self.raw.loans, **self._kw())

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return S.stg_transactions(self._transactions, **self._kw())

    @cached_property
    def fct_recent(self) -> DataFrame:
        """The transaction fact for the 30 days before ``as_of`` only.

        Repeated deliveries are copies, so the date filter can run before
        the de-duplication; written on the raw ``timestamp`` column it
        reaches the Parquet scan and skips row groups outside the window.
        """
        from ..functions import ts_lit

        if self._fact is not None:
            return self._fact
        since = dt.datetime.combine(self.as_of - dt.timedelta(days=30), dt.time())
        recent = self._transactions.filter(F.col("timestamp") >= ts_lit(since))
        return FX.fct_transactions(S.stg_transactions(recent, **self._kw()), **self._kw())

    def _fct_where(self, condition: Column, **dealt) -> DataFrame:
        """The transaction fact for raw rows that meet ``condition``.

        Repeated deliveries are copies, so they meet it together and the filter
        can run at the scan, before the rows are shuffled to be de-duplicated.
        ``dealt`` may say how, as in :func:`.staging.stg_transactions`.
        """
        if self._fact is not None:
            return self._fact.filter(condition)
        return FX.fct_transactions(S.stg_transactions(self._transactions.filter(condition), **dealt, **self._kw()), **self._kw())

    @cached_property
    def fct_customer_daily_summary_recent(self) -> DataFrame:
        """Customer daily summary rows of the 30-day window, from :attr:`fct_recent`."""
        return FX.fct_customer_daily_summary(self.fct_recent, self.stg_accounts, self.stg_customers, **self._kw())

    @cached_property
    def hot_senders(self) -> DataFrame:
        """Sending accounts holding over 1% of the raw rows, from a one-column
        scan; used only to spread those accounts' rows in joins."""
        from ..operators.joins import hot_keys

        return hot_keys(self._transactions.select("sender_account_id"), "sender_account_id")

    @cached_property
    def sent_counts(self) -> DataFrame:
        """Raw rows per sending account, repeats included; used only to size tasks."""
        return self._transactions.groupBy(F.col("sender_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("_rows"))

    @cached_property
    def sent_transactions(self) -> DataFrame:
        return self._sent if self._sent is not None else self.stg_transactions

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_branches(self) -> DataFrame:
        return D.dim_branches(self.stg_branches, self.stg_accounts, **self._kw())

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return D.dim_accounts(self.stg_accounts, self.sent_transactions, **self._kw())

    @cached_property
    def dim_customers(self) -> DataFrame:
        return D.dim_customers(self.stg_customers, self.stg_accounts, self.sent_transactions, **self._kw())

    @cached_property
    def dim_cards(self) -> DataFrame:
        return D.dim_cards(self.stg_cards, **self._kw())

    @cached_property
    def dim_loans(self) -> DataFrame:
        return D.dim_loans(self.stg_loans, **self._kw())

    # facts
    @cached_property
    def fct_transactions(self) -> DataFrame:
        return self._fact if self._fact is not None else FX.fct_transactions(self.stg_transactions, **self._kw())

    @cached_property
    def fct_fraud_events(self) -> DataFrame:
        return FX.fct_fraud_events(
            self._fct_where(F.col("fraud_flag")), self.stg_accounts, self.stg_customers,
            hot_senders=self.hot_senders, **self._kw()
        )

    @cached_property
    def fct_customer_daily_summary(self) -> DataFrame:
        return FX.fct_customer_daily_summary(self.fct_transactions, self.stg_accounts, self.stg_customers, **self._kw())

    @cached_property
    def transaction_dates(self) -> DataFrame:
        """Distinct transaction dates (any status) from a one-column raw scan."""
        if self._fact is not None:
            return self._fact.select("transaction_date").distinct()
        return self._transactions.select(F.to_date("timestamp").alias("transaction_date")).distinct()

    def _daily_account_balance(self, corrected: bool) -> DataFrame:
        """Completed transactions are dealt out by sender and day, so that their daily sums
        need no shuffle of their own and a busy sender's rows are spread over its days."""
        tasks = FX.calendar_tasks(self.stg_accounts)
        completed = self._fct_where(
            F.col("transaction_status") == "Completed", dealt_by=["sender_account_id", "transaction_date"], tasks=tasks
        )
        return FX.fct_daily_account_balance(
            completed, self.stg_accounts, corrected, dates=self.transaction_dates, tasks=tasks, **self._kw()
        )

    @cached_property
    def fct_daily_account_balance(self) -> DataFrame:
        return self._daily_account_balance(corrected=False)

    @cached_property
    def fct_daily_account_balance_corrected(self) -> DataFrame:
        return self._daily_account_balance(corrected=True)

    @cached_property
    def _payment_transactions(self) -> DataFrame:
        return self._fct_where(F.col("transaction_type").isin(*FX.PAYMENT_TYPES))

    @cached_property
    def fct_loan_payments(self) -> DataFrame:
        return FX.fct_loan_payments(
            self.dim_loans, self.stg_accounts, self._payment_transactions, sent=self.sent_counts, **self._kw()
        )

    @cached_property
    def loans_and_payments(self) -> tuple[DataFrame, DataFrame]:
        """The two sides that :attr:`fct_loan_payments` pairs."""
        return FX.loans_and_payments(self.dim_loans, self.stg_accounts, self._payment_transactions)

    @cached_property
    def fct_card_transactions(self) -> DataFrame:
        return FX.fct_card_transactions(
            self.dim_cards, self.stg_accounts,
            self._fct_where(S.device_category(F.col("device_used")).isin(*FX.CARD_CHANNELS)),
            sent=self.sent_counts, **self._kw()
        )

    # reports
    @cached_property
    def fraud_detection_report(self) -> DataFrame:
        return R.fraud_detection_report(self.fct_fraud_events, self.stg_customers, self.as_of)

    @cached_property
    def customer_segmentation(self) -> DataFrame:
        return R.customer_segmentation(self.dim_customers, self.fct_customer_daily_summary_recent, self.as_of)

    @cached_property
    def credit_risk_assessment(self) -> DataFrame:
        return R.credit_risk_assessment(self.dim_customers, self.dim_loans, self.dim_cards)

    @cached_property
    def credit_risk_assessment_corrected(self) -> DataFrame:
        return R.credit_risk_assessment(self.dim_customers, self.dim_loans, self.dim_cards, corrected=True)

    @cached_property
    def account_health_dashboard(self) -> DataFrame:
        return R.account_health_dashboard(self.dim_accounts, self.stg_customers, self.as_of)

    @cached_property
    def account_health_dashboard_corrected(self) -> DataFrame:
        return R.account_health_dashboard(self.dim_accounts, self.stg_customers, self.as_of, corrected=True)

    @cached_property
    def branch_performance(self) -> DataFrame:
        return R.branch_performance(self.dim_branches, self.stg_accounts, self.fct_recent, self.as_of)

    @cached_property
    def loan_portfolio_analysis(self) -> DataFrame:
        return R.loan_portfolio_analysis(self.dim_loans)

    @cached_property
    def transaction_trends(self) -> DataFrame:
        return R.transaction_trends(self.dim_date, self.fct_transactions)

    @cached_property
    def transaction_trends_corrected(self) -> DataFrame:
        return R.transaction_trends(self.dim_date, self.fct_transactions, corrected=True)

    @cached_property
    def network_performance_analysis(self) -> DataFrame:
        return R.network_performance_analysis(self.fct_transactions)
