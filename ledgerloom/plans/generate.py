"""Distributed generation of the raw banking tables.

Every table is ``spark.range(rows)`` with one column expression per field, so
generation is a map-only Spark job that scales with the number of tasks.
Each value is drawn from ``xxhash64(seed, table, column, row id)``: the same
seed gives the same rows for any partition count (``rand(seed)`` would not),
and a foreign key is a uniform draw over the parent's ids, so it always
resolves. Draws are integer arithmetic on the hash: uniform choices, weighted
choices against cumulative weights, integer and cent ranges, and timestamps
stepped by days or minutes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ts_lit
from ..operators import quality as Q

# Value lists and weights of the generated banking tables.
CITIES = [
    "New York", "Los Angeles", "Chicago", "Houston", "Phoenix", "Philadelphia", "San Antonio", "San Diego",
    "Dallas", "San Jose", "Austin", "Jacksonville", "Fort Worth", "Columbus", "Charlotte", "San Francisco",
    "Indianapolis", "Seattle", "Denver", "Boston",
]
STATES = ["NY", "CA", "TX", "FL", "IL", "PA", "OH", "GA", "NC", "MI"]
BRANCH_TYPES = [("Main Branch", 40), ("Regional Branch", 35), ("ATM Only", 15), ("Mobile Branch", 10)]
SEGMENTS = [("Retail", 60), ("Premium", 25), ("Business", 10), ("VIP", 5)]
RISK_PROFILES = [("Low", 70), ("Medium", 25), ("High", 5)]
EMPLOYMENT = [("Employed", 60), ("Self-Employed", 15), ("Retired", 10), ("Student", 10), ("Unemployed", 5)]
ACTIVE_FLAG = [(True, 95), (False, 5)]
ACCOUNT_TYPES = [("Checking", 35), ("Savings", 30), ("Money Market", 10), ("Credit Card", 15), ("Loan", 10)]
ACCOUNT_STATUSES = [("Active", 85), ("Dormant", 8), ("Closed", 5), ("Frozen", 2)]
CURRENCIES = [("USD", 85), ("EUR", 8), ("GBP", 4), ("CAD", 3)]
TRANSACTION_TYPES = [
    ("Transfer", 20), ("Deposit", 15), ("Withdrawal", 10), ("Payment", 12), ("ATM Withdrawal", 8),
    ("Online Purchase", 10), ("Bill Payment", 8), ("Mobile Payment", 7), ("Wire Transfer", 5), ("Direct Debit", 5),
]
TRANSACTION_STATUSES = [("Completed", 88), ("Pending", 8), ("Failed", 3), ("Cancelled", 1)]
FRAUD_FLAG = [(False, 97), (True, 3)]
DEVICES = [
    ("Mobile App - iOS", 25), ("Mobile App - Android", 25), ("Web Browser - Chrome", 15),
    ("Web Browser - Safari", 10), ("ATM", 10), ("POS Terminal", 10), ("Branch Terminal", 5),
]
SLICES = ["Slice-001", "Slice-002", "Slice-003", "Slice-004", "Slice-005"]
CARD_TYPES = [("Debit", 50), ("Credit", 35), ("Prepaid", 15)]
CARD_NETWORKS = [("Visa", 40), ("Mastercard", 35), ("American Express", 15), ("Discover", 10)]
CARD_STATUSES = [("Active", 85), ("Blocked", 8), ("Expired", 5), ("Lost", 2)]
LOAN_TYPES = [("Personal", 30), ("Mortgage", 25), ("Auto", 25), ("Student", 12), ("Business", 8)]
TERMS = [(12, 5), (24, 10), (36, 15), (60, 20), (120, 15), (180, 15), (240, 10), (360, 10)]
LOAN_STATUSES = [("Active", 70), ("Paid Off", 20), ("Defaulted", 5), ("In Arrears", 5)]
DEVICE_COUNTRIES = [
    ("CN", 1300), ("US", 365), ("FR", 67), ("CA", 38), ("IN", 1300), ("JM", 3), ("IE", 7), ("PK", 212), ("GB", 67),
    ("IL", 9), ("AU", 25), ("SG", 6), ("ES", 47), ("GE", 83), ("MX", 126), ("ET", 109), ("SA", 58), ("LB", 8),
    ("NL", 17),
]
DEVICE_EVENT_TYPES = ["activation", "deactivation", "plan change", "telecoms activity", "internet activity", "device error"]

# Our own invented vocabulary for names, e-mail domains, device makers and model lines.
SYLLABLES = ["ra", "lo", "zel", "tan", "mer", "quin", "val", "dor", "xa", "fen", "gal", "hol", "ler", "kor", "bel", "yor"]
MAIL_DOMAINS = ["mail.test", "inbox.test", "post.test", "corp.test"]
MAKERS = ["Arvex", "Boltra", "Cindel", "Dovran", "Estir"]
MODEL_LINES = ["Nova", "Pulse", "Core", "Edge", "Flux"]


# Labels as text with their weights, by table and column.
Weights = dict[tuple[str, str], list[tuple[str, int]]]


class Draws:
    """Hash-based draws for one table and seed."""

    def __init__(self, seed: int, table: str, weights: Weights | None = None, key: str = "id"):
        self.seed, self.table, self.weights, self.key = seed, table, weights or {}, key

    def h(self, column: str, key: Column | None = None) -> Column:
        """A non-negative 62-bit draw for ``column`` of the current row (or of ``key``)."""
        k = F.col(self.key) if key is None else key
        return F.pmod(F.xxhash64(F.lit(self.seed), F.lit(self.table), F.lit(column), k), F.lit(1 << 62))

    def int_range(self, column: str, lo: int, hi: int, key: Column | None = None) -> Column:
        return (F.lit(lo) + F.pmod(self.h(column, key), F.lit(hi - lo + 1))).cast("long")

    def money(self, column: str, lo: float, hi: float, places: int = 2) -> Column:
        scale = 10 ** places
        return (self.int_range(column, round(lo * scale), round(hi * scale)) / F.lit(float(scale))).cast("double")

    def choice(self, column: str, values: Sequence, key: Column | None = None) -> Column:
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, (F.pmod(self.h(column, key), F.lit(len(values))) + 1).cast("int"))

    def weighted(self, column: str, pairs: Sequence[tuple], key: Column | None = None) -> Column:
        """A label of ``pairs``, or of the given weights for this column, which hold labels as text."""
        if stated := self.weights.get((self.table, column)):
            kind = type(pairs[0][0])
            pairs = [(label == "true" if kind is bool else kind(label), weight) for label, weight in stated]
        total = sum(w for _, w in pairs)
        draw = F.pmod(self.h(column, key), F.lit(total))
        expr, cum = None, 0
        for value, weight in pairs[:-1]:
            cum += weight
            expr = F.when(draw < cum, F.lit(value)) if expr is None else expr.when(draw < cum, F.lit(value))
        last = F.lit(pairs[-1][0])
        return last if expr is None else expr.otherwise(last)

    def chance(self, column: str, percent: float) -> Column:
        return F.pmod(self.h(column), F.lit(10000)) < F.lit(int(round(percent * 100)))

    def day(self, column: str, start: dt.date, end: dt.date) -> Column:
        days = (end - start).days
        return F.timestamp_add("DAY", self.int_range(column, 0, days), ts_lit(dt.datetime.combine(start, dt.time())))

    def minute(self, column: str, start: dt.datetime, end: dt.datetime) -> Column:
        minutes = int((end - start).total_seconds() // 60)
        return F.timestamp_add("MINUTE", self.int_range(column, 0, minutes), ts_lit(start))

    def digits(self, column: str, count: int) -> Column:
        return F.lpad(self.int_range(column, 0, 10 ** count - 1).cast("string"), count, "0")

    def word(self, column: str) -> Column:
        first = self.choice(column + "_a", SYLLABLES)
        second = self.choice(column + "_b", SYLLABLES)
        return F.concat(F.upper(F.substring(first, 1, 1)), F.substring(first, 2, 10), second)


def _rows(spark: SparkSession, rows: int, partitions: int | None) -> DataFrame:
    """Row ids split over ``partitions`` tasks, by default the cluster's cores."""
    count = partitions or spark.sparkContext.defaultParallelism
    return spark.range(0, rows, 1, numPartitions=max(1, count))


def generate_branches(
    spark: SparkSession, rows: int = 50, seed: int = 42, partitions: int | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    d = Draws(seed, "raw_branches", weights)
    return _rows(spark, rows, partitions).select(
        F.col("id"),
        F.format_string("BR%05d", F.col("id")).alias("branch_code"),
        F.concat_ws(" ", d.word("name1"), d.word("name2"), F.lit("Branch")).alias("branch_name"),
        d.choice("city", CITIES).alias("city"),
        d.choice("state", STATES).alias("state"),
        d.weighted("branch_type", BRANCH_TYPES).alias("branch_type"),
        d.money("latitude", 25, 48, 6).alias("latitude"),
        d.money("longitude", -125, -65, 6).alias("longitude"),
    )


def generate_customers(
    spark: SparkSession, rows: int = 5000, branches: int = 50, seed: int = 42, partitions: int | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    d = Draws(seed, "raw_customers", weights)
    first, last = d.word("first_name"), d.word("last_name")
    return _rows(spark, rows, partitions).select(
        F.col("id"),
        F.format_string("CUST%08d", F.col("id")).alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.col("id").cast("string"), F.lit("@"),
                 d.choice("domain", MAIL_DOMAINS)).alias("email"),
        F.concat_ws("-", F.lit("+1"), d.digits("p1", 3), d.digits("p2", 3), d.digits("p3", 4)).alias("phone"),
        d.day("date_of_birth", dt.date(1950, 1, 1), dt.date(2005, 12, 31)).alias("date_of_birth"),
        d.day("registration_date", dt.date(2015, 1, 1), dt.date(2024, 12, 31)).alias("registration_date"),
        d.weighted("customer_segment", SEGMENTS).alias("customer_segment"),
        d.weighted("risk_profile", RISK_PROFILES).alias("risk_profile"),
        d.int_range("credit_score", 300, 850).cast("int").alias("credit_score"),
        d.money("annual_income", 15000, 500000).alias("annual_income"),
        d.weighted("employment_status", EMPLOYMENT).alias("employment_status"),
        d.int_range("branch_id", 0, branches - 1).alias("branch_id"),
        d.weighted("is_active", ACTIVE_FLAG).alias("is_active"),
    )


def generate_accounts(
    spark: SparkSession, rows: int = 8000, customers: int = 5000, branches: int = 50, seed: int = 42, partitions: int | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    d = Draws(seed, "raw_accounts", weights)
    account_type = d.weighted("account_type", ACCOUNT_TYPES)
    base = _rows(spark, rows, partitions).select(
        F.col("id"),
        F.format_string("ACC%010d", F.col("id")).alias("account_id"),
        d.int_range("customer_id", 0, customers - 1).alias("customer_id"),
        account_type.alias("account_type"),
        d.weighted("account_status", ACCOUNT_STATUSES).alias("account_status"),
        d.weighted("currency", CURRENCIES).alias("currency"),
        d.money("balance", -5000, 250000).alias("balance"),
        d.money("overdraft", 0, 5000).alias("_overdraft"),
        d.money("interest_rate", 0.01, 5.5).alias("interest_rate"),
        d.day("opening_date", dt.date(2015, 1, 1), dt.date(2024, 12, 31)).alias("opening_date"),
        d.int_range("branch_id", 0, branches - 1).alias("branch_id"),
    )
    overdraft = F.when(F.col("account_type") == "Checking", F.col("_overdraft")).otherwise(F.lit(0.0))
    return base.select(
        "id", "account_id", "customer_id", "account_type", "account_status", "currency", "balance",
        overdraft.alias("overdraft_limit"), "interest_rate", "opening_date", "branch_id",
    )


CASH_TYPES = ["Deposit", "Withdrawal", "ATM Withdrawal"]


def generate_transactions(
    spark: SparkSession, rows: int = 50000, accounts: int = 8000, seed: int = 42, partitions: int | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    d = Draws(seed, "raw_transactions", weights)
    tx_type = d.weighted("transaction_type", TRANSACTION_TYPES)
    base = _rows(spark, rows, partitions).select(
        F.col("id"),
        F.format_string("TXN%012d", F.col("id")).alias("transaction_id"),
        d.int_range("sender", 0, accounts - 1).alias("sender_account_id"),
        d.int_range("receiver", 0, accounts - 1).alias("_receiver"),
        d.money("amount", 0.01, 50000).alias("transaction_amount"),
        tx_type.alias("transaction_type"),
        d.minute("timestamp", dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31, 23, 59)).alias("timestamp"),
        d.weighted("transaction_status", TRANSACTION_STATUSES).alias("_status"),
        d.weighted("fraud_flag", FRAUD_FLAG).alias("_fraud"),
        d.weighted("device_used", DEVICES).alias("device_used"),
        d.weighted("network_slice_id", [(name, 1) for name in SLICES]).alias("network_slice_id"),
        d.int_range("latency", 10, 500).cast("int").alias("latency_ms"),
        d.int_range("bandwidth", 10, 1000).cast("int").alias("slice_bandwidth_mbps"),
        d.int_range("pin", 1000, 9999).cast("int").alias("pin_code"),
        d.money("lat", 25, 48, 6).alias("_lat"),
        d.money("lon", -125, -65, 6).alias("_lon"),
        d.chance("fraud_override", 15).alias("_fraud_hit"),
        d.chance("fail_override", 70).alias("_fail_hit"),
    )
    suspicious = (F.col("transaction_amount") > 10000) & F.col("transaction_type").isin("Wire Transfer", "Online Purchase")
    fraud = F.col("_fraud") | (suspicious & F.col("_fraud_hit"))
    status = F.when(fraud & F.col("_fail_hit"), F.lit("Failed")).otherwise(F.col("_status"))
    return base.select(
        "id", "transaction_id", "sender_account_id",
        F.when(F.col("transaction_type").isin(*CASH_TYPES), F.lit(None).cast("long")).otherwise(F.col("_receiver")).alias("receiver_account_id"),
        "transaction_amount", "transaction_type", "timestamp",
        status.alias("transaction_status"), fraud.alias("fraud_flag"),
        "device_used", "network_slice_id", "latency_ms", "slice_bandwidth_mbps", "pin_code",
        F.concat_ws(",", F.col("_lat").cast("string"), F.col("_lon").cast("string")).alias("geolocation"),
    )


def generate_cards(
    spark: SparkSession, rows: int = 6000, accounts: int = 8000, customers: int = 5000, seed: int = 42, partitions: int | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    d = Draws(seed, "raw_cards", weights)
    base = _rows(spark, rows, partitions).select(
        F.col("id"),
        F.concat_ws("-", d.digits("g1", 4), d.digits("g2", 4), d.digits("g3", 4), d.digits("g4", 4)).alias("card_number"),
        d.int_range("account_id", 0, accounts - 1).alias("account_id"),
        d.int_range("customer_id", 0, customers - 1).alias("customer_id"),
        d.weighted("card_type", CARD_TYPES).alias("card_type"),
        d.weighted("card_network", CARD_NETWORKS).alias("card_network"),
        d.weighted("card_status", CARD_STATUSES).alias("card_status"),
        d.day("issue_date", dt.date(2020, 1, 1), dt.date(2024, 12, 31)).alias("issue_date"),
        d.day("expiry_date", dt.date(2025, 1, 1), dt.date(2029, 12, 31)).alias("expiry_date"),
        d.money("limit", 500, 50000).alias("_limit"),
        d.money("available", 0, 50000).alias("_available"),
    )
    credit = F.col("card_type") == "Credit"
    limit = F.when(credit, F.col("_limit")).otherwise(F.lit(0.0))
    available = F.when(credit, F.least(F.col("_available"), F.col("_limit"))).otherwise(F.lit(0.0))
    return base.select(
        "id", "card_number", "account_id", "customer_id", "card_type", "card_network", "card_status",
        "issue_date", "expiry_date", limit.alias("credit_limit"), available.alias("available_credit"),
    )


def generate_loans(
    spark: SparkSession, rows: int = 2000, customers: int = 5000, accounts: int = 8000, seed: int = 42, partitions: int | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    d = Draws(seed, "raw_loans", weights)
    base = _rows(spark, rows, partitions).select(
        F.col("id"),
        F.format_string("LOAN%08d", F.col("id")).alias("loan_id"),
        d.int_range("customer_id", 0, customers - 1).alias("customer_id"),
        d.int_range("account_id", 0, accounts - 1).alias("account_id"),
        d.weighted("loan_type", LOAN_TYPES).alias("loan_type"),
        d.money("amount", 5000, 500000).alias("loan_amount"),
        d.money("balance", 0, 500000).alias("_balance"),
        d.money("rate", 2.5, 18.5).alias("interest_rate"),
        d.weighted("term_months", TERMS).cast("int").alias("term_months"),
        d.money("payment", 100, 5000).alias("monthly_payment"),
        d.day("start_date", dt.date(2020, 1, 1), dt.date(2024, 12, 31)).alias("start_date"),
        d.weighted("loan_status", LOAN_STATUSES).alias("loan_status"),
    )
    balance = F.when(F.col("_balance") > F.col("loan_amount"), F.col("loan_amount") * 0.6).otherwise(F.col("_balance"))
    return base.select(
        "id", "loan_id", "customer_id", "account_id", "loan_type", "loan_amount", balance.alias("outstanding_balance"),
        "interest_rate", "term_months", "monthly_payment", "start_date", "loan_status",
    )


def generate_device_events(
    spark: SparkSession, rows: int = 2000, devices: int = 1000, seed: int = 42, partitions: int | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    """Device events from a pool of devices; country, maker and model are drawn
    from the device, not the event, so they are fixed per device."""
    d = Draws(seed, "device_events", weights)
    device = d.int_range("device", 0, devices - 1)
    base = _rows(spark, rows, partitions).withColumn("_device", device)
    dev = F.col("_device")
    maker_index = F.pmod(d.h("maker", dev), F.lit(len(MAKERS)))
    return base.select(
        F.col("id"),
        F.format_string("0x%013x", F.lit(0x1000000000000) + dev).alias("device_id"),
        d.weighted("country", DEVICE_COUNTRIES, dev).alias("country"),
        F.element_at(F.array(*[F.lit(m) for m in MAKERS]), (maker_index + 1).cast("int")).alias("manufacturer"),
        F.concat(
            F.element_at(F.array(*[F.lit(m) for m in MODEL_LINES]), (maker_index + 1).cast("int")),
            F.lit("#"),
            d.int_range("model_n", 1, 11, dev).cast("string"),
        ).alias("model_line"),
        d.weighted("event_type", [(name, 1) for name in DEVICE_EVENT_TYPES]).alias("event_type"),
        d.minute("event_ts", dt.datetime(2020, 1, 1, 1, 0), dt.datetime(2020, 12, 31, 23, 59)).alias("event_ts"),
    )


def generate_all(
    spark: SparkSession,
    transactions: int = 50000,
    seed: int = 42,
    partitions: int | None = None,
    branches: int = 50,
    customers: int | None = None,
    accounts: int | None = None,
    cards: int | None = None,
    loans: int | None = None,
    device_events: int = 2000,
    weights: Weights | None = None,
) -> dict[str, DataFrame]:
    """All raw tables at sizes proportional to the transaction count."""
    customers = customers or max(1, transactions // 10)
    accounts = accounts or max(1, transactions * 4 // 25)
    cards = cards or max(1, transactions * 3 // 25)
    loans = loans or max(1, transactions // 25)
    return {
        "raw_branches": generate_branches(spark, branches, seed, partitions, weights),
        "raw_customers": generate_customers(spark, customers, branches, seed, partitions, weights),
        "raw_accounts": generate_accounts(spark, accounts, customers, branches, seed, partitions, weights),
        "raw_cards": generate_cards(spark, cards, accounts, customers, seed, partitions, weights),
        "raw_loans": generate_loans(spark, loans, customers, accounts, seed, partitions, weights),
        "raw_transactions": generate_transactions(spark, transactions, accounts, seed, partitions, weights),
        "device_events": generate_device_events(spark, device_events, max(1, device_events // 2), seed, partitions, weights),
    }


def measured_labels(tables: dict[str, DataFrame], weights: Weights) -> DataFrame:
    """``table_name, column_name, label, n``: how often each weighted label was drawn.

    Statuses are counted where no fraud could change them, fraud flags where the
    amount could not, and countries once per device.
    """
    unchanged = {
        "transaction_status": ~F.col("fraud_flag"),
        "fraud_flag": F.col("transaction_amount") <= 10000,
    }
    parts = []
    for table in dict.fromkeys(table for table, _ in weights):
        columns = [column for name, column in weights if name == table]
        cells = tables[table].select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.when(unchanged.get(c, F.lit(True)), F.col(c).cast("string")).alias("label"))
            for c in columns if c != "country"
        ])))
        if "country" in columns:
            per_device = tables[table].groupBy("device_id").agg(F.min("country").alias("label"))
            cells = cells.unionByName(per_device.select(F.lit("country").alias("column_name"), "label"))
        counts = cells.filter(F.col("label").isNotNull()).groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.select(F.lit(table).alias("table_name"), "column_name", "label", "n"))
    return reduce(DataFrame.unionByName, parts)


def check_generated_tables(tables: dict[str, DataFrame], weights: Weights) -> DataFrame:
    """Each stated label with its expected and its observed share, and the
    table's rows and rule violations."""
    spark = tables["raw_branches"].sparkSession
    stated = spark.createDataFrame(
        [(table, column, label, 100 * weight / sum(w for _, w in pairs))
         for (table, column), pairs in weights.items() for label, weight in pairs],
        "table_name string, column_name string, label string, expected_percent double",
    )
    sizes = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(name).alias("table_name"), "table_rows")
        for name, df in tables.items()
    ])
    orphans = Q.referential_integrity_check(tables).select(F.col("child_table").alias("table_name"), F.col("orphan_rows").alias("n"))
    broken = Q.rule_violations(tables).select("table_name", F.col("violations").alias("n")).unionByName(orphans)
    broken = broken.groupBy("table_name").agg(F.sum("n").alias("broken"))
    found = measured_labels(tables, weights)
    measured = found.groupBy("table_name", "column_name").agg(F.sum("n").alias("measured_rows"))
    return (
        stated.join(sizes, "table_name").join(broken, "table_name", "left")
        .join(measured, ["table_name", "column_name"], "left").join(found, ["table_name", "column_name", "label"], "left")
        .select(
            "table_name", "column_name", "label", "table_rows", F.coalesce("broken", F.lit(0)).alias("rule_violations"),
            "expected_percent", F.coalesce("measured_rows", F.lit(0)).alias("measured_rows"),
            (F.coalesce("n", F.lit(0)) * 100.0 / F.col("measured_rows")).alias("observed_percent"),
        )
    )
