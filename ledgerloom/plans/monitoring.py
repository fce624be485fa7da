"""Watching money and accounts over time: impossible travel, round trips,
loan repayment forecasts and the history of changed transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import as_date, date_lit
from ..operators.dedupe import distinct_by_key
from ..sources.store import Stage

EARTH_RADIUS_KM = 6371.0
MAX_ROUND_TRIP = dt.timedelta(days=30)
OPEN_LOAN_STATUSES = ["Active", "In Arrears"]


# Impossible travel ------------------------------------------------------------------------

def _coordinate(geolocation: Column, index: int) -> Column:
    return F.get(F.split(F.regexp_replace(geolocation, r"\s", ""), ","), F.lit(index)).try_cast("double")


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two positions with fields ``lat`` and ``lon``."""
    half = F.pow(F.sin(F.radians(b["lat"] - a["lat"]) / 2), 2) + F.cos(F.radians(a["lat"])) * F.cos(
        F.radians(b["lat"])
    ) * F.pow(F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def minutes_between(start: Column, end: Column) -> Column:
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double") / 60


def impossible_travel_alerts(transactions: DataFrame, max_kmh: float = 900.0) -> DataFrame:
    """Transactions that needed a speed of over ``max_kmh`` since the account's previous one.

    Transactions without a position are passed over. Each account's rows are
    ordered within a day, and the last row of its previous active day is joined
    to them. A very active account is so split by day, and no task sorts all of it.
    """
    placed = transactions.filter(F.col("geolocation").isNotNull()).select(
        "sender_account_id", F.to_date("timestamp").alias("day"), "fraud_flag",
        F.struct(
            F.col("timestamp").alias("at"), "id",
            _coordinate(F.col("geolocation"), 0).alias("lat"), _coordinate(F.col("geolocation"), 1).alias("lon"),
        ).alias("here"),
    )
    account = Window.partitionBy("sender_account_id").orderBy("day")
    # At most one row per account and calendar day; repeated deliveries don't change the maximum.
    before = placed.groupBy("sender_account_id", "day").agg(F.max("here").alias("last")).select(
        "sender_account_id", "day", F.lag("last").over(account).alias("earlier")
    )
    # One shuffle serves the removal of repeats, the order within the day and the join.
    rows = placed.withColumn("id", F.col("here.id")).repartition("sender_account_id", "day")
    rows = distinct_by_key(rows, "sender_account_id", "day", "id")
    in_day = Window.partitionBy("sender_account_id", "day").orderBy("here.at", "here.id")
    moves = (
        rows.withColumn("previous", F.lag("here").over(in_day))
        .join(before, ["sender_account_id", "day"])
        .withColumn("previous", F.coalesce("previous", "earlier"))
        .filter(F.col("previous").isNotNull())
        .select(
            "id", "sender_account_id", F.col("previous.id").alias("previous_id"),
            distance_km(F.col("previous"), F.col("here")).alias("distance_km"),
            minutes_between(F.col("previous.at"), F.col("here.at")).alias("minutes_between"), "fraud_flag",
        )
    )
    speed = F.when(F.col("minutes_between") > 0, F.col("distance_km") / F.col("minutes_between") * 60)
    too_fast = F.when(F.col("minutes_between") > 0, speed > max_kmh).otherwise(F.col("distance_km") > 0)
    return moves.filter(too_fast).select(
        "id", "sender_account_id", "previous_id", "distance_km", "minutes_between", speed.alias("speed_kmh"), "fraud_flag"
    )


# Round trips ------------------------------------------------------------------------------

def _three_account_cycles(pairs: DataFrame) -> DataFrame:
    """``a, b, c`` for accounts with transfers a to b, b to c and c to a, once per starting account.

    Each cycle is looked for from its account with the fewest partners, so a
    hub's many partners are never paired with each other.
    """
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("node"))
    degree = ends.groupBy("node").agg(F.count(F.lit(1)).alias("partners"))
    order = F.struct("partners", "node")
    ranked = pairs.join(degree.select(F.col("node").alias("src"), order.alias("from")), "src").join(
        degree.select(F.col("node").alias("dst"), order.alias("to")), "dst"
    )
    out = ranked.filter(F.col("from") < F.col("to")).select(F.col("src").alias("v"), F.col("dst").alias("x"))
    back = ranked.filter(F.col("from") > F.col("to")).select(F.col("dst").alias("v"), F.col("src").alias("y"))
    closing = pairs.select(F.col("src").alias("x"), F.col("dst").alias("y"))
    cycles = out.join(back, "v").filter(F.col("x") != F.col("y")).join(closing, ["x", "y"])

    def turn(a: str, b: str, c: str) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(c).alias("c"))

    return cycles.select(F.inline(F.array(turn("v", "x", "y"), turn("x", "y", "v"), turn("y", "v", "x"))))


def round_trip_transfers(transactions: DataFrame) -> DataFrame:
    """Money that is back at the account it left within 30 days, over one or two other accounts.

    Account cycles are found first, on distinct pairs of accounts; only then do
    single transfers meet, each joined on both of its accounts.
    """
    spark = transactions.sparkSession
    moved = transactions.filter(
        (F.col("transaction_status") == "Completed") & (F.col("receiver_account_id") != F.col("sender_account_id"))
    )
    transfers = Stage(spark, "transfers").keep(distinct_by_key(moved, "id").select(
        "id", F.col("sender_account_id").alias("src"), F.col("receiver_account_id").alias("dst"),
        F.col("timestamp").alias("at"), F.col("transaction_amount").alias("amount"),
    ))
    pairs = Stage(spark, "transfer-pairs").keep(transfers.select("src", "dst").distinct())

    def leg(n: int, src: str, dst: str) -> DataFrame:
        return transfers.select(
            F.col("src").alias(src), F.col("dst").alias(dst),
            F.struct("id", "at", "amount").alias(f"leg{n}"),
        )

    def follows(later: str, earlier: str) -> Column:
        return (F.col(f"{later}.at") > F.col(f"{earlier}.at")) & (F.col(f"{later}.at") <= F.col("leg1.at") + F.lit(MAX_ROUND_TRIP))

    def trips(legs: DataFrame, third: Column, last: str) -> DataFrame:
        return legs.select(
            F.col("leg1.id").alias("first_id"), F.col("leg2.id").alias("second_id"), third.alias("third_id"),
            F.col("a").alias("account_id"), F.col("leg1.at").alias("started_at"), F.col(f"{last}.at").alias("ended_at"),
            F.col("leg1.amount").alias("amount_out"), F.col(f"{last}.amount").alias("amount_back"),
        )

    direct = leg(1, "a", "b").join(leg(2, "b", "a"), ["a", "b"]).filter(follows("leg2", "leg1"))
    indirect = (
        _three_account_cycles(pairs)
        .join(leg(1, "a", "b"), ["a", "b"])
        .join(leg(2, "b", "c"), ["b", "c"]).filter(follows("leg2", "leg1"))
        .join(leg(3, "c", "a"), ["c", "a"]).filter(follows("leg3", "leg2"))
    )
    return trips(direct, F.lit(None).cast("long"), "leg2").unionByName(trips(indirect, F.col("leg3.id"), "leg3"))


# Loan repayment ---------------------------------------------------------------------------

def loan_repayment_forecast(loans: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Interest and payments that open loans bring in, per month and loan type.

    The balance before the k-th payment follows from the annuity formula, so
    every month of a loan is worked out on its own. The last due date pays
    whatever is left. A loan without a due date after ``as_of`` owes its balance
    at once, in a row without month.
    """
    today = date_lit(as_date(as_of))
    start = F.to_date("start_date")
    months = (F.year(today) - F.year(start)) * 12 + F.month(today) - F.month(start)
    due_this_month = F.add_months(start, months) > today
    first = F.greatest(F.when(due_this_month, months).otherwise(months + 1), F.lit(1))
    last = F.coalesce("term_months", F.lit(0))
    rate = F.coalesce("interest_rate", F.lit(0.0)) / 1200
    owing = loans.filter(F.col("loan_status").isin(*OPEN_LOAN_STATUSES) & (F.col("outstanding_balance") > 0)).select(
        "loan_type", start.alias("start"), F.col("outstanding_balance").alias("balance"), rate.alias("rate"),
        F.coalesce("monthly_payment", F.lit(0.0)).alias("payment"), first.alias("first"), last.alias("last"),
    )
    open_months = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))
    rows = owing.select("*", F.explode_outer(open_months).alias("n"))
    paid_before = (F.col("n") - F.col("first")).cast("double")
    growth = F.pow(1 + F.col("rate"), paid_before)
    payments_worth = F.when(F.col("rate") == 0, paid_before).otherwise((growth - 1) / F.col("rate"))
    rows = rows.withColumn("left", F.when(F.col("n").isNull(), F.col("balance")).otherwise(
        F.col("balance") * growth - F.col("payment") * payments_worth
    )).filter(F.col("left") > 0)
    interest = F.when(F.col("n").isNull(), F.lit(0.0)).otherwise(F.col("left") * F.col("rate"))
    whole = F.col("left") + interest
    paid = F.when(F.col("n") < F.col("last"), F.least("payment", whole)).otherwise(whole)
    due_month = F.trunc(F.add_months("start", F.col("n")), "month")
    return rows.groupBy(due_month.alias("due_month"), "loan_type").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(interest).alias("interest"), F.sum(paid).alias("payments")
    )


# Versions of transactions -----------------------------------------------------------------

def _digest(columns: list[str]) -> Column:
    """128 bits that stand for a row's values, so that stored rows need not be moved to be compared."""
    # Hashing passes over NULLs, so which columns are NULL is hashed as well.
    empty = F.array(*[F.col(c).isNull() for c in columns])
    return F.struct(F.xxhash64(*columns, empty).alias("first"), F.xxhash64(F.lit(1), empty, *columns).alias("second"))


def new_versions(history: DataFrame | None, delivery: DataFrame, number: int) -> DataFrame:
    """The versions of transactions that delivery ``number`` starts.

    ``history`` holds every version so far, with every column of a delivery,
    ``version`` and ``valid_from``. A row that differs from the latest version of its
    ``id`` in any column starts a new one; an unchanged one does not, so adding
    the latest delivery again changes nothing.
    """
    columns = delivery.columns
    rows = distinct_by_key(delivery, "id")
    if history is None:
        return rows.select("*", F.lit(1).alias("version"), F.lit(number).alias("valid_from"))
    known = history.select("id", _digest(columns).alias("old"), F.col("version").alias("old_version"))
    latest = Window.partitionBy("id").orderBy(F.desc("old_version"))
    return (
        rows.join(known, "id", "left")
        .withColumn("_rank", F.row_number().over(latest))
        .filter((F.col("_rank") == 1) & ~_digest(columns).eqNullSafe(F.col("old")))
        .select(*columns, (F.coalesce("old_version", F.lit(0)) + 1).alias("version"), F.lit(number).alias("valid_from"))
    )


def transaction_version_history(deliveries: list[DataFrame]) -> DataFrame:
    """Every version of each transaction over the deliveries, in their order.

    Each delivery adds the versions it starts to the stored history, and stored
    ones are never written again: a version ends where the next one of its ``id`` begins.
    """
    spark = deliveries[0].sparkSession
    history = None
    for number, delivery in enumerate(deliveries, 1):
        added = Stage(spark, "transaction-versions").keep(new_versions(history, delivery, number))
        history = added if history is None else history.unionByName(added)
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return history.select(
        "id", "version", "transaction_status", "transaction_amount", "timestamp", "valid_from", following.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())
