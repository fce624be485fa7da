"""Personal data in texts, by fixed patterns and by contexts learnt from them.

E-mail addresses, IP addresses, card and phone numbers are found by their
form. They then serve as seeds: the words that stand before them become
patterns, scored by how many of the values that follow them are known
identifiers. High-confidence patterns reveal identifiers of other forms, which
in turn support further patterns. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import Stage

# The forms, in the order in which spans at one place are listed. Possessive
# quantifiers give the same matches without backtracking, and a match starts
# where no earlier start is possible, so long runs of letters or digits take
# linear time. \G is the end of the match before.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Values that may be identifiers: letters and digits together, a digit early on,
# or shorter groups of them. A blank, hyphen, dot or slash may stand between
# groups; groups of capitals alone need one of the last three.
UNBROKEN = r"(?=[A-Za-z]{0,8}[0-9])[0-9A-Za-z]{8,64}(?![0-9A-Za-z])"
GROUP = r"(?=[A-Za-z]{0,6}[0-9])[0-9A-Za-z]{1,7}(?![0-9A-Za-z])"
GROUPS = rf"(?:[A-Z]{{1,4}}[./-]){{0,2}}+{GROUP}(?:[ ./-]{GROUP}|[./-][A-Z]{{1,4}}(?![0-9A-Za-z])){{0,19}}+"
CANDIDATE = rf"(?<![0-9A-Za-z])(?:{UNBROKEN}|{GROUPS})"
CONTEXT_CHARS = 40
LAST_WORD = r"([^\s\p{Punct}]+)[\s\p{Punct}]*$"
MIN_CONFIDENCE = 0.8


def _matches(text: Column, pattern: str) -> Column:
    """``start, end, value, context`` of each match, in code points; the
    context is the last word before it. Texts between matches give the places."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), value.alias("value")
    ))
    kind = "array<struct<start:int,end:int,value:string,before:string>>"
    placed = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("all")),
        lambda done, step: F.struct(
            (done["at"] + step["gap"] + F.length(step["value"])).alias("at"),
            F.array_append(done["all"], F.struct(
                (done["at"] + step["gap"]).alias("start"),
                (done["at"] + step["gap"] + F.length(step["value"])).alias("end"),
                step["value"].alias("value"), step["before"].alias("before"),
            )).alias("all"),
        ),
    )
    return F.when(F.size(found) > 0, placed["all"]).otherwise(F.array().cast(kind))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if over 9; the sum ends in 0."""
    reverse = F.reverse(digits)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, k: total + F.element_at(
            F.when(k % 2 == 1, F.array(*map(F.lit, range(10)))).otherwise(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))),
            F.substr(reverse, k, F.lit(1)).cast("int") + 1,
        ),
    )
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(999)) <= 255))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans_of(kind: str) -> Column:
    """The valid matches of one kind in column ``text``."""
    rank = list(KINDS).index(kind)
    valid = F.filter(_matches(F.col("text"), KINDS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        m["value"].alias("value"), m["before"].alias("before"),
    ))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _unbroken(value: Column) -> Column:
    return value.rlike("^[0-9A-Za-z]{8,}$")


def _trusted_contexts(found: DataFrame, rounds: int) -> DataFrame:
    """``context, any_form``: contexts after which at least ``MIN_CONFIDENCE`` of
    the values are identifiers.

    Contexts and values form a graph whose edges are summed before any join.
    A known identifier scores 1. Any other value scores, in each of its contexts,
    the confidence of the best of its *other* contexts, so that no context vouches
    for itself. A context's confidence is the mean score of its distinct values,
    with two unknown values added so that a few cannot make it sure.

    Short or grouped values may be dates and amounts that recur anywhere, so they
    carry no trust from one context to another. ``any_form`` tells whether the
    context stays as sure when they count as further unknown values of its own.
    """
    seeds = found.select(F.explode("base").alias("v")).select("v.before", "v.value", F.lit(1.0).alias("seed"), F.lit(True).alias("unbroken"))
    others = found.select(F.explode("candidates").alias("v")).select("v.before", "v.value", F.lit(0.0).alias("seed"), _unbroken(F.col("v.value")).alias("unbroken"))
    edges = (
        seeds.unionByName(others)
        .select(F.lower(F.regexp_extract("before", LAST_WORD, 1)).alias("context"), F.xxhash64("value").alias("value"), "seed", "unbroken")
        .filter("context != ''")
        .groupBy("context", "value")
        .agg(F.max("seed").alias("seed"), F.max("unbroken").alias("unbroken"))
    )
    stored = Stage(found.sparkSession, "contexts").keep(edges)
    edges = stored.filter("unbroken").drop("unbroken")

    def confidence(scored: DataFrame) -> DataFrame:
        return scored.groupBy("context").agg((F.sum("score") / (F.count(F.lit(1)) + 2)).alias("confidence"), F.count(F.lit(1)).alias("n"))

    contexts = confidence(edges.withColumnRenamed("seed", "score"))
    for _ in range(rounds - 1):
        reached = edges.join(contexts, "context")
        best = reached.groupBy("value").agg(F.max("seed").alias("known"), F.max(F.struct("confidence", "context")).alias("best"))
        reached = reached.join(best, "value")
        second = reached.filter("context != best.context").groupBy("value").agg(F.max("confidence").alias("second"))
        elsewhere = F.when(F.col("context") == F.col("best.context"), F.coalesce("second", F.lit(0.0))).otherwise(F.col("best.confidence"))
        scored = reached.join(second, "value", "left").withColumn("score", F.greatest("known", elsewhere))
        contexts = confidence(scored)
    others = stored.filter("not unbroken").groupBy("context").agg(F.count(F.lit(1)).alias("n_others"))
    share = F.col("confidence") * (F.col("n") + 2) / (F.col("n") + 2 + F.coalesce("n_others", F.lit(0)))
    trusted = contexts.filter(F.col("confidence") >= MIN_CONFIDENCE).join(others, "context", "left")
    return trusted.select("context", (share >= MIN_CONFIDENCE).alias("any_form"))


def find_personal_data(documents: DataFrame, rounds: int = 3) -> DataFrame:
    """``doc_id, spans, row_key`` for each document row.

    ``spans`` is an array of ``start, rank, end, kind`` in code points, the end
    exclusive, sorted by start and then in the order email, ip, card, phone,
    id; ``id`` marks identifiers found by their context alone. NULL and empty
    texts have no spans. Repeated rows have the same spans and the same
    ``row_key``; a NULL ``doc_id`` is kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    rows = documents.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(doc_id, text).alias("row_key"))
    base = F.array_sort(F.flatten(F.array(*map(_spans_of, KINDS))))
    found = rows.select("doc_id", "row_key", base.alias("base"), _matches(F.col("text"), CANDIDATE).alias("all"))
    free = F.filter("all", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    found = Stage(documents.sparkSession, "personal-data").keep(found.select("doc_id", "row_key", "base", free.alias("candidates")))

    unseen = found.select("row_key", F.explode("candidates").alias("c")).select(
        "row_key", F.lower(F.regexp_extract("c.before", LAST_WORD, 1)).alias("context"),
        F.struct(F.col("c.start").alias("start"), F.lit(len(KINDS)).alias("rank"), F.col("c.end").alias("end"), F.lit("id").alias("kind")).alias("span"),
        _unbroken(F.col("c.value")).alias("unbroken"),
    )
    trusted = unseen.join(_trusted_contexts(found, rounds), "context").filter("unbroken or any_form")
    extra = trusted.groupBy("row_key").agg(F.collect_set("span").alias("extra"))
    plain = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.join(extra, "row_key", "left").select(
        "doc_id", F.array_sort(F.concat(plain, F.coalesce("extra", F.array().cast(
            "array<struct<start:int,rank:int,end:int,kind:string>>")))).alias("spans"), "row_key",
    )


def personal_data_summary(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the spans found by form, and all spans as text."""
    by_form = F.filter("spans", lambda s: s["kind"] != "id")
    return found.select("doc_id", *map(_count, KINDS), F.sha2(_joined(by_form), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def mask_personal_data(documents: DataFrame, rounds: int = 3) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets.

    All columns stay. Where spans overlap, the text between the first start and
    the last end is replaced once, by the first one's kind. NULL texts stay NULL.
    """
    longest = max(documents.columns, key=len)
    key, held = f"{longest}_key", f"{longest}_spans"  # longer than any column, so they clash with none
    found = find_personal_data(documents, rounds).filter(F.size("spans") > 0)
    spans = found.groupBy("row_key").agg(F.first("spans").alias(held)).withColumnRenamed("row_key", key)
    keyed = documents.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))))
    text = F.col("text")
    masked = F.aggregate(
        held, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.when(s["start"] >= done["at"], F.struct(
            s["end"].alias("at"),
            F.concat(done["parts"], F.array(
                F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("<"), s["kind"], F.lit(">")),
            )).alias("parts"),
        )).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts"))),
        lambda done: F.concat(F.concat_ws("", done["parts"]), F.substr(text, done["at"] + 1)),
    )
    joined = keyed.join(spans, key, "left")
    return joined.withColumn("text", F.when(F.col(held).isNotNull(), masked).otherwise(text)).select(*documents.columns)
