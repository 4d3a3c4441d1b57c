"""What a visitor had done before each visit, and whether the log keeps its own rules.

One crawler may hold a large share of all visits, so a visitor's rows are never
ordered in one task: they are ordered day by day, and each day adds the totals of
the days before it, of which a visitor has few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from visitlens.functions.measures import revenue_or_zero

DAY = 86_400


def earlier(rows: DataFrame, key: str, at: str, sums: list[str], maxima: list[str]) -> DataFrame:
    """For each ``key`` and second ``at`` of ``rows``, the sums (0 if none) and maxima (NULL if
    none) over the rows of the same key with a smaller second.  Rows without a second are left out."""
    day, unbounded = "day of " + at, Window.unboundedPreceding

    def totals(of: DataFrame, *by: str) -> DataFrame:
        return of.groupBy(*by).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxima])

    each = totals(rows.where(F.col(at).isNotNull()), key, at).withColumn(day, F.floor(F.col(at) / DAY))
    within = Window.partitionBy(key, day).orderBy(at).rowsBetween(unbounded, -1)
    before = Window.partitionBy(key).orderBy(day).rowsBetween(unbounded, -1)
    days = totals(each, key, day).select(
        key, day, *[F.sum(c).over(before).alias("before " + c) for c in sums], *[F.max(c).over(before).alias("before " + c) for c in maxima])
    return each.select(
        key, at, day, *[F.sum(c).over(within).alias(c) for c in sums], *[F.max(c).over(within).alias(c) for c in maxima],
    ).join(days, [key, day]).select(
        key, at, *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col("before " + c), F.lit(0))).alias(c) for c in sums],
        *[F.greatest(c, "before " + c).alias(c) for c in maxima])


def visit_history(sessions: DataFrame, recent: int = 30 * DAY) -> DataFrame:
    """One row per visit with what its visitor's earlier visits come to.

    Visits of the same second don't count for each other, and nothing of the visit
    itself or of later ones enters its row."""
    visits = sessions.groupBy("fullVisitorId", "visitId").agg(
        F.min("visitStartTime").alias("start"), F.sum(revenue_or_zero()).alias("revenue"),
        F.sum(F.coalesce("totals_pageviews", F.lit(0))).alias("pageviews"))
    bought = F.col("revenue") > 0
    events = visits.select(
        "fullVisitorId", "start", F.lit(1).alias("visits_before"), F.lit(1).alias("visits_30d"), bought.cast("long").alias("purchases_before"),
        F.col("revenue").alias("revenue_before"), F.col("pageviews").alias("pageviews_before"),
        F.col("start").alias("last_visit"), F.when(bought, F.col("start")).alias("last_purchase"))
    no_longer_recent = visits.select("fullVisitorId", (F.col("start") + recent).alias("start"), F.lit(-1).alias("visits_30d"))
    sums = ["visits_before", "visits_30d", "purchases_before", "revenue_before", "pageviews_before"]
    history = earlier(events.unionByName(no_longer_recent, allowMissingColumns=True), "fullVisitorId", "start", sums, ["last_visit", "last_purchase"])
    return visits.join(history, ["fullVisitorId", "start"], "left").select(
        "fullVisitorId", "visitId", "start", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in sums],
        (F.col("start") - F.col("last_visit")).alias("seconds_since_visit"), (F.col("start") - F.col("last_purchase")).alias("seconds_since_purchase"))


def _rules() -> dict[str, tuple[list[str], Column]]:
    """The columns that each rule names, and what holds for them."""
    c = F.col
    local = F.date_from_unix_date(F.floor((c("visitStartTime") - 8 * 3600) / DAY).cast("int"))
    once = lambda name: F.coalesce(c(name), F.lit(0)) == 1
    return {
        "visitor_id": (["fullVisitorId"], c("fullVisitorId").rlike(r"\A[0-9]{19}\z")),
        "session_id": (["sessionId", "fullVisitorId", "visitId"], c("sessionId") == F.concat("fullVisitorId", F.lit("_"), c("visitId").cast("string"))),
        "local_day": (["date", "visitStartTime"], c("date") == F.year(local) * 10_000 + F.month(local) * 100 + F.day(local)),
        "visit_id": (["visitId", "visitStartTime"], c("visitId") <= c("visitStartTime")),
        "visit_order": (["fullVisitorId", "visitStartTime", "visitNumber"], F.coalesce(c("highest_before") < c("visitNumber"), F.lit(True))),
        "mobile": (["device_isMobile", "device_deviceCategory"], c("device_isMobile") == c("device_deviceCategory").isin("mobile", "tablet")),
        "bounce": (["totals_hits"], once("totals_bounces") == (c("totals_hits") == 1)),
        "new_visit": (["visitNumber"], once("totals_newVisits") == (c("visitNumber") == 1)),
        "pageviews": (["totals_pageviews", "totals_hits"], c("totals_pageviews") <= c("totals_hits")),
    }


def checked_rows(sessions: DataFrame) -> DataFrame:
    """The sessions with ``checked`` and ``broken``: the rules whose columns a row has, and those of them that it breaks."""
    numbers = sessions.select("fullVisitorId", "visitStartTime", F.col("visitNumber").alias("highest_before"))
    before = earlier(numbers, "fullVisitorId", "visitStartTime", [], ["highest_before"])
    rules = {name: (F.forall(F.array(*[F.col(c).isNotNull() for c in columns]), lambda x: x), holds) for name, (columns, holds) in _rules().items()}
    return sessions.join(before, ["fullVisitorId", "visitStartTime"], "left").select(
        *sessions.columns, F.array_compact(F.array(*[F.when(has, F.lit(name)) for name, (has, _) in rules.items()])).alias("checked"),
        F.array_compact(F.array(*[F.when(has & ~holds, F.lit(name)) for name, (has, holds) in rules.items()])).alias("broken"))


def rule_counts(checked: DataFrame, splits: list[str]) -> DataFrame:
    """Per split and rule, the rows of ``checked_rows`` that the rule applies to and those that break it."""
    names = [*_rules()]
    counts = checked.groupBy("split").agg(*[F.struct(
        F.lit(n).alias("rule"), F.count_if(F.array_contains("checked", n)).alias("checked"), F.count_if(F.array_contains("broken", n)).alias("broken")).alias(n) for n in names])
    every = checked.sparkSession.createDataFrame([(s, n) for s in splits for n in names], "split string, rule string")
    found = counts.select("split", F.explode(F.array(*names)).alias("r")).select("split", "r.*")
    return every.join(found, ["split", "rule"], "left").select("split", "rule", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("checked", "broken")])
