"""Traffic and spending reports over flat sessions.

Every report is one scan and one aggregation: multi-column reports unpivot
each row into (column, value) pairs and aggregate them together, so the map
side collapses the pairs before the shuffle and the input is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from visitlens.functions.calendar import month_start, parse_compact_date, utc_hour, weekday0
from visitlens.functions.measures import log_revenue, rate, revenue_or_zero
from visitlens.operators.ordering import exact_quantiles
from visitlens.operators.ranking import top_k, top_k_per_group

REV = "totals_transactionRevenue"

#: Device, channel and geography columns whose value frequencies are reported.
CATEGORY_COLUMNS = [
    "device_isMobile", "device_browser", "device_deviceCategory", "device_operatingSystem", "channelGrouping",
    "geoNetwork_city", "geoNetwork_continent", "geoNetwork_country", "geoNetwork_networkDomain",
    "geoNetwork_region", "geoNetwork_subContinent",
]


def with_day(sessions: DataFrame) -> DataFrame:
    """Adds ``day`` (the parsed local date) and drops rows whose date is invalid."""
    return sessions.withColumn("day", parse_compact_date("date")).where(F.col("day").isNotNull())


def daily_totals(sessions: DataFrame) -> DataFrame:
    """Per local day: revenue, page views (absent as 0), visit-number sum and sessions."""
    return (
        with_day(sessions)
        .groupBy("day")
        .agg(
            F.sum(revenue_or_zero(REV)).alias("revenue"),
            F.sum(F.coalesce(F.col("totals_pageviews"), F.lit(0))).cast("bigint").alias("pageviews"),
            F.sum("visitNumber").alias("visit_number_sum"),
            F.count(F.lit(1)).alias("sessions"),
        )
        .withColumnRenamed("day", "date")
    )


def daily_log_revenue(sessions: DataFrame) -> DataFrame:
    """Per local day: sum, count and mean of ln(1 + revenue), zeros included."""
    out = (
        with_day(sessions)
        .groupBy("day")
        .agg(F.sum(log_revenue(revenue_or_zero(REV))).alias("log_revenue_sum"), F.count(F.lit(1)).alias("sessions"))
        .withColumnRenamed("day", "date")
    )
    return out.withColumn("log_revenue_mean", F.col("log_revenue_sum") / F.col("sessions"))


def revenue_breakdown(sessions: DataFrame, keys: list[Column]) -> DataFrame:
    """Sessions, purchasing sessions (revenue > 0), revenue, conversion rate and
    mean revenue per key; NULL keys form their own group."""
    rev = revenue_or_zero(REV)
    out = sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(rev > 0).alias("purchase_sessions"),
        F.sum(rev).alias("revenue"),
    )
    return out.withColumns(
        {
            "conversion_rate": rate(F.col("purchase_sessions"), F.col("sessions")),
            "mean_revenue": rate(F.col("revenue"), F.col("sessions")),
        }
    )


def weekday_key(sessions: DataFrame) -> tuple[DataFrame, list[Column]]:
    s = with_day(sessions)
    return s, [weekday0(F.col("day")).alias("weekday")]


def hour_key() -> list[Column]:
    return [utc_hour("visitStartTime").alias("hour")]


def new_visit_key() -> list[Column]:
    return [F.coalesce(F.col("totals_newVisits") == 1, F.lit(False)).alias("is_new")]


def visit_bucket_key() -> list[Column]:
    v = F.col("visitNumber")
    bucket = F.when(v < 10, v.cast("string")).when(v < 100, F.lit("10-99")).otherwise(F.lit("100+"))
    return [bucket.alias("visit_bucket")]


def bounce_rate_by_channel(sessions: DataFrame) -> DataFrame:
    """Per channel: sessions, single-hit (bounced) sessions, their share and mean hits."""
    out = sessions.groupBy("channelGrouping").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("totals_bounces") == 1).alias("bounces"),
        F.avg("totals_hits").alias("mean_hits"),
    )
    return out.select(
        "channelGrouping", "sessions", "bounces", rate(F.col("bounces"), F.col("sessions")).alias("bounce_rate"),
        "mean_hits",
    )


def monthly_activity(sessions: DataFrame) -> DataFrame:
    """Per local month: distinct visitors, sessions, buyers and revenue.

    Distinct counts come from a first aggregation to one row per (month,
    visitor), which also absorbs a visitor holding many rows.
    """
    rev = revenue_or_zero(REV)
    per_visitor = (
        with_day(sessions)
        .groupBy(month_start(F.col("day")).alias("month"), "fullVisitorId")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(rev).alias("rev"), F.max((rev > 0).cast("int")).alias("buyer"))
    )
    return per_visitor.groupBy("month").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("n").alias("sessions"),
        F.sum("buyer").cast("bigint").alias("buyers"),
        F.sum("rev").alias("revenue"),
    )


def value_frequencies(sessions: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, sessions) for the non-NULL values of the named columns, as text.

    Booleans read 'true'/'false'.  One scan: rows are unpivoted and the pairs
    aggregated partially before the shuffle.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    long = sessions.select(pairs.alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("sessions"))


def value_counts(sessions: DataFrame, columns: list[str] = CATEGORY_COLUMNS, top: int = 10,
                 unlimited: tuple[str, ...] = ("device_isMobile",)) -> DataFrame:
    """The ``top`` most frequent values of each column (all values for the
    ``unlimited`` ones), ties by value; rank from 1 per column."""
    freq = value_frequencies(sessions, columns)
    order, whole = [F.col("sessions").desc(), F.col("value").asc()], F.col("column_name").isin(list(unlimited))
    first = top_k_per_group(freq.where(~whole), ["column_name"], order, top)  # limited per group before the shuffle
    ranked = first.unionByName(top_k_per_group(freq.where(whole), ["column_name"], order, None))
    return ranked.select("column_name", "value", "sessions", "rank")


def category_shares(sessions: DataFrame, columns: list[str] = CATEGORY_COLUMNS, top: int = 5) -> DataFrame:
    """Each value's percentage of the sessions where its column is not NULL; top
    ``top`` per column, ties by value."""
    freq = value_frequencies(sessions, columns)
    totals = freq.groupBy("column_name").agg(F.sum("sessions").alias("total"))  # one row per column
    ranked = top_k_per_group(freq, ["column_name"], [F.col("sessions").desc(), F.col("value").asc()], top)
    ranked = ranked.join(F.broadcast(totals), "column_name").withColumn("share_pct", F.lit(100.0) * F.col("sessions") / F.col("total"))
    return ranked.select("column_name", "value", "sessions", "share_pct", "rank")


#: Geography levels and how many of their largest values are reported.
GEO_LEVELS = {"country": 5, "continent": 5, "subContinent": 10}


def geography_report(sessions: DataFrame, levels: dict[str, int] = GEO_LEVELS) -> DataFrame:
    """Per geography level, the largest values by sessions (ties by value):
    sessions, revenue_count (non-missing revenue after zero-filling, so equal to
    sessions), sessions with revenue > 0 and mean revenue with zeros included.
    Sessions without the leaf are left out.  One scan for all levels."""
    rev = revenue_or_zero(REV)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(lv).alias("level"), F.col(f"geoNetwork_{lv}").alias("value")) for lv in levels])
    )
    long = sessions.select(pairs.alias("p"), rev.alias("rev")).select("p.level", "p.value", "rev")
    agg = long.where(F.col("value").isNotNull()).groupBy("level", "value").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("rev").alias("revenue_count"),
        F.count_if(F.col("rev") > 0).alias("nonzero_revenue_count"),
        F.avg("rev").alias("mean_revenue"),
    )
    ranked = top_k_per_group(agg, ["level"], [F.col("sessions").desc(), F.col("value").asc()], max(levels.values()))
    limit = F.lit(None).cast("int")
    for lv, k in levels.items():
        limit = F.when(F.col("level") == lv, F.lit(k)).otherwise(limit)
    return ranked.where(F.col("rank") <= limit).select(
        "level", "rank", "value", "sessions", "revenue_count", "nonzero_revenue_count", "mean_revenue"
    )


def top_referral_paths(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The k referral paths with most sessions (exact text), ties by path."""
    counts = (
        sessions.where(F.col("trafficSource_referralPath").isNotNull())
        .groupBy(F.col("trafficSource_referralPath").alias("referralPath"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return top_k(counts, [F.col("sessions").desc(), F.col("referralPath").asc()], k).select(
        "rank", "referralPath", "sessions"
    )


def country_revenue_quantiles(sessions: DataFrame) -> DataFrame:
    """Exact interpolated quartiles of purchase amounts (revenue > 0) per country.

    Amounts are first reduced to (country, amount, count) and then ranked over all
    tasks, so no country has to fit in one.
    """
    buys = sessions.where(F.col(REV) > 0)
    counted = buys.groupBy(F.col("geoNetwork_country"), F.col(REV).alias("amount")).agg(F.count(F.lit(1)).alias("n"))
    found = exact_quantiles(counted, "geoNetwork_country", "amount", "n", [0.25, 0.5, 0.75])
    at = lambda q: F.max(F.when(F.col("q") == q, F.col("quantile")))
    return found.groupBy("geoNetwork_country").agg(
        F.first("rows").alias("purchases"), at(0.25).alias("p25"), at(0.5).alias("p50"), at(0.75).alias("p75"))


def revenue_vs_pageviews(sessions: DataFrame) -> DataFrame:
    """Page views (absent as 0) and ln(1 + revenue) of each purchasing session."""
    return sessions.where(F.col(REV) > 0).select(
        "sessionId", "date", F.coalesce(F.col("totals_pageviews"), F.lit(0)).cast("bigint").alias("pageviews"),
        log_revenue(REV).alias("log_revenue"),
    )
