"""Visits in the order a visitor made them: paths to purchases, credit for them, and returning visitors.

A visitor's rows with the same visit id are one visit.  Journeys are numbered by a
distributed running count of purchases, so a visitor with a large share of all
visits is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from visitlens.functions.calendar import month_start, parse_compact_date
from visitlens.functions.measures import revenue_or_zero
from visitlens.operators.ordering import ordered_prefix_sum


def visits(sessions: DataFrame) -> DataFrame:
    """One row per visit: ``revenue``, and ``start`` and ``channel`` of its first row."""
    first = F.min(F.struct("visitStartTime", "date", "channelGrouping"))
    return sessions.groupBy("fullVisitorId", "visitId").agg(F.sum(revenue_or_zero()).alias("revenue"), first.alias("first")).select(
        "fullVisitorId", "visitId", "revenue", F.col("first.visitStartTime").alias("start"), F.col("first.channelGrouping").alias("channel"))


def channel_paths(sessions: DataFrame) -> DataFrame:
    """Per buying visitor, the channels of the visits before the first purchase, oldest first."""
    place = F.struct("start", "visitId", "channel")
    each = visits(sessions)
    bought = each.where("revenue > 0").groupBy("fullVisitorId").agg(F.min(place).alias("purchase"))
    before = each.join(bought, "fullVisitorId").where(F.struct("start", "visitId") < F.struct("purchase.start", "purchase.visitId"))
    paths = before.groupBy("fullVisitorId").agg(F.array_sort(F.collect_list(place)).alias("path"))
    channels = F.coalesce(F.col("path.channel"), F.array().cast("array<string>"))
    return bought.join(paths, "fullVisitorId", "left").select(
        "fullVisitorId", channels.alias("channels"), F.size(channels).cast("long").alias("visits_before"),
        F.col("purchase.channel").alias("purchase_channel"), F.col("purchase.start").alias("purchase_start"))


def channel_attribution(sessions: DataFrame) -> DataFrame:
    """Revenue credited to the first, the last and equally to all visits of each
    purchase's journey, the visits since the visitor's purchase before."""
    each = visits(sessions).withColumn("bought", (F.col("revenue") > 0).cast("long"))
    each = ordered_prefix_sum(each, [F.col(c).asc() for c in ("fullVisitorId", "start", "visitId")], "bought", "journey")
    place = F.struct("start", "visitId")
    parts = each.groupBy("fullVisitorId", "journey", "channel").agg(
        F.count("*").alias("visits"), F.sum(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("revenue"), F.min(place).alias("from"), F.max(place).alias("to"))
    journeys = parts.groupBy("fullVisitorId", "journey").agg(
        F.sum("visits").alias("all_visits"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"), F.min_by("channel", "from").alias("first"),
        F.max_by("channel", "to").alias("last"), F.collect_list(F.struct("channel", "visits")).alias("parts"))  # one for each channel
    credit = journeys.select("*", F.explode("parts").alias("part"))
    channel, revenue = F.col("part.channel"), F.col("revenue")
    # Whole units and what is left of them are added up apart, so the sum doesn't depend on the order of rows.
    whole, rest = F.expr("sum(part.visits * (revenue div all_visits))"), F.expr("sum(part.visits * (revenue % all_visits) / all_visits)")
    return credit.groupBy(channel.alias("channelGrouping")).agg(
        F.count_if(revenue > 0).alias("journeys"),
        F.sum(F.when(channel.eqNullSafe(F.col("first")), revenue).otherwise(0)).alias("first_touch_revenue"),
        F.sum(F.when(channel.eqNullSafe(F.col("last")), revenue).otherwise(0)).alias("last_touch_revenue"),
        (whole + rest).alias("linear_revenue"))


def _active(sessions: DataFrame, period: str) -> DataFrame:
    """Visits of each visitor by week or month of their first day, and the visitor's first such period."""
    days = sessions.select("fullVisitorId", "visitId", parse_compact_date("date").alias("day")).where("day is not null")
    days = days.groupBy("fullVisitorId", "visitId").agg(F.min("day").alias("day"))
    active = days.groupBy("fullVisitorId", F.trunc("day", period).alias("period")).agg(F.count("*").alias("visits"))
    return active.withColumn("first", F.min("period").over(Window.partitionBy("fullVisitorId")))


def weekly_returning_share(sessions: DataFrame) -> DataFrame:
    """Per week (from Monday), the share of visits from visitors first seen in an earlier week."""
    returning = F.sum(F.when(F.col("period") > F.col("first"), F.col("visits")).otherwise(0))
    return _active(sessions, "week").groupBy(F.col("period").alias("week_start")).agg(
        F.sum("visits").alias("sessions"), returning.alias("returning_sessions"), (returning / F.sum("visits")).alias("returning_share"))


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Of the visitors first seen in a month, how many visit in that and each later month."""
    counts = _active(sessions, "month").groupBy(F.col("first").alias("cohort_month"), "period").agg(F.count("*").alias("active_visitors"))
    all_visitors = F.max(F.when(F.col("period") == F.col("cohort_month"), F.col("active_visitors"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_visitors", all_visitors).select(
        "cohort_month", F.months_between("period", "cohort_month").cast("int").alias("months_since"), "cohort_visitors", "active_visitors",
        (F.col("active_visitors") / F.col("cohort_visitors")).alias("retention"))


def export_measure_drift(sessions: DataFrame, export: DataFrame, links: DataFrame) -> DataFrame:
    """Per split, month and measure, what the export counts for visits against what they recorded.

    ``export`` holds typed rows, and ``links`` the visitor of each client number.
    Revenue and transactions are compared in train only, as test visits record none."""
    day = F.min(parse_compact_date("date"))
    each = sessions.groupBy("split", "fullVisitorId", F.col("visitId").cast("string").alias("visitId")).agg(
        F.sum(revenue_or_zero()).alias("revenue"), F.max("visitNumber").alias("number"),
        F.max(F.col("totals_bounces").isNotNull()).alias("bounced"), month_start(day).alias("month")).where("month is not null")
    client = F.substring_index("client_id", ".", 1)
    visitors = export.where("visitId is not null").withColumn("client_number", client).join(links.distinct(), "client_number")
    pairs = visitors.join(each, ["split", "fullVisitorId", "visitId"])

    def measure(name: str, exported, recorded, in_test: bool = True):
        value = F.struct(F.lit(name).alias("measure"), exported.cast("double").alias("exported"), recorded.cast("double").alias("recorded"))
        return F.when(F.lit(in_test) | (F.col("split") == "train"), value)

    measures = F.array(
        measure("visits", F.col("ext_sessions"), F.col("number")),
        measure("revenue", F.col("ext_revenue"), F.col("revenue") / 1_000_000, False),
        measure("transactions", F.col("ext_transactions"), F.col("revenue") > 0, False),
        measure("bounces", F.col("ext_bounce_rate") / 100, F.col("bounced")))
    return pairs.select("split", "month", F.explode(measures).alias("m")).where("m.exported is not null").groupBy("split", "month", "m.measure").agg(
        F.count("*").alias("pairs"), F.sum("m.exported").alias("export_total"), F.sum("m.recorded").alias("session_total"))
