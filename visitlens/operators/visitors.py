"""Per-visitor aggregates: buying score, recency and spend, train/test overlap.

All of them group on fullVisitorId.  Spark aggregates partially before the
shuffle, so a visitor holding a large share of the rows (a crawler) sends one
partial row per input partition, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from visitlens.functions.measures import log_revenue, revenue_or_zero
from visitlens.operators.ranking import top_k

REV = "totals_transactionRevenue"


def visitor_summary(sessions: DataFrame) -> DataFrame:
    """Per visitor: highest visit number, purchasing sessions (revenue != 0) and sessions."""
    return sessions.groupBy("fullVisitorId").agg(
        F.max("visitNumber").alias("max_visit_number"),
        F.count_if(revenue_or_zero(REV) != 0).alias("purchase_sessions"),
        F.count(F.lit(1)).alias("sessions"),
    )


def buy_probability(summary: DataFrame) -> DataFrame:
    """Purchasing sessions divided by the highest visit number; NULL when that is 0.

    The denominator is the visitor's highest visit ordinal, not the sessions
    observed, and the score is not capped at 1.
    """
    return summary.withColumn(
        "buy_probability", F.try_divide(F.col("purchase_sessions").cast("double"), F.col("max_visit_number").cast("double"))
    )


def top_buyers(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The k visitors with the highest buying score (purchasing = revenue > 0),
    ties by visitor id, NULL scores last."""
    summary = sessions.groupBy("fullVisitorId").agg(
        F.count_if(revenue_or_zero(REV) > 0).alias("purchase_sessions"),
        F.max("visitNumber").alias("max_visit_number"),
    )
    scored = buy_probability(summary)
    ranked = top_k(scored, [F.col("buy_probability").desc_nulls_last(), F.col("fullVisitorId").asc()], k)
    return ranked.select("rank", "fullVisitorId", "purchase_sessions", "max_visit_number", "buy_probability")


def repeat_buyers(sessions: DataFrame, min_purchases: int = 2) -> DataFrame:
    """Visitors with at least ``min_purchases`` sessions of revenue > 0."""
    summary = sessions.groupBy("fullVisitorId").agg(
        F.count_if(revenue_or_zero(REV) > 0).alias("purchase_sessions"),
        F.max("visitNumber").alias("max_visit_number"),
    )
    return summary.where(F.col("purchase_sessions") >= min_purchases)


def visitor_total_revenue(sessions: DataFrame) -> DataFrame:
    """Per visitor: sessions, summed revenue and ln(1 + summed revenue)."""
    out = sessions.groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(revenue_or_zero(REV)).alias("total_revenue")
    )
    return out.withColumn("log_total_revenue", log_revenue("total_revenue"))


def visitor_rfm(sessions: DataFrame, reference_epoch: int) -> DataFrame:
    """Recency, frequency and spend per visitor at a reference instant (Unix seconds)."""
    out = sessions.groupBy("fullVisitorId").agg(
        F.max("visitStartTime").alias("last_start"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(revenue_or_zero(REV) > 0).alias("purchase_sessions"),
        F.sum(revenue_or_zero(REV)).alias("total_revenue"),
    )
    days = F.floor((F.lit(reference_epoch) - F.col("last_start")) / F.lit(86400)).cast("bigint")
    return out.select(
        "fullVisitorId", "last_start", days.alias("days_since_last"), "sessions", "purchase_sessions", "total_revenue"
    )


def returning_visitors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Visitors present in both periods, with their train history.

    Both sides are aggregated to one row per visitor before the join, so the
    join is one-to-one and a hot visitor does not fan out.
    """
    tr = train.groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("train_sessions"),
        F.sum(revenue_or_zero(REV)).alias("train_revenue"),
        F.max("visitStartTime").alias("last_train_start"),
    )
    te = test.groupBy("fullVisitorId").agg(F.count(F.lit(1)).alias("test_sessions"))
    return tr.join(te, "fullVisitorId", "inner").select(
        "fullVisitorId", "train_sessions", "test_sessions", "train_revenue", "last_train_start"
    )
