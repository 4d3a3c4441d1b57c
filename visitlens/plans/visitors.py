"""Visitor-level queries over train sessions (and test, for the overlap)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import visitors as V
from visitlens.plans.inputs import sessions
from visitlens.plans.sql_common import TRAIN, valid_sessions_cte

#: End of the train period, 2026-08-01 00:00 UTC, as Unix seconds.
TRAIN_END_EPOCH = 1785542400


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten visitors most likely to buy: purchasing sessions over highest visit number."""
    return V.top_buyers(sessions(spark, data_dir, "train"), k=10)


def visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visitor_summary(sessions(spark, data_dir, "train")).select(
        "fullVisitorId", "max_visit_number", "purchase_sessions", "sessions"
    )


def buy_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.buy_probability(V.visitor_summary(sessions(spark, data_dir, "train"))).select(
        "fullVisitorId", "buy_probability"
    )


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.repeat_buyers(sessions(spark, data_dir, "train")).select(
        "fullVisitorId", "purchase_sessions", "max_visit_number"
    )


def visitor_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visitor_total_revenue(sessions(spark, data_dir, "train")).select(
        "fullVisitorId", "sessions", "total_revenue", "log_total_revenue"
    )


def visitor_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visitor_rfm(sessions(spark, data_dir, "train"), TRAIN_END_EPOCH)


def returning_test_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.returning_visitors(sessions(spark, data_dir, "train"), sessions(spark, data_dir, "test"))


_VISITOR_AGG = """
  SELECT fullVisitorId,
    CAST(count_if(coalesce(totals_transactionRevenue, 0) > 0) AS BIGINT) AS purchase_sessions,
    CAST(count_if(coalesce(totals_transactionRevenue, 0) <> 0) AS BIGINT) AS nonzero_sessions,
    max(visitNumber) AS max_visit_number,
    CAST(count(*) AS BIGINT) AS sessions,
    CAST(sum(coalesce(totals_transactionRevenue, 0)) AS BIGINT) AS total_revenue,
    max(visitStartTime) AS last_start
  FROM s GROUP BY fullVisitorId"""

TOP_BUYERS_SQL = TRAIN + f""", v AS ({_VISITOR_AGG})
SELECT CAST(row_number() OVER (ORDER BY p DESC NULLS LAST, fullVisitorId) AS INTEGER) AS rank,
  fullVisitorId, purchase_sessions, max_visit_number, p AS buy_probability
FROM (SELECT *, CASE WHEN max_visit_number = 0 THEN NULL ELSE purchase_sessions / max_visit_number END AS p FROM v)
ORDER BY p DESC NULLS LAST, fullVisitorId LIMIT 10
"""

VISITOR_SUMMARY_SQL = TRAIN + f""", v AS ({_VISITOR_AGG})
SELECT fullVisitorId, max_visit_number, nonzero_sessions AS purchase_sessions, sessions FROM v
"""

BUY_PROBABILITY_SQL = TRAIN + f""", v AS ({_VISITOR_AGG})
SELECT fullVisitorId,
  CASE WHEN max_visit_number = 0 THEN NULL ELSE nonzero_sessions / max_visit_number END AS buy_probability
FROM v
"""

REPEAT_BUYERS_SQL = TRAIN + f""", v AS ({_VISITOR_AGG})
SELECT fullVisitorId, purchase_sessions, max_visit_number FROM v WHERE purchase_sessions >= 2
"""

VISITOR_TOTAL_REVENUE_SQL = TRAIN + f""", v AS ({_VISITOR_AGG})
SELECT fullVisitorId, sessions, total_revenue, ln(1 + total_revenue) AS log_total_revenue FROM v
"""

VISITOR_RFM_SQL = TRAIN + f""", v AS ({_VISITOR_AGG})
SELECT fullVisitorId, last_start, CAST(floor(({TRAIN_END_EPOCH} - last_start) / 86400) AS BIGINT) AS days_since_last,
  sessions, purchase_sessions, total_revenue FROM v
"""

RETURNING_TEST_VISITORS_SQL = (
    "WITH " + valid_sessions_cte("sessions_train", "s") + ",\n" + valid_sessions_cte("sessions_test", "t") + f""",
a AS ({_VISITOR_AGG}),
b AS (SELECT fullVisitorId, CAST(count(*) AS BIGINT) AS test_sessions FROM t GROUP BY fullVisitorId)
SELECT a.fullVisitorId, a.sessions AS train_sessions, b.test_sessions, a.total_revenue AS train_revenue,
  a.last_start AS last_train_start
FROM a JOIN b ON a.fullVisitorId = b.fullVisitorId
"""
)
