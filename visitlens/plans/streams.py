"""Streaming queries: each streams a session table to completion into fresh
folders under the shared checkpoint folder and returns the resulting table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from visitlens.plans.sql_common import TRAIN
from visitlens.runtime import new_run_dir
from visitlens.sources.tables import table_path
from visitlens.streaming import sessions as ST

INGEST_COLUMNS = [
    "fullVisitorId", "sessionId", "visitId", "visitNumber", "visitStartTime", "date", "channelGrouping", "totals_hits",
    "totals_pageviews", "totals_transactionRevenue", "geoNetwork_country", "device_deviceCategory",
    "trafficSource_source",
]


def run_ingest_stream(spark: SparkSession, source: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    query = ST.start_ingest(spark, source, f"{run_dir}/sessions", f"{run_dir}/quarantine", f"{run_dir}/checkpoints",
                            max_files_per_trigger)
    query.awaitTermination()
    for q in spark.streams.active:
        q.awaitTermination()
    return ST.read_batches(spark, f"{run_dir}/sessions")


def stream_ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream-ingest")
    return run_ingest_stream(spark, table_path(data_dir, "sessions_train"), run_dir).select(*INGEST_COLUMNS)


def run_aggregate_stream(spark: SparkSession, source: str, run_dir: str,
                         aggregate: Callable[[DataFrame], DataFrame], keys: list[str],
                         max_files_per_trigger: int | None = None) -> DataFrame:
    flat = ST.valid_flat_stream(ST.parsed_stream(ST.raw_stream(spark, source, max_files_per_trigger)))
    query = ST.start_aggregate(spark, aggregate(flat), f"{run_dir}/changes", f"{run_dir}/checkpoint")
    query.awaitTermination()
    return ST.current_state(spark, f"{run_dir}/changes", keys)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_aggregate_stream(spark, table_path(data_dir, "sessions_train"), new_run_dir(spark, "stream-daily"),
                               ST.daily_revenue_aggregate, ["date"])
    return out.where(F.col("date").isNotNull()).select("date", "revenue", "pageviews", "sessions")


def stream_visitor_buy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_aggregate_stream(spark, table_path(data_dir, "sessions_train"), new_run_dir(spark, "stream-buyers"),
                               ST.visitor_buy_aggregate, ["fullVisitorId"])
    return ST.with_buy_probability(out).select("fullVisitorId", "purchase_sessions", "max_visit_number", "buy_probability")


def stream_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_aggregate_stream(spark, table_path(data_dir, "sessions_train"), new_run_dir(spark, "stream-channels"),
                               ST.channel_day_aggregate, ["date", "channelGrouping"])
    return out.select("date", "channelGrouping", "sessions", "purchase_sessions")


_DAY = "try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE"
STREAM_INGEST_SESSIONS_SQL = TRAIN + "SELECT " + ", ".join(INGEST_COLUMNS) + " FROM s"
STREAM_DAILY_REVENUE_SQL = TRAIN + f"""SELECT {_DAY} AS date, CAST(sum(coalesce(totals_transactionRevenue, 0)) AS BIGINT) AS revenue,
  CAST(sum(coalesce(totals_pageviews, 0)) AS BIGINT) AS pageviews, CAST(count(*) AS BIGINT) AS sessions
FROM s WHERE {_DAY} IS NOT NULL GROUP BY 1"""
STREAM_VISITOR_BUY_SCORES_SQL = TRAIN + """, v AS (SELECT fullVisitorId,
  CAST(count_if(coalesce(totals_transactionRevenue, 0) <> 0) AS BIGINT) AS purchase_sessions, max(visitNumber) AS max_visit_number
  FROM s GROUP BY fullVisitorId)
SELECT fullVisitorId, purchase_sessions, max_visit_number,
  CASE WHEN max_visit_number = 0 THEN NULL ELSE purchase_sessions / max_visit_number END AS buy_probability FROM v"""
STREAM_CHANNEL_COUNTS_SQL = TRAIN + f"""SELECT {_DAY} AS date, channelGrouping, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count_if(coalesce(totals_transactionRevenue, 0) <> 0) AS BIGINT) AS purchase_sessions FROM s GROUP BY 1, 2"""
