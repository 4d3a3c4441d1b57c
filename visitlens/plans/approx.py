"""Approximate and text-normalised reports over train sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import approx as A
from visitlens.plans.inputs import sessions
from visitlens.plans.sql_common import TRAIN


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_daily_visitors(sessions(spark, data_dir, "train"))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_revenue_quantiles(sessions(spark, data_dir, "train"))


def approx_top_network_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_network_domains(sessions(spark, data_dir, "train"))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.keyword_counts(sessions(spark, data_dir, "train")).select("keyword", "sessions", "revenue")


# Exact DuckDB counterparts, for checking the approximations within their bounds.
EXACT_DAILY_VISITORS_SQL = TRAIN + """SELECT try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date,
  CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS visitors, CAST(count(*) AS BIGINT) AS sessions
FROM s WHERE try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1"""

EXACT_NETWORK_DOMAIN_COUNTS_SQL = TRAIN + """SELECT geoNetwork_networkDomain AS networkDomain, CAST(count(*) AS BIGINT) AS sessions,
  count(*) / sum(count(*)) OVER () AS share FROM s WHERE geoNetwork_networkDomain IS NOT NULL GROUP BY 1"""
