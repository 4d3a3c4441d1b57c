"""Approximate reports with bounded state: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from visitlens.functions.text import normalize_keyword
from visitlens.functions.measures import revenue_or_zero
from visitlens.operators.reports import with_day
from visitlens.runtime import materialize

REV = "totals_transactionRevenue"


def approx_daily_visitors(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per local day: distinct visitors from a HyperLogLog sketch (relative
    standard error about 0.8% at lg_k=14) and the exact session count."""
    return (
        with_day(sessions)
        .groupBy(F.col("day").alias("date"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("fullVisitorId"), lg_k)).alias("visitors"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_revenue_quantiles(sessions: DataFrame, qs: list[float] = DECILES, accuracy: int = 10_000) -> DataFrame:
    """Per continent, purchase amounts (revenue > 0) at each quantile; the
    returned amount's rank is within count/accuracy of the target rank."""
    buys = sessions.where(F.col(REV) > 0)
    agg = buys.groupBy("geoNetwork_continent").agg(
        F.percentile_approx(F.col(REV), qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("purchases")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("geoNetwork_continent", F.inline(pairs), "purchases").select(
        "geoNetwork_continent", "q", F.col("value").cast("bigint").alias("value"), "purchases"
    )


def heavy_hitters(values: DataFrame, min_share: float = 0.01, error_share: float = 0.001) -> DataFrame:
    """Values whose share of the rows is at least ``min_share``, found in one pass.

    The sketch tracks so many values that its counts are at most ``error_share`` of
    all rows too high: every value with the share is returned, and none with a share
    below ``min_share - error_share``.  ``values`` has one string column ``value``.
    """
    most, tracked = int(1 / (min_share - error_share)) + 1, int(4 / error_share)
    found = values.agg(F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top"), F.count("value").alias("rows"))
    return found.select("rows", F.inline("top")).where(F.col("count") >= min_share * F.col("rows")).select(
        F.col("item").alias("value"), F.col("count").alias("approx_count"))


def top_network_domains(sessions: DataFrame, min_share: float = 0.01, error_share: float = 0.001) -> DataFrame:
    domains = sessions.where(F.col("geoNetwork_networkDomain").isNotNull()).select(
        F.col("geoNetwork_networkDomain").alias("value")
    )
    return heavy_hitters(domains, min_share, error_share).select(
        F.col("value").alias("networkDomain"), F.col("approx_count").alias("approx_sessions")
    )


def keyword_counts(sessions: DataFrame) -> DataFrame:
    """Sessions and revenue per normalised keyword (NFKC, lower case, trimmed,
    spaces collapsed); keywords that normalise to nothing are dropped.

    Raw keywords are aggregated first, so the Python normaliser sees each
    distinct raw text once per partition, not each session.
    """
    raw = sessions.where(F.col("trafficSource_keyword").isNotNull()).groupBy(
        F.col("trafficSource_keyword").alias("raw")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(revenue_or_zero(REV)).alias("rev"))
    norm = raw.withColumn("keyword", normalize_keyword(F.col("raw"))).where(F.col("keyword") != "")
    return norm.groupBy("keyword").agg(F.sum("n").alias("sessions"), F.sum("rev").alias("revenue"))
