"""Per-session derived columns: calendar fields and purchase measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from visitlens.functions.calendar import date_parts, epoch_to_timestamp, parse_compact_date, utc_day
from visitlens.functions.measures import (
    is_high_hits, is_purchase, log_revenue, pageviews_per_hit, revenue_or_zero,
)

REV = "totals_transactionRevenue"


def time_feature_columns(prefix_start: str = "start_") -> list:
    """Calendar fields of the local day and of the UTC start; weekday 0 is Monday."""
    day = parse_compact_date("date")
    start_day = utc_day("visitStartTime")
    return [
        day.alias("day_date"),
        *date_parts(day),
        epoch_to_timestamp("visitStartTime").alias("start_ts"),
        *date_parts(start_day, prefix_start),
    ]


def add_time_features(sessions: DataFrame) -> DataFrame:
    return sessions.select("*", *time_feature_columns())


def derived_feature_columns() -> list:
    return [
        is_purchase(REV).alias("is_purchase"),
        log_revenue(revenue_or_zero(REV)).alias("log_revenue"),
        pageviews_per_hit("totals_pageviews", "totals_hits").alias("pageviews_per_hit"),
        is_high_hits("totals_hits", "totals_pageviews").alias("is_high_hits"),
    ]


def add_derived_features(sessions: DataFrame) -> DataFrame:
    return sessions.select("*", *derived_feature_columns())
