"""Report queries over train sessions: daily series, breakdowns and frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from visitlens.operators import features as FE
from visitlens.operators import reports as R
from visitlens.operators.ranking import first_rows
from visitlens.plans.inputs import sessions
from visitlens.plans.sql_common import TRAIN


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(spark, data_dir, "train")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_totals(_train(spark, data_dir)).select("date", "revenue", "pageviews")


def daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_totals(_train(spark, data_dir)).select("date", "visit_number_sum", "sessions")


def daily_revenue_and_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both daily series on one date axis: one aggregation, no join, as they share a source."""
    return R.daily_totals(_train(spark, data_dir)).select("date", "revenue", "pageviews", "visit_number_sum", "sessions")


def daily_log_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_log_revenue(_train(spark, data_dir)).select("date", "log_revenue_sum", "sessions", "log_revenue_mean")


_BREAKDOWN_COLS = ["sessions", "purchase_sessions", "revenue", "conversion_rate", "mean_revenue"]


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_breakdown(_train(spark, data_dir), [F.col("channelGrouping")]).select(
        "channelGrouping", *_BREAKDOWN_COLS
    )


def device_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = [F.col("device_deviceCategory"), F.col("device_isMobile")]
    return R.revenue_breakdown(_train(spark, data_dir), keys).select(
        "device_deviceCategory", "device_isMobile", *_BREAKDOWN_COLS
    )


def traffic_source_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = [F.col("trafficSource_source"), F.col("trafficSource_medium")]
    return R.revenue_breakdown(_train(spark, data_dir), keys).select(
        "trafficSource_source", "trafficSource_medium", *_BREAKDOWN_COLS
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = [F.col("trafficSource_campaign"), F.col("trafficSource_medium")]
    return R.revenue_breakdown(_train(spark, data_dir), keys).select(
        "trafficSource_campaign", "trafficSource_medium", *_BREAKDOWN_COLS
    )


def ad_click_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = _train(spark, data_dir).where(F.col("trafficSource_adwordsClickInfo_gclId").isNotNull())
    keys = [F.col("trafficSource_adwordsClickInfo_adNetworkType"), F.col("trafficSource_adwordsClickInfo_slot")]
    return R.revenue_breakdown(clicks, keys).select(
        "trafficSource_adwordsClickInfo_adNetworkType", "trafficSource_adwordsClickInfo_slot", *_BREAKDOWN_COLS
    )


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s, keys = R.weekday_key(_train(spark, data_dir))
    return R.revenue_breakdown(s, keys).select("weekday", *_BREAKDOWN_COLS)


def hourly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_breakdown(_train(spark, data_dir), R.hour_key()).select("hour", *_BREAKDOWN_COLS)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_breakdown(_train(spark, data_dir), R.new_visit_key()).select("is_new", *_BREAKDOWN_COLS)


def conversion_by_visit_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_breakdown(_train(spark, data_dir), R.visit_bucket_key()).select("visit_bucket", *_BREAKDOWN_COLS)


def bounce_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bounce_rate_by_channel(_train(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_activity(_train(spark, data_dir)).select("month", "visitors", "sessions", "buyers", "revenue")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.value_counts(_train(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_shares(_train(spark, data_dir))


def geography_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.geography_report(_train(spark, data_dir))


def top_referral_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_referral_paths(_train(spark, data_dir))


def country_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.country_revenue_quantiles(_train(spark, data_dir))


def revenue_vs_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_vs_pageviews(_train(spark, data_dir))


def session_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir).select("sessionId", "date", "visitStartTime", *FE.time_feature_columns())


def session_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir).select("sessionId", "date", *FE.derived_feature_columns())


def earliest_sessions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    order = [F.col("visitStartTime").asc(), F.col("sessionId").asc(), F.col("date").asc()]
    return first_rows(_train(spark, data_dir), n, order).select(
        "fullVisitorId", "sessionId", "visitStartTime", "date", "channelGrouping"
    )


# Reference SQL (DuckDB) over the raw tables.
_DAY = "try_strptime(lpad(CAST(date AS VARCHAR), 8, '0'), '%Y%m%d')::DATE"
_REV = "coalesce(totals_transactionRevenue, 0)"

_DAILY = TRAIN + f""", d AS (SELECT {_DAY} AS day, * FROM s)
SELECT day AS date, CAST(sum({_REV}) AS BIGINT) AS revenue, CAST(sum(coalesce(totals_pageviews, 0)) AS BIGINT) AS pageviews,
  CAST(sum(visitNumber) AS BIGINT) AS visit_number_sum, CAST(count(*) AS BIGINT) AS sessions,
  sum(ln(1 + {_REV})) AS log_revenue_sum
FROM d WHERE day IS NOT NULL GROUP BY day"""

DAILY_REVENUE_SQL = f"SELECT date, revenue, pageviews FROM ({_DAILY})"
DAILY_VISITS_SQL = f"SELECT date, visit_number_sum, sessions FROM ({_DAILY})"
DAILY_REVENUE_AND_VISITS_SQL = f"SELECT date, revenue, pageviews, visit_number_sum, sessions FROM ({_DAILY})"
DAILY_LOG_REVENUE_SQL = (
    f"SELECT date, log_revenue_sum, sessions, log_revenue_sum / sessions AS log_revenue_mean FROM ({_DAILY})"
)


def _breakdown_sql(keys: str, source: str = "s", where: str = "TRUE") -> str:
    return TRAIN + f"""SELECT {keys}, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count_if({_REV} > 0) AS BIGINT) AS purchase_sessions, CAST(sum({_REV}) AS BIGINT) AS revenue,
  count_if({_REV} > 0) / count(*) AS conversion_rate, sum({_REV}) / count(*) AS mean_revenue
FROM {source} WHERE {where} GROUP BY ALL"""


CHANNEL_REVENUE_SQL = _breakdown_sql("channelGrouping")
DEVICE_REVENUE_SQL = _breakdown_sql("device_deviceCategory, device_isMobile")
TRAFFIC_SOURCE_REVENUE_SQL = _breakdown_sql("trafficSource_source, trafficSource_medium")
CAMPAIGN_PERFORMANCE_SQL = _breakdown_sql("trafficSource_campaign, trafficSource_medium")
AD_CLICK_REVENUE_SQL = _breakdown_sql(
    "trafficSource_adwordsClickInfo_adNetworkType, trafficSource_adwordsClickInfo_slot",
    where="trafficSource_adwordsClickInfo_gclId IS NOT NULL",
)
WEEKDAY_REVENUE_SQL = _breakdown_sql(
    f"CAST(isodow({_DAY}) - 1 AS INTEGER) AS weekday", where=f"{_DAY} IS NOT NULL"
)
HOURLY_SESSIONS_SQL = _breakdown_sql("CAST(floor((visitStartTime % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour")
NEW_VS_RETURNING_SQL = _breakdown_sql("coalesce(totals_newVisits = 1, FALSE) AS is_new")
CONVERSION_BY_VISIT_NUMBER_SQL = _breakdown_sql(
    "CASE WHEN visitNumber < 10 THEN CAST(visitNumber AS VARCHAR) WHEN visitNumber < 100 THEN '10-99' ELSE '100+' END"
    " AS visit_bucket"
)

BOUNCE_RATE_BY_CHANNEL_SQL = TRAIN + """SELECT channelGrouping, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count_if(totals_bounces = 1) AS BIGINT) AS bounces, count_if(totals_bounces = 1) / count(*) AS bounce_rate,
  avg(totals_hits) AS mean_hits
FROM s GROUP BY channelGrouping"""

MONTHLY_ACTIVITY_SQL = TRAIN + f"""SELECT date_trunc('month', {_DAY})::DATE AS month,
  CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS visitors, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(DISTINCT CASE WHEN {_REV} > 0 THEN fullVisitorId END) AS BIGINT) AS buyers,
  CAST(sum({_REV}) AS BIGINT) AS revenue
FROM s WHERE {_DAY} IS NOT NULL GROUP BY 1"""

_FREQ_COLS = R.CATEGORY_COLUMNS
_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM s WHERE {c} IS NOT NULL" for c in _FREQ_COLS
)
_FREQ = TRAIN + f""", p AS ({_UNPIVOT}),
f AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS sessions FROM p GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY sessions DESC, value) AS INTEGER) AS rank,
  100.0 * sessions / sum(sessions) OVER (PARTITION BY column_name) AS share_pct FROM f)
"""
VALUE_COUNTS_SQL = _FREQ + (
    "SELECT column_name, value, sessions, rank FROM r WHERE rank <= 10 OR column_name = 'device_isMobile'"
)
CATEGORY_SHARES_SQL = _FREQ + "SELECT column_name, value, sessions, share_pct, rank FROM r WHERE rank <= 5"

GEOGRAPHY_REPORT_SQL = TRAIN + f""", p AS (
  SELECT 'country' AS level, geoNetwork_country AS value, {_REV} AS rev FROM s
  UNION ALL SELECT 'continent', geoNetwork_continent, {_REV} FROM s
  UNION ALL SELECT 'subContinent', geoNetwork_subContinent, {_REV} FROM s),
a AS (SELECT level, value, CAST(count(*) AS BIGINT) AS sessions, CAST(count(rev) AS BIGINT) AS revenue_count,
  CAST(count_if(rev > 0) AS BIGINT) AS nonzero_revenue_count, avg(rev) AS mean_revenue
  FROM p WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY level ORDER BY sessions DESC, value) AS INTEGER) AS rank FROM a)
SELECT level, rank, value, sessions, revenue_count, nonzero_revenue_count, mean_revenue FROM r
WHERE rank <= CASE level WHEN 'subContinent' THEN 10 ELSE 5 END"""

TOP_REFERRAL_PATHS_SQL = TRAIN + """, c AS (SELECT trafficSource_referralPath AS referralPath, CAST(count(*) AS BIGINT) AS sessions
  FROM s WHERE trafficSource_referralPath IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, referralPath) AS INTEGER) AS rank, referralPath, sessions
FROM c ORDER BY sessions DESC, referralPath LIMIT 20"""

COUNTRY_REVENUE_QUANTILES_SQL = TRAIN + """SELECT geoNetwork_country, CAST(count(*) AS BIGINT) AS purchases,
  quantile_cont(totals_transactionRevenue, 0.25) AS p25, quantile_cont(totals_transactionRevenue, 0.5) AS p50,
  quantile_cont(totals_transactionRevenue, 0.75) AS p75
FROM s WHERE totals_transactionRevenue > 0 GROUP BY geoNetwork_country"""

REVENUE_VS_PAGEVIEWS_SQL = TRAIN + """SELECT sessionId, date, CAST(coalesce(totals_pageviews, 0) AS BIGINT) AS pageviews,
  ln(1 + totals_transactionRevenue) AS log_revenue FROM s WHERE totals_transactionRevenue > 0"""

SESSION_DERIVED_FEATURES_SQL = TRAIN + f"""SELECT sessionId, date, {_REV} <> 0 AS is_purchase, ln(1 + {_REV}) AS log_revenue,
  CASE WHEN totals_hits IS NULL OR totals_hits = 0 THEN 0.0 ELSE coalesce(totals_pageviews, 0) / totals_hits END
    AS pageviews_per_hit,
  CAST(CASE WHEN coalesce(totals_hits > 5, FALSE) OR coalesce(totals_pageviews > 5, FALSE) THEN 1 ELSE 0 END AS INTEGER)
    AS is_high_hits
FROM s"""

EARLIEST_SESSIONS_SQL = TRAIN + """SELECT fullVisitorId, sessionId, visitStartTime, date, channelGrouping FROM s
ORDER BY visitStartTime, sessionId, date LIMIT 5"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration outputs in one long table (section, item, value): daily
    revenue, page views and sessions, correlations of the numeric columns,
    category frequencies, sessions per local weekday, and the size of the page
    views versus revenue scatter."""
    from visitlens.operators.correlation import correlation_matrix
    from visitlens.functions.measures import revenue_or_zero

    s = _train(spark, data_dir)
    daily = R.daily_totals(s).select(
        F.explode(F.array(*[
            F.struct(F.lit(f"daily_{m}").alias("section"), F.col("date").cast("string").alias("item"),
                     F.col(m).cast("double").alias("value"))
            for m in ("revenue", "pageviews", "sessions", "visit_number_sum")
        ])).alias("r")
    ).select("r.*")
    numeric = s.withColumns({"revenue": revenue_or_zero(), "device_isMobile": F.col("device_isMobile").cast("int")})
    corr = correlation_matrix(numeric, ["visitNumber", "totals_hits", "totals_pageviews", "revenue", "device_isMobile"]).select(
        F.lit("correlation").alias("section"), F.concat_ws("|", "col_a", "col_b").alias("item"), F.col("corr").alias("value")
    )
    freq = R.value_counts(s).select(
        F.lit("frequency").alias("section"), F.concat_ws("=", "column_name", "value").alias("item"),
        F.col("sessions").cast("double").alias("value"),
    )
    wd, keys = R.weekday_key(s)
    weekday = R.revenue_breakdown(wd, keys).select(
        F.lit("weekday_sessions").alias("section"), F.col("weekday").cast("string").alias("item"),
        F.col("sessions").cast("double").alias("value"),
    )
    scatter = R.revenue_vs_pageviews(s).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("scatter").alias("section"), F.lit("purchasing_sessions").alias("item"), "value"
    )
    return daily.unionByName(corr).unionByName(freq).unionByName(weekday).unionByName(scatter)
