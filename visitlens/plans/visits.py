"""Queries on the order of visits: paths to purchases, attribution, returning visitors, history
before each visit, checks of the log, and drift of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import history
from visitlens.operators import visits as VI
from visitlens.operators.export import typed_export
from visitlens.plans.export import BOTH_SPLITS_CTE, typed_export_sql
from visitlens.plans.inputs import both_splits, sessions
from visitlens.plans.sql_common import TRAIN
from visitlens.runtime import new_run_dir, written
from visitlens.sources.tables import SPLITS, read_export, table_path


def visitor_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels lead a visitor to the first purchase."""
    return VI.channel_paths(sessions(spark, data_dir, "train"))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the channels that led to it: first touch, last touch and equal shares."""
    return VI.channel_attribution(sessions(spark, data_dir, "train"))


def weekly_returning_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return VI.weekly_returning_share(both_splits(spark, data_dir))


def visitor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return VI.cohort_retention(both_splits(spark, data_dir))


def export_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export measures of matched visits against the visits' own, by month, to spot export lag."""
    train, test = (typed_export(read_export(spark, data_dir, s).distinct(), s) for s in SPLITS)
    links = spark.read.schema("client_number string, fullVisitorId string").parquet(table_path(data_dir, "client_links"))
    return VI.export_measure_drift(both_splits(spark, data_dir), train.unionByName(test), links)


def visit_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every visit, what its visitor had done before it, without looking ahead."""
    return history.visit_history(both_splits(spark, data_dir))


def session_consistency_checks(spark: SparkSession, data_dir: str, broken_dir: str | None = None) -> DataFrame:
    """How many rows break each rule that the columns of the log should keep.

    Writes the rows that break one to ``broken_dir`` (a new folder by default), by rule."""
    checked = written(history.checked_rows(both_splits(spark, data_dir)), "checked-sessions")
    broken = checked.where(F.size("broken") > 0).withColumn("rule", F.explode("broken")).drop("checked", "broken")
    broken.write.partitionBy("rule").parquet(f"{broken_dir or new_run_dir(spark, 'inconsistent-sessions')}/rows")
    return history.rule_counts(checked, list(SPLITS))


# Reference SQL (DuckDB).
_VISITS = TRAIN + """, v AS (SELECT fullVisitorId, visitId, CAST(sum(coalesce(totals_transactionRevenue, 0)) AS BIGINT) AS revenue,
  min((visitStartTime, date, channelGrouping)) AS f FROM s GROUP BY ALL),
w AS (SELECT fullVisitorId, visitId, revenue, f[1] AS start, f[3] AS channel,
  coalesce(sum(CAST(revenue > 0 AS INT)) OVER (PARTITION BY fullVisitorId ORDER BY f[1], visitId
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey FROM v)
"""

VISITOR_CHANNEL_PATHS_SQL = _VISITS + """SELECT fullVisitorId,
  coalesce(list(channel ORDER BY start, visitId) FILTER (revenue <= 0), []) AS channels, count(*) - 1 AS visits_before,
  max(channel) FILTER (revenue > 0) AS purchase_channel, max(start) FILTER (revenue > 0) AS purchase_start
FROM w WHERE journey = 0 GROUP BY fullVisitorId HAVING max(revenue) > 0"""

CHANNEL_ATTRIBUTION_SQL = _VISITS + """, j AS (SELECT *, greatest(max(revenue) OVER p, 0) AS r, count(*) OVER p AS n,
  first_value(channel) OVER o AS a, last_value(channel) OVER o AS z, row_number() OVER (PARTITION BY fullVisitorId, journey, channel) AS k
  FROM w WINDOW p AS (PARTITION BY fullVisitorId, journey), o AS (PARTITION BY fullVisitorId, journey ORDER BY start, visitId
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT channel AS channelGrouping, count_if(k = 1 AND r > 0) AS journeys,
  CAST(sum(CASE WHEN k = 1 AND channel = a THEN r ELSE 0 END) AS BIGINT) AS first_touch_revenue,
  CAST(sum(CASE WHEN k = 1 AND channel = z THEN r ELSE 0 END) AS BIGINT) AS last_touch_revenue, sum(r // n) + sum((r % n) / n) AS linear_revenue
FROM j GROUP BY channel"""

_DAYS = BOTH_SPLITS_CTE + """, d AS (SELECT fullVisitorId, visitId,
  min(CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE)) AS day
  FROM ss WHERE length(CAST(date AS VARCHAR)) = 8 GROUP BY ALL HAVING day IS NOT NULL)
"""

WEEKLY_RETURNING_SHARE_SQL = _DAYS + """, p AS (SELECT fullVisitorId, CAST(date_trunc('week', day) AS DATE) AS week_start FROM d),
f AS (SELECT *, min(week_start) OVER (PARTITION BY fullVisitorId) AS first FROM p)
SELECT week_start, count(*) AS sessions, CAST(count_if(first < week_start) AS BIGINT) AS returning_sessions,
  count_if(first < week_start) / count(*) AS returning_share FROM f GROUP BY week_start"""

VISITOR_COHORT_RETENTION_SQL = _DAYS + """, p AS (SELECT DISTINCT fullVisitorId, CAST(date_trunc('month', day) AS DATE) AS month FROM d),
f AS (SELECT *, min(month) OVER (PARTITION BY fullVisitorId) AS cohort_month FROM p),
c AS (SELECT cohort_month, count(DISTINCT fullVisitorId) AS cohort_visitors FROM f GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_visitors,
  count(*) AS active_visitors, count(*) / cohort_visitors AS retention FROM f JOIN c USING (cohort_month) GROUP BY cohort_month, month, cohort_visitors"""

EXPORT_MEASURE_DRIFT_SQL = BOTH_SPLITS_CTE + f""", x AS ({' UNION ALL '.join(
    typed_export_sql(f'(SELECT DISTINCT * FROM export_{s})', s) for s in SPLITS)}),
v AS (SELECT split, fullVisitorId, visitId, sum(coalesce(totals_transactionRevenue, 0)) AS revenue, max(visitNumber) AS number,
  max(CAST(totals_bounces IS NOT NULL AS INT)) AS bounced,
  CAST(date_trunc('month', min(try_strptime(CAST(date AS VARCHAR), '%Y%m%d')) FILTER (length(CAST(date AS VARCHAR)) = 8)) AS DATE) AS month
  FROM ss GROUP BY ALL HAVING month IS NOT NULL),
p AS (SELECT x.*, v.* EXCLUDE (split, visitId) FROM x JOIN (SELECT DISTINCT * FROM client_links) l ON split_part(x.client_id, '.', 1) = l.client_number
  JOIN v ON v.split = x.split AND v.fullVisitorId = l.fullVisitorId AND CAST(v.visitId AS VARCHAR) = x.visitId),
m AS (SELECT split, month, 'visits' AS measure, CAST(ext_sessions AS DOUBLE) AS e, CAST(number AS DOUBLE) AS s FROM p
  UNION ALL SELECT split, month, 'bounces', ext_bounce_rate / 100, bounced FROM p
  UNION ALL SELECT split, month, 'revenue', ext_revenue, revenue / 1000000 FROM p WHERE split = 'train'
  UNION ALL SELECT split, month, 'transactions', ext_transactions, CAST(revenue > 0 AS INT) FROM p WHERE split = 'train')
SELECT split, month, measure, count(*) AS pairs, sum(e) AS export_total, sum(s) AS session_total FROM m WHERE e IS NOT NULL GROUP BY ALL"""

VISIT_HISTORY_FEATURES_SQL = BOTH_SPLITS_CTE + """, v AS (SELECT fullVisitorId, visitId, min(visitStartTime) AS start,
  sum(coalesce(totals_transactionRevenue, 0)) AS revenue, sum(coalesce(totals_pageviews, 0)) AS pageviews FROM ss GROUP BY ALL)
SELECT fullVisitorId, visitId, start, count(*) OVER p AS visits_before, count(*) OVER (r RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING) AS visits_30d,
  count(CASE WHEN revenue > 0 THEN 1 END) OVER p AS purchases_before, CAST(coalesce(sum(revenue) OVER p, 0) AS BIGINT) AS revenue_before,
  CAST(coalesce(sum(pageviews) OVER p, 0) AS BIGINT) AS pageviews_before, start - max(start) OVER p AS seconds_since_visit,
  start - max(CASE WHEN revenue > 0 THEN start END) OVER p AS seconds_since_purchase
FROM v WINDOW r AS (PARTITION BY fullVisitorId ORDER BY start), p AS (PARTITION BY fullVisitorId ORDER BY start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

_RULES_SQL = {
    "visitor_id": "regexp_full_match(fullVisitorId, '[0-9]{19}')",
    "session_id": "sessionId = fullVisitorId || '_' || visitId",
    "local_day": "date = CAST(strftime(make_timestamp((visitStartTime - 28800) * 1000000), '%Y%m%d') AS BIGINT)",
    "visit_id": "visitId <= visitStartTime",
    "visit_order": "CASE WHEN fullVisitorId IS NOT NULL AND visitStartTime IS NOT NULL AND visitNumber IS NOT NULL THEN coalesce(highest < visitNumber, true) END",
    "mobile": "device_isMobile = (device_deviceCategory IN ('mobile', 'tablet'))",
    "bounce": "(coalesce(totals_bounces, 0) = 1) = (totals_hits = 1)",
    "new_visit": "(coalesce(totals_newVisits, 0) = 1) = (visitNumber = 1)",
    "pageviews": "totals_pageviews <= totals_hits",
}
SESSION_CONSISTENCY_CHECKS_SQL = BOTH_SPLITS_CTE + f""", h AS (SELECT *, max(visitNumber) OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime
  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest FROM ss),
k AS ({' UNION ALL '.join(f"SELECT split, '{name}' AS rule, {holds} AS holds FROM h" for name, holds in _RULES_SQL.items())})
SELECT split, rule, count(holds) AS checked, count_if(NOT holds) AS broken FROM k GROUP BY ALL"""
