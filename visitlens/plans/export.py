"""Export queries: typed export rows, enrichment of sessions, and join audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from visitlens.operators import export as X
from visitlens.operators.audits import repeated_rows, split_sessions as split_sessions_op
from visitlens.plans.inputs import both_splits, sessions
from visitlens.plans.sql_common import TRAIN, valid_sessions_cte
from visitlens.runtime import new_run_dir, written
from visitlens.sources.csv_records import RECORD
from visitlens.sources.tables import SPLITS, csv_path, export_records, exports_of_records, leftovers, read_export, read_sessions


def typed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for split in SPLITS:
        t = X.typed_export(read_export(spark, data_dir, split), split)
        out = t if out is None else out.unionByName(t)
    return out


def ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes both export tables as typed rows with the derived visit id, which is
    NULL where the client id has none, and returns them."""
    return written(typed_exports(spark, data_dir), "export")


def load_export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed export rows of ``export_train.csv`` and ``export_test.csv`` (files, or folders of files) in ``data_dir``.

    Writes to ``out_dir`` (a new folder by default) the ``export`` table, the
    ``odd_lines`` that gave no row, with their file, and a ``report`` of lines read, kept and set aside per split."""
    out_dir = out_dir or new_run_dir(spark, "export-csv")
    typed, odd, counts = [], [], []
    for split in SPLITS:
        records = written(export_records(spark, csv_path(data_dir, f"export_{split}")), "export-records")
        typed.append(X.typed_export(exports_of_records(records), split))
        odd.append(leftovers(records).where("kind = 'record'").select(F.lit(split).alias("split"), "file", "line", "value"))
        counts.append(records.where(F.col("kind") == RECORD).agg(F.lit(split).alias("split"), F.count("*").alias("lines_read"), F.count_if("fits").alias("kept"),
                                                                 F.count_if(~F.col("fits")).alias("set_aside")))
    for name, (train, test) in {"export": typed, "odd_lines": odd, "report": counts}.items():
        train.unionByName(test).write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/export")


def export_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.duplicate_keys(typed_exports(spark, data_dir)).select("split", "visitId", "rows", "distinct_rows")


def enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the sessions with their export measures and returns them."""
    out = X.enrich(both_splits(spark, data_dir), typed_exports(spark, data_dir))
    return written(out.select("split", "fullVisitorId", "sessionId", "visitId", "date", *X.EXT_MEASURES, "matched"), "enriched-sessions")


def export_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.match_audit(both_splits(spark, data_dir), typed_exports(spark, data_dir))


def repeated_session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_rows(read_sessions(spark, data_dir, "train"))


def split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_sessions_op(sessions(spark, data_dir, "train")).select(
        "sessionId", "days", "first_date", "last_date", "rows"
    )


# Reference SQL (DuckDB).
def typed_export_sql(table: str, split: str) -> str:
    num = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
    def count(c): return (f"CASE WHEN regexp_matches(replace(trim({c}), ',', ''), '^[+-]?[0-9]{{1,18}}$') "
                          f"THEN CAST(replace(trim({c}), ',', '') AS BIGINT) END")
    def pct(c): return (f"CASE WHEN regexp_matches(regexp_replace(trim({c}), '[%,]', '', 'g'), {num}) "
                        f"THEN CAST(regexp_replace(trim({c}), '[%,]', '', 'g') AS DOUBLE) END")
    def money(c): return (f"CASE WHEN regexp_matches(regexp_replace(trim({c}), '[$,]', '', 'g'), {num}) "
                          f"THEN CAST(regexp_replace(trim({c}), '[$,]', '', 'g') AS DOUBLE) END")
    dur = ("CASE WHEN regexp_matches(trim(avg_session_duration), '^[0-9]{1,9}:[0-5]?[0-9]:[0-5]?[0-9]$') THEN "
           "CAST(split_part(trim(avg_session_duration), ':', 1) AS BIGINT) * 3600 + "
           "CAST(split_part(trim(avg_session_duration), ':', 2) AS BIGINT) * 60 + "
           "CAST(split_part(trim(avg_session_duration), ':', 3) AS BIGINT) END")
    return f"""SELECT '{split}' AS split, client_id,
  CASE WHEN strpos(client_id, '.') > 0 THEN substr(client_id, strpos(client_id, '.') + 1) END AS visitId,
  {count('sessions')} AS ext_sessions, {dur} AS ext_avg_session_seconds, {pct('bounce_rate')} AS ext_bounce_rate,
  {money('revenue')} AS ext_revenue, {count('transactions')} AS ext_transactions,
  {pct('goal_conversion_rate')} AS ext_goal_conversion_rate
FROM {table}"""


_EXPORTS = f"({typed_export_sql('export_train', 'train')} UNION ALL {typed_export_sql('export_test', 'test')})"
INGEST_EXPORT_SQL = f"SELECT * FROM {_EXPORTS}"

EXPORT_DUPLICATE_KEYS_SQL = f"""WITH e AS (SELECT * FROM {_EXPORTS} WHERE visitId IS NOT NULL),
r AS (SELECT split, visitId, count(*) AS n FROM e GROUP BY ALL)
SELECT split, visitId, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT e) AS BIGINT) AS distinct_rows
FROM e GROUP BY split, visitId HAVING count(*) >= 2"""

BOTH_SPLITS_CTE = ("WITH " + valid_sessions_cte("sessions_train", "s") + ",\n" + valid_sessions_cte("sessions_test", "t")
         + ",\nss AS (SELECT 'train' AS split, * FROM s UNION ALL SELECT 'test' AS split, * FROM t),\n"
         + f"e AS (SELECT * FROM {_EXPORTS})\n")

ENRICH_SESSIONS_SQL = BOTH_SPLITS_CTE + """SELECT ss.split, ss.fullVisitorId, ss.sessionId, ss.visitId, ss.date,
  coalesce(e.ext_sessions, 0) AS ext_sessions, coalesce(e.ext_avg_session_seconds, 0) AS ext_avg_session_seconds,
  coalesce(e.ext_bounce_rate, 0) AS ext_bounce_rate, coalesce(e.ext_revenue, 0) AS ext_revenue,
  coalesce(e.ext_transactions, 0) AS ext_transactions, coalesce(e.ext_goal_conversion_rate, 0) AS ext_goal_conversion_rate,
  e.split IS NOT NULL AS matched
FROM ss LEFT JOIN e ON ss.split = e.split AND CAST(ss.visitId AS VARCHAR) = e.visitId"""

EXPORT_MATCH_AUDIT_SQL = BOTH_SPLITS_CTE + """, sk AS (SELECT split, CAST(visitId AS VARCHAR) AS vid, count(*) AS n_s FROM ss GROUP BY ALL),
ek AS (SELECT split, visitId AS vid, count(*) AS n_e FROM e WHERE visitId IS NOT NULL GROUP BY ALL),
b AS (SELECT coalesce(sk.split, ek.split) AS split, n_s, n_e FROM sk FULL JOIN ek ON sk.split = ek.split AND sk.vid = ek.vid),
p AS (SELECT split, sum(coalesce(n_s, 0)) AS sessions, sum(CASE WHEN n_e IS NOT NULL THEN n_s ELSE 0 END) AS matched_sessions,
  sum(CASE WHEN n_s IS NULL THEN n_e ELSE 0 END) AS export_rows_unmatched, sum(n_s * coalesce(n_e, 1)) AS joined_rows,
  max(CASE WHEN n_s IS NOT NULL THEN n_e END) AS max_fanout FROM b GROUP BY split),
r AS (SELECT split, count(*) AS export_rows, count_if(visitId IS NULL) AS export_rows_no_visit_id FROM e GROUP BY split)
SELECT coalesce(p.split, r.split) AS split, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
  CAST(coalesce(matched_sessions, 0) AS BIGINT) AS matched_sessions, CAST(coalesce(export_rows, 0) AS BIGINT) AS export_rows,
  CAST(coalesce(export_rows_no_visit_id, 0) AS BIGINT) AS export_rows_no_visit_id,
  CAST(coalesce(export_rows_unmatched, 0) AS BIGINT) AS export_rows_unmatched,
  CAST(coalesce(joined_rows, 0) AS BIGINT) AS joined_rows, CAST(coalesce(max_fanout, 0) AS BIGINT) AS max_fanout
FROM p FULL JOIN r ON p.split = r.split"""

REPEATED_SESSION_ROWS_SQL = """SELECT sessionId, date, visitStartTime, CAST(count(*) AS BIGINT) AS copies
FROM sessions_train GROUP BY ALL HAVING count(*) >= 2""".replace(
    "GROUP BY ALL", "GROUP BY fullVisitorId, sessionId, visitId, visitNumber, visitStartTime, date, channelGrouping, "
    "socialEngagementType, device, geoNetwork, totals, trafficSource"
)

SPLIT_SESSIONS_SQL = TRAIN + """SELECT sessionId, CAST(count(DISTINCT date) AS BIGINT) AS days, min(date) AS first_date,
  max(date) AS last_date, CAST(count(*) AS BIGINT) AS rows FROM s GROUP BY sessionId HAVING count(DISTINCT date) >= 2"""
