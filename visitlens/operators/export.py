"""The external analytics export: typed rows, the join to sessions, and audits.

The export's visit id is the text after the first dot of its client id.  A
session matches an export row when its visitId, written as decimal text,
equals that text exactly.  Export visit ids are start seconds shared by every
visitor who started in that second, so the join can match several sessions,
and repeated export rows multiply session rows; the audits measure both from
per-key counts without building the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from visitlens.functions.measures import (
    count_text, duration_text, money_text, percent_text, visit_id_from_client_id,
)

EXT_MEASURES = [
    "ext_sessions", "ext_avg_session_seconds", "ext_bounce_rate", "ext_revenue", "ext_transactions",
    "ext_goal_conversion_rate",
]
#: Export measures that restate the session's own outcome, kept out of model features.
OUTCOME_MEASURES = ["ext_revenue", "ext_transactions"]


def typed_export(raw: DataFrame, split: str) -> DataFrame:
    """One row per raw export row (repeats kept), measures parsed; visitId NULL without a dot."""
    return raw.select(
        F.lit(split).alias("split"),
        "client_id",
        visit_id_from_client_id("client_id").alias("visitId"),
        count_text("sessions").alias("ext_sessions"),
        duration_text("avg_session_duration").alias("ext_avg_session_seconds"),
        percent_text("bounce_rate").alias("ext_bounce_rate"),
        money_text("revenue").alias("ext_revenue"),
        count_text("transactions").alias("ext_transactions"),
        percent_text("goal_conversion_rate").alias("ext_goal_conversion_rate"),
    )


def duplicate_keys(export: DataFrame) -> DataFrame:
    """(split, visitId) held by two or more export rows: rows and distinct full rows."""
    raw_cols = ["client_id"] + EXT_MEASURES
    per_row = export.where(F.col("visitId").isNotNull()).groupBy("split", "visitId", *raw_cols).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_row.groupBy("split", "visitId").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("rows") >= 2)


def session_visit_key(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("_vid", F.col("visitId").cast("string"))


#: Export rows per visit id above which the key is spread over salt buckets.
HOT_KEY_ROWS = 100_000
#: Most hot keys whose table is broadcast; a larger table is joined by a shuffle.
BROADCAST_HOT_KEYS = 100_000


def enrich(sessions: DataFrame, export: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Left join of sessions to export rows of the same split on visit id text.

    One row per matching (session, export row) pair and one row per unmatched
    session; export measures of unmatched rows, and NULL measures of matched
    ones, become 0.  ``matched`` tells them apart.  Both inputs need ``split``.

    A visit id with more than ``hot_key_rows`` export rows is joined apart: its
    export rows are spread over ceil(rows / hot_key_rows) salt buckets and its
    sessions are repeated once per bucket, so no task receives the whole key.
    Hot keys always have export rows, so every one of their sessions matches
    and their part needs no unmatched rows.
    """
    keys = ["split", "_vid"]
    ex = export.where(F.col("visitId").isNotNull()).select(
        "split", F.col("visitId").alias("_vid"), *EXT_MEASURES, F.lit(True).alias("_m")
    )
    left = session_visit_key(sessions)
    hot = ex.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_key_rows)
    hot = hot.select(*keys, F.ceil(F.col("_n") / F.lit(hot_key_rows)).cast("int").alias("_buckets"))
    n_hot = hot.count()
    if n_hot == 0:
        joined = left.join(ex, keys, "left")
    else:
        hot = F.broadcast(hot) if n_hot <= BROADCAST_HOT_KEYS else hot
        cold = left.join(hot, keys, "left_anti").join(ex.join(hot, keys, "left_anti"), keys, "left")
        # Any assignment of export rows to buckets gives the same join, so the
        # row position can pick the bucket (repeated rows still spread).
        salted_ex = ex.join(hot, keys).withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in EXT_MEASURES], F.monotonically_increasing_id()),
                            F.col("_buckets")).cast("int")
        ).drop("_buckets")
        repeated = left.join(hot, keys).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))).drop("_buckets")
        joined = cold.unionByName(repeated.join(salted_ex, keys + ["_salt"]).drop("_salt"))
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast(export.schema[c].dataType)) for c in EXT_MEASURES}
    return joined.withColumns(zero).withColumn("matched", F.coalesce(F.col("_m"), F.lit(False))).drop("_vid", "_m")


def match_audit(sessions: DataFrame, export: DataFrame) -> DataFrame:
    """Per split: sessions, matched sessions, export rows, rows without a visit id,
    rows matching no session, rows of the left join and the largest fan-out.

    Computed from per-key counts of both sides, so a popular key costs one row.
    """
    s_keys = session_visit_key(sessions).groupBy("split", "_vid").agg(F.count(F.lit(1)).alias("n_s"))
    e_keys = export.where(F.col("visitId").isNotNull()).groupBy("split", F.col("visitId").alias("_vid")).agg(
        F.count(F.lit(1)).alias("n_e")
    )
    both = s_keys.join(e_keys, ["split", "_vid"], "full")
    per_split = both.groupBy("split").agg(
        F.sum(F.coalesce("n_s", F.lit(0))).alias("sessions"),
        F.sum(F.when(F.col("n_e").isNotNull(), F.col("n_s")).otherwise(0)).alias("matched_sessions"),
        F.sum(F.when(F.col("n_s").isNull(), F.col("n_e")).otherwise(0)).alias("export_rows_unmatched"),
        F.sum(F.col("n_s") * F.coalesce(F.col("n_e"), F.lit(1))).alias("joined_rows"),
        F.max(F.when(F.col("n_s").isNotNull(), F.col("n_e"))).alias("max_fanout"),
    )
    rows = export.groupBy("split").agg(
        F.count(F.lit(1)).alias("export_rows"), F.count_if(F.col("visitId").isNull()).alias("export_rows_no_visit_id")
    )
    return per_split.join(rows, "split", "full").select(
        "split",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ["sessions", "matched_sessions", "export_rows", "export_rows_no_visit_id", "export_rows_unmatched",
           "joined_rows", "max_fanout"]],
    )
