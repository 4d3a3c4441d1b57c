"""Audits of the raw visit rows: exact repeats and visits split across days."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from visitlens.operators.sessions import json_fingerprint
from visitlens.schemas import SCALAR_COLUMNS


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct full rows occurring at least twice, valid JSON or not, with their copies.

    Rows are grouped on the scalar columns exactly and a 128-bit fingerprint of
    the JSON text, so the shuffle does not move the JSON itself.
    """
    keyed = raw.select(*SCALAR_COLUMNS, *json_fingerprint())
    return (
        keyed.groupBy(*keyed.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("sessionId", "date", "visitStartTime", "copies")
    )


def split_sessions(sessions: DataFrame) -> DataFrame:
    """Session ids held by sessions on two or more local dates."""
    per_day = sessions.groupBy("sessionId", "date").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_day.groupBy("sessionId")
        .agg(
            F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("days") >= 2)
    )
