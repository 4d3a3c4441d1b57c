"""Streaming ingest and live aggregates of visit rows.

Rows are parsed exactly as in batch.  Exact repeats are removed by streaming
de-duplication on the scalar columns plus the JSON fingerprint, with a
watermark on the visit start: state is kept for ``watermark`` behind the
newest visit seen, which must exceed how late a genuine row can arrive (four
days in this feed).  A repeat arriving later than that is older than the
watermark and is dropped, which is what a repeat needs.

Sinks write each micro-batch into its own ``batch=<id>`` folder, staged and
renamed into place, so a batch replayed after a failure finds its folder
already written instead of adding to it; together with the checkpoint this
gives exactly-once tables.
Aggregates are written as changed rows per batch, and the current value of a
key is its row from the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions.calendar import epoch_to_timestamp, parse_compact_date
from visitlens.functions.json_cells import all_cells_ok, first_bad_cell, flat_leaf_columns, parse_cells
from visitlens.functions.measures import rate, revenue_or_zero
from visitlens.operators.sessions import json_fingerprint
from visitlens.runtime import write_once
from visitlens.schemas import SCALAR_COLUMNS, SESSIONS_RAW

WATERMARK = "5 days"
_FP = ["_fp_a", "_fp_b"]


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw visit rows of a folder of Parquet files (or one file) as a stream, files in arrival order."""
    reader = spark.readStream.schema(SESSIONS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    clean = path.rstrip("/")
    if clean.endswith(".parquet") and os.path.isfile(clean.removeprefix("file:")):
        # A single stored table file: watch its folder through a glob naming just that file.
        folder, name = clean.rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{{{name}}}")
    return reader.parquet(path)


def parsed_stream(raw: DataFrame) -> DataFrame:
    """Raw rows with their parsed cells and a validity flag."""
    return parse_cells(raw).withColumn("_ok", all_cells_ok())


def valid_flat_stream(parsed: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Distinct valid rows as flat columns, de-duplicated within the watermark."""
    flat = parsed.where(F.col("_ok")).select(
        *SCALAR_COLUMNS, *flat_leaf_columns(), *json_fingerprint(),
        epoch_to_timestamp("visitStartTime").alias("event_time"),
    )
    return (
        flat.withWatermark("event_time", watermark)
        .dropDuplicates([*SCALAR_COLUMNS, *_FP, "event_time"])
        .drop(*_FP)
    )


def _batch_writer(path: str):
    """A micro-batch writer that writes ``batch=<id>`` once; a batch replayed
    after a failure finds its folder written and adds nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.sparkSession, f"{path}/batch={batch_id}", lambda p: batch.write.parquet(p))

    return write


def start_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Streams raw rows into the flat sessions table and bad rows into the quarantine."""
    parsed = parsed_stream(raw_stream(spark, source, max_files_per_trigger))
    flat = valid_flat_stream(parsed)
    bad = parsed.where(~F.col("_ok")).select(
        *SESSIONS_RAW.fieldNames(), F.concat(F.lit("invalid JSON object in "), first_bad_cell()).alias("reason")
    )
    bad_writer, flat_writer = _batch_writer(quarantine), _batch_writer(table)
    writer = flat.writeStream.foreachBatch(flat_writer).option("checkpointLocation", f"{checkpoint}/flat")
    bad_q = bad.writeStream.foreachBatch(bad_writer).option("checkpointLocation", f"{checkpoint}/quarantine")
    if available_now:
        writer, bad_q = writer.trigger(availableNow=True), bad_q.trigger(availableNow=True)
    bad_q.start()
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches written by a batch-folder sink (the ``batch`` column included)."""
    return spark.read.parquet(path)


def current_state(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest written row of every key of an aggregate's changelog."""
    log = read_batches(spark, path)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, "v.*")


def start_aggregate(spark: SparkSession, aggregated: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update").foreachBatch(_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_revenue_aggregate(flat: DataFrame) -> DataFrame:
    return flat.groupBy(parse_compact_date("date").alias("date")).agg(
        F.sum(revenue_or_zero()).alias("revenue"),
        F.sum(F.coalesce(F.col("totals_pageviews"), F.lit(0))).cast("bigint").alias("pageviews"),
        F.count(F.lit(1)).alias("sessions"),
    )


def visitor_buy_aggregate(flat: DataFrame) -> DataFrame:
    return flat.groupBy("fullVisitorId").agg(
        F.count_if(F.col("totals_transactionRevenue").isNotNull() & (F.col("totals_transactionRevenue") != 0)).alias(
            "purchase_sessions"),
        F.max("visitNumber").alias("max_visit_number"),
    )


def channel_day_aggregate(flat: DataFrame) -> DataFrame:
    return flat.groupBy(parse_compact_date("date").alias("date"), "channelGrouping").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("totals_transactionRevenue").isNotNull() & (F.col("totals_transactionRevenue") != 0)).alias(
            "purchase_sessions"),
    )


def with_buy_probability(state: DataFrame) -> DataFrame:
    return state.withColumn("buy_probability", rate(F.col("purchase_sessions"), F.col("max_visit_number")))
