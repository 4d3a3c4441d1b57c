"""The inputs every query starts from, read from a folder of Parquet tables.

Decoding the JSON cells is the costly part of every session query, so the
distinct valid flat sessions of both splits are written once per input, as a
Parquet table partitioned by split under the shared checkpoint folder, and
queries read the columns they need from it.  The table is keyed by the input
files (path, size, modification time) and a format version, so a changed
input is decoded again; it is written to a temporary folder and renamed into
place, so a reader never sees a partial table.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from visitlens.operators.sessions import ROW_ID, TASK_ROWS, json_fingerprint, row_ids, valid_sessions, with_split
from visitlens.runtime import file_signature, materialize, path_exists, shared_root, write_once
from visitlens.schemas import FLAT_COLUMNS, JSON_COLUMNS
from visitlens.sources.tables import SPLITS, csv_path, read_sessions, table_path

#: Bumped when the flat sessions change meaning, so older stored tables are not read.
FLAT_VERSION = 4

#: Order that defines row positions of train sessions (the raw row, as columns in this order).
ROW_ORDER = ["visitStartTime", "sessionId", "date", *JSON_COLUMNS,
             "fullVisitorId", "visitId", "visitNumber", "channelGrouping", "socialEngagementType"]
#: The same order for rows from ``train_rows_in_order``.
PLACE = [*ROW_ORDER[:3], "tie"]
#: Most rows with a tie whose table is broadcast; a larger table is joined by a shuffle.
BROADCAST_TIES = 1_000_000


def input_signature(spark: SparkSession, data_dir: str, names: list[str]) -> list:
    """Path and files of the named tables; a changed input has another signature."""
    return [[path, file_signature(spark, path)] for name in names for path in (table_path(data_dir, name), csv_path(data_dir, name))]


def kept_path(spark: SparkSession, kind: str, *parts) -> str:
    """Where something made from the given inputs and settings is kept, to be found again by later runs."""
    return f"{shared_root(spark)}/visitlens-{kind}/{hashlib.sha256(json.dumps(parts, default=str).encode()).hexdigest()[:20]}"


def written_once(spark: SparkSession, path: str, make) -> str:
    """The path of a table partitioned by split, which ``make()`` gives if it isn't there yet."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_once(spark, path, lambda staging: make().write.partitionBy("split").parquet(staging))
    return path


def flat_sessions_table(spark: SparkSession, data_dir: str) -> str:
    """Path of the stored flat sessions of ``data_dir``, writing it first if needed."""
    def make() -> DataFrame:
        splits = [with_split(valid_sessions(read_sessions(spark, data_dir, split), row_id=True), split) for split in SPLITS]
        return splits[0].unionByName(splits[1])

    return written_once(spark, kept_path(spark, "flat", FLAT_VERSION, input_signature(spark, data_dir, [f"sessions_{s}" for s in SPLITS])), make)


def train_rows_in_order(spark: SparkSession, data_dir: str, *columns: str) -> tuple[DataFrame, int]:
    """Train sessions with ``ROW_ID``, the columns of ``PLACE`` and those named, and a number of tasks that can sort them.

    Sorted by ``PLACE``, rows stand as the raw rows sorted by ``ROW_ORDER`` do.  Only rows that
    agree in its first columns need their JSON text for that; they get their place among each other in ``tie``."""
    stored = spark.read.parquet(flat_sessions_table(spark, data_dir)).where(F.col("split") == "train")
    key, bounded = F.xxhash64(*PLACE[:-1]).alias("_key"), lambda df: F.broadcast(df) if df.count() <= BROADCAST_TIES else df
    alike = materialize(stored.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key"))
    raw = read_sessions(spark, data_dir, "train").select("*", key).join(bounded(alike), "_key", "left_semi")
    tie = F.row_number().over(Window.partitionBy("_key").orderBy(*ROW_ORDER))
    ties = materialize(raw.select("*", *json_fingerprint()).select(*row_ids(), tie.alias("tie")).groupBy(*ROW_ID).agg(F.min("tie").alias("tie")))
    rows = stored.select(*dict.fromkeys([*ROW_ID, *PLACE[:-1], *columns])).join(bounded(ties), ROW_ID, "left").fillna(0, ["tie"])
    return rows, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored.count() // TASK_ROWS))


def sessions(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Distinct valid flat sessions of one split."""
    stored = spark.read.parquet(flat_sessions_table(spark, data_dir))
    return stored.where(F.col("split") == split).select(*FLAT_COLUMNS)


def both_splits(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Distinct valid flat sessions of train and test, with a split column and, if named, those of ``ROW_ID``."""
    stored = spark.read.parquet(flat_sessions_table(spark, data_dir))
    return stored.select("split", *FLAT_COLUMNS, *extra)
