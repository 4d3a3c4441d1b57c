"""Reading the raw tables.

Parquet tables are read with their explicit schema, so identifiers such as
``fullVisitorId`` stay text and a file with extra columns still loads.  A folder
may hold the raw CSV files (``sessions_train.csv`` and so on) instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from visitlens.runtime import path_exists
from visitlens.schemas import EXPORT_RAW, SESSIONS_RAW
from visitlens.sources.csv_records import PREAMBLE, csv_fields, csv_records

SPLITS = ("train", "test")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def csv_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.csv"


def _from_csv(spark: SparkSession, data_dir: str, name: str) -> bool:
    return not path_exists(spark, table_path(data_dir, name)) and path_exists(spark, csv_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spreads a table read as fewer splits than the cluster has task slots.

    JSON decoding is the costly step of every session query; a table stored as a
    few large row groups would otherwise be decoded by a few tasks.  Inputs
    with at least as many splits as slots (any large table) are left as read.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_sessions(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Raw visit rows of one split, with the explicit raw schema."""
    return spread(read_rows(spark, data_dir, split))


def read_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """The same rows in the partitions of their files."""
    name = f"sessions_{split}"
    if _from_csv(spark, data_dir, name):
        return read_sessions_csv(spark, csv_path(data_dir, name))
    return spark.read.schema(SESSIONS_RAW).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Raw export rows of one split, every measure as text."""
    name = f"export_{split}"
    if _from_csv(spark, data_dir, name):
        return read_export_csv(spark, csv_path(data_dir, name))
    return spark.read.schema(EXPORT_RAW).parquet(table_path(data_dir, name))


def session_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of visit CSV files, with whether they fit their file's header; see ``csv_fields``.
    All files have as many columns as the first, in any order."""
    return csv_fields(csv_records(spark, path), len(spark.read.option("escape", '"').csv(path).columns))


def sessions_of_records(records: DataFrame) -> DataFrame:
    """Visit rows of the records that fit their header.  Columns are found by name, in any
    order, and an empty field is empty text; a column without header is NULL."""
    def column(field) -> Column:
        at = F.array_position("names", F.lit(field.name))
        return F.when(at > 0, F.coalesce(F.get("fields", (at - 1).cast("int")), F.lit(""))).try_cast(field.dataType).alias(field.name)

    return records.where("fits").select(*[column(f) for f in SESSIONS_RAW])


def read_sessions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Visit rows of headed CSV files; fields may hold line breaks and doubled quotes."""
    return sessions_of_records(session_records(spark, path))


def export_records(spark: SparkSession, path: str, header_prefix: str = "Client Id") -> DataFrame:
    """Records of export CSV files, whose header follows a few lines of any text; see ``csv_fields``."""
    return csv_fields(csv_records(spark, path, header_prefix), len(EXPORT_RAW))


def exports_of_records(records: DataFrame) -> DataFrame:
    """Export rows of the records with exactly seven fields, all text, under the export's snake-case names;
    an empty measure is NULL, an empty client id is empty text."""
    fields = [F.get("fields", F.lit(i)).alias(f.name) for i, f in enumerate(EXPORT_RAW)]
    return records.where("fits").select(*fields).fillna("", ["client_id"])


def read_export_csv(spark: SparkSession, path: str, header_prefix: str = "Client Id") -> DataFrame:
    """Export rows of CSV files with a preamble."""
    return exports_of_records(export_records(spark, path, header_prefix))


def leftovers(records: DataFrame) -> DataFrame:
    """What gave no row: ``file``, ``line``, ``kind`` (preamble or record) and the text as ``value``."""
    kind = F.when(F.col("kind") == PREAMBLE, "preamble").otherwise("record")
    return records.where("not fits").select("file", "line", kind.alias("kind"), F.col("text").alias("value"))


def export_csv_leftovers(spark: SparkSession, path: str, header_prefix: str = "Client Id") -> DataFrame:
    """Lines of export CSV files that are read as no row: the preamble, and records with a missing or extra field."""
    return leftovers(export_records(spark, path, header_prefix))
