"""From raw documents to training windows, in stages that are each kept as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import line_dedup, near_duplicates, packing, quality_rules, secret_scan
from visitlens.llm.storage import Steps


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` as the text now has it."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are unusual for their language and source."""
    return quality_rules.filter_quality(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes passages that earlier documents have, and documents of which nothing is left."""
    cleaned = line_dedup.remove_shared_lines(docs)
    left = (F.col("removed_lines") == 0) | (F.btrim("text", F.lit(quality_rules.SPACE)) != "")
    return with_length(cleaned.where(left), docs.columns)


def similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.keep_first_of_groups(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blanks out secrets."""
    return with_length(secret_scan.redact_secrets(docs), docs.columns)


def windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of what is left into windows, with little memory beside that of the stages before."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), words=100_000)


STAGES = [("quality rules", quality), ("line dedup", shared_lines), ("near duplicates", similar_texts),
          ("secret scan", secrets), ("packing", windows)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; a stage's table is deleted once the next one is written.

    Null and empty texts, and repeated rows, are treated as each stage's operator
    says; an empty table gives an empty one, and columns other than those of ``documents`` are carried along."""
    docs, steps = spark.read.parquet(f"{sf_dir}/documents.parquet"), Steps(spark, "corpus")
    for _, stage in STAGES[:-1]:
        docs = steps.store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
