"""The text operators over whole tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (byte_bpe, centroid_clusters, chat_format, content_dedup, license_scan, line_dedup, lm_scoring,
                           near_duplicates, packing, quality_rules, secret_scan, top_products, vector_codes)
from visitlens.llm.storage import stored


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def checksum(numbers: np.ndarray) -> str:
    """SHA-256 of whole numbers written in decimal with commas between."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is under a byte model of the corpus, to find odd texts."""
    return lm_scoring.score_texts(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which texts stay: long enough, not repetitive, and usual for their language and source."""
    report = quality_rules.quality_report(documents(spark, data_dir))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.size("failed") == 0)).alias("kept"), F.col("failed").alias("failed_rules"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training windows of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer("word_bpe_49k.json"), with_ids=False)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), k=4, percent=85)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each text, with checksums of its tokens and of the text decoded from them."""
    return byte_bpe.encode_texts(documents(spark, data_dir), tokenizer("byte_bpe_50k.json"), keep=())


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each text; the newest document stays."""
    return content_dedup.mark_copies(documents(spark, data_dir), keep="largest")


def without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return line_dedup.remove_shared_lines(documents(spark, data_dir)).select("doc_id", "removed_lines", "sources", "text")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each text."""
    return license_scan.scan_licenses(documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each text, by kind and place."""
    found = secret_scan.find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = secret_scan.joined(F.filter(spans, lambda s: s.kind != "guess"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"), secret_scan.joined(spans).alias("spans"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations with legal roles, rendered for training."""
    return chat_format.format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen groups of similar vectors, with how tight each group is."""
    members, centroids = centroid_clusters.cluster_vectors(embeddings(spark, data_dir))
    sums = {r["cluster"]: r["s"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    groups = spark.createDataFrame([(c, s, sum(sums.values()), checksum(centroids[c])) for c, s in sums.items()],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(groups), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return top_products.top_products(embeddings(spark, data_dir), F.col("vec_id") % 100 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with what each loses and what its label's vectors lose together."""
    codes, books = vector_codes.code_vectors(embeddings(spark, data_dir), keep=["label"])
    codes = stored(codes, "codes")
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(checksum(books)).alias("codebooks_sha256"))
