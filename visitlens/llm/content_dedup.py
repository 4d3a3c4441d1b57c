"""Exact de-duplication by sorting whole texts.

Sampled splitters divide the normalised texts into ranges, an external sort
within each range brings equal texts together, and each text is compared in
full with its neighbour.  The splitters include the identifier, so copies of one
text that hold a large share of all rows spread over many ranges; the runs at
the edges of ranges, two for each at most, are then put together.

Texts are equal if they are identical after lower-casing A-Z; null counts as
empty.  All rows are returned, repeated ones too; among rows with the same
identifier any one may stay.  A null identifier stays only if its text has no
other.  An empty table gives an empty table; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

#: Bytes of a text that splitters hold; longer equal beginnings are told apart by a hash of the whole.
SPLITTER_BYTES = 48


def mark_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns ``id_col``, ``keep_id`` (the identifier that stays, the smallest
    or largest of the equal texts), ``group_size``, ``kept`` and ``text_sha256``."""
    kind = docs.schema[id_col].dataType
    key, largest = F.col(id_col), keep == "largest"
    rows = docs.select(key.alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = rows.select("id", _lower(F.col("text")).alias("text")).withColumn("hash", F.xxhash64("text"))
    start = F.substring("text", 1, SPLITTER_BYTES)
    ordered = rows.repartitionByRange(start, "hash", F.hash("id"), "id").sortWithinPartitions(start, "hash", "text", F.col("id").asc_nulls_last())
    runs = stored(ordered.select(F.col("id").cast("string"), "text", F.spark_partition_id().alias("part")).mapInPandas(
        _runs(largest), "id string, keep string, size long, sha string, edge long, edge_text binary"), "runs")

    typed = F.col("id").cast(kind)
    edges = runs.where("edge is not null").groupBy("edge").agg(
        (F.max if largest else F.min)(typed).alias("keep"), F.count("*").alias("size"), F.max("edge_text").alias("edge_text"))
    whole = edges.groupBy("edge_text").agg((F.max if largest else F.min)("keep").alias("edge_keep"), F.sum("size").alias("edge_size"),
                                          F.collect_list("edge").alias("edges"))
    whole = whole.select(F.explode("edges").alias("edge"), "edge_keep", "edge_size")  # two rows a range at most
    out = runs.join(F.broadcast(whole), "edge", "left").select(
        typed.alias(id_col), F.coalesce("edge_keep", F.col("keep").cast(kind)).alias("keep_id"),
        F.coalesce("edge_size", "size").alias("group_size"), F.col("sha").alias("text_sha256"))
    return out.select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _lower(data):
    """Lower-cases A-Z and nothing else."""
    return F.translate(data.cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").cast("binary")


def _runs(largest: bool):
    """Compares neighbours; the first and the last run of a range get an ``edge``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text, ids, part, count = None, [], 0, 0
        columns = ["id", "keep", "size", "sha", "edge", "edge_text"]

        def rows(last: bool) -> Iterator[list]:
            edge = 2 * part if count == 1 else 2 * part + 1 if last else None
            sha, known = hashlib.sha256(text).hexdigest(), [i for i in ids if i is not None]
            keep = (known[-1] if largest else known[0]) if known else None
            for i, one in enumerate(ids):
                yield [one, keep, len(ids), sha, edge, text if edge is not None and not i else None]

        for batch in batches:
            out = []
            for one, data, part in batch[["id", "text", "part"]].itertuples(index=False):
                if data != text:
                    if ids:
                        out += rows(False)
                    text, ids, count = data, [], count + 1
                ids.append(one)
            yield pd.DataFrame(out, columns=columns)
        if ids:
            yield pd.DataFrame(rows(True), columns=columns)

    return run
