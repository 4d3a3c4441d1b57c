"""CSV files as records: fields may hold line breaks, a preamble may precede the header, and no line is lost.

Large files are read in blocks by many tasks.  Whether a line begins inside a
quoted field depends on all quotes before it, so each block counts its own, a
small table of blocks adds them up along every file, and only the lines of
records that span lines are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.runtime import materialize

PREAMBLE, HEADER, RECORD = 0, 1, 2
#: Blocks of files whose table is broadcast; a larger table is joined by a shuffle.
BROADCAST_BLOCKS = 500_000


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line its place in its block, its kind, and whether an odd number of the block's quotes precede it."""
    key, place, quotes, begun = None, 0, 0, True
    for batch in batches:
        file, block, is_header, odd = (batch.column(c) for c in ("file", "block", "is_header", "odd"))
        block, is_header, odd = block.to_numpy(), is_header.to_numpy(zero_copy_only=False), odd.to_numpy()
        names = file.dictionary_encode().indices.to_numpy()
        change = np.flatnonzero((np.diff(names) != 0) | (np.diff(block) != 0)) + 1
        at, kind, inside = np.zeros(len(block), np.int64), np.full(len(block), RECORD, np.int32), np.zeros(len(block), np.int32)
        for start, end in zip([0, *change], [*change, len(block)], strict=True):
            if start == end:
                continue
            if (here := (file[start].as_py(), int(block[start]))) != key:
                key, place, quotes, begun = here, 0, 0, bool(block[start])
            at[start:end] = place + np.arange(end - start)
            place, first = place + end - start, start
            if not begun:
                found = np.flatnonzero(is_header[start:end])
                first = start + found[0] + 1 if len(found) else end
                kind[start:first] = PREAMBLE
                if len(found):
                    kind[first - 1], begun = HEADER, True
            sums = quotes + np.cumsum(odd[first:end])
            inside[first:end], quotes = (sums - odd[first:end]) % 2, int(sums[-1]) % 2 if end > first else quotes
        yield pa.RecordBatch.from_arrays([batch.column("value"), file, batch.column("block"), batch.column("odd"), pa.array(at), pa.array(kind), pa.array(inside)],
                                         names=["value", "file", "block", "odd", "at", "kind", "inside"])


def csv_records(spark: SparkSession, path: str, header_prefix: str = "") -> DataFrame:
    """Every record and preamble line below ``path``: ``file``, ``line`` (from 0), ``kind``, ``text``, and the file's ``header``.

    The header is a file's first line that starts with ``header_prefix``, and lies in
    its first block.  Without one, all lines are preamble.  Blank lines are left out.
    """
    text = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.ltrim(text, F.lit("﻿")).startswith(header_prefix).alias("is_header"),
        ((F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2).alias("odd"))
    numbered = lines.mapInArrow(_numbered, "value string, file string, block long, odd int, at long, kind int, inside int")
    along = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy("file", "block").agg(
        F.count("*").alias("lines"), (F.sum(F.when(F.col("kind") == RECORD, F.col("odd")).otherwise(0)) % 2).alias("odd"),
        F.max(F.when(F.col("kind") == HEADER, F.col("value"))).alias("header"))
    blocks = materialize(blocks.select(
        "file", "block", F.coalesce(F.sum("lines").over(along), F.lit(0)).alias("before"), F.coalesce(F.sum("odd").over(along), F.lit(0)).alias("quotes"),
        F.max("header").over(Window.partitionBy("file")).alias("header")))
    placed = numbered.join(F.broadcast(blocks) if blocks.count() <= BROADCAST_BLOCKS else blocks, ["file", "block"]).select(
        "file", (F.col("before") + F.col("at")).alias("line"), "kind", F.col("value").alias("text"), "header",
        ((F.col("inside") + F.col("quotes")) % 2 == 1).alias("inside"), (F.col("odd") == 1).alias("odd"))
    alone = (F.col("kind") != RECORD) | ~F.col("inside") & ~F.col("odd")
    number = F.sum(F.when(F.col("inside"), 0).otherwise(1)).over(Window.partitionBy("file").orderBy("line"))
    pieces = placed.where(~alone).withColumn("record", number).groupBy("file", "record").agg(
        F.min("line").alias("line"), F.first("kind").alias("kind"), F.first("header").alias("header"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "text"))), lambda x: x["text"]), "\n").alias("text"))
    columns = ["file", "line", "kind", F.regexp_replace("text", "\r$", "").alias("text"), F.regexp_replace(F.ltrim("header", F.lit("﻿")), "\r$", "").alias("header")]
    return placed.where(alone).select(*columns).union(pieces.select(*columns)).where((F.trim("text") != "") & (F.col("kind") != HEADER))


def csv_fields(records: DataFrame, width: int) -> DataFrame:
    """Adds ``names`` (the header's fields), ``fields`` (an empty field is null, a quoted empty one is empty text)
    and ``fits``: whether the record has exactly ``width`` fields, and its header too."""
    ddl = ", ".join(f"c{i} string" for i in range(width)) + ", bad string"
    split = lambda c: F.from_csv(F.col(c), ddl, {"escape": '"', "columnNameOfCorruptRecord": "bad"})
    whole = lambda c: F.col(c).isNotNull() & F.col(f"{c}.bad").isNull()
    array = lambda c: F.array(*[F.col(f"{c}.c{i}") for i in range(width)])
    parsed = records.withColumns({"_r": split("text"), "_h": split("header")})
    return parsed.select(*records.columns, array("_h").alias("names"), array("_r").alias("fields"), ((F.col("kind") == RECORD) & whole("_r") & whole("_h")).alias("fits"))
