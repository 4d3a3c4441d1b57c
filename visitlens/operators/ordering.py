"""Positions in a total order, computed without a single-task window.

``global_index`` numbers rows 0..n-1: the rows are range-partitioned on the
order, sorted within partitions, and checkpointed so the partition bounds stay
fixed; each row's position is its partition's offset (from one count per
partition, a table as small as the number of partitions) plus its place in the
partition.  ``ordered_prefix_sum`` does the same with weights.  Folds,
permutations, dictionary codes and exact quantiles are built on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from visitlens.runtime import materialize

BROADCAST_TARGET_ROWS = 200_000
#: Ranks that the quantile join handles together.
RANK_STRETCH = 1_000_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _offsets(spark, totals: list[tuple[int, int]], name: str) -> DataFrame:
    running, rows = 0, []
    for pid, total in sorted(totals):
        rows.append((pid, running))
        running += total
    schema = T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField(name, T.LongType())])
    return spark.createDataFrame(rows, schema)


def global_index(df: DataFrame, order: list[Column], index_col: str = "row_index",
                 num_partitions: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Adds ``index_col``, the 0-based position of each row in ``order``.

    ``order`` must be a total order for the result to be repeatable.  With
    ``keep``, only those columns are kept (and checkpointed) once the rows are sorted.
    """
    n = _partitions(df, num_partitions)
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(*(keep or df.columns), F.monotonically_increasing_id().alias("_mid"))
    )
    placed = materialize(placed).withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS).cast("int"))
    totals = [(r["_pid"], r["n"]) for r in placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()]
    offsets = _offsets(df.sparkSession, totals, "_offset")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_offset") + local)
        .drop("_mid", "_pid", "_offset")
    )


def ordered_prefix_sum(df: DataFrame, order: list[Column], weight: str, out_col: str = "weight_before",
                       num_partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the sum of ``weight`` over all rows strictly before each row in ``order``."""
    n = _partitions(df, num_partitions)
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    schema = T.StructType(placed.schema.fields + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_local_before", T.LongType()),
    ])

    def running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carried = 0
        for batch in batches:
            w = batch[weight].fillna(0).astype("int64")
            before = w.cumsum() - w + carried
            carried += int(w.sum())
            yield batch.assign(_pid=pid, _local_before=before.astype("int64"))

    placed = materialize(placed.mapInPandas(running, schema))
    totals = [(r["_pid"], r["w"]) for r in placed.groupBy("_pid").agg(F.sum(weight).alias("w")).collect()]
    offsets = _offsets(df.sparkSession, [(p, int(w or 0)) for p, w in totals], "_offset")
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, F.col("_offset") + F.col("_local_before"))
        .drop("_pid", "_offset", "_local_before")
    )


def fold_of(index: Column, n: Column | int, k: int) -> Column:
    """Fold of a 0-based position when n rows are cut into k contiguous blocks,
    the first n mod k blocks one row longer."""
    n = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n / k).cast("long")
    r = (n % k).cast("long")
    big = r * (q + 1)
    return F.when(index < big, F.floor(index / (q + 1))).otherwise(r + F.floor((index - big) / q)).cast("int")


def assign_folds(df: DataFrame, order: list[Column], k: int = 5, num_partitions: int | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Adds ``row_index`` (position in ``order``) and ``fold`` (contiguous, unshuffled blocks)."""
    indexed = global_index(df, order, "row_index", num_partitions, keep)
    total = indexed.count()
    return indexed.withColumn("fold", fold_of(F.col("row_index"), total, k))


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A hash of every number that changes with the key."""
    x = x.astype(np.uint64) + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) >> np.uint64(1)


def shuffled_places(rows: np.ndarray, n: int, seed: str) -> np.ndarray:
    """Where each of the row numbers 0 to n-1 goes: a seeded one-to-one mapping of these numbers.

    A number is written as two digits, which take turns in being shifted by a hash
    of the other; that can be undone, so no two numbers meet.  Places from n on
    are mapped again until they lie below n.
    """
    keys = np.random.default_rng(list(seed.encode())).integers(0, 2**63, 6)
    tens = int(np.ceil(np.sqrt(n)))
    ones = -(-n // max(tens, 1))
    out, left = rows.astype(np.int64), np.arange(len(rows))
    while len(left):
        high, low = np.divmod(out[left], ones)
        for turn, key in enumerate(keys):
            if turn % 2:
                high = (high + (_mixed(low, int(key)) % np.uint64(tens)).astype(np.int64)) % tens
            else:
                low = (low + (_mixed(high, int(key)) % np.uint64(ones)).astype(np.int64)) % ones
        out[left] = high * ones + low
        left = left[out[left] >= n]
    return out


def shuffled_copies(df: DataFrame, index: str, n: int, copies: dict[str, tuple[str, str]]) -> DataFrame:
    """``index`` and shuffled copies of columns: ``copies`` gives each new column its source and seed.

    ``index`` numbers the rows from 0 to n-1.  Every value is sent to its new row
    number, so nothing is sorted, and one exchange of narrow rows serves all copies.
    """
    def place(seed: str) -> Column:
        return F.pandas_udf(lambda rows: pd.Series(shuffled_places(rows.to_numpy(), n, seed)), "long")(index)

    nothing = {new: F.lit(None).cast(df.schema[old].dataType) for new, (old, _) in copies.items()}
    sent = [F.struct(F.col(f"_to_{i}").alias(index), *[(F.col(old) if c == new else nothing[c]).alias(c) for c in copies])
            for i, (new, (old, _)) in enumerate(copies.items())]
    placed = df.select(index, *{old for old, _ in copies.values()}, *[place(seed).alias(f"_to_{i}") for i, (_, seed) in enumerate(copies.values())])
    return placed.select(F.inline(F.array(*sent))).groupBy(index).agg(*[F.max(c).alias(c) for c in copies])


def permute_columns(df: DataFrame, columns: list[str], key: list[str], seed: int,
                    num_partitions: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Replaces each named column by a seeded permutation of its own values.

    Rows keep their other columns.  Rows are numbered once, in the order of
    ``key``, and each column's values move by their own one-to-one mapping of the
    row numbers.  The result depends only on the seed, the column name and the
    data, not on partitioning, and different columns are shuffled independently.
    ``key`` must identify rows uniquely.  With ``keep``, only those columns are returned.
    """
    keep = keep or df.columns
    numbered = global_index(df, [F.col(c).asc_nulls_first() for c in key], "_row", num_partitions, keep)
    moved = shuffled_copies(numbered, "_row", numbered.count(), {c: (c, f"{seed}:{c}") for c in columns})
    return numbered.drop(*columns).join(moved, "_row").select(*keep)


def exact_quantiles(counted: DataFrame, group: str, value: str, weight: str, qs: list[float],
                    num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between ranks, per group.

    ``counted`` holds (group, value, weight) with weight the number of rows of
    that value.  Ranks come from a distributed prefix sum, so no group is ever
    gathered into one task.  Returns (group, q, quantile, rows), with the rows of the group.
    """
    stretch = lambda rank: F.floor(rank / RANK_STRETCH).cast("long")
    cum = ordered_prefix_sum(counted, [F.col(group).asc_nulls_first(), F.col(value).asc()], weight, "_before",
                             num_partitions)
    starts = cum.groupBy(group).agg(F.min("_before").alias("_start"), F.sum(weight).alias("_n"))
    q_values = F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")
    targets = starts.select(group, "_start", "_n", q_values).withColumn("_h", F.col("q") * (F.col("_n") - 1))
    targets = targets.select(
        F.col(group).alias("_g"), "q", "_h", F.explode(F.array(F.floor("_h"), F.ceil("_h"))).alias("_r"), "_start", "_n"
    ).select("_g", "q", "_h", "_r", "_n", (F.col("_start") + F.col("_r")).alias("_abs")).distinct()
    targets = materialize(targets.withColumn("_at", stretch(F.col("_abs"))))
    # One target row per (group, quantile, neighbouring rank).  Values and targets meet by the
    # stretch of ranks they are in, so no group lands in one task; a small table is broadcast.
    small = targets.count() <= BROADCAST_TARGET_ROWS
    covered = F.explode(F.sequence(stretch(F.col("_before")), stretch(F.col("_before") + F.col(weight) - 1)))
    hit = cum.where(F.col(weight) > 0).withColumn("_stretch", covered).join(
        F.broadcast(targets) if small else targets,
        [F.col("_stretch") == F.col("_at"), F.col("_abs") >= F.col("_before"), F.col("_abs") < F.col("_before") + F.col(weight)],
    ).select(F.col("_g").alias(group), "q", "_h", "_r", "_n", F.col(value).cast("double").alias("_v"))
    return hit.groupBy(group, "q").agg(
        F.min_by("_v", "_r").alias("_lo"), F.max_by("_v", "_r").alias("_hi"), F.first("_h").alias("_h"), F.first("_n").alias("rows")
    ).select(
        group, "q", (F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))).alias("quantile"), "rows"
    )
