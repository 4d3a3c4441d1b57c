"""Pearson correlation of column pairs in one aggregation.

Each pair uses the rows where both columns are present; a pair with fewer
than two such rows, or a constant column over them, has no correlation.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, functions as F


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ordered pair (col_a, col_b), diagonal included: corr and n_pairs.

    Each row is unpivoted into one (pair, x, y) row per column pair and the
    pairs are aggregated together, so the aggregation holds four functions
    whatever the number of columns and the map side reduces each pair to one
    partial row per task.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(columns[i]).cast("double").alias("x"),
                 F.col(columns[j]).cast("double").alias("y"))
        for i, j in pairs
    ])).alias("p")).select("p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        (F.min("x") < F.max("x")).alias("x_varies"), (F.min("y") < F.max("y")).alias("y_varies"),
    )
    # Constancy is decided exactly (min = max): merged moments of a constant
    # column can carry a rounding residue instead of a zero.
    corr = F.when((F.col("n") >= 2) & F.col("x_varies") & F.col("y_varies") & (F.col("sxx") > 0) & (F.col("syy") > 0),
                  F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    names = df.sparkSession.createDataFrame(
        [(i, j, columns[i], columns[j]) for i, j in pairs] + [(i, j, columns[j], columns[i]) for i, j in pairs if i != j],
        "i int, j int, col_a string, col_b string",
    )
    stats = agg.select("i", "j", corr.alias("corr"), F.col("n").cast("bigint").alias("n_pairs"))
    # Pairs with no complete row have no aggregate row; they still get an entry.
    return F.broadcast(names).join(stats, ["i", "j"], "left").select(
        "col_a", "col_b", "corr", F.coalesce(F.col("n_pairs"), F.lit(0).cast("bigint")).alias("n_pairs")
    )
