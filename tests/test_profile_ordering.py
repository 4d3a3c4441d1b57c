import random

import numpy as np
from pyspark.sql import functions as F

from visitlens.operators.ordering import assign_folds, exact_quantiles, global_index, permute_columns


def test_exact_quantiles_match_numpy_under_any_partitioning(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 50))) for g in ("a", "b", "hot") for _ in range(300 if g == "hot" else 40)]
    df = spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    for parts in (1, 7):
        got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, "g", "v", "n", [0.25, 0.5, 0.9], parts).collect()}
        for g in ("a", "b", "hot"):
            vals = [v for gg, v in rows if gg == g]
            for q in (0.25, 0.5, 0.9):
                assert abs(got[(g, q)] - float(np.quantile(vals, q))) < 1e-9


def test_global_index_and_fold_sizes(spark):
    df = spark.createDataFrame([(i,) for i in random.Random(1).sample(range(1000), 12)], "k long")
    for parts in (1, 5):
        out = assign_folds(df, [F.col("k")], 5, parts).orderBy("row_index").collect()
        assert [r["row_index"] for r in out] == list(range(12))
        assert [r["k"] for r in out] == sorted(r["k"] for r in out)
        sizes = [sum(1 for r in out if r["fold"] == f) for f in range(5)]
        assert sizes == [3, 3, 2, 2, 2]
        # contiguous blocks
        assert [r["fold"] for r in out] == sorted(r["fold"] for r in out)


def test_permutation_laws(spark):
    rows = [(i, i * 10, None if i % 4 == 0 else i % 3, "x") for i in range(40)]
    df = spark.createDataFrame(rows, "k long, a long, b long, c string")
    one = permute_columns(df, ["a", "b"], ["k"], seed=5, num_partitions=1).orderBy("k").collect()
    many = permute_columns(df.repartition(6), ["a", "b"], ["k"], seed=5, num_partitions=8).orderBy("k").collect()
    assert one == many
    assert sorted(r["a"] for r in one) == sorted(r[1] for r in rows)
    assert sorted(map(repr, (r["b"] for r in one))) == sorted(map(repr, (r[2] for r in rows)))
    assert [r["c"] for r in one] == ["x"] * 40 and [r["k"] for r in one] == list(range(40))
    assert [r["a"] for r in one] != [r[1] for r in rows]
    other = permute_columns(df, ["a", "b"], ["k"], seed=6, num_partitions=1).orderBy("k").collect()
    assert [r["a"] for r in other] != [r["a"] for r in one]
