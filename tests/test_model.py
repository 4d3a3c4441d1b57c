"""Boosted trees, their folds and explanations, and the models of buying and spending."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from visitlens.modeling.purchases import fold_classifiers, out_of_fold, session_table
from visitlens.plans.inputs import sessions

N = 600


@pytest.fixture(scope="module")
def planted(spark):
    """Rows whose label depends on x, not on z; ``dull`` never varies."""
    random = np.random.default_rng(11)
    x, z, noise = random.random(N), random.random(N), random.normal(size=N) / 20
    rows = [(i, i * 5 // N, float(a), float(b), 1.0, float(3 * a + 2 * (a > 0.5) + c)) for i, (a, b, c) in enumerate(zip(x, z, noise))]
    return spark.createDataFrame(rows, "row long, fold int, x double, z double, dull double, label double").repartition(3).persist()


def test_no_model_of_buying_sees_its_visitor(spark, small_dir):
    """Visitors of one fold get other labels; only the models of the other folds may change."""
    table = session_table(sessions(spark, small_dir), 3).persist()
    turned = table.withColumn("label", F.when(F.col("fold") == 1, 1 - F.col("label")).otherwise(F.col("label")))
    (models, bins), (others, _) = (fold_classifiers(t, 3, rounds=3) for t in (table, turned))
    alike = {n: all((a == b).all() for a, b in zip(models[n].trees, others[n].trees)) for n in models}
    assert alike == {"fold_0": False, "fold_1": True, "fold_2": False}
    assert table.groupBy("fullVisitorId").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0
    scored = out_of_fold(table, models, bins)
    assert scored.count() == table.count() and scored.where("probability <= 0 or probability >= 1 or probability is null").count() == 0
