"""Clusters, codes and nearest neighbours of vectors against plain loops over all pairs."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlens.llm import queries
from visitlens.llm.centroid_clusters import cluster_vectors
from visitlens.llm.cover_tree import QUERY_LEAF, Best, CoverTree, search
from visitlens.llm.top_products import top_products
from visitlens.llm.vector_codes import Slices, code_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, v string, cluster string, code string"
#: Made-up rows that can't be used: null, too short, too long, a null, NaN or infinite component, and one beyond the range.
UNUSABLE = [None, [0.5] * 3, [0.5] * 5, [0.5, None, 0.5, 0.5], [float("nan")] * 4, [float("inf"), 0, 0, 0], [1e30, 0, 0, 0]]


def made(spark, vectors, extra=UNUSABLE):
    """A table with columns that clash with the names used inside the operators."""
    number = lambda c: None if c is None else float(c)
    rows = [(i, None if v is None else [number(c) for c in v], None if i % 5 == 0 else i % 3, "x", "y", "z") for i, v in enumerate([*vectors, *extra])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def clumps(n=120, seed=3):
    """Vectors around a few points, some of them repeated and some with equal distances."""
    random = np.random.default_rng(seed)
    x = np.round(random.normal(size=(6, 4))[random.integers(0, 6, n)] + random.normal(size=(n, 4)) / 4, 2)
    x[:10] = x[10]
    return x.astype(np.float32).astype(float)


def far(x, y):
    return ((x[:, None] - y[None]) ** 2).sum(axis=2)


def means(x, chosen, old):
    return np.array([[int(c) // int((chosen == k).sum()) for c in x[chosen == k].sum(axis=0)] if (chosen == k).any() else old[k] for k in range(len(old))])


@pytest.mark.parametrize("k", [1, 5, 500])
def test_clusters_equal_plain_rounds(spark, k):
    points = clumps()
    x = np.floor(points * 64).astype(int)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = x[order[:k]]
    for _ in range(4):
        centres = means(x, far(x, centres).argmin(axis=1), centres)
    members, found = cluster_vectors(made(spark, points), k=k, rounds=4, dim=4)
    assert (found == centres).all()
    assert {r.id: (r.cluster, r.distance) for r in members.collect()} == {
        i: (int(row.argmin()), int(row.min())) for i, row in enumerate(far(x, centres))}


def test_codes_equal_plain_rounds(spark):
    points = clumps(300)
    x = np.floor(points * 1024).astype(int)
    codes, books = code_vectors(made(spark, points), parts=2, entries=40, rounds=3, dim=4, keep=["label"])
    want_codes, want_error = [], 0
    for part, book in zip(np.split(x, 2, axis=1), books, strict=True):
        entries = part[:40]
        for _ in range(3):
            entries = means(part, far(part, entries).argmin(axis=1), entries)
        assert (book == entries).all()
        want_codes.append(far(part, entries).argmin(axis=1))
        want_error = want_error + far(part, entries).min(axis=1)
    assert {r.id: (r.code, r.error) for r in codes.collect()} == {
        i: (bytes([a, b]).hex(), e) for i, (a, b, e) in enumerate(zip(*map(list, want_codes), map(int, want_error), strict=True))}


def test_slices_leave_few_entries_but_never_lose_the_nearest():
    random = np.random.default_rng(5)
    entries, x = random.integers(-1000, 1000, (256, 3)), random.integers(-1100, 1100, (500, 3))
    inside = Slices(entries).candidates(x)
    assert inside[np.arange(500), far(x, entries).argmin(axis=1)].all()
    assert inside.mean() < 0.2


@pytest.mark.parametrize("k", [3, 400])
def test_top_products_equal_all_products(spark, k):
    points = clumps(150)
    x = np.floor(points * 1024).astype(int)
    found = {}
    for r in top_products(made(spark, points), F.col("vec_id") % 7 == 0, k=k, dim=4).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    scores = x @ x.T
    want = {q: [(rank, i, int(scores[q, i])) for rank, i in enumerate(sorted(set(range(150)) - {q}, key=lambda i: (-scores[q, i], i))[:k], 1)]
            for q in range(0, 150, 7)}
    assert {q: sorted(rows) for q, rows in found.items()} == want


def test_trees_pass_over_far_candidates():
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 8)) * 1000
    data = np.floor(centres[random.integers(0, 40, 8000)] + random.normal(size=(8000, 8)) * 20)
    queries, tree = CoverTree(np.arange(400), data[:400], QUERY_LEAF), CoverTree(np.arange(8000), data)
    best = Best(queries.ids, 10, np.full(400, np.iinfo(np.int64).min))
    assert search(queries, tree, best) < 400 * 8000 / 4
    for q, ids in zip(queries.ids, best.ids, strict=True):
        scores = data @ data[q]
        assert list(ids) == [i for i in np.lexsort((np.arange(8000), -scores)) if i != q][:10]


def test_vectors_without_usable_rows(spark):
    for table in (made(spark, [], []), made(spark, [])):
        assert cluster_vectors(table, dim=4)[0].count() == 0
        assert code_vectors(table, dim=4)[0].count() == 0
        assert top_products(table, F.col("vec_id") >= 0, dim=4).count() == 0


def test_vector_queries_on_odd_rows(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    usable = table.where("embedding is not null and not exists(embedding, x -> x is null or isnan(x))").count()
    clusters, codes = queries.vector_clusters(spark, odd_dir), queries.compressed_vectors(spark, odd_dir)
    assert clusters.count() == codes.count() == usable
    total = clusters.agg(F.sum("distance"), F.max("inertia"), F.countDistinct("centroid_sha256"), F.countDistinct("cluster")).first()
    assert total[0] == total[1] and total[2] == total[3]
    by_label = codes.groupBy("label_error").agg(F.sum("error").alias("e")).collect()
    assert all(r.e % r.label_error == 0 for r in by_label)
    assert queries.closest_vectors(spark, odd_dir).groupBy("query_id").count().where("count != 10").count() == 0
