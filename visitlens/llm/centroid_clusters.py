"""Nearest-centroid clustering that measures few distances.

Between rounds every vector remembers its nearest and second-nearest centroid,
an upper bound of the distance to the first and a lower bound of the distance
to all others.  While the bounds stay apart, nothing is measured.  Otherwise
the search starts at the closer of the two remembered centroids and goes
through that one's neighbours, nearest first, until they lie outside a ball
whose radius shrinks with every better second-nearest centroid found.  What is
left is compared in whole numbers, so ties and results never depend on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import Steps
from visitlens.llm.vectors import PARTIAL_MEANS, matrix, new_means, partial_means, squared, whole_vectors

#: Bounds are widened by this share, far more than rounding can change them.
SLACK = 1e-9
STATE = "id long, v array<long>, cluster int, second int, upper double, lower double, distance long"


def nearest(x: np.ndarray, centroids: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of every vector the nearest and second-nearest centroid and both squared
    distances, ties to the smaller number, searched from two that it remembers."""
    gaps = np.sqrt(squared(centroids[:, None], centroids[None]).astype(float))
    np.fill_diagonal(gaps, -1)  # a centroid comes first among its own neighbours
    order = np.argsort(gaps, axis=1, kind="stable")
    d1, d2 = squared(x, centroids[first]), squared(x, centroids[second])
    swap = (d2 < d1) | (d2 == d1) & (second < first)
    c1, c2 = np.where(swap, second, first), np.where(swap, first, second)
    d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
    start, reach, left = c1.copy(), np.sqrt(d1.astype(float)), np.arange(len(x))
    for place in range(1, len(centroids)):
        c = order[start[left], place]
        inside = gaps[start[left], c] <= (reach[left] + np.sqrt(d2[left].astype(float))) * (1 + SLACK)
        left, c = left[inside], c[inside]
        if not len(left):
            break
        new = (c != c1[left]) & (c != c2[left])
        at, c = left[new], c[new]
        d = squared(x[at], centroids[c])
        best = (d < d1[at]) | (d == d1[at]) & (c < c1[at])
        c2[at[best]], d2[at[best]] = c1[at[best]], d1[at[best]]
        c1[at[best]], d1[at[best]] = c[best], d[best]
        next_best = ~best & ((d < d2[at]) | (d == d2[at]) & (c < c2[at]))
        c2[at[next_best]], d2[at[next_best]] = c[next_best], d[next_best]
    return c1, c2, d1, d2


def assign(vectors: DataFrame, centroids: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Every vector with its nearest centroid.  ``moved`` says how far each centroid
    went since the bounds in ``vectors`` were taken; without it there are none yet."""
    dim, k = centroids.shape[1], len(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, dim)
            n = len(x)
            if moved is None:
                first, second, upper, lower = np.zeros(n, np.int64), np.full(n, min(1, k - 1)), np.full(n, np.inf), np.zeros(n)
            else:
                first, second, upper, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "second", "upper", "lower"))
                most = np.array([np.delete(moved, c).max(initial=0) for c in range(k)])
                upper, lower = upper + moved[first], lower - most[first]
            open_ = np.flatnonzero(upper >= lower)
            upper[open_] = np.sqrt(squared(x[open_], centroids[first[open_]]).astype(float)) * (1 + SLACK)
            open_ = open_[upper[open_] >= lower[open_]]
            if k > 1 and len(open_):
                c1, c2, d1, d2 = nearest(x[open_], centroids, first[open_], second[open_])
                first[open_], second[open_] = c1, c2
                upper[open_], lower[open_] = np.sqrt(d1.astype(float)) * (1 + SLACK), np.sqrt(d2.astype(float)) * (1 - SLACK)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32)),
                                              pa.array(upper), pa.array(lower), pa.array(squared(x, centroids[first]))],
                                             names=["id", "v", "cluster", "second", "upper", "lower", "distance"])

    return vectors.mapInArrow(run, STATE)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dim: int = 64, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and squared ``distance`` of every usable vector, and the centroids.

    The first centroids are the ``k`` vectors whose seeded hash of the identifier
    is smallest; each round moves them to the mean of their vectors, rounded down.
    Rows that ``whole_vectors`` can't use are left out; a repeated row counts as
    often as it occurs, identical vectors share a cluster, and fewer than ``k``
    rows make fewer clusters.  Columns other than the two named ones are ignored.
    An empty table gives an empty result.
    """
    steps, state = Steps(vectors.sparkSession, "clusters"), whole_vectors(vectors, dim, scale, id_col, vector_col)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([r["v"] for r in state.orderBy(hashed, "v").limit(k).collect()], np.int64).reshape(-1, dim)
    if not len(centroids):
        return state.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    moved = None
    for _ in range(rounds):
        state, n = steps.store(assign(state, centroids, moved)), len(centroids)
        pairs = lambda batches: partial_means(((b.column("cluster").to_numpy(), matrix(b, dim)) for b in batches), n, dim)
        new = new_means(state.select("cluster", "v").mapInArrow(pairs, PARTIAL_MEANS), centroids)
        moved, centroids = np.sqrt(squared(new, centroids).astype(float)) * (1 + SLACK), new
    return steps.store(assign(state, centroids, moved).select("id", "cluster", "distance")), centroids
