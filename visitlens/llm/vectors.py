"""Vectors as whole numbers, so that sums, distances and products are exact on any number of machines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, dim: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding",
                  keep: Iterable[str] = ()) -> DataFrame:
    """``id``, ``v`` (each component times ``scale``, rounded down) and the columns in ``keep``.

    Rows go whose vector is null, has another length than ``dim``, or holds a
    null, a non-finite component or one so large that a squared distance
    would not fit in 64 bits (above about 130,000 at 64 components, scale 1024).
    """
    x, most = F.col(vector_col), (2**60 / dim) ** 0.5
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < most, F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    return vectors.where((F.size(x) == dim) & usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("v"), *keep)


def matrix(batch: pa.RecordBatch, dim: int, column: str = "v") -> np.ndarray:
    """A column of equally long arrays as one row of integers each."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of x and those of y."""
    gap = x - y
    return np.einsum("...i,...i->...", gap, gap)


def partial_means(batches: Iterator[tuple[np.ndarray, np.ndarray]], n: int, dim: int) -> Iterator[pa.RecordBatch]:
    """Adds up a task's vectors by group (0 to n-1): one row per group that has any."""
    counts, sums = np.zeros(n, np.int64), np.zeros((n, dim), np.int64)
    for group, x in batches:
        counts += np.bincount(group, minlength=n)
        order = np.argsort(group, kind="stable")
        found, starts = np.unique(group[order], return_index=True)
        if len(found):
            sums[found] += np.add.reduceat(x[order], starts)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                     names=["place", "n", "sums"])


PARTIAL_MEANS = "place long, n long, sums array<long>"


def new_means(partial: DataFrame, old: np.ndarray) -> np.ndarray:
    """Each group's mean, rounded down; groups without vectors keep the old one.
    The driver receives one number per group and component, however many vectors there are."""
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    at = partial.select("place", "n", F.posexplode("sums").alias("at", "part"))
    new = old.copy()
    for r in at.groupBy("place", "at").agg(exact("n").alias("n"), exact("part").alias("total")).collect():
        new[r["place"], r["at"]] = int(r["total"]) // int(r["n"])
    return new
