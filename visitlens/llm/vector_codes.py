"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by slices.  For every dimension the entries are
sorted by their coordinate, and every place in that order has a bit mask of
the entries before it.  A first radius, the distance to the best of the
entries next to the vector in some dimension, cuts one range out of each
order; the masks at its two ends give the entries inside, and the entries
inside all ranges are the only ones that can be nearest.  Those are measured
in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.llm.vectors import PARTIAL_MEANS, matrix, new_means, partial_means, squared, whole_vectors

#: Vectors whose candidates are measured together, which bounds the memory of a task.
TOGETHER = 1024


@dataclass
class Slices:
    """One codebook with its entries in the order of every dimension."""

    entries: np.ndarray

    def __post_init__(self):
        n, dim = self.entries.shape
        self.order = np.argsort(self.entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(self.entries.T, self.order, axis=1)
        bits = np.zeros((dim, n + 1, -(-n // 64) * 64), np.uint8)
        for d in range(dim):
            for place, entry in enumerate(self.order[d]):
                bits[d, place + 1] = bits[d, place]
                bits[d, place + 1, entry] = 1
        self.before = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)

    def radius(self, x: np.ndarray) -> np.ndarray:
        """Squared distance to the best entry among those next to x in each dimension."""
        best = None
        for d, column in enumerate(self.sorted):
            beside = self.order[d][np.minimum(np.searchsorted(column, x[:, d]), len(column) - 1)]
            found = squared(x, self.entries[beside])
            best = found if best is None else np.minimum(best, found)
        return best

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """For each row of x the entries, as true values, that can be nearest."""
        reach = np.floor(np.sqrt(self.radius(x).astype(float))).astype(np.int64) + 1
        inside = np.full((len(x), self.before.shape[2]), ~np.uint64(0))
        for d, column in enumerate(self.sorted):
            low, high = np.searchsorted(column, x[:, d] - reach), np.searchsorted(column, x[:, d] + reach, "right")
            inside &= self.before[d][high] & ~self.before[d][low]
        return np.unpackbits(inside.view(np.uint8), axis=1, bitorder="little")[:, : len(self.entries)].astype(bool)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, ties to the lower number, and its squared distance."""
        codes, errors = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        for start in range(0, len(x), TOGETHER):
            some = x[start:start + TOGETHER]
            rows, entries = np.nonzero(self.candidates(some))
            far = squared(some[rows], self.entries[entries])
            least = np.minimum.reduceat(far, np.searchsorted(rows, np.arange(len(some))))
            hits = np.flatnonzero(far == least[rows])
            _, first = np.unique(rows[hits], return_index=True)
            codes[start:start + TOGETHER], errors[start:start + TOGETHER] = entries[hits[first]], least
        return codes, errors


def encode(x: np.ndarray, books: list[Slices]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances, one column for each part."""
    found = [book.nearest(part) for book, part in zip(books, np.split(x, len(books), axis=1), strict=True)]
    return np.stack([c for c, _ in found], axis=1), np.stack([e for _, e in found], axis=1)


def code_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, dim: int = 64, scale: int = 1024,
                 id_col: str = "vec_id", vector_col: str = "embedding", keep: Iterable[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """``id``, the columns in ``keep``, ``code`` (two hex digits per part) and
    ``error`` (squared distance between a vector and what its code stands for),
    and the codebooks (part, entry, component).

    ``dim`` must divide by ``parts``; ``entries`` is 256 at most.  Codebooks start as the vectors with the smallest identifiers and
    are fitted to all vectors: each round replaces an entry by the mean of its parts, rounded down.  Every round reads the input again
    and keeps nothing between rounds, so a lost executor costs its own tasks only.

    Rows that ``whole_vectors`` can't use are left out; repeated rows get equal
    codes and count as often as they occur; with fewer rows than ``entries`` the codebooks are shorter.
    An empty table gives an empty result.  Columns in ``keep`` must not be named id, v, code or error.
    """
    keep = list(keep)
    source = whole_vectors(vectors, dim, scale, id_col, vector_col, keep)
    width = dim // parts
    first = np.array([r["v"] for r in source.select("id", "v").orderBy("id", "v").limit(entries).collect()], np.int64).reshape(-1, parts, width)
    books, n = first.transpose(1, 0, 2), len(first)
    kept = T.StructType([source.schema["id"], *[source.schema[c] for c in keep]])
    schema = T.StructType([*kept, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not n:
        return source.select("id", *keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books]
        x = (matrix(b, dim) for b in batches)
        return partial_means((((encode(v, slices)[0] + n * np.arange(parts)).ravel(), v.reshape(-1, width)) for v in x), n * parts, width)

    for _ in range(rounds):
        books = new_means(source.select("v").mapInArrow(fit, PARTIAL_MEANS), books.reshape(-1, width)).reshape(parts, n, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books]
        for batch in batches:
            codes, errors = encode(matrix(batch, dim), slices)
            text = [bytes(c).hex() for c in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept.names), pa.array(text, pa.string()), pa.array(errors.sum(axis=1))], names=schema.names)

    return source.mapInArrow(run, schema), books
