"""The k candidates with the highest inner product for each query vector, exactly.

All vectors are dealt to cells around a few anchors, the top level of a cover
tree.  Queries travel only to cells that can hold one of their best k, judged
by the cell's radius and by the k-th score among a small sample.  A task then
holds one bounded block of a cell as a cover tree, grows a second tree over
each batch of queries that arrives, and searches both together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.cover_tree import QUERY_LEAF, SLACK, Best, CoverTree, products, search, spread
from visitlens.llm.vectors import matrix, whole_vectors

LOWEST = np.iinfo(np.int64).min
#: Vectors from which the anchors and the first bounds are taken.  Results don't depend on it.
SAMPLE = 4096
CELLS = 64
#: Vectors of a cell that one task holds at a time, about: larger cells are divided.
BLOCK = 16384


def _placed(vectors: DataFrame, anchors: np.ndarray) -> DataFrame:
    """``cell`` (the nearest anchor) and ``far`` (the distance to it) beside ``id`` and ``v``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = (anchors**2).sum(axis=1)
        for batch in batches:
            x = matrix(batch, anchors.shape[1]).astype(float)
            cell = (norms - 2 * (x @ anchors.T)).argmin(axis=1)
            far = np.linalg.norm(x - anchors[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far)], names=[*batch.schema.names, "cell", "far"])

    return vectors.mapInArrow(run, "id long, v array<long>, cell int, far double")


def _routed(queries: DataFrame, ids: np.ndarray, sample: np.ndarray, anchors: np.ndarray, radii: np.ndarray, k: int) -> DataFrame:
    """Each query once for every cell that can hold one of its best k, with ``floor``, a score that k candidates reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = np.linalg.norm(anchors, axis=1)
        for batch in batches:
            x = matrix(batch, anchors.shape[1]).astype(float)
            known = np.where(batch.column("id").to_numpy()[:, None] == ids, LOWEST, products(x, sample))
            floor = np.partition(known, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(x), LOWEST)
            own = np.linalg.norm(x, axis=1)[:, None]
            bound = x @ anchors.T + own * radii + SLACK * own * (norms + radii)
            row, cell = np.nonzero((bound >= floor[:, None].astype(float)) & (radii >= 0))
            for start in range(0, len(row), 8192):
                some = row[start:start + 8192]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(some)) for c in ("id", "v")), pa.array(cell[start:start + 8192].astype(np.int32)),
                                                  pa.array(floor[some])], names=["id", "v", "cell", "floor"])

    return queries.mapInArrow(run, "id long, v array<long>, cell int, floor long")


def _search_blocks(rows: DataFrame, k: int, dim: int) -> DataFrame:
    """Within each block the candidates (``floor`` null) come first and make a tree, which all queries behind them then search."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, tree = None, [], None
        for batch in batches:
            cell, part, ids = (batch.column(c).to_numpy() for c in ("cell", "part", "id"))
            query, floor = batch.column("floor").is_valid().to_numpy(zero_copy_only=False), batch.column("floor").fill_null(0).to_numpy()
            x = matrix(batch, dim).astype(float)
            change = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0) | (np.diff(query.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *change], [*change, len(ids)], strict=True):
                if start == end:
                    continue
                if (here := (cell[start], part[start])) != block:
                    block, waiting, tree = here, [], None
                if not query[start]:
                    waiting.append((ids[start:end], x[start:end]))
                    continue
                if waiting:
                    tree, waiting = CoverTree(np.concatenate([i for i, _ in waiting]), np.concatenate([v for _, v in waiting])), []
                if tree is None:
                    continue
                asking = CoverTree(ids[start:end], x[start:end], QUERY_LEAF)
                best = Best(asking.ids, k, floor[start:end][asking.order])
                search(asking, tree, best)
                row, rank = np.nonzero((best.scores > LOWEST) & (best.scores >= best.floor[:, None]))
                yield pa.RecordBatch.from_arrays([pa.array(asking.ids[row]), pa.array(best.ids[row, rank]), pa.array(best.scores[row, rank])], names=["query_id", "id", "score"])

    return rows.mapInArrow(run, "query_id long, id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, dim: int = 64, scale: int = 1024,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score``: the k highest inner products
    of each row for which ``is_query`` holds with all rows but those of its own identifier.

    Ties go to the smaller identifier; with fewer than k candidates all are returned.
    Rows that ``whole_vectors`` can't use take no part.  A repeated row counts as
    often as it occurs, as a candidate; of query rows with one identifier the
    least vector asks.  Other columns are ignored.  An empty table gives an empty result.
    """
    all_rows = whole_vectors(vectors, dim, scale, id_col, vector_col)
    queries = whole_vectors(vectors.where(is_query), dim, scale, id_col, vector_col).groupBy("id").agg(F.min("v").alias("v"))
    rows = all_rows.orderBy(F.xxhash64("id"), "id", "v").limit(SAMPLE).collect()
    ids, sample = np.array([r["id"] for r in rows], np.int64), np.array([r["v"] for r in rows], float).reshape(-1, dim)
    if not len(ids):
        return all_rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score"))
    anchors = sample[spread(sample, CELLS)[0]]
    placed = _placed(all_rows, anchors)
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.max("far").alias("radius"), F.count("*").alias("n")).collect()}
    radii = np.array([cells[c]["radius"] * (1 + SLACK) if c in cells else -1.0 for c in range(len(anchors))])
    parts = F.element_at(F.array(*[F.lit(-(-cells[c]["n"] // BLOCK) if c in cells else 1) for c in range(len(anchors))]), F.col("cell") + 1)
    data = placed.select("id", "v", "cell", F.pmod(F.xxhash64("id", "v"), parts).cast("int").alias("part"), F.lit(None).cast("long").alias("floor"))
    asked = _routed(queries, ids, sample, anchors, radii, k)
    asked = asked.select("id", "v", "cell", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))).alias("part"), "floor")
    dealt = data.union(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", F.col("floor").isNotNull())
    found = _search_blocks(dealt, k, dim)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
