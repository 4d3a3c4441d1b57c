"""Near-duplicate groups by an exact join in the Jaccard metric space.

A text is its set of word shingles.  Most texts share nothing and are all at
distance 1, where no pivot tells them apart, so pivots are chosen close by: with
shingles ordered from rare to frequent, two similar sets must share ``SHARED`` of
their first few.  Where many texts have one of these shingles, the smallest of
them is the pivot of all; where few have it, they are paired, and pairs that meet
often enough take the smaller text as pivot.  Every similar pair has a pivot in
common, and a pivot's texts are a region that is joined on its own.  Within a region, new pivots create Voronoi
cells; a text also goes to the cell of every pivot that is at most twice the
radius farther away than its nearest, by the triangle inequality, and cells are
split again until they are small or split no further.  Then all their texts are
compared.  Regions with very many texts are divided over tasks in blocks that
meet in pairs, so nothing is left out.

Equal sets are joined as one.  Groups are the connected components of the
links; only links that connect are passed on, not all pairs.

Null and empty texts have no shingles and link with nothing; shorter texts than
a shingle are one shingle.  Rows that repeat an identifier are grouped each by
their own text; rows without identifier get no group.  An empty
table gives an empty table; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.components import connected
from visitlens.llm.storage import stored
from visitlens.llm.word_hashes import chunks, mix, shingles

#: Shingles are ordered by how often the 2**BUCKET_BITS groups of their hashes occur.
BUCKET_BITS = 20
#: Bits of the filter that names the texts with a neighbour.
FILTER_BITS = 1 << 24
#: First shingles that similar sets share at least, if they have as many; texts
#: of a shingle that are paired.
SHARED, FEW = 4, 24
#: Texts of a region in one task, and of a cell whose texts are all compared.
BLOCK, CELL = 3000, 200
#: Shingles counted at a time when sets are compared, which bounds the memory of a task.
COLUMNS = 50_000


def distinct_shingles(texts: list[str | None], k: int) -> Iterator[np.ndarray]:
    for first, end, hashes, offsets in chunks(texts):
        for i in range(end - first):
            yield np.unique(shingles(hashes[offsets[i]:offsets[i + 1]], k))


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def shared_counts(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, through the shingles that both sides have."""
    left, right = np.concatenate(sets), np.concatenate(others)
    common = np.intersect1d(left, right)

    def table(part: list[np.ndarray], flat: np.ndarray, words: np.ndarray) -> np.ndarray:
        out = np.zeros((len(part), len(words)), np.float32)
        at = np.minimum(np.searchsorted(words, flat), max(len(words) - 1, 0))
        hit = words[at] == flat if len(words) else np.zeros(len(flat), bool)
        out[np.repeat(np.arange(len(part)), [len(s) for s in part])[hit], at[hit]] = 1
        return out

    total = np.zeros((len(sets), len(others)), np.int64)
    for start in range(0, len(common), COLUMNS):
        words = common[start:start + COLUMNS]
        total += np.rint(table(sets, left, words) @ table(others, right, words).T).astype(np.int64)
    return total


def region_links(sets: list[np.ndarray], percent: int, seed: int = 0) -> Iterator[tuple[int, int]]:
    """Pairs of indexes that connect all similar sets of a region."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) > CELL:
        pivots = np.random.default_rng(seed).choice(len(sets), min(16, len(sets) // 50), replace=False)
        common = np.vstack([shared_counts(sets[i:i + CELL], [sets[p] for p in pivots]) for i in range(0, len(sets), CELL)])
        distance = 1 - common / (sizes[:, None] + sizes[pivots] - common)
        near = distance <= distance.min(1, keepdims=True) + 2 * (1 - percent / 100) + 1e-9
        if near.sum(0).max() <= 0.7 * len(sets):
            for cell in near.T:
                own = np.flatnonzero(cell)
                yield from ((own[i], own[j]) for i, j in region_links([sets[i] for i in own], percent, seed + 1))
            return
    root = np.arange(len(sets))  # smallest index known to be connected
    for i in range(0, len(sets), CELL):
        for j in range(0, i + 1, CELL):
            a, b = np.arange(i, min(i + CELL, len(sets))), np.arange(j, min(j + CELL, len(sets)))
            linked = similar(shared_counts([sets[x] for x in a], [sets[x] for x in b]), sizes[a][:, None], sizes[b], percent)
            for x, y in zip(*np.nonzero(linked)):
                x, y = root[a[x]], root[b[y]]
                if x != y:
                    root[root == max(x, y)] = min(x, y)
                    yield x, y


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest identifier
    that links of at least ``percent`` per cent similarity lead to."""
    kind = docs.schema[id_col].dataType
    bit = F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS)).cast("int")
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), bit.alias("bit"))
    bucket = F.shiftrightunsigned("shingle", 64 - BUCKET_BITS).cast("int").alias("bucket")
    frequent = rows.select("text").mapInPandas(_repeated(k), "shingle long, n long").groupBy(bucket).agg(F.sum("n").alias("n")).toArrow()
    order = np.zeros(1 << BUCKET_BITS, np.int64)
    order[frequent["bucket"].to_numpy()] = frequent["n"].to_numpy()

    marked = stored(rows.mapInPandas(_marks(k, percent, order), "id string, bit int, n int, same long, also long, first array<long>"), "marks")
    same = ["n", "same", "also"]
    sets = marked.where("n > 0 and id is not null").groupBy(*same).agg(F.min(F.col("id").cast(kind)).alias("one"), F.first("first").alias("first"))
    own = Window.partitionBy("shingle")
    cells = sets.select("one", "n", F.explode("first").alias("shingle")).withColumns({
        "pivot": F.min("one").over(own), "texts": F.count("*").over(own)}).where("texts > 1")
    cells = stored(cells, "cells")
    few = cells.where(F.col("texts") <= FEW).groupBy("shingle").agg(F.array_sort(F.collect_list(F.struct("one", "n"))).alias("x"))
    pairs = few.select(F.posexplode("x").alias("i", "a"), "x").select("a", F.explode(F.slice("x", F.col("i") + 2, FEW)).alias("b"))
    pairs = pairs.where(100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")).groupBy("a", "b").agg(F.count("*").alias("shared"))
    pairs = pairs.where(F.col("shared") >= F.least(F.lit(SHARED), F.ceil(percent * F.greatest("a.n", "b.n") / 100)))
    paired = pairs.select(F.col("a.one").alias("pivot"), F.explode(F.array("a.one", "b.one")).alias("one"))
    regions = stored(cells.where(F.col("texts") > FEW).select("pivot", "one").union(paired).distinct(), "regions")

    bits = regions.select(F.pmod(F.xxhash64("one"), F.lit(FILTER_BITS)).alias("b")).groupBy((F.col("b") / 32768).cast("int").alias("at")).agg(
        F.bitmap_construct_agg(F.col("b") % 32768).alias("bits")).collect()  # at most FILTER_BITS / 8 bytes
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bits:
        filled[4096 * row["at"]:4096 * (row["at"] + 1)] = np.frombuffer(row["bits"], np.uint8)
    full = rows.mapInPandas(_sets(k, filled), "one string, shingles array<long>").withColumn("one", F.col("one").cast(kind))

    blocks = regions.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.hash("one"), F.col("blocks"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(mine, j).alias("i"), F.greatest(mine, j).alias("j")))
    placed = regions.join(blocks, "pivot").select("one", "pivot", F.explode(meets).alias("x")).select(
        "one", F.concat_ws("/", "pivot", "x.i", "x.j").alias("region"))
    grouped = placed.join(full, "one").repartition("region").sortWithinPartitions("region", "one")
    links = grouped.select("region", F.col("one").cast("string"), "shingles").mapInPandas(_links(percent), "a string, b string")
    roots = connected(links.select(F.col("a").cast(kind).alias("a"), F.col("b").cast(kind).alias("b")))

    named = sets.select(*same, "one").join(roots, F.col("one") == F.col("id"), "left").select(*same, F.coalesce("root", "one").alias("root"))
    out = marked.select(F.col("id").cast(kind).alias(id_col), *same).join(named, same, "left")
    return out.select(id_col, F.col("n").cast("long").alias("n_shingles"), F.when(F.col(id_col).isNotNull(), F.coalesce("root", id_col)).alias("component_id"))


def keep_first_of_groups(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that are near-duplicates of a smaller identifier."""
    groups = near_duplicates(docs, k, percent, id_col, text_col)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)


def _repeated(k: int):
    """Shingles that several texts of one stretch have, with their counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def counted() -> pd.DataFrame:
            found, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64), np.zeros(0, int))
            return pd.DataFrame({"shingle": found[n > 1].view(np.int64), "n": n[n > 1]})

        for batch in batches:
            for one in distinct_shingles(batch["text"].tolist(), k):
                held.append(one)
                size += len(one)
                if size > 4_000_000:
                    yield counted()
                    held, size = [], 0
        yield counted()

    return run


def _marks(k: int, percent: int, order: np.ndarray):
    """Size, identity and first shingles of every set; ``order`` has the count of each group of shingles."""
    def first(found: np.ndarray) -> np.ndarray:
        found = found[np.argsort(order[found >> np.uint64(64 - BUCKET_BITS)], kind="stable")]
        return found[:len(found) - -(-percent * len(found) // 100) + SHARED].view(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, bit, found in zip(batch["id"], batch["bit"], distinct_shingles(batch["text"].tolist(), k)):
                same, also = found.sum(dtype=np.uint64), mix(found ^ np.uint64(77)).sum(dtype=np.uint64)
                out.append([key, bit, len(found), same.view(np.int64), also.view(np.int64), first(found) if len(found) else []])
            yield pd.DataFrame(out, columns=["id", "bit", "n", "same", "also", "first"])

    return run


def _sets(k: int, filled: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            batch = batch[((filled[bit >> 3] >> (bit & 7)) & 1).astype(bool) & batch["id"].notna().to_numpy()]
            for start in range(0, len(batch), 500):  # few at a time, as sets are larger than texts
                some = batch.iloc[start:start + 500]
                found = [s.view(np.int64) for s in distinct_shingles(some["text"].tolist(), k)]
                yield pd.DataFrame({"one": some["id"].astype(object), "shingles": pd.Series(found, some.index, object)})

    return run


def _links(percent: int):
    """Joins each region; its rows follow each other."""

    def joined(ids: list[str], sets: list[np.ndarray]) -> list[tuple[str, str]]:
        sets = [s.view(np.uint64) for s in sets]
        return [(ids[i], ids[j]) for i, j in region_links(sets, percent)] if len(ids) > 1 else []

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        region, ids, sets = None, [], []
        for batch in batches:
            out = []
            for name, one, found in batch.itertuples(index=False):
                if name != region:
                    out += joined(ids, sets)
                    region, ids, sets = name, [], []
                ids.append(one)
                sets.append(found)
            yield pd.DataFrame(out, columns=["a", "b"])
        yield pd.DataFrame(joined(ids, sets), columns=["a", "b"])

    return run
