"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.storage import Steps


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest identifier that links lead to, for every
    end of ``links`` (``a``, ``b``) but the roots themselves.

    Each round hangs the neighbours of a node on the smallest of them, first the
    larger ones, then the smaller ones, until nothing changes; the number of
    links never grows, and rounds grow with the logarithm of a component's size.
    """
    edges, state = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    steps = Steps(links.sparkSession, "links")
    least = F.least("a", F.min("b").over(Window.partitionBy("a"))).alias("m")
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = both.select("a", "b", least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = edges.select("a", "b", least)
        edges = steps.store(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now
