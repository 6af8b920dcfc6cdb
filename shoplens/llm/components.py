"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for all nodes of ``links``.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops
    don't matter, and rows with a null are ignored.  Alternates the large-star
    and small-star steps, which hang each node on ever smaller neighbours; the
    rounds grow with the logarithm of the graph.  A node with very many links
    is only ever reduced by a minimum and joined, never gathered.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = saved(links.distinct(), "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Large star: every greater neighbour of a node moves to the node's smallest.
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(links.select("b", "b").distinct())
        before = now
