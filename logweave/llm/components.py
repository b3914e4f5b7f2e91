"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``), a component being named
    by its smallest node.

    Works by alternating stars: every node hangs its larger neighbours, then its smaller ones,
    below the smallest node that it knows, until nothing changes. The number of rounds grows with
    the logarithm of a component's size. Each round is written to the checkpoint folder. Minima are
    taken before rows meet, and the joins can be split where one node has very many neighbours.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def below(rows: DataFrame, low: DataFrame) -> DataFrame:
        # a hot node's rows can be split only if both sides are shuffled for this join; the inverted node makes sure of that
        node = F.bitwise_not("a").alias("node")
        return rows.select("*", node).join(low.select(node, "low"), "node").drop("node")

    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (below(both, low).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        small = below(large, large.groupBy("a").agg(F.min("b").alias("low")))
        edges = saved(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(small.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
