"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) that isn't its component's smallest to that smallest node.

    Returns (node, root).  Alternates two steps until nothing changes: every
    node points its larger neighbours, then its smaller ones, to the smallest
    neighbour.  Each step is a partial ``min`` and a join, so a node with very
    many neighbours is spread over tasks, and the number of rounds grows with
    the logarithm of the longest path.  Edges with a null end and loops are
    ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = edges.where(a != b).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for step in range(10_000):
        edges = stored(edges, folder, f"{name}-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = (smaller.select(b.alias("a"), F.col("m").alias("b")).where(a != b)
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(a.alias("node"), b.alias("root"))
