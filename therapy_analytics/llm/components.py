"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapy_analytics.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of edges (a, b) can reach: node, component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number
    of rounds grows with the logarithm of the longest path, and no node's
    neighbours are ever gathered in one row. Self-links and nulls are ignored,
    so a node without any other link is not returned.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest)
        edges = staged(small.where("a <> b").distinct(), "edges")
