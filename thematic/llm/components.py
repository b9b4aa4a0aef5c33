"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from thematic.execution import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the longest path, and each round is two
    aggregations with partial sums, written to the shared work folder, so nodes
    with many links need no task of their own.
    """
    def toward_smallest(edges: DataFrame) -> DataFrame:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        return edges.join(low, "a")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "component-links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (toward_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = toward_smallest(large)
        edges = stored(small.select("a", F.col("low").alias("b"))
                       .unionByName(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(),
                       "component-links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
