"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link to another; a component is named by its smallest node.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and self-links do
    not matter. Each round points every larger neighbour of a node at the
    smallest one, then every node and its smaller neighbours at their smallest,
    until the edges form stars. Rounds grow with the logarithm of the longest
    path, and no node's neighbours are ever gathered in one place.
    """
    edges = edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    before = None
    while True:
        both = edges.union(edges.selectExpr("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").selectExpr("b a", "m b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").selectExpr("b a", "m b")
        edges = staged(small.union(least.select("a", "m")).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.selectExpr("a node", "b component").union(edges.selectExpr("b", "b").distinct())
