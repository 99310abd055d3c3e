"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratavault.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``; the result has ``node`` and ``component``, the smallest node reachable.
    Each round links every node to the smallest node of its neighbourhood, first over larger neighbours and then over
    smaller ones. The number of edges never grows beyond twice the input and the number of rounds is logarithmic in
    practice. Aggregations combine before the shuffle, so a node with very many edges is no bottleneck.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(least.where("root < a").select("a", "root")).distinct())
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = saved(large.join(root, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b"))
        )).alias("e")).select("e.a", "e.b").where("a <> b").distinct(), "links")
        # A forest of stars is reached when each node has one link and no root is linked itself.
        again = small.groupBy("a").count().where("count > 1").select("a").union(
            small.select("a").intersect(small.select("b")))
        links = small
        if again.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
