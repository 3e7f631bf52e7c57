"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Every step links each node's neighbours to the smallest node among them, first the
    larger neighbours and then the smaller, until nothing changes. Only minima are
    gathered per node, so a node with many links needs no large group. Steps grow with
    the logarithm of the longest chain. Null ends and loops are ignored.
    """
    def key(df: DataFrame) -> tuple:
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "edges")
    before = None
    while (state := key(now)) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        linked = large.join(least, "a")
        now = stored(linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least.select("a", "m")).where("a > b").distinct(), "edges")
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(now.select("b", "b").distinct())
