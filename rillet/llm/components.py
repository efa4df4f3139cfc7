"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node: ``edges(a, b) -> (node, root)``.

    Alternates two star operations: every node hands its larger, then its
    smaller neighbours on to the smallest one it knows, until every component is
    a star around its smallest node. The minimum of a node's neighbours is
    combined before the shuffle, and the join back to a node with very many
    neighbours can be split at run time. Every step is a written table, so lost
    executors cost one step at most. An empty table gives an empty result.
    """
    stars = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct(), "edges")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        before = now
        # every node's larger neighbours move to its smallest neighbour
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        # then its smaller neighbours, and the node itself, do
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = written(small.union(least).where("a != b").distinct(), "edges")
