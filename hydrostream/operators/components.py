"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b).

    component is the least node that can be reached, over any number of
    links.  Nodes are of any type that can be ordered; rows with a null end
    and links of a node to itself add nothing.  An empty table gives an empty
    result.

    Links are pulled towards least nodes until they no longer change: first
    every greater neighbour of a node is linked to the node's least
    neighbour, then every lesser one.  The number of steps grows with the
    logarithm of the longest chain.  A node with very many links is only ever
    reduced to a minimum or joined to one row, so it can be split over tasks.
    Each step is checkpointed: a lost executor repeats one step.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("u") != F.col("v"))).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        greater = both.where("v > u").join(least, "u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = greater.groupBy("u").agg(F.min("v").alias("m"))
        # (u, v) becomes (v, m); the least neighbour itself keeps u linked.
        edges = greater.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("m").alias("v")).distinct().checkpoint()
