"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b; longs).

    A component is named by its smallest node.  Large-star and small-star
    steps alternate until every node points at its component's smallest one,
    so the number of rounds grows with the logarithm of the longest path and
    a node with very many edges is only ever a key of partial minimums.
    """
    shared_root(edges.sparkSession)
    links = (edges.where("a != b").select(F.greatest("a", "b").alias("node"),
                                          F.least("a", "b").alias("to")).distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return (links.select("node", F.col("to").alias("component"))
                    .union(links.select("to", "to")).distinct())
        before = state
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        larger = (both.join(least, "node").where("to > node")
                  .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        pairs = larger.join(least, "node")
        links = (pairs.select("to", "least").where("to != least").toDF("node", "to")
                 .union(least.toDF("node", "to")).distinct().checkpoint())
