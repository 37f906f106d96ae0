"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored, stored_alone


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for links ``a``-``b``.

    Each round merges every node into its lowest neighbour, in an order given by a hash, so long
    chains shrink as fast as stars do. A node with many links is reduced to its minimum before the
    shuffle. Nodes that only link to themselves are left out.
    """
    found = stored_alone(lambda: _roots(links), "node-roots")
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")


def _roots(links: DataFrame) -> DataFrame:
    """``node`` and ``into``, the one node that all nodes connected with it are merged into."""
    edges, rounds = links.select("a", "b").where("a <> b"), []
    while True:
        either = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = F.min(F.struct(F.xxhash64("b").alias("order"), "b"))
        own = F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("b"))
        merged = stored(either.groupBy("a").agg(lowest.alias("low")).select(F.col("a").alias("node"), F.least("low", own)["b"].alias("into")),
                        "merged-nodes")
        rounds.append(merged)
        for side in ("a", "b"):
            edges = edges.join(merged.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("into", side)
        edges = stored(edges.where("a <> b").distinct(), "merged-links")
        if edges.isEmpty():
            break
    found = rounds[0]
    for merged in rounds[1:]:
        found = (found.join(merged.select(F.col("node").alias("into"), F.col("into").alias("next")), "into", "left")
                 .select("node", F.coalesce("next", "into").alias("into")))
    return found
