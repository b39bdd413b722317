"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links ``a``, ``b``.

    Links are rewired in turns: first each node's larger neighbours, then its
    smaller ones, are tied to the smallest node around it, until every node
    hangs on its component's smallest.  The number of turns grows with the
    logarithm of the longest chain.  Each turn is checkpointed, so a lost
    executor costs one turn at most.
    """
    shared_root(links.sparkSession)
    big, small = F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")
    edges = links.where("a != b").select(big, small).distinct().checkpoint()
    before = None
    while True:
        # Larger neighbours of a node hang on the smallest node around it.
        both = edges.select(F.col("big").alias("node"), F.col("small").alias("other")).unionByName(
            edges.select(F.col("small").alias("node"), F.col("big").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        outward = (edges.join(least, edges["small"] == least["node"])
                   .select("big", F.least("least", "small").alias("small")).distinct())
        # Smaller neighbours of a node, and the node itself, hang on the smallest of them.
        least = outward.groupBy("big").agg(F.min("small").alias("least"))
        inward = outward.join(least, "big").select(F.col("small").alias("big"), F.col("least").alias("small")).where("big != small")
        edges = inward.unionByName(least.select("big", F.col("least").alias("small"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("small").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(roots)
