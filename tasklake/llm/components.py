"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def _stars(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the least of them all.

    ``pairs`` holds (``node``, ``near``). Only the least neighbour is gathered
    per node, so a node with very many neighbours needs no large group.
    """
    least = pairs.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for all linked nodes.

    ``links`` has the columns ``a`` and ``b``. Alternates between linking larger
    neighbours and linking smaller neighbours to the least neighbour until all
    links point at roots; the number of rounds grows with the logarithm of the
    longest chain. Each round is checkpointed. Links of a node with itself and
    links with null are ignored.
    """
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
             .distinct().checkpoint())
    state = None
    for _ in range(MAX_ROUNDS):
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges.select("node", F.col("near").alias("root"))
        state = now
        both = edges.union(edges.select("near", "node"))
        large = _stars(both).where("near > node").select(F.col("near").alias("node"), F.col("root").alias("near"))
        small = _stars(large.distinct())
        edges = (small.select("near", "root").union(small.select("node", "root"))
                 .toDF("node", "near").where("node != near").distinct().checkpoint())
    raise RuntimeError(f"components are not complete after {MAX_ROUNDS} rounds")
