"""Connected components of an undirected graph held as a table of edges.

Alternating large-star and small-star steps turn every component into a star around its least
node.  Each step links a node's neighbours to the least node it knows, so the number of rounds
grows with the logarithm of the longest chain, not with its length, and there is no round limit.
A step is a partial aggregation and a join; a node that holds a third of all edges is split by
adaptive execution, since no step needs all edges of a node in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import cut_lineage

log = logging.getLogger(__name__)


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node links to the least node of the node's neighbourhood."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(least, "u")
                .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its neighbours below it link to the least of them; edges have ``v < u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    below = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return below.union(least).distinct()


def least_nodes(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``component`` is the least node reachable.  Nulls and loops are ignored, repeated edges
    count once, and an empty table of edges gives an empty result.
    """
    edges = cut_lineage(
        edges.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        log.info("components: %d links left", now[0])
        state = now
        edges = cut_lineage(_small_star(_large_star(edges)))
