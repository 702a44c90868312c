"""Connected components of a large undirected graph with DataFrame joins.

Alternates the *large-star* and *small-star* steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each step is a
grouped minimum and a join over the edge list, and the number of rounds grows
with the logarithm of the component size, not with its diameter.  Each
round's edges are checkpointed so the plan stays short and a lost executor
only recomputes the current round.  The grouped minima are checkpointed too:
both inputs of the join that follows are then shuffled for that join alone,
which lets adaptive execution split the partition of a node with very many
neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return both.join(low, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges).filter(F.col("v") <= F.col("u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    moved = both.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).filter(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and combined hash of a set of distinct edges: equal for equal sets, whatever their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.hash("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of ``edges`` (columns ``u``, ``v``) labelled with the smallest node of its component.

    Nodes must be of an orderable type.  Rounds go on until a round changes
    no edge, which every finite graph reaches.
    """
    current = edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct().checkpoint()
    before = _fingerprint(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    star = _both_ways(current).groupBy("u").agg(F.min("v").alias("m"))
    return nodes.join(star, nodes["node"] == star["u"], "left").select(
        "node", F.least(F.col("node"), F.coalesce("m", F.col("node"))).alias("component")
    )
