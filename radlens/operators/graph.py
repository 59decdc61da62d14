"""Connected components of a bipartite node-key graph by alternating star contractions.

Nodes sharing a key are linked; components are the transitive closure. Every node
is first tied to the smallest node of each of its keys, so no pairs of nodes are
ever materialized and a key shared by many nodes costs one row per node. Large and
small stars then alternate: they tie neighbours to ever smaller nodes until each
component is one star around its smallest node. Distances shrink by a factor per
turn, so a chain of links takes turns with the logarithm of its length.

Ties are checkpointed every turn, which cuts the lineage and lets a lost executor
recompute one turn instead of all of them. Smallest nodes are checkpointed before
they are joined back, so that both sides of that join are plain shuffles and Spark
can split a hot node or key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ties(memberships: DataFrame) -> DataFrame:
    """``node`` and a smaller ``to`` that shares a key with it."""
    least = memberships.groupBy("key").agg(F.min("node").alias("to"), F.max("node").alias("last"))
    shared = least.where("to != last").select("key", "to").checkpoint()
    return memberships.join(shared, "key").where("node != to").select("node", "to").distinct().checkpoint()


def _tied_to_least(neighbours: DataFrame, kept: str) -> DataFrame:
    """Neighbours of every node, where ``kept`` holds, tied to the smallest of the node and its neighbours."""
    least = neighbours.groupBy("node").agg(F.min("to").alias("least")).checkpoint()
    tied = neighbours.join(least.withColumn("least", F.least("least", "node")), "node").where(kept)
    return tied.select(F.col("to").alias("node"), F.col("least").alias("to")).where("node != to")


def _contracted(ties: DataFrame) -> DataFrame:
    """One large and one small star: the same components, nearer to one star each."""
    both = ties.union(ties.select(F.col("to").alias("node"), F.col("node").alias("to")))
    large = _tied_to_least(both, "to > node").distinct().checkpoint()
    # each node's smaller neighbours, and the node itself, go to the smallest of them
    small = _tied_to_least(large.union(large.select("node", "node").distinct()), "true")
    return small.distinct().checkpoint()


def _are_stars(ties: DataFrame) -> bool:
    """Whether every tied node has a single tie, to a node that has none."""
    ends = ties.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        ties.select("to", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where(
        "out > 1 or out > 0 and into > 0").isEmpty()


def linked_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node linked with another.

    ``links`` has the two ends of each link, ``node`` and ``other``, in any order.
    """
    ties = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("to"))
    return _components(ties.where("node != to").distinct().checkpoint())


def shared_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that shares a key with another."""
    ties = _ties(memberships.select(F.col(node).alias("node"), F.col(key).alias("key")))
    return _components(ties).withColumnRenamed("node", node)


def _components(ties: DataFrame) -> DataFrame:
    while not _are_stars(ties):
        ties = _contracted(ties)
    centres = ties.select("to", "to").distinct()
    return ties.union(centres).toDF("node", "component")


def connected_components(nodes: DataFrame | None, memberships: DataFrame, node: str = "node",
                         key: str = "key") -> DataFrame:
    """``node``, ``component`` (the smallest node id of its component).

    ``memberships`` has (node, key) rows; ``nodes`` has one row per node, or is
    None when every node has a membership.
    """
    shared = shared_components(memberships, node, key)
    every = (memberships if nodes is None else nodes).select(node).distinct()
    return every.join(shared, node, "left").select(node, F.coalesce("component", node).alias("component"))
