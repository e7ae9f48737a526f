"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.tables import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b) its ``component``: the smallest node it is linked with.

    Each round hangs every node and its larger neighbours on the smallest neighbour, then every
    node and its smaller neighbours on the smallest of these, until all edges are stars. Long
    chains halve, so rounds grow with the logarithm of the longest one. Only minima are
    aggregated, so a node with very many neighbours is no burden. NULL nodes are ignored.
    """
    links = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while (now := _fingerprint(links)) != state:
        state = now
        # Larger neighbours move to the smallest neighbour of their node.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = settle(moved.distinct())
        # Smaller neighbours, and the node, move to the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        links = settle(moved.union(own).where("a <> b").distinct())
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
