"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_ingest.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around the node."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("_v")).select("u", F.least("u", "_v").alias("_least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("_least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("_least"))
    moved = edges.join(least, "u").where("v > _least").select(F.col("v").alias("u"), F.col("_least").alias("v"))
    return moved.union(least.select("u", F.col("_least").alias("v")))


def _unfinished(edges: DataFrame) -> int:
    """Number of nodes that are not yet either a root or linked to one root only."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("_up"), F.lit(0).alias("_down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("_up").alias("_up"), F.max("_down").alias("_down"))
            .where("_up + _down > 1").count())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``u, v``, integers); root is the component's smallest node.

    Repeated links, both directions of a link and links from a node to itself
    are fine; nulls are dropped; no links give no rows. The steps repeat until
    every node is linked to its root alone, after a number of rounds that grows
    with the logarithm of the longest chain. Smallest neighbours are partial
    aggregates, so a node with very many links costs one row per task.
    """
    edges = staged(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "components")
    while _unfinished(edges):
        edges = staged(_small_star(_large_star(edges).distinct()).distinct(), "components")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
