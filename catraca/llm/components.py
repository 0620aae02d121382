"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage


def _hook(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest neighbour of u, u itself included.

    The minima are stored before the join, so a node with very many edges is joined on two plain
    shuffles, which Spark splits.
    """
    low = cut_lineage(edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low")))
    return edges.join(low, "u")


def _unsettled(pairs: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or one that has a smaller neighbour itself."""
    ends = pairs.select("u", F.lit(1).alias("lower")).union(pairs.select("v", F.lit(0)).distinct())
    # A settled node is the larger end of one edge and no other, or only ever the smaller end.
    nodes = ends.groupBy("u").agg(F.sum("lower").alias("lower"), F.count("*").alias("all"))
    return not nodes.where("lower > 1 or (lower = 1 and all > 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats, loops and rows with a null don't
    matter. ``component`` is the smallest node that can be reached. Nodes missing from the result are
    components' smallest nodes or have no edge. No edges give no rows.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = cut_lineage(pairs.where("a is not null and b is not null and u > v").distinct())
    while _unsettled(pairs):
        both = pairs.union(pairs.select("v", "u"))
        large = _hook(both).where("v > u and v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = cut_lineage(large.distinct())
        hooked = _hook(large)
        small = hooked.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = cut_lineage(small.union(hooked.select("u", F.col("low").alias("v"))).distinct())
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
