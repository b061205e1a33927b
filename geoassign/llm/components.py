"""Connected components of an edge table, by alternating star contraction.

Every step is a grouped minimum and a join, so a node with very many edges is
never gathered in one task; each step is checkpointed, so a lost executor costs
one step at most.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))


def _star(pairs: DataFrame, keep) -> DataFrame:
    """Tie the neighbours that ``keep`` selects to the smallest node around their centre."""
    lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    tied = pairs.where(keep).join(lowest, "a")
    return tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        lowest.select("a", F.col("low").alias("b"))
    ).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is named by its smallest node.

    Loops, repeated edges and either direction are fine; no edges give no rows.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        large = _star(_both_ways(edges), F.col("b") > F.col("a"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = materialize(_star(down, F.lit(True)))
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
