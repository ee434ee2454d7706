"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.spreading import stored, with_group_minimum


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours, the larger or the smaller ones, to the smallest node around it.

    ``links`` has ``a > b``. The large star looks at all neighbours and moves the larger ones; the small star looks
    at the smaller neighbours and moves them and the node itself.
    """
    seen = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        seen = seen.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = with_group_minimum(seen, ["node"], "other", "least").withColumn("least", F.least("node", "least"))
    if larger:
        moved = least.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = least.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node is either linked to one smaller node or the smallest of its component."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that is linked; the component is its smallest node.

    ``links`` has columns ``a`` and ``b`` in any order. Every round is stored in the shared checkpoint folder. The
    number of rounds grows with the logarithm of the number of nodes, and no node's links meet in one task.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    ordered = stored(ordered)
    while not _settled(ordered):
        ordered = stored(_star(stored(_star(ordered, larger=True)), larger=False))
    smallest = ordered.select(F.col("b").alias("node")).distinct()
    return ordered.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        smallest.select("node", F.col("node").alias("component"))
    )
