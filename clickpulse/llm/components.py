"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest one: the larger neighbours, or the smaller ones and the node itself."""
    both = edges.union(edges.select(F.col("b"), F.col("a"))) if large else edges
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(smallest, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", "m"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (longs ``a, b``): the smallest node it reaches.

    Alternates large and small stars until each node hangs on the smallest of
    its component. Only edges move, never more than there were at the start;
    each round is stored, so lineage stays short.
    """
    at = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                "edges")
    seen = None
    while True:
        mark = at.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return at.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                at.select("b", "b").distinct())
        seen, at = mark, stored(_star(_star(at, True), False), "edges")
