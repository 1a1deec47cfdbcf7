"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import saved


def _hook(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them.

    With ``both_ways`` a node re-points its larger neighbours, else its smaller ones and
    itself.  Alternating the two keeps the components and ends in stars.
    """
    if both_ways:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    joined = edges.join(least, "u")
    if both_ways:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node on an edge; root is the smallest node it reaches.

    ``edges`` has two bigint columns ``u`` and ``v``; order, repeats and loops do not
    matter.  Every pass is two aggregations and two joins over the edges, written to the
    shared folder; the number of passes grows with the logarithm of the graph's width.
    """
    edges = saved(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .where("u > v").distinct(), "components")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = now
        edges = saved(_hook(_hook(edges, both_ways=True), both_ways=False), "components")
