"""Connected components by repeated contraction, entirely in Spark tables."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give all nodes that ``links`` (low, high: bigint) connect one common ``root``.

    In each round every node joins the neighbour that comes first in an order
    drawn anew for the round, and the links between the joined groups go on to
    the next round, so their number falls by a constant factor whatever the
    shape of the graph.  Returns (node, root), one row per linked node; the
    root is one of the component's nodes.  Links with a null end and links of a
    node to itself are ignored; repeated links count once.
    """
    draw = random.Random(42)
    edges = links.where("low <> high").select("low", "high")
    edges = stored(edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high"))).distinct(), "links")
    rounds = []
    while not edges.isEmpty():
        order = F.lit(draw.getrandbits(63))
        joins = stored(
            edges.groupBy("low").agg(F.min(F.col("high").bitwiseXOR(order)).alias("first"))
            .select(F.col("low").alias("node"), F.least("first", F.col("low").bitwiseXOR(order)).bitwiseXOR(order).alias("root")),
            "joins")
        rounds.append(joins)
        left = joins.select(F.col("node").alias("low"), F.col("root").alias("new_low"))
        right = joins.select(F.col("node").alias("high"), F.col("root").alias("new_high"))
        edges = stored(
            edges.join(left, "low").select("new_low", "high").distinct().join(right, "high")
            .where("new_low <> new_high").select(F.col("new_low").alias("low"), F.col("new_high").alias("high")).distinct(),
            "links")
    if not rounds:
        return edges.select(F.col("low").alias("node"), F.col("high").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
