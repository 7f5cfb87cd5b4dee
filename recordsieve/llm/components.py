"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsieve.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node``,
    ``root``. ``links`` has two columns of the same ordered type; loops and
    rows with a null are left out.

    Links are rewired in turns: every larger neighbour of a node moves to its
    smallest neighbour, then every smaller one does. The number of links never
    grows, and after a few turns each component is a star around its smallest
    node. A node with very many links has them spread over tasks, as both
    sides of each join are written tables whose hot keys Spark splits.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while before != (state := _state(now)):
        before = state
        if not state[0]:
            break
        both = now.union(now.select("low", "high")).toDF("node", "other")
        lowest = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest")), "lowest")
        # A node's larger neighbours are those that have it as their low end.
        wide = now.join(lowest.withColumnRenamed("node", "low"), "low").select("high", F.col("lowest").alias("low"))
        now = stored(wide.where("high != low").distinct(), "links")
        lowest = stored(now.groupBy("high").agg(F.min("low").alias("lowest")), "lowest")
        near = now.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low")).where("high != low")
        now = stored(near.union(lowest).distinct(), "links")
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
