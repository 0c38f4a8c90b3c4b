"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import store


PARTS = 8  # over which the links of one node are spread


def _with_lowest(links: DataFrame) -> DataFrame:
    """``links`` with the lowest ``b`` of each ``a`` as ``low``; no task needs all links of a node."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    spread = lowest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int")).join(spread, ["a", "part"]).drop("part")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (long columns a, b); a component is named by its lowest node.

    Alternates two steps until nothing changes: hang each node's higher
    neighbours on its lowest one, then each node's lower neighbours.  The
    links turn into stars around the lowest nodes within a few rounds, and no
    step gathers a node's neighbours in one place.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, seen = store(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = (_with_lowest(both).filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lower = _with_lowest(higher)
        links = store(lower.select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*").filter("a != b").distinct(), "links")
