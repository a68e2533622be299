"""Connected components of a link table, as joins and aggregates on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import stored


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-link every neighbour of a node to the smallest node among them and the node itself.

    With ``larger_only``, neighbours smaller than the node stay where they are;
    without it, only neighbours smaller than the node are looked at.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        moved = both.filter("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        least = links.groupBy("node").agg(F.min("low").alias("least"))
        joined = links.join(least, "node")
        moved = joined.select(F.col("low").alias("node"), F.col("least").alias("low")).unionByName(
            least.select("node", F.col("least").alias("low"))
        )
    return moved.filter("node <> low").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has ``node`` and ``low``, two different nodes in any order. Returns
    ``node`` and ``component`` for every node that is not the smallest of its
    component. Alternating the two kinds of re-linking turns every component
    into a star within a number of steps that grows with the logarithm of its
    size; each step is stored, so a lost executor costs one step at most.
    """
    links = links.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")).distinct()
    before = None
    while True:
        links = stored(_towards_least(_towards_least(links, True), False), "components")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select("node", F.col("low").alias("component"))
        before = now
