"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged


def _towards_minimum(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replaces each node's links by links to the smallest node next to it.

    With ``both_ways`` every node moves its larger neighbours; otherwise it
    moves its smaller ones and itself. Either keeps the components.
    """
    down = links.select(F.col("high").alias("node"), F.col("low").alias("next"))
    seen = down.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("next"))) if both_ways else down
    least = seen.groupBy("node").agg(F.min("next").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    joined = seen.join(least, "node")
    if both_ways:
        moved = joined.where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("next").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of a component.

    ``links`` has the long columns ``low`` < ``high``. The component is the
    smallest node that can be reached. Links are moved towards the smallest
    neighbour until each component is a star around its smallest node, which
    takes a few passes, growing with the logarithm of the longest chain.
    """
    links = staged(links.select("low", "high").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        links = staged(_towards_minimum(_towards_minimum(links, True), False), "links")
