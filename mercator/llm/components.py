"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.llm.frames import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``component`` is the smallest node reachable. Each round ties the larger
    neighbours of a node to its smallest one, then does the same for the
    smaller neighbours, until every component is a star around its smallest
    node. Nodes and links stay distributed; only two totals per round reach
    the driver. Links with a null end and links of a node to itself are ignored.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.isnull(a) | F.isnull(b))
    links = cut_lineage(links.where(~F.col(links.columns[2]) & (F.col("high") != F.col("low"))).select("high", "low").distinct())
    before = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("root"))
        smallest = smallest.select("node", F.least("node", "root").alias("root"))
        outward = both.join(smallest, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        outward = outward.distinct()
        root = outward.groupBy("high").agg(F.min("low").alias("root"))
        inward = outward.join(root, "high")
        links = inward.select(F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("root").alias("low"))
        links = cut_lineage(links.distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component")
        before = state
