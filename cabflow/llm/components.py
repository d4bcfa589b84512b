"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    `edges` has columns a and b. Each round points the larger neighbours of every node, then its
    smaller ones, at the smallest node in sight, until every edge leads straight to a component's
    smallest node. The number of rounds grows with the logarithm of the longest path.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = staged(links, "components"), None
    while True:
        both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("seen")).select("high", F.least("high", "seen").alias("seen"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("seen").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("seen"))
        small = large.join(least, "high").select(
            F.explode(F.array(F.struct(F.col("high"), F.col("seen").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("seen").alias("low")))).alias("e"),
        ).select("e.*").where("high <> low").distinct()
        links = staged(small, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        links.select(F.col("low"), F.col("low")).distinct())
