"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.steps import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links (a, b)``; a component is named by its smallest node.

    Every round links a node to the smallest node it can see and then follows
    that node's own link, so long chains shorten by half.  Only sums and minima
    are shuffled; a node with very many links is pre-aggregated.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().transform(saved)
    names = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("component")).withColumnRenamed("a", "node").transform(saved)
    while True:
        seen = (
            both.join(names.select(F.col("node").alias("b"), "component"), "b")
            .groupBy("a")
            .agg(F.min("component").alias("seen"))
            .withColumnRenamed("a", "node")
        )
        nearer = names.join(seen, "node").select("node", "component", F.least("component", "seen").alias("next"))
        onward = names.select(F.col("node").alias("next"), F.col("component").alias("onward"))
        new = nearer.join(onward, "next", "left").select(
            "node", "component", F.least("next", F.coalesce("onward", "next")).alias("next")
        ).transform(saved)
        names = new.select("node", F.col("next").alias("component"))
        if new.where("next < component").isEmpty():
            return names
