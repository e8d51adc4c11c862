"""Connected components of a large graph, without ever gathering its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round gives every node the smallest name among its neighbours, then
    follows that name to the name it has itself, so long chains shrink by more
    than half.
    """
    both = cut_lineage(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    names = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        lent = both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("offered"))
        lower = names.join(lent, "node").select(
            "node", F.least("component", "offered").alias("next"), F.col("component").alias("last"))
        further = names.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        found = cut_lineage(lower.join(further, "next").select("node", F.least("next", "jump").alias("component"), "last"))
        names = found.select("node", "component")
        if found.where(F.col("component") != F.col("last")).isEmpty():
            return names
