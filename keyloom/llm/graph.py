"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) one row per node: node, component (its smallest node).

    Every node takes the smallest label among its neighbours' and then the label of that label,
    so long chains shorten by half in each round. Labels stay in tables; a node with many
    neighbours is aggregated in parts.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        heard = (
            both.join(labels, both.b == labels.node)
            .groupBy(both.a.alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        lower = labels.join(heard, "node").select("node", "component", F.least("component", "heard").alias("lower"))
        further = labels.select(F.col("node").alias("lower"), F.col("component").alias("lowest"))
        moved = stored(
            lower.join(further, "lower").select(
                "node", F.least("lower", "lowest").alias("component"), (F.col("component") > F.least("lower", "lowest")).alias("changed")
            )
        )
        labels = moved.select("node", "component")
        if moved.filter("changed").isEmpty():
            return labels
