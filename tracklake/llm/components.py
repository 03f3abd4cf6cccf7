"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import keep, settle


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all ends of ``edges`` (``a``, ``b``).

    Each round a node takes the smallest label among its neighbours and then
    its label's own label, so that chains shorten to a fraction each time.
    Rounds go on until no label changes; each starts from a written table.
    """
    return settle(lambda: _labels(edges, name), f"{name}_components")


def _labels(edges: DataFrame, name: str) -> DataFrame:
    both = keep(
        edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(edges.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct(),
        f"{name}_edges",
    )
    labels = keep(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), name)
    while True:
        theirs = labels.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
        lowest = both.join(theirs, "other").groupBy("node").agg(F.min("theirs").alias("lowest"))
        near = labels.join(lowest, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "lowest").alias("component")
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = keep(near.join(jump, "component").select("node", "old", F.least("component", "further").alias("component")), name)
        if labels.where("old != component").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
