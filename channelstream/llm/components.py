"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for edges of ``a, b``; a component is named by its smallest node.

    Every round takes each node's smallest label among its neighbours and then the
    label of that label, so the number of rounds grows with the logarithm of the
    longest path in most graphs. Each round is written to the shared work folder.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("nearest"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "nearest").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("beyond"))
        moved = written(
            lower.join(above, "label").select("node", F.least("label", "beyond").alias("label"), "component"), "labels"
        )
        labels = moved.select("node", F.col("label").alias("component"))
        if moved.where("label != component").isEmpty():
            return labels
