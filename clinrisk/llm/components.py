"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of edges ``(a, b)``.

    Every round a node takes the smallest label among its neighbours and then the label of that
    label, so long chains shorten quickly. Labels stay in Spark; only their sum comes back, to
    see whether a round changed any. Rows with a null end are ignored.
    """
    edges = edges.where("a is not null and b is not null and a != b")
    edges = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label"))
    total = None
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        labels = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("label"))
        root = labels.select(F.col("node").alias("root"), F.col("label").alias("top"))
        labels = labels.join(root, F.col("label") == F.col("root")).select("node", F.col("top").alias("label")).checkpoint()
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.select("node", F.col("label").alias("component"))
        total = now
