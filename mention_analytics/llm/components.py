"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.settings import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node that it can reach.

    Each round gives a node the smallest label around it and then that label's
    own label, which shortens chains by half.  Rounds are stored in the shared
    folder and end when no label changes.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").toDF("node", "other").distinct()
    both = materialize(both, "edges")
    labels = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        around = both.join(labels.toDF("other", "_c"), "other").groupBy("node").agg(F.min("_c").alias("_near"))
        nearer = labels.join(around, "node").select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("_label"))
        jump = labels.toDF("_label", "_next")
        moved = materialize(nearer.join(jump, "_label").select("node", F.least("_label", "_next").alias("component"), "_old"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> _old").isEmpty():
            return labels
