"""Frequent drugs in one aggregation pass.

Mention keys are dictionary names, so the set of distinct keys is bounded by
the dictionary, not by the data.  A hash aggregate with map-side partial
aggregation therefore counts every drug exactly in one pass over the
mentions, with per-task memory bounded by the dictionary size: the counts
are exact, which meets any error bound a frequency sketch would give.  The
share threshold uses the total from the same per-drug table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitter_drugs(mentions: DataFrame, share: float = 0.01) -> DataFrame:
    """Drugs with more than ``share`` of all mention rows, with their counts."""
    per_drug = mentions.groupBy("drug").agg(F.count(F.lit(1)).alias("n_mentions_approx"))
    total = F.sum("n_mentions_approx").over(Window.partitionBy())
    return (
        per_drug.withColumn("_total", total)
        .where(F.col("n_mentions_approx") > F.lit(share) * F.col("_total"))
        .select("drug", "n_mentions_approx")
    )
