"""Connected components of the bipartite journal-drug graph.

Min-label propagation with DataFrame joins: every node starts with a label
(a journal's own name; a drug's smallest neighbouring journal), then each round
gives every node the smallest label among its neighbours' labels and its own,
followed by pointer jumping on journal labels (a label is itself a journal, so
``label := label(label)``), which shortens long chains quickly.  Each round is
checkpointed to the shared folder so lineage stays short and a lost executor
only recomputes one round.  The loop stops when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.settings import cut_lineage


def journal_drug_components(distinct_pairs: DataFrame) -> DataFrame:
    """One row per node: kind, name, component (smallest journal name) and size.

    Rounds repeat until no label changes; each round at least halves the
    distance a smallest label still has to travel along journal chains.
    """
    edges = cut_lineage(distinct_pairs.select("journal", "drug").distinct())
    # Journal labels: initially the journal itself.
    labels = cut_lineage(edges.select("journal").distinct().select("journal", F.col("journal").alias("label")))
    while True:
        drug_labels = (
            edges.join(labels, "journal").groupBy("drug").agg(F.min("label").alias("dlabel"))
        )
        via_drugs = edges.join(drug_labels, "drug").groupBy("journal").agg(F.min("dlabel").alias("cand"))
        stepped = labels.join(via_drugs, "journal", "left").select(
            "journal", F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        # Pointer jumping: a label is a journal name, so follow it once.
        hop = stepped.select(F.col("journal").alias("_j"), F.col("label").alias("_hop"))
        jumped = stepped.join(hop, stepped["label"] == hop["_j"], "left").select(
            "journal", F.least("label", F.coalesce("_hop", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "journal")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    drug_labels = edges.join(labels, "journal").groupBy("drug").agg(F.min("label").alias("component"))
    nodes = labels.select(F.lit("journal").alias("kind"), F.col("journal").alias("name"), F.col("label").alias("component"))
    nodes = nodes.unionByName(
        drug_labels.select(F.lit("drug").alias("kind"), F.col("drug").alias("name"), "component")
    )
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select("kind", "name", "component", "component_size")
