"""Item pairs that share groups: drug co-occurrence and journal similarity.

For an incidence table ``(group, item)`` the number of groups shared by each
pair of items is the off-diagonal of ``A^T A``.  A naive self-join on the
group emits ``d^2`` rows for a group of ``d`` items in one task, which blows
up on a hot group (a journal holding a large share of all records).

Here items are hashed into ``n_blocks`` blocks and each incidence row is sent
to the block pairs it belongs to.  A ``(group, block pair)`` cell lists the
group's items of both blocks and pairs them: a hot group is split across
``n_blocks * (n_blocks + 1) / 2`` cells, each seeing about ``1/n_blocks`` of
its items per side.  Pairs are counted in the task that makes them, so no task
ever holds all pairs of a group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.settings import broadcast_if_bounded, materialize


def shared_group_counts(incidence: DataFrame, group_cols: list[str], item_col: str, n_blocks: int = 8, large_groups: bool = False) -> DataFrame:
    """``(item_a, item_b, n_shared)`` for item pairs sharing at least one group.

    ``item_a < item_b`` in code-point order.  ``incidence`` must already be
    distinct on ``group_cols + [item_col]``; rows with a NULL make no pairs.

    By default the cells of one block pair are spread over tasks, and each
    pair's partial counts are added up after a shuffle.  With ``large_groups``,
    a task takes a block pair with all its groups, so its counts are complete
    and only items are shuffled, once for each block.  That is less wherever
    groups make many more pairs than they hold items.
    """
    # The incidence table is small but the pair work is not: spread the cells
    # over every core by an explicit partition count (which AQE keeps, where
    # it would coalesce a small shuffle into one task).
    spark = incidence.sparkSession
    n_parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if large_groups:
        # About one block pair for each task.
        n_blocks = max(n_blocks, (math.isqrt(8 * n_parts + 1) - 1) // 2)
        n_parts = max(n_parts, n_blocks * (n_blocks + 1) // 2)
    blocks = ["_lo", "_hi"]
    base = incidence.dropna(subset=[*group_cols, item_col]).select(
        *group_cols,
        F.col(item_col).alias("_item"),
        F.pmod(F.xxhash64(item_col), F.lit(n_blocks)).cast("int").alias("_blk"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_other"),
    )
    dealt = base.select(*group_cols, "_item", "_blk", F.least("_blk", "_other").alias("_lo"), F.greatest("_blk", "_other").alias("_hi"))
    dealt = dealt.repartition(n_parts, *([] if large_groups else group_cols), *blocks)
    items_of = lambda block: F.collect_list(F.when(F.col("_blk") == F.col(block), F.col("_item")))
    cells = dealt.groupBy(*group_cols, *blocks).agg(items_of("_lo").alias("_as"), items_of("_hi").alias("_bs"))
    met = cells.select(*blocks, "_bs", F.explode("_as").alias("_a")).select(*blocks, "_a", F.explode("_bs").alias("_b"))
    # Within one block both sides list the same items: keep each pair once.
    # Across two blocks every pair appears exactly once, in either order.
    kept = met.where((F.col("_lo") < F.col("_hi")) | (F.col("_a") < F.col("_b")))
    # A pair has only one block pair.  Naming that too lets Spark see that the counts are complete.
    counts = kept.groupBy(
        *(blocks if large_groups else []), F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b")
    ).agg(F.count(F.lit(1)).alias("n_shared"))
    return counts.select("item_a", "item_b", "n_shared")


def drug_cooccurrence(mentions: DataFrame, n_blocks: int = 2) -> DataFrame:
    """Publications mentioning each pair of different drugs together.

    A publication is one accepted record ``(source, file_name, line_number)``;
    repeated records count separately.
    """
    publication = ["source", "file_name", "line_number"]
    incidence = materialize(mentions.select(*publication, "drug").distinct(), "publication-drugs")
    counts = shared_group_counts(incidence, publication, "drug", n_blocks)
    return counts.select(
        F.col("item_a").alias("drug_a"), F.col("item_b").alias("drug_b"), F.col("n_shared").alias("n_publications")
    )


def drug_journal_jaccard(distinct_pairs: DataFrame, n_blocks: int = 8) -> DataFrame:
    """Jaccard similarity of drugs' journal sets, for pairs sharing a journal.

    Set sizes come from one aggregate per drug (bounded by the dictionary)
    and are joined by broadcast after a size check.
    """
    distinct_pairs = materialize(distinct_pairs.select("journal", "drug"), "journal-drug-pairs")
    shared = shared_group_counts(distinct_pairs, ["journal"], "drug", n_blocks, large_groups=True)
    sizes = broadcast_if_bounded(distinct_pairs.groupBy("drug").agg(F.count(F.lit(1)).alias("_n")))
    sa = sizes.select(F.col("drug").alias("item_a"), F.col("_n").alias("_na"))
    sb = sizes.select(F.col("drug").alias("item_b"), F.col("_n").alias("_nb"))
    joined = shared.join(sa, "item_a").join(sb, "item_b")
    union = F.col("_na") + F.col("_nb") - F.col("n_shared")
    return joined.select(
        F.col("item_a").alias("drug_a"),
        F.col("item_b").alias("drug_b"),
        "n_shared",
        (F.col("n_shared") / union).cast("double").alias("jaccard"),
    )
