"""Journal rankings over journal-drug references.

Journals are compared as exact strings: case, trailing spaces and odd suffixes
make different journals and the empty string is a journal.  Counting distinct
drugs per journal is two hash aggregates with map-side partial aggregation, so
a journal holding a large share of all records never gathers its raw rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def explode_journal_drug_pairs(graph: DataFrame) -> DataFrame:
    """One ``(journal, drug)`` row per element of each drug's ``journals`` list."""
    return graph.select(F.explode("journals.journal").alias("journal"), "drug")


def journal_drug_pairs_from_mentions(mentions: DataFrame) -> DataFrame:
    """The same pairs taken straight from flat mentions, without per-drug lists."""
    return mentions.select("journal", "drug")


def distinct_journal_drug_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct ``(journal, drug)`` pairs."""
    return pairs.select("journal", "drug").distinct()


def group_drugs_by_journal(distinct_pairs: DataFrame) -> DataFrame:
    """Each journal's distinct drugs in ascending code-point order."""
    return distinct_pairs.groupBy("journal").agg(F.array_sort(F.collect_list("drug")).alias("drugs"))


def count_drugs_by_journal(distinct_pairs: DataFrame) -> DataFrame:
    """Exact number of distinct drugs per journal."""
    return distinct_pairs.groupBy("journal").agg(F.count(F.lit(1)).alias("n_drugs"))


def top_journal(counts: DataFrame, with_count: bool = False) -> DataFrame:
    """The journal with the most drugs; ties go to the smallest name.

    Planned as ``TakeOrderedAndProject``: each task keeps its best row and only
    those meet in the final step.  Empty input gives no rows.
    """
    best = counts.orderBy(F.desc("n_drugs"), F.asc("journal")).limit(1)
    return best.select("journal", "n_drugs") if with_count else best.select("journal")


def journal_drug_ranking(pairs: DataFrame) -> DataFrame:
    """Every journal with its distinct drugs, references and competition rank.

    ``rank`` is 1 plus the number of journals with strictly more drugs.  Rather
    than sorting all journals in one task, ranks come from a histogram of
    ``n_drugs`` values (at most one row per possible count, i.e. bounded by
    the dictionary), whose running total is joined back; both sides are
    per-journal aggregates, so the join is small.
    """
    per_pair = pairs.groupBy("journal", "drug").agg(F.count(F.lit(1)).alias("refs"))
    per_journal = per_pair.groupBy("journal").agg(
        F.count(F.lit(1)).alias("n_drugs"), F.sum("refs").cast("bigint").alias("n_mentions")
    )
    histogram = per_journal.groupBy("n_drugs").agg(F.count(F.lit(1)).alias("_k"))
    above = Window.orderBy(F.desc("n_drugs")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        "n_drugs", (F.coalesce(F.sum("_k").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return per_journal.join(ranks, "n_drugs").select(
        "journal", "n_drugs", "n_mentions", "rank"
    )


def approx_drugs_by_journal(pairs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each journal's distinct drugs.

    One aggregate whose per-journal state is a fixed-size sketch, whatever the
    number of references.  ``relative_sd=0.01`` keeps estimates within a few
    percent with a wide margin; small counts are close to exact.
    """
    return pairs.groupBy("journal").agg(
        F.approx_count_distinct("drug", rsd=relative_sd).cast("bigint").alias("n_drugs_approx")
    )


def drug_journal_mention_counts(mentions: DataFrame) -> DataFrame:
    """Mention rows per ``(drug, journal)`` and source."""
    return mentions.groupBy("drug", "journal").agg(
        F.count(F.when(F.col("source") == "pubmed", 1)).alias("n_pubmed"),
        F.count(F.when(F.col("source") == "clinical_trials", 1)).alias("n_clinical_trials"),
    )
