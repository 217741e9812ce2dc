"""Drug mentions: title tokens matched against the dictionary, then grouped by drug.

A mention pairs one publication record with one dictionary row whose ``drug``
equals, exactly, one whitespace token of the upper-cased title.  A title naming
a drug twice gives one mention; repeated records and repeated dictionary rows
each give their own mention.

Plan shape: ``Scan -> Generate(explode tokens) -> BroadcastHashJoin(dictionary)``
in one codegen stage (after a round-robin spread when the line tables scan as
fewer partitions than cores), then a single ``Exchange(drug)`` for the graph.
The dictionary is broadcast only after its row count is proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics import schemas
from mention_analytics.functions.text import tokenize
from mention_analytics.settings import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded


def tokenize_titles(records: DataFrame, text_col: str = "title", keep=("file_name", "line_number")) -> DataFrame:
    """One row per record with its upper-cased whitespace tokens, repeats kept."""
    return records.select(*keep, tokenize(F.col(text_col)).alias("tokens"))


def matchable_dictionary(dictionary: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Dictionary names that can equal a token, one row per dictionary row.

    NULL names are dropped (they never match); every other row is kept with its
    multiplicity.  The frame is marked for broadcast when provably small.
    """
    names = dictionary.select(F.col("drug").alias("_drug")).where(F.col("_drug").isNotNull())
    return broadcast_if_bounded(names, max_broadcast_rows)


def match_drugs(records: DataFrame, dictionary: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Pair each record with every dictionary row equal to one of its tokens.

    ``dictionary`` is the output of :func:`matchable_dictionary`.
    """
    tokens = records.select(*keep, F.explode(F.array_distinct(tokenize(F.col(text_col)))).alias("_token"))
    joined = tokens.join(dictionary, tokens["_token"] == dictionary["_drug"], "inner")
    return joined.select(F.col("_drug").alias("drug"), *keep)


def pubmed_mentions(pubmed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Article mentions: drug, position and the article's fields verbatim."""
    return match_drugs(pubmed, dictionary, "title", ["file_name", "line_number", "title", "date", "journal"])


# Words that open the scientific titles of trials and name their design.
TRIAL_DESIGNS = ("Phase", "Randomized", "Open-label")


def trial_phase_mentions(trial_mentions: DataFrame) -> DataFrame:
    """Trial mentions per drug and design word that opens the title; NULL for any other opening.

    Case and whatever surrounds the first word's letters don't matter.
    """
    first = F.regexp_replace(F.get(tokenize(F.col("scientific_title")), F.lit(0)), "^[^A-Z]+|[^A-Z]+$", "")
    design = F.coalesce(*[F.when(first == word.upper(), word) for word in TRIAL_DESIGNS])
    return trial_mentions.groupBy("drug", design.alias("design")).agg(F.count(F.lit(1)).alias("n_mentions"))


def clinical_trial_mentions(trials: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Trial mentions over the scientific title."""
    return match_drugs(
        trials, dictionary, "scientific_title", ["file_name", "line_number", "scientific_title", "date", "journal"]
    )


def drug_mentions_flat(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every mention of both sources in one flat frame.

    ``records`` is :func:`~mention_analytics.operators.ingest.publication_records`
    output.  This is the form to use at scale: a drug with millions of mentions
    is millions of rows here, not one giant row.
    """
    keep = ["source", "file_name", "line_number", "id", "title", "date", "journal"]
    return match_drugs(records, dictionary, "title", keep)


def project_journal_refs(mentions: DataFrame) -> DataFrame:
    """Reduce mentions to ``(drug, date, journal)``."""
    return mentions.select("drug", "date", "journal")


def union_journal_refs(pubmed_refs: DataFrame, trial_refs: DataFrame) -> DataFrame:
    """Multiset union of the two sources' journal references."""
    return pubmed_refs.unionByName(trial_refs)


def _pubmed_item() -> F.Column:
    return F.struct(F.col("title").alias("title"), "date", "journal")


def _trial_item() -> F.Column:
    return F.struct(F.col("title").alias("scientific_title"), "date", "journal")


def _sorted_list(item: F.Column) -> F.Column:
    # collect_list skips NULLs, so a ``when`` outside the struct leaves an empty
    # list, never a list holding an all-NULL struct.
    return F.array_sort(F.collect_list(item))


def cogroup_mentions_by_drug(pubmed_mentions_df: DataFrame, trial_mentions_df: DataFrame) -> DataFrame:
    """Per drug, the list of article mentions and the list of trial mentions.

    A tagged union and one aggregate: no join, so no cross product.
    """
    tagged = pubmed_mentions_df.select("drug", F.lit(schemas.PUBMED).alias("source"), "title", "date", "journal")
    tagged = tagged.unionByName(
        trial_mentions_df.select(
            "drug", F.lit(schemas.CLINICAL_TRIALS).alias("source"),
            F.col("scientific_title").alias("title"), "date", "journal",
        )
    )
    return tagged.groupBy("drug").agg(
        _sorted_list(F.when(F.col("source") == schemas.PUBMED, _pubmed_item())).alias("pubmed"),
        _sorted_list(F.when(F.col("source") == schemas.CLINICAL_TRIALS, _trial_item())).alias("clinical_trials"),
    )


def cogroup_journals_by_drug(journal_refs: DataFrame) -> DataFrame:
    """Per drug, every ``(date, journal)`` reference, duplicates kept."""
    return journal_refs.groupBy("drug").agg(_sorted_list(F.struct("date", "journal")).alias("journals"))


def shape_drug_record(mention_lists: DataFrame, journal_lists: DataFrame) -> DataFrame:
    """Join the two co-groups on drug into the four-field graph document."""
    return mention_lists.join(journal_lists, "drug", "inner").select(
        "drug", "pubmed", "clinical_trials", "journals"
    )


def mention_graph(flat_mentions: DataFrame) -> DataFrame:
    """The per-drug graph from flat mentions in one aggregate (one shuffle on drug).

    Fields in order ``drug, pubmed, clinical_trials, journals``; lists are sorted
    so the output is deterministic, and
    ``size(journals) == size(pubmed) + size(clinical_trials)`` always holds.
    """
    lists = flat_mentions.groupBy("drug").agg(
        _sorted_list(F.when(F.col("source") == schemas.PUBMED, _pubmed_item())).alias("pubmed"),
        _sorted_list(F.when(F.col("source") == schemas.CLINICAL_TRIALS, _trial_item())).alias("clinical_trials"),
    )
    # The references repeat what the two lists hold, so they are taken from there, not shuffled again.
    refs = [F.transform(c, lambda m: F.struct(m["date"].alias("date"), m["journal"].alias("journal"))) for c in ("pubmed", "clinical_trials")]
    return lists.withColumn("journals", F.array_sort(F.concat(*refs)))


def unmentioned_drugs(dictionary: DataFrame, graph_or_mentions: DataFrame) -> DataFrame:
    """Dictionary rows whose drug no record mentions, repeats and NULLs kept."""
    mentioned = graph_or_mentions.select("drug").distinct()
    return dictionary.join(mentioned, dictionary["drug"].eqNullSafe(mentioned["drug"]), "left_anti").select(
        "atccode", "drug"
    )


def listed_mentions(graph: DataFrame) -> DataFrame:
    """The elements of a graph's mention lists: drug, source, title, date and journal.

    Both lists are taken from one reading of the graph, whose documents are costly to parse.
    """
    def listed(name: str, title: str) -> F.Column:
        each = F.transform(name, lambda m: F.struct(F.lit(name).alias("source"), m[title].alias("title"), m["date"].alias("date"), m["journal"].alias("journal")))
        return F.coalesce(each, F.array())

    return graph.select("drug", F.inline(F.concat(listed(schemas.PUBMED, "title"), listed(schemas.CLINICAL_TRIALS, "scientific_title"))))


def mention_graph_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Mentions that occur a different number of times in two graphs, with both numbers.

    Equal graphs give no rows; the order of documents and lists doesn't matter.
    """
    sides = [listed_mentions(g).withColumn("_old", F.lit(n).cast("bigint")) for g, n in ((old, 1), (new, 0))]
    counts = sides[0].unionByName(sides[1]).groupBy("drug", "source", "title", "date", "journal").agg(
        F.sum("_old").alias("n_old"), F.sum(1 - F.col("_old")).alias("n_new")
    )
    return counts.where("n_old <> n_new")
