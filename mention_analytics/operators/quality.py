"""Data-quality reports: repeated loads, conflicting catalogue rows, late records.

Each is one hash aggregate (with map-side partial aggregation) or a narrow
projection over the inputs; none gathers a group's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.functions.dates import parse_publication_date, utc_date
from mention_analytics.operators.sales import TRANSACTION_COLUMNS
from mention_analytics.settings import broadcast_if_bounded, materialize


def repeated_transaction_lines(transactions: DataFrame) -> DataFrame:
    """Lines equal in all five columns (NULL equal to NULL) appearing twice or more."""
    groups = transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2)


def conflicting_product_types(products: DataFrame) -> DataFrame:
    """Products listed more than once, their distinct types and whether they disagree.

    ``conflicting`` treats NULL as a value: a NULL row next to a typed row
    disagrees.
    """
    groups = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("product_type")).alias("types"),
        F.max(F.col("product_type").isNull()).alias("_has_null"),
        F.max(F.col("product_type").isNotNull()).alias("_has_type"),
    )
    conflicting = (F.size("types") > 1) | (F.col("_has_null") & F.col("_has_type"))
    return groups.where(F.col("n_rows") >= 2).select("product_id", "n_rows", "types", conflicting.alias("conflicting"))


def repeated_publication_records(records: DataFrame) -> DataFrame:
    """Records whose raw line occurs on two or more physical lines, per source.

    ``records`` carries ``source, file_name, file_time, line`` for accepted lines.
    Hashes are counted first, so that only lines whose hash repeats are shuffled whole.
    """
    hashed = records.withColumn("_hash", F.xxhash64("source", "line"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    repeated = broadcast_if_bounded(materialize(repeated, "repeated-hashes"))
    groups = hashed.join(repeated, "_hash", "left_semi").groupBy("source", "line").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("file_time").alias("first_file_time"),
    )
    return groups.where(F.col("n_copies") >= 2)


def normalize_publication_dates(records: DataFrame) -> DataFrame:
    """Each accepted record's raw date and its calendar ``pub_date`` (NULL if unparsed)."""
    return records.select("source", "file_name", "line_number", "date", parse_publication_date("date").alias("pub_date"))


def late_publication_records(records: DataFrame, max_lag_days: int = 365) -> DataFrame:
    """Records delivered more than ``max_lag_days`` after publication.

    The lag is the UTC calendar date of ``file_time`` minus ``pub_date``.
    """
    dated = records.select(
        "source", "file_name", "line_number", parse_publication_date("date").alias("pub_date"), "file_time"
    ).where(F.col("pub_date").isNotNull())
    lagged = dated.select(
        "source", "file_name", "line_number", "pub_date",
        F.datediff(utc_date("file_time"), F.col("pub_date")).cast("int").alias("lag_days"),
    )
    return lagged.where(F.col("lag_days") > max_lag_days)


def drug_mentions_by_month(mentions: DataFrame) -> DataFrame:
    """Mentions per drug and publication month (NULL month for unparsed dates)."""
    month = F.trunc(parse_publication_date("date"), "month").alias("month")
    return mentions.groupBy("drug", month).agg(
        F.count(F.when(F.col("source") == "pubmed", 1)).alias("n_pubmed"),
        F.count(F.when(F.col("source") == "clinical_trials", 1)).alias("n_clinical_trials"),
    )


def drug_first_mention(mentions: DataFrame) -> DataFrame:
    """First and last publication date of each drug per source, with its mention count.

    Dates are the normalised publication dates; mentions whose date does not
    parse count in ``n_mentions`` but not in the date range.
    """
    return mentions.groupBy("drug", "source").agg(
        F.min(parse_publication_date("date")).alias("first_pub_date"),
        F.max(parse_publication_date("date")).alias("last_pub_date"),
        F.count(F.lit(1)).alias("n_mentions"),
    )


def journal_monthly_drug_counts(mentions: DataFrame) -> DataFrame:
    """Distinct drugs and mention rows per journal and publication month (NULL month for unparsed dates)."""
    month = F.trunc(parse_publication_date("date"), "month").alias("month")
    per_drug = mentions.groupBy("journal", month, "drug").agg(F.count(F.lit(1)).alias("_refs"))
    return per_drug.groupBy("journal", "month").agg(
        F.count(F.lit(1)).alias("n_drugs"), F.sum("_refs").cast("bigint").alias("n_mentions")
    )


# A trailing run of literal escape sequences such as "\xc3\x28", left in
# journal names by a broken encoding step upstream.
ESCAPE_SUFFIX = r"(\\x[0-9A-Fa-f]{2})+$"


def journal_name_variants(mentions: DataFrame) -> DataFrame:
    """Journal names that differ only by case, surrounding spaces or an escape suffix.

    One row per normalised name with two or more spellings: the spellings in
    code-point order and the mention rows they carry.  The report only flags
    candidates for merging; the journal reports keep comparing exact strings.
    """
    key = F.lower(F.trim(F.regexp_replace(F.col("journal"), ESCAPE_SUFFIX, "")))
    per_spelling = mentions.groupBy(key.alias("normalized"), "journal").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_spelling.groupBy("normalized").agg(
        F.array_sort(F.collect_list("journal")).alias("variants"),
        F.sum("_n").cast("bigint").alias("n_mentions"),
    )
    return grouped.where(F.size("variants") >= 2)
