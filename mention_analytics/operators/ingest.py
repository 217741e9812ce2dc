"""Publication ingest: delivered CSV lines to typed all-string records.

Input is one row per physical line with ``file_name``, ``line_number``,
``file_time`` and ``line``.  Each line is parsed alone (see
:mod:`mention_analytics.functions.csv_fields`); a line with fewer fields than
the record needs is rejected and kept raw in a quarantine frame, and extra
fields are ignored.  Everything is a narrow, per-line projection; the only
shuffle spreads an input with fewer partitions than cores over all of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics import schemas
from mention_analytics.functions.csv_fields import csv_field_values, csv_fields
from mention_analytics.settings import spread


class Parsed(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def _considered(lines: DataFrame, skip_header: bool) -> DataFrame:
    return lines.where(F.col("line_number") != 1) if skip_header else lines


def field_arrays(lines: DataFrame, *, skip_header: bool) -> DataFrame:
    """Considered lines with their raw field array ``_fields`` (all input columns kept)."""
    considered = spread(_considered(lines, skip_header))
    # The field array feeds both the validity test and the values.  A
    # one-element generator materialises it once per line; as a plain column
    # Catalyst would inline it into the filter and the projection alike.
    one = F.array(F.struct(csv_fields(F.col("line")).alias("_fields")))
    return considered.select(*considered.columns, F.inline(one))


def split_fields(
    with_fields: DataFrame, names: tuple[str, ...], keep: tuple[str, ...] = ("file_name", "line_number")
) -> Parsed:
    """Accepted records (``keep`` + one column per name) and rejected raw lines."""
    ok = F.coalesce(F.size("_fields") >= len(names), F.lit(False))
    accepted = with_fields.where(ok).select(*keep, *csv_field_values(F.col("_fields"), names))
    rejected = with_fields.where(~ok).select(*keep, "line")
    return Parsed(accepted, rejected)


def parse_lines(
    lines: DataFrame,
    names: tuple[str, ...],
    *,
    skip_header: bool,
    keep: tuple[str, ...] = ("file_name", "line_number"),
) -> Parsed:
    """Split every considered line into ``names`` string fields.

    ``skip_header`` drops line 1 of each file.  Accepted rows carry ``keep``
    columns and one column per name, verbatim and untrimmed; rejected rows carry
    ``keep`` and the raw ``line``.
    """
    return split_fields(field_arrays(lines, skip_header=skip_header), names, keep)


def ingest_pubmed(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_number")) -> Parsed:
    """Article lines: each file's header (line 1) is skipped."""
    return parse_lines(lines, schemas.PUBMED_FIELDS, skip_header=True, keep=keep)


def ingest_clinical_trials(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_number")) -> Parsed:
    """Trial lines: no line is skipped, so each header line is read as a record."""
    return parse_lines(lines, schemas.CLINICAL_TRIALS_FIELDS, skip_header=False, keep=keep)


def ingest_drug_lines(lines: DataFrame) -> Parsed:
    """Two-column dictionary lines (``atccode,drug``) with a header per file."""
    return parse_lines(lines, schemas.DRUG_FIELDS, skip_header=True, keep=())


def publication_records(
    pubmed_lines: DataFrame,
    trial_lines: DataFrame,
    keep: tuple[str, ...] = ("file_name", "line_number"),
) -> DataFrame:
    """Accepted records of both sources in one frame with a ``source`` column.

    ``title`` holds the article title or the trial's scientific title.
    """
    pubmed = ingest_pubmed(pubmed_lines, keep).accepted.select(
        F.lit(schemas.PUBMED).alias("source"), *keep, "id", "title", "date", "journal"
    )
    trials = ingest_clinical_trials(trial_lines, keep).accepted.select(
        F.lit(schemas.CLINICAL_TRIALS).alias("source"),
        *keep,
        "id",
        F.col("scientific_title").alias("title"),
        "date",
        "journal",
    )
    return pubmed.unionByName(trials)


def reject_malformed_rows(
    pubmed_lines: DataFrame,
    trial_lines: DataFrame,
    keep: tuple[str, ...] = ("file_name", "line_number"),
) -> DataFrame:
    """Rejected lines of both sources, raw, with ``source`` and their position."""
    pubmed = ingest_pubmed(pubmed_lines, keep).rejected.select(F.lit(schemas.PUBMED).alias("source"), *keep, "line")
    trials = ingest_clinical_trials(trial_lines, keep).rejected.select(
        F.lit(schemas.CLINICAL_TRIALS).alias("source"), *keep, "line"
    )
    return pubmed.unionByName(trials)


def count_parse_errors(rejected: DataFrame) -> DataFrame:
    """Rejected lines per source, with a 0 row for a source without rejects."""
    return with_both_sources(rejected.groupBy("source").agg(F.count(F.lit(1)).alias("n")))


def with_both_sources(counts: DataFrame) -> DataFrame:
    """``(source, n)`` counts completed with a 0 row for a missing source.

    The two source labels are the fixed vocabulary of the job, not data.
    """
    spark = counts.sparkSession
    sources = spark.createDataFrame([(schemas.PUBMED,), (schemas.CLINICAL_TRIALS,)], "source string")
    return sources.join(counts, "source", "left").select(
        "source", F.coalesce("n", F.lit(0)).cast("bigint").alias("num_parse_errors")
    )


def load_drug_dictionary(dictionary: DataFrame) -> DataFrame:
    """Dictionary columns bound by name, verbatim: no trimming, case change or dedup.

    Only ``drug`` is needed; without ``atccode`` the codes are NULL.
    """
    code = F.col("atccode") if "atccode" in dictionary.columns else F.lit(None)
    return dictionary.select(code.cast("string").alias("atccode"), F.col("drug").cast("string"))
