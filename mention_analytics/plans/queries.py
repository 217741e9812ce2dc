"""Reports over a folder of Parquet tables, one function per report.

Each function takes the session and the folder holding ``drug_dictionary``,
``pubmed_lines``, ``trial_lines``, ``client_tr`` and ``product_nomenclature``
and returns a DataFrame.  Most are lazy plans; the stored, incremental and
streaming reports first run their writes under the shared folder and return
what they stored.  The functions only wire sources to operators; the work
lives in :mod:`mention_analytics.operators` and the job modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_analytics import schemas
from mention_analytics.operators import (
    components,
    ingest,
    journals,
    mentions,
    pairs,
    quality,
    sales,
    sketches,
    trends,
)
from mention_analytics.plans import client_counts, incremental, jobs, ledger
from mention_analytics.sources import tables
from mention_analytics.streaming import jobs as streaming_jobs
from mention_analytics.settings import fresh_dir, materialize

# ---------------------------------------------------------------- ingest


def ingest_pubmed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted article records (line 1 of each file skipped), four string fields."""
    return ingest.ingest_pubmed(tables.pubmed_lines(spark, folder)).accepted


def ingest_clinical_trials_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trial records; header lines are records."""
    return ingest.ingest_clinical_trials(tables.trial_lines(spark, folder)).accepted


def load_drug_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary bound by column name, verbatim."""
    return ingest.load_drug_dictionary(tables.drug_dictionary(spark, folder))


def reject_malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of both sources with fewer than four fields, raw."""
    return ingest.reject_malformed_rows(tables.pubmed_lines(spark, folder), tables.trial_lines(spark, folder))


def count_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per source, both sources always present."""
    return ingest.count_parse_errors(reject_malformed_rows(spark, folder))


def publication_records(spark: SparkSession, folder: str, keep=("file_name", "line_number")) -> DataFrame:
    return ingest.publication_records(tables.pubmed_lines(spark, folder), tables.trial_lines(spark, folder), keep)


# ---------------------------------------------------------------- mentions


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.matchable_dictionary(load_drug_dictionary(spark, folder))


def tokenize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased whitespace tokens of every accepted article title."""
    return mentions.tokenize_titles(ingest_pubmed_csv(spark, folder))


def pubmed_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.pubmed_mentions(ingest_pubmed_csv(spark, folder), _dictionary(spark, folder))


def clinical_trial_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.clinical_trial_mentions(ingest_clinical_trials_csv(spark, folder), _dictionary(spark, folder))


def trial_phase_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Which drugs reach which stage of trials, by the word that opens the title."""
    return mentions.trial_phase_mentions(clinical_trial_mentions(spark, folder))


def flat_mentions_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every mention of both sources, one row each (lazy plan, nothing written)."""
    keep = ("file_name", "line_number")
    records = ingest.publication_records(tables.pubmed_lines(spark, folder), tables.trial_lines(spark, folder), keep)
    return mentions.drug_mentions_flat(records, _dictionary(spark, folder))


def drug_mentions_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flat mentions as a Parquet table partitioned by source and return it."""
    path = fresh_dir(spark, "mentions")
    flat = flat_mentions_plan(spark, folder)
    flat.write.partitionBy("source").parquet(path)
    stored = spark.read.schema(flat.schema).parquet(path)
    return stored.select("drug", "source", "file_name", "line_number", "id", "title", "date", "journal")


def project_journal_refs(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.project_journal_refs(pubmed_mentions(spark, folder))


def union_journal_refs(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.union_journal_refs(
        mentions.project_journal_refs(pubmed_mentions(spark, folder)),
        mentions.project_journal_refs(clinical_trial_mentions(spark, folder)),
    )


def cogroup_mentions_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.cogroup_mentions_by_drug(pubmed_mentions(spark, folder), clinical_trial_mentions(spark, folder))


def cogroup_journals_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.cogroup_journals_by_drug(union_journal_refs(spark, folder))


def shape_drug_record(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.shape_drug_record(cogroup_mentions_by_drug(spark, folder), cogroup_journals_by_drug(spark, folder))


def drug_mention_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The per-drug mention graph, built with one aggregate over flat mentions."""
    return mentions.mention_graph(flat_mentions_plan(spark, folder))


def unmentioned_drugs(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.unmentioned_drugs(load_drug_dictionary(spark, folder), flat_mentions_plan(spark, folder))


# ---------------------------------------------------------------- journals


def explode_journal_drug_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(journal, drug) per reference, from the flat mentions that the graph's lists are made of."""
    return journals.journal_drug_pairs_from_mentions(flat_mentions_plan(spark, folder))


def distinct_journal_drug_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (journal, drug) references.

    The graph's journal lists hold exactly the flat mentions' (journal, drug)
    pairs, so the pairs come from the flat mentions: no per-drug lists are
    built just to be exploded again.
    """
    return journals.distinct_journal_drug_pairs(
        journals.journal_drug_pairs_from_mentions(flat_mentions_plan(spark, folder))
    )


def group_drugs_by_journal(spark: SparkSession, folder: str) -> DataFrame:
    return journals.group_drugs_by_journal(distinct_journal_drug_pairs(spark, folder))


def count_drugs_by_journal(spark: SparkSession, folder: str) -> DataFrame:
    return journals.count_drugs_by_journal(distinct_journal_drug_pairs(spark, folder))


def top_journal(spark: SparkSession, folder: str) -> DataFrame:
    return journals.top_journal(count_drugs_by_journal(spark, folder))


def biggest_journal_from_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Top journal and its count straight from flat mentions."""
    return journals.top_journal(journals.count_drugs_by_journal(distinct_journal_drug_pairs(spark, folder)), with_count=True)


def journal_drug_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return journals.journal_drug_ranking(journals.journal_drug_pairs_from_mentions(flat_mentions_plan(spark, folder)))


def approx_drugs_by_journal(spark: SparkSession, folder: str) -> DataFrame:
    return journals.approx_drugs_by_journal(journals.journal_drug_pairs_from_mentions(flat_mentions_plan(spark, folder)))


def drug_journal_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    return journals.drug_journal_mention_counts(flat_mentions_plan(spark, folder))


# ---------------------------------------------------------------- publication quality


def normalize_publication_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalize_publication_dates(publication_records(spark, folder))


def late_publication_records(spark: SparkSession, folder: str, max_lag_days: int = 365) -> DataFrame:
    records = publication_records(spark, folder, keep=("file_name", "line_number", "file_time"))
    return quality.late_publication_records(records, max_lag_days)


def repeated_publication_records(spark: SparkSession, folder: str) -> DataFrame:
    pub = tables.pubmed_lines(spark, folder)
    tri = tables.trial_lines(spark, folder)
    keep = ("file_name", "file_time", "line")
    records = ingest.ingest_pubmed(pub, keep).accepted.select(F.lit(schemas.PUBMED).alias("source"), *keep).unionByName(
        ingest.ingest_clinical_trials(tri, keep).accepted.select(F.lit(schemas.CLINICAL_TRIALS).alias("source"), *keep)
    )
    return quality.repeated_publication_records(records)


def drug_mentions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drug_mentions_by_month(flat_mentions_plan(spark, folder))


# ---------------------------------------------------------------- sales


def parse_transaction_dates(spark: SparkSession, folder: str) -> DataFrame:
    return sales.parse_transaction_dates(tables.transactions(spark, folder))


def format_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    return sales.format_report_dates(tables.transactions(spark, folder))


def sort_by_parsed_date(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sort_by_parsed_date(tables.transactions(spark, folder))


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    return sales.line_amounts(tables.transactions(spark, folder))


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return sales.filter_date_range(tables.transactions(spark, folder))


def join_transactions_products(spark: SparkSession, folder: str) -> DataFrame:
    return sales.join_transactions_products(tables.transactions(spark, folder), tables.products(spark, folder))


def sum_sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sum_sales_by_day(tables.transactions(spark, folder))


def sum_sales_by_client_type(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sum_sales_by_client_type(tables.transactions(spark, folder), tables.products(spark, folder))


def filter_product_type(spark: SparkSession, folder: str, ptype: str = "meuble") -> DataFrame:
    return sales.filter_product_type(sum_sales_by_client_type(spark, folder), ptype)


def full_join_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Decoration and furniture totals side by side; the totals are stored, so that sales are read once."""
    totals = sum_sales_by_client_type(spark, folder).where(F.col("ptype").isin("deco", "meuble"))
    totals = materialize(totals, "category-totals")
    return sales.full_join_category_sales(
        sales.filter_product_type(totals, "deco"), sales.filter_product_type(totals, "meuble")
    )


def fill_missing_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.fill_missing_sales(full_join_category_sales(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """2019 revenue per raw date string, labelled and in date order."""
    return sales.daily_revenue(tables.transactions(spark, folder))


def client_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client 2019 furniture and decoration spending."""
    return sales.client_category_sales(tables.transactions(spark, folder), tables.products(spark, folder))


def client_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.client_revenue(tables.transactions(spark, folder))


def product_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_type_revenue(tables.transactions(spark, folder), tables.products(spark, folder))


def daily_revenue_by_product_type(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_revenue_by_product_type(tables.transactions(spark, folder), tables.products(spark, folder))


def unknown_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.unknown_product_sales(tables.transactions(spark, folder), tables.products(spark, folder))


def approx_distinct_clients_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_distinct_clients_by_day(tables.transactions(spark, folder))


def repeated_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_transaction_lines(tables.transactions(spark, folder))


def conflicting_product_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_product_types(tables.products(spark, folder))


# ---------------------------------------------------------------- pairs, components, sketches


def drug_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Publications mentioning each pair of different drugs together."""
    return pairs.drug_cooccurrence(flat_mentions_plan(spark, folder))


def drug_journal_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard similarity of drugs by the journals mentioning them."""
    return pairs.drug_journal_jaccard(distinct_journal_drug_pairs(spark, folder))


def journal_drug_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of journals and drugs."""
    return components.journal_drug_components(distinct_journal_drug_pairs(spark, folder))


def heavy_hitter_drugs(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Drugs carrying more than ``share`` of all mentions."""
    return sketches.heavy_hitter_drugs(flat_mentions_plan(spark, folder), share)


# ---------------------------------------------------------------- models


# ---------------------------------------------------------------- stored, incremental and streaming jobs


def publication_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land both line tables as typed tables with a quarantine; returns the records."""
    records, _ = jobs.publication_ingest(
        spark, tables.pubmed_lines(spark, folder), tables.trial_lines(spark, folder), fresh_dir(spark, "ingest")
    )
    return records


def incremental_mention_graph(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Add the delivery files to a new graph store, in one commit unless ``files_per_batch`` is given."""
    return incremental.incremental_mention_graph(
        spark,
        fresh_dir(spark, "graph-store"),
        tables.pubmed_lines(spark, folder),
        tables.trial_lines(spark, folder),
        tables.drug_dictionary(spark, folder),
        files_per_batch=files_per_batch,
    )


def streaming_mention_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both line tables through the mention graph store."""
    pub_path, pub_filter = tables.stream_location(spark, folder, "pubmed_lines")
    tri_path, tri_filter = tables.stream_location(spark, folder, "trial_lines")
    return streaming_jobs.streaming_mention_graph(
        spark, fresh_dir(spark, "graph-stream"), pub_path, tri_path,
        tables.drug_dictionary(spark, folder), pubmed_filter=pub_filter, trials_filter=tri_filter,
    )


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the transaction table through the running daily revenue."""
    path, file_filter = tables.stream_location(spark, folder, "client_tr")
    return streaming_jobs.streaming_daily_revenue(spark, fresh_dir(spark, "revenue-stream"), path, file_filter=file_filter)


def streaming_parse_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both line tables through the running reject counts."""
    pub_path, pub_filter = tables.stream_location(spark, folder, "pubmed_lines")
    tri_path, tri_filter = tables.stream_location(spark, folder, "trial_lines")
    return streaming_jobs.streaming_parse_error_counts(
        spark, fresh_dir(spark, "errors-stream"), pub_path, tri_path, pubmed_filter=pub_filter, trials_filter=tri_filter
    )


def streaming_first_mentions(spark: SparkSession, folder: str, silence_days: int = 90) -> DataFrame:
    """Stream both line tables through the reports of drugs that are new or back after a long silence."""
    pub_path, pub_filter = tables.stream_location(spark, folder, "pubmed_lines")
    tri_path, tri_filter = tables.stream_location(spark, folder, "trial_lines")
    return streaming_jobs.streaming_first_mentions(
        spark, fresh_dir(spark, "first-mentions-stream"), pub_path, tri_path, tables.drug_dictionary(spark, folder),
        silence_days, pubmed_filter=pub_filter, trials_filter=tri_filter,
    )


# ---------------------------------------------------------------- trend reports


def drug_first_mention(spark: SparkSession, folder: str) -> DataFrame:
    """First and last publication date of each drug in each source."""
    return quality.drug_first_mention(flat_mentions_plan(spark, folder))


def journal_monthly_drug_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct drugs each journal mentions per publication month."""
    return quality.journal_monthly_drug_counts(flat_mentions_plan(spark, folder))


def client_monthly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client furniture and decoration spending per month of 2019."""
    return sales.client_monthly_category_sales(tables.transactions(spark, folder), tables.products(spark, folder))


def journal_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Journals spelled several ways in the mentions, to review before merging."""
    return quality.journal_name_variants(flat_mentions_plan(spark, folder))


def client_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of returned lines and returned amount per client in 2019."""
    return sales.client_return_rate(tables.transactions(spark, folder))


# ---------------------------------------------------------------- publications and purchases


def current_publications(spark: SparkSession, folder: str) -> DataFrame:
    """The record delivered last of every article and trial, from a store built for this."""
    return jobs.current_publications(
        spark, fresh_dir(spark, "publications"), tables.pubmed_lines(spark, folder), tables.trial_lines(spark, folder)
    )


def sales_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load all sale lines into a ledger stored by month and return its lines."""
    root = fresh_dir(spark, "ledger")
    ledger.load_sales(spark, root, tables.transactions(spark, folder), "client_tr")
    return ledger.sales_ledger(spark, root)


def category_revenue_check(spark: SparkSession, folder: str) -> DataFrame:
    """2019 revenue per category as the category reports show it and with the catalogue's faults corrected."""
    return sales.category_revenue_check(tables.transactions(spark, folder), tables.products(spark, folder))


def drug_mention_bursts(spark: SparkSession, folder: str, penalty: float = 2.0) -> DataFrame:
    """Periods in which a drug is mentioned far more often than usual."""
    return trends.drug_mention_bursts(publication_records(spark, folder), flat_mentions_plan(spark, folder), penalty)


def journal_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Journals by how much others follow them in writing about a drug."""
    return trends.journal_influence(flat_mentions_plan(spark, folder))


def distinct_clients_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Different clients of every span of months, from monthly summaries stored for this."""
    store = fresh_dir(spark, "client-summaries")
    client_counts.load_clients(spark, store, tables.transactions(spark, folder))
    return client_counts.distinct_clients_any_period(spark, store)
