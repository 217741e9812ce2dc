"""File-to-file jobs with a command line, for ``spark-submit``.

``drug-mention-graph``
    dictionary CSV + article CSV files + trial CSV files -> graph JSON Lines
``biggest-journal``
    graph JSON Lines -> the top journal's name in a text file
``publication-ingest``
    article and trial line tables -> typed tables, quarantine and reject counts
``stream-mention-graph`` / ``stream-daily-revenue``
    process every new line or transaction file since the last run into the
    store (restartable; schedule it, or run it as often as deliveries arrive)

Example::

    spark-submit -m mention_analytics.plans.jobs drug-mention-graph \\
        --drugs drugs.csv --pubmed landing/pubmed --trials landing/clinical_trials \\
        --result out/drug_mentioned
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mention_analytics import schemas
from mention_analytics.functions.dates import utc_date
from mention_analytics.operators import ingest, journals, mentions
from mention_analytics.plans import versioned
from mention_analytics.settings import broadcast_if_bounded, materialize
from mention_analytics.sources.graph_json import scan_graph_jsonl, sink_graph_jsonl, sink_text
from mention_analytics.sources.text_lines import as_line_table, scan_text_lines


LANDED = ("file_name", "line_number", "file_time")
LANDED_FILES = T.StructType([T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType())])
RECORD = ("source", "file_name", "line_number", "id", "title", "date", "journal")
LATEST = T.StructType(
    [schemas.LINES["file_time"], schemas.LINES["file_name"], schemas.LINES["line_number"], *[T.StructField(name, T.StringType()) for name in schemas.PUBMED_FIELDS]]
)
PUBLICATIONS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("latest", LATEST),
        T.StructField("n_records", T.LongType()),
        T.StructField("first_file_time", T.TimestampType()),
    ]
)


def landed_schema(fields: tuple[str, ...]) -> T.StructType:
    """The stored columns of a landed table with the text columns ``fields``."""
    out = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType())])
    for name in fields:
        out = out.add(name, T.StringType())
    return out.add("delivery_date", T.DateType())


def read_drug_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary CSV bound by header name; every column a string, nothing trimmed."""
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return ingest.load_drug_dictionary(df)


def drug_mention_graph_job(
    spark: SparkSession, drugs_path: str, pubmed_path: str, trials_path: str, result_prefix: str,
    single_file: bool = False,
) -> tuple[str, DataFrame]:
    """Build the graph from delivered files and write it as JSON Lines.

    Article files have their first line skipped; trial files are read whole.
    Returns the written path and the reject counts per source (two rows).
    """
    pub = as_line_table(scan_text_lines(spark, pubmed_path, skip_header=False))
    tri = as_line_table(scan_text_lines(spark, trials_path, skip_header=False))
    dictionary = mentions.matchable_dictionary(read_drug_dictionary_csv(spark, drugs_path))
    # Each file set is read and parsed once, feeding both the graph and the
    # reject counts; the parsed lines are persisted for the length of the job.
    pub_fields = ingest.field_arrays(pub, skip_header=True).persist(StorageLevel.MEMORY_AND_DISK)
    tri_fields = ingest.field_arrays(tri, skip_header=False).persist(StorageLevel.MEMORY_AND_DISK)
    pub_parsed = ingest.split_fields(pub_fields, schemas.PUBMED_FIELDS)
    tri_parsed = ingest.split_fields(tri_fields, schemas.CLINICAL_TRIALS_FIELDS)
    records = pub_parsed.accepted.select(
        F.lit(schemas.PUBMED).alias("source"), "file_name", "line_number", "id", "title", "date", "journal"
    ).unionByName(
        tri_parsed.accepted.select(
            F.lit(schemas.CLINICAL_TRIALS).alias("source"), "file_name", "line_number", "id",
            F.col("scientific_title").alias("title"), "date", "journal",
        )
    )
    graph = mentions.mention_graph(mentions.drug_mentions_flat(records, dictionary))
    written = sink_graph_jsonl(graph, result_prefix, single_file=single_file)
    rejected = pub_parsed.rejected.select(F.lit(schemas.PUBMED).alias("source")).unionByName(
        tri_parsed.rejected.select(F.lit(schemas.CLINICAL_TRIALS).alias("source"))
    )
    counts = spark.createDataFrame(ingest.count_parse_errors(rejected).collect(), "source string, num_parse_errors bigint")
    pub_fields.unpersist()
    tri_fields.unpersist()
    return written, counts


def biggest_journal_job(spark: SparkSession, graph_path: str, result_prefix: str) -> str:
    """Name the journal mentioning the most distinct drugs; write it to ``<prefix>.txt``."""
    graph = scan_graph_jsonl(spark, graph_path)
    pairs = journals.distinct_journal_drug_pairs(journals.explode_journal_drug_pairs(graph))
    return sink_text(journals.top_journal(journals.count_drugs_by_journal(pairs)), result_prefix)


def new_files(spark: SparkSession, root: str, pubmed_lines: DataFrame, trial_lines: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The lines, by source, of the files that the store at ``root`` doesn't hold yet, and the list of these files."""
    applied = versioned.read_all(spark, root, "files", LANDED_FILES)
    new = {
        source: lines.join(broadcast_if_bounded(applied.where(F.col("source") == source).select("file_name")), "file_name", "left_anti").select(*lines.columns)
        for source, lines in ((schemas.PUBMED, pubmed_lines), (schemas.CLINICAL_TRIALS, trial_lines))
    }
    files = [lines.select(F.lit(source).alias("source"), "file_name") for source, lines in new.items()]
    return new, materialize(files[0].union(files[1]).distinct(), "new-files")


def publication_ingest(
    spark: SparkSession, pubmed_lines: DataFrame, trial_lines: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Land accepted articles, accepted trials and rejected lines as Parquet tables.

    Every run adds one load below ``out_dir``: the lines of the files that no
    earlier load holds, with the list of these files, committed together.  A
    rerun over the same files adds nothing, and a later file of a day joins the
    earlier ones.  Returns the accepted records of all loads and the reject
    counts per source.
    """
    new, files = new_files(spark, out_dir, pubmed_lines, trial_lines)
    if not files.isEmpty():
        pub = ingest.ingest_pubmed(new[schemas.PUBMED], LANDED)
        tri = ingest.ingest_clinical_trials(new[schemas.CLINICAL_TRIALS], LANDED)
        rejected = ingest.reject_malformed_rows(*new.values(), LANDED)
        day = utc_date("file_time").alias("delivery_date")
        # Rebalancing lets AQE size the write tasks, whatever share of the lines a day holds.
        land = lambda df: df.select("*", day).drop("file_time").hint("rebalance")
        versioned.write_version(
            spark, out_dir, {"pubmed": land(pub.accepted), "clinical_trials": land(tri.accepted), "quarantine": land(rejected), "files": files}
        )
    stored = [
        versioned.read_all(spark, out_dir, source, landed_schema(fields)).select(F.lit(source).alias("source"), "file_name", "line_number", *fields).toDF(*RECORD)
        for source, fields in ((schemas.PUBMED, schemas.PUBMED_FIELDS), (schemas.CLINICAL_TRIALS, schemas.CLINICAL_TRIALS_FIELDS))
    ]
    counts = ingest.count_parse_errors(versioned.read_all(spark, out_dir, "quarantine", landed_schema(("source", "line"))))
    return stored[0].unionByName(stored[1]), counts


def merge_publications(parts: DataFrame) -> DataFrame:
    """One row per publication: its ``latest`` record, ``n_records`` and ``first_file_time``.

    Records of a source with the same id are one publication; one without an id
    stands alone.
    """
    alone = [F.when(F.col("latest.id") == "", F.col(f"latest.{c}")) for c in ("file_name", "line_number")]
    return parts.groupBy("source", F.col("latest.id").alias("_id"), *[c.alias(f"_{i}") for i, c in enumerate(alone)]).agg(
        F.max("latest").alias("latest"), F.sum("n_records").alias("n_records"), F.min("first_file_time").alias("first_file_time")
    ).select("source", "latest", "n_records", "first_file_time")


def current_publications(spark: SparkSession, root: str, pubmed_lines: DataFrame, trial_lines: DataFrame) -> DataFrame:
    """The record delivered last of every article and trial, after adding the new files to the store at ``root``.

    Line 1 of every file is a header.  Each run stores its own files'
    publications, and reading merges them; files applied before change nothing,
    and neither does the order in which files come.
    """
    new, files = new_files(spark, root, pubmed_lines, trial_lines)
    if not files.isEmpty():
        records = ingest.publication_records(*[lines.where("line_number <> 1") for lines in new.values()], LANDED)
        # Structs compare field by field, so the largest is the latest delivery.
        latest = F.struct("file_time", "file_name", "line_number", "id", "title", "date", "journal")
        each = records.select("source", latest.alias("latest"), F.lit(1).cast("bigint").alias("n_records"), F.col("file_time").alias("first_file_time"))
        versioned.write_version(spark, root, {"publications": merge_publications(each), "files": files})
    merged = merge_publications(versioned.read_all(spark, root, "publications", PUBLICATIONS))
    return merged.select("source", *[f"latest.{c}" for c in RECORD[1:]], "n_records", "first_file_time")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mention_analytics.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    g = sub.add_parser("drug-mention-graph", help="delivered CSV files to the mention graph")
    g.add_argument("--drugs", required=True)
    g.add_argument("--pubmed", required=True)
    g.add_argument("--trials", required=True)
    g.add_argument("--result", required=True, help="output folder; with --single-file the prefix of <prefix>.json")
    g.add_argument("--single-file", action="store_true", help="write one file, which one task has to do, instead of a folder of parts")
    b = sub.add_parser("biggest-journal", help="stored graph to the top journal")
    b.add_argument("--graph", required=True)
    b.add_argument("--result", required=True, help="output prefix; writes <prefix>.txt")
    i = sub.add_parser("publication-ingest", help="line tables to typed tables")
    i.add_argument("--pubmed-lines", required=True)
    i.add_argument("--trial-lines", required=True)
    i.add_argument("--out", required=True)
    sg = sub.add_parser("stream-mention-graph", help="keep the graph store current from two line streams")
    sg.add_argument("--drugs", required=True, help="dictionary CSV with a header")
    sg.add_argument("--pubmed-lines", required=True, help="folder receiving article line Parquet files")
    sg.add_argument("--trial-lines", required=True, help="folder receiving trial line Parquet files")
    sg.add_argument("--store", required=True, help="folder for the checkpoint and the graph store")
    sr = sub.add_parser("stream-daily-revenue", help="keep the daily revenue current from a transaction stream")
    sr.add_argument("--transactions", required=True, help="folder receiving transaction Parquet files")
    sr.add_argument("--store", required=True, help="folder for the checkpoint and the result store")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"mention-analytics-{args.job}").getOrCreate()
    if args.job.startswith("stream-"):
        from mention_analytics.streaming import jobs as streaming

        if args.job == "stream-mention-graph":
            graph = streaming.streaming_mention_graph(
                spark, args.store, args.pubmed_lines, args.trial_lines, read_drug_dictionary_csv(spark, args.drugs)
            )
            print(f"graph store {args.store}: {graph.count()} drugs")
        else:
            revenue = streaming.streaming_daily_revenue(spark, args.store, args.transactions)
            print(f"revenue store {args.store}: {revenue.count()} days")
        return
    if args.job == "drug-mention-graph":
        path, counts = drug_mention_graph_job(spark, args.drugs, args.pubmed, args.trials, args.result, args.single_file)
        for row in counts.collect():
            print(f"{row.source}: {row.num_parse_errors} rejected lines")
        print(f"graph written to {path}")
    elif args.job == "biggest-journal":
        print(f"top journal written to {biggest_journal_job(spark, args.graph, args.result)}")
    else:
        _, counts = publication_ingest(
            spark, spark.read.parquet(args.pubmed_lines), spark.read.parquet(args.trial_lines), args.out
        )
        for row in counts.collect():
            print(f"{row.source}: {row.num_parse_errors} rejected lines")


if __name__ == "__main__":
    main()
