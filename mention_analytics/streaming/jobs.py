"""Structured Streaming jobs over delivered lines and transaction lines.

Sources are Parquet folders read as file streams; progress lives in a
checkpoint folder under the store root, so a restarted query resumes after
the last committed micro-batch.  Results go to versioned stores
(:mod:`mention_analytics.plans.versioned`) through ``foreachBatch``; a
micro-batch replayed after a crash carries the same batch id and is skipped
if its version was already committed, which makes the sinks exactly-once.

No watermark is set: publication dates and sale dates play no part in what
counts, so late rows are never dropped.  Aggregation state is bounded by the
number of distinct keys (days, sources), not by the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mention_analytics import schemas
from mention_analytics.functions.dates import format_report_date, parse_transaction_date
from mention_analytics.functions.money import line_amount
from mention_analytics.operators import ingest, mentions, sales
from mention_analytics.plans import incremental, versioned
from mention_analytics.settings import materialize

BATCHES = T.StructType([T.StructField("batch_id", T.LongType())])


def read_stream(
    spark: SparkSession, folder: str, schema: T.StructType, file_filter: str | None, files_per_trigger: int | None
):
    """A Parquet file stream; ``files_per_trigger=None`` takes all new files in each micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(folder)


def _already_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    current = versioned.latest_committed(spark, root)
    done = versioned.read_table(spark, root, current, "batches", BATCHES)
    # Batches are numbered upwards, so the last version tells of all before it.
    return not done.where(F.col("batch_id") >= batch_id).isEmpty()


def _run(query_builder, checkpoint: str, max_batches: int | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    if max_batches is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = writer.trigger(processingTime="0 seconds").start()
        while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] + 1 < max_batches):
            q.awaitTermination(0.2)
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def streaming_mention_graph(
    spark: SparkSession,
    root: str,
    pubmed_folder: str,
    trials_folder: str,
    dictionary: DataFrame,
    pubmed_filter: str | None = None,
    trials_filter: str | None = None,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Keep the mention graph in ``root`` current from two streams of delivered lines.

    Line 1 of every article file is skipped by its line number, so a file may
    span micro-batches.  The dictionary is a static, size-checked broadcast
    side of a stream-static join.  Each micro-batch adds its part of the graph to
    the store.  Returns the stored graph.
    """
    matchable = mentions.matchable_dictionary(ingest.load_drug_dictionary(dictionary))
    pub = read_stream(spark, pubmed_folder, schemas.LINES, pubmed_filter, files_per_trigger)
    tri = read_stream(spark, trials_folder, schemas.LINES, trials_filter, files_per_trigger)
    flat = mentions.drug_mentions_flat(ingest.publication_records(pub, tri), matchable)
    store = f"{root}/graph_store"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _already_committed(spark, store, batch_id):
            # Spark checks that a batch updated its state, so it is computed all the same.
            batch.write.format("noop").mode("overwrite").save()
            return
        ids = spark.createDataFrame([(batch_id,)], BATCHES)
        versioned.write_version(spark, store, {"graph": mentions.mention_graph(batch), "batches": ids})

    _run(flat.writeStream.foreachBatch(merge), f"{root}/checkpoint", max_batches)
    return incremental.stored_graph(spark, store)


def _complete_result_sink(spark: SparkSession, store: str, schema: T.StructType, shape=None):
    """``foreachBatch`` writer for complete-mode results: each batch is a new version.

    ``shape`` finishes the (small) complete result before it is stored.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if _already_committed(spark, store, batch_id):
            # Spark checks that a batch updated its state, so it is computed all the same.
            batch.write.format("noop").mode("overwrite").save()
            return
        if shape is not None:
            batch = shape(batch)
        ids = spark.createDataFrame([(batch_id,)], BATCHES)
        versioned.write_version(spark, store, {"result": batch.select(*schema.fieldNames()), "batches": ids})

    return write


def _stored_result(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    return versioned.read_table(spark, store, versioned.latest_committed(spark, store), "result", schema)


DAILY = T.StructType(
    [
        T.StructField("tr_date", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("VENTES", T.DecimalType(38, 2)),
    ]
)


def streaming_daily_revenue(
    spark: SparkSession,
    root: str,
    folder: str,
    file_filter: str | None = None,
    start: dt.date = sales.YEAR_START,
    end: dt.date = sales.YEAR_END,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Daily revenue of transaction lines streamed from ``folder``.

    The streaming state is a running sum per raw date string (no per-line
    date parsing); each micro-batch's complete result, one row per distinct
    string, is parsed, filtered to ``[start, end]`` and committed.  Rows for a
    day that arrive after later days still count, and a bad date string fails
    the query.  Returns the last committed result as ``DATE, VENTES`` in date
    order.
    """
    lines = read_stream(spark, folder, schemas.TRANSACTIONS, file_filter, files_per_trigger)
    running = (
        lines.where(F.col("tr_date").isNotNull())
        .groupBy("tr_date")
        .agg(F.sum(line_amount()).cast("decimal(38,2)").alias("VENTES"))
    )
    store = f"{root}/daily_store"

    def dated(batch: DataFrame) -> DataFrame:
        with_day = batch.withColumn("day", parse_transaction_date("tr_date"))
        return with_day.where(F.col("day").between(F.lit(start), F.lit(end)))

    sink = _complete_result_sink(spark, store, DAILY, dated)
    _run(running.writeStream.outputMode("complete").foreachBatch(sink), f"{root}/checkpoint", max_batches)
    result = _stored_result(spark, store, DAILY)
    return result.orderBy("day", "tr_date").select(format_report_date("day").alias("DATE"), "VENTES")


ERRORS = T.StructType([T.StructField("source", T.StringType()), T.StructField("n", T.LongType())])


def streaming_parse_error_counts(
    spark: SparkSession,
    root: str,
    pubmed_folder: str,
    trials_folder: str,
    pubmed_filter: str | None = None,
    trials_filter: str | None = None,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Running count of rejected lines per source over two line streams."""
    pub = read_stream(spark, pubmed_folder, schemas.LINES, pubmed_filter, files_per_trigger)
    tri = read_stream(spark, trials_folder, schemas.LINES, trials_filter, files_per_trigger)
    running = ingest.reject_malformed_rows(pub, tri).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    store = f"{root}/errors_store"
    sink = _complete_result_sink(spark, store, ERRORS)
    _run(running.writeStream.outputMode("complete").foreachBatch(sink), f"{root}/checkpoint", max_batches)
    return ingest.with_both_sources(_stored_result(spark, store, ERRORS))


MENTION_TIMES = T.StructType([T.StructField("drug", T.StringType()), T.StructField("file_time", T.TimestampType())])
REPORT = T.StructType([T.StructField("reported_time", T.TimestampType()), T.StructField("previous_time", T.TimestampType())])
REPORTS = T.StructType(
    [T.StructField("drug", T.StringType()), T.StructField("version", T.IntegerType()), T.StructField("reports", T.ArrayType(REPORT))]
)
# So many micro-batches of first mentions are put together in one version, so that readers never meet more parts.
COMPACTED = 100


def streaming_first_mentions(
    spark: SparkSession,
    root: str,
    pubmed_folder: str,
    trials_folder: str,
    dictionary: DataFrame,
    silence_days: int = 90,
    pubmed_filter: str | None = None,
    trials_filter: str | None = None,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Report each drug when a delivery first mentions it, and again after more than ``silence_days`` without a mention.

    Returns drug, reported_time and previous_time, the mention before the
    silence.  The store keeps the distinct delivery times that mention each
    drug.  A micro-batch draws up anew the reports of the drugs with new times,
    so a late delivery corrects or withdraws reports that it disproves.
    """
    matchable = mentions.matchable_dictionary(ingest.load_drug_dictionary(dictionary))
    pub = read_stream(spark, pubmed_folder, schemas.LINES, pubmed_filter, files_per_trigger)
    tri = read_stream(spark, trials_folder, schemas.LINES, trials_filter, files_per_trigger)
    mentioned = mentions.match_drugs(ingest.publication_records(pub, tri, ("file_time",)), matchable, "title", ["file_time"])
    store = f"{root}/first_mentions_store"

    def report(batch: DataFrame, batch_id: int) -> None:
        if _already_committed(spark, store, batch_id):
            # Spark checks that a batch updated its state, so it is computed all the same.
            batch.write.format("noop").mode("overwrite").save()
            return
        known = versioned.read_all(spark, store, "times", MENTION_TIMES)
        new = materialize(batch.where("file_time IS NOT NULL").distinct().join(known, ["drug", "file_time"], "left_anti"), "mention-times")
        whole = batch_id % COMPACTED == COMPACTED - 1
        times = (known if whole else known.join(new.select("drug").distinct(), "drug", "left_semi")).unionByName(new)
        # A drug has at most one time for each delivery, however often it is mentioned.
        previous = F.lag("file_time").over(Window.partitionBy("drug").orderBy("file_time"))
        silence = F.unix_micros("file_time") - F.unix_micros("previous_time")
        due = times.withColumn("previous_time", previous).where(F.col("previous_time").isNull() | (silence > silence_days * 86_400_000_000))
        reports = due.groupBy("drug").agg(F.collect_list(F.struct(F.col("file_time").alias("reported_time"), "previous_time")).alias("reports"))
        version = F.lit(versioned.next_version(spark, store)).alias("version")
        tables = {"times": times if whole else new, "reports": reports.select("drug", version, "reports"), "batches": spark.createDataFrame([(batch_id,)], BATCHES)}
        versioned.write_version(spark, store, tables, base=whole)

    _run(mentioned.writeStream.foreachBatch(report), f"{root}/checkpoint", max_batches)
    latest = versioned.read_all(spark, store, "reports", REPORTS).groupBy("drug").agg(F.max_by("reports", "version").alias("reports"))
    return latest.select("drug", F.inline("reports"))
