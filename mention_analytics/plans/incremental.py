"""Incremental maintenance of the mention graph and of the category sales.

Both stores are versioned (:mod:`mention_analytics.plans.versioned`), and each
commit holds a batch's result together with its key.  The graph store adds
each batch's part and merges the parts on reading; the small sales totals are
merged as they are written.  A batch whose key is already applied is skipped,
so stops, restarts and retries never lose or repeat a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mention_analytics import schemas
from mention_analytics.operators import ingest, mentions, sales
from mention_analytics.plans import versioned
from mention_analytics.settings import broadcast_if_bounded, cut_lineage

APPLIED_FILES = T.StructType([T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType())])
APPLIED_KEYS = T.StructType([T.StructField("key", T.StringType())])
CATEGORY_TOTALS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("_null_kind", T.StringType()),
        T.StructField("ventes_deco", T.DecimalType(38, 2)),
        T.StructField("ventes_meuble", T.DecimalType(38, 2)),
    ]
)


def merge_graphs(parts: DataFrame) -> DataFrame:
    """One document per drug from those of several graphs: their lists together, repeats kept."""
    return parts.groupBy("drug").agg(
        *[F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("pubmed", "clinical_trials", "journals")]
    )


def stored_graph(spark: SparkSession, root: str) -> DataFrame:
    """The graph of all batches committed to a store (empty when there is none), merged as it is read."""
    return merge_graphs(versioned.read_all(spark, root, "graph", schemas.GRAPH))


def compact_graph(spark: SparkSession, root: str, progress: str = "applied", schema: T.StructType = APPLIED_FILES) -> int:
    """Merge a graph store's parts into one, so that readers need not; returns the new version.

    ``progress`` names the table of applied batches, which is kept whole.  Run
    it now and then, while nothing else writes to the store.
    """
    tables = {"graph": stored_graph(spark, root), progress: versioned.read_all(spark, root, progress, schema)}
    return versioned.write_version(spark, root, tables, base=True)


def incremental_mention_graph(
    spark: SparkSession,
    root: str,
    pubmed_lines: DataFrame,
    trial_lines: DataFrame,
    dictionary: DataFrame,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Add the delivery files that are not yet applied to the graph store.

    All of them are one batch, or ``files_per_batch`` at a time in file_time
    order.  Each batch is one commit, which writes that batch's part of the
    graph alone.  ``max_batches`` stops early (a later call resumes where this
    one stopped).  Returns the stored graph.
    """
    matchable = mentions.matchable_dictionary(ingest.load_drug_dictionary(dictionary))
    files = (
        pubmed_lines.select(F.lit(schemas.PUBMED).alias("source"), "file_name", "file_time")
        .unionByName(trial_lines.select(F.lit(schemas.CLINICAL_TRIALS).alias("source"), "file_name", "file_time"))
        .groupBy("source", "file_name")
        .agg(F.min("file_time").alias("file_time"))
    )
    pending = files.join(versioned.read_all(spark, root, "applied", APPLIED_FILES), ["source", "file_name"], "left_anti")
    batch = F.lit(0)
    if files_per_batch is not None:
        order = Window.orderBy("file_time", "source", "file_name")
        batch = F.floor((F.row_number().over(order) - 1) / files_per_batch)
    pending = cut_lineage(pending.withColumn("_batch", batch))
    last = pending.agg(F.max("_batch")).first()[0]
    n_batches = 0 if last is None else int(last) + 1
    if max_batches is not None:
        n_batches = min(n_batches, max_batches)
    for b in range(n_batches):
        chosen = pending.where(F.col("_batch") == b).select("source", "file_name")

        def delivered(lines: DataFrame, source: str) -> DataFrame:
            names = chosen.where(F.col("source") == source).select("file_name")
            return lines.join(broadcast_if_bounded(names), "file_name", "left_semi").select(*lines.columns)

        records = ingest.publication_records(delivered(pubmed_lines, schemas.PUBMED), delivered(trial_lines, schemas.CLINICAL_TRIALS))
        part = mentions.mention_graph(mentions.drug_mentions_flat(records, matchable))
        versioned.write_version(spark, root, {"graph": part, "applied": chosen})
    return stored_graph(spark, root)


def merge_category_totals(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert per-client totals: rows with the same (client, NULL-client category) are summed."""
    zero = F.lit(0).cast("decimal(38,2)")
    both = stored.unionByName(delta.select(*CATEGORY_TOTALS.fieldNames()))
    return both.groupBy("client_id", "_null_kind").agg(
        F.sum(F.coalesce("ventes_deco", zero)).cast("decimal(38,2)").alias("ventes_deco"),
        F.sum(F.coalesce("ventes_meuble", zero)).cast("decimal(38,2)").alias("ventes_meuble"),
    )


def apply_sales_load(spark: SparkSession, root: str, load: DataFrame, load_key: str, products: DataFrame) -> bool:
    """Upsert one transaction load's 2019 deco and meuble totals; False if already applied."""
    current = versioned.latest_committed(spark, root)
    applied = versioned.read_table(spark, root, current, "applied", APPLIED_KEYS)
    if applied.where(F.col("key") == load_key).limit(1).count() > 0:
        return False
    stored = versioned.read_table(spark, root, current, "totals", CATEGORY_TOTALS)
    delta = sales.category_sales_partials(load, products)
    keys = applied.unionByName(spark.createDataFrame([(load_key,)], APPLIED_KEYS))
    versioned.write_version(spark, root, {"totals": merge_category_totals(stored, delta), "applied": keys})
    return True


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored per-client totals in the shape of the batch report."""
    stored = versioned.read_table(spark, root, versioned.latest_committed(spark, root), "totals", CATEGORY_TOTALS)
    return stored.select("client_id", "ventes_deco", "ventes_meuble")


def incremental_client_category_sales(
    spark: SparkSession, root: str, landing: str, products: DataFrame, max_loads: int | None = None
) -> DataFrame:
    """Apply every load folder ``landing/load=<key>`` not yet applied, in key order.

    Each load folder holds Parquet transaction lines.  Returns the stored totals.
    """
    fs_jvm = spark.sparkContext._jvm
    path = fs_jvm.org.apache.hadoop.fs.Path(landing)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    keys = sorted(
        s.getPath().getName()[5:]
        for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith("load=")
    )
    done = 0
    for key in keys:
        if max_loads is not None and done >= max_loads:
            break
        load = spark.read.schema(schemas.TRANSACTIONS).parquet(f"{landing.rstrip('/')}/load={key}")
        if apply_sales_load(spark, root, load, key, products):
            done += 1
    return category_totals(spark, root)
