"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may hold before it is joined by shuffle
# instead of being copied to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def shared_work_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stored tables, streaming checkpoints and lineage cuts all live below it, so
    they survive the loss of any executor.  A local session without the setting
    gets a fresh temporary folder; any other master must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="mention-analytics-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    ``limit(max_rows + 1).count()`` stops reading as soon as the bound is
    exceeded, so the check stays cheap even when the table turns out to be big;
    in that case the caller's join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and return it without lineage.

    The frame is persisted first so that computing it and writing the
    checkpoint take one pass, not two.
    """
    shared_work_dir(df.sparkSession)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return persisted.checkpoint(eager=True)
    finally:
        persisted.unpersist()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Unlike ``checkpoint()``, the table read back carries no constraints from
    the plan that produced it, so Catalyst cannot copy its filters onto other
    inputs; and its file sizes give the planner real statistics.  Meant for
    small derived tables.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer partitions than cores.

    A few unsplittable inputs (a single-row-group Parquet file, a gzip CSV)
    would otherwise put CPU-heavy per-line work in a handful of tasks.  Inputs
    that already have enough partitions, and streams, are returned unchanged,
    so large inputs pay no extra shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
