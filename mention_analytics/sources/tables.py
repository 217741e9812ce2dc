"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(table_path(folder, name))


def drug_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drug_dictionary")


def pubmed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pubmed_lines")


def trial_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trial_lines")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "client_tr")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_nomenclature")


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds table ``name``: ``(path, file name filter)``.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, filtered to
    that file's name (a file stream needs a folder).
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return folder, f"{name}.parquet"
