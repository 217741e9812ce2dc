"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import mention_analytics

ARCHIVE = "mention_analytics_workers"


def ship_package(spark: SparkSession) -> None:
    """Send the package's sources to all executors, once per Spark context.

    Functions that run in workers import this package, which a cluster's nodes
    need not have installed.
    """
    context = spark.sparkContext
    if any(ARCHIVE in name for name in context._python_includes):
        return
    package = Path(mention_analytics.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{ARCHIVE}", "zip", package.parent, package.name)
    context.addPyFile(archive)
