"""Versioned Parquet stores with an atomic commit marker.

A store is a folder of versions ``v=000001``, ``v=000002`` ...  Each version
holds complete tables (for example ``graph/`` and ``applied/``) and, once all
of them are written, an empty ``_COMMITTED`` file.  Readers take the highest
committed version; a version left half-written by a crash has no marker and is
ignored, and new versions are always numbered above every existing folder, so
nothing is ever overwritten or deleted.  A store has one writer at a time (one
job or one streaming query); the marker is created exclusively, so a second
writer racing for the same version fails instead of committing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER = "_COMMITTED"
# Marks a version that replaces all earlier ones in a store whose versions each add rows.
BASE = "_BASE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    fs, root_path, jvm = _fs(spark, root)
    if not fs.exists(root_path):
        return []
    found = []
    for status in fs.listStatus(root_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            found.append((int(name[2:]), bool(fs.exists(marker))))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def latest_committed(spark: SparkSession, root: str) -> int | None:
    committed = [v for v, ok in _versions(spark, root) if ok]
    return committed[-1] if committed else None


def next_version(spark: SparkSession, root: str) -> int:
    existing = _versions(spark, root)
    return (existing[-1][0] + 1) if existing else 1


def commit(spark: SparkSession, root: str, version: int) -> None:
    fs, _, jvm = _fs(spark, root)
    fs.create(jvm.org.apache.hadoop.fs.Path(version_path(root, version), MARKER), False).close()


def read_table(spark: SparkSession, root: str, version: int | None, table: str, schema: StructType) -> DataFrame:
    """Table ``table`` of ``version``, or an empty frame with ``schema`` when there is none."""
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{version_path(root, version)}/{table}")


def read_all(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """Table ``table`` of all committed versions since the last base, for stores whose versions each add rows."""
    fs, _, jvm = _fs(spark, root)
    committed = [v for v, ok in _versions(spark, root) if ok]
    bases = [v for v in committed if fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(root, v), BASE))]
    paths = [f"{version_path(root, v)}/{table}" for v in committed if not bases or v >= bases[-1]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_version(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], base: bool = False, partition_by: dict[str, str] | None = None
) -> int:
    """Write ``tables`` as a new version and commit it; returns the version number.

    With ``base``, :func:`read_all` starts from this version.  ``partition_by``
    names the column that a table is stored by.
    """
    version = next_version(spark, root)
    for name, df in tables.items():
        df.write.partitionBy(*filter(None, [(partition_by or {}).get(name)])).parquet(f"{version_path(root, version)}/{name}")
    if base:
        fs, _, jvm = _fs(spark, root)
        fs.create(jvm.org.apache.hadoop.fs.Path(version_path(root, version), BASE), False).close()
    commit(spark, root, version)
    return version
