"""Positions in a distributed order, without sending a group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_bits(rows: int, rows_per_bucket: int = 8192, least: int = 6) -> int:
    """How many leading hash bits cut ``rows`` rows into buckets of about ``rows_per_bucket``."""
    return max(least, (max(1, rows // rows_per_bucket) - 1).bit_length())


def hash_bucket(hashed: Column, bits: int) -> Column:
    """The leading ``bits`` bits of a 64-bit hash: buckets in the order of the unsigned hash."""
    return F.shiftrightunsigned(hashed, 64 - bits)


def running_start(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows.

    Rows of a group are ordered by ``bucket``, then by ``order``.  Only the
    bucket totals are summed per group; rows themselves meet no more rows than
    their own bucket holds, so a group with a third of all rows stays spread.
    Null groups count as one group.
    """
    totals = df.groupBy(F.col(group).alias("_g"), F.col(bucket).alias("_b")).agg(F.sum(value).alias("_t"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_g", "_b", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = placed.join(offsets, placed[group].eqNullSafe(offsets["_g"]) & (placed[bucket] == offsets["_b"]))
    return joined.withColumn(name, (F.col("_inside") + F.col("_offset")).cast("long")).drop("_g", "_b", "_offset", "_inside")
