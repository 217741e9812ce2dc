"""Rendezvous hashing of record keys over weighted shards.

Every (key, shard) pair gets a pseudo-random score, and a record goes to the
shard with the best one.  A key's shard depends on the key and the shards
alone, so reruns and other tables agree; adding a shard moves only the records
that the new shard wins, and raising a weight only draws records in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.order import bucket_bits, hash_bucket, running_start


def shard_score(key: Column, shard: int, weight: float = 1.0) -> Column:
    """The waiting time of ``shard`` for ``key``: exponential with rate ``weight``; the shortest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(float(weight))


def best_shard(key: Column, weights: Sequence[float], first: int = 0) -> Column:
    """The winning shard as struct(score, shard); ties go to the lower shard number."""
    scores = [F.struct(shard_score(key, first + i, w).alias("score"), F.lit(first + i).alias("shard")) for i, w in enumerate(weights)]
    return F.array_min(F.array(*scores))


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` (an existing column of that name is replaced).  No shuffle.

    ``weights`` holds one positive weight per shard.  Rows with a null key all
    share one shard; rows with equal keys always do.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    return df.withColumn("shard", best_shard(F.col(key), weights)["shard"])


def shard_manifest(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8 for the key; a null text counts as
    empty.  ``slot`` numbers each shard's records from 0 without gaps.
    ``grown_shard`` is where the record goes once a shard of ``added_weight``
    joins: its present shard or the new one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = F.xxhash64("doc_id", F.lit("slot"))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        best_shard(F.col("doc_id"), weights).alias("_best"),
        hash_bucket(hashed, bucket_bits(docs.count())).alias("_bucket"),
        hashed.alias("_order"),
    )
    extra = len(weights)
    grown = F.when(shard_score(F.col("doc_id"), extra, added_weight) < F.col("_best.score"), F.lit(extra))
    placed = placed.select(
        "doc_id", "size", "text_crc32", F.col("_best.shard").alias("shard"),
        grown.otherwise(F.col("_best.shard")).alias("grown_shard"), "_bucket", "_order", F.lit(1).alias("_one"),
    )
    numbered = running_start(placed, "shard", "_bucket", ["_order", "doc_id", "text_crc32"], "_one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
