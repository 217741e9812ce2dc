"""Each operator applied to the tables of a folder, with its production settings."""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_analytics.llm import byte_pairs, decontamination, jaccard_join, mixing, page_text, ppm, sharding, simhash, token_counts, toxicity, warc, whitening
from mention_analytics.settings import fresh_dir
from mention_analytics.sources.tables import read_table

SHARDS = 24


def fold(of: int, number: int) -> Column:
    """Whether a document is in fold ``number`` of ``of``, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == number


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24 equal ones, its slot there, and its shard once there are 25."""
    return sharding.shard_manifest(read_table(spark, folder, "documents"), [1.0] * SHARDS)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mixing.mix(read_table(spark, folder, "documents"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in the byte-level vocabulary in $TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.mark_contamination(docs, read_table(spark, folder, "benchmark")).drop("text")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return simhash.edited_fingerprints(read_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is for a byte model trained on four fifths of them."""
    return ppm.score_documents(read_table(spark, folder, "documents"), fold(5, 1))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of three quarters of them."""
    held_out = fold(4, 2)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return toxicity.score_toxicity(docs, read_table(spark, folder, "labels"), ~held_out).select("doc_id", "held_out", "score", "predicted")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_join.group_similar(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it stands in WARC archives, written for this and read back, in the order of captures."""
    path, collection = fresh_dir(spark, "archives"), str(uuid.uuid4())
    warc.write_archives(read_table(spark, folder, "pages"), path, collection, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.capture_histories(spark, path, collection).drop("captured")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids in the multilingual byte-level vocabulary in $TOKENIZER_DIR, and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pairs.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks, keep_ids=False)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones, each with variance 1."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
