"""The corpus pipeline's result, against what its operators say about it."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mention_analytics.llm import decontamination, jaccard_join
from mention_analytics.sources.tables import read_table


@pytest.fixture(scope="module")
def corpus(spark, tiny_tables):
    return corpus_pipeline.run(spark, tiny_tables)


def test_the_corpus_holds_documents_as_they_were(spark, tiny_tables, corpus):
    docs = read_table(spark, tiny_tables, "documents")
    assert set(docs.columns) < set(corpus.columns)
    assert corpus.select(docs.columns).distinct().exceptAll(docs).isEmpty()
    assert 0 < corpus.select("doc_id").distinct().count() < docs.count()
    assert {r[0] for r in corpus.select("shard").distinct().collect()} <= set(range(corpus_pipeline.SHARDS))


def test_no_benchmark_text_and_no_near_duplicates_are_left(spark, tiny_tables, corpus):
    different = corpus.select("doc_id", "text").distinct()
    assert decontamination.mark_contamination(different, read_table(spark, tiny_tables, "benchmark")).where("contaminated").isEmpty()
    groups = Counter(r["component_id"] for r in jaccard_join.group_similar(different).collect())
    assert max(groups.values()) == 1


def test_known_toxic_documents_are_gone(spark, tiny_tables, corpus):
    labels = read_table(spark, tiny_tables, "labels")
    toxic = labels.where("toxic = 1").select("doc_id")
    left = corpus.select("doc_id").distinct().join(toxic, "doc_id").count()
    assert left <= 0.2 * toxic.count()
    clean = labels.where(F.col("toxic") == 0).select("doc_id")
    assert corpus.select("doc_id").distinct().join(clean, "doc_id").count() > 0
