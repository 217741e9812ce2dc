"""Laws that hold on the real tables whatever their layout."""

import os

from pyspark.sql import functions as F

from mention_analytics.operators import ingest, mentions
from mention_analytics.plans import queries
from mention_analytics.sources import tables
from tests.conftest import data_dir


def test_graph_does_not_depend_on_partitioning(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    names = mentions.matchable_dictionary(tables.drug_dictionary(spark, folder))

    def graph(pub, tri):
        return mentions.mention_graph(mentions.drug_mentions_flat(ingest.publication_records(pub, tri), names))

    pub, tri = tables.pubmed_lines(spark, folder), tables.trial_lines(spark, folder)
    reshuffled = graph(pub.repartition(7, "line"), tri.repartition(3))
    assert sorted(graph(pub, tri).collect()) == sorted(reshuffled.collect())


def test_journal_list_sizes_add_up(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    g = queries.drug_mention_graph(spark, folder)
    bad = g.where(F.size("journals") != F.size("pubmed") + F.size("clinical_trials")).count()
    assert bad == 0 and g.count() > 0
