import datetime as dt

import pytest
from pyspark.sql import functions as F

from mention_analytics import schemas
from mention_analytics.operators import ingest, mentions
from mention_analytics.plans import jobs, versioned
from tests.rows import dictionary, multi_file_lines

HEADER = "id,title,date,journal"


def _records(spark, titles):
    rows = [("pubmed", "f", i, t) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, "source string, file_name string, line_number long, title string")


def test_current_publications_in_any_order(spark, tmp_path):
    files = {"a.csv": [HEADER, "1,old,d,J", ",no id,d,J", ",no id,d,J"], "b.csv": [HEADER, "1,new,d,J", "1,newer,d,J"], "c.csv": [HEADER, "1,late,d,J"]}
    times = {"a.csv": dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc), "b.csv": dt.datetime(2019, 1, 3, tzinfo=dt.timezone.utc)}
    times["c.csv"] = dt.datetime(2019, 1, 2, tzinfo=dt.timezone.utc)
    trials = multi_file_lines(spark, {"t.csv": [HEADER, "1,a trial,d,J"]}, {"t.csv": times["a.csv"]})
    results = []
    for order in (["a.csv", "b.csv", "c.csv"], ["c.csv", "b.csv", "a.csv", "a.csv"]):
        root = str(tmp_path / "".join(order))
        for name in order:
            current = jobs.current_publications(spark, root, multi_file_lines(spark, {name: files[name]}, times), trials)
        assert versioned.latest_committed(spark, root) == 3
        results.append({(r.source, r.file_name, r.line_number, r.title, r.n_records) for r in current.collect()})
    assert results[0] == results[1] == {
        ("pubmed", "b.csv", 3, "newer", 4), ("pubmed", "a.csv", 3, "no id", 1), ("pubmed", "a.csv", 4, "no id", 1), ("clinical_trials", "t.csv", 2, "a trial", 1),
    }


def test_graph_diff(spark):
    def graph(titles):
        rows = _records(spark, titles).select("*", F.lit("1").alias("id"), F.lit("d").alias("date"), F.lit("J").alias("journal"))
        return mentions.mention_graph(mentions.drug_mentions_flat(rows, mentions.matchable_dictionary(dictionary(spark, ["A", "B"]))))

    old, new = graph(["a x", "a x", "b"]), graph(["b", "a x", "a y"])
    changes = {("A", "a x", 2, 1), ("A", "a y", 0, 1)}
    seen = lambda one, two: {(r.drug, r.title, r.n_old, r.n_new) for r in mentions.mention_graph_diff(one, two).collect()}
    assert seen(old, new) == changes and seen(old, old) == set()
    assert seen(new, old) == {(drug, title, n, o) for drug, title, o, n in changes}


def test_graph_diff_of_missing_lists_and_fields(spark):
    refs = [("d", "J")]
    old = [("A", None, [("t", "d", "J"), None], refs), ("B", [("t", None, "J")], None, refs), ("C", [], [], []), ("D", None, None, refs)]
    new = [("A", [("t", "d", "J")], [("t", "d", "J")], refs), ("A", [], [("t", "d", "J")], refs), (None, [("t", "d", "J")], [], refs)]
    graphs = [spark.createDataFrame(rows, schemas.GRAPH) for rows in (old, new)]
    found = [tuple(r) for r in mentions.mention_graph_diff(*graphs).collect()]
    assert len(found) == 5 and set(found) == {
        ("A", "pubmed", "t", "d", "J", 0, 1), ("A", "clinical_trials", "t", "d", "J", 1, 2), ("A", "clinical_trials", None, None, None, 1, 0),
        ("B", "pubmed", "t", None, "J", 1, 0), (None, "pubmed", "t", "d", "J", 0, 1),
    }


def test_dictionary_lines(spark):
    files = {"d.csv": ["atccode,drug", 'A01,"ORVIL, PLUS"', "A02, peltan ", "A03,", "alone", "A04,X,more", "A02, peltan "]}
    parsed = ingest.ingest_drug_lines(multi_file_lines(spark, files))
    assert sorted(map(tuple, parsed.accepted.collect())) == [("A01", "ORVIL, PLUS"), ("A02", " peltan "), ("A02", " peltan "), ("A03", ""), ("A04", "X")]
    assert [r.line for r in parsed.rejected.collect()] == ["alone"]
