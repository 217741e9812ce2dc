"""File-to-file jobs: delivered CSV files to the stored graph, then to the top journal."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest

from mention_analytics.plans import incremental, jobs, versioned
from tests.rows import multi_file_lines, transactions

# Names and titles made up for the test: one line per rule of matching and parsing.
DRUGS = ["atccode,drug", "X1,ZORVIL", "X2,QUAMEX", "X3,PELTAN", "X4,NEVERSEEN"]
ARTICLES = [
    "id,title,date,journal",
    "11,zorvil twice ZORVIL counts once,05/03/2018,Alpha Letters",
    "12,\"a comma, then Quamex\",2018-03-06,Beta Notes",
    "13,zorvil; has a mark on it,2018-03-07,Beta Notes",
    "14,peltan with quamex,8 March 2018,Beta Notes",
    "15,too few fields",
]
TRIALS = ["id,scientific_title,date,journal", "T1,Quamex against nothing,1 May 2018,Gamma Acts", "T2,   ,,"]


def _write(path, lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(x + end for x in lines).encode())


def _deliver(folder, end="\n", drugs=DRUGS):
    _write(folder / "drugs.csv", drugs, end)
    _write(folder / "articles" / "1" / "first file.csv", ARTICLES[:3], end)
    _write(folder / "articles" / "2" / "b+c.csv", [ARTICLES[0], *ARTICLES[3:]], end)
    _write(folder / "trials" / "t.csv", TRIALS, end)
    return [str(folder / x) for x in ("drugs.csv", "articles", "trials", "graph")]


def _documents(path):
    lines = [line for part in Path(path).glob("part-*") for line in part.read_text(encoding="utf-8").splitlines()]
    return {d["drug"]: d for d in map(json.loads, lines)}


def test_graph_and_top_journal(spark, tmp_path):
    written, counts = jobs.drug_mention_graph_job(spark, *_deliver(tmp_path))
    assert {r.source: r.num_parse_errors for r in counts.collect()} == {"pubmed": 1, "clinical_trials": 0}
    docs = _documents(written)
    assert {d: (len(x["pubmed"]), len(x["clinical_trials"])) for d, x in docs.items()} == {"ZORVIL": (1, 0), "QUAMEX": (2, 1), "PELTAN": (1, 0)}
    assert sorted(r["journal"] for r in docs["QUAMEX"]["journals"]) == ["Beta Notes", "Beta Notes", "Gamma Acts"]
    jobs.biggest_journal_job(spark, written, str(tmp_path / "top"))
    assert (tmp_path / "top.txt").read_text() == "Beta Notes\n"


def test_line_ends_and_a_missing_code_column_change_nothing(spark, tmp_path):
    plain, _ = jobs.drug_mention_graph_job(spark, *_deliver(tmp_path / "lf"))
    names = [x.split(",")[1] for x in DRUGS]
    other, _ = jobs.drug_mention_graph_job(spark, *_deliver(tmp_path / "crlf", "\r\n", names))
    assert _documents(plain) == _documents(other)


GOOD = '{"drug":"A","pubmed":[],"clinical_trials":[],"journals":[{"date":"1","journal":"J"}]}'


def test_landing_adds_files_of_a_day_and_reruns_add_nothing(spark, tmp_path):
    day = {name: dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc) for name in ("am.csv", "pm.csv", "t.csv")}
    morning, both = ({n: ARTICLES for n in names} for names in (["am.csv"], ["am.csv", "pm.csv"]))
    trials, out = multi_file_lines(spark, {"t.csv": TRIALS}, day), str(tmp_path / "landed")
    for files, versions in ((morning, 1), (both, 2), (both, 2), (morning, 2)):
        records, counts = jobs.publication_ingest(spark, multi_file_lines(spark, files, day), trials, out)
        assert versioned.latest_committed(spark, out) == versions
        landed = [r for r in records.collect() if r.source == "pubmed"]
        assert sorted({r.file_name for r in landed}) == ["am.csv", "pm.csv"][:versions] and len(landed) == 4 * versions
        assert {r.source: r.num_parse_errors for r in counts.collect()} == {"pubmed": versions, "clinical_trials": 0}


def test_landing_without_rejects_or_records(spark, tmp_path):
    clean, none = multi_file_lines(spark, {"a.csv": ARTICLES[:2]}), multi_file_lines(spark, {"t.csv": TRIALS}).limit(0)
    records, counts = jobs.publication_ingest(spark, clean, none, str(tmp_path / "landed"))
    assert records.count() == 1
    assert {r.source: r.num_parse_errors for r in counts.collect()} == {"pubmed": 0, "clinical_trials": 0}


def test_streaming_command_lines(spark, tmp_path):
    _write(tmp_path / "drugs.csv", DRUGS)
    multi_file_lines(spark, {"a.csv": ARTICLES}).write.parquet(str(tmp_path / "pub"))
    multi_file_lines(spark, {"t.csv": TRIALS}).write.parquet(str(tmp_path / "tri"))
    jobs.main(["stream-mention-graph", "--drugs", str(tmp_path / "drugs.csv"), "--pubmed-lines", str(tmp_path / "pub"),
               "--trial-lines", str(tmp_path / "tri"), "--store", str(tmp_path / "graph_store")])
    assert {r.drug for r in incremental.stored_graph(spark, str(tmp_path / "graph_store" / "graph_store")).collect()} == {"ZORVIL", "QUAMEX", "PELTAN"}
    transactions(spark, [("01/01/19", 1, 1, Decimal("2.00"), 3)]).write.parquet(str(tmp_path / "tr"))
    jobs.main(["stream-daily-revenue", "--transactions", str(tmp_path / "tr"), "--store", str(tmp_path / "rev")])
