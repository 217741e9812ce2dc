import datetime as dt
from decimal import Decimal

from mention_analytics import schemas
from mention_analytics.operators import ingest, mentions, sales
from mention_analytics.streaming import jobs
from tests.rows import dictionary, multi_file_lines, transactions

UTC = dt.timezone.utc


def _write_lines(spark, folder, files):
    # One Parquet file per delivery so that deliveries arrive in separate micro-batches.
    for i, (name, lines) in enumerate(files.items()):
        multi_file_lines(spark, {name: lines}, {name: dt.datetime(2019, 1, i + 1, tzinfo=UTC)}).coalesce(1).write.parquet(
            f"{folder}/part{i:03d}"
        )


def _forget_last_commit(root):
    """Leave the checkpoint as a crash does that comes after the store's commit and before Spark's own."""
    commits = root / "checkpoint" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


def test_streaming_graph_survives_a_restart(spark, tmp_path):
    pub_files = {"p1.csv": ["id,title,date,journal", "1,alpha,d,J"], "p2.csv": ["id,title,date,journal", "2,alpha beta,d,K", "x"],
                 "p3.csv": ["id,title,date,journal", "3,beta,d,J"]}
    tri_files = {"t1.csv": ["id,scientific_title,date,journal", "N1,beta,d,L"]}
    pub_dir, tri_dir = str(tmp_path / "pub"), str(tmp_path / "tri")
    _write_lines(spark, pub_dir, pub_files)
    _write_lines(spark, tri_dir, tri_files)
    d = dictionary(spark, ["ALPHA", "BETA"])
    root = str(tmp_path / "stream")
    jobs.streaming_mention_graph(spark, root, pub_dir + "/*", tri_dir + "/*", d, files_per_trigger=1, max_batches=1)
    final = jobs.streaming_mention_graph(spark, root, pub_dir + "/*", tri_dir + "/*", d, files_per_trigger=1)
    pub = spark.read.schema(schemas.LINES).parquet(pub_dir + "/*")
    tri = spark.read.schema(schemas.LINES).parquet(tri_dir + "/*")
    m = mentions.matchable_dictionary(d)
    expected = mentions.mention_graph(mentions.drug_mentions_flat(ingest.publication_records(pub, tri), m))
    assert sorted(final.collect()) == sorted(expected.collect())
    _forget_last_commit(tmp_path / "stream")
    again = jobs.streaming_mention_graph(spark, root, pub_dir + "/*", tri_dir + "/*", d, files_per_trigger=1)
    assert sorted(again.collect()) == sorted(expected.collect())


def test_streaming_revenue_counts_late_rows_once(spark, tmp_path):
    loads = [
        [("01/02/19", 1, 1, Decimal("1.00"), 1), ("02/02/19", 1, 1, Decimal("2.00"), 1)],
        [("01/01/19", 1, 1, Decimal("3.00"), 1)],  # arrives after later days
        [("01/02/19", 2, 1, Decimal("4.00"), 2), ("1/2/19", 2, 1, Decimal("1.00"), 1)],
    ]
    folder = tmp_path / "tr"
    for i, rows in enumerate(loads):
        transactions(spark, rows).coalesce(1).write.parquet(str(folder / f"load{i}"))
    root = str(tmp_path / "rev")
    jobs.streaming_daily_revenue(spark, root, str(folder) + "/*", files_per_trigger=1, max_batches=1)
    final = jobs.streaming_daily_revenue(spark, root, str(folder) + "/*", files_per_trigger=1)
    expected = sales.daily_revenue(transactions(spark, [r for rows in loads for r in rows]))
    assert sorted(final.collect()) == sorted(expected.collect())
    assert [r.DATE for r in final.collect()][0] == "01/01/2019"
    _forget_last_commit(tmp_path / "rev")
    again = jobs.streaming_daily_revenue(spark, root, str(folder) + "/*", files_per_trigger=1)
    assert sorted(again.collect()) == sorted(expected.collect())


def test_streaming_error_counts(spark, tmp_path):
    pub_dir, tri_dir = str(tmp_path / "pub"), str(tmp_path / "tri")
    _write_lines(spark, pub_dir, {"p1.csv": ["h", "bad", ""], "p2.csv": ["h", "1,t,d,j", "\t"]})
    _write_lines(spark, tri_dir, {"t1.csv": ["id,scientific_title,date,journal"]})
    got = jobs.streaming_parse_error_counts(spark, str(tmp_path / "err"), pub_dir + "/*", tri_dir + "/*", files_per_trigger=1)
    assert {r.source: r.num_parse_errors for r in got.collect()} == {"pubmed": 3, "clinical_trials": 0}
    _forget_last_commit(tmp_path / "err")
    got = jobs.streaming_parse_error_counts(spark, str(tmp_path / "err"), pub_dir + "/*", tri_dir + "/*", files_per_trigger=1)
    assert {r.source: r.num_parse_errors for r in got.collect()} == {"pubmed": 3, "clinical_trials": 0}


def test_first_mentions_are_corrected_by_late_deliveries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACTED", 3)
    day = lambda n: dt.datetime(2019, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)
    # Deliveries in the order of arrival: the day of each, and the drugs in its titles.
    arrivals = [(200, "alpha beta"), (0, "alpha"), (400, "alpha alpha"), (110, "alpha"), (290, "beta"), (291, "x")]
    folder, root = tmp_path / "pub", str(tmp_path / "first")
    _write_lines(spark, str(tmp_path / "tri"), {"t1.csv": ["id,scientific_title,date,journal"]})

    def run(*new):
        for i in new:
            n, title = arrivals[i]
            lines = multi_file_lines(spark, {f"p{i}.csv": ["id,title,date,journal", f"{i},{title},d,J"]}, {f"p{i}.csv": day(n)})
            lines.coalesce(1).write.parquet(f"{folder}/part{i}")
        found = jobs.streaming_first_mentions(spark, root, f"{folder}/*", f"{tmp_path}/tri/*", dictionary(spark, ["ALPHA", "ALPHA", "BETA"]), files_per_trigger=1)
        return sorted(found.selectExpr("drug", "datediff(reported_time, '2019-01-01')", "datediff(previous_time, '2019-01-01')").collect(), key=lambda r: r[:2])

    assert run(0) == [("ALPHA", 200, None), ("BETA", 200, None)]
    assert run(1, 2) == [("ALPHA", 0, None), ("ALPHA", 200, 0), ("ALPHA", 400, 200), ("BETA", 200, None)]
    # Day 110 splits the first silence; beta's silence is 90 days, and not longer.
    expected = [("ALPHA", 0, None), ("ALPHA", 110, 0), ("ALPHA", 400, 200), ("BETA", 200, None)]
    assert run(3, 4, 5) == expected
    _forget_last_commit(tmp_path / "first")
    assert run() == expected


def test_streams_read_tables_stored_as_folders_or_single_files(spark, tmp_path):
    from mention_analytics.plans import queries
    from mention_analytics.sources import tables

    rows = [("01/01/19", 1, 1, Decimal("1.00"), 2), ("02/01/19", 2, 1, Decimal("3.00"), 1)]
    as_folder = tmp_path / "folder_layout"
    transactions(spark, rows).repartition(2).write.parquet(str(as_folder / "client_tr.parquet"))
    assert tables.stream_location(spark, str(as_folder), "client_tr") == (str(as_folder / "client_tr.parquet"), None)
    got = queries.streaming_daily_revenue(spark, str(as_folder))
    assert sorted(got.collect()) == sorted(sales.daily_revenue(transactions(spark, rows)).collect())
    as_file = tmp_path / "file_layout"
    as_file.mkdir()
    part = next(p for p in (as_folder / "client_tr.parquet").iterdir() if p.name.endswith(".parquet"))
    (as_file / "client_tr.parquet").write_bytes(part.read_bytes())
    assert tables.stream_location(spark, str(as_file), "client_tr") == (str(as_file), "client_tr.parquet")
