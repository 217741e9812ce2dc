import datetime as dt
from decimal import Decimal

from mention_analytics.operators import ingest, mentions, sales
from mention_analytics.plans import incremental, versioned
from tests.rows import dictionary, multi_file_lines, products, transactions

UTC = dt.timezone.utc
HEADER = "id,title,date,journal"
TRIAL_HEADER = "id,scientific_title,date,journal"


def _deliveries(spark):
    files = {
        "p1.csv": [HEADER, "1,alpha,d1,J", "bad line"],
        "p2.csv": [HEADER, "2,alpha beta,d2,K", "1,alpha,d1,J"],
        "p3.csv": [HEADER, "3,beta,d3,J"],
    }
    times = {n: dt.datetime(2019, 1, i + 1, tzinfo=UTC) for i, n in enumerate(files)}
    trial_files = {"t1.csv": [TRIAL_HEADER, "N1,beta trial,d4,L"], "t2.csv": [TRIAL_HEADER, "N2,alpha,d5,J"]}
    trial_times = {"t1.csv": dt.datetime(2019, 1, 2, 12, tzinfo=UTC), "t2.csv": dt.datetime(2019, 1, 5, tzinfo=UTC)}
    return multi_file_lines(spark, files, times), multi_file_lines(spark, trial_files, trial_times)


def _batch_graph(spark, pub, tri, d):
    m = mentions.matchable_dictionary(ingest.load_drug_dictionary(d))
    return mentions.mention_graph(mentions.drug_mentions_flat(ingest.publication_records(pub, tri), m))


def test_graph_store_applies_each_file_once_across_restarts(spark, tmp_path):
    pub, tri = _deliveries(spark)
    d = dictionary(spark, ["ALPHA", "BETA"])
    root = str(tmp_path / "store")
    incremental.incremental_mention_graph(spark, root, pub, tri, d, files_per_batch=1, max_batches=2)
    assert versioned.latest_committed(spark, root) == 2
    # A crash leaves a half-written version behind: no commit marker.
    spark.createDataFrame([], "x int").write.parquet(versioned.version_path(root, 3) + "/graph")
    final = incremental.incremental_mention_graph(spark, root, pub, tri, d, files_per_batch=2)
    assert sorted(final.collect()) == sorted(_batch_graph(spark, pub, tri, d).collect())
    again = incremental.incremental_mention_graph(spark, root, pub, tri, d)
    assert sorted(again.collect()) == sorted(final.collect())


def test_a_commit_writes_its_own_batch_and_compaction_keeps_the_graph(spark, tmp_path):
    pub, tri = _deliveries(spark)
    d, root = dictionary(spark, ["ALPHA", "BETA"]), str(tmp_path / "store")
    incremental.incremental_mention_graph(spark, root, pub.where("file_name <> 'p3.csv'"), tri, d)
    incremental.incremental_mention_graph(spark, root, pub, tri, d)
    part = spark.read.parquet(versioned.version_path(root, 2) + "/graph").collect()
    assert [(r.drug, [m.title for m in r.pubmed], r.clinical_trials) for r in part] == [("BETA", ["beta"], [])]
    expected = sorted(_batch_graph(spark, pub, tri, d).collect())
    assert incremental.compact_graph(spark, root) == 3
    assert spark.read.parquet(versioned.version_path(root, 3) + "/graph").count() == 2
    assert sorted(incremental.stored_graph(spark, root).collect()) == expected
    assert sorted(incremental.incremental_mention_graph(spark, root, pub, tri, d).collect()) == expected
    assert versioned.latest_committed(spark, root) == 3


def test_sales_loads_apply_exactly_once(spark, tmp_path):
    p = products(spark, [(10, "deco", "n"), (11, "meuble", "n")])
    rows = [("01/01/19", 1, 10, Decimal("1.00"), 1), ("01/01/19", 1, 10, Decimal("1.00"), 1),
            ("02/01/19", None, 11, Decimal("2.00"), 3), ("02/01/19", 2, 11, Decimal("5.00"), 1),
            ("03/01/19", None, 10, Decimal("4.00"), 1), ("01/01/18", 3, 10, Decimal("9.00"), 1)]
    landing = tmp_path / "landing"
    for i, chunk in enumerate([rows[:1], rows[1:4], rows[4:]]):
        transactions(spark, chunk).write.parquet(str(landing / f"load={i:03d}"))
    root = str(tmp_path / "totals")
    incremental.incremental_client_category_sales(spark, root, str(landing), p, max_loads=1)
    assert not incremental.apply_sales_load(spark, root, transactions(spark, rows[:1]), "000", p)
    final = incremental.incremental_client_category_sales(spark, root, str(landing), p)
    expected = sales.client_category_sales(transactions(spark, rows), p)
    assert sorted(final.collect(), key=str) == sorted(expected.collect(), key=str)
