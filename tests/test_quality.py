import datetime as dt

from pyspark.sql import functions as F

from mention_analytics.functions.dates import utc_date
from mention_analytics.operators import journals, quality

UTC = dt.timezone.utc


def _records(spark, rows):
    return spark.createDataFrame(
        rows, "source string, file_name string, line_number long, file_time timestamp, line string, date string"
    )


def test_publication_dates_accept_three_spellings_only(spark):
    dates = ["03/07/2019", "3/7/2019", "2019-07-03", "3 July 2019", "3 july 2019", " 2019-07-03", "31/02/2019", "", "2019/07/03"]
    rows = [("pubmed", "f", i, dt.datetime(2020, 1, 1, tzinfo=UTC), "x", d) for i, d in enumerate(dates)]
    got = {r.date: r.pub_date for r in quality.normalize_publication_dates(_records(spark, rows)).collect()}
    july3 = dt.date(2019, 7, 3)
    assert got == {"03/07/2019": july3, "3/7/2019": july3, "2019-07-03": july3, "3 July 2019": july3,
                   "3 july 2019": None, " 2019-07-03": None, "31/02/2019": None, "": None, "2019/07/03": None}


def test_late_records_use_the_utc_delivery_date(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        delivered = dt.datetime(2020, 1, 2, 2, 0, tzinfo=UTC)  # still 1 January in New York
        rows = [
            ("pubmed", "f", 1, delivered, "x", "2019-01-02"),  # 365 days: not late
            ("pubmed", "f", 2, delivered, "x", "2019-01-01"),  # 366 days: late
            ("pubmed", "f", 3, delivered, "x", "not a date"),
        ]
        got = [(r.line_number, r.lag_days) for r in quality.late_publication_records(_records(spark, rows)).collect()]
        days = spark.createDataFrame([(delivered,)], "t timestamp").select(utc_date("t").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(2, 366)]
    assert days == dt.date(2020, 1, 2)


def test_repeated_records_count_copies_and_files(spark):
    t1, t2 = dt.datetime(2019, 1, 1, tzinfo=UTC), dt.datetime(2019, 2, 1, tzinfo=UTC)
    rows = [
        ("pubmed", "a", 2, t2, "1,x,d,j", ""), ("pubmed", "a", 3, t2, "1,x,d,j", ""),
        ("pubmed", "b", 2, t1, "1,x,d,j", ""), ("clinical_trials", "c", 1, t1, "1,x,d,j", ""),
        ("pubmed", "a", 4, t2, "2,y,d,j", ""),
    ]
    got = [(r.source, r.n_copies, r.n_files, r.first_file_time) for r in quality.repeated_publication_records(_records(spark, rows)).collect()]
    assert len(got) == 1 and got[0][:3] == ("pubmed", 3, 2)
    assert got[0][3].replace(tzinfo=None) == t1.replace(tzinfo=None) or got[0][3].astimezone(UTC) == t1


def test_journal_name_variants(spark):
    m = spark.createDataFrame(
        [("Lancet",), ("lancet ",), ("Lancet\\xc3\\x28",), ("Other",), ("Lancet",)], "journal string"
    ).withColumn("drug", F.lit("A"))
    got = [(r.normalized, r.variants, r.n_mentions) for r in quality.journal_name_variants(m).collect()]
    assert got == [("lancet", ["Lancet", "Lancet\\xc3\\x28", "lancet "], 4)]


def test_mention_reports_on_hand_worked_mentions(spark):
    mentions = spark.createDataFrame([
        ("A", "pubmed", "03/07/2019", "J"),
        ("A", "pubmed", "2019-07-31", "J"),
        ("A", "pubmed", "2019-07-31", "J"),           # a repeated record counts again
        ("A", "clinical_trials", "1 August 2019", "j"),  # case makes another journal
        ("B", "pubmed", "31 July 2019", "J"),
        ("B", "pubmed", "soon", "J"),                 # no date
    ], "drug string, source string, date string, journal string")
    rows = lambda df: {tuple(r) for r in df.collect()}
    july, august = dt.date(2019, 7, 1), dt.date(2019, 8, 1)
    assert rows(quality.drug_first_mention(mentions)) == {
        ("A", "pubmed", dt.date(2019, 7, 3), dt.date(2019, 7, 31), 3), ("A", "clinical_trials", august, august, 1),
        ("B", "pubmed", dt.date(2019, 7, 31), dt.date(2019, 7, 31), 2),
    }
    assert rows(quality.journal_monthly_drug_counts(mentions)) == {("J", july, 2, 4), ("j", august, 1, 1), ("J", None, 1, 1)}
    assert rows(quality.drug_mentions_by_month(mentions)) == {("A", july, 3, 0), ("A", august, 0, 1), ("B", july, 1, 0), ("B", None, 1, 0)}
    assert rows(journals.drug_journal_mention_counts(mentions)) == {("A", "J", 3, 0), ("A", "j", 0, 1), ("B", "J", 2, 0)}
