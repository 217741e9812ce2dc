import csv
import random

from pyspark.sql import functions as F

from mention_analytics.functions.csv_fields import csv_fields, field_value
from mention_analytics.operators import ingest
from tests.rows import line_table, multi_file_lines


def _accepted(spark, lines, skip_header=False):
    parsed = ingest.parse_lines(line_table(spark, lines), ("id", "title", "date", "journal"), skip_header=skip_header)
    return parsed


def test_quoted_commas_and_doubled_quotes(spark):
    rows = _accepted(spark, ['1,"a, ""b""",d,j']).accepted.collect()
    assert [(r.id, r.title, r.date, r.journal) for r in rows] == [("1", 'a, "b"', "d", "j")]


def test_short_blank_tab_and_empty_lines_are_rejected(spark):
    lines = ["1,", "a,b", "a,b,c", "", "\t", "   "]
    parsed = _accepted(spark, lines)
    assert parsed.accepted.count() == 0
    assert sorted(r.line for r in parsed.rejected.collect()) == sorted(lines)


def test_backslashes_are_ordinary(spark):
    row = _accepted(spark, ['1,"p\\xc3",d,"q\\"']).accepted.first()
    assert row.title == "p\\xc3" and row.journal == "q\\"


def test_empty_fields_stay_empty_strings_and_extra_fields_are_ignored(spark):
    rows = {r.id: r for r in _accepted(spark, [",,,", "1,t,d,j,extra"]).accepted.collect()}
    assert (rows[""].title, rows[""].date, rows[""].journal) == ("", "", "")
    assert (rows["1"].title, rows["1"].journal) == ("t", "j")


def test_unterminated_quote_takes_the_rest_of_the_line(spark):
    rows = _accepted(spark, ['1,"open, title,d,j', '2,"x"y,d,j']).accepted.collect()
    by_id = {r.id: r for r in rows}
    assert "1" not in by_id  # the open quote swallows the remaining commas: two fields only
    assert by_id["2"].title == "xy"


def test_header_skipped_once_per_file(spark):
    lines = multi_file_lines(spark, {"a.csv": ["id,title,date,journal", "1,t,d,j"], "b.csv": ["id,title,date,journal", "2,t,d,j"]})
    pub = ingest.ingest_pubmed(lines)
    assert sorted(r.id for r in pub.accepted.collect()) == ["1", "2"]
    trials = ingest.ingest_clinical_trials(lines)
    assert sorted(r.id for r in trials.accepted.collect()) == ["1", "2", "id", "id"]


def test_parse_error_counts_cover_both_sources(spark):
    pub = line_table(spark, ["id,title,date,journal", "bad", "1,t,d,j", ""])
    tri = line_table(spark, ["id,scientific_title,date,journal", "1,t,d,j"])
    counts = {r.source: r.num_parse_errors for r in ingest.count_parse_errors(ingest.reject_malformed_rows(pub, tri)).collect()}
    assert counts == {"pubmed": 2, "clinical_trials": 0}


def test_field_rule_matches_python_csv_on_random_lines(spark):
    rng = random.Random(7)
    alphabet = ['a', ',', '"', ' ', '\\', '\t', 'é']
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 14))) for _ in range(3000)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = df.select("line", F.transform(csv_fields(F.col("line")), field_value).alias("v")).collect()
    for r in out:
        assert r.v == next(csv.reader([r.line])), r.line


def test_dictionary_is_loaded_verbatim(spark):
    df = spark.createDataFrame([("A1", " padded "), ("A2", "NA"), ("A3", None), ("A3", None)], "atccode string, drug string")
    rows = ingest.load_drug_dictionary(df).collect()
    assert [(r.atccode, r.drug) for r in rows] == [("A1", " padded "), ("A2", "NA"), ("A3", None), ("A3", None)]
