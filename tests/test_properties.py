"""Property checks of the line and title rules against Python's own behaviour."""

import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mention_analytics.functions.csv_fields import csv_fields, field_value
from mention_analytics.functions.text import tokenize

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
LETTERS = "abcXYZ,.-()éñßﬁ'\\"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=WHITESPACE + LETTERS, max_size=40), min_size=1, max_size=30))
def test_tokens_equal_python_upper_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(tokenize(F.col("t")).alias("k")).collect()]
    assert got == [t.upper().split() for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab,"\\ \t', min_size=1, max_size=20), min_size=1, max_size=30))
def test_fields_equal_python_csv(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.v for r in df.select(F.transform(csv_fields(F.col("line")), field_value).alias("v")).collect()]
    assert got == [next(csv.reader([x])) for x in lines]


def _python_sale_date(s):
    import datetime as dt
    import re

    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", s):
        return "error"
    try:
        return dt.datetime.strptime(s, "%d/%m/%y").date()
    except ValueError:
        return "error"


@settings(max_examples=40, deadline=None)
@given(st.tuples(st.integers(0, 33), st.integers(0, 13), st.integers(0, 99), st.booleans(), st.booleans()))
def test_sale_dates_follow_strptime(spark, parts):
    from mention_analytics.functions.dates import parse_transaction_date

    d, m, y, pad_d, pad_m = parts
    s = f"{d:02d}" if pad_d else str(d)
    s += "/" + (f"{m:02d}" if pad_m else str(m)) + f"/{y:02d}"
    expected = _python_sale_date(s)
    df = spark.createDataFrame([(s,)], "s string").select(parse_transaction_date("s").alias("d"))
    if expected == "error":
        try:
            df.collect()
        except Exception:
            return
        raise AssertionError(f"{s} should fail")
    assert df.first().d == expected


def _python_graph(pub_lines, trial_lines, names):
    """Brute-force graph: every line parsed alone with csv, tokens from str.split."""
    graph = {}

    def add(lines, skip_first, source):
        for i, line in enumerate(lines):
            if skip_first and i == 0:
                continue
            fields = next(csv.reader([line]), [])
            if len(fields) < 4:
                continue
            _, title, date, journal = fields[:4]
            tokens = set(title.upper().split())
            for name in names:
                if name is not None and name in tokens:
                    entry = graph.setdefault(name, {"pubmed": [], "clinical_trials": [], "journals": []})
                    entry[source].append((title, date, journal))
                    entry["journals"].append((date, journal))

    add(pub_lines, True, "pubmed")
    add(trial_lines, False, "clinical_trials")
    return {k: {f: sorted(v) for f, v in e.items()} for k, e in graph.items()}


WORDS = ["alpha", "ALPHA,", "beta", "(gamma", "x", "Alpha", "ß", "beta-x", "a alpha"]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from(WORDS), max_size=5), st.sampled_from(["J", "j", "", "J "]), st.booleans()),
        min_size=1,
        max_size=8,
    ),
    st.lists(st.sampled_from(["ALPHA", "BETA", "GAMMA", "alpha", "SS", None, "BETA"]), min_size=1, max_size=5),
)
def test_graph_equals_brute_force(spark, records, names):
    from mention_analytics.operators import ingest, mentions
    from tests.rows import dictionary, line_table

    lines = ["id,title,date,journal"]
    for i, (words, journal, quoted) in enumerate(records):
        title = " ".join(words)
        title = '"' + title.replace('"', '""') + '"' if quoted or "," in title else title
        lines.append(f"{i},{title},d{i % 3},{journal}")
    lines.append("")  # a blank line, rejected
    trials = lines[1:4]
    pub = line_table(spark, lines, "p.csv")
    tri = line_table(spark, trials, "t.csv")
    matchable = mentions.matchable_dictionary(dictionary(spark, names))
    got = mentions.mention_graph(mentions.drug_mentions_flat(ingest.publication_records(pub, tri), matchable)).collect()
    actual = {
        r.drug: {
            "pubmed": sorted(tuple(x) for x in r.pubmed),
            "clinical_trials": sorted(tuple(x) for x in r.clinical_trials),
            "journals": sorted(tuple(x) for x in r.journals),
        }
        for r in got
    }
    assert actual == _python_graph(lines, trials, names)
