from pyspark.sql import functions as F

from mention_analytics.functions.text import tokenize
from mention_analytics.operators import ingest, mentions
from tests.rows import dictionary, line_table

HEADER = "id,title,date,journal"


def _graph(spark, pub_lines, trial_lines, names):
    pub = line_table(spark, [HEADER, *pub_lines], "p.csv")
    tri = line_table(spark, ["id,scientific_title,date,journal", *trial_lines], "t.csv")
    matchable = mentions.matchable_dictionary(dictionary(spark, names))
    flat = mentions.drug_mentions_flat(ingest.publication_records(pub, tri), matchable)
    return flat, mentions.mention_graph(flat)


def test_tokens_split_on_every_python_whitespace(spark):
    separators = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
    text = "x".join(["a"] + list(separators) + ["b"])
    got = spark.createDataFrame([(text,)], "t string").select(tokenize(F.col("t")).alias("k")).first().k
    assert got == text.upper().split()


def test_tokens_keep_punctuation_and_use_full_case_mapping(spark):
    got = spark.createDataFrame([("straße (alpha, beta-x",)], "t string").select(tokenize(F.col("t")).alias("k")).first().k
    assert got == ["STRASSE", "(ALPHA,", "BETA-X"]


def test_only_whole_tokens_match(spark):
    flat, _ = _graph(spark, ["1,alpha x,d,j", "2,\"alpha, x\",d,j", "3,alphabet,d,j", "4,x alpha,d,j"], [], ["ALPHA"])
    assert sorted(r.line_number for r in flat.collect()) == [2, 5]


def test_dictionary_names_are_not_normalised(spark):
    flat, _ = _graph(spark, ["1,alpha beta,d,j"], [], ["alpha", "ALPHA BETA", " ALPHA", None])
    assert flat.count() == 0


def test_multiplicity_of_mentions(spark):
    # A drug named twice in a title counts once; repeated rows count each time.
    flat, _ = _graph(spark, ["1,alpha alpha,d,j", "1,alpha alpha,d,j"], [], ["ALPHA", "ALPHA"])
    assert flat.count() == 4


def test_graph_shape_and_empty_lists(spark):
    _, graph = _graph(spark, ["1,beta,01/01/2019,J"], ["N1,alpha study,1 January 2020,K", "N2,alpha,2019-01-02,K"], ["ALPHA", "BETA", "GAMMA"])
    rows = {r.drug: r for r in graph.collect()}
    assert graph.columns == ["drug", "pubmed", "clinical_trials", "journals"]
    assert set(rows) == {"ALPHA", "BETA"}
    assert rows["ALPHA"].pubmed == [] and len(rows["ALPHA"].clinical_trials) == 2
    assert rows["BETA"].clinical_trials == []
    assert rows["BETA"].pubmed[0].asDict() == {"title": "beta", "date": "01/01/2019", "journal": "J"}
    assert sorted(j.date for j in rows["ALPHA"].journals) == ["1 January 2020", "2019-01-02"]
    for r in rows.values():
        assert len(r.journals) == len(r.pubmed) + len(r.clinical_trials)


def test_journals_keep_duplicates(spark):
    _, graph = _graph(spark, ["1,alpha,d,J", "2,alpha,d,J"], [], ["ALPHA"])
    assert [(j.date, j.journal) for j in graph.first().journals] == [("d", "J"), ("d", "J")]


def test_cogroups_equal_the_one_pass_graph(spark):
    pub = ingest.ingest_pubmed(line_table(spark, [HEADER, "1,alpha beta,d,J", "2,beta,e,K"])).accepted
    tri = ingest.ingest_clinical_trials(line_table(spark, ["3,alpha,f,L"])).accepted
    names = mentions.matchable_dictionary(dictionary(spark, ["ALPHA", "BETA"]))
    pm, tm = mentions.pubmed_mentions(pub, names), mentions.clinical_trial_mentions(tri, names)
    refs = mentions.union_journal_refs(mentions.project_journal_refs(pm), mentions.project_journal_refs(tm))
    shaped = mentions.shape_drug_record(mentions.cogroup_mentions_by_drug(pm, tm), mentions.cogroup_journals_by_drug(refs))
    records = ingest.publication_records(line_table(spark, [HEADER, "1,alpha beta,d,J", "2,beta,e,K"]), line_table(spark, ["3,alpha,f,L"]))
    direct = mentions.mention_graph(mentions.drug_mentions_flat(records, names))
    assert sorted(shaped.collect()) == sorted(direct.collect())


def test_unmentioned_drugs_keep_nulls_and_repeats(spark):
    d = dictionary(spark, ["ALPHA", "BETA", "BETA", None])
    flat, _ = _graph(spark, ["1,alpha,d,J"], [], ["ALPHA"])
    rows = mentions.unmentioned_drugs(d, flat).collect()
    assert sorted((r.drug or "") for r in rows) == ["", "BETA", "BETA"]


def test_trial_designs(spark):
    # Titles made up for the test.
    titles = ["phase II of A", " (Randomized) A", "Open-label: A", "Open label A", "PHASE-2 A", "Phases A", "", None, "Phase", "A Phase"]
    rows = spark.createDataFrame([("A", t) for t in titles], "drug string, scientific_title string")
    found = {(r.drug, r.design): r.n_mentions for r in mentions.trial_phase_mentions(rows).collect()}
    assert found == {("A", "Phase"): 3, ("A", "Randomized"): 1, ("A", "Open-label"): 1, ("A", None): 5}
