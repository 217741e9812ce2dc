import itertools
from collections import Counter

from mention_analytics.operators import components, journals, pairs


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "journal string, drug string")


def test_journals_compare_as_exact_strings(spark):
    p = _pairs(spark, [("X", "A"), ("x", "A"), ("X ", "A"), ("", "A"), ("X", "B"), ("X", "A")])
    counts = {r.journal: r.n_drugs for r in journals.count_drugs_by_journal(journals.distinct_journal_drug_pairs(p)).collect()}
    assert counts == {"X": 2, "x": 1, "X ": 1, "": 1}


def test_top_journal_ties_and_empty_input(spark):
    p = _pairs(spark, [("B", "1"), ("B", "2"), ("A", "1"), ("A", "2"), ("C", "1")])
    counts = journals.count_drugs_by_journal(journals.distinct_journal_drug_pairs(p))
    assert [r.journal for r in journals.top_journal(counts).collect()] == ["A"]
    empty = journals.count_drugs_by_journal(_pairs(spark, []))
    assert journals.top_journal(empty).count() == 0


def test_group_drugs_sorted_without_repeats(spark):
    p = journals.distinct_journal_drug_pairs(_pairs(spark, [("J", "b"), ("J", "a"), ("J", "b")]))
    assert journals.group_drugs_by_journal(p).first().drugs == ["a", "b"]


def test_ranking_is_competition_rank(spark):
    p = _pairs(spark, [("A", "1"), ("A", "2"), ("A", "2"), ("B", "1"), ("B", "3"), ("C", "1")])
    rows = {r.journal: (r.n_drugs, r.n_mentions, r.rank) for r in journals.journal_drug_ranking(p).collect()}
    assert rows == {"A": (2, 3, 1), "B": (2, 2, 1), "C": (1, 1, 3)}


def test_approx_counts_within_bounds(spark):
    rows = [("big", f"d{i}") for i in range(3000)] + [("small", f"d{i}") for i in range(7)]
    est = {r.journal: r.n_drugs_approx for r in journals.approx_drugs_by_journal(_pairs(spark, rows)).collect()}
    assert abs(est["big"] - 3000) <= 0.05 * 3000
    assert abs(est["small"] - 7) <= 2


def _brute_shared(rows):
    groups = {}
    for g, i in set(rows):
        groups.setdefault(g, set()).add(i)
    counts = Counter()
    for items in groups.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return counts


def test_shared_group_counts_match_brute_force_with_a_hot_group(spark, tmp_path):
    # One group holds most items (a hot journal); others are small.
    rows = [("hot", f"d{i:03d}") for i in range(60)] + [(f"g{i % 7}", f"d{(i * 13) % 90:03d}") for i in range(120)]
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, "g string, item string")
    path = str(tmp_path / "inc")
    df.write.parquet(path)
    for blocks in (1, 3, 8):
        got = {(r.item_a, r.item_b): r.n_shared for r in pairs.shared_group_counts(spark.read.parquet(path), ["g"], "item", blocks).collect()}
        assert got == dict(_brute_shared(rows))
        whole = pairs.shared_group_counts(spark.read.parquet(path), ["g"], "item", blocks, large_groups=True).collect()
        assert len(whole) == len(got) and {(r.item_a, r.item_b): r.n_shared for r in whole} == got


def test_jaccard_matches_set_arithmetic(spark):
    rows = [("J1", "A"), ("J1", "B"), ("J2", "A"), ("J2", "C"), ("J3", "B"), ("J3", "A")]
    got = {(r.drug_a, r.drug_b): (r.n_shared, r.jaccard) for r in pairs.drug_journal_jaccard(_pairs(spark, rows)).collect()}
    assert got == {("A", "B"): (2, 2 / 3), ("A", "C"): (1, 1 / 3)}


def test_drugs_share_no_missing_journal(spark):
    # A missing journal belongs to a drug's journals, but isn't the same as another drug's.
    rows = [("J1", "A"), ("J1", "B"), (None, "A"), (None, "B"), (None, "C"), ("", "A"), ("", "C"), ("J1", None)]
    got = [tuple(r) for r in pairs.drug_journal_jaccard(_pairs(spark, rows)).collect()]
    assert sorted(got) == [("A", "B", 1, 1 / 4), ("A", "C", 1, 1 / 4)]
    assert pairs.drug_journal_jaccard(_pairs(spark, [])).count() == 0


def test_cooccurrence_counts_repeated_records(spark):
    m = spark.createDataFrame(
        [("pubmed", "f", 1, "A"), ("pubmed", "f", 1, "B"), ("pubmed", "f", 1, "A"), ("pubmed", "f", 2, "A"),
         ("pubmed", "f", 2, "B"), ("clinical_trials", "f", 1, "B"), ("clinical_trials", "f", 1, "C")],
        "source string, file_name string, line_number long, drug string",
    )
    got = {(r.drug_a, r.drug_b): r.n_publications for r in pairs.drug_cooccurrence(m).collect()}
    assert got == {("A", "B"): 2, ("B", "C"): 1}


def test_components_match_union_find(spark):
    rows = [("J1", "A"), ("J2", "A"), ("J2", "B"), ("J3", "C"), ("J4", "C"), ("J5", "D")]
    rows += [(f"K{i}", f"X{i}") for i in range(5)] + [(f"K{i + 1}", f"X{i}") for i in range(5)]
    got = {(r.kind, r.name): (r.component, r.component_size) for r in components.journal_drug_components(_pairs(spark, rows)).collect()}
    assert got[("journal", "J2")] == ("J1", 4) and got[("drug", "B")] == ("J1", 4)
    assert got[("drug", "C")] == ("J3", 3) and got[("journal", "J5")] == ("J5", 2)
    assert got[("journal", "K5")] == ("K0", 11) and got[("drug", "X4")] == ("K0", 11)
    assert len(got) == 5 + 4 + 6 + 5
