"""Estimates and graph reports on the real tables against exact or brute-force answers."""

import os

from mention_analytics.plans import queries, reference_sql
from tests.compare import duckdb_rows
from tests.conftest import data_dir

FOLDER = "sf0.01"


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_drugs_by_journal_within_tolerance(spark):
    tables = os.path.join(data_dir(), FOLDER)
    exact = dict(duckdb_rows(tables, reference_sql.COUNT_DRUGS_BY_JOURNAL_SQL))
    got = {r.journal: r.n_drugs_approx for r in queries.approx_drugs_by_journal(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[j], exact[j]) for j in exact)


def test_approx_distinct_clients_within_tolerance(spark):
    tables = os.path.join(data_dir(), FOLDER)
    sql = """SELECT CAST(strptime(tr_date, '%d/%m/%y') AS DATE) AS day, count(DISTINCT client_id)
             FROM client_tr WHERE tr_date IS NOT NULL
               AND CAST(strptime(tr_date, '%d/%m/%y') AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
             GROUP BY 1"""
    exact = dict(duckdb_rows(tables, sql))
    got = {r.day: r.n_clients_approx for r in queries.approx_distinct_clients_by_day(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_components_match_union_find_on_real_pairs(spark):
    tables = os.path.join(data_dir(), FOLDER)
    pairs = duckdb_rows(tables, reference_sql.DISTINCT_JOURNAL_DRUG_PAIRS_SQL)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for journal, drug in pairs:
        a, b = find(("journal", journal)), find(("drug", drug))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for group in members.values():
        smallest = min(name for kind, name in group if kind == "journal")
        for node in group:
            expected[node] = (smallest, len(group))
    got = {(r.kind, r.name): (r.component, r.component_size) for r in queries.journal_drug_components(spark, tables).collect()}
    assert got == expected


def test_heavy_hitters_on_real_mentions(spark):
    tables = os.path.join(data_dir(), FOLDER)
    flat = duckdb_rows(tables, "WITH x AS (" + reference_sql.DRUG_MENTIONS_FLAT_SQL + ") SELECT drug, count(*) FROM x GROUP BY drug")
    counts = dict(flat)
    n = sum(counts.values())
    got = {r.drug: r.n_mentions_approx for r in queries.heavy_hitter_drugs(spark, tables).collect()}
    assert {d for d, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(counts[d] > 0.005 * n and abs(got[d] - counts[d]) <= 0.001 * n for d in got)
