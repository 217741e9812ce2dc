"""Bursts and influence against plain versions, on publications made up for the tests."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from mention_analytics.operators import trends

SCHEMA = "source string, file_name string, line_number long, date string, journal string"


def _mentions(spark, rows):
    """Records and their mentions from rows (drug or None, day, journal)."""
    records = [("pubmed", "f", i, day.isoformat() if day else "soon", journal) for i, (_, day, journal) in enumerate(rows)]
    named = [(drug, *records[i]) for i, (drug, _, _) in enumerate(rows) if drug]
    return spark.createDataFrame(records, SCHEMA), spark.createDataFrame(named + named[:5], "drug string, " + SCHEMA)


def _best_bursts(n, records, penalty):
    """All sets of runs of months, one by one: the greatest total score, then the fewest months."""
    share = sum(n) / sum(records)
    gain = [a * math.log(2) - share * b for a, b in zip(n, records, strict=True)]
    best = (0.0, 0, ())
    for inside in itertools.product((False, True), repeat=len(n)):
        runs = []
        for i, on in enumerate(inside):
            if on:
                if i and inside[i - 1]:
                    runs[-1][1] = i
                else:
                    runs.append([i, i])
        score = sum(sum(gain[a : b + 1]) - penalty for a, b in runs)
        best = max(best, (round(score, 9), -sum(inside), tuple(map(tuple, runs))))
    return best[2]


@pytest.mark.parametrize("seed", range(3))
def test_bursts_are_the_best_set_of_periods(spark, seed):
    rng = random.Random(seed)
    months = [dt.date(2019 + i // 12, i % 12 + 1, 1) for i in range(11)]
    counts = {d: [rng.choice([0, 0, 1, 2, 9]) for _ in months] for d in ("A", "B", "C")}
    counts["STEADY"] = [4] * 11
    others = [rng.randint(8, 30) if i != 5 else 0 for i in range(11)]
    for d in "ABC":
        counts[d][5] = 0
    counts["STEADY"][5] = 0
    rows = [(d, m.replace(day=rng.randint(1, 28)), "J") for d, each in counts.items() for m, k in zip(months, each, strict=True) for _ in range(k)]
    rows += [(None, m, "J") for m, k in zip(months, others, strict=True) for _ in range(k)] + [("A", None, "J")]
    records, mentions = _mentions(spark, rows)
    found = trends.drug_mention_bursts(records, mentions, penalty=1.0).collect()
    total = [sum(each[i] for each in counts.values()) + others[i] for i in range(11)]
    expected = {(d, months[a], months[b]): sum(each[a : b + 1]) for d, each in counts.items() for a, b in _best_bursts(each, total, 1.0)}
    assert {(r["drug"], r["first_month"], r["last_month"]): r["n_mentions"] for r in found} == expected
    for r in found:
        share = sum(counts[r["drug"]]) / sum(total)
        a, b = months.index(r["first_month"]), months.index(r["last_month"])
        assert math.isclose(r["n_expected"], share * sum(total[a : b + 1]))
        assert math.isclose(r["score"], r["n_mentions"] * math.log(2) - r["n_expected"] - 1.0)


def test_influence_equals_the_dense_solution(spark):
    rng = random.Random(4)
    start = dt.date(2020, 1, 1)
    rows = [(f"D{rng.randint(0, 7)}", start + dt.timedelta(rng.randint(0, 6)), f"J{rng.randint(0, 11)}") for _ in range(60)]
    rows += [("D9", start, "Alone"), ("D1", None, "Never dated")]
    _, mentions = _mentions(spark, rows)
    found = {r["journal"]: (r["influence"], r["n_drugs_led"]) for r in trends.journal_influence(mentions).collect()}

    rows = [r for r in rows if r[1]]
    names = sorted({j for _, _, j in rows})
    weights, led = np.zeros((len(names), len(names))), dict.fromkeys(names, 0)
    for drug in {d for d, _, _ in rows}:
        first = min(day for d, day, _ in rows if d == drug)
        leaders = {j for d, day, j in rows if d == drug and day == first}
        for a in leaders:
            led[a] += 1
            for b in {j for d, _, j in rows if d == drug} - leaders:
                weights[names.index(b), names.index(a)] += 1
    out = weights.sum(1, keepdims=True)
    share = np.where(out > 0, weights / np.where(out > 0, out, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * share.T, np.full(len(names), 0.15 / len(names)))
    assert set(found) == set(names)
    for name, value in zip(names, exact, strict=True):
        assert math.isclose(found[name][0], value, rel_tol=1e-9) and found[name][1] == led[name]


def test_no_mentions(spark):
    records, mentions = _mentions(spark, [("A", dt.date(2020, 1, 1), "J")])
    assert trends.journal_influence(mentions.where("false")).count() == 0
    assert trends.drug_mention_bursts(records.where("false"), mentions.where("false")).count() == 0
    assert trends.drug_mention_bursts(records, mentions).count() == 0
