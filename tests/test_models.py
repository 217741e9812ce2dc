import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from mention_analytics.operators import sketches
from tests.rows import products, transactions


def test_heavy_hitters_against_exact_counts(spark):
    drugs = ["HOT"] * 300 + [f"D{i}" for i in range(200)] + ["WARM"] * 12 + ["EDGE"] * 4
    m = spark.createDataFrame([(d,) for d in drugs], "drug string")
    exact = Counter(drugs)
    n = len(drugs)
    got = {r.drug: r.n_mentions_approx for r in sketches.heavy_hitter_drugs(m, 0.01).collect()}
    assert {d for d, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[d] > 0.005 * n and abs(got[d] - exact[d]) <= 0.001 * n for d in got)
