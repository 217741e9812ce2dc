"""Vector operators against brute force, on small vectors made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mention_analytics.llm import hard_negatives, whitening
from mention_analytics.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, score string, n string, place string"


def made_up_vectors() -> list[tuple]:
    """Vectors around three centres, with copies, a short one, nulls and values that are no numbers."""
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (3, 12))
    vectors = [(centres[i % 3] + rng.normal(0, 0.2, 12)).tolist() for i in range(240)]
    vectors[50:90] = [vectors[50]] * 40
    vectors[7] = vectors[7][:5]
    labels = [None if i == 9 else (i + (i % 5 == 0)) % 3 for i in range(240)]
    odd = [None, [None] * 12, [float("nan")] + [0.1] * 11, [0.1] * 11 + [float("inf")], []]
    rows = list(zip(range(245), vectors + odd, labels + [1] * 5, strict=True))
    return [(i * 2, v, label, "x", "y", "z") for i, v, label in rows]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(), SCHEMA).repartition(5)


def usable() -> list[tuple[int, int | None, np.ndarray]]:
    out = []
    for vec_id, vector, label, *_ in made_up_vectors():
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            whole = np.zeros(12, np.int64)
            whole[: len(vector)] = np.floor(np.array(vector, float) * 256)
            out.append((vec_id, label, whole))
    return out


def brute_force(is_anchor, positives: int, negatives: int, least: int) -> set[tuple]:
    rows, out = [r for r in usable() if r[1] is not None], set()
    for anchor, label, vector in rows:
        if is_anchor(anchor):
            ranked = sorted((-int(vector @ v), i, other) for i, other, v in rows if i != anchor)
            for positive, positive_id, _ in [r for r in ranked if r[2] == label][:positives]:
                near = [r for r in ranked if r[2] != label and least * -positive <= 100 * -r[0] <= 100 * -positive][:negatives]
                out |= {(anchor, positive_id, k + 1, i, -positive, -score) for k, (score, i, _) in enumerate(near)}
    return out


@pytest.mark.parametrize("anchors_at_once", [1 << 16, 7])
def test_hard_negatives(vectors, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_at_once)
    found = hard_negatives.mine_hard_negatives(vectors.union(vectors.where("vec_id % 12 = 0")), F.col("vec_id") % 20 == 0).collect()
    expected = brute_force(lambda i: i % 20 == 0, 5, 5, 80)
    assert expected
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_no_rows_no_negatives(spark, vectors):
    assert hard_negatives.mine_hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(False)).count() == 0


@pytest.mark.parametrize("size", [1, 200, 1 << 20, 1 << 30])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-size, size, (9, 6)), rng.integers(-size, size + 1, (14, 6))
    assert (hard_negatives.inner_products(a, b) == a @ b.T).all()
    assert hard_negatives.inner_products(a, b[:0]).shape == (9, 0)


def test_whitening(vectors):
    found = whitening.whiten(vectors).collect()
    rows = usable()
    x = np.array([r[2] for r in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    by_key = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == len(by_key) == 4 * len(rows)
    actual = np.array([[by_key[i, k]["whitened"] for k in range(1, 5)] for i, _, _ in rows])
    signs = np.sign((actual * expected).sum(0))
    assert np.allclose(actual * signs, expected, atol=1e-9)
    for (i, _, _), deviation in zip(rows, ((n * x - sums) ** 2).sum(1), strict=True):
        assert by_key[i, 1]["deviation"] == deviation and by_key[i, 1]["n"] == n
    assert np.allclose([by_key[0, k]["explained"] for k in range(1, 5)], values / np.trace(covariance))
    assert found[0]["identity_error"] < 1e-9


def test_whitening_needs_variance(spark, vectors):
    assert whitening.whiten(vectors.where("false")).count() == 0
    assert whitening.whiten(vectors.where("vec_id BETWEEN 100 AND 170")).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r["component"] for r in whitening.whiten(line).collect()} == {1}


def test_components_wider_than_the_block():
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, (500, 90)) * np.linspace(3, 1, 90)
    covariance = x.T @ x / 500
    values, axes = whitening.leading_components(lambda basis: covariance @ basis, 90, 4)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:4], rtol=1e-12)
    assert np.allclose(covariance @ axes, axes * values, atol=1e-10)


def test_partial_sums_are_added_in_steps(vectors, monkeypatch):
    monkeypatch.setattr(whitening, "PARTS", 1)
    fit = whitening.FitList(vectors.select("embedding"))
    total = fit.total(lambda x: np.append(x.sum(0), len(x)))
    assert np.allclose(total, [0] * 12 + [fit.n], atol=1e-6)


def test_deviation_beyond_64_bits_is_null():
    assert whitening.deviations(np.array([[1 << 40], [1]]), 1000, np.array([0])) == [None, 1_000_000]


def test_whole_vectors_of_slices():
    column = pa.array([[1.0], None, [0.5, -0.001], [None], []], pa.list_(pa.float32()))
    rows, found = whole_vectors(column.slice(1))
    assert rows.tolist() == [1, 3] and found.tolist() == [[128, -1], [0, 0]]
