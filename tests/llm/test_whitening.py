"""Whitened embeddings against a plain covariance over fractions, and on odd rows."""

import math
from fractions import Fraction

import numpy as np
import pytest

from lakestrata.llm.whitening import squares_of_pairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, explained string"


def fixed(vectors, width):
    return [[math.floor(1024 * float(x)) + 100_000 for x in [*v, *[0.0] * (width - len(v))]] for v in vectors]


def slow_covariance(rows):
    n, width = len(rows), len(rows[0])
    mean = [Fraction(sum(r[i] for r in rows), n) for i in range(width)]
    return np.array([[float(sum((r[i] - mean[i]) * (r[j] - mean[j]) for r in rows) / n) for j in range(width)] for i in range(width)])


@pytest.fixture(scope="module")
def vectors():
    chooser = np.random.default_rng(5)
    mixed = chooser.normal(size=(300, 5)) @ chooser.normal(size=(5, 5)) * [3, 1, 1, 0.1, 0.02] + 50
    return mixed.astype(np.float32).tolist()


def test_components_equal_a_plain_eigendecomposition(spark, vectors):
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(7)
    found = whiten(frame, components=3).collect()
    assert len(found) == 900 and {r.n for r in found} == {300}
    rows = fixed(vectors, 5)
    covariance = slow_covariance(rows)
    values, directions = np.linalg.eigh(covariance)
    centred = np.array(rows) - np.mean(rows, axis=0)
    totals = [sum(r[i] for r in rows) for i in range(5)]
    got = np.zeros((300, 3))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance), rel=1e-9)
        assert r.deviation == sum((300 * x - s) ** 2 for x, s in zip(rows[r.vec_id], totals))
        assert r.identity_error < 1e-9
    for k in range(3):
        wanted = centred @ directions[:, -1 - k] / math.sqrt(values[-1 - k])
        assert np.allclose(got[:, k], wanted, atol=1e-7) or np.allclose(got[:, k], -wanted, atol=1e-7)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(3), atol=1e-9)


def test_huge_numbers_stay_exact():
    rows = np.array([[2 ** 44, -2 ** 44, 3], [2 ** 44 - 1, 5, 7]])
    wanted = [sum((int(r[i]) + (int(r[j]) if i < j else 0)) ** 2 for r in rows) for i in range(3) for j in range(i, 3)]
    assert squares_of_pairs(rows).tolist() == wanted


def test_odd_rows(spark, vectors):
    odd = [None, [None, 1.0], [float("nan")], [float("inf"), 0.0], [1e30, 0.0]]
    short = [[], [1.0, 2.0]]
    rows = [(i, v, None, None) for i, v in enumerate([*vectors, *short])] + [(None, vectors[0], None, None), (5, vectors[5], None, None)]
    frame = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA)
    found = whiten(frame).collect()
    assert len(found) == 304 * 5 and {r.n for r in found} == {304}
    assert max(r.vec_id or 0 for r in found) < 1000 and sum(r.vec_id is None for r in found) == 5
    assert found[0].identity_error < 1e-9


@pytest.mark.parametrize("same", [[(1, [1.0, 2.0])] * 3, [(1, [0.1])]])
def test_equal_vectors_have_no_direction(spark, same):
    found = whiten(spark.createDataFrame(same, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(same) * len(same[0][1])
    assert {(r.whitened, r.explained, r.deviation, r.identity_error) for r in found} == {(None, 0.0, 0, 0.0)}


def test_few_vectors_span_few_components(spark):
    rows = [(i, [float(i == j) for j in range(6)]) for i in range(3)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.component for r in found if r.whitened is not None} == {1, 2} and found[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])]])
def test_no_numbers_give_no_rows(spark, rows):
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert found.columns[:2] == ["vec_id", "component"] and found.count() == 0
