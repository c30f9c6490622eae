"""Whitened embeddings against numpy on made-up vectors."""

import numpy as np
import pytest

from quarry.llm import whitening


@pytest.mark.parametrize("values", [
    np.linspace(5, 1, 30), np.r_[[3.0] * 4, 3 - 1e-12, 3 - 1e-9, np.linspace(2, 1, 23), 0], 1 + 1e-7 * np.arange(30)[::-1]])
def test_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(30, 30)))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = whitening.eigen(a)
    assert np.abs(found - values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-12 and np.abs(a @ vectors - vectors * found).max() < 1e-12


def test_whitened_components(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 1000).tolist()
    odd = [None, [], [1.0, None, *[0.0] * 4], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(k, v, 7) for k, v in enumerate(vectors + [vectors[0]] * 200 + odd)] + [(None, vectors[1], 7)]
    got = whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()
    whole = np.floor(256 * np.array(vectors)).astype(np.int64)
    sums, n = whole.sum(0), len(whole)
    e, v = np.linalg.eigh(np.cov(whole.T, bias=True))
    e, v = e[::-1], v[:, ::-1]
    want = (whole - sums / n) @ v / np.sqrt(e)
    assert len(got) == 4 * 501
    signs = {r["component"]: np.sign(r["whitened"] * want[7, r["component"] - 1]) for r in got if r["vec_id"] == 7}
    for r in got:
        k, c = {None: 1}.get(r["vec_id"], r["vec_id"]), r["component"] - 1
        k = k if k < n else 0
        assert r["n"] == n and r["deviation"] == ((n * whole[k] - sums) ** 2).sum()
        assert signs[c + 1] * r["whitened"] == pytest.approx(want[k, c], abs=1e-9)
        assert r["explained"] == pytest.approx(e[c] / e.sum()) and r["identity_error"] < 1e-9


def test_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    same = whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert len(same) == 4 and {(r["deviation"], r["whitened"], r["identity_error"]) for r in same} == {(0, None, None)}
    huge = whitening.whitened_components(spark.createDataFrame([(1, [3e38]), (2, [-3e38]), (3, [0.0])], schema)).collect()
    assert {r["deviation"] for r in huge if r["vec_id"] != 3} == {None}
    assert whitening.whitened_components(spark.createDataFrame([(1, None)], schema)).count() == 0
