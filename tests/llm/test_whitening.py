"""Whitened vectors against numpy, eigenvectors of clustered eigenvalues, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tillhub.llm.whitening import principal_axes, whiten

SCHEMA = "vec_id long, vector array<long>, n string"


def _rows(vectors):
    return [(i, None if v is None else [None if x is None else int(x) for x in v], "other") for i, v in enumerate(vectors)]


def test_equals_a_direct_solution(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(400, 6)) * [900, 500, 300, 200, 100, 50]).astype(int) + 1_000_000
    got = whiten(spark.createDataFrame(_rows(vectors), SCHEMA).repartition(3), 4).toPandas().set_index("vec_id").sort_index()

    away = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / 400)
    expected = (away @ axes / np.sqrt(values))[:, ::-1][:, :4]
    found = np.stack(got["whitened"])
    assert np.minimum(abs(found - expected).max(axis=0), abs(found + expected).max(axis=0)).max() < 1e-9
    assert (got["deviation"] == ((400 * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)).all() and (got["n"] == 400).all()
    assert np.allclose(got["explained"][0], values[::-1][:4] / values.sum())
    assert got["identity_error"].max() < 1e-12


@pytest.mark.parametrize("spread", [0, 1e-12, 1e-8, 1e-3])
def test_close_eigenvalues_are_told_apart(spread):
    wide = np.longdouble
    rng = np.random.default_rng(5)
    values = np.concatenate([3 + spread * np.arange(6), [1, 2, 9]]).astype(wide)
    basis = np.linalg.qr(rng.normal(size=(9, 9)))[0].astype(wide)
    for _ in range(3):
        basis = basis @ (3 * np.eye(9, dtype=wide) - basis.T @ basis) / 2
    matrix = basis * values @ basis.T
    found, axes = principal_axes((matrix + matrix.T) / 2)
    assert abs(found - np.sort(values)[::-1]).max() < 1e-16
    assert abs(axes.T @ axes - np.eye(9)).max() < 1e-15
    if spread:
        order = np.argsort(-values)
        assert abs(abs((basis[:, order] * axes).sum(axis=0)) - 1).max() < 1e-10


def test_odd_vectors(spark):
    vectors = [None, [1, None], [5, 7, 1], [5, 9], [5, 9], []]
    got = whiten(spark.createDataFrame([*_rows(vectors), (None, [1, 2, 3], "x")], SCHEMA)).toPandas()
    assert sorted(got["vec_id"].fillna(-1)) == [-1, 2, 3, 4, 5] and set(got["n"]) == {5}
    assert all(len(v) == 3 for v in got["whitened"]) and got["identity_error"].max() < 1e-9


def test_vectors_that_do_not_vary(spark):
    got = whiten(spark.createDataFrame(_rows([[4, 5], [4, 6], [4, 7]]), SCHEMA)).collect()
    assert [r["whitened"][1] for r in got] == [None] * 3
    single = whiten(spark.createDataFrame(_rows([[4, 5]]), SCHEMA)).first()
    assert single["whitened"] == [None, None] and single["explained"] == [0, 0] and single["deviation"] == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    got = {r["vec_id"]: r["deviation"] for r in whiten(spark.createDataFrame(_rows([[0] * 600, [8_000_000] * 600] * 20), SCHEMA)).collect()}
    exact = 600 * (40 * 4_000_000) ** 2
    assert exact >= 2**63 and set(got.values()) == {None}
