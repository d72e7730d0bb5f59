"""Whitening against a general eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerloom.llm.fixed_point import fixed_point
from ledgerloom.llm.whitening import leading_components, whitened_components

SCHEMA = "vec_id long, embedding array<long>, n string, found int"


def plain(x, many):
    once = np.unique(x, axis=0)
    centred = once - once.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(once))
    values, axes = values[::-1][:many], axes[:, ::-1][:, :many]
    return (x - once.mean(axis=0)) @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / len(once)), once


def test_components_match_a_general_solver(spark):
    x = np.random.default_rng(1).normal(size=(300, 12)) @ np.random.default_rng(2).normal(size=(12, 12))
    x = np.floor(64 * x).astype("int64") + 1_000_000
    x[50:90] = x[50]
    rows = [(i, v.tolist(), "clash", 7) for i, v in enumerate(x)]
    odd = [(900, None, "", 0), (901, [None] * 12, "", 0), (902, [1, 2], "", 0), (903, [], "", 0)]
    df = whitened_components(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), "embedding", components=5)
    assert df.columns == ["vec_id", "found", "component", "whitened", "deviation", "explained", "n", "identity_error"]
    got = df.toPandas()
    assert len(got) == 300 * 5 and got["identity_error"].max() < 1e-9
    whitened, explained, once = plain(x, 5)
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((found * whitened).sum(axis=0))
    assert abs(found * signs - whitened).max() < 1e-8
    assert np.allclose(got[got["vec_id"] == 0].sort_values("component")["explained"], explained)
    deviation = got[got["component"] == 1].sort_values("vec_id")["deviation"]
    assert deviation.tolist() == ((x * len(once) - once.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(got["n"]) == {len(once)}


def test_tables_without_variance(spark):
    for rows in [[], [(1, [5, 5], "", 0)], [(1, [5, 5], "", 0), (1, [5, 5], "", 0)], [(1, None, "", 0)]]:
        df = whitened_components(spark.createDataFrame(rows, SCHEMA), "embedding")
        assert df.count() == 0 and "whitened" in df.columns
    # One direction of variance gives one component, also for repeated rows.
    assert whitened_components(spark.createDataFrame([(1, [5, 5], "", 0), (2, [6, 6], "", 0), (2, [6, 6], "", 0)], SCHEMA), "embedding").count() == 3


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5], [3, 3, 3, 1], [2, 2, 0, 0], [0, 0, 0, 0], [5, 5 - 1e-9, 5 - 2e-9, 1e-8]])
def test_close_and_equal_eigenvalues(values):
    axes = np.linalg.qr(np.random.default_rng(4).normal(size=(4, 4)))[0]
    matrix = axes @ np.diag(values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 3)
    assert np.allclose(found, values[:3], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-8)


def test_fixed_point(spark):
    df = spark.createDataFrame([([0.5, -0.01, None, float("nan"), float("-inf"), 1e38],), (None,)], "v array<float>")
    assert [r[0] for r in df.select(fixed_point("v", 64)).collect()] == [[32, -1, None, None, None, 2**40], None]
