"""Whitening against plain matrix arithmetic on whole numbers."""

import numpy as np
import pytest

from panelkit.llm import whitening
from panelkit.llm.scratch import Scratch


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for low, high in ((-5, 5), (-2000, 900), (7, 8), (-(2 ** 49), 2 ** 49)):
        x = rng.integers(low, high, (150, 6))
        sums, products = whitening.product_sums(x)
        whole = x.astype(object)
        assert sums.tolist() == whole.sum(0).tolist()
        assert products.tolist() == np.triu(whole.T @ whole).tolist()


def test_whitened_rows_follow_the_exact_covariance(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(400, 5)) * [3, 2, 1, 0.5, 0.1] + 4).round(3)
    rows = np.concatenate([rows, np.repeat(rows[:1], 200, 0)])  # a vector with many copies counts once
    # Made up: vectors that can't be used.
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5]
    vectors = [r.tolist() for r in rows] + odd
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string")
    got = sorted(whitening.whiten(table, Scratch(spark), components=3).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in got] == list(range(600))

    x = np.floor(256 * rows).astype(int)
    fit = np.unique(x, axis=0)
    centred = x - fit.mean(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (centred @ directions / np.sqrt(values))[:, ::-1][:, :3]
    ours = np.array([r.whitened for r in got])
    assert np.allclose(np.abs(ours), np.abs(white), atol=1e-8)
    assert [r.deviation for r in got] == [sum(d) for d in ((len(fit) * x - fit.sum(0)) ** 2).tolist()]
    assert got[0].explained == pytest.approx((values / values.sum())[::-1][:3].tolist())
    assert got[0].n == len(fit) and got[0].identity_error < 1e-9


def test_components_without_variance_are_null(spark):
    schema = "vec_id long, embedding array<float>"
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0]), (2, [2.0, 2.0])], schema)
    got = whitening.whiten(flat, Scratch(spark)).collect()
    assert sorted((r.vec_id, abs(r.whitened[0]), r.whitened[1]) for r in got) == [(1, 1.0, None), (2, 1.0, None), (2, 1.0, None)]
    one = whitening.whiten(flat.limit(1), Scratch(spark)).first()
    assert one.whitened == [None, None] and one.deviation == 0 and one.identity_error is None
    assert whitening.whiten(flat.limit(0), Scratch(spark)).collect() == []
