from __future__ import annotations

import math

import numpy as np
import pytest
from tablegraph.llm import whitening


@pytest.mark.parametrize("low, high", [(0, 1), (0, 5000), (0, 1 << 40)])
def test_popcounts_give_exact_products(low, high):
    x = np.random.default_rng(1).integers(low, high, (333, 5))
    x[:, 3] = 0
    wide = x.astype(object)
    assert (whitening.cross_products(x) == wide.T @ wide).all()


def test_same_as_dense_algebra(spark):
    rng = np.random.default_rng(2)
    v = (rng.normal(size=(400, 6)) * [9, 5, 3, 2, 1, 0.5] @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).astype(np.float32)
    rows = [(i, [float(c) for c in r]) for i, r in enumerate(v)] + [(7, [float(c) for c in v[7]])]
    bad = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None] * 3), (904, [math.nan] * 6), (905, [math.inf] + [0.0] * 5)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").selectExpr("*", "1 AS n", "0 AS whitened")
    got = whitening.whiten_embeddings(df, components=4).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64) + 100_000
    n, s = len(x), x.sum(axis=0)
    e, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    e, axes, share = e[::-1][:4], axes[:, ::-1][:, :4], e[::-1][:4] / e.sum()
    expected = (x - s / n) @ axes / np.sqrt(e)
    exact = ((n * x - s) ** 2).sum(axis=1)
    assert len(got) == 4 * n
    sign = {}
    for r in got:
        k = r.component - 1
        want = expected[r.vec_id, k]
        sign.setdefault(k, 1 if r.whitened * want > 0 else -1)
        assert math.isclose(r.whitened, sign[k] * want, abs_tol=1e-7) and r.n == n and int(r.deviation) == exact[r.vec_id]
        assert math.isclose(r.explained, share[k], rel_tol=1e-9) and r.identity_error < 1e-9


def test_no_variance_and_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    got = whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (None, [1.0, 3.0])], schema)).collect()
    assert len(got) == 6 and {r.whitened for r in got if r.component == 2} == {0.0}
    same = whitening.whiten_embeddings(spark.createDataFrame([(1, [1e300, 2.0])] * 3, schema)).collect()
    assert len(same) == 6 and all(r.whitened == 0 and r.deviation == 0 for r in same)
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, None)], schema)).count() == 0
