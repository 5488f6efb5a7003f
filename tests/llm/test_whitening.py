"""Whitened components against a direct decomposition of the centred table."""

import numpy as np

from callfold.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, vector array<bigint>").repartition(4)


def whitened(spark, rows, most=99):
    vectors = table(spark, rows)
    model = whitening.learn(vectors)
    out = {r.id: r for r in whitening.whiten(vectors, model, most).collect()}
    return model, vectors, [out[i] for i in range(len(rows))]


def test_components_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    # Nearly dependent columns far from zero.
    x = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 300
    x = np.column_stack([x, x[:, 0] * 1000 + rng.normal(size=400) * 2]).astype(np.int64) + 10**9
    model, vectors, out = whitened(spark, x.tolist())
    exact = [[len(x) * int(c) - int(s) for c, s in zip(row, x.sum(axis=0), strict=True)] for row in x]
    assert [int(r.deviation) for r in out] == [sum(c * c for c in row) for row in exact]
    centred = np.array(exact) / len(x)
    left, spread, _ = np.linalg.svd(centred, full_matrices=False)
    expected = left * np.sqrt(len(x))
    got = np.array([r.whitened for r in out])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-6
    assert np.allclose(model.variances, spread**2 / len(x), rtol=1e-9)
    assert np.abs(got.T @ got / len(x) - np.eye(7)).max() < 1e-6
    assert whitening.identity_error(vectors, model, 7) < 1e-6


def test_odd_vectors(spark):
    rows = [[1, 5, 0], [3, 5, 1], [3, 5, 1], None, [], [9, 9], [2, 5, 7]]
    model, _, out = whitened(spark, rows)
    assert (model.n, len(model.variances)) == (4, 2)  # the second entry never changes
    assert [r.whitened is None for r in out] == [False, False, False, True, True, True, False]
    assert out[1].whitened == out[2].whitened
    assert np.isclose(sum(model.variances), np.var([1, 3, 3, 2]) + np.var([0, 1, 1, 7]))


def test_tables_without_spread(spark):
    for rows in ([[4, 4]] * 3, [None], []):
        model, vectors, out = whitened(spark, rows)
        assert len(model.variances) == 0 and not any(r.whitened for r in out)
        assert whitening.identity_error(vectors, model, 5) == 0


def test_fixed_point_leaves_out_vectors_with_gaps(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), ([None, 1.0],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(whitening.fixed_point("v", 64, 100).alias("x"))
    assert [r.x for r in found.collect()] == [[132, 99], None, None, None, None]
