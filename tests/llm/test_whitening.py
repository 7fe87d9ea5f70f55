"""Whitening against a plain eigendecomposition, on vectors made up here."""

import numpy as np
import pytest

from tenantflow.llm.whitening import spectral_components, squared_lengths, whiten

KIND = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 1, 1], [3, 3, 1, 1, 0], [1e9, 1, 1e-3], [0, 0], [7], list(range(64, 0, -1)), [2, 1, 0]])
def test_components_equal_a_plain_decomposition(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    a = turn * np.array(values, float) @ turn.T
    found, axes = spectral_components((a + a.T) / 2)
    assert np.allclose(found, values, atol=1e-13 * max(values))
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    assert np.abs(a @ axes - axes * found).max() <= 1e-13 * max(max(values), 1)


def test_whitened_vectors(spark):
    random = np.random.default_rng(3)
    v = (random.normal(size=(700, 12)) @ random.normal(size=(12, 12)) / 9).astype(np.float32)
    v[650:] = v[0]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("-inf")] * 12, [1.0] * 5]
    rows = [(i, x.tolist(), "a") for i, x in enumerate(v)] + [(900, [0.0] * 12, None), (3, v[3].tolist(), "a")]
    found = whiten(spark.createDataFrame(rows + [(1000 + i, x, "a") for i, x in enumerate(odd)], KIND)).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = {}
    for r, z, d in zip(rows, (x - total / n) @ axes / np.sqrt(values), ((n * x - total) ** 2).sum(axis=1)):
        expected.setdefault(r[0], (z, d))
    assert sorted(r.vec_id for r in found) == sorted(r[0] for r in rows)
    signs = np.sign([c.whitened for c in found[0].whitened]) * np.sign(expected[found[0].vec_id][0])
    for r in found:
        z, d = expected[r.vec_id]
        assert (r.n, r.deviation) == (n, d) and r.identity_error < 1e-9
        assert np.allclose([c.whitened for c in r.whitened], z * signs, atol=1e-8)
        assert np.allclose([c.explained for c in r.whitened], values / np.trace(np.cov(x.T, bias=True)))


def test_few_directions_and_no_vectors(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], "") for i in range(5)]
    found = whiten(spark.createDataFrame(rows, KIND)).collect()
    assert len(found) == 5 and all(len(r.whitened) == 1 for r in found)
    assert [r.whitened for r in whiten(spark.createDataFrame(rows[:1], KIND)).collect()] == [[]]
    assert whiten(spark.createDataFrame([], KIND)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, "")], KIND)).count() == 0


def test_sums_of_squares_beyond_a_long():
    assert squared_lengths(np.array([[1 << 40, 3], [2, 3]])) == [None, 13]
