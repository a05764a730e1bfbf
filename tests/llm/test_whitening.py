import numpy as np
import pytest

from geolake.llm.whitening import polar_factor, top_components, whiten


def random_symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


def test_polar_factor_is_the_sign_of_a_symmetric_matrix():
    a = random_symmetric([5.0, 2.0, 1e-9, -1e-7, -3.0])
    value, vector = np.linalg.eigh(a)
    assert np.allclose(polar_factor(a), vector @ np.diag(np.sign(value)) @ vector.T, atol=1e-6)


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(0.1, 9, 64),
        np.geomspace(1e-9, 1e6, 30),
        [3.0, 3.0, 3.0, 1.0, 1.0, 0.0],
        [2.0, 2.0, 2.0],
        [1.0 + 1e-7, 1.0, 0.5],
        [0.0, 0.0],
        [4.0],
    ],
)
def test_components_equal_a_plain_eigenvalue_solver(values):
    a = random_symmetric(values)
    found, axes = top_components(a, 16)
    assert np.allclose(found, np.sort(values)[::-1][:16], atol=1e-13 * max(values) * len(values))
    assert np.allclose(a @ axes, axes * found, atol=1e-12 * max(max(values), 1e-300) * len(values))
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)


def brute_force(vectors, wanted=16):
    x = {k: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) + 1_000_000 for k, v in vectors.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    value, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    value, axes = value[::-1][:wanted], axes[:, ::-1][:, :wanted]
    return {
        k: (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums, strict=True)), (v - sums / n) @ axes / np.sqrt(value), value / np.trace(np.cov(fit.T, bias=True)))
        for k, v in x.items()
    }


def test_rows_equal_a_brute_force_version(spark):
    rng = np.random.default_rng(3)
    good = {k: (rng.standard_normal(20) * np.linspace(0.2, 2, 20)).tolist() for k in range(300)}
    good |= {k: good[0] for k in range(300, 420)}  # a hot vector counts once
    odd = [(900, None), (901, []), (902, [None] * 20), (903, [float("nan")] * 20), (904, [float("inf")] + [0.0] * 19), (905, [1.0])]
    rows = [(k, v, "x") for k, v in [*good.items(), *odd]]
    made = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(5)).collect()
    wanted = brute_force(good)
    assert sorted((r.vec_id, r.component) for r in made) == [(k, c) for k in sorted(good) for c in range(1, 17)]
    signs = {r.component: np.sign(r.whitened * wanted[0][2][r.component - 1]) for r in made if r.vec_id == 0}
    for r in made:
        n, deviation, whitened, explained = wanted[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation)
        assert r.whitened * signs[r.component] == pytest.approx(whitened[r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9


def test_tables_without_variance_have_no_components(spark):
    kind = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [3.0, 2.0])], kind)).collect()
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 9), r.deviation) for r in line) == [(0, 1, 1.0, 128**2), (1, 1, 1.0, 128**2)]


def test_deviation_beyond_a_long_is_null(spark):
    made = whiten(spark.createDataFrame([(1, [1e9]), (2, [-1e9]), (3, [0.0])], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.deviation for r in made} == {1: None, 2: None, 3: 0}
