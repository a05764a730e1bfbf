import numpy as np
import pytest

from geolake.llm import similar_vectors as module
from geolake.llm.similar_vectors import similar_vectors


def beside(v, cosine, rng):
    """A vector with this cosine to ``v``, of any length."""
    other = rng.standard_normal(len(v))
    other -= v * (other @ v) / (v @ v)
    return (cosine * v / np.linalg.norm(v) + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)) * rng.uniform(0.1, 9)


def brute_force(vectors, least=0.9):
    keys = sorted(vectors)
    x = np.array([vectors[k] for k in keys])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= least
    component = np.arange(len(keys))
    while True:
        lowest = np.where(near, component, len(keys)).min(1)
        if (lowest == component).all():
            return {k: (int(near[i].sum()) - 1, keys[component[i]]) for i, k in enumerate(keys)}
        component = lowest


def found(spark, rows, kind="vec_id long, embedding array<double>, label int"):
    made = similar_vectors(spark.createDataFrame(rows, kind).repartition(3)).collect()
    return {r.vec_id: (r.n_links, r.component_id) for r in made}, made


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 20)
    rng = np.random.default_rng(1)
    vectors = {k: rng.standard_normal(32) for k in range(100, 400)}
    vectors |= {k + 1000: beside(vectors[k], 0.97, rng) for k in range(100, 200)}
    centre = rng.standard_normal(32)
    vectors |= {k: beside(centre, rng.uniform(0.93, 1), rng) for k in range(2000, 2150)}  # partly linked with each other
    vectors |= {k: vectors[399] * 2 for k in range(3000, 3100)}
    a, b = np.eye(32)[:2]
    vectors |= {4000 + k: a * np.cos(k / 10) + b * np.sin(k / 10) for k in range(30)}  # a chain
    got, _ = found(spark, [(k, v.tolist(), 1) for k, v in vectors.items()])
    assert got == brute_force(vectors)


@pytest.mark.parametrize(("cosine", "recall"), [(0.901, 0.9), (0.95, 0.99)])
def test_single_pairs_are_found(spark, cosine, recall):
    rng = np.random.default_rng(2)
    vectors = {k: rng.standard_normal(64) for k in range(12_000)}
    vectors |= {k + 50_000: beside(vectors[k], cosine, rng) for k in range(1000)}
    got, _ = found(spark, [(k, v.tolist(), 1) for k, v in vectors.items()])
    assert sum(got[k] == (1, k) and got[k + 50_000] == (1, k) for k in range(1000)) >= recall * 1000
    assert all(got[k] == (0, k) for k in range(1000, 12_000))


def test_odd_rows_link_with_nothing(spark):
    one = [1.0, 2.0, 3.0]
    odd = [None, [], [0.0] * 3, [1.0, None, 3.0], [1.0, float("nan"), 3.0], [float("inf")] * 3, [1.0, 2.0]]
    got, made = found(spark, [(k, v, 1) for k, v in enumerate(odd)] + [(20, one, 1), (21, [1e200, 2e200, 3e200], 1), (21, one, 2), (None, one, 3)])
    assert {k: v for k, v in got.items() if k is not None and k < 10} == {k: (0, k) for k in range(len(odd))}
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in made if r.n_links) == [(0, 3, 20, False), (20, 3, 20, True), (21, 3, 20, False), (21, 3, 20, False)]
    assert found(spark, [])[1] == []
