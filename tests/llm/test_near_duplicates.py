"""Near duplicates against all pairs by brute force, and the similarity estimate against its definition."""

import random

import numpy as np
import pytest

from geolake.llm.near_duplicates import classes, drop_near_duplicates, near_duplicates, prob_min_hash
from geolake.llm.shingles import mixed


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_docs():
    """Random word lists with edited copies and one common passage, made up for the test."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randint(0, 5000)}"
    common = [word() for _ in range(30)]
    rows = []
    for k in range(150):
        base = [word() for _ in range(rng.randint(3, 200))]
        if k % 3 == 0:
            base = common + base[:10]
        rows.append(base)
        for _ in range(rng.choice([0, 0, 1, 4])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(copy)
    rng.shuffle(rows)
    return [(k, " ".join(r), "x") for k, r in enumerate(rows)]


def brute_force(rows):
    sets, root = {k: shingle_set(t) for k, t, _ in rows}, {k: k for k, _, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and (sets[a] == sets[b] or (sets[a] | sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in sets}


def test_classes_equal_brute_force(spark):
    rows = made_docs() + [(9000, None, "x"), (9001, "", "x"), (9002, " \n", "x"), (9003, "one", "x"), (9004, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(4)
    got = near_duplicates(docs).collect()
    want = brute_force(rows)
    assert {r.doc_id: r.class_id for r in got} == want and len(got) == len(rows)
    assert {r.doc_id for r in got if r.kept} == set(want.values())
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(want.values())


def test_large_group_of_variants(spark):
    # Random words, made up for the test: most variants are similar to few others of their group.
    rng = random.Random(11)
    base, rows = [f"w{k}" for k in range(150)], []
    for k in range(500):
        copy = list(base)
        for at in rng.sample(range(150), rng.choice([2, 3, 3, 4])):
            copy[at] = f"x{rng.randint(0, 10**6)}"
        rows.append((k, " ".join(copy), "x"))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, class_id string")).collect()
    assert {r.doc_id: r.class_id for r in got} == brute_force(rows)


def test_odd_rows(spark):
    rows = [(None, "no id", 1), (None, "no id", 1), (5, "no id", 1), (6, "a b c d e f", 1), (6, "a b c d e f", 1), (7, "x y", 1), (7, "other version", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.class_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(False, 5, 5, True), (False, 6, 6, True), (False, 6, 6, True), (False, 7, 7, True), (False, 7, 7, True), (True, 0, None, True), (True, 0, None, True)]
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101)], "a long, b long")
    assert {(r.node, r.root) for r in classes(chain).collect()} == {(k, 0) for k in range(1, 61)} | {(101, 100)}


def test_registers_estimate_probability_jaccard():
    ids = mixed(np.arange(60, dtype=np.uint64))
    wx, wy = np.where(np.arange(60) < 40, 1.0 + np.arange(60) % 3, 0), np.where(np.arange(60) >= 15, 1.0 + np.arange(60) % 2, 0)
    want = sum(1 / np.maximum(wx / wx[i], wy / wy[i]).sum() for i in range(60) if wx[i] and wy[i])
    x, y = np.flatnonzero(wx), np.flatnonzero(wy)
    won = prob_min_hash(np.r_[np.zeros(len(x), int), np.ones(len(y), int)], np.r_[ids[x], ids[y]], np.r_[wx[x], wy[y]], 2, 20_000)
    assert (won[0] == won[1]).mean() == pytest.approx(want, abs=0.02)
