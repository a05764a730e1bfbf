"""Mixing against a plain computation of targets, and exact copies against Python's hashlib."""

import hashlib
from collections import Counter, defaultdict

import pytest

from geolake.llm.exact_duplicates import DigestIndex, drop_copies, find_copies
from geolake.llm.mixing import mix_documents, mix_sizes
from geolake.session import scratch_path


def level_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by repeated sharing of the excess."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while free and left > 1e-9:
        part, total, left = left, sum(weight[s] for s in free), 0.0
        for s in list(free):
            target[s] += part * weight[s] / total
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, "w " * (k * 7 % 50 + 1), ["a", "b", "c", "d", None][min(k % 9, 4)], "x", 1.5) for k in range(3000)]
    rows += [(5000, None, "a", None, None), (5001, "", "empty", "x", 0.0), (None, "no id here", "a", "x", 1.0), (7, "w " * 50, "h", "x", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, target double").repartition(5)


def test_targets_and_words(docs):
    got = mix_sizes(docs).collect()
    assert len(got) == docs.count()
    size = defaultdict(int)
    for r in docs.collect():
        size[r.source] += len((r.text or "").split())
    want = level_targets(size)
    sources = {(r.source_size, round(r.target, 3)) for r in got}
    assert sources == {(size[s], round(want[s], 3)) for s in size}
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[(r.source_size, round(r.target, 3))] += r.taken
    for (_, target), words in taken.items():
        assert abs(words - target) <= 50
    again = {(r.doc_id, r.taken) for r in mix_sizes(docs.repartition(2)).collect()}
    assert again == {(r.doc_id, r.taken) for r in got}


def test_mixed_rows(docs):
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert words == sum(r.taken for r in mix_sizes(docs).collect())
    assert mix_documents(docs.limit(0)).count() == mix_sizes(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def copies(spark):
    rows = [(k, f"text {k % 40}" if k % 3 else "the same", "x") for k in range(600)]
    rows += [(700, None, "x"), (701, "", "x"), (702, "The same", "x"), (None, "the same", "x"), (None, "only here", "x"), (703, "twice", "x"), (703, "twice", "x"), (1, "other text", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4)


def test_copies(copies):
    rows = copies.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    want = Counter()
    for r in rows:
        ids = groups[r.text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        want[(r.doc_id, keep, len(ids), r.doc_id == keep, hashlib.sha256((r.text or "").encode()).hexdigest())] += 1
    got = find_copies(copies)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got.collect()) == want
    left = drop_copies(copies)
    assert left.columns == copies.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter(groups.keys())
    assert find_copies(copies.limit(0)).count() == drop_copies(copies.limit(0)).count() == 0


def test_index_outlives_a_batch(spark):
    path = scratch_path(spark, "index")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (9, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(20, "b"), (21, "c"), (22, "c")], "doc_id long, text string")
    find_copies(first, index=DigestIndex(spark, path, 4))
    reopened = DigestIndex(spark, path, 4)
    got = {r.doc_id: (r.keep_id, r.kept) for r in find_copies(second, index=reopened).collect()}
    assert got == {20: (9, False), 21: (22, False), 22: (22, True)}
    assert reopened.rows().count() == 3
    plan = second.selectExpr("unhex(sha2(text, 256)) digest").join(reopened.rows().hint("merge"), "digest", "left_anti")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and text.count("Exchange") == 1
