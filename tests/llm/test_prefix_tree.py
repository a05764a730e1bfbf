import numpy as np
import pytest

from geolake.llm import prefix_tree as module
from geolake.llm.prefix_tree import find_close, number_turns, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, position string"


@pytest.mark.parametrize("seed", range(6))
def test_closing_positions_equal_a_stack(seed):
    rng, steps, stack, wanted = np.random.default_rng(seed), [], [], {}
    for at in range(5000):
        if not stack or rng.random() < (0.5, 0.9, 0.1)[seed % 3]:
            stack.append(at)
            steps.append(1)
        else:
            wanted[stack.pop()] = at
            steps.append(-1)
    for _ in range(len(stack)):
        wanted[stack.pop()] = len(steps)
        steps.append(-1)
    opens = np.flatnonzero(np.array(steps) > 0)
    assert find_close(np.cumsum(steps), opens).tolist() == [wanted[i] for i in opens]


def tree(spark, conversations):
    """Nodes by (conv_id, depth) and ends of conversations given as lists of made-up texts."""
    rows = [(c, k, "user", text, "x") for c, texts in conversations.items() for k, text in enumerate(texts)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_tree(number_turns(spark.createDataFrame(rows, TURNS).repartition(4)), ids)
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes.collect()}, sorted(tuple(r) for r in ends.collect())


def brute_force(conversations):
    members = {}
    for c, texts in conversations.items():
        for d in range(len(texts) + 1):
            members.setdefault(tuple(texts[:d]), []).append(c)
    children, sums = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children.setdefault(node[:-1], []).append(node)
        below = [sums[x] for x in children.get(node, [])]
        cost = (len(members[node]) - 1) * len(node[-1].encode()) if node else 0
        sums[node] = (sum(x[0] for x in below) or 1, cost + sum(x[1] for x in below))
    nodes = {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), *sums[n]) for n, m in members.items()}
    return nodes, sorted((min(members[tuple(t)]), len(t), c) for c, t in conversations.items())


def test_shared_hot_and_long_conversations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "STRETCH", 16)
    rng = np.random.default_rng(5)
    made = {c: [f"é{x}" for x in rng.integers(0, 3, rng.integers(0, 6))] for c in range(300)}
    made |= {c: ["hello", "there"] for c in range(500, 700)}  # copies
    made |= {c: ["hello", *(str(k) for k in range(c - 700)), "end"] for c in range(700, 760)}  # one splits off at each turn
    made |= {c: [""] * 100 for c in (800, 801)}
    assert tree(spark, made) == brute_force(made)


def test_without_turns(spark):
    assert tree(spark, {}) == ({}, [])
    assert tree(spark, {4: [], 7: []}) == ({(4, 0): (None, 2, 0, 1, 0)}, [(4, 0, 4), (4, 0, 7)])


def test_turns_are_computed_for_prefixes_only(spark):
    made = spark.createDataFrame([(c, k, "user", f"made up {k % c}") for c in (1, 2, 3) for k in range(1, 11)], "conv_id long, position long, role string, text string")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    nodes, ends = prefix_tree(made.mapInArrow(counted, made.schema))
    assert nodes.count() > 0
    assert ends.count() > 0
    assert seen.value <= 2 * made.count()  # for hashes of single turns and of whole stretches


def test_turns_are_numbered_in_order_over_all_tasks(spark):
    rows = [(1, k, "user", f"t{k}", "x") for k in range(500)] + [(2, None, None, None, "x"), (2, None, "a", "b", "x"), (2, 5, "a", None, "x"), (2, 5, "a", None, "x"), (None, 1, "a", "b", "x")]
    made = number_turns(spark.createDataFrame(rows, TURNS).repartition(7)).collect()
    by = {(r.conv_id, r.position): (r.role, r.text) for r in made}
    assert len(made) == 504
    assert [by[1, k + 1] for k in range(500)] == [("user", f"t{k}") for k in range(500)]
    assert [by[2, k] for k in range(1, 5)] == [("", ""), ("a", "b"), ("a", ""), ("a", "")]
