"""The tree of conversation prefixes: how many conversations share their first turns, and what that saves.

Equal prefixes are found by hashes that grow with each turn, so a conversation is never held whole.
Nodes with the same members follow each other and form a chain. One conversation for each leaf,
given as its path of chains and sorted, puts the tree in depth-first order; any run of sorted paths is
a shard. A shard writes its part of the tree as balanced parentheses: the closing one delimits a
subtree, pairs "()" up to there are its leaves, and cumulative costs give its savings. Chains that
several shards share get the sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geolake.session import stored

#: Turns of a conversation whose prefix hashes are made in one go.
STRETCH = 1024

#: Excess values, or lower blocks, that each range minimum covers.
BLOCK = 32

#: Opening parentheses looked up at a time.
_TOGETHER = 1 << 16


def _first_below(values: np.ndarray, block: np.ndarray, after: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In each block, the first position behind ``after`` with a value below ``limit``, and whether there is one."""
    at = block[:, None] * BLOCK + np.arange(BLOCK)
    low = (at > after[:, None]) & (at < len(values)) & (values[np.minimum(at, len(values) - 1)] < limit[:, None])
    return at[np.arange(len(at)), low.argmax(1)], low.any(1)


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing position for each opening one, from the excess of opened over closed parentheses.

    That is the next position with a lower excess. Range minima of blocks, and of blocks of blocks,
    tell which ones to pass over.
    """
    levels = [excess]
    while len(levels[-1]) > BLOCK:
        last = levels[-1]
        levels.append(np.append(last, np.full(-len(last) % BLOCK, len(excess))).reshape(-1, BLOCK).min(1))
    out = []
    for since in range(0, len(opens), _TOGETHER):
        node = opens[since : since + _TOGETHER].copy()
        limit, height = excess[node], np.full(len(node), -1)
        for level, values in enumerate(levels):  # up, to the first block with a lower value
            todo = np.flatnonzero(height < 0)
            at, there = _first_below(values, node[todo] // BLOCK, node[todo], limit[todo])
            node[todo] = np.where(there, at, node[todo] // BLOCK)
            height[todo[there]] = level
        for level in range(len(levels) - 1, 0, -1):  # and down to the value itself
            todo = np.flatnonzero(height == level)
            node[todo] = _first_below(levels[level - 1], node[todo], np.full(len(todo), -1), limit[todo])[0]
            height[todo] = level - 1
        out.append(node)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def subtree_sums(lengths: np.ndarray, nodes: np.ndarray, costs: np.ndarray, eldest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(entry, leaves, cost) for each node of a shard, ``entry`` being the first one that names it.

    The shard is a list of sorted root-to-leaf paths, ``lengths`` their numbers of entries. Columns of
    ``nodes`` tell siblings apart. The cost of a node counts in the shard with its first leaf only: the
    one that first-born (``eldest``) nodes lead to.
    """
    start = np.cumsum(lengths) - lengths
    path = np.repeat(np.arange(len(lengths)), lengths)
    level = np.arange(len(path)) - start[path]
    before = np.where((path > 0) & (level < lengths[path - 1]), start[path - 1] + level, -1)
    same = (before >= 0) & (nodes == nodes[before]).all(1)
    shared = np.minimum.reduceat(np.where(same, lengths[path], level), start)
    opened = np.flatnonzero(level >= shared[path])
    younger = np.maximum.reduceat(np.where(eldest, 0, level), start)[path]
    cost = np.where(level >= younger, costs, 0)[opened]

    turns = np.column_stack([lengths - shared, lengths - np.append(shared[1:], 0)]).reshape(-1)
    steps = np.repeat(np.tile([1, -1], len(lengths)), turns)
    opens = np.flatnonzero(steps > 0)
    close = find_close(np.cumsum(steps), opens)
    pairs = np.cumsum((steps > 0) & (np.append(steps[1:], 0) < 0))
    spent = np.zeros(len(steps), np.int64)
    spent[opens] = cost
    spent = np.cumsum(spent)
    is_pair = close == opens + 1
    return opened, pairs[close] - pairs[opens] + is_pair, spent[close] - spent[opens] + cost


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (first, many, leaves, saved) from sorted rows (path), each batch a shard."""
    for batch in batches:
        if batch.num_rows:
            paths, entries = batch.column(0), batch.column(0).flatten()
            first, many, cost, eldest = (np.asarray(entries.field(name).to_numpy(zero_copy_only=False)) for name in ("first", "many", "cost", "eldest"))
            at, leaves, saved = subtree_sums(np.asarray(paths.value_lengths()).astype(np.int64), np.column_stack([first, many]), cost, eldest)
            yield pa.RecordBatch.from_pydict({"first": first[at], "many": many[at], "leaves": leaves, "saved": saved})


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) with positions from 1 in the order of turn, role and text, nulls first.

    Null roles and texts become empty; rows without a conv_id are left out. Rows are sorted over all
    tasks, so a very long conversation spreads over several. Only the number of its turns in earlier
    parts is sent to each part, at most one number for each.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).filter("conv_id IS NOT NULL")
    ordered = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if batch.num_rows:
                conv = np.asarray(batch.column(0))
                new = np.append(conv[0] != last, conv[1:] != conv[:-1])
                at = np.arange(1, len(conv) + 1)
                begin = np.maximum.accumulate(np.where(new, at - 1, -seen))
                last, seen = conv[-1], int(at[-1] - begin[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(at - begin), batch.column(2), batch.column(3), pa.array(np.full(len(conv), part))],
                    names=["conv_id", "position", "role", "text", "part"],
                )

    counted = stored(ordered.mapInArrow(count, "conv_id long, position long, role string, text string, part long"), "turns-ordered")
    parts = counted.groupBy("conv_id", "part").agg(F.count("*").alias("rows"))
    earlier = parts.withColumn("earlier", F.sum("rows").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    placed = counted.join(F.broadcast(earlier.filter("earlier > 0").drop("rows")), ["conv_id", "part"], "left")
    return placed.select("conv_id", (F.col("position") + F.coalesce("earlier", F.lit(0))).alias("position"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, bytes, before): hashes of each prefix and of the one before, and bytes before it."""
    turn = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(name) for seed, name in enumerate("ab")]
    rows = turns.select("conv_id", "position", *turn, F.octet_length("text").cast("long").alias("bytes"), F.expr(f"(position - 1) DIV {STRETCH}").alias("stretch"))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("position")
    within = rows.select("*", *[F.bit_xor(x).over(so_far).alias(f"{x}_here") for x in "ab"], F.sum("bytes").over(so_far).alias("bytes_here"))
    whole = rows.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a_past"), F.bit_xor("b").alias("b_past"), F.sum("bytes").alias("bytes_past"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    past = whole.select("conv_id", "stretch", *[F.bit_xor(f"{x}_past").over(earlier).alias(f"{x}_past") for x in "ab"], F.sum("bytes_past").over(earlier).alias("bytes_past"))
    both = within.join(past.filter("stretch > 0"), ["conv_id", "stretch"], "left")
    full = {x: F.col(f"{x}_here").bitwiseXOR(F.coalesce(f"{x}_past", F.lit(0))) for x in "ab"}
    before = F.col("bytes_here") + F.coalesce("bytes_past", F.lit(0)) - F.col("bytes")
    ups = [full[x].bitwiseXOR(F.col(x)).alias(f"up_{x}") for x in "ab"]
    return both.select("conv_id", F.col("position").alias("depth"), *[full[x].alias(x) for x in "ab"], *ups, "bytes", before.alias("before"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and where each conversation ends in it.

    ``turns`` has rows (conv_id, position, role, text), positions from 1 without gaps, as
    ``number_turns`` gives them; ``conversations`` may list more conv_ids, without turns. Each distinct
    sequence of first turns is a node, whose members are the conversations that start with it. The
    smallest member and the depth identify it.

    Nodes: ``conv_id``, ``depth`` (0: the root), ``parent_conv_id`` (root: null), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree) and ``saved`` (over the subtree, the
    bytes of each node's last text once for every member but the first). Ends: ``conv_id`` and
    ``depth`` of the node that equals all of a conversation, and its ``member``. Without conversations
    both are empty.
    """
    prefixes = stored(_prefixes(turns), "tree-prefixes")
    ids = prefixes.select("conv_id") if conversations is None else prefixes.select("conv_id").union(conversations.select("conv_id").filter("conv_id IS NOT NULL"))
    ids = stored(ids.distinct(), "tree-conversations")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("many"))
    low = root.first().conv_id

    smallest = [F.min(name).alias(name) for name in ("conv_id", "up_a", "up_b", "bytes", "before")]
    nodes = prefixes.groupBy("depth", "a", "b").agg(F.count("*").alias("many"), *smallest)
    zero = F.lit(0).cast("long")
    top = root.filter("many > 0").select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), "many", "conv_id", *[zero.alias(x) for x in ("up_a", "up_b", "bytes", "before")])
    nodes = stored(nodes.unionByName(top), "tree-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("up_conv"), F.col("many").alias("up_many"))
    nodes = stored(nodes.join(parents, ["depth", "up_a", "up_b"], "left").drop("up_a", "up_b"), "tree-nodes")

    # A chain is known by its smallest member and its number of members.
    is_top = F.expr("NOT (conv_id <=> up_conv AND many <=> up_many)")
    chains = nodes.groupBy("conv_id", "many").agg(
        F.max("depth").alias("bottom"),
        F.sum("bytes").alias("bytes"),
        F.min("before").alias("chain_before"),
        F.max(F.when(is_top, F.struct("up_conv", "up_many"))).alias("up"),
    )
    chains = stored(chains.select("conv_id", "many", "bottom", "bytes", "chain_before", "up.*"), "tree-chains")
    families = stored(chains.filter("up_conv IS NOT NULL").groupBy("up_conv", "up_many").agg(F.count("*").alias("children"), F.min("conv_id").alias("eldest")), "tree-families")
    chains = chains.join(families.drop("children"), ["up_conv", "up_many"], "left").withColumn("eldest", F.col("conv_id").eqNullSafe(F.col("eldest")) | F.col("up_conv").isNull())
    chains = stored(chains.join(families.selectExpr("up_conv AS conv_id", "up_many AS many", "children"), ["conv_id", "many"], "left"), "tree-chains")

    cost = (F.col("many") - 1) * F.col("bytes")
    tops = nodes.filter(is_top & (F.col("depth") > 0)).select("depth", "a", "b", F.col("conv_id").alias("first"), "many")
    tops = tops.join(chains.select(F.col("conv_id").alias("first"), "many", cost.alias("cost"), "eldest"), ["first", "many"])
    leaves = chains.filter("children IS NULL").select("conv_id")
    steps = prefixes.select("conv_id", "depth", "a", "b").join(leaves, "conv_id", "left_semi").join(tops, ["depth", "a", "b"])
    entry = F.struct("depth", "first", "many", "cost", "eldest")
    of_root = chains.filter("up_conv IS NULL").select(F.struct(zero.alias("depth"), F.col("conv_id").alias("first"), "many", cost.alias("cost"), F.lit(True).alias("eldest")).alias("root"))
    below = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("below"))
    paths = leaves.join(below, "conv_id", "left").join(F.broadcast(of_root)).select(F.concat(F.array("root"), F.coalesce("below", F.expr("array()"))).alias("path"))
    order = F.transform("path", lambda x: x["first"])
    paths = paths.withColumn("order", order).repartitionByRange("order").sortWithinPartitions("order").select("path")
    sums = paths.mapInArrow(_shard_sums, "first long, many long, leaves long, saved long")
    sums = sums.groupBy(F.col("first").alias("conv_id"), "many").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved_below"))

    out = nodes.join(chains.select("conv_id", "many", "bottom", "chain_before", "children").join(sums, ["conv_id", "many"]), ["conv_id", "many"])
    out = out.select(
        "conv_id",
        "depth",
        F.col("up_conv").alias("parent_conv_id"),
        F.col("many").alias("n_convs"),
        F.when(F.col("depth") < F.col("bottom"), 1).otherwise(F.coalesce("children", zero)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved_below") - (F.col("many") - 1) * (F.col("before") - F.col("chain_before"))).alias("saved"),
    )
    last = prefixes.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("member", "last.*")
    ends = last.join(nodes.select("depth", "a", "b", "conv_id"), ["depth", "a", "b"]).select("conv_id", "depth", "member")
    without = ids.join(last, F.col("conv_id") == F.col("member"), "left_anti").select(F.lit(low).cast("long").alias("conv_id"), zero.alias("depth"), F.col("conv_id").alias("member"))
    return out, ends.union(without)
