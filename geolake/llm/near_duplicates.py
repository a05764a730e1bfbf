"""Near-duplicate documents by probability min-hashing of weighted word shingles.

Each shingle sends out random arrivals at a rate that is its weight; every register keeps the
shingle that arrives first, so two texts agree in a register with their probability Jaccard
similarity. A shingle stops as soon as its next arrival comes later than the last register needs.
Registers are joined into bands, texts that share a band are compared by their whole shingle sets
unless others already link them, and links become classes. In groups of many variants, texts are
described by their differences from what most of the group holds, which shows who can be alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.shingles import mixed, runs, shingles, uniform
from geolake.llm.workers import release_memory
from geolake.session import stored

#: Texts that agree in 0.8 of all shingles share none of 32 bands of 6 registers once in 17,000 cases.
BANDS, BAND_REGISTERS = 32, 6

#: Texts of one large group are spread over so many tasks when something of their group is joined to them.
_GROUP_PARTS = 64

#: Allows for rounding where numbers of shingles are compared with fractions of them.
_ROUNDING = 1e-9

#: Texts are signed together until they have about so many shingles.
_SIGNED_TOGETHER = 150_000


def prob_min_hash(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The winning shingle of each register, a row per text; 0 in texts without shingles."""
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    alone = np.bincount(doc, minlength=texts)[doc] == 1
    winner.reshape(texts, registers)[doc[alone]] = shingle[alone][:, None]
    doc, shingle, weight = doc[~alone], shingle[~alone], weight[~alone]
    time, step = np.zeros(len(doc)), 0
    while len(doc):
        time = time - np.log(uniform(mixed(shingle, 2 * step))) / weight
        slot = doc * registers + (mixed(shingle, 2 * step + 1) % np.uint64(registers)).astype(np.int64)
        near = np.flatnonzero(time < first[slot])
        np.minimum.at(first, slot[near], time[near])
        won = near[first[slot[near]] == time[near]]
        winner[slot[won]] = shingle[won]
        going = time < first.reshape(texts, registers).max(1)[doc]
        doc, shingle, weight, time, step = doc[going], shingle[going], weight[going], time[going], step + 1
    return winner.reshape(texts, registers)


def _distinct(doc: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, times) without repeats, in order of texts."""
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    at = np.flatnonzero(new)
    return doc[at], found[at], np.diff(np.append(at, len(doc)))


def _signatures(size: int):
    """Rows (key, set_a, set_b, n, bands) from rows (key, text)."""

    def signed(keys: pa.Array, parts: list, texts: int) -> pa.RecordBatch:
        doc, found, times = (np.concatenate(x) for x in zip(*parts, strict=True))
        bounds = np.searchsorted(doc, np.arange(texts + 1))
        sums = []
        for seed in (1001, 1002):
            total = np.zeros(len(doc) + 1, np.uint64)
            np.cumsum(mixed(found, seed), out=total[1:])
            sums.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
        won = prob_min_hash(doc, found, 1 + np.log(times), texts, BANDS * BAND_REGISTERS).reshape(texts, BANDS, BAND_REGISTERS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (texts, BANDS))
        for k in range(BAND_REGISTERS):
            bands = mixed(bands ^ won[:, :, k], k)
        n = np.diff(bounds)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(0, texts * BANDS + 1, BANDS, dtype=np.int32)), pa.array(bands.reshape(-1).view(np.int64)))
        return pa.RecordBatch.from_arrays([keys, *sums, pa.array(n), bands], names=["key", "set_a", "set_b", "n", "bands"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, since, many = [], 0, 0
            for at, words in runs(batch.column(1)):
                doc, _, found = shingles(words, size)
                parts.append(_distinct(doc + at - since, found))
                many += len(doc)
                if many > _SIGNED_TOGETHER or at + words.texts == batch.num_rows:
                    texts = at + words.texts - since
                    yield signed(batch.column(0).slice(since, texts), parts, texts)
                    parts, since, many = [], at + words.texts, 0
        release_memory()

    return sign


def _shingle_sets(size: int):
    """Rows (key, shingles) from rows (key, text)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in runs(batch.column(1)):
                doc, _, found = shingles(words, size)
                doc, found, _ = _distinct(doc, found)
                bounds = np.searchsorted(doc, np.arange(words.texts + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, words.texts), lists], names=["key", "shingles"])
        release_memory()

    return sets


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets have at least the wanted Jaccard similarity."""
    both = pairs.join(sets.selectExpr("key AS a", "shingles AS sa"), "a").join(sets.selectExpr("key AS b", "shingles AS sb"), "b")
    shared = both.select("a", "b", (F.size("sa") + F.size("sb")).alias("total"), F.size(F.array_intersect("sa", "sb")).alias("shared"))
    return stored(shared.filter(F.col("shared") >= least * (F.col("total") - F.col("shared"))).select("a", "b").distinct(), "near-links")


def _drawn(rows: DataFrame) -> DataFrame:
    """(band, node, n, b, b_n): every text of a bucket beside one ``b`` of them, drawn anew in every band."""
    turn = F.struct(F.xxhash64("node", "band").alias("turn"), "node", "n")
    drawn = rows.groupBy("band").agg(F.min(turn).alias("drawn"), F.count("*").alias("many")).filter("many > 1")
    rows = rows.join(drawn, "band").filter("node <> drawn.node")
    return stored(rows.select("band", "node", "n", F.col("drawn.node").alias("b"), F.col("drawn.n").alias("b_n")), "near-buckets")


def _links(nodes: DataFrame, docs: DataFrame, kind: str, size: int, least: float) -> DataFrame:
    """Pairs (a, b) of similar texts that connect all similar texts that share a band.

    In each band's bucket all texts are compared with a drawn one, which links most of them. Where a
    bucket still holds several classes, the differences of its texts lead to the other links.
    """
    rows = _drawn(nodes.select("node", "n", F.explode("bands").alias("band")))
    wanted = stored(rows.selectExpr("node AS key").union(rows.selectExpr("b AS key")).distinct(), "near-wanted")
    sets = stored(docs.join(wanted, "key", "left_semi").mapInArrow(_shingle_sets(size), f"key {kind}, shingles array<long>"), "near-sets")
    links = _alike(_near_in_size(rows, least), sets, least)
    differences = _differences(sets, _groups(rows, wanted, links), least)
    return links.union(_central_links(differences)).union(_differing_links(differences, least))


def _near_in_size(rows: DataFrame, least: float) -> DataFrame:
    """Different pairs (a, b) whose numbers of shingles allow the wanted similarity."""
    return rows.filter(F.least("n", "b_n") >= least * F.greatest("n", "b_n")).selectExpr("node AS a", "b").distinct()


def _groups(rows: DataFrame, wanted: DataFrame, links: DataFrame) -> DataFrame:
    """(key, root, group, part, members) of texts whose buckets hold several classes.

    Texts of one bucket are in one group, and ``root`` is their class so far.
    """
    roots = classes(links)
    mine, drawn = roots.withColumnRenamed("root", "root_a"), roots.selectExpr("node AS b", "root AS root_b")
    apart = rows.select("node", "b").distinct().join(mine, "node", "left").join(drawn, "b", "left")
    apart = apart.filter(F.coalesce("root_a", "node") != F.coalesce("root_b", "b")).selectExpr("node AS a", "b")
    groups = classes(links.union(apart))
    texts = wanted.join(roots.withColumnRenamed("node", "key"), "key", "left").join(groups.selectExpr("node AS key", "root AS group"), "key", "left")
    part = F.pmod(F.xxhash64("key"), F.lit(_GROUP_PARTS)).alias("part")
    texts = stored(texts.select("key", F.coalesce("root", "key").alias("root"), F.coalesce("group", "key").alias("group"), part), "near-members")
    several = texts.groupBy("group").agg(F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    return stored(_beside_group(texts, several.select("group", "members")), "near-groups")


def _beside_group(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts with the row of their group, which is copied so that a large group need not lie in one task."""
    return texts.join(texts.select("group", "part").distinct().join(groups, "group"), ["group", "part"])


def _differences(sets: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Every grouped text as ``diff``, its differences from the core: the shingles that half of its group holds.

    Two texts differ in as many shingles as their ``diff`` sets do. They are similar if that is at most
    a share of both sizes. ``slack`` is what a text's own differences exceed its part of that by, so
    similar texts have at least (slack + slack) / 2 differences in common. ``center`` is the text of the
    group with the least slack, and ``central`` texts are similar to it whatever they share.
    """
    share = (1 - least) / (1 + least)
    texts = sets.join(groups, "key")
    times = texts.select("group", "members", F.explode("shingles").alias("shingle")).groupBy("group", "members", "shingle").agg(F.count("*").alias("times"))
    core = times.groupBy("group").agg(F.collect_list(F.when(F.expr("2 * times >= members"), F.col("shingle"))).alias("core"))
    diff = F.concat(F.array_except("shingles", "core"), F.array_except("core", "shingles"))
    texts = _beside_group(texts, core).select("key", "root", "group", "part", F.size("shingles").alias("n"), F.size("core").alias("core_n"), diff.alias("diff"))
    texts = stored(texts.withColumn("slack", F.size("diff") - share * F.col("n")), "near-differences")
    center = texts.groupBy("group").agg(F.min(F.struct("slack", "key")).alias("center"))
    texts = _beside_group(texts, center).withColumn("central", F.col("slack") + F.col("center.slack") <= _ROUNDING)
    # No partner has less slack than the center, nor than a text of the nearest size to the core that is still similar.
    nearest = F.greatest(least * F.col("n"), F.least(F.col("n") / least, F.col("core_n")))
    partner = F.greatest(F.abs(nearest - F.col("core_n")) - share * nearest, F.when(F.col("central"), -F.col("center.slack")).otherwise(F.col("center.slack")))
    needed = F.greatest(F.lit(1), F.ceil((F.col("slack") + partner) / 2 - _ROUNDING)).cast("int")
    return stored(texts.select("key", "root", "group", "n", "diff", "slack", "central", F.col("center.key").alias("center"), needed.alias("needed")), "near-slack")


def _central_links(texts: DataFrame) -> DataFrame:
    """Links (a, b) that need no comparison: the texts have too few differences to be unlike."""
    return texts.filter("central AND key <> center").selectExpr("key AS a", "center AS b")


def _differing_links(texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between texts of one group that are in no common class yet.

    With differences in a common order, two texts that must share k of them meet before the last k - 1
    of each. Rare ones come first, and where they meet, enough must be left on both sides.
    """
    about = ["key", "root", "group", "n", "slack", "central", "needed"]
    each = texts.select(*about, F.explode("diff").alias("shingle"))
    often = each.groupBy("group", "shingle").agg(F.count("*").alias("times")).filter("times > 1")
    found = each.join(often, ["group", "shingle"]).groupBy(*about).agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("found"))
    found = found.withColumn("many", F.size("found")).filter("many >= needed")
    first = found.select(*about, "many", F.posexplode(F.expr("slice(found, 1, many - needed + 1)")).alias("place", "one"))
    first = stored(first.select("key", "root", "group", "n", "slack", "central", F.col("one.shingle").alias("shingle"), F.expr("many - place").alias("left")), "near-first")
    other = first.select("group", "shingle", *(F.col(c).alias(f"b_{c}") for c in ("key", "root", "n", "slack", "central", "left")))
    able = (
        F.expr("key < b_key AND root <> b_root AND NOT (central AND b_central)")
        & (F.least("n", "b_n") >= least * F.greatest("n", "b_n") - _ROUNDING)
        & (2 * F.least("left", "b_left") >= F.col("slack") + F.col("b_slack") - _ROUNDING)
    )
    pairs = stored(first.join(other, ["group", "shingle"]).filter(able).selectExpr("key AS a", "b_key AS b").distinct(), "near-pairs")
    both = pairs.join(texts.selectExpr("key AS a", "diff AS da", "slack AS sa"), "a").join(texts.selectExpr("key AS b", "diff AS db", "slack AS sb"), "b")
    alike = 2 * F.size(F.array_intersect("da", "db")) >= F.col("sa") + F.col("sb") - _ROUNDING
    return stored(both.filter(alike).select("a", "b").distinct(), "near-links")


def classes(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: the smallest node of its connected component.

    Large-star and small-star steps hang nodes on ever smaller neighbours; the number of steps grows
    with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "near-edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.selectExpr("u AS node", "v AS root")
        state = now
        around = edges.union(edges.select("v", "u")).groupBy("u").agg(F.min("v").alias("m"))
        large = edges.join(around.withColumnRenamed("u", "v"), "v").select("u", F.least("v", "m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(lowest).distinct(), "near-edges")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, least: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: the key, ``class_id`` and ``kept``.

    Texts belong together when they share at least ``least`` of their different shingles of ``size``
    words, directly or through others; ``class_id`` is the smallest key of the class, and that
    document stays. Texts of fewer words are one shingle; null, empty and blank texts are alike.
    Rows that repeat a key are versions of one document. Rows without a key are never linked: they
    have no class and stay. Other columns are not carried, and an empty table gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = stored(docs.mapInArrow(_signatures(size), f"key {kind}, set_a long, set_b long, n long, bands array<long>"), "near-signatures")
    # Equal shingle sets, such as exact copies, are one node from here on.
    same = stored(signed.filter("key IS NOT NULL").groupBy("set_a", "set_b").agg(F.min("key").alias("node")), "near-same")
    nodes = signed.join(same.withColumnRenamed("node", "key"), ["set_a", "set_b", "key"], "left_semi").select(F.col("key").alias("node"), "n", "bands")
    roots = classes(_links(nodes, docs, kind, size, least).union(_versions(signed, same)))
    placed = signed.select("key", "set_a", "set_b").join(same, ["set_a", "set_b"], "left").join(roots, "node", "left")
    class_id = F.when(F.col("key").isNotNull(), F.coalesce("root", "node"))
    return placed.select(F.col("key").alias(key), class_id.alias("class_id")).withColumn("kept", F.col("class_id").isNull() | (F.col(key) == F.col("class_id")))


def _versions(signed: DataFrame, same: DataFrame) -> DataFrame:
    """Links between the nodes of keys that stand in several rows with different texts."""
    several = signed.filter("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("rows")).filter("rows > 1").select("key")
    nodes = signed.join(several, "key").join(same, ["set_a", "set_b"]).select("key", "node")
    lowest = nodes.groupBy("key").agg(F.min("node").alias("b"))
    return nodes.join(lowest, "key").filter("node <> b").selectExpr("node AS a", "b")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class and the same columns."""
    dropped = stored(near_duplicates(docs, key, text).filter("not kept").select(F.col(key).alias("_dropped")).distinct(), "near-dropped")
    return docs.join(dropped, F.col(key) == F.col("_dropped"), "left_anti").select(*docs.columns)
