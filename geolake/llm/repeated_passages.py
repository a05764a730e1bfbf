"""Passages that documents share with others, found through compact windows.

Every 5-word shingle of a text gets a random rank. Over a text, the ranks form a Cartesian tree: a
node spans the widest stretch in which its shingle ranks first. All passages inside that stretch
that hold the shingle share one signature, so a text needs one compact window for each node that
spans a passage's length: about two per length, whatever the number of passages. Windows of
different documents with equal signatures are joined, their intervals merged over several rankings,
and the texts compared there: first with the lowest key, then those unlike it with all the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.shingles import RUN_BYTES, mixed, runs, shingles
from geolake.session import stored

#: Independent rankings; one that meets in two similar passages is enough to compare them.
RANKINGS = 3

#: Shingles are counted in so many groups to tell which ones very many documents hold.
_GROUPS = 1 << 22

#: Share of documents from which a group of shingles counts as common.
_COMMON_SHARE = 0.002

#: Common shingles in a row from which they are a passage of their own and keep their ranks.
_PASSAGE_RUN = 15

_TOP = np.uint64(1 << 63)


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Groups of shingles that stand in many documents, counted over all of them.

    Where few of them follow each other they rank behind all others, so a common line inside a
    passage does not become its signature.
    Only groups with the wanted share of a task's documents leave the task: a bounded number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = np.zeros(_GROUPS, np.int32), 0
        for batch in batches:
            total += batch.num_rows
            for _, words in runs(batch.column(0)):
                found = shingles(words, size)[2]
                np.add.at(table, (found % np.uint64(_GROUPS)).astype(np.int64), 1)
        often = np.flatnonzero(table >= max(20, total * _COMMON_SHARE))
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(table[often].astype(np.int64))], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    least = max(20, docs.count() * _COMMON_SHARE)
    found = rows.filter(F.col("n") >= least).select("bucket").toPandas()["bucket"]
    return np.sort(found.to_numpy(np.int64))


def compact_windows(doc: np.ndarray, rank: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first place, last place, rank) of every tree node that spans ``length`` places or more.

    A node spans that much if its rank is the lowest of some stretch of ``length`` places. Those
    stretches start side by side, so equal sliding minima in a row are one node. The places go from
    the first start to the last end: the node's span as far as such stretches hold its shingle.
    """
    if len(rank) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low, width = rank, 1
    while 2 * width <= length:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < length:
        low = np.minimum(low[: len(rank) - length + 1], low[length - width :])
    inside = np.flatnonzero(doc[: len(low)] == doc[length - 1 :])
    if not len(inside):
        return inside, inside, np.zeros(0, np.uint64)
    low, text = low[inside], doc[inside]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return inside[at], inside[np.append(at[1:], len(low)) - 1] + length - 1, low[at]


def _windows(size: int, length: int, common: np.ndarray):
    """Rows (key, signature, from_word, to_word) from rows (key, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in runs(batch.column(1)):
                doc, first, found = shingles(words, size)
                if not len(doc):
                    continue
                begin = np.searchsorted(words.doc, np.arange(words.texts))
                last = _common_lines(doc, found, common)
                for k in range(RANKINGS):
                    left, right, rank = compact_windows(doc, (mixed(found, 50 + k) >> np.uint64(1)) | last, length)
                    text = doc[left]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(at + text)), pa.array(mixed(rank, k).view(np.int64)),
                            pa.array((first[left] - begin[text]).astype(np.int32)), pa.array((first[right] - begin[text] + size).astype(np.int32)),
                        ],
                        names=["key", "signature", "from_word", "to_word"],
                    )

    return find


def _common_lines(doc: np.ndarray, found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The highest bit for common shingles of which fewer than a passage follow each other."""
    if not len(common):
        return np.zeros(len(found), np.uint64)
    group = (found % np.uint64(_GROUPS)).astype(np.int64)
    often = common[np.minimum(np.searchsorted(common, group), len(common) - 1)] == group
    new = np.ones(len(found), bool)
    new[1:] = (often[1:] != often[:-1]) | (doc[1:] != doc[:-1])
    run = np.cumsum(new) - 1
    return np.where(often & (np.bincount(run)[run] < _PASSAGE_RUN), _TOP, np.uint64(0))


def _stretches(hit: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Stretches (from, to) of places where about ``least`` of them are hits, starting and ending with one.

    A miss near the start or end would cut a stretch there. So each goes on over misses as long as
    it has the share of hits that two equally long passages of similarity ``least`` have.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    found = _one_way(edges, least)
    if len(edges) <= 2:
        return found
    first, last, dense = edges[::2], edges[1::2], 2 * least / (1 + least)
    balance, out = np.concatenate([[0], np.cumsum(hit - dense)]), []
    for a, b in found:
        b = max(b, int(last[(last > a) & (balance[last] >= balance[a])].max(initial=b)))
        a = min(a, int(first[(first < b) & (balance[first] <= balance[b])].min(initial=a)))
        if not out or b > out[-1][1]:
            out.append((a, b))
    return out


def _one_way(edges: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Stretches between the edges of runs of hits: a running balance gains by hits and loses by misses.

    A stretch ends where the balance was highest.
    """
    loss, out, balance, top, begin, end, before = least / (1 - least), [], 0.0, 0.0, 0, 0, 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if balance > 0:
            balance -= loss * (a - before)
            if balance <= 0:
                out.append((begin, end))
        if balance <= 0:
            balance, top, begin = 0.0, 0.0, a
        balance, before = balance + b - a, b
        if balance >= top:
            top, end = balance, b
    return [*out, (begin, end)] if balance > 0 else out


def shared_passages(a: np.ndarray, b: np.ndarray, length: int, least: float) -> list[tuple[int, int, int, int, float]]:
    """(from, to) in ``a`` and in ``b`` and the similarity of passages of ``length`` shingles or more.

    Passages side by side in one text may stand apart in the other. So the stretches of both are cut
    back to what they share until they are alike or nothing more falls away. Where a passage stands
    several times in both texts, each of its places is in some row, but not each pair of places.
    """
    out, ends, todo = [], set(), [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = whole = todo.pop()
        for x0, x1 in _stretches(np.isin(a[a0:a1], b[b0:b1]), least):
            if x1 - x0 < length:
                continue
            x0, x1 = a0 + x0, a0 + x1
            part = np.unique(a[x0:x1])
            others = [(b0 + y0, b0 + y1) for y0, y1 in _stretches(np.isin(b[b0:b1], part), least) if y1 - y0 >= least * length]
            for y0, y1 in others:
                if (x0, x1) in ends and (y0, y1, "b") in ends:
                    continue
                other = np.unique(b[y0:y1])
                both = len(np.intersect1d(part, other, assume_unique=True))
                alike = both / (len(part) + len(other) - both)
                if alike >= least and (len(others) == 1 or both >= least * len(part)):
                    out.append((x0, x1, y0, y1, alike))
                    ends |= {(x0, x1), (y0, y1, "b")}
                elif (x0, x1, y0, y1) != whole:
                    todo.append((x0, x1, y0, y1))
    return sorted(out)


def _parts(margin: int, label: str = "other"):
    """Rows (key, label, a0, a): the words of a text near labelled windows, from rows (key, text, near).

    A window ends at any lower rank, so a passage may reach beyond it by ``margin`` words on both sides.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            row = np.repeat(np.arange(batch.num_rows), near.value_lengths().to_numpy())
            other, a0, a1 = near.flatten().flatten()
            for at, run in runs(batch.column("text")):
                here = np.arange(*np.searchsorted(row, [at, at + run.texts]))
                begin = np.searchsorted(run.doc, np.arange(run.texts + 1))
                text = row[here] - at
                first = np.maximum(a0.to_numpy()[here] - margin, 0)
                last = np.minimum(begin[text] + a1.to_numpy()[here] + margin, begin[text + 1])
                start, end = run.start[begin[text] + first], run.end[last - 1]
                for some in np.split(np.arange(len(here)), np.flatnonzero(np.diff(np.cumsum(end - start) // RUN_BYTES)) + 1):
                    words = [run.data[x:y].tobytes() for x, y in zip(start[some], end[some], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array(row[here[some]])), other.take(pa.array(here[some])), pa.array(first[some].astype(np.int32)), pa.array(words, pa.string())],
                        names=["key", label, "a0", "a"],
                    )

    return cut


def _shingles_of(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The shingles of each text, in order."""
    out = []
    for _, run in runs(texts):
        doc, _, found = shingles(run, size)
        out += np.split(found, np.searchsorted(doc, np.arange(1, run.texts)))
    return out


def _alike_windows(size: int, length: int, least: float):
    """Rows (key, other, a0, a1): windows of one signature with a passage in common.

    At least one of the two is not ``covered`` by the lowest key of the signature. Two windows are
    left out only if one partner covers both, so all that their passages share is linked through it.
    """

    def match(windows: pa.Table) -> pa.Table:
        windows = windows.take(pc.sort_indices(windows["key"]))
        key = windows["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(windows["covered"].to_numpy(), kind="stable")
        windows, key = windows.take(pa.array(order)), key[order]
        found = _shingles_of(windows["a"], size)
        many = np.array([len(x) for x in found])
        text = np.repeat(np.arange(len(found)), many)
        ids = np.unique(np.concatenate(found), return_inverse=True)[1]
        begin = np.cumsum(many) - many
        held, pairs = np.zeros(len(ids), bool), []
        partners: list[list[np.ndarray]] = [[] for _ in found]  # of each window: what its partners cover, too
        for k in range(min(int((~windows["covered"].to_numpy()).sum()), len(found) - 1)):
            mine = ids[begin[k] : begin[k] + many[k]]
            held[mine] = True
            # A passage starts with ``length`` places of which the wanted share are hits: few windows have such a stretch.
            hits = np.concatenate([[0], np.cumsum(held[ids[begin[k + 1] :]], dtype=np.int32)])
            held[mine] = False
            some = np.flatnonzero(hits[length:] - hits[:-length] >= least * length) + begin[k + 1]
            near = np.zeros(len(found), bool)
            near[text[some[text[some] == text[some + length - 1]]]] = True
            near[key == key[k]] = False
            for others in partners[k]:
                near[others] = False
            both = []
            for j in np.flatnonzero(near).tolist():
                shared = shared_passages(found[j], found[k], length, least)
                if shared:
                    pairs.append((j, k) if key[j] > key[k] else (k, j))
                    if any(x <= many[j] - length and y >= length for x, y, *_ in shared) and any(x <= many[k] - length and y >= length for _, _, x, y, _ in shared):
                        both.append(j)
            members = np.array(both, np.int64)
            for j in both:
                partners[j].append(members)
        a, b = (pa.array([p[side] for p in pairs], pa.int64()) for side in (0, 1))
        return pa.table([windows["key"].take(a), windows["key"].take(b), windows["a0"].take(a), windows["a1"].take(a)], names=["key", "other", "a0", "a1"])

    return match


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 50, size: int = 5, least: float = 0.8) -> DataFrame:
    """One row per passage of a document that also stands, alike, in another one.

    Columns: the key, ``from_word`` and ``to_word`` (exclusive), ``other_id`` with ``other_from`` and
    ``other_to``, and ``similarity``, the share of common 5-word shingles, at least ``least``. Passages
    have ``words`` words or more. Every document that shares a signature is compared with the one of
    lowest key that has it; those unlike it there are compared with all others that have it, unless a
    third one is like both. Each found pair is returned from both sides. Repeats inside one document don't count. Null, empty and shorter texts
    and rows without a key have no rows here; repeated rows count once; other columns are not carried.
    """
    length = words - size + 1
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    windows = docs.mapInArrow(_windows(size, length, common_shingles(docs, size)), f"key {kind}, signature long, from_word int, to_word int")
    windows = stored(windows, "compact-windows")
    texts = docs.dropDuplicates(["key"]) if docs.groupBy("key").count().filter("count > 1").limit(1).count() else docs
    lowest = windows.join(_several(windows), "signature").filter("key <> other")
    found = _compared(lowest.selectExpr("key", "other", "from_word AS a0", "to_word AS a1"), texts, kind, words, size, least)
    # All passages of a window have the words from to_word - words to from_word + words in common.
    covered = F.expr(f"w.key = f.key AND w.other = f.other AND f.a0 <= w.to_word - {words} AND f.a1 >= w.from_word + {words}")
    left = stored(lowest.alias("w").join(found.alias("f"), covered, "left_anti").select("key", "signature", "from_word", "to_word"), "windows-left")
    # What the lowest key does not cover may still be alike with what it covers, so both go on.
    rest = lowest.select(left.columns).join(left.select("signature").distinct(), "signature", "left_semi").select(left.columns)
    rest = rest.withColumn("covered", F.lit(True)).union(left.withColumn("covered", F.lit(False))).groupBy(left.columns).agg(F.min("covered").alias("covered"))
    rest = stored(rest, "windows-compared")
    rest = rest.join(_several(rest), "signature", "left_semi")
    near = rest.groupBy("key").agg(F.collect_list(F.struct(F.struct("signature", "covered"), "from_word", "to_word")).alias("near"))
    parts = _near_parts(near, texts, 0, f"key {kind}, window struct<signature:long,covered:boolean>, a0 int, a string")
    parts = parts.select("key", "window.*", "a0", "a", (F.col("a0") + 2 * length + size).alias("a1"))
    others = parts.groupBy("signature").applyInArrow(_alike_windows(size, length, least), f"key {kind}, other {kind}, a0 int, a1 int")
    found = found.union(_compared(others, texts, kind, words, size, least))
    columns = [key, "from_word", "to_word", "other_id", "other_from", "other_to", "similarity"]
    return found.select("key", "a0", "a1", "other", "b0", "b1", "alike").union(found.select("other", "b0", "b1", "key", "a0", "a1", "alike")).distinct().toDF(*columns)


def _several(windows: DataFrame) -> DataFrame:
    """(signature, other): signatures that several documents hold, and the lowest key among these."""
    return windows.groupBy("signature").agg(F.min("key").alias("other"), F.max("key").alias("last")).filter("last > other").drop("last")


def _near_parts(near: DataFrame, texts: DataFrame, margin: int, schema: str) -> DataFrame:
    """The parts of texts that ``near`` lists by key."""
    rows = near.alias("p").join(texts.alias("a"), F.expr("p.key = a.key")).select("p.key", "a.text", "near")
    return rows.mapInArrow(_parts(margin, schema.split(", ")[1].split()[0]), schema)


def _compared(pairs: DataFrame, texts: DataFrame, kind: str, words: int, size: int, least: float) -> DataFrame:
    """(key, other, a0, a1, b0, b1, alike): the passages shared by pairs (key, other, a0, a1) near those words of the first."""
    length = words - size + 1
    pairs = stored(pairs.groupBy("key", "other").agg(F.min("a0").alias("a0"), F.max("a1").alias("a1")), "passage-pairs")
    # A text's partners are no more than its own windows, so they fit beside it in one row; only the
    # parts near those windows go on. Both joins read the same columns, so texts are shuffled once.
    near = pairs.groupBy("key").agg(F.collect_list(F.struct("other", "a0", "a1")).alias("near"))
    parts = _near_parts(near, texts, words, f"key {kind}, other {kind}, a0 int, a string")
    both = parts.alias("p").join(texts.alias("b"), F.expr("p.other = b.key")).select("p.*", F.col("b.text").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Pairs with the same partner lie side by side, so its text is hashed once for them.
            other = batch.column("other").dictionary_encode().indices.to_numpy()
            a, b = _shingles_of(batch.column("a"), size), _shingles_of(batch.column("b").take(pa.array(np.unique(other, return_index=True)[1])), size)
            rows = []
            for k, a0 in enumerate(batch.column("a0").to_pylist()):
                rows += [(k, a0 + x, a0 + y + size - 1, z, w + size - 1, s) for x, y, z, w, s in shared_passages(a[k], b[other[k]], length, least)]
            at, *rest = zip(*rows, strict=True) if rows else [()] * 6
            keys = [batch.column(c).take(pa.array(at, pa.int64())) for c in ("key", "other")]
            types = [pa.int32()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([*keys, *[pa.array(c, t) for c, t in zip(rest, types, strict=True)]], names=["key", "other", "a0", "a1", "b0", "b1", "alike"])

    return stored(both.mapInArrow(compare, f"key {kind}, other {kind}, a0 int, a1 int, b0 int, b1 int, alike double"), "passages")
