"""Near-duplicate embeddings by sorted projection passes.

In each pass a vector gets the concatenation of several random hashes, each naming the random
direction that the vector lies closest to, and all vectors are put in the order of these codes. Close
vectors tend to stand close together there, so each one is compared with those in a window before
it. Pairs from all passes join vectors into components. Links are then counted exactly inside every
component.

The sorted rows carry vectors rounded to bytes. The rounding error is known, so most pairs are
certain at once; the others are compared again with their full vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.llm.near_duplicates import classes
from geolake.llm.workers import worker_cache
from geolake.session import stored

#: Vectors before it in a pass that each one is compared with.
WINDOW = 24

#: Hashes in a code and random directions per hash (with both signs, so each hash takes 6 bits).
HASHES, DIRECTIONS = 8, 32

#: Share of the vector pairs with cosine 0.9 that agree in one hash, whatever the number of dimensions.
AGREE = 0.5

#: Vectors of one component compared in one group.
BLOCK = 1000


def _units(lists: pa.Array, size: int) -> np.ndarray:
    """Unit vectors in double precision, a row each; zeros for those that link with nothing."""
    out, lists = np.zeros((len(lists), size)), lists.cast(pa.list_(pa.float64()))
    fits = np.asarray(lists.value_lengths().fill_null(0)) == size
    x = lists.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    good = np.isfinite(x).all(1)
    most = np.abs(np.where(good[:, None], x, 0)).max(1, initial=0)
    good &= most > 0
    x = x[good] / most[good][:, None]  # squares neither overflow nor vanish
    out[np.flatnonzero(fits)[good]] = x / np.linalg.norm(x, axis=1)[:, None]
    return out


def _lists(x: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.reshape(-1)))


def passes_for(rows: int) -> int:
    """Passes that find over 9 in 10 pairs with cosine 0.9, and nearly all with 0.95, among so many vectors.

    A window covers the vectors that share about log(rows / WINDOW) / log(64) hashes with its own.
    """
    return math.ceil(3 / AGREE ** (math.log(max(rows / WINDOW, 1)) / math.log(2 * DIRECTIONS)))


def _codes(size: int, passes: int):
    """Rows (code, row, bytes) from rows (row, vector): one per pass, whose number leads the code."""

    def directions() -> list[np.ndarray]:
        return [np.random.default_rng((p, size)).standard_normal((size, HASHES * DIRECTIONS)).astype(np.float32) for p in range(passes)]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = worker_cache("projections", f"{size} {passes}", directions)
        for batch in batches:
            unit = _units(batch.column(1), size)
            there = np.flatnonzero(unit.any(1))
            unit, rows = unit[there], batch.column(0).take(pa.array(there))
            small = np.rint(unit * (127 / np.abs(unit).max(1, initial=0)[:, None])).astype(np.int8)
            small = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(there), [None, pa.py_buffer(small.tobytes())]).cast(pa.binary())
            unit = unit.astype(np.float32)
            for p, turn in enumerate(turns):
                near = (unit @ turn).reshape(-1, HASHES, DIRECTIONS)
                best = np.abs(near).argmax(2)
                best = best * 2 + (np.take_along_axis(near, best[:, :, None], 2)[:, :, 0] > 0)
                code = np.full(len(there), p, np.int64)
                for k in range(HASHES):
                    code = code * (2 * DIRECTIONS) + best[:, k]
                yield pa.RecordBatch.from_arrays([pa.array(code), rows, small], names=["code", "row", "bytes"])

    return coded


def _window_links(size: int, least: float):
    """Rows (a, b, sure) of likely pairs from sorted rows (code, row, bytes).

    A pair is left out if a row between the two is surely linked with both: these links join them.
    """
    shift, widest = (2 * DIRECTIONS) ** HASHES, np.arccos(least)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, size), np.float32), np.zeros(0, np.float32)
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int8).reshape(-1, size).astype(np.float32)
            norm = np.linalg.norm(x, axis=1)
            new = np.asarray(batch.column(0)) // shift, np.asarray(batch.column(1)), x / norm[:, None], np.arcsin(np.minimum(np.sqrt(size) / 2 / norm, 1))
            turn, row, x, error = (np.concatenate(both) for both in zip(kept, new, strict=True))
            old, n = len(kept[0]), len(row)
            sure = np.zeros((WINDOW + 1, n), bool)
            for gap in range(1, min(WINDOW, n - 1) + 1):
                angle = np.arccos(np.clip(np.einsum("ij,ij->i", x[gap:], x[:-gap]), -1, 1))
                slack = error[gap:] + error[:-gap] + 1e-3
                same = turn[gap:] == turn[:-gap]
                sure[gap, gap:] = same & (angle + slack <= widest)
                likely = np.zeros(n, bool)
                likely[gap:] = same & (angle - slack <= widest)
                likely[:old] = False  # compared with the batch before
                for k in range(1, gap):
                    likely[gap:] &= ~(sure[k, gap:] & sure[gap - k, gap - k : n - k])
                at = np.flatnonzero(likely)
                if len(at):
                    yield pa.RecordBatch.from_pydict({"a": row[at], "b": row[at - gap], "sure": sure[gap, at]})
            kept = tuple(part[-WINDOW:] for part in (turn, row, x, error))

    return links


def _cosine_reached(size: int, least: float):
    """Rows (a, b) whose full vectors reach the wanted cosine, from rows (a, b, va, vb)."""

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = np.einsum("ij,ij->i", _units(batch.column(2), size), _units(batch.column(3), size))
            yield batch.select(["a", "b"]).filter(pa.array(cosine >= least))

    return reached


def _placed(size: int, least: float):
    """Rows (root, row, unit, core, many) from rows (root, row, unit, middle, many).

    ``core``: so close to the middle of the component that all such vectors are linked with each other.
    """
    half = np.cos(np.arccos(least) / 2) + 1e-9

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = batch.column(2).flatten().to_numpy().reshape(-1, size)
            core = np.einsum("ij,ij->i", unit, _units(batch.column(3), size)) >= half
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(core), batch.column(4)], names=["root", "row", "unit", "core", "many"])

    return placed


def _counted(size: int, least: float):
    """Rows (row, links) of one group of vectors outside the core (``probe``) and members of their component."""

    def counted(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        row, core, probe = (np.asarray(group[name]) for name in ("row", "core", "probe"))
        unit = group["unit"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        linked = (unit[probe] @ unit[~probe].T >= least) & (row[probe][:, None] != row[~probe])
        rows = np.concatenate([row[probe], row[~probe][core[~probe]]])
        return pa.table({"row": rows, "links": np.concatenate([linked.sum(1), linked[:, core[~probe]].sum(0)])})

    return counted


def _each_of(blocks: str) -> Column:
    """One row for each of so many blocks."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))


def _one_of(blocks: str) -> Column:
    """The block of a vector among so many."""
    return F.pmod(F.xxhash64("row"), F.col(blocks))


def _links_inside(members: DataFrame, size: int, least: float) -> DataFrame:
    """(row, links) for rows (root, row, unit): how many others of its component each vector is linked with.

    Members close to the middle are all linked with each other, which needs no comparison. The others
    are compared with all members, block by block, so no group holds a whole component.
    """
    middle = members.groupBy("root").agg(F.array(*[F.sum(F.get("unit", F.lit(i))) for i in range(size)]).alias("middle"), F.count("*").alias("many"))
    kind = "root long, row long, unit array<double>, core boolean, many long"
    placed = stored(members.join(middle, "root").select("root", "row", "unit", "middle", "many").mapInArrow(_placed(size, least), kind), "vectors-placed")
    cores = placed.groupBy("root").agg(F.count_if("core").alias("cores"), F.count_if(~F.col("core")).alias("loose"))
    close = placed.filter("core").join(cores, "root").selectExpr("row", "cores - 1 AS links")

    blocks = placed.join(cores.filter("loose > 0"), "root").withColumns({"parts": F.ceil(F.col("many") / BLOCK), "probes": F.ceil(F.col("loose") / BLOCK)})
    same = ["root", "row", "unit", "core"]
    members = blocks.select(*same, F.lit(False).alias("probe"), _one_of("parts").alias("part"), _each_of("probes").alias("block"))
    probes = blocks.filter("not core").select(*same, F.lit(True).alias("probe"), _each_of("parts").alias("part"), _one_of("probes").alias("block"))
    # One key made of three: with the root as a key of its own, Spark would leave all blocks of a component in one task.
    group = F.struct("root", "part", "block").alias("group")
    compared = members.union(probes).select("row", "unit", "core", "probe", group).groupBy("group").applyInArrow(_counted(size, least), "row long, links long")
    return close.union(compared).groupBy("row").agg(F.sum("links").alias("links"))


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """One row per vector: the key, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine is ``least`` or more. ``component_id`` is the smallest key that
    links lead to, the vector's own included; that vector is kept. ``n_links`` counts all links inside
    the component, whatever the windows held.

    Nothing links with null, empty or zero vectors, with null or non-finite entries, or with vectors of
    another length than most (the longer on a tie). Rows that repeat a key are vectors of their own.
    Vectors without a key take part; a component without any key has the id null, and they are kept
    only there. Other columns are not carried, and an empty table gives no rows.
    """
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(vector).alias("vector")), "vectors")
    size = rows.filter("size(vector) > 0").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, many = (size.size, size["count"]) if size else (1, 0)
    coded = rows.select("row", "vector").mapInArrow(_codes(size, passes_for(many)), "code long, row long, bytes binary")
    ordered = coded.repartitionByRange("code", "row").sortWithinPartitions("code", "row")
    found = stored(ordered.mapInArrow(_window_links(size, least), "a long, b long, sure boolean").distinct(), "vectors-found")
    unsure = found.filter("not sure").join(rows.selectExpr("row AS a", "vector AS va"), "a").join(rows.selectExpr("row AS b", "vector AS vb"), "b")
    links = found.filter("sure").select("a", "b").union(unsure.select("a", "b", "va", "vb").mapInArrow(_cosine_reached(size, least), "a long, b long"))

    roots = classes(links)
    roots = stored(roots.selectExpr("node AS row", "root").union(roots.selectExpr("root", "root")).distinct(), "vectors-roots")

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], _lists(_units(batch.column(2), size))], names=["root", "row", "unit"])

    members = roots.join(rows, "row").select("root", "row", "vector").mapInArrow(units, "root long, row long, unit array<double>")
    counts = _links_inside(members, size, least)
    ids = roots.join(rows.select("row", "key"), "row").groupBy("root").agg(F.min("key").alias("lowest"))
    linked = roots.join(ids, "root").join(counts, "row").select("row", "links", "lowest")
    out = rows.select("row", "key").join(linked, "row", "left")
    component = F.when(F.col("links").isNull(), F.col("key")).otherwise(F.col("lowest"))
    return out.select(F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id"))
    )
