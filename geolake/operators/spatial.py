"""Distributed spatial joins expressed as equi-joins on grid cells.

Spark plans a join on a geometric predicate as a nested loop over all pairs. These operators instead
give both sides a grid-cell key, equi-join on the cell, and apply the exact predicate only to the
pairs that share a cell (a partition-based spatial join, Patel and DeWitt, SIGMOD 1996):

* :func:`contains_join` - points inside polygons. Each polygon is replicated to the cells that its
  bounding box covers on the grid of its size; each point falls in one cell of every grid in use, so
  no pair is produced twice.
* :func:`distance_join` - points within a great-circle radius of anchors. Each anchor is replicated
  to the cells its spherical cap reaches; points again get a single cell.
* :func:`knn_join` - k nearest targets per origin by repeated distance joins with a doubling radius.

The replicated side (polygons, anchors, origins) is the bounded reference side. It is broadcast only
after an explicit size estimate stays below ``broadcast_limit_bytes``; beyond that both sides are
shuffled on the cell key, and adaptive execution splits hot cells (a dense cluster of points) across
tasks. The large point side is never replicated and never collected.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.functions import geometry as geo
from geolake.session import ensure_checkpoint_dir

#: Default upper bound, in bytes, for broadcasting the replicated side of a join.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
_VERTEX_BYTES = 40
_ROW_OVERHEAD = 64

#: Largest total of zone edges that every Python worker may hold.
EDGES_LIMIT_BYTES = 64 * 1024 * 1024
_EDGE_BYTES = 32

#: Edges tested in one pass, which bounds the memory of a batch whatever the size of its zones.
_EDGES_TOGETHER = 1_000_000

#: Cells of this level are about a metre wide in degrees.
_FINEST_LEVEL = -8


def _maybe_broadcast(df: DataFrame, estimated_bytes: float, limit: float) -> DataFrame:
    return F.broadcast(df) if estimated_bytes <= limit else df


def zone_level(box: Column) -> Column:
    """Grid level of a zone: its cells are 4 ** level wide, half to twice the zone's longer side."""
    side = F.greatest(box["xmax"] - box["xmin"], box["ymax"] - box["ymin"])
    return F.greatest(F.round(F.log(4.0, F.greatest(side, F.lit(1e-9)))), F.lit(_FINEST_LEVEL)).cast("int")


def _cell(value: Column, level: Column, width: float | None) -> Column:
    """Number of the cell along one axis."""
    return F.floor(value / (F.lit(width) if width else F.pow(F.lit(4.0), level)))


def zone_cells(zones: DataFrame, geom: str, width: float | None = None) -> DataFrame:
    """Replicate each zone to the cells (``_level``, ``_cx``, ``_cy``) that its bounding box covers.

    A zone is laid on the grid of its own size, so it covers at most 9 cells and one very large zone
    leaves the cells of the others alone. A given ``width`` holds for all zones (level 0).
    """
    bb, level = F.col("_bb"), F.col("_level")
    boxed = zones.withColumn("_bb", geo.bbox(geom)).filter(bb["xmin"].isNotNull()).withColumn("_level", F.lit(0) if width else zone_level(bb))
    xs = F.sequence(_cell(bb["xmin"], level, width), _cell(bb["xmax"], level, width))
    ys = F.sequence(_cell(bb["ymin"], level, width), _cell(bb["ymax"], level, width))
    return boxed.withColumn("_cx", F.explode(xs)).withColumn("_cy", F.explode(ys))


def plan_zone_grid(zones: DataFrame, geom: str, width: float | None = None) -> dict:
    """Levels that the zones use and the bytes of their replicated rows and of their edges.

    One aggregation over the zone table; its result has a row per level, a dozen at most.
    """
    cells = zone_cells(zones.select(geom, F.size(geo.vertices(geom)).alias("_nv")), geom, width)
    levels = cells.groupBy("_level").agg(F.count("*").alias("rows"), F.sum("_nv").alias("vertices")).collect()
    vertices = sum(r["vertices"] for r in levels)
    return {
        "levels": sorted(r["_level"] for r in levels) or [0],
        "estimated_bytes": sum(r["rows"] for r in levels) * _ROW_OVERHEAD + vertices * _VERTEX_BYTES,
        "edge_bytes": vertices * _EDGE_BYTES,
    }


def _even_odd(x0, y0, x1, y1, qx, qy, row, n: int, strict: bool) -> np.ndarray:
    """Even-odd test of ``n`` points from all their edges; ``row`` names the point of each edge."""
    o = (x1 - x0) * (qy - y0) - (qx - x0) * (y1 - y0)
    up = y1 > y0
    cross = ((y0 > qy) != (y1 > qy)) & ((up & (o > 0)) | (~up & (o < 0)))
    on = (o == 0) & (qx >= np.minimum(x0, x1)) & (qx <= np.maximum(x0, x1)) & (qy >= np.minimum(y0, y1)) & (qy <= np.maximum(y0, y1))
    odd = (np.bincount(row, weights=cross, minlength=n).astype(np.int64) % 2) == 1
    touch = np.bincount(row, weights=on, minlength=n) > 0
    return (odd & ~touch) if strict else (odd | touch)


class ZoneEdges:
    """Edges of all zones, looked up by the hash of a zone's geometry."""

    def __init__(self, zones: DataFrame, geom: str):
        edges = geo.edge_arrays(geom)
        found = zones.filter(F.col(geom).isNotNull()).select(F.xxhash64(geom).alias("zone"), *(edges[c].alias(c) for c in ("x0", "y0", "x1", "y1"))).toArrow()
        lengths = pc.list_value_length(found["x0"]).to_numpy().astype(np.int64)
        self.zone, first = np.unique(found["zone"].to_numpy(), return_index=True)
        self.start, self.many = (np.cumsum(lengths) - lengths)[first], lengths[first]
        self.ends = [pc.list_flatten(found[c]).to_numpy() for c in ("x0", "y0", "x1", "y1")]

    def contain(self, px: np.ndarray, py: np.ndarray, zone: np.ndarray, strict: bool) -> np.ndarray:
        """Whether each point lies in its zone; the edges of many points are tested together."""
        at = np.searchsorted(self.zone, zone)
        start, many = self.start[at], self.many[at]
        inside, total, a = np.zeros(len(px), bool), np.cumsum(many), 0
        while a < len(px):
            b = max(a + 1, int(np.searchsorted(total, total[a] - many[a] + _EDGES_TOGETHER, "right")))
            row = np.repeat(np.arange(b - a), many[a:b])
            edge = np.arange(len(row)) + np.repeat(start[a:b] - (total[a:b] - many[a:b] - total[a] + many[a]), many[a:b])
            inside[a:b] = _even_odd(*(e[edge] for e in self.ends), px[a:b][row], py[a:b][row], row, b - a, strict)
            a = b
        return inside


def ring_distances(batch: pa.RecordBatch, x: str, y: str, ring: str) -> np.ndarray:
    """Planar distance from each row's point to its ring: 0 inside or on the ring, else the
    distance to the nearest edge; one numpy pass over all edges of the batch."""
    n = batch.num_rows
    if n == 0:
        return np.zeros(0)
    rings = batch.column(batch.schema.get_field_index(ring))
    px = batch.column(batch.schema.get_field_index(x)).to_numpy(zero_copy_only=False).astype(float)
    py = batch.column(batch.schema.get_field_index(y)).to_numpy(zero_copy_only=False).astype(float)
    offsets = rings.offsets.to_numpy()
    verts = rings.flatten()
    vx = verts.field("x").to_numpy(zero_copy_only=False).astype(float)
    vy = verts.field("y").to_numpy(zero_copy_only=False).astype(float)
    lengths = np.diff(offsets)
    n_edges = np.maximum(lengths - 1, 0)
    starts = np.concatenate([np.arange(o, o + k) for o, k in zip(offsets[:-1], n_edges)]) if n_edges.sum() else np.zeros(0, int)
    rep = np.repeat(np.arange(n), n_edges)
    x0, y0, x1, y1 = vx[starts], vy[starts], vx[starts + 1], vy[starts + 1]
    qx, qy = px[rep], py[rep]
    o = (x1 - x0) * (qy - y0) - (qx - x0) * (y1 - y0)
    up = y1 > y0
    cross = ((y0 > qy) != (y1 > qy)) & ((up & (o > 0)) | (~up & (o < 0)))
    dx, dy = x1 - x0, y1 - y0
    len2 = dx * dx + dy * dy
    t = np.where(len2 > 0, ((qx - x0) * dx + (qy - y0) * dy) / np.where(len2 > 0, len2, 1.0), 0.0)
    t = np.clip(t, 0.0, 1.0)
    d = np.hypot(qx - (x0 + t * dx), qy - (y0 + t * dy))
    inside = (np.bincount(rep, weights=cross, minlength=n).astype(np.int64) % 2) == 1
    nearest = np.full(n, np.inf)
    np.minimum.at(nearest, rep, d)
    return np.where(inside | (nearest == 0), 0.0, nearest)


def contains_join(
    points: DataFrame,
    zones: DataFrame,
    x: str = "lon",
    y: str = "lat",
    geom: str = "geom",
    strict: bool = True,
    width: float | None = None,
    broadcast_limit_bytes: float = BROADCAST_LIMIT_BYTES,
    vectorized: bool = True,
) -> DataFrame:
    """Pairs (point row, zone row) where the zone polygon contains the point.

    ``strict`` excludes points on an edge or vertex (ST_Contains); otherwise the boundary counts
    (ST_Intersects). Holes exclude either way. Returns all point columns and all zone columns; the
    geometry column of the zones is kept. Column names of both sides must not collide.

    The grid equi-join and the bounding-box test run in the JVM. For the exact test only the
    coordinates and a 64-bit hash of the zone's geometry go to Python, where the edges of all zones
    were broadcast once. Zones whose edges exceed ``EDGES_LIMIT_BYTES``, or ``vectorized=False``,
    are tested by Catalyst higher-order functions instead, which need no copy of all edges.
    """
    plan = plan_zone_grid(zones, geom, width)
    shared_edges = vectorized and plan["edge_bytes"] <= min(EDGES_LIMIT_BYTES, broadcast_limit_bytes)
    keyed = zones.withColumn("_zone", F.xxhash64(geom)) if shared_edges else zones.withColumn("_zone", geo.edge_arrays(geom))
    cells = _maybe_broadcast(zone_cells(keyed, geom, width), plan["estimated_bytes"], broadcast_limit_bytes)
    level = F.col("_level")
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("_level", F.explode(F.array(*map(F.lit, plan["levels"]))))
    pts = pts.withColumn("_cx", _cell(F.col(x), level, width)).withColumn("_cy", _cell(F.col(y), level, width))
    bb = F.col("_bb")
    in_box = (F.col(x) >= bb["xmin"]) & (F.col(x) <= bb["xmax"]) & (F.col(y) >= bb["ymin"]) & (F.col(y) <= bb["ymax"])
    candidates = pts.join(cells, ["_level", "_cx", "_cy"]).filter(in_box)
    if shared_edges:
        edges = points.sparkSession.sparkContext.broadcast(ZoneEdges(zones, geom))

        @F.pandas_udf("boolean")
        def inside(px: pd.Series, py: pd.Series, zone: pd.Series) -> pd.Series:
            return pd.Series(edges.value.contain(px.to_numpy(float), py.to_numpy(float), zone.to_numpy(), strict))

        test = inside(F.col(x).cast("double"), F.col(y).cast("double"), "_zone")
    else:
        test = geo.contains_point_edges("_zone", x, y) if strict else geo.intersects_point_edges("_zone", x, y)
    return candidates.filter(test).drop("_level", "_cx", "_cy", "_bb", "_zone")


# ---------------------------------------------------------------- distance joins on the sphere


def _sphere_grid(radius_m: float, min_cell_deg: float = 1e-3) -> tuple[float, int]:
    """Cell side in degrees (at least the angular radius) with a whole number of cells around."""
    d_deg = math.degrees(radius_m / geo.EARTH_RADIUS_M)
    c = max(d_deg, min_cell_deg)
    n_lon = max(1, int(360.0 // c))
    return 360.0 / n_lon, n_lon


def _point_cell(lon: Column, lat: Column, c: float, n_lon: int) -> tuple[Column, Column]:
    return F.pmod(F.floor((lon + 180.0) / c), F.lit(n_lon)), F.floor((lat + 90.0) / c)


def anchor_cells(anchors: DataFrame, radius_m: float, lon: str, lat: str, c: float, n_lon: int) -> DataFrame:
    """Replicate each anchor to every cell its spherical cap of ``radius_m`` can reach."""
    pad = 1e-9
    d_deg = math.degrees(radius_m / geo.EARTH_RADIUS_M) * (1 + 1e-9) + pad
    la = F.col(lat)
    hw = geo.lon_half_width_deg(la, radius_m) * (1 + 1e-9) + pad
    y_lo = F.floor((F.greatest(la - d_deg, F.lit(-90.0)) + 90.0) / c)
    y_hi = F.floor((F.least(la + d_deg, F.lit(90.0)) + 90.0) / c)
    lo = F.col(lon)
    full = hw >= 180.0
    x_lo = F.floor((lo - hw + 180.0) / c)
    x_hi = F.floor((lo + hw + 180.0) / c)
    span = F.when(full | (x_hi - x_lo + 1 >= n_lon), F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.transform(F.sequence(x_lo, x_hi), lambda v: F.pmod(v, F.lit(n_lon).cast("long")))
    )
    return (
        anchors.filter(lo.isNotNull() & la.isNotNull())
        .withColumn("_cx", F.explode(F.array_distinct(span)))
        .withColumn("_cy", F.explode(F.sequence(y_lo, y_hi)))
    )


def distance_join(
    points: DataFrame,
    anchors: DataFrame,
    radius_m: float,
    point_xy: tuple[str, str] = ("lon", "lat"),
    anchor_xy: tuple[str, str] = ("a_lon", "a_lat"),
    inclusive: bool = True,
    distance_col: str = "distance_m",
    broadcast_limit_bytes: float = BROADCAST_LIMIT_BYTES,
    anchor_row_bytes: int = 96,
    anchors_count: int | None = None,
) -> DataFrame:
    """Pairs (point, anchor) whose great-circle distance is within ``radius_m``.

    Anchors are the replicated side: pass the bounded table there. Their count times a per-row size
    decides whether the exploded anchors are broadcast.
    """
    c, n_lon = _sphere_grid(radius_m)
    px, py = point_xy
    ax, ay = anchor_xy
    cells = anchor_cells(anchors, radius_m, ax, ay, c, n_lon)
    if anchors_count is None:
        anchors_count = anchors.count()
    est = anchors_count * 9 * anchor_row_bytes
    cells = _maybe_broadcast(cells, est, broadcast_limit_bytes)
    cx, cy = _point_cell(F.col(px), F.col(py), c, n_lon)
    pts = points.filter(F.col(px).isNotNull() & F.col(py).isNotNull()).withColumn("_cx", cx).withColumn("_cy", cy)
    joined = pts.join(cells, ["_cx", "_cy"], "inner").drop("_cx", "_cy")
    dist = geo.haversine_m(F.col(ax), F.col(ay), F.col(px), F.col(py))
    joined = joined.withColumn(distance_col, dist)
    keep = F.col(distance_col) <= radius_m if inclusive else F.col(distance_col) < radius_m
    return joined.filter(keep)


def top_k(pairs: DataFrame, group_cols: list[str], order_cols: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows per group. Spark pushes the ``rank <= k`` limit below the shuffle
    (a partial per-partition limit), so a hot group is cut to k rows per map task before moving."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return pairs.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def knn_join(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    origin_key: str,
    target_key: str,
    origin_xy: tuple[str, str] = ("o_lon", "o_lat"),
    target_xy: tuple[str, str] = ("lon", "lat"),
    initial_radius_m: float | None = None,
    broadcast_limit_bytes: float = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """The k nearest targets of every origin: origin_key, rank, target_key, distance_m.

    Ties are broken by the target key. Each round joins the origins still short of k with all
    targets inside a radius, keeps the k nearest per origin, and doubles the radius for the rest.
    An origin with k targets inside the radius has its exact answer, since no target outside can be
    nearer. The last round covers the whole sphere, so origins get fewer than k rows only when fewer
    targets exist. Each round's small result is checkpointed to cut the lineage of the loop.
    """
    ox, oy = origin_xy
    tx, ty = target_xy
    ensure_checkpoint_dir(origins.sparkSession)
    # Both inputs are read once per round; checkpointing them first keeps each round from
    # recomputing their upstream plans (such as the latest-version aggregation of the targets).
    tgt = targets.select(target_key, tx, ty).filter(F.col(tx).isNotNull() & F.col(ty).isNotNull()).checkpoint()
    remaining = origins.select(origin_key, ox, oy).filter(F.col(ox).isNotNull() & F.col(oy).isNotNull()).checkpoint()
    max_r = math.pi * geo.EARTH_RADIUS_M
    if initial_radius_m is None:
        # Targets are spread over the one-degree cells that hold some, so a stray one adds one cell
        # and not the area between it and the others.
        cells = tgt.groupBy(F.floor(tx).alias("x"), F.floor(ty).alias("y")).agg(
            F.count(F.lit(1)).alias("n"), F.min(tx).alias("x0"), F.max(tx).alias("x1"), F.min(ty).alias("y0"), F.max(ty).alias("y1")
        )
        cell_m2 = 111320.0 * 110540.0 * F.greatest(F.cos(F.radians(F.col("y") + 0.5)), F.lit(0.01))
        s = cells.agg(F.sum("n").alias("n"), F.min("x0").alias("x0"), F.max("x1").alias("x1"), F.min("y0").alias("y0"), F.max("y1").alias("y1"), F.sum(cell_m2).alias("m2")).first()
        if not s["n"]:
            return _empty_knn(origins, origin_key, target_key, tgt)
        lat_mid = math.radians(((s["y0"] or 0) + (s["y1"] or 0)) / 2)
        w = max((s["x1"] - s["x0"]) * 111320.0 * max(math.cos(lat_mid), 0.01), 1.0)
        h = max((s["y1"] - s["y0"]) * 110540.0, 1.0)
        initial_radius_m = max(math.sqrt(4 * k * min(w * h, s["m2"]) / (math.pi * s["n"])), 50.0)
    radius = min(initial_radius_m, max_r)
    results = []
    n_remaining = remaining.count()
    while n_remaining > 0:
        last = radius >= max_r
        pairs = distance_join(
            tgt, remaining, radius, point_xy=(tx, ty), anchor_xy=(ox, oy),
            broadcast_limit_bytes=broadcast_limit_bytes, anchors_count=n_remaining,
        )
        best = top_k(pairs.select(origin_key, target_key, "distance_m"), [origin_key], [F.col("distance_m"), F.col(target_key)], k)
        best = best.checkpoint()
        if last:
            results.append(best)
            break
        full = best.groupBy(origin_key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k).select(origin_key)
        results.append(best.join(full, origin_key, "left_semi"))
        remaining = remaining.join(full, origin_key, "left_anti").checkpoint()
        n_remaining = remaining.count()
        radius = min(radius * 2.0, max_r)
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.select(origin_key, F.col("rank").cast("int").alias("rank"), target_key, "distance_m")


def _empty_knn(origins, origin_key, target_key, tgt):
    schema = origins.select(origin_key).schema.add("rank", "int").add(tgt.schema[target_key]).add("distance_m", "double")
    return origins.sparkSession.createDataFrame([], schema)
