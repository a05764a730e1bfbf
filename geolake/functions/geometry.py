"""Geometry expressions built only from Spark built-in functions.

A geometry is a struct column (see :data:`GEOMETRY_TYPE`)::

    struct<kind: tinyint,      -- WKB type code: 1 Point .. 6 MultiPolygon
           srid: int,          -- 0 when unknown
           parts: array<array<array<struct<x, y, z>>>>>   -- part > ring > vertex

A polygon part holds its shell as ring 0 and its holes after it; a line is one part with one ring;
a point is one part, one ring, one vertex. Because every function here is a Catalyst expression
(higher-order functions included), the work stays in the JVM and runs wherever Spark places it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX_TYPE = T.StructType(
    [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()), T.StructField("z", T.DoubleType())]
)
RING_TYPE = T.ArrayType(VERTEX_TYPE)
GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("kind", T.ByteType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(RING_TYPE))),
    ]
)

KIND_NAMES = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint", 5: "MultiLineString", 6: "MultiPolygon"}

#: Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.7714


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def kind_name(kind) -> Column:
    """WKB type code to its name ('Point', 'LineString', ...)."""
    expr = None
    for code, name in KIND_NAMES.items():
        expr = F.when(_c(kind) == code, F.lit(name)) if expr is None else expr.when(_c(kind) == code, F.lit(name))
    return expr


def make_point(x, y, srid=0) -> Column:
    """Point geometry from two double columns."""
    vertex = F.struct(_c(x).cast("double").alias("x"), _c(y).cast("double").alias("y"), F.lit(None).cast("double").alias("z"))
    return F.struct(
        F.lit(1).cast("tinyint").alias("kind"),
        F.lit(srid).cast("int").alias("srid"),
        F.array(F.array(F.array(vertex))).alias("parts"),
    )


def with_srid(geom, srid: int) -> Column:
    """A geometry with another reference-system label; its coordinates stay as they are."""
    return _c(geom).withField("srid", F.lit(srid))


def vertices(geom) -> Column:
    """All vertices of a geometry in stored order, closing vertices included."""
    return F.flatten(F.flatten(_c(geom)["parts"]))


def rings(geom) -> Column:
    """All rings of all parts."""
    return F.flatten(_c(geom)["parts"])


def bbox(geom) -> Column:
    """Bounding box struct<xmin, ymin, xmax, ymax> over all vertices; NULL for a NULL geometry."""
    v = vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    box = F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )
    return F.when(_c(geom).isNotNull(), box)


def ring_is_closed(ring: Column) -> Column:
    """At least four vertices and the last equals the first."""
    first = F.get(ring, 0)
    last = F.get(ring, F.size(ring) - 1)
    return (F.size(ring) >= 4) & (first["x"] == last["x"]) & (first["y"] == last["y"])


def polygon_is_valid(geom) -> Column:
    """True for a non-NULL polygonal geometry whose every ring is closed (false, never NULL)."""
    g = _c(geom)
    ok = (
        g.isNotNull()
        & g["kind"].isin(3, 6)
        & (F.size(g["parts"]) > 0)
        & F.forall(g["parts"], lambda part: (F.size(part) > 0) & F.forall(part, ring_is_closed))
    )
    return F.coalesce(ok, F.lit(False))


def _edges(ring: Column):
    return F.sequence(F.lit(0), F.size(ring) - 2)


def centroid(geom) -> Column:
    """Area-weighted planar centroid as struct<x, y>, holes subtracted whatever their winding.

    Coordinates are shifted to the first vertex before the shoelace sums to keep precision. A
    geometry with zero total area falls back to the mean of its vertices. Every partial sum lives
    in an ``aggregate`` accumulator and is finished in its finish function, so each sum is computed
    once per ring (lambdas get no common-subexpression elimination).
    """
    g = _c(geom)
    origin = F.get(F.get(F.get(g["parts"], 0), 0), 0)
    flagged = F.flatten(
        F.transform(g["parts"], lambda part: F.transform(part, lambda r, j: F.struct(r.alias("ring"), (j > 0).alias("hole"))))
    )
    zero = F.lit(0.0)
    init = F.struct(
        zero.alias("area"), zero.alias("mx"), zero.alias("my"), zero.alias("vx"), zero.alias("vy"), F.lit(0).alias("nv"),
        origin["x"].alias("sx"), origin["y"].alias("sy"),
    )

    def add_ring(acc, item):
        ring = item["ring"]
        start = F.struct(
            acc["area"].alias("area"), acc["mx"].alias("mx"), acc["my"].alias("my"),
            acc["vx"].alias("vx"), acc["vy"].alias("vy"), acc["nv"].alias("nv"),
            acc["sx"].alias("sx"), acc["sy"].alias("sy"),
            zero.alias("s"), zero.alias("ex"), zero.alias("ey"),
            F.when(item["hole"], F.lit(-1.0)).otherwise(F.lit(1.0)).alias("sign"),
        )

        def step(a, i):
            p = F.get(ring, i)
            q = F.get(ring, i + 1)
            return F.struct(
                a["area"].alias("area"), a["mx"].alias("mx"), a["my"].alias("my"),
                (a["vx"] + p["x"]).alias("vx"), (a["vy"] + p["y"]).alias("vy"), (a["nv"] + 1).alias("nv"),
                a["sx"].alias("sx"), a["sy"].alias("sy"),
                (a["s"] + ((p["x"] - a["sx"]) * (q["y"] - a["sy"]) - (q["x"] - a["sx"]) * (p["y"] - a["sy"]))).alias("s"),
                (a["ex"] + ((p["x"] - a["sx"]) + (q["x"] - a["sx"]))
                 * ((p["x"] - a["sx"]) * (q["y"] - a["sy"]) - (q["x"] - a["sx"]) * (p["y"] - a["sy"]))).alias("ex"),
                (a["ey"] + ((p["y"] - a["sy"]) + (q["y"] - a["sy"]))
                 * ((p["x"] - a["sx"]) * (q["y"] - a["sy"]) - (q["x"] - a["sx"]) * (p["y"] - a["sy"]))).alias("ey"),
                a["sign"].alias("sign"),
            )

        def finish(a):
            w = a["sign"] * F.signum(a["s"])
            return F.struct(
                (a["area"] + a["sign"] * F.abs(a["s"]) / 2.0).alias("area"),
                (a["mx"] + w * a["ex"] / 6.0).alias("mx"),
                (a["my"] + w * a["ey"] / 6.0).alias("my"),
                a["vx"].alias("vx"), a["vy"].alias("vy"), a["nv"].alias("nv"),
                a["sx"].alias("sx"), a["sy"].alias("sy"),
            )

        return F.aggregate(_edges(ring), start, step, finish)

    def result(t):
        by_area = F.struct((t["sx"] + t["mx"] / t["area"]).alias("x"), (t["sy"] + t["my"] / t["area"]).alias("y"))
        by_mean = F.struct((t["vx"] / t["nv"]).alias("x"), (t["vy"] / t["nv"]).alias("y"))
        return F.when(t["area"] != 0, by_area).otherwise(by_mean)

    return F.aggregate(flagged, init, add_ring, result)


def _orient(a: Column, b: Column, px: Column, py: Column) -> Column:
    """Cross product (b - a) x (p - a): positive when p lies left of the directed edge a->b."""
    return (b["x"] - a["x"]) * (py - a["y"]) - (px - a["x"]) * (b["y"] - a["y"])


def _on_edge(a, b, px, py) -> Column:
    return (
        (_orient(a, b, px, py) == 0)
        & (px >= F.least(a["x"], b["x"]))
        & (px <= F.greatest(a["x"], b["x"]))
        & (py >= F.least(a["y"], b["y"]))
        & (py <= F.greatest(a["y"], b["y"]))
    )


def _crossing(a, b, px, py) -> Column:
    """The eastward ray from p crosses edge a->b (half-open in y, so a vertex is counted once)."""
    up = b["y"] > a["y"]
    o = _orient(a, b, px, py)
    return ((a["y"] > py) != (b["y"] > py)) & ((up & (o > 0)) | (~up & (o < 0)))


def _point_in_rings(ring_list: Column, px: Column, py: Column, finish) -> Column:
    """One pass over every edge of every ring, counting eastward ray crossings (even-odd rule) and
    noting whether the point lies on an edge; ``finish`` maps struct<c, t> to the result."""
    init = F.struct(F.lit(0).alias("c"), F.lit(False).alias("t"))

    def ring_step(acc, r):
        def edge_step(s, i):
            a = F.get(r, i)
            b = F.get(r, i + 1)
            return F.struct(
                (s["c"] + F.when(_crossing(a, b, px, py), 1).otherwise(0)).alias("c"),
                (s["t"] | _on_edge(a, b, px, py)).alias("t"),
            )

        return F.aggregate(_edges(r), acc, edge_step)

    return F.aggregate(ring_list, init, ring_step, finish)


def contains_point(geom, x, y) -> Column:
    """Point strictly inside: even-odd over all rings (holes exclude); edges and vertices exclude."""
    return _point_in_rings(rings(geom), _c(x), _c(y), lambda s: ((s["c"] % 2) == 1) & ~s["t"])


def intersects_point(geom, x, y) -> Column:
    """Point inside or on the boundary (edges and vertices included)."""
    return _point_in_rings(rings(geom), _c(x), _c(y), lambda s: ((s["c"] % 2) == 1) | s["t"])


def ring_contains_or_touches(ring, x, y) -> Column:
    """Inclusive point-in-ring test for a single ring array<struct<x, y, ...>>."""
    return _point_in_rings(F.array(_c(ring)), _c(x), _c(y), lambda s: ((s["c"] % 2) == 1) | s["t"])


def edge_arrays(geom) -> Column:
    """All edges of all rings as four flat double arrays struct<x0, y0, x1, y1> (start and end).

    Computed once per polygon, this turns the per-point test into indexing primitive arrays,
    which is several times cheaper than walking nested arrays of structs for every candidate.
    """
    rl = rings(geom)

    def coords(field, start):
        return F.flatten(F.transform(rl, lambda r: F.slice(F.transform(r, lambda v: v[field]), start, F.greatest(F.size(r) - 1, F.lit(0)))))

    return F.when(
        _c(geom).isNotNull(),
        F.struct(coords("x", 1).alias("x0"), coords("y", 1).alias("y0"), coords("x", 2).alias("x1"), coords("y", 2).alias("y1")),
    )


def _edges_test(edges, px: Column, py: Column, strict: bool) -> Column:
    e = _c(edges)
    x0, y0, x1, y1 = e["x0"], e["y0"], e["x1"], e["y1"]
    idx = F.sequence(F.lit(0), F.size(x0) - 1)

    def orient(i):
        return (x1[i] - x0[i]) * (py - y0[i]) - (px - x0[i]) * (y1[i] - y0[i])

    def crosses(i):
        up = y1[i] > y0[i]
        o = orient(i)
        return ((y0[i] > py) != (y1[i] > py)) & ((up & (o > 0)) | (~up & (o < 0)))

    def touches(i):
        return (
            (orient(i) == 0)
            & (px >= F.least(x0[i], x1[i])) & (px <= F.greatest(x0[i], x1[i]))
            & (py >= F.least(y0[i], y1[i])) & (py <= F.greatest(y0[i], y1[i]))
        )

    odd = (F.size(F.filter(idx, crosses)) % 2) == 1
    on = F.exists(idx, touches)
    return (odd & ~on) if strict else (odd | on)


def contains_point_edges(edges, x, y) -> Column:
    """:func:`contains_point` on precomputed :func:`edge_arrays`."""
    return _edges_test(edges, _c(x), _c(y), strict=True)


def intersects_point_edges(edges, x, y) -> Column:
    """:func:`intersects_point` on precomputed :func:`edge_arrays`."""
    return _edges_test(edges, _c(x), _c(y), strict=False)


def ring_edge_distance(ring, x, y) -> Column:
    """Planar distance from a point to the nearest edge of a ring."""
    r, px, py = _c(ring), _c(x), _c(y)

    def seg(i):
        a = F.get(r, i)
        b = F.get(r, i + 1)
        dx, dy = b["x"] - a["x"], b["y"] - a["y"]
        len2 = dx * dx + dy * dy
        t = F.when(len2 > 0, ((px - a["x"]) * dx + (py - a["y"]) * dy) / F.when(len2 > 0, len2)).otherwise(0.0)
        t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
        qx, qy = a["x"] + t * dx, a["y"] + t * dy
        return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))

    return F.array_min(F.transform(_edges(r), seg))


def haversine_m(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere (the asin argument is clamped to [0, 1])."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    clamped = F.when(h.isNotNull(), F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0)))  # greatest() skips NULLs
    return F.lit(2.0 * radius) * F.asin(F.sqrt(clamped))


def haversine_py(lon1: float, lat1: float, lon2: float, lat2: float, radius: float = EARTH_RADIUS_M) -> float:
    """The same distance on plain floats, for bounds and tests."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def lon_half_width_deg(lat_deg, radius_m: float) -> Column:
    """Longitude half-width in degrees of a spherical cap of radius_m centred at lat_deg.

    Returns 180 when the cap reaches a pole, so callers take every longitude.
    """
    d = radius_m / EARTH_RADIUS_M
    lat = F.radians(_c(lat_deg))
    ratio = F.lit(math.sin(min(d, math.pi / 2))) / F.cos(lat)
    reaches_pole = (F.abs(_c(lat_deg)) + F.lit(math.degrees(d))) >= 90.0
    return F.when(reaches_pole | (ratio >= 1.0), F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
