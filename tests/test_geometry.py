"""Geometry expressions against closed-form answers and brute force."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geolake.functions import geometry as geo
from geolake.sources.wkb import _encode_one, decode_wkb_arrow


def _poly(*rings):
    return {"kind": 3, "srid": 4326, "parts": [[[{"x": float(x), "y": float(y), "z": None} for x, y in r] for r in rings]]}


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
HOLE = [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]


def _frame(spark, geoms):
    rows = [(i, g) for i, g in enumerate(geoms)]
    return spark.createDataFrame(rows, f"i int, g {geo.GEOMETRY_TYPE.simpleString()}")


def test_centroid_square_and_hole(spark):
    df = _frame(spark, [_poly(SQUARE), _poly(SQUARE, HOLE), _poly(list(reversed(SQUARE)), list(reversed(HOLE)))])
    rows = df.select("i", geo.centroid("g").alias("c")).orderBy("i").collect()
    assert rows[0]["c"]["x"] == pytest.approx(2.0) and rows[0]["c"]["y"] == pytest.approx(2.0)
    # square area 16 at (2,2), hole area 1 at (1.5,1.5): (16*2 - 1.5) / 15
    assert rows[1]["c"]["x"] == pytest.approx((32 - 1.5) / 15)
    assert rows[2]["c"]["x"] == pytest.approx((32 - 1.5) / 15)


def _ray_inside(rings, x, y):
    inside = False
    for r in rings:
        for (ax, ay), (bx, by) in zip(r, r[1:]):
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                inside = not inside
    return inside


def _on_boundary(rings, x, y):
    for r in rings:
        for (ax, ay), (bx, by) in zip(r, r[1:]):
            cross = (bx - ax) * (y - ay) - (x - ax) * (by - ay)
            if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
    return False


def test_contains_point_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-1, 5), rnd.uniform(-1, 5)) for _ in range(300)]
    # odd rows: vertices, edge midpoints, hole edge, outside
    pts += [(0.0, 0.0), (4.0, 2.0), (2.0, 0.0), (1.5, 1.0), (1.5, 1.5), (10.0, 10.0)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "i int, x double, y double")
    df = df.withColumn("g", F.lit(None).cast(geo.GEOMETRY_TYPE))
    g = _frame(spark, [_poly(SQUARE, HOLE)]).select("g")
    res = df.drop("g").crossJoin(g).select(
        "i", "x", "y", geo.contains_point("g", "x", "y").alias("c"), geo.intersects_point("g", "x", "y").alias("t")
    ).collect()
    rings = [SQUARE, HOLE]
    for r in res:
        edge = _on_boundary(rings, r["x"], r["y"])
        assert r["c"] == (_ray_inside(rings, r["x"], r["y"]) and not edge)
        assert r["t"] == (_ray_inside(rings, r["x"], r["y"]) or edge)


def test_haversine_known_distance(spark):
    d = spark.range(1).select(geo.haversine_m(F.lit(2.3081911), F.lit(48.8190155), F.lit(2.3636935981), F.lit(48.7951606539))).first()[0]
    assert d == pytest.approx(4853.547, abs=0.01)
    assert geo.haversine_py(2.3081911, 48.8190155, 2.3636935981, 48.7951606539) == pytest.approx(d, abs=1e-6)


def test_wkb_round_trip():
    g = _poly(SQUARE, HOLE)
    blob = _encode_one(3, g["parts"])
    d = decode_wkb_arrow(pa.array([blob, None, b"\x01\x02"], type=pa.binary())).to_pylist()
    assert d[0]["status"] == "ok" and d[0]["kind"] == 3
    assert [(v["x"], v["y"]) for v in d[0]["parts"][0][1]] == [(float(x), float(y)) for x, y in HOLE]
    assert d[1]["status"] == "null" and d[2]["status"] == "bad_wkb"


def test_distance_to_missing_coordinates_is_null(spark):
    frame = spark.createDataFrame([(1.0, None)], "x double, y double")
    assert frame.select(geo.haversine_m("x", "y", F.lit(1.0), F.lit(2.0))).first()[0] is None
