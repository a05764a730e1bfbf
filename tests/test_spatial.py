"""Grid spatial joins equal brute force on small made-up inputs, including awkward rows."""

import random
import re

from pyspark.sql import functions as F

from geolake.functions import geometry as geo
from geolake.operators import spatial


def _diamond(cx, cy, rx, ry):
    ring = [(cx - rx, cy), (cx, cy - ry), (cx + rx, cy), (cx, cy + ry), (cx - rx, cy)]
    return {"kind": 3, "srid": 4326, "parts": [[[{"x": float(x), "y": float(y), "z": None} for x, y in ring]]]}


def test_contains_join_equals_brute_force(spark):
    rnd = random.Random(3)
    zones = [(f"z{i}", _diamond(rnd.uniform(0, 3), rnd.uniform(45, 47), rnd.uniform(0.05, 0.6), rnd.uniform(0.05, 0.6))) for i in range(25)]
    pts = [(i, rnd.uniform(-0.5, 3.5), rnd.uniform(44.5, 47.5)) for i in range(2000)]
    # odd rows: a point on a vertex, repeated points, NULL coordinates
    pts += [(5000, zones[0][1]["parts"][0][0][0]["x"], zones[0][1]["parts"][0][0][0]["y"]), (5001, 1.0, 46.0), (5001, 1.0, 46.0), (5002, None, 46.0)]
    zdf = spark.createDataFrame(zones, f"insee string, geom {geo.GEOMETRY_TYPE.simpleString()}")
    pdf = spark.createDataFrame(pts, "id long, lon double, lat double")
    got = sorted((r["id"], r["insee"]) for r in spatial.contains_join(pdf, zdf).select("id", "insee").collect())
    want = sorted(
        (r["id"], r["insee"])
        for r in pdf.join(zdf).filter(geo.contains_point("geom", "lon", "lat")).select("id", "insee").collect()
    )
    assert got == want and len(got) > 50
    # a coarse and a fine grid give the same pairs
    fine = sorted((r["id"], r["insee"]) for r in spatial.contains_join(pdf, zdf, width=0.01).select("id", "insee").collect())
    assert fine == want
    # the JVM-only exact test agrees with the vectorized one
    jvm = sorted((r["id"], r["insee"]) for r in spatial.contains_join(pdf, zdf, vectorized=False).select("id", "insee").collect())
    assert jvm == want
    inclusive = {(r["id"], r["insee"]) for r in spatial.contains_join(pdf, zdf, strict=False).select("id", "insee").collect()}
    assert set(want) <= inclusive and (5000, "z0") in inclusive


def test_distance_join_equals_brute_force(spark):
    rnd = random.Random(5)
    anchors = [(f"a{i}", rnd.uniform(2, 4), rnd.uniform(45, 47)) for i in range(30)]
    pts = [(i, rnd.uniform(1.8, 4.2), rnd.uniform(44.8, 47.2)) for i in range(3000)]
    adf = spark.createDataFrame(anchors, "insee string, a_lon double, a_lat double")
    pdf = spark.createDataFrame(pts, "id long, lon double, lat double")
    radius = 12000.0
    got = {(r["id"], r["insee"]) for r in spatial.distance_join(pdf, adf, radius).collect()}
    want = {
        (i, a) for i, x, y in pts for a, ax, ay in anchors if geo.haversine_py(ax, ay, x, y) <= radius
    }
    assert got == want and len(want) > 20


def test_knn_join_equals_brute_force(spark):
    rnd = random.Random(11)
    origins = [(i, rnd.uniform(0, 5), rnd.uniform(43, 49)) for i in range(40)]
    targets = [(1000 + j, rnd.uniform(0, 5), rnd.uniform(43, 49)) for j in range(300)]
    # a dense cluster and an exact tie
    targets += [(2000 + j, 2.5 + j * 1e-5, 46.0) for j in range(50)] + [(3000, 0.0, 43.0), (3001, 0.0, 43.0)]
    odf = spark.createDataFrame(origins, "origin int, o_lon double, o_lat double")
    tdf = spark.createDataFrame(targets, "id long, lon double, lat double")
    k = 3
    got = {(r["origin"], r["rank"]): r["id"] for r in spatial.knn_join(odf, tdf, k, "origin", "id", initial_radius_m=2000).collect()}
    for o, ox, oy in origins:
        ranked = sorted(targets, key=lambda t: (geo.haversine_py(ox, oy, t[1], t[2]), t[0]))[:k]
        for rank, t in enumerate(ranked, start=1):
            assert got[(o, rank)] == t[0]
    assert len(got) == len(origins) * k


def test_knn_join_with_fewer_targets_than_k(spark):
    odf = spark.createDataFrame([(1, 3.0, 46.0)], "origin int, o_lon double, o_lat double")
    tdf = spark.createDataFrame([(1, -120.0, -40.0), (2, 170.0, 80.0)], "id long, lon double, lat double")
    rows = spatial.knn_join(odf, tdf, 5, "origin", "id").orderBy("rank").collect()
    assert [r["id"] for r in rows] == [1, 2] or [r["id"] for r in rows] == [2, 1]
    assert len(rows) == 2


def test_contains_join_plan_has_no_nested_loop(spark):
    zdf = spark.createDataFrame([("z", _diamond(1, 46, 0.5, 0.5))], f"insee string, geom {geo.GEOMETRY_TYPE.simpleString()}")
    pdf = spark.createDataFrame([(1, 1.0, 46.0)], "id long, lon double, lat double")
    plan = spatial.contains_join(pdf, zdf)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "HashJoin" in plan
    assert "BatchEvalPython" not in plan
    assert F is not None


def test_top_k_limits_each_group_before_the_shuffle(spark):
    pairs = spark.range(1000).select((F.col("id") % 3).alias("o"), F.col("id").alias("t"), (F.col("id") * 7 % 101).alias("distance_m"))
    top = spatial.top_k(pairs, ["o"], [F.col("distance_m"), F.col("t")], 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert top.count() == 9


def test_one_huge_zone_leaves_the_cells_of_others_alone(spark):
    """Zones from 0.1 to 60 degrees wide, a repeated one and points on their corners."""
    squares = [(f"s{i}-{j}", i / 10, j / 10, 0.1) for i in range(12) for j in range(12)] + [("huge", -20.0, -20.0, 60.0), ("huge-again", -20.0, -20.0, 60.0)]
    zones = spark.createDataFrame(squares, "zone string, x double, y double, side double").selectExpr(
        "zone", "named_struct('kind', 3Y, 'srid', 4326, 'parts', array(array(array(named_struct('x', x, 'y', y), named_struct('x', x + side, 'y', y),"
        " named_struct('x', x + side, 'y', y + side), named_struct('x', x, 'y', y + side), named_struct('x', x, 'y', y))))) AS geom"
    )
    spots = [(k, (k * 37 % 151) / 100 - 0.1, (k * 53 % 149) / 100 - 0.1) for k in range(300)] + [(300, 30.0, 30.0), (301, 90.0, 0.0), (302, None, 0.0)]
    points = spark.createDataFrame(spots, "id int, lon double, lat double")
    want = sorted(
        (k, name) for k, px, py in spots if px is not None for name, x, y, side in squares if x < px < x + side and y < py < y + side
    )
    joined = spatial.contains_join(points, zones)
    assert sorted((r.id, r.zone) for r in joined.select("id", "zone").collect()) == want
    small = spatial.zone_cells(zones.filter("zone NOT LIKE 'huge%'"), "geom").count()
    assert spatial.zone_cells(zones, "geom").count() <= small + 2 * 9
    tested = re.findall(r"ArrowEvalPython .*", joined.select("id", "zone")._jdf.queryExecution().executedPlan().toString())
    assert tested and not any("geom#" in line for line in tested)  # no polygon travels with a point
