"""Facility and commune jobs on the small tables against an independent pure-Python computation."""

import math
import os
import struct

import pyarrow.parquet as pq
import pytest

from geolake.plans import communes, facilities

R = 6371008.7714


def _rings(wkb):
    """Rings of a little/big-endian WKB Polygon or MultiPolygon, read independently of the library."""
    out = []

    def geom(pos):
        end = "<" if wkb[pos] == 1 else ">"
        (t,) = struct.unpack_from(end + "I", wkb, pos + 1)
        pos += 5
        if t == 3:
            (nr,) = struct.unpack_from(end + "I", wkb, pos)
            pos += 4
            for _ in range(nr):
                (n,) = struct.unpack_from(end + "I", wkb, pos)
                pos += 4
                out.append([struct.unpack_from(end + "dd", wkb, pos + 16 * k) for k in range(n)])
                pos += 16 * n
            return pos
        (ng,) = struct.unpack_from(end + "I", wkb, pos)
        pos += 4
        for _ in range(ng):
            pos = geom(pos)
        return pos

    geom(0)
    return out


def _closed(rings):
    return all(len(r) >= 4 and r[0] == r[-1] for r in rings)


def _inside(rings, x, y):
    odd, on = False, False
    for r in rings:
        for (ax, ay), (bx, by) in zip(r, r[1:]):
            o = (bx - ax) * (y - ay) - (x - ax) * (by - ay)
            if o == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                on = True
            if (ay > y) != (by > y) and ((by > ay and o > 0) or (by <= ay and o < 0)):
                odd = not odd
    return odd and not on


def _centroid(rings):
    sx, sy = rings[0][0]
    area = mx = my = 0.0
    for j, r in enumerate(rings):
        s = ex = ey = 0.0
        for (ax, ay), (bx, by) in zip(r, r[1:]):
            c = (ax - sx) * (by - sy) - (bx - sx) * (ay - sy)
            s += c
            ex += ((ax - sx) + (bx - sx)) * c
            ey += ((ay - sy) + (by - sy)) * c
        sign = -1.0 if j > 0 else 1.0
        w = sign * math.copysign(1.0, s) if s else 0.0
        area += sign * abs(s) / 2
        mx += w * ex / 6
        my += w * ey / 6
    return sx + mx / area, sy + my / area


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


@pytest.fixture(scope="module")
def tables(small_dir):
    c = pq.read_table(os.path.join(small_dir, "communes.parquet")).to_pandas()
    o = pq.read_table(os.path.join(small_dir, "osm_entities.parquet")).to_pandas()
    zones = {}
    for insee, g in zip(c.insee, c.geometry):
        if g is not None:
            rings = _rings(g)
            if _closed(rings):
                zones[insee] = rings
    o["version"] = o["info"].map(lambda i: i["version"])
    o["visible"] = o["info"].map(lambda i: i["visible"])
    latest = o.sort_values("version").groupby("id").tail(1)
    amen = latest.tags.map(lambda t: dict(t).get("amenity") if t is not None else None)
    fac = latest[(latest.type == 0) & latest.visible & latest.latitude.notna() & latest.longitude.notna() & amen.isin(["hospital", "clinic"])]
    return zones, fac


def test_facilities_per_commune(spark, small_dir, tables):
    zones, fac = tables
    want = {}
    for fid, x, y in zip(fac.id, fac.longitude, fac.latitude):
        for insee, rings in zones.items():
            if _inside(rings, x, y):
                want[insee] = want.get(insee, 0) + 1
    got = {r["insee"]: r["hospital_count"] for r in facilities.facilities_per_commune(spark, small_dir).collect()}
    assert got == want and want


def test_commune_centroids(spark, small_dir, tables):
    zones, _ = tables
    got = {r["insee"]: (r["lon"], r["lat"]) for r in communes.commune_centroids(spark, small_dir).collect() if r["valid"]}
    assert set(got) == set(zones)
    for insee, rings in zones.items():
        assert got[insee] == pytest.approx(_centroid(rings), abs=1e-9)


def test_knn_facilities(spark, small_dir, tables):
    zones, fac = tables
    got = {(r["insee"], r["rank"]): r["id"] for r in facilities.knn_facilities_per_commune(spark, small_dir).collect()}
    pts = list(zip(fac.id, fac.longitude, fac.latitude))
    for insee, rings in zones.items():
        cx, cy = _centroid(rings)
        ranked = sorted(pts, key=lambda p: (_hav(cx, cy, p[1], p[2]), p[0]))[:3]
        assert [got.get((insee, k)) for k in (1, 2, 3)][: len(ranked)] == [p[0] for p in ranked]


def test_facilities_within_radius_order(spark, small_dir):
    rows = facilities.facilities_within_radius(spark, small_dir).collect()
    d = [r["distance_meter"] for r in rows]
    assert d == sorted(d) and all(v <= 15000 for v in d)
