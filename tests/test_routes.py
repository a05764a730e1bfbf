"""Pairs still needing a routing call, checked against a brute-force product on built rows."""

import itertools
import json
import os

import pyarrow.parquet as pq

import pytest

from geolake.plans import routes

OK = json.dumps({"code": "Ok", "routes": [{"distance": 1200.5, "duration": 95.0}]})
EMPTY = json.dumps({"code": "NoRoute", "routes": []})

# Made up for the test: three origins, one with two coordinate spellings, and bodies that are
# served, empty, invalid JSON or NULL; one response names a commune outside the destinations.
RESPONSES = [
    (1, 2.35, 48.85, "75056", OK),
    (1, 2.35, 48.85, "69123", EMPTY),
    (1, 2.35, 48.85, "69123", "{not json"),
    (2, 5.37, 43.30, "13055", None),
    (2, 5.37, 43.30, "13055", OK),
    (2, 5.37, 43.30, "99999", OK),
    (3, 1.44, 43.60, "75056", EMPTY),
    (3, 1.45, 43.60, "75056", EMPTY),
]
DESTINATIONS = [("75056", 2.34, 48.86), ("69123", 4.83, 45.76), ("13055", 5.40, 43.28)]


def brute_force():
    origins = sorted({(o, lon, lat) for o, lon, lat, _, _ in RESPONSES})
    served = {(o, d) for o, _, _, d, body in RESPONSES if body == OK}
    return sorted(
        (o, lon, lat, insee, dlon, dlat)
        for (o, lon, lat), (insee, dlon, dlat) in itertools.product(origins, DESTINATIONS)
        if (o, insee) not in served
    )


@pytest.mark.parametrize("limit", [routes.BROADCAST_LIMIT_BYTES, 0])
def test_missing_pairs_match_brute_force(spark, limit):
    responses = spark.createDataFrame(
        RESPONSES, "origin_id bigint, origin_lon double, origin_lat double, dest_insee string, body string"
    )
    destinations = spark.createDataFrame(DESTINATIONS, "insee string, dest_lon double, dest_lat double")
    got = routes.missing_pairs(responses, destinations, broadcast_limit_bytes=limit)
    assert got.columns == ["origin_id", "origin_lon", "origin_lat", "insee", "dest_lon", "dest_lat"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force()


def _served_in_python(body):
    if body is None:
        return False
    try:
        doc = json.loads(body)
    except ValueError:
        return False
    return isinstance(doc, dict) and bool(doc.get("routes"))


def test_routes_to_request_matches_python(spark, small_dir):
    rows = pq.read_table(os.path.join(small_dir, "route_responses.parquet")).to_pylist()
    origins = {(r["origin_id"], r["origin_lon"], r["origin_lat"]) for r in rows}
    served = {(r["origin_id"], r["dest_insee"]) for r in rows if _served_in_python(r["body"])}
    dest = [tuple(r) for r in routes._destinations(spark, small_dir).collect()]
    want = sorted(
        (o, lon, lat, insee, dlon, dlat)
        for (o, lon, lat), (insee, dlon, dlat) in itertools.product(origins, dest)
        if (o, insee) not in served
    )
    got = sorted(tuple(r) for r in routes.routes_to_request(spark, small_dir).collect())
    assert got == want
