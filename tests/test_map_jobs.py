"""Way lines, catchments, exposure, extraction and mixed geometry texts against plain Python or single-format jobs."""

import datetime as dt
import math
from pathlib import Path

from pyspark.sql import functions as F

from geolake.functions import geometry as geo
from geolake.operators.entities import existing_entities
from geolake.plans.ways import way_lines
from geolake.session import read_table

MAP_ROWS = "id long, type int, longitude double, latitude double, nodes array<long>, info struct<version:int,visible:boolean>"


def test_way_lines_of_made_up_map(spark):
    rows = [
        (1, 0, 0.0, 0.0, None, (1, True)), (2, 0, 1.0, 0.0, None, (1, True)), (2, 0, 5.0, 0.0, None, (0, True)),
        (3, 0, 2.0, 0.0, None, (1, True)), (3, 0, 2.0, 0.0, None, (2, False)),  # deleted later
        (1, 1, None, None, [1, 2, 3, 2, 1], (1, True)),  # shares its id with a node
        (2, 1, None, None, [], (1, True)), (3, 1, None, None, [9, None], (1, True)), (4, 1, None, None, [1], (2, True)),
        (5, 1, None, None, None, (1, True)), (6, 1, None, None, [1, 2], (1, False)),
        (7, 1, None, None, [2, 1], (1, True)), (7, 1, None, None, [1, 2], (1, True)),
    ]
    got = {r.id: r for r in way_lines(spark.createDataFrame(rows, MAP_ROWS)).collect()}
    degree = math.radians(1) * geo.EARTH_RADIUS_M
    want = {1: (5, 1, True, [0, 1, 1, 0], 2 * degree), 2: (0, 0, False, [], 0), 3: (2, 2, False, [], 0), 4: (1, 0, False, [0], 0), 7: (2, 0, False, [0, 1], degree)}
    assert got.keys() == want.keys()
    for key, (n, missing, closed, xs, length) in want.items():
        r = got[key]
        assert (r.n_nodes, r.n_missing, r.closed, [v.x for v in r.line]) == (n, missing, closed, xs)
        assert abs(r.length_m - length) < 1e-6


def test_existing_entities_take_only_the_highest_version(spark):
    rows = [(1, 0, 3.0, 0.0, None, (1, True)), (1, 0, None, None, None, (2, True)), (2, 0, 2.0, 0.0, None, (1, True)), (2, 0, 1.0, 0.0, None, (1, True))]
    frame = spark.createDataFrame(rows, MAP_ROWS)
    best = existing_entities(frame, ["id"], F.col("longitude").isNotNull(), {"lon": F.col("longitude")})
    assert [tuple(r) for r in best.collect()] == [(2, 1.0)]
