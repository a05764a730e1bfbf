"""Cells found by scan lines equal those that a test of every cell finds."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.functions.geometry import GEOMETRY_TYPE
from geolake.operators.scanlines import cells_in_zones
from geolake.operators.spatial import contains_join

AXES = "x0 double, y0 double, dx double, dy double, width int, height int"


def star(x, y, size, rng, corners=17):
    at = [(x + size * rng.uniform(0.3, 1) * math.cos(a), y + size * rng.uniform(0.3, 1) * math.sin(a)) for a in (2 * math.pi * k / corners for k in range(corners))]
    return [*at, at[0]]


def zones_of(spark, shapes):
    """Polygons by name, each a list of rings."""
    rows = [(name, shape and (3, 4326, [[[(x, y, None) for x, y in ring] for ring in shape]])) for name, shape in shapes.items()]
    return spark.createDataFrame(rows, T.StructType([T.StructField("name", T.StringType()), T.StructField("geom", GEOMETRY_TYPE)]))


def test_runs_equal_a_test_of_every_cell(spark):
    rng = random.Random(4)
    shapes = {str(k): [star(rng.uniform(-3, 3), rng.uniform(40, 44), rng.choice([0.05, 0.4, 2.5]), rng)] for k in range(60)}
    shapes["hole"] = [[(-2.03, 40.03), (2.03, 40.03), (2.03, 43.03), (-2.03, 43.03), (-2.03, 40.03)], star(0, 41.5, 1, rng)]
    shapes["none"] = None
    zones = zones_of(spark, shapes)
    # North-up, south-up, shifted, and one that is given twice.
    axes = [(-3.0, 44.0, 0.1, -0.1, 61, 41), (-3.0, 40.0, 0.1, 0.1, 30, 41), (0.55, 40.25, 0.25, 0.25, 9, 9), (0.55, 40.25, 0.25, 0.25, 9, 9), (50.0, 0.0, 1.0, 1.0, 5, 5)]
    grids = spark.createDataFrame(axes, AXES)
    cells = grids.select("*", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("c")).select("*", F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("r"))
    cells = cells.selectExpr("x0 + c * dx AS lon", "y0 + r * dy AS lat").distinct()
    wanted = {tuple(r) for r in contains_join(cells, zones).select("name", "lon", "lat").collect()}
    found = [tuple(r) for r in cells_in_zones(grids, zones, "name").collect()]
    assert len(found) == len(set(found))
    assert set(found) == wanted
    assert len(wanted) > 500
