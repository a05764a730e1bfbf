"""Layers that are replaced, searched by window and brought to one reference system."""

import math

import pytest
from pyspark.sql import functions as F
from geolake.plans import storage
from geolake.plans.communes import load_communes
from geolake.sources.layers import files_in_window, meets_window


def polygon(*rings):
    """A polygon as a struct of made-up rings, each a list of (x, y)."""
    vertex = lambda p: F.struct(F.lit(float(p[0])).alias("x"), F.lit(float(p[1])).alias("y"), F.lit(None).cast("double").alias("z"))
    part = F.array(*(F.array(*map(vertex, [*ring, ring[0]])) for ring in rings))
    return F.struct(F.lit(3).cast("tinyint").alias("kind"), F.lit(4326).alias("srid"), F.array(part).alias("parts"))


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


@pytest.mark.parametrize(
    ("rings", "meets"),
    [
        ([square(1, 1, 1)], True),  # inside the window
        ([square(-5, -5, 20)], True),  # around it
        ([square(-5, -5, 20), square(-1, -1, 6)], False),  # the window lies in a hole
        ([square(-5, -5, 20), square(1, 1, 1)], True),
        ([[(-1, 2), (5, 2), (5, 2.1)]], True),  # an edge crosses it without a vertex inside
        ([[(3.9, -3), (9, -3), (9, 3)]], False),  # only its box meets the window
        ([square(4, 4, 1)], True),  # a corner is shared
        ([square(5, 5, 1)], False),
    ],
)
def test_polygons_that_meet_a_window(spark, rings, meets):
    assert spark.range(1).select(polygon(*rings).alias("g")).select(meets_window("g", (0.0, 0.0, 4.0, 4.0))).first()[0] is meets


def test_a_window_opens_only_its_files(spark, small_dir, tmp_path):
    root = str(tmp_path)
    window = (2.9, 46.2, 3.1, 46.4)
    found = storage.communes_in_window(spark, small_dir, window, root, files=12)
    opened = {r[0].rsplit("/", 1)[1] for r in found.select(F.input_file_name()).distinct().collect()}
    assert {f.rsplit("/", 1)[1] for f in files_in_window(spark, root, window)} >= opened
    assert 0 < len(files_in_window(spark, root, window)) < 12
    assert files_in_window(spark, root, (100.0, 0.0, 101.0, 1.0)) == []
    valid = {r.insee for r in load_communes(spark, small_dir).filter("valid").select("insee").collect()}
    everything = storage.communes_in_window(spark, small_dir, (-180.0, -90.0, 180.0, 90.0), root, files=3)
    assert {r.insee for r in everything.collect()} == valid
    small, large = ({r.insee for r in storage.communes_in_window(spark, small_dir, w).collect()} for w in (window, storage.LAYER_WINDOW))
    assert small and small < large < valid
