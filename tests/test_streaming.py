"""Streaming jobs: batches in any order, restarts and re-deliveries give the batch answer."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from geolake.functions import geometry as geo
from geolake.operators import entities as ent
from geolake.plans.facilities import count_per_zone
from geolake.streaming import entities as st

INFO = "struct<version:int, timestamp:timestamp, changeset:bigint, uid:int, user_sid:string, visible:boolean>"
SCHEMA = (
    "id long, type tinyint, latitude double, longitude double, nodes array<bigint>, "
    "relations array<struct<id:bigint,type:string,role:string>>, tags map<string,string>, info " + INFO
)


def _row(i, version, lon, lat, amenity, visible=True):
    ts = dt.datetime(2020, 1, 1)
    tags = {"amenity": amenity} if amenity else None
    return (i, 0, lat, lon, [], [], tags, (version, ts, 1, 1, "u", visible))


# Made-up map edits: facilities that move, lose their tag, get deleted, arrive out of order.
BATCHES = [
    [_row(1, 2, 1.5, 46.5, "hospital"), _row(2, 1, 2.5, 46.5, "clinic"), _row(3, 1, 1.2, 46.2, "doctors")],
    [_row(1, 1, 2.5, 46.5, "hospital"), _row(2, 2, 2.5, 46.5, "clinic", visible=False), _row(4, 1, 1.5, 46.7, "clinic")],
    [_row(4, 2, 2.6, 46.6, "clinic"), _row(3, 2, 1.2, 46.2, "hospital"), _row(5, 1, 3.5, 48.0, "hospital")],
    [_row(4, 2, 2.6, 46.6, "clinic"), _row(1, 3, 1.5, 46.5, "school")],
]


def _square(x0, y0, x1, y1):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return {"kind": 3, "srid": 4326, "parts": [[[{"x": float(x), "y": float(y), "z": None} for x, y in ring]]]}


def _source(spark, landing, max_files=None):
    reader = spark.readStream.schema(spark.createDataFrame([], SCHEMA).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(landing, "*", "*.parquet"))


def _land(spark, batches):
    landing = tempfile.mkdtemp(prefix="edits-")
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"osm_entities_{k:03d}.parquet"))
    return landing


def test_snapshot_upsert_matches_batch(spark):
    landing = _land(spark, BATCHES)
    root = tempfile.mkdtemp(prefix="snap-")
    got = {r["id"]: r["version"] for r in st.upsert_stream(spark, _source(spark, landing, 1), root, buckets=4).collect()}
    allrows = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    want = {r["id"]: r["version"] for r in ent.latest_versions(allrows).collect()}
    assert got == want == {1: 3, 3: 2, 4: 2, 5: 1}
    # a restart with one more delivery, including a stale version, continues from the checkpoint
    spark.createDataFrame([_row(5, 0, 0.0, 0.0, None, visible=False), _row(6, 1, 2.0, 46.0, "clinic")], SCHEMA).coalesce(1).write.parquet(
        os.path.join(landing, "osm_entities_late.parquet"))
    got2 = {r["id"]: r["version"] for r in st.upsert_stream(spark, _source(spark, landing), root, buckets=4).collect()}
    assert got2 == {**want, 6: 1}


def test_counts_stream_matches_batch(spark):
    landing = _land(spark, BATCHES)
    zones = spark.createDataFrame(
        [("A", _square(1.0, 46.0, 2.0, 47.0)), ("B", _square(2.0, 46.0, 3.0, 47.0)), ("C", _square(3.0, 47.5, 4.0, 48.5))],
        f"insee string, geom {geo.GEOMETRY_TYPE.simpleString()}",
    )
    src = _source(spark, landing, 1)
    got = {r["insee"]: r["hospital_count"] for r in st.counts_stream(spark, src, zones, tempfile.mkdtemp(prefix="cnt-"), buckets=4).collect()}
    allrows = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    want = {r["insee"]: r["hospital_count"] for r in count_per_zone(ent.current_facilities(allrows), zones).collect()}
    assert got == want == {"A": 1, "B": 1, "C": 1}
    assert F is not None


def test_an_equal_version_changes_nothing(spark):
    """A made-up second row with the stored version but another place."""
    columns = "id long, type tinyint, latitude double, longitude double, tags map<string,string>, version int, timestamp timestamp, visible boolean"
    row = lambda lat: spark.createDataFrame([(1, 0, lat, 1.0, None, 3, dt.datetime(2020, 1, 1), True)], columns)
    assert st.merge_state(row(5.0), row(9.0)).first().latitude == 5.0
    assert st.merge_state(row(9.0), row(5.0)).first().latitude == 9.0


def _in_parts(spark, frame, name):
    """A data folder whose table is itself a folder of several files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    frame.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_snapshot_of_a_table_of_several_files(spark):
    folder = _in_parts(spark, spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA), "osm_entities")
    assert {r.id: r.version for r in st.entity_snapshot_upsert(spark, folder).collect()} == {1: 3, 3: 2, 4: 2, 5: 1}


def test_counts_of_a_table_of_several_files(spark):
    folder = _in_parts(spark, spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA), "osm_entities")
    zones = spark.createDataFrame([("B", _square(2.0, 46.0, 3.0, 47.0))], f"insee string, geom {geo.GEOMETRY_TYPE.simpleString()}")
    edits = st.entity_stream(spark, folder, "osm_entities.parquet")
    assert [tuple(r) for r in st.counts_stream(spark, edits, zones, tempfile.mkdtemp(prefix="cnt-"), buckets=4).collect()] == [("B", 1)]
