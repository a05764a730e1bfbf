"""Jobs over small made-up tables whose results are worked out by hand."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.functions.geometry import GEOMETRY_TYPE
from geolake.plans import catalog, facilities, storage
from geolake.sources.wkb import encode_wkb

INFO = "struct<version:int, timestamp:timestamp, changeset:bigint, uid:int, user_sid:string, visible:boolean>"
ENTITIES = "id long, type tinyint, latitude double, longitude double, nodes array<bigint>, relations array<struct<id:bigint,type:string,role:string>>, tags map<string,string>, info " + INFO
GRID = "path string, modified timestamp, format string, variable string, time_value double, time_units string, width int, height int, x0 double, y0 double, dx double, dy double"


def square(x, y, side=0.04):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def entity(key, version, lon, lat, amenity, visible=True):
    return (key, 0, lat, lon, [], [], {"amenity": amenity}, (version, dt.datetime(2020, 1, 1), 1, 1, "u", visible))


@pytest.fixture(scope="module")
def region(spark, tmp_path_factory):
    """The anchor, a neighbour 3 km east, one 40 km east, a hole, an open ring and no geometry."""
    folder = tmp_path_factory.mktemp("region")
    shapes = {
        "94999": ("Velmont", [square(3.0, 46.0)]),
        "00001": ("Next, \"Door\"", [square(3.04, 46.0)]),
        "00002": ("Far", [square(3.5, 46.0)]),
        "00003": ("Holed", [square(2.9, 46.0), square(2.91, 46.01, 0.02)]),
        "00004": ("Open", [square(2.8, 46.0)[:-1]]),
        "00005": ("None", None),
    }
    rows = [(insee, nom, 1.5, "fr:x", rings and (3, 4326, [[[(x, y, None) for x, y in ring] for ring in rings]])) for insee, (nom, rings) in shapes.items()]
    kind = T.StructType([T.StructField("insee", T.StringType()), T.StructField("nom", T.StringType()), T.StructField("surf_ha", T.DoubleType()), T.StructField("wikipedia", T.StringType()), T.StructField("geom", GEOMETRY_TYPE)])
    spark.createDataFrame(rows, kind).withColumn("geometry", encode_wkb("geom")).drop("geom").write.parquet(f"{folder}/communes.parquet")
    edits = [
        entity(1, 1, 3.02, 46.02, "hospital"),
        entity(2, 1, 3.02, 46.02, "school"),
        entity(2, 2, 3.03, 46.03, "clinic"),  # became a clinic
        entity(3, 1, 3.06, 46.02, "clinic"),
        entity(4, 1, 3.06, 46.02, "hospital"),
        entity(4, 2, 3.06, 46.02, "hospital", visible=False),  # was deleted
        entity(5, 1, 3.04, 46.02, "hospital"),  # on the border of two communes
        entity(6, 1, 3.52, 46.02, "hospital"),
        entity(7, 1, 2.92, 46.02, "hospital"),  # in the hole
        entity(8, 1, 2.905, 46.005, "hospital"),
        entity(9, 1, 2.82, 46.02, "hospital"),  # in the open ring
        entity(10, 1, 3.01, 46.01, "Hospital"),  # another spelling
    ]
    spark.createDataFrame(edits, ENTITIES).write.parquet(f"{folder}/osm_entities.parquet")
    return str(folder)


def test_facilities_of_all_communes(spark, region):
    rows = [(r.insee, r.hospital_count) for r in facilities.facilities_per_commune_all(spark, region).collect()]
    assert rows == [("00004", 0), ("00005", 0), ("00001", 1), ("00002", 1), ("00003", 1), ("94999", 2)]


def test_facilities_around_the_anchor(spark, region):
    near = {r.insee: (r.name, r.hospital_count) for r in facilities.facility_count_near_anchor(spark, region).collect()}
    assert near == {"94999": ("velmont", 2), "00001": ('next, "door"', 1), "00003": ("holed", 1)}
    assert {r.insee for r in facilities.communes_near_by_buffer(spark, region).collect()} == {"94999", "00001", "00003"}


def test_wkt_as_csv(spark, region, tmp_path):
    found = {r.insee: r.wkt for r in storage.write_wkt_csv(spark, region, str(tmp_path / "csv")).collect()}
    assert found["94999"] == "POLYGON ((3 46, 3.04 46, 3.04 46.04, 3 46.04, 3 46))"
    assert found["00005"] is None
    read = spark.read.csv(str(tmp_path / "csv"), header=True, escape='"').collect()
    assert {r.insee: r.wkt for r in read} == found
    assert {r.nom for r in read} >= {'Next, "Door"'}


def test_footprint_counts_the_bytes_of_each_format(spark, region, tmp_path):
    rows = storage.storage_footprint(spark, region, str(tmp_path)).collect()
    files = [p for p in Path(tmp_path).rglob("part-*") if p.suffix != ".crc"]
    assert len(rows) == 4
    assert all(0 < r.bytes <= sum(p.stat().st_size for p in files) for r in rows)


def test_code_lists_and_their_terms(spark, tmp_path):
    lists = {"A ": "code;label\r\n0001;été;x\r\n\r\n2\r\n".encode(), "B": "code;label\n1;été\n".encode("latin-1"), "C": b""}
    frame = spark.createDataFrame([(n, f"Title {n}", None, None, bytearray(c)) for n, c in lists.items()], "nomenclature string, titre string, variables_liees string, nombre_lignes int, code_file binary")
    frame.write.parquet(str(tmp_path / "nomenclatures.parquet"))
    rows = sorted(tuple(r) for r in catalog.ingest_code_lists(spark, str(tmp_path)).collect())
    assert rows == [("A ", 1, "0001", "été;x"), ("A ", 2, "2", None), ("B", 1, "1", "été")]
    terms = {r.name: r for r in catalog.glossary_terms(spark, str(tmp_path), str(tmp_path / "csv")).collect()}
    assert terms["B"].description == "Title B \n | code | label |\n| --- | --- |\n| 1 | été |"
    assert terms["C"].description == "Title C \n "
    assert (terms["A"].synonyms, terms["A"].owner, terms["A"].status) == ("a", "user;admin", "Approved")
