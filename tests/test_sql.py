"""The SQL surface gives the same answers as the DataFrame functions."""

import pytest
from pyspark.sql import functions as F

from geolake import sql
from geolake.functions import geometry as geo
from geolake.plans import facilities


def test_sql_over_registered_tables(spark, small_dir):
    sql.register_functions(spark)
    names = sql.register_tables(spark, small_dir)
    assert "osm_entities" in names and "communes" in names
    n = spark.sql(
        "SELECT count(*) FROM osm_entities WHERE type = 0 AND geo_in_box(longitude, latitude, 2.9, 46.2, 3.1, 46.4)"
    ).first()[0]
    assert n >= 0
    radius = facilities.facilities_within_radius(spark, small_dir)
    by_sql = spark.sql(
        """
        WITH latest AS (
          SELECT id, max_by(struct(type, latitude, longitude, tags, info.visible AS visible), info.version) AS r
          FROM osm_entities GROUP BY id
        )
        SELECT id, geo_distance_m(3.0, 46.3, r.longitude, r.latitude) AS distance_meter
        FROM latest
        WHERE r.type = 0 AND r.visible AND r.latitude IS NOT NULL AND r.longitude IS NOT NULL
          AND r.tags['amenity'] IN ('hospital', 'clinic', 'doctors')
          AND geo_distance_m(3.0, 46.3, r.longitude, r.latitude) <= 15000
        """
    )
    assert sorted(r["id"] for r in radius.collect()) == sorted(r["id"] for r in by_sql.collect())


def test_department_report_equals_column_functions(spark, small_dir):
    from geolake.functions import geometry as geo
    from geolake.plans.communes import commune_centroids, sql_department_report

    nearest, counts = {}, {}
    for r in commune_centroids(spark, small_dir).collect():
        department = r.insee[:2]
        counts[department] = counts.get(department, 0) + 1
        if r.valid:
            nearest[department] = min(nearest.get(department, (1e9, "")), (geo.haversine_py(r.lon, r.lat, 2.0, 47.0), r.insee))
    got = {r.department: r for r in sql_department_report(spark, small_dir, 2.0, 47.0).collect()}
    assert {d: r.n_communes for d, r in got.items()} == counts
    assert {d: r.nearest_insee for d, r in got.items() if r.nearest_insee} == {d: n[1] for d, n in nearest.items()}
    assert all(abs(got[d].distance_m - n[0]) < 1e-3 for d, n in nearest.items())
