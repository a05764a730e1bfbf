"""Commune (zone) table: decoding, checking, centroids and boxes.

The commune table arrives as GeoParquet: WKB polygons in EPSG:4326 with a name (``nom``) and a
code (``insee``). It is a reference table whose size depends on the territory, not on the volume of
map data, which is why the spatial joins may replicate it (after a size check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake import sql
from geolake.functions import geometry as geo
from geolake.session import table_path, work_dir
from geolake.sources.geoparquet import read_geoparquet


def load_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All commune rows with ``geom`` (decoded struct), ``geom_status`` and ``valid``.

    ``valid`` is true when the geometry decoded to a polygon whose every ring is closed.
    """
    df = read_geoparquet(spark, table_path(data_dir, "communes"), "geometry", 4326)
    return df.withColumn("valid", (F.col("geom_status") == "ok") & geo.polygon_is_valid("geom"))


def valid_communes_with_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communes with closed-ring geometry and their planar area centroid (c_lon, c_lat)."""
    c = load_communes(spark, data_dir).filter("valid").withColumn("_c", geo.centroid("geom"))
    return c.withColumn("c_lon", F.col("_c.x")).withColumn("c_lat", F.col("_c.y")).drop("_c")


def commune_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area-weighted centroid of every commune row; NULL and invalid for bad geometry."""
    df = load_communes(spark, data_dir)
    c = geo.centroid("geom")
    return df.select(
        "insee",
        F.when(F.col("valid"), c["x"]).alias("lon"),
        F.when(F.col("valid"), c["y"]).alias("lat"),
        F.col("valid").alias("valid"),
    )


def commune_bboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box over all stored vertices (open rings included); NULL for NULL geometry."""
    df = load_communes(spark, data_dir)
    b = geo.bbox("geom")
    return df.select("insee", b["xmin"].alias("xmin"), b["ymin"].alias("ymin"), b["xmax"].alias("xmax"), b["ymax"].alias("ymax"))


def decode_commune_geometry(spark: SparkSession, data_dir: str, anomaly_dir: str | None = None) -> DataFrame:
    """Per commune: kind, polygon/ring/point counts and a status ('ok', 'open_ring', 'null', 'bad_wkb').

    Rows that are not 'ok' are written to an anomaly table with the rule name.
    """
    df = load_communes(spark, data_dir)
    g = F.col("geom")
    decoded = F.col("geom_status") == "ok"
    closed = F.forall(geo.rings("geom"), geo.ring_is_closed)
    status = F.when(~decoded, F.col("geom_status")).when(closed, F.lit("ok")).otherwise(F.lit("open_ring"))
    out = df.select(
        "insee",
        F.when(decoded, geo.kind_name(g["kind"])).alias("kind"),
        F.when(decoded, F.size(g["parts"])).alias("n_polygons"),
        F.when(decoded, F.size(geo.rings("geom"))).alias("n_rings"),
        F.when(decoded, F.size(geo.vertices("geom"))).alias("n_points"),
        status.alias("status"),
    )
    target = anomaly_dir or work_dir(spark, "commune_geometry_anomalies")
    out.filter(F.col("status") != "ok").select(
        F.lit("communes").alias("dataset"), "insee", F.col("status").alias("rule")
    ).write.mode("overwrite").parquet(target)
    return out


#: Communes per department, their declared area, and the one whose centroid is nearest to a place.
DEPARTMENT_REPORT = """
WITH placed AS (
  SELECT left(insee, 2) AS department, insee, surf_ha, IF(valid, geo_centroid(geom), NULL) AS centre FROM commune_shapes
), measured AS (
  SELECT *, geo_distance_m(centre.x, centre.y, :longitude, :latitude) AS distance_m FROM placed
), report AS (
  SELECT department, count(*) AS n_communes, CAST(sum(surf_ha) AS DOUBLE) AS surf_ha,
         min(IF(distance_m IS NULL, NULL, named_struct('distance_m', distance_m, 'insee', insee))) AS nearest
  FROM measured GROUP BY department
)
SELECT department, n_communes, surf_ha, nearest.insee AS nearest_insee, nearest.distance_m AS distance_m FROM report
"""


def sql_department_report(spark: SparkSession, data_dir: str, longitude: float = 3.0, latitude: float = 46.3) -> DataFrame:
    """An analyst's report in SQL text over the registered tables, with the place as named parameters."""
    sql.register_tables(spark, data_dir)
    sql.register_functions(spark)
    load_communes(spark, data_dir).createOrReplaceTempView("commune_shapes")
    return spark.sql(DEPARTMENT_REPORT, args={"longitude": float(longitude), "latitude": float(latitude)})
