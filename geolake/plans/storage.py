"""Map-entity snapshot jobs and the spatial sinks: GeoParquet, WKT CSV, GeoJSON lines, WKB Parquet."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.functions import geometry as geo
from geolake.functions import projections as proj
from geolake.operators import entities as ent
from geolake.plans.communes import load_communes
from geolake.session import KEEP_SPACES, read_table, work_dir
from geolake.sources import geoparquet as gp
from geolake.sources.layers import publish_layer, read_window
from geolake.sources.texts import geojson_feature, to_wkt

#: Ids looked up by the row-detail job.
DETAIL_IDS = (1, 2, 3, 17, 4242)
#: The window of the range query: xmin, ymin, xmax, ymax in degrees, edges inclusive.
WINDOW = (2.9, 46.2, 3.1, 46.4)
#: The window of the polygon layer query.
LAYER_WINDOW = (2.0, 45.5, 4.0, 47.0)


def _osm(spark, data_dir):
    return read_table(spark, data_dir, "osm_entities")


def latest_entity_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per entity id (repeats, older versions and deletions dropped), written as
    the snapshot table in place of the previous one."""
    snap = ent.latest_versions(_osm(spark, data_dir))
    target = out_dir or work_dir(spark, "entity_snapshot")
    snap.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def entity_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-NULL values per top-level column of the map extract."""
    return ent.row_counts(_osm(spark, data_dir))


def backfill_amenity_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amenity tag of every stored row, with a sentinel where the tag is missing."""
    return ent.backfill_tag(_osm(spark, data_dir), "amenity")


def entity_details(spark: SparkSession, data_dir: str, ids=DETAIL_IDS) -> DataFrame:
    """All stored rows of the requested ids."""
    return ent.entity_details(_osm(spark, data_dir), ids)


def nodes_in_window(spark: SparkSession, data_dir: str, window=WINDOW) -> DataFrame:
    """Current visible nodes inside a lon/lat window (edges inclusive) with their amenity tag."""
    xmin, ymin, xmax, ymax = window
    nodes = ent.current_nodes(_osm(spark, data_dir), with_amenity=True)
    inside = F.col("lon").between(xmin, xmax) & F.col("lat").between(ymin, ymax)
    return nodes.filter(inside).select("id", "lon", "lat", "amenity")


def reproject_to_lambert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current node coordinates in EPSG:2154 metres."""
    nodes = ent.current_nodes(_osm(spark, data_dir))
    x, y = proj.lambert93_forward("lon", "lat")
    return nodes.select("id", x.alias("x"), y.alias("y"))


def reproject_to_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current node coordinates in EPSG:3857 metres (NULL beyond the latitude limit)."""
    nodes = ent.current_nodes(_osm(spark, data_dir))
    x, y = proj.mercator_forward("lon", "lat")
    return nodes.select("id", x.alias("x"), y.alias("y"))


# ------------------------------------------------------------------------------------- sinks


def _communes_with_bbox(spark, data_dir):
    c = load_communes(spark, data_dir)
    return c.withColumn("bbox", geo.bbox("geom"))


def write_communes_geoparquet(spark: SparkSession, data_dir: str, path: str, files: int | None = None) -> None:
    """The commune table as GeoParquet 1.1.0, clustered by location, with a bbox covering."""
    c = _communes_with_bbox(spark, data_dir)
    gp.write_geoparquet(
        c.select("insee", "nom", "wikipedia", "surf_ha", "geometry", "bbox",
                 F.col("bbox.xmin").alias("_x"), F.col("bbox.ymin").alias("_y")),
        path,
        cluster_by=("_x", "_y"),
        files=files,
    )


def communes_in_window(spark: SparkSession, data_dir: str, window=LAYER_WINDOW, out_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Communes that share a point with a longitude-latitude window, from a stored layer whose files it selects."""
    root = out_dir or work_dir(spark, "communes_layer")
    communes = _communes_with_bbox(spark, data_dir).select("insee", "nom", "geometry", "bbox", F.col("bbox.xmin").alias("_x"), F.col("bbox.ymin").alias("_y"))
    publish_layer(communes, root, cluster_by=("_x", "_y"), files=files)
    return read_window(spark, root, window).select("insee", "nom", "geometry")


def write_geoparquet_communes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the communes as GeoParquet and return the written table read back as Parquet."""
    target = out_dir or work_dir(spark, "communes_geoparquet")
    write_communes_geoparquet(spark, data_dir, target)
    return spark.read.parquet(target).select("insee", "nom", "geometry", "bbox")


def geoparquet_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the communes as GeoParquet and list version, CRS, types and covering of each file."""
    target = out_dir or work_dir(spark, "communes_geoparquet")
    write_communes_geoparquet(spark, data_dir, target)
    return gp.geoparquet_inventory(spark, target)


def write_wkt_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Communes as a UTF-8 CSV of WKT text plus attributes (undecodable geometry left out)."""
    c = load_communes(spark, data_dir).filter(F.col("geom_status").isin("ok", "null"))
    out = c.select("insee", "nom", to_wkt("geom").alias("wkt"))
    target = out_dir or work_dir(spark, "communes_wkt_csv")
    out.write.mode("overwrite").option("header", True).option("escape", '"').options(encoding="UTF-8", **KEEP_SPACES).csv(target)
    return out


def _file_stats(spark: SparkSession, path: str, suffix: str) -> tuple[int, int]:
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", "true").load(path)
        .select("path", "length")
        .filter(~F.element_at(F.split("path", "/"), -1).startswith("_") & ~F.col("path").contains("/_temporary/"))
    )
    r = listing.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).first()
    return int(r["files"]), int(r["bytes"])


def storage_footprint(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the communes in four formats to fresh folders and compare files and bytes on disk.

    Write times are kept in the ``write_seconds`` column of the timing table written beside.
    """
    root = out_dir or work_dir(spark, "storage_footprint")
    c = load_communes(spark, data_dir).cache()
    rows = c.count()
    results = []

    def timed(fmt, fn, suffix):
        t0 = time.perf_counter()
        fn(f"{root}/{fmt}")
        dt = time.perf_counter() - t0
        files, nbytes = _file_stats(spark, f"{root}/{fmt}", suffix)
        results.append((fmt, rows, files, nbytes, dt))

    timed("geoparquet", lambda p: gp.write_geoparquet(
        c.select("insee", "nom", "geometry", geo.bbox("geom").alias("bbox")), p), ".parquet")
    timed("geojson", lambda p: c.select(
        F.when(F.col("geom").isNotNull(), geojson_feature("geom", F.struct("insee", "nom"))).otherwise(
            F.to_json(F.struct(F.lit("Feature").alias("type"), F.lit(None).cast("string").alias("geometry"),
                               F.struct("insee", "nom").alias("properties")), {"ignoreNullFields": "false"})
        ).alias("value")
    ).write.mode("overwrite").text(p), ".txt")
    timed("wkt_csv", lambda p: c.select("insee", "nom", to_wkt("geom").alias("wkt")).write.mode("overwrite").option(
        "header", True).options(escape='"', **KEEP_SPACES).csv(p), ".csv")
    timed("wkb_parquet", lambda p: c.select("insee", "nom", F.col("geometry").alias("wkb")).write.mode("overwrite").parquet(p), ".parquet")
    c.unpersist()
    stats = spark.createDataFrame(results, "format string, rows bigint, files bigint, bytes bigint, write_seconds double")
    stats.write.mode("overwrite").parquet(f"{root}/_timings")
    return stats.select("format", "rows", "files", "bytes")


#: Rows and non-NULL values per column of the map extract, as SQL.
ENTITY_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count({c}) AS non_null FROM osm_entities"
    for c in ("id", "type", "latitude", "longitude", "nodes", "relations", "tags", "info")
)

#: Current visible nodes in web Mercator, as SQL (latest version per id by window).
REPROJECT_TO_MERCATOR_SQL = """
WITH ranked AS (
  SELECT id, type, latitude, longitude, info.visible AS visible,
         row_number() OVER (PARTITION BY id ORDER BY info.version DESC) AS rn
  FROM osm_entities
)
SELECT id,
       CASE WHEN abs(latitude) <= 85.06 THEN 6378137.0 * radians(longitude) END AS x,
       CASE WHEN abs(latitude) <= 85.06 THEN 6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS y
FROM ranked
WHERE rn = 1 AND type = 0 AND visible AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

#: Every stored row of the requested ids, as SQL.
ENTITY_DETAILS_SQL = """
SELECT id, type, latitude, longitude, info.version AS version, info.visible AS visible, tags
FROM osm_entities WHERE id IN (1, 2, 3, 17, 4242)
"""

#: The amenity tag of every stored row with the sentinel, as SQL.
BACKFILL_AMENITY_TAG_SQL = """
SELECT id, info.version AS version,
       CASE WHEN tags IS NULL OR NOT map_contains(tags, 'amenity') THEN 'Raté' ELSE nullif(tags['amenity'], '') END AS amenity
FROM osm_entities
"""

#: Current visible nodes inside the window, as SQL.
NODES_IN_WINDOW_SQL = """
WITH ranked AS (
  SELECT id, type, latitude, longitude, tags, info.visible AS visible,
         row_number() OVER (PARTITION BY id ORDER BY info.version DESC) AS rn
  FROM osm_entities
)
SELECT id, longitude AS lon, latitude AS lat, tags['amenity'] AS amenity
FROM ranked
WHERE rn = 1 AND type = 0 AND visible AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND longitude BETWEEN 2.9 AND 3.1 AND latitude BETWEEN 46.2 AND 46.4
"""

#: The current snapshot (one visible highest-version row per id), as SQL.
LATEST_ENTITY_VERSIONS_SQL = """
SELECT id, type, latitude, longitude, tags, nodes, info.version AS version, info.timestamp AS timestamp, info.uid AS uid
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY info.version DESC) AS rn FROM osm_entities)
WHERE rn = 1 AND info.visible
"""


def _lambert93_sql() -> tuple[str, str]:
    """EPSG:2154 x and y of (longitude, latitude) as SQL, with the conic's constants."""
    c = proj._L93
    t = f"(tan(pi() / 4 - radians(latitude) / 2) / pow((1 - {c.e!r} * sin(radians(latitude))) / (1 + {c.e!r} * sin(radians(latitude))), {c.e / 2!r}))"
    rho = f"({c.a * c.F!r} * pow({t}, {c.n!r}))"
    theta = f"({c.n!r} * (radians(longitude) - {c.lon0!r}))"
    return f"{c.x0!r} + {rho} * sin({theta})", f"{c.y0 + c.rho0!r} - {rho} * cos({theta})"


#: Current visible nodes in Lambert-93, as SQL.
REPROJECT_TO_LAMBERT_SQL = f"""
SELECT id, {_lambert93_sql()[0]} AS x, {_lambert93_sql()[1]} AS y
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY info.version DESC) AS rn FROM osm_entities)
WHERE rn = 1 AND type = 0 AND info.visible AND latitude IS NOT NULL AND longitude IS NOT NULL
"""
