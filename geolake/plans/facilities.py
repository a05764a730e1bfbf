"""Facility jobs: hospitals and clinics per commune, around an anchor, within a radius, nearest.

These jobs combine the current-version selection of map entities with the grid spatial joins. The
map extract is the large, growing input; the commune table is the bounded reference side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.functions import geometry as geo
from geolake.functions import projections as proj
from geolake.operators import entities as ent
from geolake.operators import spatial
from geolake.plans.communes import load_communes, valid_communes_with_centroids
from geolake.session import read_table, stored, work_dir
from geolake.sources.geoparquet import read_geoparquet, write_geoparquet
from geolake.sources.texts import geojson_feature
from geolake.sources.wkb import as_geometry, decode_wkb, encode_wkb

#: The anchor commune of the facility jobs and the radius of the neighbourhood around it.
ANCHOR_INSEE = "94999"
ANCHOR_RADIUS_M = 8000.0


def _entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "osm_entities")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_communes(spark, data_dir).filter("valid").select("insee", "geom")


def count_per_zone(facilities: DataFrame, zones: DataFrame) -> DataFrame:
    """insee, hospital_count for zones with at least one facility strictly inside.

    Facility ids are unique and the grid join yields each (point, zone) pair once, so a plain
    count equals the number of distinct facilities.
    """
    pairs = spatial.contains_join(facilities.select("id", "lon", "lat"), zones, geom="geom")
    return pairs.groupBy("insee").agg(F.count(F.lit(1)).alias("hospital_count"))


def facilities_per_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hospitals and clinics counted per commune; communes with none are absent."""
    fac = ent.current_facilities(_entities(spark, data_dir), ent.HOSPITAL_AMENITIES)
    return count_per_zone(fac, _zones(spark, data_dir))


def facilities_per_commune_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commune row with its facility count (0 when none or when its geometry is unusable),
    ordered by count then code."""
    communes = load_communes(spark, data_dir)
    fac = ent.current_facilities(_entities(spark, data_dir), ent.HOSPITAL_AMENITIES)
    counts = count_per_zone(fac, communes.filter("valid").select("insee", "geom"))
    out = communes.select("insee", F.col("nom").alias("name")).join(counts, "insee", "left")
    out = out.select("insee", "name", F.coalesce("hospital_count", F.lit(0)).cast("bigint").alias("hospital_count"))
    return out.orderBy(F.col("hospital_count").asc(), F.col("insee").asc())


def points_in_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored node row with coordinates paired with the commune that strictly contains it."""
    nodes = _entities(spark, data_dir).filter(
        (F.col("type") == 0) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("id", F.col("info.version").alias("version"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    pairs = spatial.contains_join(nodes, _zones(spark, data_dir), geom="geom")
    return pairs.select("id", "version", "insee")


def clean_facility_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current hospitals and clinics as a point table, also written as GeoParquet (EPSG:4326)."""
    fac = ent.current_facilities(_entities(spark, data_dir), ent.HOSPITAL_AMENITIES, with_tags=True)
    out = fac.select("id", "tags", "lon", "lat")
    target = out_dir or work_dir(spark, "facilities")
    write_geoparquet(
        out.withColumn("geometry", encode_wkb(geo.make_point("lon", "lat", 4326))),
        target,
        covering=None,
    )
    return spark.read.parquet(target).select("id", "tags", "lon", "lat")


# ------------------------------------------------------------------ around the anchor commune


def _anchor_centroid(centroids: DataFrame, anchor: str):
    """The anchor's centroid as a scalar subquery (one row; NULL when the anchor is absent)."""
    return centroids.filter(F.col("insee") == anchor).agg(
        F.first(F.struct(F.col("c_lon").alias("x"), F.col("c_lat").alias("y"))).alias("a")
    ).scalar()


def target_communes(spark: SparkSession, data_dir: str, anchor: str = ANCHOR_INSEE, radius_m: float = ANCHOR_RADIUS_M) -> DataFrame:
    """Communes whose centroid lies within ``radius_m`` (inclusive) of the anchor's centroid.

    Selection is by code: the selected codes are semi-joined back to the commune table, so distant
    namesakes of a selected commune are not picked up.
    """
    cc = valid_communes_with_centroids(spark, data_dir)
    a = _anchor_centroid(cc, anchor)
    near = cc.withColumn("distance_m", geo.haversine_m(a["x"], a["y"], F.col("c_lon"), F.col("c_lat"))).filter(
        F.col("distance_m") <= radius_m
    )
    return near.select("insee", F.lower("nom").alias("name"), "geometry", "distance_m", "geom")


def target_communes_near_anchor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The anchor's neighbourhood (insee, name, geometry, distance_m), also written as GeoParquet."""
    t = target_communes(spark, data_dir)
    target = out_dir or work_dir(spark, "target_communes")
    write_geoparquet(t.select("geometry", "name", "insee", "distance_m", geo.bbox("geom").alias("bbox")), target)
    return spark.read.parquet(target).select("insee", "name", "geometry", "distance_m")


def facility_count_near_anchor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The facility-count pipeline: target communes, clean facilities, counts, each written as
    GeoParquet; returns the counts as read back from the written table. Errors propagate."""
    root = out_dir or work_dir(spark, "facility_count")
    targets = target_communes(spark, data_dir)
    write_geoparquet(
        targets.select("geometry", "name", "insee", geo.bbox("geom").alias("bbox")), f"{root}/target_communes"
    )
    fac = ent.current_facilities(_entities(spark, data_dir), ent.HOSPITAL_AMENITIES, with_tags=True)
    write_geoparquet(
        fac.select("id", "tags", encode_wkb(geo.make_point("lon", "lat", 4326)).alias("location")),
        f"{root}/facilities",
        geometry="location",
        covering=None,
    )
    facilities = spark.read.parquet(f"{root}/facilities").select("id", "location")
    pts = facilities.withColumn("_p", decode_wkb("location")).select(
        "id", F.col("_p.parts")[0][0][0]["x"].alias("lon"), F.col("_p.parts")[0][0][0]["y"].alias("lat")
    )
    zones = read_geoparquet(spark, f"{root}/target_communes", "geometry", 4326).select("insee", "name", "geometry", "geom")
    counts = count_per_zone(pts, zones.select("insee", "geom"))
    result = zones.select("insee", "name", "geometry").join(counts, "insee", "inner")
    write_geoparquet(result.select("insee", "name", "geometry", "hospital_count"), f"{root}/counts", covering=None)
    return spark.read.parquet(f"{root}/counts").select("insee", "name", "geometry", F.col("hospital_count").cast("bigint"))


def facility_count_geojson_layer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The facility counts around the anchor as GeoJSON Features, one per line, in EPSG:4326."""
    counts = facility_count_near_anchor(spark, data_dir)
    dec = read_geoparquet_frame(counts)
    out = dec.select(
        "insee",
        geojson_feature("geom", F.struct(F.col("name").alias("name"), F.col("hospital_count").alias("hospital_count"))).alias(
            "feature"
        ),
    )
    target = out_dir or work_dir(spark, "facility_layer")
    out.select("feature").write.mode("overwrite").text(target)
    return out


def read_geoparquet_frame(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add the decoded ``geom`` struct to a frame holding WKB."""
    return df.withColumn("_d", decode_wkb(geometry)).withColumn("geom", as_geometry("_d")).drop("_d")


def buffer_ring(spark: SparkSession, lon: float, lat: float, radius_m: float, sides: int = 32) -> list[tuple[float, float]]:
    """A ``sides``-gon of ``radius_m`` around a point, built in Lambert-93 metres (one vertex due
    east, counter-clockwise, closed) and projected back to degrees vertex by vertex."""
    ax, ay = proj.lambert93_forward_py(lon, lat)
    step = 2.0 * math.pi / sides
    pts = spark.createDataFrame(
        [(ax + radius_m * math.cos((i % sides) * step), ay + radius_m * math.sin((i % sides) * step), i) for i in range(sides + 1)],
        "x double, y double, i int",
    )
    back_lon, back_lat = proj.lambert93_inverse("x", "y")
    rows = pts.select("i", back_lon.alias("lon"), back_lat.alias("lat")).orderBy("i").collect()
    return [(r["lon"], r["lat"]) for r in rows]


def communes_near_by_buffer(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR_INSEE, radius_m: float = ANCHOR_RADIUS_M, sides: int = 32
) -> DataFrame:
    """Communes whose centroid falls in a ``sides``-gon buffer of ``radius_m`` around the anchor's
    centroid, built in Lambert-93 and projected back to degrees; the boundary counts.

    The anchor's centroid is one value, read once; the buffer is a 33-vertex literal polygon, so
    the test over all communes is a plain filter with no join.
    """
    cc = valid_communes_with_centroids(spark, data_dir)
    a = cc.filter(F.col("insee") == anchor).select("c_lon", "c_lat").limit(1).collect()
    if not a:
        return cc.limit(0).select("insee", F.lower("nom").alias("name"))
    ring = buffer_ring(spark, a[0]["c_lon"], a[0]["c_lat"], radius_m, sides)
    ring_col = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ring])
    xs, ys = [x for x, _ in ring], [y for _, y in ring]
    boxed = cc.filter(F.col("c_lon").between(min(xs), max(xs)) & F.col("c_lat").between(min(ys), max(ys)))
    sel = boxed.filter(geo.ring_contains_or_touches(ring_col, F.col("c_lon"), F.col("c_lat")))
    return sel.select("insee", F.lower("nom").alias("name"))


# ---------------------------------------------------------------------------- radius and k-NN


def facilities_within_radius(
    spark: SparkSession,
    data_dir: str,
    lon: float = 3.0,
    lat: float = 46.3,
    radius_m: float = 15000.0,
    amenities=ent.CARE_AMENITIES,
) -> DataFrame:
    """Current facilities within a radius of a point with distance_meter, nearest first."""
    fac = ent.current_facilities(_entities(spark, data_dir), amenities)
    # A plain lon/lat box around the circle is tested before the trigonometry.
    d_deg = math.degrees(radius_m / geo.EARTH_RADIUS_M) * 1.001 + 1e-9
    hw = min(180.0, d_deg / max(math.cos(math.radians(min(abs(lat) + d_deg, 89.999))), 1e-9))
    boxed = fac.filter(F.col("lat").between(lat - d_deg, lat + d_deg))
    if hw < 180.0 and -180.0 < lon - hw and lon + hw < 180.0:
        boxed = boxed.filter(F.col("lon").between(lon - hw, lon + hw))
    out = boxed.withColumn("distance_meter", geo.haversine_m(F.lit(lon), F.lit(lat), F.col("lon"), F.col("lat")))
    out = out.filter(F.col("distance_meter") <= radius_m)
    return out.select("id", "amenity", "name", "distance_meter").orderBy("distance_meter", "id")


def nearest_communes(
    spark: SparkSession, data_dir: str, origins: tuple = ((1, 3.0, 46.3), (2, 5.1, 44.2)), k: int = 10
) -> DataFrame:
    """The k communes whose centroids are nearest to each origin point (rank 1..k)."""
    cc = valid_communes_with_centroids(spark, data_dir).select("insee", "nom", "c_lon", "c_lat")
    o = spark.createDataFrame(list(origins), "origin int, o_lon double, o_lat double")
    knn = spatial.knn_join(o, cc.select("insee", F.col("c_lon").alias("lon"), F.col("c_lat").alias("lat")), k, "origin", "insee")
    return knn.join(cc.select("insee", "nom"), "insee").select("origin", "insee", "nom", "distance_m", "rank")


def knn_facilities_per_commune(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k nearest current hospitals or clinics of every commune centroid."""
    cc = valid_communes_with_centroids(spark, data_dir).select(
        "insee", F.col("c_lon").alias("o_lon"), F.col("c_lat").alias("o_lat")
    )
    fac = ent.current_facilities(_entities(spark, data_dir), ent.HOSPITAL_AMENITIES).select("id", "lon", "lat")
    return spatial.knn_join(cc, fac, k, "insee", "id").select("insee", "rank", "id", "distance_m")


def communes_within_distance(spark: SparkSession, data_dir: str, radius_m: float = 5000.0) -> DataFrame:
    """Pairs (facility, commune) whose centroid is within ``radius_m`` of the facility."""
    cc = valid_communes_with_centroids(spark, data_dir).select("insee", F.col("c_lon").alias("a_lon"), F.col("c_lat").alias("a_lat"))
    fac = ent.current_facilities(_entities(spark, data_dir), ent.CARE_AMENITIES).select("id", "lon", "lat")
    pairs = spatial.distance_join(fac, cc, radius_m)
    return pairs.select("id", "insee", "distance_m")


#: Current facilities within 15 km of (3.0, 46.3), as SQL (great circle on the mean sphere).
FACILITIES_WITHIN_RADIUS_SQL = """
WITH ranked AS (
  SELECT id, type, latitude, longitude, tags, info.visible AS visible,
         row_number() OVER (PARTITION BY id ORDER BY info.version DESC) AS rn
  FROM osm_entities
), f AS (
  SELECT id, tags['amenity'] AS amenity, tags['name'] AS name,
         2 * 6371008.7714 * asin(sqrt(least(greatest(
           pow(sin(radians(latitude - 46.3) / 2), 2)
           + cos(radians(46.3)) * cos(radians(latitude)) * pow(sin(radians(longitude - 3.0) / 2), 2), 0.0), 1.0))) AS distance_meter
  FROM ranked
  WHERE rn = 1 AND type = 0 AND visible AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND tags['amenity'] IN ('hospital', 'clinic', 'doctors')
)
SELECT id, amenity, name, distance_meter FROM f WHERE distance_meter <= 15000
"""

#: Current hospitals and clinics as points, as SQL.
CLEAN_FACILITY_POINTS_SQL = """
SELECT id, tags, longitude AS lon, latitude AS lat
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY info.version DESC) AS rn FROM osm_entities)
WHERE rn = 1 AND type = 0 AND info.visible AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND tags['amenity'] IN ('hospital', 'clinic')
"""


def catchments(points: DataFrame, radius_m: float = ANCHOR_RADIUS_M, sides: int = 32) -> DataFrame:
    """``points`` (with lon, lat) and ``ring``: a regular polygon around each, drawn in Lambert-93.

    Its vertices lie ``radius_m`` from the point, counter-clockwise from the one due east, which
    also closes the ring, and are taken back to degrees.
    """
    x, y = proj.lambert93_forward("lon", "lat")

    def vertex(i):
        angle = (i % sides) * F.lit(2.0 * math.pi / sides)
        lon, lat = proj.lambert93_inverse(F.col("_x") + radius_m * F.cos(angle), F.col("_y") + radius_m * F.sin(angle))
        return F.struct(lon.alias("x"), lat.alias("y"))

    around = points.withColumn("_x", x).withColumn("_y", y)
    return around.withColumn("ring", F.transform(F.sequence(F.lit(0), F.lit(sides)), vertex)).drop("_x", "_y")


def facility_catchments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 8 km catchment of every current hospital and clinic and the communes whose centroid it holds.

    Also writes the catchments as a GeoParquet layer, and the communes that none of them reaches.
    """
    root = out_dir or work_dir(spark, "facility_catchments")
    cared = ent.is_current_node() & F.col("tags")["amenity"].isin(*ent.HOSPITAL_AMENITIES)
    places = ent.existing_entities(_entities(spark, data_dir), ["id"], cared, {"lon": F.col("longitude"), "lat": F.col("latitude")})
    areas = stored(catchments(places).select("id", "ring"), "catchments")
    vertices = F.transform("ring", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"), F.lit(None).cast("double").alias("z")))
    geom = F.struct(F.lit(3).cast("tinyint").alias("kind"), F.lit(4326).alias("srid"), F.array(F.array(vertices)).alias("parts"))
    zones = areas.select("id", geom.alias("geom"))
    write_geoparquet(zones.select("id", encode_wkb("geom").alias("geometry")), f"{root}/catchments", covering=None)
    centroids = valid_communes_with_centroids(spark, data_dir).select("insee", "c_lon", "c_lat").distinct()
    reached = stored(spatial.contains_join(centroids, zones, "c_lon", "c_lat", strict=False).select("id", "insee"), "reached-communes")
    communes = load_communes(spark, data_dir).select("insee", "nom")
    communes.join(reached, "insee", "left_anti").write.mode("overwrite").parquet(f"{root}/unreached_communes")
    counts = reached.groupBy("id").agg(F.count("*").alias("n_communes"))
    return areas.join(counts, "id", "left").na.fill(0, ["n_communes"])
