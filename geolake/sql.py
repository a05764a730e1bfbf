"""Spark SQL surface: register a folder's tables as views and the spatial helpers as SQL functions.

The functions are SQL user-defined functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``), so
they inline into the query plan like built-ins and run without Python. They carry a ``geo_`` prefix
to stay clear of Spark's own ``st_`` functions. Spatial joins typed in SQL still plan as nested
loops; use :mod:`geolake.operators.spatial` for joins over large tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from geolake.functions.geometry import EARTH_RADIUS_M
from geolake.functions.projections import MERCATOR_MAX_LAT, MERCATOR_R, _L93


def _haversine_sql() -> str:
    return (
        # greatest() skips NULLs, so missing coordinates are tested first
        f"IF(lon1 + lat1 + lon2 + lat2 IS NULL, NULL, 2 * {EARTH_RADIUS_M!r} * asin(sqrt(least(greatest("
        "pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)"
        ", 0.0D), 1.0D))))"
    )


def _lambert_parts() -> tuple[str, str]:
    c = _L93
    t = f"(tan(pi() / 4 - radians(lat) / 2) / pow((1 - {c.e!r} * sin(radians(lat))) / (1 + {c.e!r} * sin(radians(lat))), {c.e / 2!r}))"
    rho = f"({c.a * c.F!r} * pow({t}, {c.n!r}))"
    theta = f"({c.n!r} * (radians(lon) - {c.lon0!r}))"
    return f"{c.x0!r} + {rho} * sin({theta})", f"{c.y0 + c.rho0!r} - {rho} * cos({theta})"


GEOMETRY_TYPE = "STRUCT<kind: TINYINT, srid: INT, parts: ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE, z: DOUBLE>>>>>"

#: Area-weighted centroid: shoelace sums per ring, relative to the first vertex, with holes
#: subtracted; the mean of the vertices where the area is zero.
CENTROID_SQL = """
aggregate(
  flatten(transform(geom.parts, part -> transform(part, (ring, place) -> aggregate(
    transform(sequence(1, greatest(size(ring) - 1, 1)), i -> named_struct(
      'px', get(ring, i - 1).x - geom.parts[0][0][0].x, 'py', get(ring, i - 1).y - geom.parts[0][0][0].y,
      'qx', get(ring, i).x - geom.parts[0][0][0].x, 'qy', get(ring, i).y - geom.parts[0][0][0].y)),
    named_struct('s', 0D, 'x', 0D, 'y', 0D, 'vx', 0D, 'vy', 0D, 'n', 0, 'sign', IF(place = 0, 1D, -1D)),
    (a, e) -> named_struct(
      's', a.s + (e.px * e.qy - e.qx * e.py),
      'x', a.x + (e.px + e.qx) * (e.px * e.qy - e.qx * e.py),
      'y', a.y + (e.py + e.qy) * (e.px * e.qy - e.qx * e.py),
      'vx', a.vx + e.px, 'vy', a.vy + e.py, 'n', a.n + 1, 'sign', a.sign))))),
  named_struct('area', 0D, 'x', 0D, 'y', 0D, 'vx', 0D, 'vy', 0D, 'n', 0),
  (t, r) -> named_struct(
    'area', t.area + r.sign * abs(r.s) / 2, 'x', t.x + r.sign * signum(r.s) * r.x / 6, 'y', t.y + r.sign * signum(r.s) * r.y / 6,
    'vx', t.vx + r.vx, 'vy', t.vy + r.vy, 'n', t.n + r.n),
  t -> named_struct(
    'x', geom.parts[0][0][0].x + coalesce(t.x / nullif(t.area, 0D), t.vx / t.n),
    'y', geom.parts[0][0][0].y + coalesce(t.y / nullif(t.area, 0D), t.vy / t.n)))
"""

FUNCTIONS = {
    "geo_centroid": (f"geom {GEOMETRY_TYPE}", "STRUCT<x: DOUBLE, y: DOUBLE>", CENTROID_SQL),
    "geo_distance_m": ("lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE", "DOUBLE", _haversine_sql()),
    "geo_in_box": (
        "lon DOUBLE, lat DOUBLE, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE",
        "BOOLEAN",
        "lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax",
    ),
    "geo_mercator_x": ("lon DOUBLE, lat DOUBLE", "DOUBLE", f"IF(abs(lat) <= {MERCATOR_MAX_LAT!r}, {MERCATOR_R!r} * radians(lon), NULL)"),
    "geo_mercator_y": (
        "lon DOUBLE, lat DOUBLE",
        "DOUBLE",
        f"IF(abs(lat) <= {MERCATOR_MAX_LAT!r}, {MERCATOR_R!r} * ln(tan(pi() / 4 + radians(lat) / 2)), NULL)",
    ),
    "geo_lambert93_x": ("lon DOUBLE, lat DOUBLE", "DOUBLE", _lambert_parts()[0]),
    "geo_lambert93_y": ("lon DOUBLE, lat DOUBLE", "DOUBLE", _lambert_parts()[1]),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the ``geo_*`` temporary SQL functions on this session."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register every ``<name>.parquet`` of a folder (or just ``names``) as a temporary view."""
    if names is None:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(data_dir)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(
            st.getPath().getName()[: -len(".parquet")] for st in fs.listStatus(path) if st.getPath().getName().endswith(".parquet")
        )
    for name in names:
        spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").createOrReplaceTempView(name)
    return names
