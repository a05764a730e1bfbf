"""Replaceable GeoParquet layers with an index of their files, and one table from layers of any reference system.

A layer is a versioned table (``geolake.sources.versions``). Beside the files of each version lies a
small index with the box of every file, so a window query opens only the files that it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.functions import geometry as geo
from geolake.functions import projections as proj
from geolake.sources import versions
from geolake.sources.geoparquet import geoparquet_inventory, write_geoparquet
from geolake.sources.wkb import as_geometry, decode_wkb, encode_wkb

_INDEX = "_boxes"


def publish_layer(df: DataFrame, root: str, **options) -> str:
    """Write a layer in place of its earlier version; ``options`` are those of ``write_geoparquet``.

    The earlier version stays the current one until all files and their index are written.
    """

    def write(folder: str) -> None:
        write_geoparquet(df, folder, **options)
        files = geoparquet_inventory(df.sparkSession, folder)
        box = [F.get("bbox", F.lit(k)).alias(name) for k, name in enumerate(("xmin", "ymin", "xmax", "ymax"))]
        files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "num_rows", *box).coalesce(1).write.parquet(f"{folder}/{_INDEX}")

    return versions.publish(df.sparkSession, root, write)


def _overlaps(window: tuple[float, float, float, float], box: str = "") -> Column:
    xmin, ymin, xmax, ymax = window
    return (F.col(f"{box}xmin") <= xmax) & (F.col(f"{box}xmax") >= xmin) & (F.col(f"{box}ymin") <= ymax) & (F.col(f"{box}ymax") >= ymin)


def files_in_window(spark: SparkSession, root: str, window: tuple[float, float, float, float]) -> list[str]:
    """Paths of the current version's files whose box meets the window (xmin, ymin, xmax, ymax)."""
    folder = versions.current_path(spark, root)
    return sorted(f"{folder}/{row.file}" for row in spark.read.parquet(f"{folder}/{_INDEX}").filter(_overlaps(window)).select("file").collect())


def meets_window(geom: str, window: tuple[float, float, float, float]) -> Column:
    """Whether a polygon and a window have a point in common; edges count, the inside of holes does not.

    Either an edge of the polygon meets the window, or the whole window lies on one side of all edges,
    where one of its corners tells which.
    """
    xmin, ymin, xmax, ymax = window
    e = geo.edge_arrays(geom)

    def crosses(k: Column) -> Column:
        x0, y0, x1, y1 = (e[name][k] for name in ("x0", "y0", "x1", "y1"))
        sides = [(x1 - x0) * (y - y0) - (x - x0) * (y1 - y0) for x in (xmin, xmax) for y in (ymin, ymax)]
        near = (F.least(x0, x1) <= xmax) & (F.greatest(x0, x1) >= xmin) & (F.least(y0, y1) <= ymax) & (F.greatest(y0, y1) >= ymin)
        return near & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0)

    edge = F.exists(F.sequence(F.lit(0), F.size(e["x0"]) - 1), crosses)
    return F.when(F.size(e["x0"]) > 0, edge | geo.intersects_point(geom, F.lit(xmin), F.lit(ymin)))


def read_window(spark: SparkSession, root: str, window: tuple[float, float, float, float], geometry: str = "geometry", covering: str = "bbox") -> DataFrame:
    """Rows of a layer whose polygon meets the window, columns as stored; polygons must have closed rings.

    The index selects files, the box of each row selects row groups and rows, and only rows whose box
    meets the window are decoded.
    """
    files = files_in_window(spark, root, window)
    rows = spark.read.parquet(*files) if files else spark.read.parquet(versions.current_path(spark, root)).limit(0)
    rows = rows.filter(_overlaps(window, f"{covering}.")).withColumn("_decoded", decode_wkb(geometry))
    rows = rows.withColumn("_geom", as_geometry("_decoded"))
    return rows.filter(geo.polygon_is_valid("_geom") & meets_window("_geom", window)).drop("_geom", "_decoded")


def in_degrees(geom: Column, srid: Column) -> Column:
    """A geometry in EPSG:4326, every vertex brought there from EPSG:4326, 2154 or 3857; NULL from any other."""

    def moved(invert) -> Column:
        def vertex(v: Column) -> Column:
            x, y = invert(v["x"], v["y"])
            return F.struct(x.alias("x"), y.alias("y"), v["z"].alias("z"))

        parts = F.transform(geom["parts"], lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))
        return F.struct(geom["kind"].alias("kind"), F.lit(4326).alias("srid"), parts.alias("parts"))

    there = F.when(srid == 2154, moved(proj.lambert93_inverse)).when(srid == 3857, moved(proj.mercator_inverse)).when(srid == 4326, geo.with_srid(geom, 4326))
    return F.when(geom.isNotNull(), there)


def read_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a GeoParquet folder with ``geom`` in EPSG:4326 and ``source_srid``, told by each file's own metadata.

    Files of one folder may differ in their reference system and geometry column. No stated system
    means 4326, an unknown one 0, which gives no geometry.
    """
    code = F.when(F.col("crs").startswith("EPSG:"), F.substring_index("crs", ":", -1).cast("int")).when(F.col("crs").startswith("OGC:"), 4326).otherwise(0)
    files = geoparquet_inventory(spark, folder).select(F.col("path").alias("_file"), code.alias("source_srid"), F.col("primary_column").alias("_column"))
    columns = [row[0] for row in files.select("_column").distinct().orderBy("_column").collect() if row[0]]
    rows = spark.read.option("mergeSchema", len(columns) > 1).parquet(folder)
    rows = rows.select("*", F.col("_metadata.file_path").alias("_file")).join(files, "_file", "left")
    stored = F.coalesce(*(F.when(F.col("_column") == name, F.col(name)) for name in columns))
    rows = rows.withColumn("_decoded", decode_wkb(stored)).drop("_file", "_column", *columns).withColumn("_geom", as_geometry("_decoded"))
    return rows.withColumn("geom", in_degrees(F.col("_geom"), F.col("source_srid"))).drop("_geom", "_decoded")


def harmonize(spark: SparkSession, layers: dict[str, str], keep: list[str], root: str) -> DataFrame:
    """One EPSG:4326 table from layers given as name and folder, published as a GeoParquet layer below ``root``.

    Rows: ``layer``, the columns to ``keep``, ``source_srid`` and the bounds of all vertices, NULL
    without a readable geometry.
    """
    parts = [read_in_degrees(spark, folder).select(F.lit(name).alias("layer"), *keep, "source_srid", "geom") for name, folder in layers.items()]
    rows = reduce(DataFrame.unionByName, parts).withColumn("bbox", geo.bbox("geom")).withColumn("geometry", encode_wkb("geom")).drop("geom")
    return spark.read.parquet(publish_layer(rows, root)).select("layer", *keep, "source_srid", "bbox.xmin", "bbox.ymin", "bbox.xmax", "bbox.ymax")
