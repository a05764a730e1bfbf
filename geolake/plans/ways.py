"""Lines of the ways of a map extract, built from the positions of their nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.functions import geometry as geo
from geolake.operators.entities import existing_entities, is_current_node
from geolake.session import read_table, stored, work_dir
from geolake.sources.geoparquet import write_geoparquet
from geolake.sources.wkb import encode_wkb


def way_lines(entities: DataFrame) -> DataFrame:
    """One row per current way: id, n_nodes, n_missing, closed, length_m and ``line``.

    Nodes that do not exist are left out of the line and counted. Node references meet the nodes in
    an equi-join; only a way's own references come together again.
    """
    nodes = existing_entities(entities.filter("type = 0"), ["id"], is_current_node(), {"x": F.col("longitude"), "y": F.col("latitude")})
    listed = F.coalesce(F.col("info.visible"), F.lit(False)) & F.col("nodes").isNotNull()
    ways = existing_entities(entities.filter("type = 1"), ["id"], listed, {"nodes": F.col("nodes")})
    n = F.size("nodes")
    same_ends = F.coalesce(F.get("nodes", F.lit(0)) == F.get("nodes", n - 1), F.lit(False))
    ways = ways.withColumn("n_nodes", n).withColumn("closed", (n >= 2) & same_ends)
    places = ways.select("id", "n_nodes", "closed", F.posexplode_outer("nodes").alias("place", "node"))
    placed = places.join(nodes.withColumnRenamed("id", "node"), "node", "left")
    found = F.when(F.col("x").isNotNull(), F.struct("place", "x", "y"))
    lines = placed.groupBy("id", "n_nodes", "closed").agg(F.sort_array(F.collect_list(found)).alias("found"))
    lines = lines.withColumn("line", F.transform("found", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))))
    steps = F.greatest(F.size("line") - 1, F.lit(0))
    legs = F.zip_with(F.slice("line", F.lit(1), steps), F.slice("line", F.lit(2), steps), lambda a, b: geo.haversine_m(a["x"], a["y"], b["x"], b["y"]))
    length = F.aggregate(legs, F.lit(0.0), lambda total, leg: total + leg)
    return lines.select("id", "n_nodes", (F.col("n_nodes") - F.size("found")).alias("n_missing"), "closed", length.alias("length_m"), "line")


def assemble_way_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lines of all current ways, also written as a GeoParquet layer (NULL below two positions)."""
    lines = stored(way_lines(read_table(spark, data_dir, "osm_entities")), "way-lines")
    vertices = F.transform("line", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"), F.lit(None).cast("double").alias("z")))
    geom = F.struct(F.lit(2).cast("tinyint").alias("kind"), F.lit(4326).alias("srid"), F.array(F.array(vertices)).alias("parts"))
    layer = lines.select("id", "n_nodes", "n_missing", "closed", "length_m", encode_wkb(F.when(F.size("line") >= 2, geom)).alias("geometry"))
    write_geoparquet(layer, out_dir or work_dir(spark, "way_lines"), covering=None)
    return lines
