"""Road-routing responses: parse, find what is still missing, call a provider once per pair.

Responses of a routing service are stored as raw JSON bodies. Parsing is ``from_json`` plus a
validity test (``try_parse_json``); the first route counts. Enrichment never calls the provider
twice for a pair: it anti-joins the pairs already served, and the provider is applied per Arrow
batch inside the tasks (``mapInPandas``), so calls are spread over the cluster.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.operators.spatial import BROADCAST_LIMIT_BYTES
from geolake.plans.communes import valid_communes_with_centroids
from geolake.session import read_table, work_dir

#: Bytes per destination row (commune code and two doubles) when sizing its broadcast.
_DEST_ROW_BYTES = 64

# Durations are read as exact decimals so that "seconds / 60, halves to even" rounds the decimal
# quotient itself (27807.9 s is 463.465 min, which rounds to 463.46), not its binary neighbour.
_ROUTES_SCHEMA = "struct<code:string, routes:array<struct<distance:double, duration:decimal(38,9)>>>"


def parse_route(body: Column) -> Column:
    """struct<distance_m, duration_min, status>: 'ok' with the first route, 'no_route' for an
    empty route list, 'failed' for NULL or invalid JSON (never zeros)."""
    valid = F.try_parse_json(body).isNotNull()
    doc = F.from_json(body, _ROUTES_SCHEMA)
    routes = doc["routes"]
    has = valid & (F.coalesce(F.size(routes), F.lit(0)) > 0)
    first = F.get(routes, 0)
    status = F.when(has, F.lit("ok")).when(valid, F.lit("no_route")).otherwise(F.lit("failed"))
    return F.struct(
        F.when(has, first["distance"]).alias("distance_m"),
        F.when(has, F.bround(first["duration"] / F.lit(60).cast("decimal(2,0)"), 2).cast("double")).alias("duration_min"),
        status.alias("status"),
    )


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_r", parse_route(F.col("body")))


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored response with distance in metres and duration in minutes, nearest first."""
    r = _parsed(read_table(spark, data_dir, "route_responses"))
    out = r.select(
        "origin_id", "dest_insee", "requested_at",
        F.col("_r.distance_m").alias("distance_m"), F.col("_r.duration_min").alias("duration_min"), F.col("_r.status").alias("status"),
    )
    return out.orderBy(F.col("distance_m").asc_nulls_last(), "origin_id", "dest_insee", "requested_at")


def _commune_bound(spark: SparkSession, data_dir: str) -> int:
    """Stored commune rows: an upper bound on the destinations, read from the Parquet footers."""
    return read_table(spark, data_dir, "communes").count()


def _destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_communes_with_centroids(spark, data_dir).select(
        "insee", F.col("c_lon").alias("dest_lon"), F.col("c_lat").alias("dest_lat")
    )


def missing_pairs(
    responses: DataFrame,
    destinations: DataFrame,
    destinations_bound: int | None = None,
    broadcast_limit_bytes: float = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Every origin paired with every destination, minus the pairs with an 'ok' response.

    The pairing is by definition a product of the two lists. The destination list (communes) is
    broadcast when its row count (``destinations_bound``, an upper bound, or counted here) times a
    row size fits ``broadcast_limit_bytes``, so origins are never shuffled for it; beyond that the
    product is left to a partitioned cartesian join.
    """
    if destinations_bound is None:
        destinations_bound = destinations.count()
    if destinations_bound * _DEST_ROW_BYTES <= broadcast_limit_bytes:
        destinations = F.broadcast(destinations)
    origins = responses.select("origin_id", "origin_lon", "origin_lat").distinct()
    served = _parsed(responses).filter(F.col("_r.status") == "ok").select(
        "origin_id", F.col("dest_insee").alias("insee")
    ).distinct()
    pairs = origins.crossJoin(destinations)
    return pairs.join(served, ["origin_id", "insee"], "left_anti").select(
        "origin_id", "origin_lon", "origin_lat", "insee", "dest_lon", "dest_lat"
    )


def routes_to_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-commune pairs with no successful stored response."""
    return missing_pairs(
        read_table(spark, data_dir, "route_responses"), _destinations(spark, data_dir), _commune_bound(spark, data_dir)
    )


def route_times_to_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and commune, the latest successful response (ties to the shorter distance)."""
    r = _parsed(read_table(spark, data_dir, "route_responses")).filter(F.col("_r.status") == "ok")
    communes = read_table(spark, data_dir, "communes").select(F.col("insee").alias("dest_insee"), F.col("nom").alias("name"))
    r = r.join(communes.select("dest_insee").distinct(), "dest_insee", "left_semi")
    best = r.groupBy("origin_id", "dest_insee").agg(
        F.max(F.struct(F.col("requested_at"), (-F.col("_r.distance_m")).alias("nd"), F.col("_r.duration_min").alias("dur"))).alias("_b")
    )
    out = best.join(communes, "dest_insee").select(
        "origin_id", F.col("dest_insee").alias("insee"), "name",
        (-F.col("_b.nd")).alias("distance_m"), F.col("_b.dur").alias("duration_min"), F.col("_b.requested_at").alias("requested_at"),
    )
    return out.orderBy("origin_id", "distance_m", "insee")


# ------------------------------------------------------------------------------ enrichment

Provider = Callable[[pd.DataFrame], pd.DataFrame]


def enrich_routes(
    spark: SparkSession, data_dir: str, provider: Provider, store_dir: str | None = None
) -> DataFrame:
    """Call the provider once per distinct missing pair and append the raw responses to the store.

    Returns the new responses. A new store starts as a copy of the stored responses; a rerun on the
    same store sees every earlier answer and requests nothing twice.
    """
    store = store_dir or work_dir(spark, "route_store")
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{store}/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        read_table(spark, data_dir, "route_responses").write.mode("append").parquet(store)
    known = spark.read.parquet(store)
    todo = missing_pairs(known, _destinations(spark, data_dir), _commune_bound(spark, data_dir))
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)

    def call_batches(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            res = provider(pdf)
            yield pd.DataFrame(
                {
                    "origin_id": pdf.origin_id.values,
                    "origin_lon": pdf.origin_lon.values,
                    "origin_lat": pdf.origin_lat.values,
                    "dest_insee": pdf.insee.values,
                    "requested_at": [stamp] * len(pdf),
                    "status": res.status.astype("int32").values,
                    "body": res.body.values,
                }
            )

    schema = "origin_id bigint, origin_lon double, origin_lat double, dest_insee string, requested_at timestamp, status int, body string"
    # Calls are independent per pair: spread them evenly rather than by origin.
    new = todo.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInPandas(call_batches, schema)
    # The leading underscore and no "=" keep readers of the store from taking this for a part of it.
    new_dir = f"{store}/_new-{stamp.strftime('%Y%m%dT%H%M%S%f')}"
    new.write.mode("overwrite").parquet(new_dir)
    fresh = spark.read.parquet(new_dir)
    fresh.write.mode("append").parquet(store)
    return fresh


#: Parsed routing responses, as SQL (first route; minutes to 2 places, halves to even, computed
#: exactly: the duration in units of 1e-9 s divided by 6e8 gives hundredths of a minute).
ROUTE_METRICS_SQL = """
WITH p AS (
  SELECT origin_id, dest_insee, requested_at, coalesce(json_valid(body), false) AS valid,
         CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.routes'), 0) ELSE 0 END AS n_routes,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.routes[0].distance') AS DOUBLE) END AS distance,
         CASE WHEN json_valid(body)
              THEN CAST(TRY_CAST(json_extract_string(body, '$.routes[0].duration') AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT) END AS dur_n
  FROM route_responses
), q AS (
  SELECT *, dur_n // 600000000 AS whole, dur_n % 600000000 AS rest FROM p
)
SELECT origin_id, dest_insee, requested_at,
       CASE WHEN valid AND n_routes > 0 THEN distance END AS distance_m,
       CASE WHEN valid AND n_routes > 0 THEN
         (whole + CASE WHEN 2 * rest > 600000000 THEN 1 WHEN 2 * rest = 600000000 THEN whole % 2 ELSE 0 END) / 100.0 END AS duration_min,
       CASE WHEN valid AND n_routes > 0 THEN 'ok' WHEN valid THEN 'no_route' ELSE 'failed' END AS status
FROM q
"""

#: Latest successful response per origin and commune (ties to the shorter distance), as SQL.
ROUTE_TIMES_TO_COMMUNES_SQL = f"""
WITH m AS ({ROUTE_METRICS_SQL}), ok AS (
  SELECT * FROM m WHERE status = 'ok' AND dest_insee IN (SELECT insee FROM communes)
), best AS (
  SELECT origin_id, dest_insee, arg_max((distance_m, duration_min, requested_at), (requested_at, -distance_m)) AS b
  FROM ok GROUP BY origin_id, dest_insee
)
SELECT origin_id, dest_insee AS insee, c.nom AS name, b[1] AS distance_m, b[2] AS duration_min, b[3] AS requested_at
FROM best JOIN communes c ON c.insee = best.dest_insee
"""
