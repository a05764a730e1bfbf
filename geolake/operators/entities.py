"""Map-entity operators: current versions, facilities, tag extraction.

The map extract holds several versions of an entity, exact repeats and deletions. "Current" means
the row with the highest ``info.version`` per id. It is computed with ``max_by`` inside a
``groupBy(id)``: Spark aggregates partially before the shuffle, so an id with a huge number of
versions is reduced map-side and never lands whole in one task, and only the columns the caller
needs travel through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Amenity values of the facility jobs.
HOSPITAL_AMENITIES = ("hospital", "clinic")
CARE_AMENITIES = ("hospital", "clinic", "doctors")


def latest_rows(entities: DataFrame, payload: dict[str, Column]) -> DataFrame:
    """One row per id: the payload columns of its highest-version row, plus ``version``.

    Rows that tie on (id, version) are identical by contract, so any of them is fine. Each payload
    column is its own ``max_by``: with fixed-width payloads (numbers, flags) Spark uses a hash
    aggregate with a map-side partial step instead of sorting the whole table.
    """
    version = F.col("info.version")
    # Version in the high 32 bits, a hash of the row in the low 32 bits: every column picks the
    # same row even when different rows share a version, whatever the input order.
    tie = F.hash(F.col("type"), F.col("latitude"), F.col("longitude"), F.col("info")).cast("long") + F.lit(2147483648)
    order = version.cast("long") * F.lit(4294967296) + tie
    aggs = [F.max(version).alias("version")] + [F.max_by(c, order).alias(name) for name, c in payload.items()]
    return entities.groupBy("id").agg(*aggs)


def is_current_node(entities_cols=None) -> Column:
    """A visible node with both coordinates present (evaluated on a raw entity row)."""
    return (
        (F.col("type") == 0)
        & F.coalesce(F.col("info.visible"), F.lit(False))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )


def current_nodes(entities: DataFrame, with_tags: bool = False, with_amenity: bool = False) -> DataFrame:
    """Current visible nodes with coordinates: id, version, lon, lat (+ tags / amenity on request)."""
    ok = is_current_node()
    payload = {
        "ok": ok,
        "lon": F.when(ok, F.col("longitude")),
        "lat": F.when(ok, F.col("latitude")),
    }
    if with_tags:
        payload["tags"] = F.when(ok, F.col("tags"))
    if with_amenity:
        payload["amenity"] = F.when(ok, F.col("tags")["amenity"])
    return latest_rows(entities, payload).filter("ok").drop("ok")


def current_facilities(entities: DataFrame, amenities: Sequence[str] = HOSPITAL_AMENITIES, with_tags: bool = False) -> DataFrame:
    """Current facilities: the latest row of an id must be a visible node with coordinates whose
    ``tags['amenity']`` equals one of ``amenities`` exactly (case and spaces matter).

    Returns id, version, lon, lat, amenity, name (+ tags). Non-facility rows carry only NULLs
    through the shuffle, so the wide tag maps of ordinary nodes are never moved.
    """
    amenity = F.col("tags")["amenity"]
    ok = is_current_node() & F.coalesce(amenity.isin(*amenities), F.lit(False))
    payload = {
        "ok": ok,
        "lon": F.when(ok, F.col("longitude")),
        "lat": F.when(ok, F.col("latitude")),
        "amenity": F.when(ok, amenity),
        "name": F.when(ok, F.col("tags")["name"]),
    }
    if with_tags:
        payload["tags"] = F.when(ok, F.col("tags"))
    return latest_rows(entities, payload).filter("ok").drop("ok")


def latest_versions(entities: DataFrame) -> DataFrame:
    """The current snapshot: one row per id whose highest-version row is visible."""
    payload = {
        "type": F.col("type"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "tags": F.col("tags"),
        "nodes": F.col("nodes"),
        "timestamp": F.col("info.timestamp"),
        "uid": F.col("info.uid"),
        "visible": F.col("info.visible"),
    }
    snap = latest_rows(entities, payload).filter(F.coalesce(F.col("visible"), F.lit(False)))
    return snap.select("id", "type", "latitude", "longitude", "tags", "nodes", "version", "timestamp", "uid")


def backfill_tag(entities: DataFrame, key: str = "amenity", sentinel: str = "Raté") -> DataFrame:
    """Pull one tag out of the tag map for every stored row.

    Value as stored when the key is present and non-empty; NULL when present but empty; the
    sentinel when the map is NULL or lacks the key.
    """
    tags = F.col("tags")
    value = F.when(tags.isNull() | ~F.map_contains_key(tags, F.lit(key)), F.lit(sentinel)).otherwise(
        F.nullif(tags[key], F.lit(""))
    )
    return entities.select("id", F.col("info.version").alias("version"), value.alias(key))


def entity_details(entities: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Every stored row of the requested ids (all versions and repeats)."""
    return entities.filter(F.col("id").isin(*ids)).select(
        "id",
        "type",
        "latitude",
        "longitude",
        F.col("info.version").alias("version"),
        F.col("info.visible").alias("visible"),
        "tags",
    )


def row_counts(df: DataFrame) -> DataFrame:
    """Total rows and non-NULL values per top-level column, in one aggregation pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _nn_{i}" for i, c in enumerate(cols))
    return one.selectExpr("_rows AS rows", f"stack({len(cols)}, {stack}) AS (column, non_null)").select(
        "column", "rows", "non_null"
    )


def existing_entities(entities: DataFrame, keys: Sequence[str], exists: Column, values: dict[str, Column]) -> DataFrame:
    """Per key, the least ``values`` among the rows of its highest version for which ``exists`` holds.

    Keys without such a row are absent. It is one minimum per key, reduced before the shuffle.
    """
    older = -F.coalesce(F.col("info.version"), F.lit(-1))
    rank = F.struct(older.alias("older"), (~F.coalesce(exists, F.lit(False))).alias("gone"), *(c.alias(n) for n, c in values.items()))
    best = entities.groupBy(*keys).agg(F.min(rank).alias("best"))
    return best.filter("not best.gone").select(*keys, *(F.col(f"best.{n}").alias(n) for n in values))
