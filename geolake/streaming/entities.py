"""Incremental jobs over streamed map edits: the current snapshot and facility counts.

Edits may arrive in any order and any batch size. The state kept per entity id is its highest
version seen so far, deletions included (a tombstone), so an older version arriving late can never
bring a deleted or superseded row back. Merging keeps the maximum version, which makes applying a
batch twice a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.operators import entities as ent
from geolake.operators import spatial
from geolake.plans.communes import load_communes
from geolake.session import ensure_checkpoint_dir, work_dir
from geolake.streaming.batches import BucketedState, batch_path, committed, latest_committed, parquet_stream, run_until_caught_up

_SNAPSHOT_COLS = ["id", "type", "latitude", "longitude", "tags", "version", "timestamp", "visible"]


def entity_stream(spark: SparkSession, landing_dir: str, pattern: str = "osm_entities*.parquet", max_files: int | None = None) -> DataFrame:
    """Map-edit files landing in a folder, read as a stream (schema taken from what is there)."""
    return parquet_stream(spark, landing_dir, pattern, max_files)


def _latest_of(rows: DataFrame) -> DataFrame:
    """Highest version per id among raw edit rows, as snapshot-state rows (tombstones kept)."""
    payload = {
        "type": F.col("type"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "tags": F.col("tags"),
        "timestamp": F.col("info.timestamp"),
        "visible": F.coalesce(F.col("info.visible"), F.lit(False)),
    }
    return ent.latest_rows(rows, payload).select(*_SNAPSHOT_COLS)


def merge_state(state: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Keep, per id, the row with the highest version of the previous state and the incoming
    state rows (both in snapshot-state form). With equal versions the stored row stays."""
    if state is None:
        return incoming
    both = state.select(*_SNAPSHOT_COLS, F.lit(1).alias("_stored")).unionByName(incoming.select(*_SNAPSHOT_COLS, F.lit(0).alias("_stored")))
    packed = F.struct(*[F.col(c) for c in _SNAPSHOT_COLS if c not in ("id", "version")])
    best = both.groupBy("id").agg(F.max_by(packed, F.struct("version", "_stored")).alias("_r"), F.max("version").alias("version"))
    return best.select("id", *[F.col(f"_r.{c}").alias(c) for c in _SNAPSHOT_COLS if c not in ("id", "version")], "version").select(*_SNAPSHOT_COLS)


def snapshot_of(state: DataFrame) -> DataFrame:
    """The visible rows of a state table: the current snapshot."""
    return state.filter("visible").select("id", "type", "latitude", "longitude", "tags", "version", "timestamp")


def upsert_stream(spark: SparkSession, source: DataFrame, root: str, buckets: int = 64) -> DataFrame:
    """Merge every landed batch into the snapshot state under ``root`` and return the snapshot.

    Per batch: the ids' latest rows are merged with the state rows of the same buckets only, the
    result is staged under the batch id, then those buckets are replaced. Merging keeps the highest
    version, so replaying a batch, or any order of batches, gives the same state.
    """
    state = BucketedState(spark, f"{root}/state", "id", buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not committed(spark, state.staged(batch_id)):
            incoming = state.with_bucket(_latest_of(batch))
            touched = state.touched(incoming)
            prev = state.read(touched)
            merged = merge_state(prev.drop("bucket") if prev is not None else None, incoming.drop("bucket"))
            state.with_bucket(merged).write.mode("overwrite").parquet(state.staged(batch_id))
        state.replace(batch_id)

    run_until_caught_up(source, handle, f"{root}/checkpoint")
    table = state.read()
    if table is None:
        return spark.createDataFrame([], "id bigint, type tinyint, latitude double, longitude double, tags map<string,string>, version int, timestamp timestamp")
    return snapshot_of(table)


def entity_snapshot_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the map-edit files of ``data_dir`` into a persistent snapshot table keyed by id."""
    root = root or work_dir(spark, "entity_snapshot_stream")
    return upsert_stream(spark, entity_stream(spark, data_dir, "osm_entities.parquet"), root)


def _slim(rows: DataFrame) -> DataFrame:
    """Per raw edit row: id, version, whether it is a current-facility row, and its point."""
    amen = F.col("tags")["amenity"]
    fac = ent.is_current_node() & F.coalesce(amen.isin(*ent.HOSPITAL_AMENITIES), F.lit(False))
    return rows.select(
        "id", F.col("info.version").alias("version"), fac.alias("fac"),
        F.when(fac, F.col("longitude")).alias("lon"), F.when(fac, F.col("latitude")).alias("lat"),
    )


def counts_stream(spark: SparkSession, source: DataFrame, zones: DataFrame, root: str, buckets: int = 64) -> DataFrame:
    """Maintain per-commune facility counts while edits stream in, in any version order.

    The state holds, per id, its highest version, whether that row is a facility, its point and
    the communes containing it. A batch touches only its ids' buckets: ids whose version rises get
    their new point located (grid containment join on those points only) and contribute -1 to
    their old communes and +1 to their new ones. The per-batch delta and staged state are written
    before the state is replaced, and reused on replay, so a restart never counts twice.
    """
    ensure_checkpoint_dir(spark)
    state = BucketedState(spark, f"{root}/state", "id", buckets)
    deltas_root, counts_root = f"{root}/deltas", f"{root}/counts"
    zones = zones.select("insee", "geom")

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta_path = batch_path(deltas_root, batch_id)
        if not (committed(spark, delta_path) and committed(spark, state.staged(batch_id))):
            inc = _slim(batch)
            inc = inc.groupBy("id").agg(
                F.max("version").alias("version"), F.max_by("fac", "version").alias("fac"),
                F.max_by("lon", "version").alias("lon"), F.max_by("lat", "version").alias("lat"),
            )
            inc = state.with_bucket(inc)
            touched = state.touched(inc)
            prev = state.read(touched)
            empty_insees = F.array().cast("array<string>")
            old = (prev.join(inc.select("id"), "id", "left_semi") if prev is not None
                   else inc.limit(0).select("id", "version", "fac", "lon", "lat", empty_insees.alias("insees"), "bucket"))
            # the batch row wins only with a strictly higher version
            newer = inc.join(old.select("id", F.col("version").alias("old_version")), "id", "left").filter(
                F.col("old_version").isNull() | (F.col("version") > F.col("old_version"))
            ).drop("old_version")
            located = count_points(newer.filter("fac").select("id", "lon", "lat"), zones)
            changed = newer.join(located, "id", "left").withColumn("insees", F.coalesce("insees", empty_insees))
            changed = changed.select("id", "version", "fac", "lon", "lat", "insees", "bucket").checkpoint()
            minus = old.join(changed.select("id"), "id", "left_semi").filter("fac").select(
                F.explode("insees").alias("insee"), F.lit(-1).alias("d"))
            plus = changed.filter("fac").select(F.explode("insees").alias("insee"), F.lit(1).alias("d"))
            minus.unionByName(plus).groupBy("insee").agg(F.sum("d").alias("d")).write.mode("overwrite").parquet(delta_path)
            kept = prev.join(changed.select("id"), "id", "left_anti") if prev is not None else None
            rows = changed if kept is None else kept.select(*changed.columns).unionByName(changed)
            rows.write.mode("overwrite").parquet(state.staged(batch_id))
        state.replace(batch_id)
        prev_counts = latest_committed(spark, counts_root, before=batch_id)
        base = spark.read.parquet(prev_counts) if prev_counts else spark.createDataFrame([], "insee string, hospital_count bigint")
        delta = spark.read.parquet(delta_path).select("insee", F.col("d").cast("bigint").alias("hospital_count"))
        counts = base.unionByName(delta).groupBy("insee").agg(F.sum("hospital_count").alias("hospital_count"))
        counts.filter(F.col("hospital_count") > 0).write.mode("overwrite").parquet(batch_path(counts_root, batch_id))

    run_until_caught_up(source, handle, f"{root}/checkpoint")
    last = latest_committed(spark, counts_root)
    if last is None:
        return spark.createDataFrame([], "insee string, hospital_count bigint")
    return spark.read.parquet(last).select("insee", F.col("hospital_count").cast("bigint"))


def count_points(points: DataFrame, zones: DataFrame) -> DataFrame:
    """id -> insees: the communes strictly containing each point."""
    pairs = spatial.contains_join(points, zones, geom="geom")
    return pairs.groupBy("id").agg(F.sort_array(F.collect_list("insee")).alias("insees"))


def facility_counts_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hospital and clinic counts per commune maintained over the streamed map edits."""
    root = root or work_dir(spark, "facility_counts_stream")
    zones = load_communes(spark, data_dir).filter("valid").select("insee", "geom")
    return counts_stream(spark, entity_stream(spark, data_dir, "osm_entities.parquet"), zones, root)
