"""GeoParquet 1.1.0 reading, writing and inventory.

Writing goes through a Python Data Source (``format("geoparquet")``) whose tasks receive Arrow
batches and write one Parquet file each with the ``geo`` key in the file footer: primary column,
WKB encoding, geometry types, CRS as PROJJSON, the file's bounding box and the bbox covering column.
Each task writes under a ``_temporary`` folder; the job commit moves only the files of successful
task attempts into place, so a lost executor or a retried task never leaves a duplicate file.

Readers only need plain Parquet (the footer key is ignored by ``spark.read.parquet``); the
inventory reads footers in parallel, one task per file.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema

from geolake.sources.wkb import as_geometry, decode_wkb, decode_wkb_arrow

GEOPARQUET_VERSION = "1.1.0"

#: PROJJSON of EPSG:4326 (WGS 84, latitude/longitude axes as registered by EPSG).
EPSG_4326_PROJJSON = {
    "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json",
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {"name": "WGS 84", "semi_major_axis": 6378137, "inverse_flattening": 298.257223563},
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {"name": "Geodetic latitude", "abbreviation": "Lat", "direction": "north", "unit": "degree"},
            {"name": "Geodetic longitude", "abbreviation": "Lon", "direction": "east", "unit": "degree"},
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}

_KIND_NAMES = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint", 5: "MultiLineString", 6: "MultiPolygon"}


def _fs_and_path(path: str):
    from pyarrow import fs

    if "://" in path:
        filesystem, p = fs.FileSystem.from_uri(path)
        return filesystem, p
    if path.startswith("file:"):
        path = path[len("file:"):]
    return fs.LocalFileSystem(), path


@dataclass
class _Written(WriterCommitMessage):
    temp_path: str
    final_path: str
    rows: int


class GeoParquetDataSource(DataSource):
    """``df.write.format("geoparquet").option("path", p).mode("append").save()``.

    Options: ``geometry`` (WKB column, default 'geometry'), ``covering`` (bbox struct column,
    optional), ``srid`` (default 4326), ``compression`` (default 'zstd').
    """

    @classmethod
    def name(cls):
        return "geoparquet"

    def writer(self, schema, overwrite):
        return GeoParquetWriter(self.options, overwrite, schema)


class GeoParquetWriter(DataSourceArrowWriter):
    def __init__(self, options, overwrite, schema):
        self.path = options["path"].rstrip("/")
        self.geometry = options.get("geometry", "geometry")
        self.covering = options.get("covering")
        self.srid = int(options.get("srid", "4326"))
        self.compression = options.get("compression", "zstd")
        self.job = options.get("job_id") or uuid.uuid4().hex
        self.overwrite = overwrite
        self.schema = schema

    def _batch_stats(self, batch: pa.RecordBatch, kinds: set, box: list) -> None:
        """Fold one batch's geometry types and bounding box into the running footer values."""
        decoded = decode_wkb_arrow(batch.column(batch.schema.get_field_index(self.geometry)))
        kinds.update(_KIND_NAMES.get(k, "Unknown") for k in pc.unique(decoded.field("kind").drop_null()).to_pylist())
        verts = decoded.field("parts").flatten().flatten().flatten()
        if len(verts):
            xs, ys = pc.min_max(verts.field("x")), pc.min_max(verts.field("y"))
            if xs["min"].as_py() is not None:
                box[0] = min(box[0], xs["min"].as_py())
                box[1] = min(box[1], ys["min"].as_py())
                box[2] = max(box[2], xs["max"].as_py())
                box[3] = max(box[3], ys["max"].as_py())

    def _geo_metadata(self, kinds: set, box: list) -> dict:
        col = {"encoding": "WKB", "geometry_types": sorted(kinds)}
        if self.srid == 4326:
            col["crs"] = EPSG_4326_PROJJSON
        elif self.srid:
            col["crs"] = {"id": {"authority": "EPSG", "code": self.srid}}
        if box[0] != float("inf"):
            col["bbox"] = box
        if self.covering:
            col["covering"] = {"bbox": {k: [self.covering, k] for k in ("xmin", "ymin", "xmax", "ymax")}}
        return {"version": GEOPARQUET_VERSION, "primary_column": self.geometry, "columns": {self.geometry: col}}

    def write(self, iterator):
        """Stream the task's batches into one file; footer statistics accumulate batch by batch,
        so memory stays at one batch whatever the partition size."""
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        attempt = uuid.uuid4().hex[:8]
        filesystem, base = _fs_and_path(self.path)
        name = f"part-{pid:05d}-{self.job}.parquet"
        temp = f"{base}/_temporary/{self.job}/{attempt}-{name}"
        writer = None
        rows = 0
        kinds: set = set()
        box = [float("inf"), float("inf"), float("-inf"), float("-inf")]
        try:
            for batch in iterator:
                if writer is None:
                    filesystem.create_dir(f"{base}/_temporary/{self.job}", recursive=True)
                    writer = pq.ParquetWriter(temp, batch.schema, filesystem=filesystem, compression=self.compression)
                self._batch_stats(batch, kinds, box)
                writer.write_batch(batch)
                rows += batch.num_rows
            if writer is None:
                return _Written("", "", 0)
            writer.add_key_value_metadata({"geo": json.dumps(self._geo_metadata(kinds, box))})
        finally:
            if writer is not None:
                writer.close()
        return _Written(temp, f"{base}/{name}", rows)

    def commit(self, messages):
        filesystem, base = _fs_and_path(self.path)
        written = [m for m in messages if m is not None and m.temp_path]
        for m in written:
            filesystem.move(m.temp_path, m.final_path)
        if not written:  # a file without rows keeps the schema readable
            filesystem.create_dir(base, recursive=True)
            schema = to_arrow_schema(self.schema)
            with pq.ParquetWriter(f"{base}/part-00000-{self.job}.parquet", schema, filesystem=filesystem, compression=self.compression) as writer:
                writer.add_key_value_metadata({"geo": json.dumps(self._geo_metadata(set(), [float("inf")]))})
        try:
            filesystem.delete_dir(f"{base}/_temporary/{self.job}")
        except (FileNotFoundError, OSError):
            pass

    def abort(self, messages):
        filesystem, base = _fs_and_path(self.path)
        try:
            filesystem.delete_dir(f"{base}/_temporary/{self.job}")
        except (FileNotFoundError, OSError):
            pass


def register(spark: SparkSession) -> None:
    """Register the ``geoparquet`` data source on a session (idempotent)."""
    spark.dataSource.register(GeoParquetDataSource)


def zorder_key(x, y, bits: int = 16) -> F.Column:
    """A Z-order (quadkey) text of a point in degrees; sorting by it keeps nearby rows together."""
    nx = F.least(F.greatest(F.floor((x + 180.0) / 360.0 * (1 << bits)), F.lit(0)), F.lit((1 << bits) - 1))
    ny = F.least(F.greatest(F.floor((y + 90.0) / 180.0 * (1 << bits)), F.lit(0)), F.lit((1 << bits) - 1))
    digits = []
    for level in range(bits - 1, -1, -1):
        bx = F.shiftright(nx.cast("long"), level) % 2
        by = F.shiftright(ny.cast("long"), level) % 2
        digits.append((bx + 2 * by).cast("string"))
    return F.concat(*digits)


def write_geoparquet(
    df: DataFrame,
    path: str,
    geometry: str = "geometry",
    srid: int = 4326,
    covering: str | None = "bbox",
    files: int | None = None,
    cluster_by: tuple[str, str] | None = None,
    append: bool = False,
) -> None:
    """Write a DataFrame whose ``geometry`` column holds WKB as GeoParquet 1.1.0.

    A folder that already holds a layer is an error, so that a repeated run never doubles its rows;
    ``append`` adds to it.

    Rows are range-partitioned on a Z-order key of ``cluster_by`` (two double columns, e.g. the
    bbox's min corner) so that each file covers a compact area and a window query skips files by
    their row-group statistics. ``files`` fixes the number of output files (1 for a single file).
    """
    spark = df.sparkSession
    register(spark)
    filesystem, base = _fs_and_path(path)
    there = filesystem.get_file_info(pafs.FileSelector(base.rstrip("/"), allow_not_found=True))
    if not append and any(f.path.endswith(".parquet") for f in there):
        raise FileExistsError(f"{path} already holds a layer")
    out = df
    if cluster_by is not None:
        key = zorder_key(F.col(cluster_by[0]), F.col(cluster_by[1]))
        n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.withColumn("_z", key).repartitionByRange(n, "_z").sortWithinPartitions("_z").drop("_z")
    elif files is not None:
        out = out.repartition(files)
    writer = out.write.format("geoparquet").option("path", path).option("geometry", geometry).option("srid", str(srid))
    if covering and covering in out.columns:
        writer = writer.option("covering", covering)
    writer.mode("append").save()


def read_geoparquet(spark: SparkSession, path: str, geometry: str | None = None, srid: int | None = None) -> DataFrame:
    """Read GeoParquet as plain Parquet and add ``geom`` (decoded struct) and ``geom_status``.

    The geometry column and its EPSG code come from the metadata of one file, which all files of a
    layer share, unless they are given. No stated reference system means 4326, an unknown one 0.
    """
    if geometry is None or srid is None:
        layer = geoparquet_inventory(spark, path, files=1).first()
        geometry = geometry or layer.primary_column or "geometry"
        authority, _, code = (layer.crs or "").partition(":")
        stated = int(code) if authority == "EPSG" else 4326 if authority == "OGC" or not layer.primary_column else 0
        srid = stated if srid is None else srid
    df = spark.read.parquet(path)
    dec = decode_wkb(geometry, srid)
    return df.withColumn("_dec", dec).withColumn("geom", as_geometry("_dec")).withColumn(
        "geom_status", F.col("_dec.status")
    ).drop("_dec")


def geoparquet_inventory(spark: SparkSession, path: str, files: int | None = None) -> DataFrame:
    """One row per data file of a GeoParquet dataset: version, primary column, CRS, types, covering.

    ``files`` limits the inventory to so many files, where one stands for all.

    Files are listed by Spark and each footer is read inside a task, so a dataset of many files is
    inventoried in parallel without opening any file on the driver.
    """
    found = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
        .filter(~F.col("path").contains("/_temporary/"))
    )

    def read_footers(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            out = {k: [] for k in ("path", "version", "primary_column", "crs", "geometry_types", "covering", "num_rows", "bbox")}
            for p in paths:
                filesystem, local = _fs_and_path(p)
                with filesystem.open_input_file(local) as fh:
                    md = pq.ParquetFile(fh).metadata
                raw = (md.metadata or {}).get(b"geo")
                geo_meta = json.loads(raw) if raw else {}
                prim = geo_meta.get("primary_column")
                col = (geo_meta.get("columns") or {}).get(prim, {})
                crs = col.get("crs")
                crs_id = None
                if isinstance(crs, dict) and "id" in crs:
                    crs_id = f"{crs['id'].get('authority')}:{crs['id'].get('code')}"
                elif prim and "crs" not in col:
                    crs_id = "OGC:CRS84"
                out["path"].append(p)
                out["version"].append(geo_meta.get("version"))
                out["primary_column"].append(prim)
                out["crs"].append(crs_id)
                out["geometry_types"].append(col.get("geometry_types"))
                out["covering"].append(json.dumps(col["covering"], sort_keys=True) if "covering" in col else None)
                out["num_rows"].append(md.num_rows)
                out["bbox"].append(col.get("bbox"))
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [
                        ("path", pa.string()),
                        ("version", pa.string()),
                        ("primary_column", pa.string()),
                        ("crs", pa.string()),
                        ("geometry_types", pa.list_(pa.string())),
                        ("covering", pa.string()),
                        ("num_rows", pa.int64()),
                        ("bbox", pa.list_(pa.float64())),
                    ]
                ),
            )

    schema = (
        "path string, version string, primary_column string, crs string, geometry_types array<string>, "
        "covering string, num_rows bigint, bbox array<double>"
    )
    paths = found.select("path")
    return (paths if files is None else paths.limit(files)).mapInArrow(read_footers, schema)
