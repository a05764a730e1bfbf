"""Shapefile layers (.shp shapes, .dbf attributes, .prj projection, .cpg encoding) as a spatial table.

Spark lists the files (``binaryFile``); each ``.shp`` and ``.dbf`` is decoded inside a task with
``mapInArrow``, one file per task, so many layers load in parallel and nothing is decoded on the
driver. Shapes and attribute records meet in an equi-join on (layer, record_no); the sidecars join
by layer. Supported: 2-D null, point, multipoint, polyline and polygon shapes; other shape types
and malformed records come out with a status instead of failing the job.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geolake.functions.geometry import GEOMETRY_TYPE

_SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("stem", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("shape_type", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("geom", GEOMETRY_TYPE),
    ]
)
_ATTRS_SCHEMA = T.StructType(
    [
        T.StructField("stem", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)
_SHAPES_ARROW = to_arrow_schema(_SHAPES_SCHEMA)
_ATTRS_ARROW = to_arrow_schema(_ATTRS_SCHEMA)


def _stem() -> Column:
    """Path of a file without its ending, which the files of one layer share."""
    return F.regexp_replace("path", r"\.[^./]*$", "").alias("stem")


def _vertex(x, y):
    return {"x": float(x), "y": float(y), "z": None}


def _inside(ring, x, y):
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            odd = not odd
    return odd


def _polygon_parts(rings):
    """Group rings into polygons: a ring whose first vertex lies inside the current shell is a
    hole of it, otherwise it starts a new polygon (independent of the rings' winding)."""
    parts = []
    for ring in rings:
        if parts and len(ring) and _inside(parts[-1][0], ring[0][0], ring[0][1]):
            parts[-1].append(ring)
        else:
            parts.append([ring])
    return parts


def decode_shp(content: bytes):
    """Yield (record_no, shape_type, status, geometry dict or None) for every record of a .shp."""
    if len(content) < 100 or struct.unpack_from(">i", content, 0)[0] != 9994:
        yield 0, None, "bad_header", None
        return
    pos = 100
    while pos + 8 <= len(content):
        rec_no, words = struct.unpack_from(">ii", content, pos)
        body = pos + 8
        end = body + 2 * words
        pos = end
        if end > len(content) or words < 2:
            yield rec_no, None, "truncated", None
            break
        (stype,) = struct.unpack_from("<i", content, body)
        try:
            if stype == 0:
                yield rec_no, 0, "null", None
            elif stype == 1:
                x, y = struct.unpack_from("<dd", content, body + 4)
                yield rec_no, 1, "ok", {"kind": 1, "srid": 0, "parts": [[[_vertex(x, y)]]]}
            elif stype == 8:
                (n,) = struct.unpack_from("<i", content, body + 36)
                pts = struct.unpack_from(f"<{2 * n}d", content, body + 40)
                parts = [[[_vertex(pts[2 * k], pts[2 * k + 1])]] for k in range(n)]
                yield rec_no, 8, "ok", {"kind": 4, "srid": 0, "parts": parts}
            elif stype in (3, 5):
                nparts, npoints = struct.unpack_from("<ii", content, body + 36)
                starts = list(struct.unpack_from(f"<{nparts}i", content, body + 44)) + [npoints]
                off = body + 44 + 4 * nparts
                pts = struct.unpack_from(f"<{2 * npoints}d", content, off)
                rings = [[(pts[2 * k], pts[2 * k + 1]) for k in range(starts[i], starts[i + 1])] for i in range(nparts)]
                if stype == 3:
                    parts = [[[_vertex(x, y) for x, y in r]] for r in rings]
                    yield rec_no, 3, "ok", {"kind": 2 if len(parts) == 1 else 5, "srid": 0, "parts": parts}
                else:
                    polys = _polygon_parts(rings)
                    parts = [[[_vertex(x, y) for x, y in r] for r in poly] for poly in polys]
                    yield rec_no, 5, "ok", {"kind": 3 if len(parts) == 1 else 6, "srid": 0, "parts": parts}
            else:
                yield rec_no, stype, "unsupported_shape", None
        except struct.error:
            yield rec_no, stype, "truncated", None


def decode_dbf(content: bytes, encoding: str = "utf-8"):
    """Yield (record_no from 1, deleted, {field: text}) for every record of a dBase III table."""
    if len(content) < 32:
        return
    n_records, header_len, record_len = struct.unpack_from("<IHH", content, 4)
    fields = []
    pos = 32
    while pos + 32 <= header_len and content[pos] != 0x0D:
        name = content[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii", "replace")
        fields.append((name, content[pos + 16]))
        pos += 32
    for i in range(n_records):
        start = header_len + i * record_len
        rec = content[start:start + record_len]
        if len(rec) < record_len:  # a table cut short; its last shapes are left without attributes
            return
        values, off = {}, 1
        for name, width in fields:
            raw = rec[off:off + width]
            off += width
            try:
                text = raw.decode(encoding)
            except UnicodeDecodeError:
                text = raw.decode("latin-1")
            values[name] = text.strip()
        yield i + 1, rec[:1] == b"*", values


def _files(spark: SparkSession, folder: str, ext: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", f"*.{ext}").option("recursiveFileLookup", "true").load(folder)
        .select(_stem(), "content")
    )


def read_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """stem, record_no, shape_type, status, geom for every record of every .shp file."""

    def run(batches):
        for batch in batches:
            out = {"stem": [], "record_no": [], "shape_type": [], "status": [], "geom": []}
            for stem, content in zip(batch.column("stem").to_pylist(), batch.column("content").to_pylist()):
                for rec_no, stype, status, geom in decode_shp(content):
                    out["stem"].append(stem)
                    out["record_no"].append(rec_no)
                    out["shape_type"].append(stype)
                    out["status"].append(status)
                    out["geom"].append(geom)
            yield pa.RecordBatch.from_pydict(out, schema=_SHAPES_ARROW)

    return _files(spark, folder, "shp").repartition("stem").mapInArrow(run, _SHAPES_SCHEMA)


def read_attributes(spark: SparkSession, folder: str, encodings: DataFrame) -> DataFrame:
    """stem, record_no, deleted, attributes (text by field name) of every .dbf file."""
    files = _files(spark, folder, "dbf").join(encodings, "stem", "left")

    def run(batches):
        for batch in batches:
            out = {"stem": [], "record_no": [], "deleted": [], "attributes": []}
            cols = batch.to_pydict()
            for stem, content, enc in zip(cols["stem"], cols["content"], cols["encoding"]):
                for rec_no, deleted, values in decode_dbf(content, enc or "utf-8"):
                    out["stem"].append(stem)
                    out["record_no"].append(rec_no)
                    out["deleted"].append(deleted)
                    out["attributes"].append(list(values.items()))
            yield pa.RecordBatch.from_pydict(out, schema=_ATTRS_ARROW)

    return files.select("stem", "content", "encoding").repartition("stem").mapInArrow(run, _ATTRS_SCHEMA)


def _sidecars(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prj = _files(spark, folder, "prj").select("stem", F.decode("content", "UTF-8").alias("prj"))
    srid = (
        F.when(F.upper("prj").contains("RGF93") & F.upper("prj").contains("LAMBERT"), F.lit(2154))
        .when(F.upper("prj").contains("MERCATOR") & F.upper("prj").contains("PSEUDO"), F.lit(3857))
        .when(F.upper("prj").rlike("WGS[ _]?(19)?84"), F.lit(4326))
        .otherwise(F.lit(0))
    )
    prj = prj.select("stem", srid.alias("srid"))
    cpg = _files(spark, folder, "cpg").select("stem", F.lower(F.trim(F.decode("content", "UTF-8"))).alias("encoding"))
    cpg = cpg.select("stem", F.when(F.col("encoding").isin("utf-8", "utf8", "65001"), "utf-8").otherwise(F.lit("latin-1")).alias("encoding"))
    return prj, cpg


def ingest_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """All layers of a folder as one spatial table: layer, record_no, geom (with the layer's SRID),
    attributes, status. Deleted attribute records are left out. Shapes that a layer's attribute table
    ends before have the status ``no_attributes``. Files belong together by their whole path."""
    prj, cpg = _sidecars(spark, folder)
    shapes = read_shapes(spark, folder)
    attrs = read_attributes(spark, folder, cpg)
    tables = _files(spark, folder, "dbf").select("stem", F.lit(True).alias("has_table"))
    out = shapes.join(attrs, ["stem", "record_no"], "left").join(prj, "stem", "left").join(tables, "stem", "left")
    without = F.col("has_table") & F.col("deleted").isNull() & (F.col("status") == "ok")
    srid = F.coalesce(F.col("srid"), F.lit(0))
    return out.select(
        F.element_at(F.split("stem", "/"), -1).alias("layer"), "record_no",
        F.when(F.col("geom").isNotNull(), F.col("geom").withField("srid", srid)).alias("geom"),
        F.when(~F.col("deleted"), F.col("attributes")).alias("attributes"),
        F.when(without, "no_attributes").otherwise(F.col("status")).alias("status"),
    )
