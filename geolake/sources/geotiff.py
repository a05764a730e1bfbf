"""GeoTIFF images as a tile table: one row per strip or tile and band, decoded in parallel.

Stage one lists the files with Spark and, inside tasks, reads only each file's header and image
file directory to emit one descriptor per strip or tile (byte range, position, georeferencing).
Stage two repartitions the descriptors and decodes the byte ranges, so a large image is spread
over many tasks and never travels whole through a Spark row. Supported: uncompressed and Deflate
strips or tiles of 8-64 bit integer or floating samples, chunky or planar bands; the
georeferencing comes from ModelPixelScale + ModelTiepoint or ModelTransformation, the SRID from
the GeoKey directory and the fill value from the GDAL_NODATA tag.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geolake.sources.geoparquet import _fs_and_path

_TYPE_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8, 16: 8}
_TYPE_FMT = {1: "B", 2: "c", 3: "H", 4: "I", 5: "II", 6: "b", 7: "B", 8: "h", 9: "i", 10: "ii", 11: "f", 12: "d", 16: "Q"}

CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("nbytes", T.LongType()),
        T.StructField("col0", T.IntegerType()),
        T.StructField("row0", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("image_width", T.IntegerType()),
        T.StructField("image_height", T.IntegerType()),
        T.StructField("bands", T.IntegerType()),
        T.StructField("planar_band", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("compression", T.IntegerType()),
        T.StructField("predictor", T.IntegerType()),
        T.StructField("affine", T.ArrayType(T.DoubleType())),
        T.StructField("srid", T.IntegerType()),
        T.StructField("nodata", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)
TILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("band", T.IntegerType()),
        T.StructField("col0", T.IntegerType()),
        T.StructField("row0", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("nodata", T.DoubleType()),
        T.StructField("x0", T.DoubleType()),
        T.StructField("y0", T.DoubleType()),
        T.StructField("dx", T.DoubleType()),
        T.StructField("dy", T.DoubleType()),
        T.StructField("rx", T.DoubleType()),
        T.StructField("ry", T.DoubleType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("status", T.StringType()),
    ]
)
_CHUNK_ARROW = to_arrow_schema(CHUNK_SCHEMA)
_TILE_ARROW = to_arrow_schema(TILE_SCHEMA)


def _read_ifd(fh, size: int):
    """Tags of the first image file directory: {tag: tuple of values}, and the byte order."""
    head = fh.read_at(8, 0)
    order = {b"II": "<", b"MM": ">"}.get(head[:2])
    if order is None or struct.unpack_from(order + "H", head, 2)[0] != 42:
        raise ValueError("not a classic TIFF")
    (ifd,) = struct.unpack_from(order + "I", head, 4)
    (n,) = struct.unpack(order + "H", fh.read_at(2, ifd))
    entries = fh.read_at(12 * n, ifd + 2)
    tags = {}
    for k in range(n):
        tag, typ, count, value = struct.unpack_from(order + "HHI4s", entries, 12 * k)
        size_t = _TYPE_SIZES.get(typ, 1) * count
        data = value[:size_t] if size_t <= 4 else fh.read_at(size_t, struct.unpack(order + "I", value)[0])
        if typ == 2:
            tags[tag] = (data.split(b"\x00", 1)[0].decode("ascii", "replace"),)
        else:
            fmt = _TYPE_FMT.get(typ, "B")
            vals = struct.unpack(order + fmt * count, data[: struct.calcsize(order + fmt * count)])
            if typ in (5, 10):
                vals = tuple(vals[i] / vals[i + 1] if vals[i + 1] else 0.0 for i in range(0, len(vals), 2))
            tags[tag] = vals
    return tags, order


def _dtype(order: str, bits: int, fmt: int) -> str:
    kind = {1: "u", 2: "i", 3: "f"}.get(fmt, "u")
    return np.dtype(f"{order}{kind}{bits // 8}").str


def _affine(tags) -> list[float]:
    """[x0, y0, dx, dy, rx, ry]: centre of pixel (0, 0) and the steps per column and row."""
    if 34264 in tags:
        m = tags[34264]
        a, b, c, d, e, f = m[0], m[1], m[3], m[4], m[5], m[7]
        return [c + 0.5 * a + 0.5 * b, f + 0.5 * d + 0.5 * e, a, e, b, d]
    sx, sy = tags.get(33550, (1.0, 1.0))[:2]
    i, j, _, x, y, _ = (tags.get(33922, (0.0,) * 6) + (0.0,) * 6)[:6]
    return [x + (0.5 - i) * sx, y - (0.5 - j) * sy, sx, -sy, 0.0, 0.0]


def _srid(tags) -> int:
    keys = tags.get(34735, ())
    for k in range(4, len(keys) - 3, 4):
        key, loc, _, value = keys[k:k + 4]
        if key in (3072, 2048) and loc == 0:
            return int(value)
    return 0


def describe_chunks(path: str):
    """One descriptor per strip or tile (and per band when bands are stored planar)."""
    filesystem, local = _fs_and_path(path)
    with filesystem.open_input_file(local) as fh:
        tags, order = _read_ifd(fh, fh.size())
    w, h = int(tags[256][0]), int(tags[257][0])
    bits = int(tags.get(258, (8,))[0])
    spp = int(tags.get(277, (1,))[0])
    planar = int(tags.get(284, (1,))[0])
    comp = int(tags.get(259, (1,))[0])
    pred = int(tags.get(317, (1,))[0])
    dtype = _dtype(order, bits, int(tags.get(339, (1,))[0]))
    nodata = float(tags[42113][0]) if 42113 in tags and tags[42113][0].strip() else None
    aff, srid = _affine(tags), _srid(tags)
    if 324 in tags:
        tw, th = int(tags[322][0]), int(tags[323][0])
        offsets, counts = tags[324], tags[325]
        across = -(-w // tw)
        down = -(-h // th)
        per_band = across * down
        geo = [((k % per_band) % across * tw, (k % per_band) // across * th, tw, th) for k in range(len(offsets))]
    else:
        rps = int(tags.get(278, (h,))[0])
        offsets, counts = tags[273], tags[279]
        per_band = -(-h // rps)
        geo = [(0, (k % per_band) * rps, w, min(rps, h - (k % per_band) * rps)) for k in range(len(offsets))]
    out = []
    for k, (off, cnt) in enumerate(zip(offsets, counts)):
        c0, r0, cw, ch = geo[k]
        band = k // per_band if planar == 2 else -1
        out.append((path, k, int(off), int(cnt), c0, r0, cw, ch, w, h, spp, band, dtype, comp, pred, aff, srid, nodata, "ok"))
    return out


def decode_chunk(d: dict) -> list[dict]:
    """Rows of one strip or tile: one per band, values row-major, clipped to the image."""
    filesystem, local = _fs_and_path(d["path"])
    with filesystem.open_input_file(local) as fh:
        raw = fh.read_at(d["nbytes"], d["offset"])
    if d["compression"] in (8, 32946):
        raw = zlib.decompress(raw)
    elif d["compression"] != 1:
        raise ValueError(f"compression {d['compression']}")
    planar = d["planar_band"] >= 0
    spp = 1 if planar else d["bands"]
    dt = np.dtype(d["dtype"])
    tw, th = d["width"], d["height"]
    arr = np.frombuffer(raw, dtype=dt, count=tw * th * spp).reshape(th, tw, spp)
    if d["predictor"] == 2:
        arr = np.cumsum(arr, axis=1, dtype=dt)  # sums wrap as the samples do
    elif d["predictor"] != 1:
        raise ValueError(f"predictor {d['predictor']}")
    arr = arr.astype(np.float64)
    cw = min(tw, d["image_width"] - d["col0"])
    ch = min(th, d["image_height"] - d["row0"])
    arr = arr[:ch, :cw, :]
    x0, y0, dx, dy, rx, ry = d["affine"]
    c0, r0 = d["col0"], d["row0"]
    rows = []
    for b in range(spp):
        rows.append({
            "path": d["path"], "band": (d["planar_band"] if planar else b) + 1, "col0": c0, "row0": r0,
            "width": cw, "height": ch, "srid": d["srid"], "nodata": d["nodata"],
            "x0": x0 + c0 * dx + r0 * rx, "y0": y0 + r0 * dy + c0 * ry, "dx": dx, "dy": dy, "rx": rx, "ry": ry,
            "values": arr[:, :, b].ravel().tolist(), "status": "ok",
        })
    return rows


def ingest_geotiffs(spark: SparkSession, folder: str, pattern: str = "*.tif") -> DataFrame:
    """A folder of GeoTIFF images as the tile table (one row per strip or tile and band)."""
    paths = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
        .select("path")
    )

    def describe(batches):
        for batch in batches:
            rows = []
            for p in batch.column("path").to_pylist():
                try:
                    rows.extend(describe_chunks(p))
                except (ValueError, KeyError, struct.error, OSError) as exc:
                    rows.append((p, -1, 0, 0, 0, 0, 0, 0, 0, 0, 0, -1, "", 0, 1, None, 0, None, f"bad_file: {exc}"[:200]))
            yield pa.RecordBatch.from_pylist([dict(zip(CHUNK_SCHEMA.names, r)) for r in rows], schema=_CHUNK_ARROW)

    def decode(batches):
        for batch in batches:
            out = []
            for d in batch.to_pylist():
                if d["status"] != "ok":
                    out.append({k: None for k in TILE_SCHEMA.names} | {"path": d["path"], "status": d["status"]})
                    continue
                try:
                    out.extend(decode_chunk(d))
                except (ValueError, zlib.error, OSError) as exc:
                    out.append({k: None for k in TILE_SCHEMA.names} | {"path": d["path"], "status": f"bad_chunk: {exc}"[:200]})
            yield pa.RecordBatch.from_pylist(out, schema=_TILE_ARROW)

    chunks = paths.mapInArrow(describe, CHUNK_SCHEMA)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(n, "path", "chunk").mapInArrow(decode, TILE_SCHEMA)


def tile_cells(tiles: DataFrame) -> DataFrame:
    """Pixels of the tile table with their image column and row and world coordinates."""
    px = tiles.filter(F.col("status") == "ok").select("*", F.posexplode("values").alias("i", "value"))
    c = (F.col("i") % F.col("width")).cast("int")
    r = (F.col("i") / F.col("width")).cast("int")
    return px.select(
        "path", "band", (F.col("col0") + c).alias("col"), (F.col("row0") + r).alias("row"),
        (F.col("x0") + c * F.col("dx") + r * F.col("rx")).alias("x"),
        (F.col("y0") + r * F.col("dy") + c * F.col("ry")).alias("y"),
        "value",
    )
