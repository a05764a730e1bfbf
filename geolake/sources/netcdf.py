"""Classic NetCDF (CDF-1 and CDF-2) archives: inventory and cell table, decoded in parallel.

Stage one lists the files with Spark and parses each header inside a task: dimensions, global
and variable attributes, and the byte layout of every variable. It emits one descriptor per
(file, gridded variable, time step) with the byte range of that slice. Stage two repartitions the
descriptors and reads the ranges, so a long archive is spread over many tasks. Gridded variables
are those shaped (time, lat, lon) or (lat, lon); the time axis is decoded with its units
("days since ..."), values equal to ``_FillValue`` or ``missing_value``, and NaN, become NULL and packed ones are unpacked with
``scale_factor`` and ``add_offset``. NetCDF-4/HDF5 files, variables of another shape and slices cut
short come out as a row with a status instead of failing the job or going missing.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geolake.plans.grids import decode_time
from geolake.sources.geoparquet import _fs_and_path

_NC_TYPES = {1: ("b", 1), 2: ("c", 1), 3: (">i2", 2), 4: (">i4", 4), 5: (">f4", 4), 6: (">f8", 8)}
#: Bytes first read of a file; a longer header is read on until it is complete.
_HEADER_BYTES = 1 << 20

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("dimensions", T.ArrayType(T.StringType())),
        T.StructField("shape", T.ArrayType(T.LongType())),
        T.StructField("nc_type", T.IntegerType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("global_attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("status", T.StringType()),
    ]
)
SLICE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("time_index", T.IntegerType()),
        T.StructField("time_value", T.DoubleType()),
        T.StructField("time_units", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("nbytes", T.LongType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("lats", T.ArrayType(T.DoubleType())),
        T.StructField("lons", T.ArrayType(T.DoubleType())),
        T.StructField("fill", T.DoubleType()),
        T.StructField("missing", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("shift", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)
CELL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("time_value", T.DoubleType()),
        T.StructField("time_units", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)
_INV_ARROW, _SLICE_ARROW, _CELL_ARROW = (to_arrow_schema(s) for s in (INVENTORY_SCHEMA, SLICE_SCHEMA, CELL_SCHEMA))


class _Reader:
    def __init__(self, buf: bytes):
        self.buf, self.pos = buf, 0

    def u32(self) -> int:
        (v,) = struct.unpack_from(">I", self.buf, self.pos)
        self.pos += 4
        return v

    def u64(self) -> int:
        (v,) = struct.unpack_from(">Q", self.buf, self.pos)
        self.pos += 8
        return v

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes, which are padded to a multiple of four."""
        if self.pos + n > len(self.buf):
            raise struct.error("the header goes on behind the bytes read")
        raw = self.buf[self.pos:self.pos + n]
        self.pos += (n + 3) // 4 * 4
        return raw

    def name(self) -> str:
        return self.take(self.u32()).decode("utf-8", "replace")

    def values(self, nc_type: int, n: int):
        code, size = _NC_TYPES[nc_type]
        raw = self.take(n * size)
        if nc_type == 2:
            return raw.decode("utf-8", "replace").rstrip("\x00")
        return np.frombuffer(raw, dtype=code).tolist()

    def attributes(self) -> dict:
        tag, n = self.u32(), self.u32()
        out = {}
        if tag == 0:
            return out
        for _ in range(n):
            name = self.name()
            nc_type, count = self.u32(), self.u32()
            out[name] = self.values(nc_type, count)
        return out


def parse_header(buf: bytes) -> dict:
    """Dimensions, attributes and variable layout of a classic NetCDF header."""
    if buf[:3] != b"CDF" or buf[3] not in (1, 2):
        raise ValueError("not a classic NetCDF file")
    r = _Reader(buf)
    r.pos = 4
    numrecs = r.u32()
    tag, n = r.u32(), r.u32()
    dims = []
    for _ in range(n if tag else 0):
        name = r.name()
        dims.append((name, r.u32()))
    gatts = r.attributes()
    tag, n = r.u32(), r.u32()
    variables = {}
    for _ in range(n if tag else 0):
        name = r.name()
        ndims = r.u32()
        dimids = [r.u32() for _ in range(ndims)]
        atts = r.attributes()
        nc_type, vsize = r.u32(), r.u32()
        begin = r.u32() if buf[3] == 1 else r.u64()
        variables[name] = {"dimids": dimids, "atts": atts, "type": nc_type, "vsize": vsize, "begin": begin}
    record_vars = [v for v in variables.values() if v["dimids"] and dims[v["dimids"][0]][1] == 0]
    recsize = sum(v["vsize"] for v in record_vars)
    if len(record_vars) == 1:
        recsize = record_vars[0]["vsize"]
    return {"numrecs": numrecs, "dims": dims, "gatts": gatts, "vars": variables, "recsize": recsize}


def _text(v) -> str:
    return v if isinstance(v, str) else ",".join(repr(x) for x in v)


def _number(attribute) -> float | None:
    return float(attribute[0]) if isinstance(attribute, list) and attribute else None


def _read_var(fh, h: dict, name: str) -> np.ndarray:
    """A small (coordinate) variable read whole."""
    v = h["vars"][name]
    code, size = _NC_TYPES[v["type"]]
    shape = [h["numrecs"] if h["dims"][d][1] == 0 else h["dims"][d][1] for d in v["dimids"]]
    n = int(np.prod(shape)) if shape else 1
    if v["dimids"] and h["dims"][v["dimids"][0]][1] == 0:
        per = n // max(h["numrecs"], 1)
        parts = [fh.read_at(per * size, v["begin"] + k * h["recsize"]) for k in range(h["numrecs"])]
        raw = b"".join(parts)
    else:
        raw = fh.read_at(n * size, v["begin"])
    return np.frombuffer(raw, dtype=code).astype(np.float64)


def _read_header(fh) -> dict:
    """The header of an open file, whatever its length."""
    size = _HEADER_BYTES
    while True:
        try:
            return parse_header(fh.read_at(min(size, fh.size()), 0))
        except struct.error:
            if size >= fh.size():
                raise
            size *= 4


def describe_file(path: str) -> tuple[list, list]:
    """(inventory rows, slice descriptors) of one file."""
    filesystem, local = _fs_and_path(path)
    with filesystem.open_input_file(local) as fh:
        h = _read_header(fh)
        dims = h["dims"]
        names = [d[0] for d in dims]
        gatts = {k: _text(v) for k, v in h["gatts"].items()}
        inventory, slices = [], []
        coords = {}
        for var_name, v in h["vars"].items():
            dnames = [names[d] for d in v["dimids"]]
            shape = [h["numrecs"] if dims[d][1] == 0 else dims[d][1] for d in v["dimids"]]
            inventory.append({
                "path": path, "variable": var_name, "dimensions": dnames, "shape": shape, "nc_type": v["type"],
                "attributes": [(k, _text(x)) for k, x in v["atts"].items()], "global_attributes": list(gatts.items()),
                "status": "ok",
            })
        lat_name = next((n for n in ("lat", "latitude", "y") if n in h["vars"]), None)
        lon_name = next((n for n in ("lon", "longitude", "x") if n in h["vars"]), None)
        time_name = next((n for n in ("time", "t") if n in h["vars"]), None)
        if lat_name and lon_name:
            coords["lat"] = _read_var(fh, h, lat_name).tolist()
            coords["lon"] = _read_var(fh, h, lon_name).tolist()
        times = _read_var(fh, h, time_name).tolist() if time_name else [None]
        time_units = _text(h["vars"][time_name]["atts"].get("units", "")) or None if time_name else None
        for var_name, v in h["vars"].items():
            dnames = [names[d] for d in v["dimids"]]
            if len(dnames) < 2:  # axes and single values have no cells
                continue
            if not coords or dnames[-2:] != [lat_name, lon_name] or len(dnames) > 3 or v["type"] == 2:
                slices.append({"path": path, "variable": var_name, "status": f"unsupported_shape: {', '.join(dnames)}"})
                continue
            code, size = _NC_TYPES[v["type"]]
            ny, nx = len(coords["lat"]), len(coords["lon"])
            fill, missing, scale, shift = (_number(v["atts"].get(name)) for name in ("_FillValue", "missing_value", "scale_factor", "add_offset"))
            steps = range(len(times)) if len(dnames) == 3 else [None]
            is_record = len(dnames) == 3 and dims[v["dimids"][0]][1] == 0
            for k in steps:
                if k is None:
                    offset = v["begin"]
                elif is_record:
                    offset = v["begin"] + k * h["recsize"]
                else:
                    offset = v["begin"] + k * ny * nx * size
                slices.append({
                    "path": path, "variable": var_name, "time_index": k, "time_value": times[k] if k is not None else None,
                    "time_units": time_units, "offset": int(offset), "nbytes": ny * nx * size, "dtype": code,
                    "lats": coords["lat"], "lons": coords["lon"], "fill": fill, "missing": missing, "scale": scale, "shift": shift, "status": "ok",
                })
    return inventory, slices


def _paths(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
        .select("path")
    )


def netcdf_inventory(spark: SparkSession, folder: str, pattern: str = "*.nc") -> DataFrame:
    """Variables, dimensions and attributes of every file of an archive (one row per variable)."""

    def run(batches):
        for batch in batches:
            rows = []
            for p in batch.column("path").to_pylist():
                try:
                    rows.extend(describe_file(p)[0])
                except (ValueError, KeyError, struct.error, OSError) as exc:
                    rows.append({"path": p, "status": f"bad_file: {exc}"[:200]})
            yield pa.RecordBatch.from_pylist(rows, schema=_INV_ARROW)

    return _paths(spark, folder, pattern).mapInArrow(run, INVENTORY_SCHEMA)


def ingest_netcdf(spark: SparkSession, folder: str, pattern: str = "*.nc") -> DataFrame:
    """Every gridded variable of an archive as cells: path, variable, time (decoded), row, col,
    lat, lon, value (NULL for the fill value), status. What cannot be read is one row with a status
    other than ``ok`` and no cell."""

    def describe(batches):
        for batch in batches:
            rows = []
            for p in batch.column("path").to_pylist():
                try:
                    rows.extend(describe_file(p)[1])
                except (ValueError, KeyError, struct.error, OSError) as exc:
                    rows.append({"path": p, "status": f"bad_file: {exc}"[:200]})
            yield pa.RecordBatch.from_pylist(rows, schema=_SLICE_ARROW)

    def decode(batches):
        for batch in batches:
            for d in batch.to_pylist():
                raw = b""
                if d["status"] == "ok":
                    filesystem, local = _fs_and_path(d["path"])
                    with filesystem.open_input_file(local) as fh:
                        raw = fh.read_at(d["nbytes"], d["offset"])
                    if len(raw) < d["nbytes"]:
                        d["status"] = "short_slice"
                if d["status"] != "ok":
                    known = {name: d[name] for name in ("path", "variable", "time_value", "time_units", "status")}
                    yield pa.RecordBatch.from_pylist([known], schema=_CELL_ARROW)
                    continue
                ny, nx = len(d["lats"]), len(d["lons"])
                vals = np.frombuffer(raw, dtype=d["dtype"]).astype(np.float64)
                fills = np.isnan(vals) | np.isin(vals, [x for x in (d["fill"], d["missing"]) if x is not None])
                vals = vals * (1.0 if d["scale"] is None else d["scale"]) + (d["shift"] or 0.0)
                rr, cc = np.divmod(np.arange(ny * nx), nx)
                yield pa.RecordBatch.from_pydict({
                    "path": [d["path"]] * (ny * nx), "variable": [d["variable"]] * (ny * nx),
                    "time_value": [d["time_value"]] * (ny * nx), "time_units": [d["time_units"]] * (ny * nx),
                    "row": rr.astype(np.int32), "col": cc.astype(np.int32),
                    "lat": np.asarray(d["lats"])[rr], "lon": np.asarray(d["lons"])[cc],
                    "value": pa.array(vals, mask=fills), "status": ["ok"] * (ny * nx),
                }, schema=_CELL_ARROW)

    slices = _paths(spark, folder, pattern).mapInArrow(describe, SLICE_SCHEMA)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = slices.repartition(n, "path", "variable", "time_index").mapInArrow(decode, CELL_SCHEMA)
    return cells.select(
        "path", "variable", decode_time(F.col("time_value"), F.col("time_units")).alias("time"), "row", "col", "lat", "lon", "value", "status"
    )
