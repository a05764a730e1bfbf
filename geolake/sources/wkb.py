"""WKB decoding and encoding as Arrow-batched column functions.

Spark has no built-in that reads a double out of bytes, so decoding WKB is the one step that runs in
Python. It runs per Arrow batch inside the tasks: each row's header is read with ``struct`` and its
coordinate blocks with ``numpy.frombuffer``; the result is assembled as columnar Arrow arrays, never
as Python objects per vertex. Everything after decoding is a Catalyst expression.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.functions.geometry import GEOMETRY_TYPE

DECODED_TYPE = T.StructType(
    [
        T.StructField("kind", T.ByteType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", GEOMETRY_TYPE["parts"].dataType),
        T.StructField("status", T.StringType()),
    ]
)

_VERTEX_ARROW = pa.struct([("x", pa.float64()), ("y", pa.float64()), ("z", pa.float64())])


class _Bad(Exception):
    pass


class _Builder:
    """Accumulates decoded geometries as flat coordinate blocks plus list offsets."""

    def __init__(self):
        self.xyz = []  # list of (n, 3) float arrays, z NaN when absent
        self.has_z = []  # list of bool arrays
        self.ring_sizes = []
        self.part_sizes = []
        self.geom_sizes = []

    def add(self, parts):
        self.geom_sizes.append(len(parts))
        for part in parts:
            self.part_sizes.append(len(part))
            for coords, z in part:
                self.ring_sizes.append(len(coords))
                self.xyz.append(coords)
                self.has_z.append(np.full(len(coords), z))

    def add_empty(self):
        self.geom_sizes.append(0)

    def parts_array(self, valid_mask):
        if self.xyz:
            xyz = np.concatenate(self.xyz)
            hz = np.concatenate(self.has_z)
        else:
            xyz = np.zeros((0, 3))
            hz = np.zeros(0, dtype=bool)
        verts = pa.StructArray.from_arrays(
            [pa.array(xyz[:, 0]), pa.array(xyz[:, 1]), pa.array(xyz[:, 2], mask=~hz)], fields=list(_VERTEX_ARROW)
        )
        ring_off = pa.array(np.concatenate([[0], np.cumsum(self.ring_sizes, dtype=np.int64)]).astype(np.int32))
        part_off = pa.array(np.concatenate([[0], np.cumsum(self.part_sizes, dtype=np.int64)]).astype(np.int32))
        geom_off = pa.array(np.concatenate([[0], np.cumsum(self.geom_sizes, dtype=np.int64)]).astype(np.int32))
        ring_arr = pa.ListArray.from_arrays(ring_off, verts)
        part_arr = pa.ListArray.from_arrays(part_off, ring_arr)
        return pa.ListArray.from_arrays(geom_off, part_arr, mask=pa.array(~valid_mask))


def _read_geometry(buf: bytes, pos: int):
    """Decode one WKB (ISO or EWKB) geometry at pos. Returns (kind, srid, parts, new_pos)."""
    if pos + 5 > len(buf):
        raise _Bad("truncated header")
    order = buf[pos]
    if order not in (0, 1):
        raise _Bad("byte order")
    end = "<" if order == 1 else ">"
    (code,) = struct.unpack_from(end + "I", buf, pos + 1)
    pos += 5
    srid = 0
    has_z = bool(code & 0x80000000)
    has_m = bool(code & 0x40000000)
    if code & 0x20000000:
        if pos + 4 > len(buf):
            raise _Bad("truncated srid")
        (srid,) = struct.unpack_from(end + "I", buf, pos)
        pos += 4
    code &= 0x0FFFFFFF
    base, dims_code = code % 1000, code // 1000
    if dims_code in (1, 3):
        has_z = True
    if dims_code in (2, 3):
        has_m = True
    dims = 2 + int(has_z) + int(has_m)
    dtype = np.dtype(end + "f8")

    def read_points(p, n):
        nbytes = n * dims * 8
        if n < 0 or p + nbytes > len(buf):
            raise _Bad("truncated coordinates")
        block = np.frombuffer(buf, dtype=dtype, count=n * dims, offset=p).reshape(n, dims).astype(np.float64)
        out = np.full((n, 3), np.nan)
        out[:, 0] = block[:, 0]
        out[:, 1] = block[:, 1]
        if has_z:
            out[:, 2] = block[:, 2]
        return out, p + nbytes

    def read_count(p):
        if p + 4 > len(buf):
            raise _Bad("truncated count")
        return struct.unpack_from(end + "I", buf, p)[0], p + 4

    if base == 1:
        pts, pos = read_points(pos, 1)
        return 1, srid, [[(pts, has_z)]], pos
    if base == 2:
        n, pos = read_count(pos)
        pts, pos = read_points(pos, n)
        return 2, srid, [[(pts, has_z)]], pos
    if base == 3:
        nr, pos = read_count(pos)
        ring_list = []
        for _ in range(nr):
            n, pos = read_count(pos)
            pts, pos = read_points(pos, n)
            ring_list.append((pts, has_z))
        return 3, srid, [ring_list], pos
    if base in (4, 5, 6):
        ng, pos = read_count(pos)
        parts = []
        for _ in range(ng):
            _, sub_srid, sub_parts, pos = _read_geometry(buf, pos)
            parts.extend(sub_parts)
        return base, srid, parts, pos
    raise _Bad(f"unsupported type {code}")


def decode_wkb_arrow(values: pa.Array, default_srid: int = 0) -> pa.StructArray:
    """Decode an Arrow binary array of WKB into the :data:`DECODED_TYPE` struct array."""
    n = len(values)
    kinds = np.zeros(n, dtype=np.int8)
    srids = np.zeros(n, dtype=np.int32)
    status = []
    valid = np.zeros(n, dtype=bool)
    builder = _Builder()
    for i, item in enumerate(values.to_pylist()):
        if item is None:
            status.append("null")
            builder.add_empty()
            continue
        try:
            kind, srid, parts, end = _read_geometry(item, 0)
            if end != len(item):
                raise _Bad("trailing bytes")
        except (_Bad, struct.error, ValueError):
            status.append("bad_wkb")
            builder.add_empty()
            continue
        kinds[i] = kind
        srids[i] = srid or default_srid
        valid[i] = True
        status.append("ok")
        builder.add(parts)
    return pa.StructArray.from_arrays(
        [
            pa.array(kinds, mask=~valid),
            pa.array(srids, mask=~valid),
            builder.parts_array(valid),
            pa.array(status, type=pa.string()),
        ],
        names=["kind", "srid", "parts", "status"],
    )


def decode_wkb(col, default_srid: int = 0) -> Column:
    """Column function: WKB binary -> struct<kind, srid, parts, status>.

    ``status`` is 'ok', 'null' (NULL input) or 'bad_wkb' (undecodable); the geometry fields are NULL
    unless the status is 'ok'. Use :func:`as_geometry` to keep only the geometry struct.
    """

    @F.arrow_udf(DECODED_TYPE)
    def _decode(v: pa.Array) -> pa.Array:
        return decode_wkb_arrow(v, default_srid)

    # Marked non-deterministic so the optimizer never copies the call into a pushed filter, which
    # would decode every value twice.
    return _decode.asNondeterministic()(F.col(col) if isinstance(col, str) else col)


def as_geometry(decoded) -> Column:
    """The geometry struct of a decoded column (NULL unless decoding succeeded)."""
    d = F.col(decoded) if isinstance(decoded, str) else decoded
    return F.when(
        d["status"] == "ok",
        F.struct(d["kind"].alias("kind"), d["srid"].alias("srid"), d["parts"].alias("parts")),
    )


def _encode_one(kind: int, parts) -> bytes:
    """ISO WKB, little-endian, 2-D, of one geometry given as Python lists."""
    out = bytearray()

    def pts(ring):
        arr = np.array([(v["x"], v["y"]) for v in ring], dtype="<f8")
        return arr.tobytes()

    def header(code):
        out.extend(struct.pack("<BI", 1, code))

    def poly(rings_):
        out.extend(struct.pack("<I", len(rings_)))
        for r in rings_:
            out.extend(struct.pack("<I", len(r)))
            out.extend(pts(r))

    if kind == 1:
        header(1)
        out.extend(pts(parts[0][0][:1]))
    elif kind == 2:
        header(2)
        out.extend(struct.pack("<I", len(parts[0][0])))
        out.extend(pts(parts[0][0]))
    elif kind == 3:
        header(3)
        poly(parts[0])
    elif kind in (4, 5, 6):
        header(kind)
        out.extend(struct.pack("<I", len(parts)))
        for part in parts:
            if kind == 4:
                header(1)
                out.extend(pts(part[0][:1]))
            elif kind == 5:
                header(2)
                out.extend(struct.pack("<I", len(part[0])))
                out.extend(pts(part[0]))
            else:
                header(3)
                poly(part)
    else:
        raise ValueError(f"unsupported kind {kind}")
    return bytes(out)


def encode_wkb(geom) -> Column:
    """Column function: geometry struct -> ISO WKB (little-endian, 2-D); NULL stays NULL."""

    @F.arrow_udf(T.BinaryType())
    def _encode(g: pa.Array) -> pa.Array:
        res = []
        for item in g.to_pylist():
            if item is None or item["parts"] is None:
                res.append(None)
            else:
                res.append(_encode_one(item["kind"], item["parts"]))
        return pa.array(res, type=pa.binary())

    return _encode(F.col(geom) if isinstance(geom, str) else geom)
