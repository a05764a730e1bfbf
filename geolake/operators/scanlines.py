"""Cells of regular grids inside polygons, by scan lines.

Each row of a grid is a line through a polygon. Its edges cut that line into stretches, and the cells
between an odd and the next even cut lie inside. So a polygon becomes runs of cells, and its cost
grows with its outline, not with the cells that it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.functions import geometry as geo

#: Side in degrees of the squares that bring grids and polygons together.
SQUARE_DEGREES = 1.0

_AXES = ("x0", "y0", "dx", "dy", "width", "height")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (zone, grid, row, first, last) from rows (zone, grid, axes, edges of the zone)."""
    for batch in batches:
        column = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
        many = np.asarray(column["ex0"].value_lengths().fill_null(0))
        pair = np.repeat(np.arange(batch.num_rows), many)
        x0, y0, dx, dy, width, height = (np.asarray(column[name]) for name in _AXES)
        ex0, ey0, ex1, ey1 = (column[name].flatten().to_numpy(zero_copy_only=False) for name in ("ex0", "ey0", "ex1", "ey1"))
        # Edges in cells: u along a row, v across the rows.
        u0, u1 = ((x - x0[pair]) / dx[pair] for x in (ex0, ex1))
        v0, v1 = ((y - y0[pair]) / dy[pair] for y in (ey0, ey1))
        low = np.maximum(np.ceil(np.minimum(v0, v1)), 0).astype(np.int64)
        high = np.minimum(np.ceil(np.maximum(v0, v1)) - 1, height[pair] - 1).astype(np.int64)
        cuts = np.maximum(high - low + 1, 0)
        edge = np.repeat(np.arange(len(pair)), cuts)
        row = low[edge] + np.arange(len(edge)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        at = u0[edge] + (row - v0[edge]) / (v1[edge] - v0[edge]) * (u1[edge] - u0[edge])
        order = np.lexsort((at, row, pair[edge]))
        of, row, at = pair[edge][order][::2], row[order][::2], at[order]
        first = np.maximum(np.floor(at[::2]) + 1, 0).astype(np.int64)
        last = np.minimum(np.ceil(at[1::2]) - 1, width[of] - 1).astype(np.int64)
        found = first <= last
        of = pa.array(of[found])
        yield pa.RecordBatch.from_arrays([column["zone"].take(of), column["grid"].take(of), *(pa.array(x[found]) for x in (row, first, last))], names=["zone", "grid", "row", "first", "last"])


def _squares(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / SQUARE_DEGREES), F.floor(high / SQUARE_DEGREES)))


def cells_in_zones(grids: DataFrame, zones: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """(key, lon, lat): cells of the grids whose position lies strictly inside a zone, each once.

    ``grids`` has the axes of each grid: ``x0``, ``y0`` (position of the first cell), ``dx``, ``dy``,
    ``width`` and ``height``. Holes are outside. Rings must be closed; zones without geometry have no
    cells. Positions are x0 + column * dx and y0 + row * dy in double precision, so they equal those of
    cell tables made from the same axes.
    """
    grids = grids.select(*_AXES).distinct().filter("width > 0 AND height > 0 AND dx <> 0 AND dy <> 0").withColumn("grid", F.xxhash64(*_AXES))
    ends = {"g": ("x0", "dx", "width"), "h": ("y0", "dy", "height")}
    for name, (first, step, many) in ends.items():
        far = F.col(first) + (F.col(many) - 1) * F.col(step)
        grids = grids.withColumns({f"{name}_low": F.least(first, far), f"{name}_high": F.greatest(first, far)})
    spread = grids.withColumn("cx", _squares(F.col("g_low"), F.col("g_high"))).withColumn("cy", _squares(F.col("h_low"), F.col("h_high")))

    edges, box = geo.edge_arrays(geom), geo.bbox(geom)
    zones = zones.select(F.col(key).alias("zone"), box.alias("box"), *(edges[name].alias(f"e{name}") for name in ("x0", "y0", "x1", "y1"))).filter("box.xmin IS NOT NULL")
    zones = zones.withColumn("cx", _squares(F.col("box.xmin"), F.col("box.xmax"))).withColumn("cy", _squares(F.col("box.ymin"), F.col("box.ymax")))
    near = zones.join(spread, ["cx", "cy"]).filter("box.xmin <= g_high AND box.xmax >= g_low AND box.ymin <= h_high AND box.ymax >= h_low")
    # A zone and a grid meet in one square only: the one that holds the lower corner of what they share.
    corner = (F.floor(F.greatest("box.xmin", "g_low") / SQUARE_DEGREES) == F.col("cx")) & (F.floor(F.greatest("box.ymin", "h_low") / SQUARE_DEGREES) == F.col("cy"))
    near = near.filter(corner).select("zone", "grid", *_AXES, "ex0", "ey0", "ex1", "ey1")

    kind = near.schema["zone"].dataType.simpleString()
    runs = near.mapInArrow(_runs, f"zone {kind}, grid long, row long, first long, last long").join(grids.select("grid", *_AXES), "grid")
    cells = runs.withColumn("column", F.explode(F.sequence("first", "last")))
    lon, lat = (F.col("x0") + F.col("column") * F.col("dx")).alias("lon"), (F.col("y0") + F.col("row") * F.col("dy")).alias("lat")
    return cells.select(F.col("zone").alias(key), lon, lat).distinct()
