"""Inputs that are very long, cut off or out of range."""

import struct

import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F
from geolake.session import KEEP_SPACES, scratch_path
from geolake.sources import netcdf
from geolake.sources.geoparquet import geoparquet_inventory, read_geoparquet, write_geoparquet


def test_csv_keeps_spaces(spark):
    path = scratch_path(spark, "csv")
    spark.createDataFrame([("  a ",)], "v string").write.options(**KEEP_SPACES).csv(path)
    assert spark.read.text(path).first().value == "  a "


def test_long_netcdf_header(tmp_path):
    title = b"x" * (3 << 20)
    name = struct.pack(">I", 5) + b"title" + b"\0" * 3
    header = b"CDF\x01" + struct.pack(">I", 0) + struct.pack(">II", 0, 0)
    header += struct.pack(">II", 12, 1) + name + struct.pack(">II", 2, len(title)) + title + struct.pack(">II", 0, 0)
    (tmp_path / "long.nc").write_bytes(header)
    with pafs.LocalFileSystem().open_input_file(str(tmp_path / "long.nc")) as fh:
        assert len(netcdf._read_header(fh)["gatts"]["title"]) == len(title)


def test_geoparquet_without_rows(spark):
    path = scratch_path(spark, "empty")
    write_geoparquet(spark.createDataFrame([], "name string, geometry binary"), path)
    assert spark.read.parquet(path).columns == ["name", "geometry"] and spark.read.parquet(path).count() == 0
    assert geoparquet_inventory(spark, path).count() == 1


def test_layer_states_its_column_and_reference_system(spark, tmp_path):
    path = str(tmp_path / "layer")
    point = bytes.fromhex("0101000000000000000000F03F0000000000000040")
    layer = spark.createDataFrame([("a", point)], "name string, place binary")
    write_geoparquet(layer, path, geometry="place", srid=2154)
    assert read_geoparquet(spark, path).select("geom.srid", "geom_status").first() == (2154, "ok")
    with pytest.raises(FileExistsError):
        write_geoparquet(layer, path, geometry="place", srid=2154)
    write_geoparquet(layer, path, geometry="place", srid=2154, append=True)
    assert read_geoparquet(spark, path).count() == 2
