"""Delimited text comes back unchanged, and lines that do not fit keep their text and reason."""

import pytest
from pyspark.sql import types as T

from geolake.sources.delimited import read_delimited

COLUMNS = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType())])


def test_awkward_values_and_bad_lines(spark, tmp_path):
    values = [" a ", 'say "x"', "back\\slash", "a;b", "line\nbreak", "é", "", None]
    lines = ["text;n"] + [("" if v is None else '"' + v.replace('"', '""') + '"') + f";{k}" for k, v in enumerate(values)]
    (tmp_path / "a.csv").write_text("\n".join([*lines, "short", "x;abc"]), encoding="utf-8")
    rows, bad = read_delimited(spark, str(tmp_path), COLUMNS, separator=";")
    assert sorted(map(tuple, rows.collect())) == list(enumerate(values))
    assert {(r.raw.strip(), r.reason) for r in bad.collect()} == {("short", "wrong number of fields"), ("x;abc", "n is not int")}


@pytest.mark.parametrize("line_breaks", [True, False])
def test_files_with_another_column_order_are_refused(spark, tmp_path, line_breaks):
    (tmp_path / "a.csv").write_text("n,text\n1,2\n")
    rows, bad = read_delimited(spark, str(tmp_path), COLUMNS, line_breaks=line_breaks)
    assert [tuple(r) for r in rows.collect()] == [(1, "2")] and bad.count() == 0
    (tmp_path / "b.csv").write_text("text,n\n20,10\n")
    with pytest.raises(Exception, match=r"\.csv"):
        read_delimited(spark, str(tmp_path), COLUMNS, line_breaks=line_breaks)
