"""Catalog, profiling, cohort and entity operators on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geolake.operators import catalog as cat
from geolake.operators import entities as ent
from geolake.operators import profiling as prof


def test_canonical_types(spark):
    rows = spark.createDataFrame([("INT",), ("Long",), (" string",), ("",), (None,), ("boolean",), ("geometry",)], "t string")
    got = [r[0] for r in rows.select(cat.canonical_type("t")).collect()]
    assert got == ["INT", "BIGINT", "UNKNOWN", "STRING", None, "UNKNOWN", "GEOMETRY"]


def test_size_parts(spark):
    cases = [("3", "int"), ("5,3", "Numeric"), (",3", "int"), ("", "int"), ("5,x", "int"), ("12,", "char"), ("x", "int"), (None, "int"), ("5,0", None)]
    df = spark.createDataFrame(cases, "s string, t string")
    got = [tuple(r[0]) for r in df.select(cat.size_parts("s", "t")).collect()]
    assert got == [
        (3, None, "int(3)"), (5, 3, "numeric(5,3)"), (None, None, "int"), (None, None, "int"), (5, None, "int(5)"),
        (12, None, "char(12)"), (None, None, "int"), (None, None, "int"), (5, 0, None),
    ]


def test_trace_with_cycle(spark):
    edges = spark.createDataFrame(
        [("down", "a", "b"), ("down", "b", "c"), ("down", "c", "a"), ("down", "c", "d"), ("down", "x", "y")], "run string, src string, dst string"
    )
    starts = spark.createDataFrame([("down", "a")], "run string, start string")
    got = {(r["table"], r["depth"]) for r in cat.trace(edges, starts).collect()}
    assert got == {("b", 1), ("c", 2), ("d", 3)}


def test_latest_versions_ignore_order_and_deletions(spark):
    info = "struct<version:int, timestamp:timestamp, changeset:bigint, uid:int, user_sid:string, visible:boolean>"
    ts = dt.datetime(2020, 1, 1)
    rows = [
        (1, 0, 46.0, 3.0, {"amenity": "hospital"}, (1, ts, 1, 1, "u", True)),
        (1, 0, 46.1, 3.1, {"amenity": "hospital"}, (3, ts, 1, 1, "u", True)),
        (1, 0, 46.2, 3.2, {"amenity": "clinic "}, (2, ts, 1, 1, "u", True)),
        (2, 0, 46.0, 3.0, {"amenity": "clinic"}, (5, ts, 1, 1, "u", False)),
        (2, 0, 46.0, 3.0, {"amenity": "clinic"}, (4, ts, 1, 1, "u", True)),
        (3, 0, None, 3.0, {"amenity": "clinic"}, (1, ts, 1, 1, "u", True)),
        (4, 0, 46.0, 3.0, None, (1, ts, 1, 1, "u", True)),
        (4, 0, 46.0, 3.0, None, (1, ts, 1, 1, "u", True)),
    ]
    df = spark.createDataFrame(rows, f"id long, type tinyint, latitude double, longitude double, tags map<string,string>, info {info}")
    df = df.withColumn("nodes", F.array().cast("array<bigint>"))
    snap = {r["id"]: r["version"] for r in ent.latest_versions(df).collect()}
    assert snap == {1: 3, 3: 1, 4: 1}
    fac = {r["id"]: (r["lon"], r["lat"]) for r in ent.current_facilities(df).collect()}
    assert fac == {1: (3.1, 46.1)}
    tags = [r["amenity"] for r in ent.backfill_tag(df).orderBy("id", "version").collect()]
    assert tags.count("Raté") == 2


def test_exact_quantiles_over_several_tasks(spark):
    """Repeats, one hot value, NULLs, negative numbers, a single value and a column without any."""
    rows = [(float(k * 37 % 101 - 50), 7.0 if k % 3 else float(k), None if k else 2.5, None) for k in range(400)]
    df = spark.createDataFrame(rows, "a double, hot double, one double, none double")
    got = prof.numeric_summary(df, df.columns)
    assert got.count() == 4 * 8
    quartiles = {(r["column"], r["stat"]): r["value"] for r in got.filter("stat LIKE 'q%'").collect()}
    want = df.agg(*[F.percentile(c, [0.25, 0.5, 0.75]).alias(c) for c in df.columns]).first()
    for c in df.columns:
        assert [quartiles[c, q] for q in ("q25", "q50", "q75")] == (want[c] or [None] * 3)
    assert prof.numeric_summary(df.limit(0), ["a"]).filter("value IS NOT NULL AND stat <> 'count'").count() == 0


def test_glossary_links_are_not_grouped(spark):
    """A made-up term that names a column and lists it too; links outnumber terms and columns."""
    terms = spark.createDataFrame([("insee", '"insee, nom"'), ("insee", "nom"), ("other", "nom ,")], "nomenclature string, variables_liees string")
    columns = spark.createDataFrame([("a", "insee"), ("a", "nom"), ("b", "nom"), ("b", "nom"), ("gone", "nom")], "table string, var string")
    links = cat.glossary_links(terms, columns, spark.createDataFrame([("a",), ("b",)], "table string"), "p")
    assert sorted(map(tuple, links.collect())) == [
        ("insee", "p.a.insee", "name"), ("insee", "p.a.nom", "linked"), ("insee", "p.b.nom", "linked"), ("other", "p.a.nom", "linked"), ("other", "p.b.nom", "linked"),
    ]
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join Inner")]
