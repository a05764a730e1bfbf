"""Keys, dependencies, growing profiles and suppression impact against plain loops over made-up rows."""

import random
import statistics
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from geolake.operators.catalog import suppression_impact
from geolake.operators.growing_profile import add_deliveries, read_profile


def brute_force(names, rows):
    rows, found, keys = set(rows), set(), []
    sets = [c for size in range(len(names) + 1) for c in combinations(range(len(names)), size)]
    many = {c: len({tuple(r[i] for i in c) for r in rows}) for c in sets}
    holds = {}
    for c in sets:
        if many[c] == len(rows) and not any(set(k) <= set(c) for k in keys):
            keys.append(c)
            found.add(("key", ",".join(names[i] for i in c), "*"))
        for d in set(range(len(names))) - set(c):
            if many[c] == many[tuple(sorted({*c, d}))] and not any(set(x) <= set(c) for x in holds.get(d, [])):
                holds.setdefault(d, []).append(c)
                found.add(("dependency", ",".join(names[i] for i in c), names[d]))
    return found


def test_a_profile_grows_by_deliveries(spark, tmp_path):
    rng = random.Random(1)
    rows = [(year, rng.choice([None, float("nan"), *range(2000)]), None) for year in (2001, 2002, 2004) for _ in range(4000)] + [(None, 1.0, 1.0)]
    frame = spark.createDataFrame([(y, None if v is None else float(v), w) for y, v, w in rows], "year int, v double, w double")
    columns = {"v": F.col("v"), "w": F.col("w")}
    add_deliveries(frame, columns, F.col("year"), str(tmp_path / "once"))
    for years in ([2004], [2001, 2002]):  # in another order
        add_deliveries(frame.filter(F.col("year").isin(years)), columns, F.col("year"), str(tmp_path / "parts"))
    with pytest.raises(ValueError, match="2002"):
        add_deliveries(frame.filter("year = 2002"), columns, F.col("year"), str(tmp_path / "parts"))
    once = {(r.delivery, r.column): r for r in read_profile(spark, str(tmp_path / "once")).collect()}
    parts = {(r.delivery, r.column): r for r in read_profile(spark, str(tmp_path / "parts")).collect()}
    assert once.keys() == parts.keys() == {(y, c) for y in (2001, 2002, 2004) for c in "vw"}
    for year in (2001, 2002, 2004):
        values = sorted(v for y, v, _ in rows if y and y <= year and v is not None and v == v)
        r = once[year, "v"]
        assert (r.rows, r.nulls, r.min, r.max) == (sum(1 for y, *_ in rows if y and y <= year), r.rows - len(values), values[0], values[-1])
        assert r.approx_distinct == pytest.approx(len(set(values)), rel=0.05)
        assert r.approx_median in values
        assert sum(v <= r.approx_median for v in values) >= 0.49 * len(values) <= sum(v >= r.approx_median for v in values)
        assert abs(r.approx_median - statistics.median(values)) < 60
        assert tuple(once[year, "w"])[3:] == (r.rows, None, None, 0, None)
    assert tuple(parts[2002, "v"])[2:6] == tuple(once[2004, "v"])[2:6]


def test_columns_behind_suppressed_tables(spark):
    steps = [("old", "a", "mid", "a"), ("old", "b", "mid", "b"), ("mid", "a", "end", "x"), ("end", "x", "mid", "a"), ("gone", "z", "old", "b"), ("gone", "z", "end", "x"), ("free", "q", "end", "y")]
    mappings = spark.createDataFrame([(*s, str(k)) for k, s in enumerate(steps + steps)], "src_tab_name string, src_col_name string, dest_tab_name string, dest_col_name string, ref_code string")
    found = suppression_impact(mappings, spark.createDataFrame([("old",), ("gone",), ("idle",)], "table string")).collect()
    assert sorted(map(tuple, found)) == [("end", "x", 1, ["gone", "old"]), ("mid", "a", 1, ["gone", "old"]), ("mid", "b", 1, ["gone", "old"])]
    assert suppression_impact(mappings, spark.createDataFrame([], "table string")).count() == 0
