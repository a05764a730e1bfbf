"""Column profiling as long tables, built for wide and large tables.

The pattern throughout: scan once to compute every per-column aggregate in a single ``agg``, and
where values must be grouped (distinct counts, frequencies, shapes) unpivot the table into
``(column, value)`` rows and group once on that pair. The number of scans and shuffles is therefore
fixed, whatever the number of columns, and the grouping benefits from map-side partial aggregation.
Top-k per column uses ``row_number() <= k``, which Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.session import stored

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _stack(one_row: DataFrame, entries: list[tuple[str, ...]], names: str) -> DataFrame:
    """Unpivot a one-row frame: entries are tuples of SQL expressions, one tuple per output row."""
    n = len(entries)
    body = ", ".join(", ".join(e) for e in entries)
    return one_row.selectExpr(f"stack({n}, {body}) AS ({names})")


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def exact_quantiles(values: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """(column, quantiles): exact quantiles of the rows (column, v), NULLs skipped.

    A quantile q is interpolated linearly at position q * (count - 1). Equal values are counted first
    and laid out in order over the tasks; each task numbers its own part from the total of the parts
    before it, so none holds a whole column, however many different values it has.
    """
    counts = values.filter(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.repartitionByRange("column", "v").withColumn("part", F.spark_partition_id()), "value-counts")
    by_column = Window.partitionBy("column")
    parts = counts.groupBy("column", "part").agg(F.sum("n").alias("held")).select(
        "column", "part", (F.sum("held").over(by_column.orderBy("part")) - F.col("held")).alias("before"), F.sum("held").over(by_column).alias("total")
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("column", "part").orderBy("v"))
    numbered = counts.join(parts, ["column", "part"]).withColumn("upto", upto)
    ends, found = [], []
    for i, q in enumerate(quantiles):
        at = F.lit(float(q)) * (F.col("total") - 1)
        ends += [F.min(F.when(F.col("upto") > place(at), F.col("v"))).alias(f"{name}{i}") for name, place in (("low", F.floor), ("high", F.ceil))]
        low, high = F.col(f"low{i}"), F.col(f"high{i}")
        found.append(F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high))
    return numbered.groupBy("column", "total").agg(*ends).select("column", F.array(*found).alias("quantiles"))


def _numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to (column, v) with every value as a double."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])))


def numeric_summary(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, stddev (sample), min, q25, q50, q75, max per column as (column, stat, value).

    Exact quartiles interpolate linearly at q*(count-1); approximate ones are values of the column
    within 1/accuracy rank error (Greenwald-Khanna summaries, merged across partitions).
    """
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c).cast("double")
        aggs += [
            F.count(col).cast("double").alias(f"c{i}"),
            F.avg(col).alias(f"m{i}"),
            F.stddev_samp(col).alias(f"s{i}"),
            F.min(col).alias(f"lo{i}"),
            F.max(col).alias(f"hi{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        name = _lit(c)
        entries += [
            (name, "'count'", f"c{i}"),
            (name, "'mean'", f"m{i}"),
            (name, "'stddev'", f"s{i}"),
            (name, "'min'", f"lo{i}"),
            (name, "'max'", f"hi{i}"),
        ]
        if not exact:
            entries += [(name, f"'{stat}'", f"q{i}[{k}]") for k, stat in enumerate(("q25", "q50", "q75"))]
    out = _stack(one, entries, "column, stat, value").select("column", "stat", F.col("value").cast("double"))
    if not exact:
        return out
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    quartiles = names.join(exact_quantiles(_numbers(df, columns), [0.25, 0.5, 0.75]), "column", "left")
    rows = [F.struct(F.lit(stat).alias("stat"), F.col("quantiles")[k].alias("value")) for k, stat in enumerate(("q25", "q50", "q75"))]
    return out.unionByName(quartiles.select("column", F.inline(F.array(*rows))))


def value_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to (column, value) with every value rendered as text (NULLs kept)."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(arr))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n) for every non-NULL value; one grouped shuffle for all columns."""
    return value_pairs(df, columns).filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def nulls_and_cardinality(df: DataFrame) -> DataFrame:
    """column, type, rows, nulls, null_share, distinct (exact, non-NULL) for every column."""
    cols = df.columns
    base = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    )
    entries = [(_lit(c), _lit(type_name(df.schema[c].dataType)), f"n{i}") for i, c in enumerate(cols)]
    nulls = base.selectExpr("_rows", f"stack({len(cols)}, {', '.join(', '.join(e) for e in entries)}) AS (column, type, nulls)")
    distinct = value_counts(df, cols).groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    out = nulls.join(distinct, "column", "left")
    return out.select(
        "column",
        "type",
        F.col("_rows").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
    )


def approx_cardinality(df: DataFrame, columns: dict[str, Column], rsd: float = 0.02) -> DataFrame:
    """column, rows, nulls (exact) and approx_distinct (HyperLogLog++, relative error ``rsd``)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, c) in enumerate(columns.items()):
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.approx_count_distinct(c, rsd).alias(f"d{i}")]
    one = df.agg(*aggs)
    entries = [(_lit(name), f"n{i}", f"d{i}") for i, name in enumerate(columns)]
    out = one.selectExpr("_rows", f"stack({len(entries)}, {', '.join(', '.join(e) for e in entries)}) AS (column, nulls, approx_distinct)")
    return out.select(
        "column", F.col("_rows").alias("rows"), F.col("nulls").cast("bigint"), F.col("approx_distinct").cast("bigint")
    )


def value_distribution(df: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequent values per column: column, value, n, share, rank."""
    counts = value_counts(df, df.columns)
    total = df.agg(F.count(F.lit(1))).scalar()
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("column", "value", "n", (F.col("n") / total).alias("share"), F.col("rank").cast("int"))


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"


def shape_mask(col) -> Column:
    """ASCII upper-case -> 'A', lower-case -> 'a', digit -> '9'; everything else kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER + _LOWER + _DIGITS, "A" * 26 + "a" * 26 + "9" * 10)


def pattern_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column, mask, n, example (smallest value with that mask) for text columns."""
    pairs = value_pairs(df, columns).filter(F.col("value").isNotNull())
    return pairs.groupBy("column", shape_mask("value").alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("example")
    )


def length_profile(df: DataFrame, columns: dict[str, Column], table: str) -> DataFrame:
    """table, column, n, min_len, max_len, mean_len (code points) in one aggregation."""
    aggs = []
    for i, (_, c) in enumerate(columns.items()):
        ln = F.char_length(c)
        aggs += [F.count(c).alias(f"n{i}"), F.min(ln).alias(f"a{i}"), F.max(ln).alias(f"b{i}"), F.avg(ln).alias(f"m{i}")]
    one = df.agg(*aggs)
    entries = [(_lit(name), f"n{i}", f"a{i}", f"b{i}", f"m{i}") for i, name in enumerate(columns)]
    out = _stack(one, entries, "column, n, min_len, max_len, mean_len")
    return out.select(
        F.lit(table).alias("table"),
        "column",
        F.col("n").cast("bigint"),
        F.col("min_len").cast("int"),
        F.col("max_len").cast("int"),
        F.col("mean_len").cast("double"),
    )


def duplicates_and_keys(df: DataFrame, candidates: Sequence[Sequence[str] | str]) -> DataFrame:
    """For each candidate column set: rows, distinct combinations (NULL equals NULL), duplicate
    rows and whether the set is a key. All sets are counted in one grouped shuffle."""
    parts = []
    for cand in candidates:
        cols = list(df.columns) if cand == "*" else list(cand)
        label = "*" if cand == "*" else ",".join(cols)
        key = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
        parts.append(df.select(F.lit(label).alias("columns"), key.alias("_k")))
    allk = parts[0]
    for p in parts[1:]:
        allk = allk.unionByName(p)
    g = allk.groupBy("columns", "_k").agg(F.count(F.lit(1)).alias("_n"))
    out = g.groupBy("columns").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct"))
    return out.select(
        "columns",
        F.col("rows").cast("bigint"),
        F.col("distinct").cast("bigint"),
        (F.col("rows") - F.col("distinct")).cast("bigint").alias("duplicate_rows"),
        (F.col("rows") == F.col("distinct")).alias("is_key"),
    )


def outlier_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tukey fences per numeric column: q1, q3, low, high and the counts beyond them.

    The quartiles come from sorted counts of the unpivoted values; the few fence rows
    (one per column) are broadcast back to count the outliers in a second pass.
    """
    vals = _numbers(df, columns).filter(F.col("v").isNotNull())
    fences = exact_quantiles(vals, [0.25, 0.75]).select(
        "column", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3")
    ).withColumn("low", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "high", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    # One fence row per profiled column.
    counted = vals.join(F.broadcast(fences), "column").groupBy("column", "q1", "q3", "low", "high").agg(
        F.count_if(F.col("v") < F.col("low")).alias("n_low"), F.count_if(F.col("v") > F.col("high")).alias("n_high")
    )
    return counted.select("column", "q1", "q3", "low", "high", "n_low", "n_high")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every unordered pair (a < b in binary order), one aggregation."""
    cols = sorted(columns, key=lambda s: s.encode("utf-8"))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(F.when(both, x), F.when(both, y)).alias(f"r{i}")]
    one = df.agg(*aggs)
    entries = [(_lit(a), _lit(b), f"n{i}", f"r{i}") for i, (a, b) in enumerate(pairs)]
    out = _stack(one, entries, "a, b, n, r")
    r = F.col("r")
    r = F.when(F.col("n") < 2, F.lit(None)).when(F.isnan(r), F.lit(None)).otherwise(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return out.select("a", "b", F.col("n").cast("bigint"), r.cast("double").alias("r"))


def dependencies(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Whether a determines b: groups, violations (rows off the most frequent b per a) and share."""
    parts = []
    for a, b in pairs:
        g = df.filter(F.col(a).isNotNull()).groupBy(F.col(a).alias("_a"), F.col(b).alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
        per_a = g.groupBy("_a").agg(F.sum("_n").alias("n_a"), F.max("_n").alias("m_a"))
        tot = per_a.agg(
            F.count(F.lit(1)).alias("groups"), F.sum(F.col("n_a") - F.col("m_a")).alias("violations"), F.sum("n_a").alias("_rows")
        )
        parts.append(tot.select(F.lit(a).alias("a"), F.lit(b).alias("b"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "a",
        "b",
        F.col("groups").cast("bigint"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        F.try_divide(F.col("violations").cast("double"), F.col("_rows").cast("double")).alias("violation_share"),
        (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("holds"),
    )


def referential_check(child_values: DataFrame, parent_values: DataFrame, name: str) -> DataFrame:
    """One integrity check: child_values(v) rows (repeats count) against the distinct parent_values(v)."""
    parents = parent_values.filter(F.col("v").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    kids = child_values.filter(F.col("v").isNotNull())
    j = kids.join(parents, "v", "left")
    orphan = F.col("_hit").isNull()
    return j.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(orphan).alias("orphans"),
        F.count_distinct(F.when(orphan, F.col("v"))).alias("distinct_orphans"),
    ).select(
        F.lit(name).alias("check"),
        F.col("child_rows").cast("bigint"),
        F.col("orphans").cast("bigint"),
        F.col("distinct_orphans").cast("bigint"),
        F.when(F.col("child_rows") > 0, 1.0 - F.col("orphans") / F.col("child_rows")).alias("match_rate"),
    )


def foreign_key_candidates(columns: dict[str, DataFrame]) -> DataFrame:
    """Containment of each column's distinct values in every other table's columns.

    ``columns`` maps 'table.column' to a one-column frame (v string). Distinct values of all
    columns are unioned, then self-joined on the value; a value meets at most one row per column,
    so the join emits at most (columns x columns) rows per value.
    """
    spark = next(iter(columns.values())).sparkSession
    parts = [df.select(F.lit(name).alias("col"), F.col("v").cast("string").alias("v")) for name, df in columns.items()]
    vals = parts[0]
    for p in parts[1:]:
        vals = vals.unionByName(p)
    vals = vals.filter(F.col("v").isNotNull() & (F.col("v") != "")).distinct()
    child_distinct = vals.groupBy("col").agg(F.count(F.lit(1)).alias("child_distinct"))
    matched = (
        vals.alias("c")
        .join(vals.alias("p"), F.col("c.v") == F.col("p.v"))
        .filter(F.split(F.col("c.col"), r"\.")[0] != F.split(F.col("p.col"), r"\.")[0])
        .groupBy(F.col("c.col").alias("child"), F.col("p.col").alias("parent"))
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    names = list(columns)
    pair_rows = [(c, p) for c in names for p in names if c.split(".")[0] != p.split(".")[0]]
    pairs = spark.createDataFrame(pair_rows, "child string, parent string")
    out = pairs.join(child_distinct.withColumnRenamed("col", "child"), "child", "left").join(matched, ["child", "parent"], "left")
    cd = F.coalesce(F.col("child_distinct"), F.lit(0)).cast("bigint")
    m = F.coalesce(F.col("matched"), F.lit(0)).cast("bigint")
    return out.select(
        "child", "parent", cd.alias("child_distinct"), m.alias("matched"), F.when(cd > 0, m / cd).alias("containment")
    )


def profile_report(df: DataFrame) -> DataFrame:
    """Per-column data dictionary in two scans whatever the column count: one aggregation for
    counts, moments, ranges and lengths; one grouped count of (column, value) for distinct counts
    and the most frequent value (ties to the smallest in binary order)."""
    cols = df.columns
    nums = set(numeric_columns(df))
    strs = set(string_columns(df))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"nl{i}"))
        if c in nums:
            d = col.cast("double")
            aggs += [F.min(d).alias(f"mn{i}"), F.max(d).alias(f"mx{i}"), F.avg(d).alias(f"av{i}"), F.stddev_samp(d).alias(f"sd{i}")]
        if c in strs:
            aggs += [F.min(F.char_length(col)).alias(f"la{i}"), F.max(F.char_length(col)).alias(f"lb{i}")]
    one = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        t = _lit(type_name(df.schema[c].dataType))
        if c in nums:
            num = (f"CAST(mn{i} AS DOUBLE)", f"CAST(mx{i} AS DOUBLE)", f"CAST(av{i} AS DOUBLE)", f"CAST(sd{i} AS DOUBLE)")
        else:
            num = ("CAST(NULL AS DOUBLE)",) * 4
        ln = (f"CAST(la{i} AS INT)", f"CAST(lb{i} AS INT)") if c in strs else ("CAST(NULL AS INT)",) * 2
        entries.append((_lit(c), t, f"nl{i}") + num + ln)
    stats = one.selectExpr(
        "_rows",
        f"stack({len(entries)}, {', '.join(', '.join(e) for e in entries)}) AS (column, type, nulls, min, max, mean, stddev, min_len, max_len)",
    )
    counts = value_counts(df, cols)
    top = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"), F.min(F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("_t")
    )
    out = stats.join(top, "column", "left")
    return out.select(
        "column",
        "type",
        F.col("_rows").alias("rows"),
        F.col("nulls").cast("bigint"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        "min",
        "max",
        "mean",
        "stddev",
        "min_len",
        "max_len",
        F.col("_t.v").alias("top_value"),
        (-F.col("_t.k")).cast("bigint").alias("top_n"),
    )
