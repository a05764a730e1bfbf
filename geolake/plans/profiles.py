"""Profiling jobs over the census extract, the map extract and the catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.operators import profiling as prof
from geolake.operators.discovery import keys_and_dependencies
from geolake.operators.growing_profile import add_deliveries, read_profile
from geolake.session import read_table, work_dir

#: Numeric columns of the census extract.
CENSUS_NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")


def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_persons")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact describe() of the census numeric columns as (column, stat, value)."""
    return prof.numeric_summary(_census(spark, data_dir), CENSUS_NUMERIC, exact=True)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe() with approximate quartiles (rank error far below 1%), for tables too big to sort."""
    return prof.numeric_summary(_census(spark, data_dir), CENSUS_NUMERIC, exact=False)


def nulls_and_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, NULL count and share and exact distinct count of every census column."""
    return prof.nulls_and_cardinality(_census(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts (2% relative standard error) of the map extract's key columns."""
    df = read_table(spark, data_dir, "osm_entities")
    cols = {
        "id": F.col("id"),
        "type": F.col("type"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "tags['amenity']": F.col("tags")["amenity"],
        "info.uid": F.col("info.uid"),
        "info.changeset": F.col("info.changeset"),
        "info.user_sid": F.col("info.user_sid"),
    }
    return prof.approx_cardinality(df, cols)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of every census column."""
    return prof.value_distribution(_census(spark, data_dir), top=10)


def pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character-shape masks of every census text column."""
    df = _census(spark, data_dir)
    return prof.pattern_profile(df, prof.string_columns(df))


def length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lengths of the census string columns and of the map extract's note and name tags."""
    census = _census(spark, data_dir)
    a = prof.length_profile(census, {c: F.col(c) for c in prof.string_columns(census)}, "census_persons")
    osm = read_table(spark, data_dir, "osm_entities")
    b = prof.length_profile(osm, {"tags.note": F.col("tags")["note"], "tags.name": F.col("tags")["name"]}, "osm_entities")
    return a.unionByName(b)


def duplicates_and_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate rows and key tests for the candidate column sets of the census extract."""
    cands = ["*", ("age", "fnlwgt"), ("fnlwgt", "education", "occupation", "hours_per_week"), ("fnlwgt",)]
    return prof.duplicates_and_keys(_census(spark, data_dir), cands)


def discover_keys_and_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal key and dependency of the census extract, over column sets of any size."""
    return keys_and_dependencies(_census(spark, data_dir))


def growing_table_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The profile of the map extract after the delivery of each year."""
    root = root or work_dir(spark, "growing_profile")
    columns = {name: F.col(name) for name in ("id", "latitude", "longitude", "info.version", "info.uid", "info.changeset")}
    add_deliveries(read_table(spark, data_dir, "osm_entities"), columns, F.year("info.timestamp"), root)
    return read_profile(spark, root).withColumnRenamed("delivery", "year")


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey-fence outlier counts of the census numeric columns."""
    return prof.outlier_profile(_census(spark, data_dir), CENSUS_NUMERIC)


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of census numeric columns."""
    return prof.correlations(_census(spark, data_dir), CENSUS_NUMERIC)


def dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functional dependency tests between census columns."""
    pairs = [("education", "education_num"), ("education_num", "education"), ("relationship", "sex")]
    return prof.dependencies(_census(spark, data_dir), pairs)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans and match rates of the platform's references between tables."""
    rr = read_table(spark, data_dir, "route_responses")
    communes = read_table(spark, data_dir, "communes")
    osm = read_table(spark, data_dir, "osm_entities")
    dcols = read_table(spark, data_dir, "dictionary_columns")
    dtabs = read_table(spark, data_dir, "dictionary_tables")
    lin = read_table(spark, data_dir, "lineage_mappings")
    checks = [
        prof.referential_check(rr.select(F.col("dest_insee").alias("v")), communes.select(F.col("insee").alias("v")),
                               "route_responses.dest_insee -> communes.insee"),
        prof.referential_check(osm.select(F.explode("nodes").alias("v")), osm.select(F.col("id").alias("v")),
                               "osm_entities.nodes -> osm_entities.id"),
        prof.referential_check(dcols.select(F.col("table").alias("v")), dtabs.select(F.col("table").alias("v")),
                               "dictionary_columns.table -> dictionary_tables.table"),
        prof.referential_check(lin.select(F.col("dest_tab_name").alias("v")), dtabs.select(F.col("table").alias("v")),
                               "lineage_mappings.dest_tab_name -> dictionary_tables.table"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value containment between key-like columns of different tables."""
    def col(table, column):
        return read_table(spark, data_dir, table).select(F.col(column).cast("string").alias("v"))

    cols = {
        "communes.insee": col("communes", "insee"),
        "route_responses.dest_insee": col("route_responses", "dest_insee"),
        "dictionary_tables.table": col("dictionary_tables", "table"),
        "dictionary_columns.table": col("dictionary_columns", "table"),
        "dictionary_columns.nomencalure": col("dictionary_columns", "nomencalure"),
        "lineage_mappings.src_tab_name": col("lineage_mappings", "src_tab_name"),
        "lineage_mappings.dest_tab_name": col("lineage_mappings", "dest_tab_name"),
        "nomenclatures.nomenclature": col("nomenclatures", "nomenclature"),
    }
    return prof.foreign_key_candidates(cols)


def profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full per-column profile of the census extract, written as a table."""
    rep = prof.profile_report(_census(spark, data_dir))
    target = out_dir or work_dir(spark, "profile_report")
    rep.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


#: The exact numeric summary as SQL: linear-interpolation quartiles and sample deviation.
NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", stat, value FROM ("
    f"SELECT count({c})::DOUBLE AS count, avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50, quantile_cont({c}, 0.75)::DOUBLE AS q75, "
    f"max({c})::DOUBLE AS max FROM census_persons) UNPIVOT INCLUDE NULLS (value FOR stat IN (count, mean, stddev, min, q25, q50, q75, max))"
    for c in CENSUS_NUMERIC
)

_CENSUS_COLUMNS = (
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation", "relationship",
    "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
)
_CENSUS_TEXT = tuple(c for c in _CENSUS_COLUMNS if c not in CENSUS_NUMERIC)
_PAIRS_SQL = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM census_persons" for c in _CENSUS_COLUMNS)

#: The ten most frequent values of every census column, as SQL.
VALUE_DISTRIBUTION_SQL = f"""
WITH p AS ({_PAIRS_SQL}), c AS (
  SELECT "column", value, count(*) AS n FROM p WHERE value IS NOT NULL GROUP BY "column", value
), r AS (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) AS rank FROM c
)
SELECT "column", value, n, n / (SELECT count(*) FROM census_persons) AS share, rank FROM r WHERE rank <= 10
"""

#: Type, NULLs and exact distinct count of every census column, as SQL.
NULLS_AND_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{'int' if c in CENSUS_NUMERIC else 'string'}' AS type, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, (count(*) - count({c})) / count(*) AS null_share, count(DISTINCT {c}) AS distinct "
    "FROM census_persons"
    for c in _CENSUS_COLUMNS
)

#: Text lengths of the census string columns and the note and name tags, as SQL.
LENGTH_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT 'census_persons' AS \"table\", '{c}' AS \"column\", count({c}) AS n, min(length({c})) AS min_len, "
     f"max(length({c})) AS max_len, avg(length({c})) AS mean_len FROM census_persons" for c in _CENSUS_TEXT]
    + [f"SELECT 'osm_entities', 'tags.{k}', count(tags['{k}']), min(length(tags['{k}'])), max(length(tags['{k}'])), "
       f"avg(length(tags['{k}'])) FROM osm_entities" for k in ("note", "name")]
)

#: Character-shape masks of the census text columns, as SQL.
PATTERN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789', "
    f"'{'A' * 26}{'a' * 26}{'9' * 10}') AS mask, count(*) AS n, min({c}) AS example "
    f"FROM census_persons WHERE {c} IS NOT NULL GROUP BY 2"
    for c in _CENSUS_TEXT
)

#: Key tests of the candidate column sets, as SQL (NULL equals NULL in DISTINCT).
DUPLICATES_AND_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS columns, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM census_persons)) AS distinct, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM census_persons)) AS duplicate_rows, "
    f"count(*) = (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM census_persons)) AS is_key FROM census_persons"
    for label, cols in (
        ("*", "*"), ("age,fnlwgt", "age, fnlwgt"),
        ("fnlwgt,education,occupation,hours_per_week", "fnlwgt, education, occupation, hours_per_week"), ("fnlwgt", "fnlwgt"),
    )
)

#: Functional dependency tests, as SQL.
DEPENDENCIES_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, count(*) AS groups, sum(n_a - m_a) AS violations,
       sum(n_a - m_a) / sum(n_a) AS violation_share, sum(n_a - m_a) = 0 AS holds
FROM (SELECT x, sum(n) AS n_a, max(n) AS m_a FROM (
        SELECT {a} AS x, {b} AS y, count(*) AS n FROM census_persons WHERE {a} IS NOT NULL GROUP BY 1, 2) GROUP BY x)"""
    for a, b in (("education", "education_num"), ("education_num", "education"), ("relationship", "sex"))
)

#: Pearson correlation of every pair of numeric columns (a < b), as SQL.
CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL
            WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, corr({a}, {b}))) END AS r FROM census_persons"""
    for i, a in enumerate(sorted(CENSUS_NUMERIC)) for b in sorted(CENSUS_NUMERIC)[i + 1:]
)

#: Tukey-fence outlier counts, as SQL.
OUTLIER_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
       (SELECT count(*) FROM census_persons WHERE {c} < q1 - 1.5 * (q3 - q1)) AS n_low,
       (SELECT count(*) FROM census_persons WHERE {c} > q3 + 1.5 * (q3 - q1)) AS n_high
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM census_persons)"""
    for c in CENSUS_NUMERIC
)

#: Orphan references and match rates, as SQL.
REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS "check", count(*) AS child_rows, count(*) FILTER (WHERE v NOT IN (SELECT p FROM (SELECT {pcol} AS p FROM {ptab}) WHERE p IS NOT NULL)) AS orphans,
       count(DISTINCT v) FILTER (WHERE v NOT IN (SELECT p FROM (SELECT {pcol} AS p FROM {ptab}) WHERE p IS NOT NULL)) AS distinct_orphans,
       CASE WHEN count(*) > 0 THEN 1 - count(*) FILTER (WHERE v NOT IN (SELECT p FROM (SELECT {pcol} AS p FROM {ptab}) WHERE p IS NOT NULL)) / count(*) END AS match_rate
FROM (SELECT {ccol} AS v FROM {ctab}) WHERE v IS NOT NULL"""
    for name, ctab, ccol, ptab, pcol in (
        ("route_responses.dest_insee -> communes.insee", "route_responses", "dest_insee", "communes", "insee"),
        ("osm_entities.nodes -> osm_entities.id", "osm_entities", "unnest(nodes)", "osm_entities", "id"),
        ("dictionary_columns.table -> dictionary_tables.table", "dictionary_columns", '"table"', "dictionary_tables", '"table"'),
        ("lineage_mappings.dest_tab_name -> dictionary_tables.table", "lineage_mappings", "dest_tab_name", "dictionary_tables", '"table"'),
    )
)

_FK_COLUMNS = (
    ("communes.insee", "communes", "insee"), ("route_responses.dest_insee", "route_responses", "dest_insee"),
    ("dictionary_tables.table", "dictionary_tables", '"table"'), ("dictionary_columns.table", "dictionary_columns", '"table"'),
    ("dictionary_columns.nomencalure", "dictionary_columns", "nomencalure"),
    ("lineage_mappings.src_tab_name", "lineage_mappings", "src_tab_name"),
    ("lineage_mappings.dest_tab_name", "lineage_mappings", "dest_tab_name"),
    ("nomenclatures.nomenclature", "nomenclatures", "nomenclature"),
)

#: Value containment between key-like columns of different tables, as SQL.
FOREIGN_KEY_CANDIDATES_SQL = "WITH v AS (" + " UNION ".join(
    f"SELECT DISTINCT '{n}' AS col, CAST({c} AS VARCHAR) AS v FROM {t} WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) <> ''"
    for n, t, c in _FK_COLUMNS
) + """)
SELECT c.col AS child, p.col AS parent, (SELECT count(*) FROM v WHERE v.col = c.col) AS child_distinct,
       (SELECT count(*) FROM v x WHERE x.col = c.col AND x.v IN (SELECT v FROM v y WHERE y.col = p.col)) AS matched,
       CASE WHEN (SELECT count(*) FROM v WHERE v.col = c.col) > 0 THEN
         (SELECT count(*) FROM v x WHERE x.col = c.col AND x.v IN (SELECT v FROM v y WHERE y.col = p.col))
         / (SELECT count(*) FROM v WHERE v.col = c.col) END AS containment
FROM (SELECT DISTINCT col FROM (VALUES """ + ", ".join(f"('{n}')" for n, _, _ in _FK_COLUMNS) + """) t(col)) c,
     (SELECT DISTINCT col FROM (VALUES """ + ", ".join(f"('{n}')" for n, _, _ in _FK_COLUMNS) + """) t(col)) p
WHERE split_part(c.col, '.', 1) <> split_part(p.col, '.', 1)
"""

#: The per-column profile of the census extract, as SQL.
PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", '{'int' if c in CENSUS_NUMERIC else 'string'}' AS type, count(*) AS rows,
       count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct,
       {f'CAST(min({c}) AS DOUBLE), CAST(max({c}) AS DOUBLE), avg({c}), stddev_samp({c})' if c in CENSUS_NUMERIC else 'NULL, NULL, NULL, NULL'},
       {'NULL, NULL' if c in CENSUS_NUMERIC else f'min(length({c})), max(length({c}))'},
       (SELECT v FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS k FROM census_persons WHERE {c} IS NOT NULL GROUP BY 1)
        ORDER BY k DESC, v ASC LIMIT 1) AS top_value,
       (SELECT k FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS k FROM census_persons WHERE {c} IS NOT NULL GROUP BY 1)
        ORDER BY k DESC, v ASC LIMIT 1) AS top_n
FROM census_persons"""
    for c in _CENSUS_COLUMNS
)
