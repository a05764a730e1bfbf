"""Catalog jobs: data dictionary to entities, glossary terms and links, lineage tables.

Inputs are the lake's dictionary tables (tables, columns), nomenclatures with their code-list files
and column-level lineage mappings. Outputs are ordinary tables; where a job publishes, it writes
Parquet or CSV to the folder it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.operators import catalog as cat
from geolake.session import KEEP_SPACES, read_table, work_dir

PREFIX = cat.DEFAULT_PREFIX


def _t(spark, data_dir):
    return read_table(spark, data_dir, "dictionary_tables")


def _c(spark, data_dir):
    return read_table(spark, data_dir, "dictionary_columns")


def normalize_column_types(spark: SparkSession, data_dir: str, anomaly_dir: str | None = None) -> DataFrame:
    """Canonical type of every dictionary column row; NULL types are recorded as anomalies."""
    cols = _c(spark, data_dir)
    out = cols.select("table", "var", "var_type", cat.canonical_type("var_type").alias("data_type"))
    target = anomaly_dir or work_dir(spark, "type_anomalies")
    out.filter(F.col("var_type").isNull()).select("table", "var", F.lit("null_type").alias("rule")).write.mode("overwrite").parquet(target)
    return out


def normalize_column_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, precision and display name of every dictionary column row."""
    cols = _c(spark, data_dir)
    s = cat.size_parts("var_size", "var_type")
    return cols.select("table", "var", "var_size", s["length"].alias("length"), s["precision"].alias("precision"), s["display"].alias("display"))


def build_catalog_entities(spark: SparkSession, data_dir: str, anomaly_dir: str | None = None) -> DataFrame:
    """The entity tree of the lake; columns of unknown tables are recorded as anomalies."""
    tables, cols = _t(spark, data_dir), _c(spark, data_dir)
    ent = cat.build_entities(tables, cols, PREFIX)
    target = anomaly_dir or work_dir(spark, "catalog_anomalies")
    cols.join(tables.select("table").distinct(), "table", "left_anti").select(
        "table", "var", F.lit("unknown_table").alias("rule")
    ).write.mode("overwrite").parquet(target)
    return ent


def upsert_catalog_entities(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff_year: int = 2023) -> DataFrame:
    """Merge the entities of newer dictionary rows (creation after ``cutoff_year``) into the
    entity table built from the older rows; the merged table replaces the old one."""
    tables, cols = _t(spark, data_dir), _c(spark, data_dir)
    old = cat.build_entities(tables.filter(F.col("creation") <= cutoff_year), cols.filter(F.col("creation") <= cutoff_year), PREFIX)
    new = cat.build_entities(tables.filter(F.col("creation") > cutoff_year), cols.filter(F.col("creation") > cutoff_year), PREFIX)
    merged = cat.upsert(old, new).select("kind", "fqn", "description", "data_type", "action")
    target = out_dir or work_dir(spark, "catalog_entities")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def catalog_entity_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entities with normalized types, sizes and display names, upserted into the entity table
    (written as Parquet) with NULL-type and unknown-table anomalies written beside it."""
    tables, cols = _t(spark, data_dir), _c(spark, data_dir)
    ent = cat.build_entities(tables, cols, PREFIX, with_sizes=True).select(
        "kind", "fqn", "parent_fqn", "description", "data_type", "length", "precision", "display"
    )
    root = out_dir or work_dir(spark, "catalog_ingest")
    anomalies = cols.filter(F.col("var_type").isNull()).select("table", "var", F.lit("null_type").alias("rule")).unionByName(
        cols.join(tables.select("table").distinct(), "table", "left_anti").select("table", "var", F.lit("unknown_table").alias("rule"))
    )
    anomalies.write.mode("overwrite").parquet(f"{root}/anomalies")
    ent.write.mode("overwrite").parquet(f"{root}/entities")
    return spark.read.parquet(f"{root}/entities")


def delete_catalog_subtrees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove suppressed tables and their columns; returns the deleted entities with their root."""
    tables, cols = _t(spark, data_dir), _c(spark, data_dir)
    ent = cat.build_entities(tables, cols, PREFIX)
    deleted, remaining = cat.delete_subtrees(ent, cat.suppressed_tables(tables, PREFIX))
    target = out_dir or work_dir(spark, "catalog_after_delete")
    remaining.write.mode("overwrite").parquet(target)
    return deleted


def suppression_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that lose a source when the suppressed tables are deleted."""
    roots = cat.winning_rows(_t(spark, data_dir), ["table"], ["creation", "description", "suppression"]).filter("suppression IS NOT NULL")
    return cat.suppression_impact(read_table(spark, data_dir, "lineage_mappings"), roots.select("table"))


def find_columns(spark: SparkSession, data_dir: str, names=("geometry", "insee", "location")) -> DataFrame:
    """Dictionary columns whose name equals one of ``names`` exactly, with their fqn."""
    cols = _c(spark, data_dir).filter(F.col("var").isin(*names)).select(F.col("var").alias("name"), "table").distinct()
    return cols.select("name", "table", F.concat_ws(".", F.lit(PREFIX), F.col("table"), F.col("name")).alias("fqn"))


def search_catalog(spark: SparkSession, data_dir: str, keywords=("zones", "exposure", "geometry", "insee"), top: int = 20) -> DataFrame:
    """Tables and columns ranked by how many keywords their name and description contain."""
    ent = cat.build_entities(_t(spark, data_dir), _c(spark, data_dir), PREFIX).filter(F.col("kind").isin("table", "column"))
    scored = cat.keyword_scores(ent, keywords).filter(F.col("score") > 0)
    best = scored.orderBy(F.col("score").desc(), F.col("fqn").asc()).limit(top).select("fqn", "kind", "score")
    from pyspark.sql import Window

    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("fqn").asc())).cast("int"))


def ingest_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nomenclature's code-list file as rows of (nomenclature, line_no, code, label)."""
    return cat.code_rows(read_table(spark, data_dir, "nomenclatures"))


def glossary_terms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One glossary term per nomenclature, also written as an import CSV."""
    terms = cat.glossary_terms(read_table(spark, data_dir, "nomenclatures").dropDuplicates(["nomenclature"]))
    target = out_dir or work_dir(spark, "glossary_csv")
    terms.withColumnRenamed("name", "name*").write.mode("overwrite").option("header", True).option("escape", '"').option(
        "encoding", "UTF-8"
    ).options(**KEEP_SPACES).csv(target)
    return terms


def glossary_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Columns tagged by the glossary terms naming them or listing them as linked variables."""
    noms = read_table(spark, data_dir, "nomenclatures").select("nomenclature", "variables_liees").dropDuplicates(["nomenclature"])
    links = cat.glossary_links(noms, _c(spark, data_dir), _t(spark, data_dir), PREFIX)
    target = out_dir or work_dir(spark, "glossary_links")
    links.select(
        "column_fqn", F.col("term").alias("tag"), F.lit("Glossary").alias("source"),
        F.lit("Suggested").alias("state"), F.lit("Automated").alias("label_type"),
    ).write.mode("overwrite").parquet(target)
    return links


def _lineage(spark, data_dir):
    return cat.lineage_split(read_table(spark, data_dir, "lineage_mappings"), _t(spark, data_dir))


def table_lineage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Table edges whose two tables exist; rejected edges are written with the missing side."""
    valid, rejected = _lineage(spark, data_dir)
    target = out_dir or work_dir(spark, "lineage_rejected")
    rejected.select("src_tab_name", "dest_tab_name", "reason").distinct().write.mode("overwrite").parquet(target)
    return cat.table_edges(valid, PREFIX)


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-level lineage: sorted source columns per destination column."""
    valid, _ = _lineage(spark, data_dir)
    return cat.column_groups(valid, PREFIX)


def annotate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid edge with its scripts, mapped column count and description."""
    valid, _ = _lineage(spark, data_dir)
    return cat.annotate_edges(valid, PREFIX)


def lineage_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid edge with its column groups and scripts; rejected mappings written beside."""
    valid, rejected = _lineage(spark, data_dir)
    groups = cat.column_groups(valid, PREFIX).groupBy(F.col("from_table_fqn").alias("from_fqn"), F.col("to_table_fqn").alias("to_fqn")).agg(
        F.sort_array(F.collect_list(F.struct("to_column_fqn", "from_column_fqns"))).alias("columns")
    )
    notes = cat.annotate_edges(valid, PREFIX).select("from_fqn", "to_fqn", "ref_codes")
    edges = groups.join(notes, ["from_fqn", "to_fqn"]).select("from_fqn", "to_fqn", "columns", "ref_codes")
    root = out_dir or work_dir(spark, "lineage_publish")
    edges.write.mode("overwrite").parquet(f"{root}/edges")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/edges")


def trace_lineage(spark: SparkSession, data_dir: str, downstream_from=("zones_raw",), upstream_from=("facilities_per_zone",)) -> DataFrame:
    """Tables downstream or upstream of the start tables, with least depth."""
    m = read_table(spark, data_dir, "lineage_mappings").select("src_tab_name", "dest_tab_name").distinct()
    fwd = m.select(F.lit("downstream").alias("run"), F.col("src_tab_name").alias("src"), F.col("dest_tab_name").alias("dst"))
    bwd = m.select(F.lit("upstream").alias("run"), F.col("dest_tab_name").alias("src"), F.col("src_tab_name").alias("dst"))
    edges = fwd.unionByName(bwd)
    rows = [("downstream", s) for s in downstream_from] + [("upstream", s) for s in upstream_from]
    starts = spark.createDataFrame(rows, "run string, start string")
    nodes = edges.select("run", F.col("src").alias("start")).distinct()
    starts = starts.join(nodes, ["run", "start"], "left_semi")
    out = cat.trace(edges, starts)
    return out.select("start", F.col("run").alias("direction"), "table", "depth")


#: The exact-name column lookup, as SQL over the dictionary tables.
FIND_COLUMNS_SQL = """
SELECT DISTINCT var AS name, "table", 'lake.geo_db.geography.' || "table" || '.' || var AS fqn
FROM dictionary_columns WHERE var IN ('geometry', 'insee', 'location')
"""

#: Table lineage edges whose two tables exist in the dictionary, as SQL.
TABLE_LINEAGE_SQL = """
SELECT DISTINCT 'lake.geo_db.geography.' || src_tab_name AS from_fqn, 'lake.geo_db.geography.' || dest_tab_name AS to_fqn
FROM lineage_mappings
WHERE src_tab_name IN (SELECT "table" FROM dictionary_tables) AND dest_tab_name IN (SELECT "table" FROM dictionary_tables)
"""


# ------------------------------------------------------------------------- query harvesting

#: A Python assignment ``queryN = <string literal>``: triple-quoted, or single-line quoted.
QUERY_ASSIGNMENT = r"""\bquery([0-9]+)\s*=\s*(\"\"\"[\s\S]*?\"\"\"|'''[\s\S]*?'''|"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*')"""


def read_scripts(spark: SparkSession, folder: str, pattern: str = "*.py") -> DataFrame:
    """Job scripts of a folder tree as (path, text), one row per whole file."""
    # Spark lists up to 10,000 folders in a task each, which takes longer than the listing itself.
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(tasks)
    spark.conf.set(tasks, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        df = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(folder, wholetext=True)
    finally:
        spark.conf.set(tasks, before)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def harvest_query_strings(scripts: DataFrame) -> DataFrame:
    """Every string assigned to query1, query2, ... in each script: path, name, position, sql, and
    per script the summary text that joins them each prefixed by '; \\n '."""
    names = F.regexp_extract_all("text", F.lit(QUERY_ASSIGNMENT), 1)
    literals = F.regexp_extract_all("text", F.lit(QUERY_ASSIGNMENT), 2)
    rows = scripts.select("path", F.posexplode(F.arrays_zip(names.alias("n"), literals.alias("l"))).alias("position", "q"))

    def unquote(lit):
        triple = lit.startswith('"""') | lit.startswith("'''")
        return F.when(triple, F.expr("substring(q.l, 4, length(q.l) - 6)")).otherwise(F.expr("substring(q.l, 2, length(q.l) - 2)"))

    out = rows.select(
        "path", F.concat(F.lit("query"), F.col("q.n")).alias("name"), F.col("position").cast("int"), unquote(F.col("q.l")).alias("sql")
    )
    summary = out.groupBy("path").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "sql"))), lambda s: F.concat(F.lit("; \n "), s["sql"])), "").alias("summary")
    )
    return out.join(summary, "path")


def harvest_queries(spark: SparkSession, scripts_dir: str, pattern: str = "*.py") -> DataFrame:
    """The SQL strings of a folder of job scripts, for attaching to lineage edges."""
    return harvest_query_strings(read_scripts(spark, scripts_dir, pattern))


#: Canonical type of every dictionary column row, as SQL (the same lookup as ``TYPE_NAMES``).
NORMALIZE_COLUMN_TYPES_SQL = (
    'SELECT "table", var, var_type, CASE WHEN var_type IS NULL THEN NULL WHEN var_type = \'\' THEN \'STRING\' '
    "ELSE coalesce(CASE lower(var_type) "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in cat.TYPE_NAMES.items())
    + " END, 'UNKNOWN') END AS data_type FROM dictionary_columns"
)

#: Length, precision and display name of every dictionary column row, as SQL.
NORMALIZE_COLUMN_SIZES_SQL = r"""
WITH s AS (
  SELECT "table", var, var_size, var_type, strpos(var_size, ',') > 0 AS has_comma,
         CASE WHEN strpos(var_size, ',') > 0 THEN split_part(var_size, ',', 1) ELSE var_size END AS a,
         CASE WHEN strpos(var_size, ',') > 0 THEN substr(var_size, strpos(var_size, ',') + 1) END AS b
  FROM dictionary_columns
), t AS (
  SELECT *, CASE WHEN var_size IS NULL OR var_size = '' THEN NULL
                 WHEN regexp_full_match(a, '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(a) AS INTEGER) END AS length
  FROM s
), u AS (
  SELECT *, CASE WHEN length IS NULL OR NOT has_comma THEN NULL
                 WHEN regexp_full_match(b, '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(b) AS INTEGER) END AS precision
  FROM t
)
SELECT "table", var, var_size, length, precision,
       CASE WHEN var_type IS NULL THEN NULL
            WHEN coalesce(length, 0) <> 0 AND coalesce(precision, 0) <> 0
              THEN lower(var_type) || '(' || length || ',' || precision || ')'
            WHEN coalesce(length, 0) <> 0 THEN lower(var_type) || '(' || length || ')'
            ELSE lower(var_type) END AS display
FROM u
"""

#: Column lineage groups, as SQL.
COLUMN_LINEAGE_SQL = """
SELECT 'lake.geo_db.geography.' || src_tab_name AS from_table_fqn,
       'lake.geo_db.geography.' || dest_tab_name AS to_table_fqn,
       'lake.geo_db.geography.' || dest_tab_name || '.' || dest_col_name AS to_column_fqn,
       list_sort(list(DISTINCT 'lake.geo_db.geography.' || src_tab_name || '.' || src_col_name)) AS from_column_fqns
FROM lineage_mappings
WHERE src_tab_name IN (SELECT "table" FROM dictionary_tables) AND dest_tab_name IN (SELECT "table" FROM dictionary_tables)
GROUP BY src_tab_name, dest_tab_name, dest_col_name
"""

#: Lineage edges with their scripts, column count and description, as SQL.
ANNOTATE_LINEAGE_SQL = """
SELECT 'lake.geo_db.geography.' || src_tab_name AS from_fqn,
       'lake.geo_db.geography.' || dest_tab_name AS to_fqn,
       coalesce(list_sort(list(DISTINCT ref_code) FILTER (WHERE ref_code IS NOT NULL)), []) AS ref_codes,
       count(DISTINCT dest_col_name) AS n_columns,
       'from ' || src_tab_name || ' to ' || dest_tab_name AS description
FROM lineage_mappings
WHERE src_tab_name IN (SELECT "table" FROM dictionary_tables) AND dest_tab_name IN (SELECT "table" FROM dictionary_tables)
GROUP BY src_tab_name, dest_tab_name
"""

#: Tables downstream of 'zones_raw' and upstream of 'facilities_per_zone' with least depth, as SQL.
TRACE_LINEAGE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT 'downstream' AS direction, src_tab_name AS a, dest_tab_name AS b FROM lineage_mappings
  UNION ALL
  SELECT DISTINCT 'upstream', dest_tab_name, src_tab_name FROM lineage_mappings
), s(direction, start) AS (VALUES ('downstream', 'zones_raw'), ('upstream', 'facilities_per_zone')),
walk(direction, start, tbl, depth) AS (
  SELECT s.direction, s.start, e.b, 1 FROM s JOIN e ON e.direction = s.direction AND e.a = s.start
  UNION
  SELECT w.direction, w.start, e.b, w.depth + 1 FROM walk w JOIN e ON e.direction = w.direction AND e.a = w.tbl
  WHERE w.depth < (SELECT count(*) FROM e)
)
SELECT start, direction, tbl AS "table", CAST(min(depth) AS INTEGER) AS depth
FROM walk WHERE tbl <> start GROUP BY start, direction, tbl
"""

#: Columns linked to glossary terms by name or listed variable, as SQL.
GLOSSARY_LINKS_SQL = """
WITH t AS (SELECT DISTINCT nomenclature, variables_liees FROM nomenclatures),
c AS (
  SELECT nomenclature AS term, nomenclature AS var, true AS by_name FROM t
  UNION ALL
  SELECT nomenclature, trim(item), false FROM (
    SELECT nomenclature, unnest(string_split(trim(replace(variables_liees, '"', '')), ',')) AS item FROM t
    WHERE variables_liees IS NOT NULL AND trim(replace(variables_liees, '"', '')) <> 'Aucune variable liée')
  WHERE trim(item) <> '' AND trim(item) <> 'Aucune variable liée'
), cols AS (
  SELECT DISTINCT "table", var FROM dictionary_columns WHERE "table" IN (SELECT "table" FROM dictionary_tables)
)
SELECT term, 'lake.geo_db.geography.' || cols."table" || '.' || cols.var AS column_fqn,
       CASE WHEN bool_or(by_name) THEN 'name' ELSE 'linked' END AS matched_by
FROM c JOIN cols ON cols.var = c.var GROUP BY term, cols."table", cols.var
"""

#: The entity tree of the dictionary (columns numbered by name within their table), as SQL.
BUILD_CATALOG_ENTITIES_SQL = """
WITH t AS (
  SELECT "table", arg_max(description, (creation, description IS NOT NULL, description)) AS description
  FROM dictionary_tables GROUP BY "table"
), c AS (
  SELECT "table", var, arg_max((description, var_type), (creation, description IS NOT NULL, description, var_type IS NOT NULL, var_type)) AS w
  FROM dictionary_columns WHERE "table" IN (SELECT "table" FROM dictionary_tables) GROUP BY "table", var
)
SELECT 'service' AS kind, 'lake' AS fqn, NULL AS parent_fqn, 'lake' AS name, NULL AS description, NULL AS data_type, NULL AS ordinal
UNION ALL SELECT 'database', 'lake.geo_db', 'lake', 'geo_db', NULL, NULL, NULL
UNION ALL SELECT 'schema', 'lake.geo_db.geography', 'lake.geo_db', 'geography', NULL, NULL, NULL
UNION ALL SELECT 'table', 'lake.geo_db.geography.' || "table", 'lake.geo_db.geography', "table", description, NULL, NULL FROM t
UNION ALL SELECT 'column', 'lake.geo_db.geography.' || "table" || '.' || var, 'lake.geo_db.geography.' || "table", var, w[1],
  CASE WHEN w[2] IS NULL THEN NULL WHEN w[2] = '' THEN 'STRING' ELSE coalesce(CASE lower(w[2]) """ + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in cat.TYPE_NAMES.items()) + """ END, 'UNKNOWN') END,
  CAST(row_number() OVER (PARTITION BY "table" ORDER BY var) AS INTEGER) FROM c
"""


def _entities_sql(where: str = "TRUE") -> str:
    """The entity tree of the dictionary rows matching ``where`` (columns need their table in the
    same rows), as SQL; the winning row of a name has the latest creation, then the greatest
    description (NULL lowest)."""
    types = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in cat.TYPE_NAMES.items())
    return f"""
WITH tr AS (SELECT * FROM dictionary_tables WHERE {where}),
cr AS (SELECT * FROM dictionary_columns WHERE {where} AND "table" IN (SELECT "table" FROM tr)),
t AS (
  SELECT "table", arg_max((description, suppression), (creation, description IS NOT NULL, description, suppression IS NOT NULL, suppression)) AS w
  FROM tr GROUP BY "table"
), c AS (
  SELECT "table", var, arg_max((description, var_type), (creation, description IS NOT NULL, description, var_type IS NOT NULL, var_type)) AS w
  FROM cr GROUP BY "table", var
)
SELECT 'service' AS kind, 'lake' AS fqn, NULL AS parent_fqn, 'lake' AS name, NULL AS description, NULL AS data_type,
       NULL AS ordinal, NULL AS suppression
UNION ALL SELECT 'database', 'lake.geo_db', 'lake', 'geo_db', NULL, NULL, NULL, NULL
UNION ALL SELECT 'schema', 'lake.geo_db.geography', 'lake.geo_db', 'geography', NULL, NULL, NULL, NULL
UNION ALL SELECT 'table', 'lake.geo_db.geography.' || "table", 'lake.geo_db.geography', "table", w[1], NULL, NULL, w[2] FROM t
UNION ALL SELECT 'column', 'lake.geo_db.geography.' || "table" || '.' || var, 'lake.geo_db.geography.' || "table", var, w[1],
  CASE WHEN w[2] IS NULL THEN NULL WHEN w[2] = '' THEN 'STRING' ELSE coalesce(CASE lower(w[2]) {types} END, 'UNKNOWN') END,
  CAST(row_number() OVER (PARTITION BY "table" ORDER BY var) AS INTEGER), NULL FROM c
"""


#: Suppressed tables and everything under them, with their root, as SQL.
DELETE_CATALOG_SUBTREES_SQL = f"""
WITH e AS ({_entities_sql()}), roots AS (SELECT fqn AS root_fqn FROM e WHERE kind = 'table' AND suppression IS NOT NULL)
SELECT kind, fqn, min(root_fqn) AS root_fqn FROM e JOIN roots ON e.fqn = roots.root_fqn OR starts_with(e.fqn, roots.root_fqn || '.')
GROUP BY kind, fqn
"""

#: Entities of rows created after 2023 merged into those of earlier rows, as SQL.
UPSERT_CATALOG_ENTITIES_SQL = f"""
WITH old AS ({_entities_sql("creation <= 2023")}), new AS ({_entities_sql("creation > 2023")})
SELECT kind, fqn, description, data_type, 'kept' AS action FROM old WHERE (kind, fqn) NOT IN (SELECT (kind, fqn) FROM new)
UNION ALL
SELECT kind, fqn, description, data_type,
       CASE WHEN (kind, fqn) IN (SELECT (kind, fqn) FROM old) THEN 'replaced' ELSE 'inserted' END FROM new
"""

#: The 20 tables and columns matching most search keywords, as SQL.
SEARCH_CATALOG_SQL = f"""
WITH e AS ({_entities_sql()}), s AS (
  SELECT fqn, kind, CAST(len(list_intersect(
           list_distinct(regexp_split_to_array(lower(name) || ' ' || lower(coalesce(description, '')), '[^\\p{{L}}\\p{{Nd}}]+')),
           ['zones', 'exposure', 'geometry', 'insee'])) AS INTEGER) AS score
  FROM e WHERE kind IN ('table', 'column')
)
SELECT fqn, kind, score, CAST(row_number() OVER (ORDER BY score DESC, fqn ASC) AS INTEGER) AS rank
FROM s WHERE score > 0 ORDER BY score DESC, fqn ASC LIMIT 20
"""

#: Valid lineage edges with their column groups and scripts, as SQL.
LINEAGE_PUBLISH_SQL = f"""
WITH g AS ({COLUMN_LINEAGE_SQL}), a AS ({ANNOTATE_LINEAGE_SQL})
SELECT a.from_fqn, a.to_fqn,
       list_sort(list({{'to_column_fqn': g.to_column_fqn, 'from_column_fqns': g.from_column_fqns}})) AS columns, a.ref_codes
FROM a JOIN g ON g.from_table_fqn = a.from_fqn AND g.to_table_fqn = a.to_fqn
GROUP BY a.from_fqn, a.to_fqn, a.ref_codes
"""
