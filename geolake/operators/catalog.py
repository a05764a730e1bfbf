"""Catalog, glossary and lineage as DataFrame operators.

A data-lake dictionary (tables and their columns) becomes an entity table keyed by (kind, fqn):
service > database > schema > table > column. Glossary terms come from nomenclature code lists and
are linked to columns by name; lineage edges come from column mappings. Every step is a join or a
grouped aggregation, so a dictionary of any size is handled in parallel without a catalog server.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.session import ensure_checkpoint_dir, stored

#: Default dotted prefix of the lake's tables: service.database.schema.
DEFAULT_PREFIX = "lake.geo_db.geography"

#: Declared type names (lower case) and the catalog's canonical type for each.
TYPE_NAMES = {
    "tinyint": "TINYINT",
    "byte": "BYTEINT",
    "smallint": "SMALLINT",
    "int": "INT",
    "integer": "INT",
    "bigint": "BIGINT",
    "long": "BIGINT",
    "numeric": "NUMERIC",
    "number": "NUMBER",
    "float": "FLOAT",
    "double": "DOUBLE",
    "date": "DATE",
    "time": "TIME",
    "char": "CHAR",
    "varchar": "VARCHAR",
    "text": "TEXT",
    "ntext": "NTEXT",
    "binary": "BINARY",
    "varbinary": "VARBINARY",
    "string": "STRING",
    "str": "STRING",
    "array": "ARRAY",
    "map": "MAP",
    "struct": "STRUCT",
    "geometry": "GEOMETRY",
}


def canonical_type(var_type) -> Column:
    """Declared type -> canonical type: lower-cased (not trimmed) lookup; empty -> STRING; other
    text -> UNKNOWN; NULL stays NULL. The lookup table is a literal map inside the expression."""
    vt = F.col(var_type) if isinstance(var_type, str) else var_type
    lookup = F.create_map(*[F.lit(x) for kv in TYPE_NAMES.items() for x in kv])
    return F.when(vt.isNull(), F.lit(None).cast("string")).when(vt == "", F.lit("STRING")).otherwise(
        F.coalesce(F.element_at(lookup, F.lower(vt)), F.lit("UNKNOWN"))
    )


def _as_int(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[-+]?[0-9]+\s*$"), F.trim(text).try_cast("int"))


def size_parts(var_size, var_type) -> Column:
    """Declared size 'length[,precision]' -> struct<length, precision, display>."""
    vs = F.col(var_size) if isinstance(var_size, str) else var_size
    vt = F.col(var_type) if isinstance(var_type, str) else var_type
    has_comma = F.instr(vs, ",") > 0
    parts = F.split(vs, ",", 2)
    first, second = F.get(parts, 0), F.get(parts, 1)
    empty = vs.isNull() | (vs == "")
    length = F.when(empty, F.lit(None)).when(has_comma, _as_int(first)).otherwise(_as_int(vs)).cast("int")
    precision = F.when(empty | ~has_comma | length.isNull(), F.lit(None)).otherwise(_as_int(second)).cast("int")
    t = F.lower(vt)
    l_ok = length.isNotNull() & (length != 0)
    p_ok = precision.isNotNull() & (precision != 0)
    display = (
        F.when(vt.isNull(), F.lit(None))
        .when(l_ok & p_ok, F.concat(t, F.lit("("), length.cast("string"), F.lit(","), precision.cast("string"), F.lit(")")))
        .when(l_ok, F.concat(t, F.lit("("), length.cast("string"), F.lit(")")))
        .otherwise(t)
    )
    return F.struct(length.alias("length"), precision.alias("precision"), display.alias("display"))


def winning_rows(df: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the latest ``creation``, ties to the greatest ``description`` (NULL lowest).

    ``max`` over a struct that leads with the ordering fields picks the winner in a partially
    aggregated group-by, so repeated rows collapse map-side.
    """
    ordered = F.struct(
        F.col("creation").alias("_c"), F.col("description").alias("_d"), *[F.col(p).alias(p) for p in payload if p not in ("creation", "description")]
    )
    win = df.groupBy(*keys).agg(F.max(ordered).alias("_w"))
    cols = [F.col("_w._c").alias("creation"), F.col("_w._d").alias("description")]
    cols += [F.col(f"_w.{p}").alias(p) for p in payload if p not in ("creation", "description")]
    return win.select(*keys, *cols)


def build_entities(tables: DataFrame, columns: DataFrame, prefix: str = DEFAULT_PREFIX, with_sizes: bool = False) -> DataFrame:
    """Entity tree: kind, fqn, parent_fqn, name, description, data_type, ordinal (+ sizes).

    Tables are the distinct table texts of the table dictionary; columns are the distinct
    (table, var) of the column dictionary whose table is a dictionary table exactly.
    """
    spark = tables.sparkSession
    service, database = prefix.split(".")[0], ".".join(prefix.split(".")[:2])
    top = spark.createDataFrame(
        [
            ("service", service, None, service),
            ("database", database, service, database.split(".")[-1]),
            ("schema", prefix, database, prefix.split(".")[-1]),
        ],
        "kind string, fqn string, parent_fqn string, name string",
    ).select(
        "kind", "fqn", "parent_fqn", "name",
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("data_type"),
        F.lit(None).cast("int").alias("ordinal"),
    )
    t = winning_rows(tables, ["table"], ["creation", "description", "suppression"])
    t_ent = t.select(
        F.lit("table").alias("kind"),
        F.concat_ws(".", F.lit(prefix), F.col("table")).alias("fqn"),
        F.lit(prefix).alias("parent_fqn"),
        F.col("table").alias("name"),
        "description",
        F.lit(None).cast("string").alias("data_type"),
        F.lit(None).cast("int").alias("ordinal"),
    )
    known = columns.join(tables.select("table").distinct(), "table", "left_semi")
    c = winning_rows(known, ["table", "var"], ["creation", "description", "var_type", "var_size"])
    w = Window.partitionBy("table").orderBy("var")
    c_ent = c.select(
        F.lit("column").alias("kind"),
        F.concat_ws(".", F.lit(prefix), F.col("table"), F.col("var")).alias("fqn"),
        F.concat_ws(".", F.lit(prefix), F.col("table")).alias("parent_fqn"),
        F.col("var").alias("name"),
        "description",
        canonical_type("var_type").alias("data_type"),
        F.row_number().over(w).cast("int").alias("ordinal"),
        size_parts("var_size", "var_type").alias("_s"),
    )
    if with_sizes:
        none = F.struct(F.lit(None).cast("int").alias("length"), F.lit(None).cast("int").alias("precision"), F.lit(None).cast("string").alias("display"))
        top = top.withColumn("_s", none)
        t_ent = t_ent.withColumn("_s", none)
        out = top.unionByName(t_ent).unionByName(c_ent)
        return out.select("*", F.col("_s.length").alias("length"), F.col("_s.precision").alias("precision"), F.col("_s.display").alias("display")).drop("_s")
    return top.unionByName(t_ent).unionByName(c_ent.drop("_s"))


def suppressed_tables(tables: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Root fqns: tables whose winning dictionary row has a suppression year."""
    t = winning_rows(tables, ["table"], ["creation", "description", "suppression"])
    return t.filter(F.col("suppression").isNotNull()).select(F.concat_ws(".", F.lit(prefix), F.col("table")).alias("root_fqn"))


def ancestors(fqn: Column) -> Column:
    """Every proper dotted prefix of a name ('a.b.c' -> ['a', 'a.b'])."""
    parts = F.split(fqn, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda n: F.array_join(F.slice(parts, 1, n), "."),
    )


def delete_subtrees(entities: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deleted, remaining): each root and every entity below it, found by joining each entity's
    ancestor names to the roots (no recursion, one join)."""
    with_anc = entities.select("*", F.explode(F.array_union(F.array(F.col("fqn")), ancestors(F.col("fqn")))).alias("_anc"))
    hit = with_anc.join(roots.withColumnRenamed("root_fqn", "_anc"), "_anc").select("kind", "fqn", F.col("_anc").alias("root_fqn"))
    deleted = hit.groupBy("kind", "fqn").agg(F.min("root_fqn").alias("root_fqn"))
    remaining = entities.join(deleted.select("kind", "fqn"), ["kind", "fqn"], "left_anti")
    return deleted, remaining


def upsert(existing: DataFrame, changes: DataFrame, keys: Sequence[str] = ("kind", "fqn")) -> DataFrame:
    """Insert or replace by key; adds ``action`` ('kept', 'replaced', 'inserted')."""
    keys = list(keys)
    marks = existing.select(*keys).distinct().withColumn("_old", F.lit(True))
    changed = changes.join(marks, keys, "left").withColumn(
        "action", F.when(F.col("_old"), F.lit("replaced")).otherwise(F.lit("inserted"))
    ).drop("_old")
    kept = existing.join(changes.select(*keys), keys, "left_anti").withColumn("action", F.lit("kept"))
    return kept.unionByName(changed)


# ---------------------------------------------------------------------------------- glossary


def decode_text(binary) -> Column:
    """Bytes -> text: UTF-8 when valid, else ISO-8859-1."""
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.when(F.is_valid_utf8(b.cast("string")), F.decode(b, "UTF-8")).otherwise(F.decode(b, "ISO-8859-1"))


def code_list_lines(binary) -> Column:
    """Non-empty lines of a code-list file, one trailing carriage return removed from each."""
    lines = F.split(decode_text(binary), "\n")
    lines = F.transform(lines, lambda s: F.regexp_replace(s, "\r$", ""))
    return F.filter(lines, lambda s: s != "")


def _code(line: Column) -> Column:
    return F.when(F.instr(line, ";") > 0, F.substring_index(line, ";", 1)).otherwise(line)


def _label(line: Column) -> Column:
    return F.when(F.instr(line, ";") > 0, F.substring(line, F.instr(line, ";") + 1, 1 << 30))


def code_rows(nomenclatures: DataFrame) -> DataFrame:
    """One row per data line of each code list: nomenclature, line_no (1..), code, label."""
    ex = nomenclatures.select("nomenclature", F.posexplode(code_list_lines("code_file")).alias("pos", "line"))
    return ex.filter(F.col("pos") > 0).select(
        "nomenclature", F.col("pos").cast("int").alias("line_no"), _code(F.col("line")).alias("code"), _label(F.col("line")).alias("label")
    )


def markdown_table(lines: Column) -> Column:
    """Header line and data lines of a code list -> a Markdown table (cells unpadded)."""
    header = F.get(lines, 0)
    hcells = F.split(header, ";")
    head = F.concat(F.lit("| "), F.array_join(hcells, " | "), F.lit(" |"))
    rule = F.concat(F.lit("| "), F.array_join(F.transform(hcells, lambda _: F.lit("---")), " | "), F.lit(" |"))
    body = F.transform(
        F.slice(lines, 2, 1 << 30),
        lambda s: F.concat(F.lit("| "), _code(s), F.lit(" | "), F.coalesce(_label(s), F.lit("")), F.lit(" |")),
    )
    table = F.array_join(F.concat(F.array(head, rule), body), "\n")
    return F.when(F.size(lines) > 0, table).otherwise(F.lit(""))


def glossary_terms(nomenclatures: DataFrame) -> DataFrame:
    """One glossary term per nomenclature, each built inside its own row (no shuffle)."""
    name = F.trim(F.col("nomenclature"))
    lines = code_list_lines("code_file")
    desc = F.concat(F.col("titre"), F.lit(" \n "), markdown_table(lines))
    empty = F.lit("")
    return nomenclatures.select(
        empty.alias("parent"),
        name.alias("name"),
        name.alias("displayName"),
        desc.alias("description"),
        F.lower(name).alias("synonyms"),
        empty.alias("relatedTerms"),
        empty.alias("references"),
        empty.alias("tags"),
        empty.alias("reviewers"),
        F.lit("user;admin").alias("owner"),
        F.lit("Approved").alias("status"),
    )


NO_LINKED_VARIABLE = "Aucune variable liée"


def glossary_links(nomenclatures: DataFrame, columns: DataFrame, tables: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """term, column_fqn, matched_by ('name' or 'linked') for columns named by a term."""
    vl = F.trim(F.replace(F.col("variables_liees"), F.lit('"'), F.lit("")))
    items = F.when(vl.isNull() | (vl == NO_LINKED_VARIABLE), F.array().cast("array<string>")).otherwise(
        F.filter(F.transform(F.split(vl, ","), lambda s: F.trim(s)), lambda s: (s != "") & (s != NO_LINKED_VARIABLE))
    )
    cands = F.array_union(
        F.array(F.struct(F.col("nomenclature").alias("cand"), F.lit(True).alias("by_name"))),
        F.transform(items, lambda s: F.struct(s.alias("cand"), F.lit(False).alias("by_name"))),
    )
    terms = nomenclatures.select(F.col("nomenclature").alias("term"), F.explode(cands).alias("c")).select(
        "term", F.col("c.cand").alias("var"), F.col("c.by_name").alias("by_name")
    )
    # Both sides hold each pair once before they meet, so the links, far more than either, need no grouping.
    terms = terms.groupBy("term", "var").agg(F.max("by_name").alias("by_name"))
    cols = columns.join(tables.select("table").distinct(), "table", "left_semi").select("table", "var").distinct()
    return terms.join(cols, "var").select(
        "term",
        F.concat_ws(".", F.lit(prefix), F.col("table"), F.col("var")).alias("column_fqn"),
        F.when(F.col("by_name"), F.lit("name")).otherwise(F.lit("linked")).alias("matched_by"),
    )


# ----------------------------------------------------------------------------------- lineage


def lineage_split(mappings: DataFrame, tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid mappings, rejected mappings with reason) by exact table existence."""
    known = tables.select(F.col("table").alias("_t")).distinct().withColumn("_k", F.lit(True))
    m = mappings.join(known.withColumnRenamed("_t", "src_tab_name").withColumnRenamed("_k", "_src_ok"), "src_tab_name", "left")
    m = m.join(known.withColumnRenamed("_t", "dest_tab_name").withColumnRenamed("_k", "_dst_ok"), "dest_tab_name", "left")
    valid = m.filter(F.col("_src_ok") & F.col("_dst_ok")).drop("_src_ok", "_dst_ok")
    rejected = m.filter(F.col("_src_ok").isNull() | F.col("_dst_ok").isNull()).withColumn(
        "reason", F.when(F.col("_src_ok").isNull(), F.lit("missing source")).otherwise(F.lit("missing destination"))
    ).drop("_src_ok", "_dst_ok")
    return valid, rejected


def _fqn(prefix: str, *cols) -> Column:
    return F.concat_ws(".", F.lit(prefix), *[F.col(c) for c in cols])


def table_edges(valid: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return valid.select(_fqn(prefix, "src_tab_name").alias("from_fqn"), _fqn(prefix, "dest_tab_name").alias("to_fqn")).distinct()


def column_groups(valid: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """For each (source table, destination table, destination column): sorted source columns."""
    return valid.groupBy("src_tab_name", "dest_tab_name", "dest_col_name").agg(
        F.sort_array(F.collect_set(_fqn(prefix, "src_tab_name", "src_col_name"))).alias("from_column_fqns")
    ).select(
        _fqn(prefix, "src_tab_name").alias("from_table_fqn"),
        _fqn(prefix, "dest_tab_name").alias("to_table_fqn"),
        _fqn(prefix, "dest_tab_name", "dest_col_name").alias("to_column_fqn"),
        "from_column_fqns",
    )


def annotate_edges(valid: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Edge scripts (sorted distinct ref codes), mapped destination column count and description."""
    return valid.groupBy("src_tab_name", "dest_tab_name").agg(
        F.sort_array(F.collect_set("ref_code")).alias("ref_codes"),
        F.count_distinct("dest_col_name").alias("n_columns"),
    ).select(
        _fqn(prefix, "src_tab_name").alias("from_fqn"),
        _fqn(prefix, "dest_tab_name").alias("to_fqn"),
        "ref_codes",
        F.col("n_columns").cast("bigint"),
        F.concat(F.lit("from "), F.col("src_tab_name"), F.lit(" to "), F.col("dest_tab_name")).alias("description"),
    )


def trace(edges: DataFrame, starts: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Breadth-first reachability with least depth for several runs at once.

    ``edges`` has (run, src, dst); ``starts`` has (run, start). Each round joins the frontier to
    the edges and drops nodes already seen (anti-join), so cycles end. The frontier and the visited
    set are checkpointed each round to keep the plan small. Output: run, start, table, depth.
    """
    ensure_checkpoint_dir(starts.sparkSession)
    visited = starts.select("run", "start", F.col("start").alias("table"), F.lit(0).alias("depth")).checkpoint()
    frontier = visited
    depth = 0
    results = []
    while True:
        depth += 1
        nxt = (
            frontier.join(edges.withColumnRenamed("src", "table"), ["run", "table"])
            .select("run", "start", F.col("dst").alias("table"))
            .distinct()
            .join(visited.select("run", "start", "table"), ["run", "start", "table"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if nxt.isEmpty() or (max_depth is not None and depth > max_depth):
            break
        results.append(nxt)
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt
    if not results:
        return visited.limit(0).select("run", "start", "table", "depth")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("run", "start", "table", F.col("depth").cast("int"))


def suppression_impact(mappings: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Columns that derive from suppressed tables (``table``), directly or through others.

    ``mappings`` lead from (src_tab_name, src_col_name) to (dest_tab_name, dest_col_name). Each
    affected column has the fewest mappings from a suppressed table and the names of all of them.
    Columns of suppressed tables are passed through but not listed.
    """
    edges = mappings.select(F.array("src_tab_name", "src_col_name").alias("src"), F.array("dest_tab_name", "dest_col_name").alias("dst"))
    starts = suppressed.select(F.array("table").alias("start")).distinct()
    # A table itself leads to what derives from any of its columns.
    first = edges.withColumn("src", F.slice("src", 1, 1)).join(starts.withColumnRenamed("start", "src"), "src", "left_semi")
    edges = stored(edges.union(first).distinct().withColumn("run", F.lit(0)), "column-edges")
    found = trace(edges, starts.withColumn("run", F.lit(0)))
    found = found.select(F.col("start")[0].alias("by"), F.col("table")[0].alias("table"), F.get("table", F.lit(1)).alias("column"), "depth")
    found = found.filter("depth > 0").join(suppressed.select("table").distinct(), "table", "left_anti")
    return found.groupBy("table", "column").agg(F.min("depth").alias("depth"), F.sort_array(F.collect_set("by")).alias("suppressed_by"))


def keyword_scores(entities: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """score = distinct keywords equal to a token of lower(name) or lower(description)."""
    kw = F.array(*[F.lit(k.lower()) for k in keywords])
    text = F.concat_ws(" ", F.lower(F.col("name")), F.lower(F.coalesce(F.col("description"), F.lit(""))))
    tokens = F.array_distinct(F.split(text, r"[^\p{L}\p{Nd}]+"))
    return entities.withColumn("score", F.size(F.array_intersect(tokens, kw)).cast("int"))
