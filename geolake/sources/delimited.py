"""Delimited text files (comma, semicolon, tab or any other separator) as typed tables.

Text comes back unchanged: quoted values keep spaces, separators, quotes and line breaks, an empty
field is NULL and a quoted empty one is empty text. Where values may hold line breaks, a file is read
by one task, and many files in parallel; otherwise large files are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.session import stored

#: Stands for a quoted empty field while Spark reads, which otherwise takes it for NULL.
_EMPTY = "\u0001"


def read_delimited(spark: SparkSession, path: str, columns: T.StructType, separator: str = ",", header: bool = True, line_breaks: bool = True) -> tuple[DataFrame, DataFrame]:
    """The rows of all files under ``path`` with the declared ``columns``, and the lines that do not fit.

    A header assigns fields by name; without one their position does. All files of a call share the
    header: reading one with other names, or another order, is an error. ``line_breaks`` tells whether
    quoted values may hold some. Lines with too few or too many fields, or with a value that is not of its column's type,
    give no row; they come second as ``file``, ``raw`` and ``reason``.
    """
    options = {"sep": separator, "quote": '"', "escape": '"', "emptyValue": _EMPTY, "encoding": "UTF-8"}
    reader = spark.read.options(**options, multiLine=line_breaks, enforceSchema=False, lineSep="\n", header=header, mode="PERMISSIVE", columnNameOfCorruptRecord="_raw")
    names = reader.csv(path).columns if header else columns.names
    if sorted(names) != sorted(columns.names):
        raise ValueError(f"the header {names} does not name the declared columns {columns.names}")
    fields = T.StructType([columns[name] for name in names])
    lines = reader.schema(T.StructType([*fields, T.StructField("_raw", T.StringType())])).csv(path)
    lines = stored(lines.withColumn("_file", F.col("_metadata.file_path")), "delimited")
    texts = [f.name for f in columns if isinstance(f.dataType, T.StringType)]
    rows = lines.filter("_raw IS NULL").select(*(F.when(F.col(c) != _EMPTY, F.col(c)).when(F.col(c).isNotNull(), "").alias(c) if c in texts else F.col(c) for c in columns.names))

    plain = T.StructType([*(T.StructField(name, T.StringType()) for name in names), T.StructField("_misfit", T.StringType())])
    bad = lines.filter("_raw IS NOT NULL").withColumn("_p", F.from_csv("_raw", plain.simpleString()[7:-1].replace(":", " "), {**options, "columnNameOfCorruptRecord": "_misfit"}))
    wrong = [F.when(F.col(f"_p.{f.name}").isNotNull() & F.col(f.name).isNull(), f"{f.name} is not {f.dataType.simpleString()}") for f in fields]
    reason = F.when(F.col("_p._misfit").isNotNull(), "wrong number of fields").otherwise(F.concat_ws(", ", *wrong))
    return rows, bad.select(F.col("_file").alias("file"), F.col("_raw").alias("raw"), reason.alias("reason"))


def ingest_dialects(spark: SparkSession, folders: dict[str, tuple[str, str, bool]], columns: T.StructType, quarantine: str) -> DataFrame:
    """One table from folders of several dialects: ``folders`` maps a name to (path, separator, header).

    The name comes first, as ``dialect``. Lines that do not fit are written to ``quarantine``.
    """
    rows, bad = None, None
    for name, (path, separator, header) in folders.items():
        good, misfits = (t.select(F.lit(name).alias("dialect"), "*") for t in read_delimited(spark, path, columns, separator, header))
        rows = good if rows is None else rows.unionByName(good)
        bad = misfits if bad is None else bad.unionByName(misfits)
    bad.write.mode("overwrite").parquet(quarantine)
    return rows
