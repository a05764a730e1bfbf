"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to its digests, those the
index lacks are found by a sort-merge anti-join that leaves the index where it lies, and only they
are appended. Texts never move: 32-byte digests do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.session import scratch_path, stored

#: Digests shared by more than this part of all rows are joined apart; there are fewer than its inverse.
HOT_SHARE = 1 / 1000


class DigestIndex:
    """Digests of all texts seen so far, with the document that stays and the number of copies.

    ``path`` is a shared folder, new or written by an earlier index with the same ``buckets``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, key_type: str = "bigint"):
        self.spark, self.table = spark, f"digest_index_{uuid.uuid4().hex[:12]}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id {key_type}, group_size BIGINT, rows_at_keep BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` that the index lacks."""
        known = self.rows().select("digest").hint("merge")
        fresh = groups.join(known, "digest", "left_anti").select("digest", "keep_id", "group_size", "rows_at_keep")
        # Read before the write ends: an append never touches the files that the anti-join reads.
        stored(fresh, "new-digests").write.insertInto(self.table)


def digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, digest): the SHA-256 of each whole text in UTF-8; null counts as empty."""
    return docs.select(F.col(key).alias("key"), _digest(text).alias("digest"))


def _digest(text: str):
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def _groups(of: DataFrame) -> DataFrame:
    """One row per digest. Copies are counted per document first, which spreads a hot digest."""
    per_key = of.groupBy("digest", "key").agg(F.count("*").alias("n"))
    last = F.max(F.struct("key", "n")).alias("last")
    return per_key.groupBy("digest").agg(last, F.sum("n").alias("group_size")).select(
        "digest", F.col("last.key").alias("keep_id"), "group_size", F.col("last.n").alias("rows_at_keep")
    )


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", index: DigestIndex | None = None) -> DataFrame:
    """One row per row of ``docs``: the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their bytes are. Of equal texts the largest key stays, or the one that
    ``index`` already holds; without an index a new one is made. ``group_size`` counts the rows of
    the batch that brought the text. Null texts equal empty ones. A null key stays only where no
    other does; rows that repeat both key and text are all marked as kept, being one document
    (``drop_copies`` returns it once). Other columns are not carried.
    """
    spark = docs.sparkSession
    of = stored(digests(docs, key, text), "digests")
    if index is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        index = DigestIndex(spark, scratch_path(spark, "digest-index"), buckets, docs.schema[key].dataType.simpleString())
    index.append_new(_groups(of))
    known = index.rows()
    hot_size = max(1, int(of.count() * HOT_SHARE))
    # Fewer than 1 / HOT_SHARE digests of this batch can be that frequent: a proven bound.
    hot = of.groupBy("digest").count().filter(F.col("count") > hot_size).select("digest")
    hot = stored(known.join(F.broadcast(hot), "digest", "left_semi"), "hot-digests")
    spread = of.join(F.broadcast(hot), "digest")
    others = of.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(known.hint("merge"), "digest")
    return spread.unionByName(others).select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "rows_at_keep",
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text, the one with the largest key, and the same columns."""
    found = stored(find_copies(docs, key, text).select(F.col(key).alias("_key"), "kept", "rows_at_keep", F.unhex("text_sha256").alias("_digest")), "copies")
    marked = docs.withColumn("_text_digest", _digest(text))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text_digest") == F.col("_digest"))
    kept = marked.join(found.filter("not kept"), same, "left_anti")
    repeated = found.filter("kept and rows_at_keep > 1").select("_key", "_digest").distinct()
    if not repeated.isEmpty():
        once = kept.join(repeated, same, "left_semi").dropDuplicates([key, "_text_digest"])
        kept = kept.join(repeated, same, "left_anti").unionByName(once)
    return kept.select(*docs.columns)
