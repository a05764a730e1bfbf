"""Mixing of sources to target sizes by Pareto order sampling.

Every document of a source first gets the whole copies that its source's target allows. The rest of
the target is a sample without replacement: documents are ranked by random odds over inclusion odds
and taken in that order until the source has its words. Ranks depend only on the document, so a
cut-off per source decides for each row where it stands, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.session import stored

#: A word: no space, tab, line feed, vertical tab, form feed or carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Weights that sources get in turn, in the order of their names.
SOURCE_WEIGHTS = (3, 1, 2)

#: Ranges of ranks whose words are added up before one range per source is looked at row by row.
_RANGES = 1 << 16


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _rank(key: str, text: str, size: Column, seed: int) -> Column:
    """Random odds over the part of the inclusion odds that differs within a source, as a share.

    Inclusion odds fall with the root of the size: more documents, rather than a few long ones,
    make up the sampled words.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11) + 0.5) * F.lit(2.0**-53)
    odds = draw / (1 - draw) * F.sqrt(F.greatest(size, F.lit(1)).cast("double"))
    return odds / (1 + odds)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most: float) -> DataFrame:
    """Target words per source: ``total_share`` of all words by weight, at most ``most`` times a source.

    What a full source can't take goes to the others by weight. With sources in the order in which
    they fill up, the level (words per weight) at which the rest is shared follows from running sums.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_filling = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(by_filling), F.lit(0))
    level = (total_share * F.sum("source_size").over(everything) - before("most")) / (F.sum("weight").over(everything) - before("weight"))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * most)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))
    )


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: copies of every document, and the last rank that gets one more."""
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(share + 1e-12)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    )
    ranked = sizes.withColumn("range", F.floor(F.col("rank") * _RANGES))
    running = Window.partitionBy("source").orderBy("range")
    ranges = ranked.groupBy("source", "range").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(running))
    last = (
        ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
        .filter("upto - words < rest and rest <= upto").select("r.source", "range", "rest", (F.col("upto") - F.col("words")).alias("before"))
    )
    # One range of each source is left: a 65,536th of its ranks.
    by_rank = Window.partitionBy("source").orderBy("rank")
    rows = (
        ranked.alias("d").join(last.alias("l"), F.expr("d.source <=> l.source and d.range = l.range"))
        .select("d.source", "d.range", "size", "rank", "rest", "before").withColumn("upto", F.col("before") + F.sum("size").over(by_rank))
    )
    nearest = F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("rank")))
    cuts = rows.groupBy("source").agg(F.coalesce(nearest, F.first("range") / _RANGES).alias("cut"))
    return (
        targets.alias("t").join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left")
        .select("t.source", "source_size", "target", F.col("whole").cast("long").alias("whole"), F.coalesce("cut", F.lit(-1.0)).alias("cut"))
    )


def _plan(docs: DataFrame, key: str, text: str, source: str, weights, total_share, most, seed) -> tuple[DataFrame, DataFrame]:
    """(size and rank of each document, cut-offs of each source), both stored."""
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"), F.col(text).alias("text"))
    sizes = stored(sizes.select("key", "source", "size", _rank("key", "text", F.col("size"), seed).alias("rank")), "mix-sizes")
    return sizes, stored(_cuts(sizes, source_targets(sizes, weights, total_share, most)), "mix-cuts")


def mix_sizes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = SOURCE_WEIGHTS, total_share: float = 1.5, most: float = 2.0, seed: int = 1,
) -> DataFrame:
    """One row per document: the key, ``size``, ``source_size``, ``target`` of its source and ``taken`` words.

    Null and empty texts have size 0 and take nothing; a null source is a source of its own, last in
    order. Rows that repeat a document share its rank. An empty table gives no rows; other columns
    are not carried.
    """
    sizes, cuts = _plan(docs, key, text, source, weights, total_share, most, seed)
    taken = F.col("size") * (F.col("whole") + (F.col("rank") <= F.col("cut")).cast("long"))
    return sizes.alias("d").join(cuts.alias("c"), F.expr("d.source <=> c.source")).select(
        F.col("key").alias(key), "size", "source_size", "target", taken.alias("taken")
    )


def mix_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = SOURCE_WEIGHTS, total_share: float = 1.5, most: float = 2.0, seed: int = 1,
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with the same columns.

    Texts are not shuffled when the cut-offs, one row per source, are below Spark's broadcast
    threshold. Documents without words take nothing from a target, so they keep one row.
    """
    _, cuts = _plan(docs, key, text, source, weights, total_share, most, seed)
    cuts = cuts.select(F.col("source").alias("_mix_source"), "whole", "cut").withColumnsRenamed({"whole": "_mix_whole", "cut": "_mix_cut"})
    size = F.col("_mix_size")
    copies = F.when(size == 0, 1).otherwise(F.col("_mix_whole") + (_rank(key, text, size, seed) <= F.col("_mix_cut")).cast("int"))
    return (
        docs.withColumn("_mix_size", word_count(text))
        .join(cuts, F.col(source).eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
        .select(*[docs.columns[k] for k in range(len(docs.columns))])
    )
