"""Quality rules whose cut-offs carry a proven bound on wrongly rejected good documents.

Each rule measures one sign of a bad text. On labelled documents, every possible cut-off of a rule
is tested with an exact binomial tail: it is used only if the share of good documents it rejects
lies below the allowed one with the wanted confidence. Cut-offs of a rule reject nested sets, so
they are tested in order from the mildest on; rules and strata share the error by Bonferroni.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.session import stored

_SPACES = " \t\n\x0b\f\r"
_SPACE_LITERAL = r"' \t\n\u000b\u000c\r'"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Shares are compared with cut-offs at multiples of this part.
STEPS = 50

#: Name of each rule and the share it measures, from 0 (fine) to 1.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "shouts": "n_shouts / n_words",
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words() -> Column:
    """Words covered by 3-word windows that occur twice or more, from the array ``_windows``.

    Sorting (hash, place) puts equal windows side by side. With the places of repeated windows in
    order, each covers three words less its overlap with the next.
    """
    ordered = "array_sort(transform(_windows, (h, i) -> struct(h, i)))"
    again = "filter(s, (x, j) -> (j > 0 and s[greatest(j - 1, 0)].h = x.h) or (j < size(s) - 1 and s[least(j + 1, size(s) - 1)].h = x.h))"
    places = f"sort_array(transform({again}, x -> x.i))"
    covered = "aggregate(p, struct(0L as n, -3 as last), (a, i) -> struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n)"
    # A one-element transform names an intermediate array, so that it is computed once.
    return F.expr(
        f"CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN 0L "
        f"ELSE transform(transform(array({ordered}), s -> {places}), p -> {covered})[0] END"
    )


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts over each whole text, in built-in functions only; a null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(F.col(key).alias("key"), *[F.col(c).alias(f"_{c}") for c in keep], whole.alias("_text"))
    base = base.withColumn("_trimmed", F.expr(f"btrim(_text, {_SPACE_LITERAL})")).withColumn(
        "_words", F.when(F.col("_trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("_trimmed", _SPACE_RUN))
    )
    base = base.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = "CASE WHEN size(_hashes) < 3 THEN array() ELSE transform(sequence(0, size(_hashes) - 3), i -> xxhash64(_hashes[i], _hashes[i + 1], _hashes[i + 2])) END"
    base = base.withColumn("_windows", F.expr(windows))
    base = base.withColumn("_lines", F.expr(rf"filter(split(_text, '\n'), x -> btrim(x, {_SPACE_LITERAL}) <> '')"))
    length = lambda c: F.length(c).cast("long")
    packed = _without(F.col("_text"), _SPACES)
    return base.select(
        "key", *[f"_{c}" for c in keep],
        F.size("_words").cast("long").alias("n_words"),
        length(packed).alias("word_chars"),
        (length("_text") - length(_without(F.col("_text"), SYMBOLS))).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words().alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (length("_text") - length(_without(F.col("_text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))).alias("n_capitals"),
        F.regexp_count("_text", F.lit("!!")).cast("long").alias("n_shouts"),
    )


def _level(rule: str) -> Column:
    """Steps by which a rule's share exceeds 0; division by zero counts as fine."""
    up, down = RULES[rule].split(" / ")
    return F.least(F.coalesce(F.floor(F.try_divide(F.col(up) * STEPS, F.col(down))), F.lit(0)), F.lit(STEPS)).cast("int")


def binomial_tail(rejected: str, n: str, share: float) -> Column:
    """ln P(X <= rejected) for X binomial over ``n`` trials with probability ``share``, exactly summed.

    The terms are added from the first to the last, each time relative to the newest one.
    """
    share = f"{share!r}D"
    term = f"ln(({n} - i + 1) / i) + ln({share} / (1 - {share}))"
    return F.expr(
        f"aggregate(CASE WHEN {rejected} > 0 THEN sequence(1L, {rejected}) ELSE array() END, struct({n} * ln(1 - {share}) as last, 1D as total), "
        f"(a, i) -> struct(a.last + {term} as last, 1D + a.total * exp(-({term})) as total), a -> a.last + ln(a.total))"
    )


def cut_offs(good: DataFrame, max_loss: float = 0.05, error: float = 0.05) -> DataFrame:
    """(stratum, rule, cut_level): the strictest safe cut-off of each rule in each stratum.

    ``good`` holds statistics of labelled good documents with their ``stratum``. With probability
    1 - ``error``, no stratum loses more than ``max_loss`` of its good documents to all rules
    together. Strata with too few labels for any safe cut-off get no row: nothing is rejected there.
    """
    share = max_loss / len(RULES)
    levels = F.explode(F.create_map(*[x for r in RULES for x in (F.lit(r), _level(r))])).alias("rule", "level")
    counts = good.select("stratum", levels).groupBy("stratum", "rule", "level").agg(F.count("*").alias("n"))
    from_worst = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    whole = Window.partitionBy("stratum", "rule")
    # Rejecting from one level above this row's on loses the documents counted before it.
    tested = counts.withColumn("rejected", F.sum("n").over(from_worst) - F.col("n")).withColumn("total", F.sum("n").over(whole))
    strata = max(1, good.select("stratum").distinct().count())
    safe = binomial_tail("rejected", "total", share) <= F.log(F.lit(error / len(RULES) / strata))
    return tested.filter(safe & (F.col("level") < STEPS)).groupBy("stratum", "rule").agg((F.min("level") + 1).alias("cut_level"))


def apply_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang", label: str = "quality",
    max_loss: float = 0.05, error: float = 0.05,
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, the ``failed_rules`` and ``kept``.

    The base test rejects texts of under 50 words or with more than half of the words in repeated
    3-word windows. A null text has no words and fails it; a null stratum is a stratum of its own; a
    null label counts for nothing. Repeated rows give a row each, and an empty table none.
    """
    stats = text_statistics(docs, key, text, keep=(stratum,)).withColumnRenamed(f"_{stratum}", "stratum")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stored(stats.withColumn("base_failed", failed), "text-statistics")
    good = labels.filter(F.col(label) == 1).select(F.col(key).alias("key")).distinct()
    good = stats.filter("not base_failed").join(good, "key", "left_semi")
    cuts = cut_offs(good, max_loss, error).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cut_level"))).alias("cuts"))
    cuts = stored(cuts, "rule-cuts").withColumnRenamed("stratum", "_stratum")  # at most one entry per rule
    hits = [F.when(_level(r) >= F.col("cuts")[r], F.lit(r)) for r in RULES]
    return (
        stats.join(cuts, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .withColumn("failed_rules", F.array_compact(F.array(*hits)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
    )
