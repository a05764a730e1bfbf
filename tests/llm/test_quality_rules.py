"""Text counts against plain Python, the binomial tail against exact fractions, and the guarantee."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geolake.llm.quality_rules import apply_rules, binomial_tail, text_statistics

# Texts made up for the test.
TEXTS = [
    "one two three four one two three", "a b c a b c a b c", "x x x x x", "line\nline\n\n  \nline \nother", "# $5 <b> | * & %", "one", "", None, " \t\n",
    "w1 w2 w3 " * 40, " ".join(map(str, range(400))), "é ß 日本 é ß 日本\x0bz\x0cz", "A!! B!! C!!\n" * 9,
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(TEXTS[r.key]), repr(TEXTS[r.key])


def test_binomial_tail(spark):
    cases = [(0, 10), (3, 50), (12, 1000), (0, 100_000), (900, 100_000)]
    df = spark.createDataFrame(cases, "k long, n long").withColumn("tail", binomial_tail("k", "n", 0.01))
    for r in df.collect():
        terms = [math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1) + i * math.log(0.01) + (r.n - i) * math.log(0.99) for i in range(r.k + 1)]
        want = max(terms) + math.log(sum(math.exp(t - max(terms)) for t in terms))
        assert r.tail == pytest.approx(want, abs=1e-6)


def test_rules_reject_junk_and_keep_good(spark):
    good = "concat_ws(' ', transform(sequence(1, 60), i -> concat('w', hash(id, i))))"
    junk = good.replace("concat('w'", "concat('##$$w'")
    docs = spark.range(4000).selectExpr(
        "id doc_id", f"CASE WHEN id % 10 = 0 THEN {junk} ELSE {good} END text", "IF(id % 2 = 0, 'en', null) lang", "id % 10 kept"
    )
    odd = spark.createDataFrame([(9000, None, "en", 0), (None, "few words", None, 0), (9001, "rare " * 60, "xx", 0)], "doc_id long, text string, lang string, kept long")
    labels = docs.selectExpr("doc_id", "IF(kept = 0, 0, 1) quality").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int"))
    got = apply_rules(docs.union(odd), labels)
    assert got.count() == 4003
    en = got.join(docs.withColumnRenamed("kept", "group"), "doc_id").groupBy("lang", "group").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    share = {(r.lang, r.group): r.share for r in en.collect()}
    assert share[("en", 0)] == 0 and all(v > 0.95 for (_, g), v in share.items() if g)
    assert {r.doc_id: (r.base_failed, r.kept) for r in got.filter("doc_id >= 9000 or doc_id is null").collect()} == {9000: (True, False), None: (True, False), 9001: (True, False)}
    assert apply_rules(docs.limit(0), labels).count() == 0
    assert apply_rules(docs, labels.limit(0)).filter("kept").count() == 4000
