"""Shared passages against brute force over all pairs, and licence notices in several layouts."""

import random

import numpy as np

from geolake.llm.licenses import RULES, SENTENCES, find_licenses
from geolake.llm.repeated_passages import compact_windows, repeated_passages, shared_passages


def test_windows_are_the_wide_nodes_of_the_tree():
    rng = np.random.default_rng(1)
    for n, length in ((1, 1), (40, 7), (200, 46), (45, 46), (46, 46)):
        doc, rank = np.sort(rng.integers(0, 3, n)), rng.permutation(n).astype(np.uint64)
        want = set()
        for c in range(n):
            left = right = c
            while left and doc[left - 1] == doc[c] and rank[left - 1] > rank[c]:
                left -= 1
            while right + 1 < n and doc[right + 1] == doc[c] and rank[right + 1] > rank[c]:
                right += 1
            if right - left + 1 >= length:
                want.add((max(left, c - length + 1), min(right, c + length - 1), rank[c]))
        assert set(zip(*compact_windows(doc, rank, length), strict=True)) == want


def test_planted_passages(spark):
    # Random words, made up for the test; passages are copied between texts, some with a changed word.
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    rows = [text(rng.randint(60, 400)) for _ in range(300)]
    line, shared = text(12), set()
    for r in rows:
        r[5:5] = line  # in every document, but short
    for k in range(0, 200, 4):
        passage = text(60)
        for j, change in ((k, False), (k + 1, False), (k + 2, k % 8 == 0)):
            copy = list(passage)
            if change:
                copy[30] = "changed"
            at = rng.randint(20, len(rows[j]))
            rows[j][at:at] = copy
            shared.add(j)
    data = [(k, " ".join(r), "x") for k, r in enumerate(rows)] + [(900, None, "x"), (901, "", "x"), (None, " ".join(rows[0]), "x"), (5, " ".join(rows[5]), "x")]
    docs = spark.createDataFrame(data, "doc_id long, text string, from_word string").repartition(4)
    got = repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == shared
    for r in got:
        a, b = rows[r.doc_id][r.from_word : r.to_word], rows[r.other_id][r.other_from : r.other_to]
        assert len(a) >= 50 and len(set(a) & set(b)) >= 0.9 * len(a) and r.doc_id // 4 == r.other_id // 4
    assert repeated_passages(docs.limit(0)).count() == 0


def test_variant_at_the_lowest_key(spark):
    # Random words, made up for the test: the lowest key holds four fifths of the passage, too little for a row.
    rng = random.Random(7)
    text = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    rows, shared = [], set()
    for k in range(0, 90, 3):
        passage = text(50)
        rows += [text(40) + passage[:40] + text(50), text(60) + passage + text(30), text(20) + passage + text(70)]
        shared |= {(k + 1, 60, k + 2, 20), (k + 2, 20, k + 1, 60)}
    docs = spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], "doc_id long, text string")
    got = repeated_passages(docs).collect()
    assert {(r.doc_id, r.from_word, r.other_id, r.other_from) for r in got} == shared


def test_link_between_a_text_like_the_lowest_key_and_one_unlike_it(spark):
    # Random words, made up for the test: the middle text is like both others, which are unlike each other.
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    rows, links = [], set()
    for k in range(0, 600, 3):
        passage = text(60)
        lowest, last = list(passage), list(passage)
        lowest[20], last[40] = "changed", "changed"
        rows += [text(9) + lowest + text(9), text(9) + passage + text(9), text(9) + last + text(9)]
        links |= {(k, k + 1), (k + 1, k), (k + 1, k + 2), (k + 2, k + 1)}
    docs = spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], "doc_id long, text string")
    got = [(r.doc_id, r.other_id) for r in repeated_passages(docs).collect()]
    assert set(got) <= links and len(got) == len(set(got))
    assert len(got) >= 0.98 * len(links)  # one link in 125 of similarity 0.8 meets in no ranking


def test_passages_adjacent_in_one_text_and_apart_in_the_other():
    rng = np.random.default_rng(5)
    one, two, more = (rng.integers(0, 2**60, n).astype(np.uint64) for n in (50, 60, 400))
    together = np.concatenate([more[:30], one, two, more[30:60]])
    apart = np.concatenate([two, more[100:300], one, more[300:]])
    assert shared_passages(together, apart, 46, 0.8) == [(30, 80, 260, 310, 1.0), (80, 140, 0, 60, 1.0)]
    assert shared_passages(apart, together, 46, 0.8) == [(0, 60, 80, 140, 1.0), (260, 310, 30, 80, 1.0)]


def test_notices(spark):
    mit = SENTENCES["mit-grant"].replace(" ", "\n", 3) + " " + SENTENCES["mit-condition"]
    texts = {
        1: "Some words.\nReleased under the MIT License.", 2: f"MIT License\n\n{mit} More.", 3: SENTENCES["mit-condition"],
        4: "text |\nLicensed under CC BY-NC 4.0.\nALL RIGHTS RESERVED", 5: None, 6: "", 7: "a license to talk " * 3000, 8: "Licensed under the Apache License, version 2.0. Bye",
    }
    docs = spark.createDataFrame([*texts.items(), (None, texts[1]), (8, "again")], "doc_id long, text string").withColumn("licenses", docs_extra())
    got = find_licenses(docs).collect()
    assert len(got) == 10
    found = {r.doc_id: r.licenses for r in got}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: ["CC-BY-NC-4.0", "all-rights-reserved"], 5: [], 6: [], 7: [], 8: ["Apache-2.0"], None: []}
    assert find_licenses(docs.limit(0)).count() == 0


def test_every_rule_finds_its_own_text(spark):
    def layout(sentence, wrap):
        # Titles and tags have no punctuation at their end, so they stand alone.
        return sentence.replace(" ", "\n", wrap) + (" " if sentence[-1] in ".:;" else "\n\n")

    texts = ["".join(layout(SENTENCES[i], 0) for i in ids) for _, _, ids in RULES]
    wrapped = [f"Some words.\n\n{''.join(layout(SENTENCES[i], 9) for i in ids)}More words." for _, _, ids in RULES]
    docs = spark.createDataFrame(list(enumerate(texts + wrapped)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert found == {k: [RULES[k % len(RULES)][0]] for k in range(2 * len(RULES))}


def test_longest_rule_tags_and_titles(spark):
    clauses = [SENTENCES[i] for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    three = f"Copyright (c) 2020, Someone. All rights reserved.\n\n{clauses[0]}\n\n1. {clauses[1]}\n\n2. {clauses[2]}\n\n3. " + clauses[3].replace(" ", "\n   ", 12)
    texts = {
        1: (["BSD-3-Clause"], three),
        2: (["BSD-2-Clause", "BSD-3-Clause"], three + "\n\nAnother part:\n" + "\n".join(clauses[:3])),
        3: (["MIT"], "// SPDX-License-Identifier: MIT\nint main() {}"),
        4: (["GPL-2.0"], "/* SPDX-License-Identifier: GPL-2.0-only */"),
        5: (["Apache-2.0"], "        Apache License\n    Version 2.0, January 2004\n  TERMS AND CONDITIONS"),
        6: (["LGPL-2.1"], "This library is free software; " + SENTENCES["lgpl-foundation"] + "\n" + SENTENCES["from-version-2.1"]),
        7: ([], "We compared the Apache License with others.\nVersion 2.0, January 2004"),
        8: (["all-rights-reserved"], "Copyright Someone. All rights reserved."),
    }
    docs = spark.createDataFrame([(k, text) for k, (_, text) in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in find_licenses(docs).collect()} == {k: want for k, (want, _) in texts.items()}


def docs_extra():
    from pyspark.sql import functions as F

    return F.lit("another column of that name")
