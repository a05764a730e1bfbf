"""Token counts and packing against the tokenizer library over whole texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from geolake.llm.packing import pack_documents
from geolake.llm.token_counts import count_tokens
from geolake.llm.tokens import TokenIds, WordEncoder

TEXTS = [
    "The quick brown fox, it's 12 o'clock!",
    " leading and  double   spaces \n\n  indented\n \n line\t\ttabs ",
    "Élan naïve coöperate ÜBER straße ΣΟΦΟΣ 你好 世界 🙂🙂 é x y",
    "a special <|endoftext|> string, glued<|endoftext|>twice <|startoftext|>",
    "word " * 3000,
    "a\x1cb \x85 c  d",
    "x" * 5000,
    "", None, " ", "\n", "   ",
]


def made_texts(n):
    """Random texts, made up for the test, with hard white space and mixed alphabets."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", " \n", "\t", "the", "Thor,", "it's", "42", "é", "ß", "Σ", "!!", "<|endoftext|>", "'ll", "　", "日本", "___", "."]
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "extra", 1) for k, t in enumerate([*TEXTS, *made_texts(400)])] + [(None, "no id", "x", 2), (0, TEXTS[0], "x", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens int").repartition(3)


def test_counts_equal_library(docs, tokenizer_json):
    content = tokenizer_json("byte_bpe_50k.json")
    whole = Tokenizer.from_str(content)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = count_tokens(docs, content, limit=100).collect()
    assert len(got) == docs.count()
    for r in got:
        n = len(whole.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(texts[r.doc_id].encode()), n > 100), repr(texts[r.doc_id])
    assert count_tokens(docs.limit(0), content).count() == 0


@pytest.mark.parametrize("size", [64, 4096])
def test_packing_round_trip(docs, tokenizer_json, size):
    content = tokenizer_json("word_bpe_49k.json")
    whole = Tokenizer.from_str(content)
    once = docs.dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text or "" for r in once.collect()}
    got = pack_documents(once, content, end_id=2, size=size, open_sequences=4).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert len(r.ids) == 4 * r.length > 0
    assert set(by_doc) == set(texts)
    for key, parts in by_doc.items():
        parts.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in parts), "<u4").tolist()
        assert ids == [*whole.encode(texts[key], add_special_tokens=False).ids, 2], repr(texts[key])
        assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert {r.doc_tokens for r in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert sum(r.length for r in parts) <= size
    total = sum(r.length for r in got)
    assert len(by_sequence) * size < 1.25 * total + 4 * size


def test_packing_nothing_and_repeats(docs, spark, tokenizer_json):
    content = tokenizer_json("word_bpe_49k.json")
    assert pack_documents(docs.limit(0), content, end_id=2).count() == 0
    twice = spark.createDataFrame([(1, "same text"), (1, "same text")], "doc_id long, text string")
    assert pack_documents(twice, content, end_id=2).count() == 2


def test_words_are_encoded_once_whatever_marks_follow(tokenizer_json):
    encoder = WordEncoder(tokenizer_json("word_bpe_49k.json"))
    asked, ids = [], encoder.ids
    encoder.ids = lambda piece, led: asked.append(piece) or ids(piece, led)
    lookup = TokenIds(encoder)
    text = "Harbour harbour, HARBOUR### harbour_ quay, quay### Quay_ it's x's, Éa, éa### <|endoftext|> a<|endoftext|>b"
    assert lookup.encode(text) == np.array(encoder.full(text), "<u4").tobytes()
    assert len(asked) == len(set(asked)) and {x for x in asked if "arbour" in x or "uay" in x} == {"harbour", "quay"}
    for mark in map(chr, range(33, 127)):
        text = f"word{mark} word{mark}' word{mark}{mark}, É{mark}"
        assert lookup.encode(text) == np.array(encoder.full(text), "<u4").tobytes()
