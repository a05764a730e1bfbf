"""Toxicity scores of texts whose toxic words may be disguised.

Disguised words (digits and signs for letters, letters spaced apart or repeated) are seen as a noisy
channel: each written character may stand for several letters, and a Viterbi search finds the
likeliest word under a character model of the whole corpus. The restored text is then scored by the
words and word beginnings that mark toxic documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.llm.shingles import Words, runs
from geolake.session import stored

#: Letters that a written sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "(": "c",
}

#: Cost, in nats, of writing a letter as a sign and of repeating or separating letters.
_SIGN_COST, _REPEAT_COST = 1.0, 0.5

#: Labelled documents that words are judged by at most; they are picked by a hash of their key.
MAX_FITTED = 12_000

#: Marked words and beginnings at most; the strongest come first.
MAX_MARKS = 50_000

#: A mark must make a document toxic with this probability, after as many doubtful documents are added.
_LEAST, _DOUBT = 0.3, 20.0

_BEGINNINGS = (4, 5, 6, 7, 8)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Character classes of the language model: 0 other, 1 to 26 Latin letters, 27 letters beyond ASCII.
_SYMBOL = np.where(_LETTER, 27, 0)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOLS = 28
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in DISGUISES if ord(c) < 128]] = True
_GAP = np.zeros(256, bool)
_GAP[[ord(c) for c in " .-_*"]] = True

_SPREAD = re.compile(r"(?<![^\W_])[^\W_](?:[ ._*-][^\W_]){3,}(?![^\W_])")
_SIGNS = "".join(map(re.escape, DISGUISES))
_DISGUISED = re.compile(rf"[{_SIGNS}]*[^\W\d_][\w{_SIGNS}]*")
_REPEATED = re.compile(r"([^\W\d_])\1\1")


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """-ln P(c | a, b) of character classes, counted over every text.

    Tasks add up fixed tables of 28**3 counts, so only those are shuffled and collected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            for _, words in runs(batch.column(0)):
                s = np.concatenate([[0, 0], _SYMBOL[words.data], [0]])
                table += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(table))
        there = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(table[there])], names=["triple", "n"])

    rows = docs.select(text).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect()
    table = np.full(_SYMBOLS**3, 0.1)
    for r in rows:
        table[r.triple] += r.n
    table = table.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return -np.log(table / table.sum(2, keepdims=True))


class Restorer:
    """Finds and restores disguised words."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    @staticmethod
    def suspects(words: Words) -> np.ndarray:
        """Numbers of the texts that may hold a disguised word, told from neighbouring bytes."""
        d = words.data
        if len(d) < 3:
            return np.zeros(0, np.int64)
        letter, low = _LETTER[d], _LOWER[d]
        sign, gap, alnum = _SIGN[d], _GAP[d], _LETTER[d] | ((d >= 48) & (d <= 57))
        at = np.flatnonzero(sign[:-1] & letter[1:])
        thrice = np.flatnonzero(letter[2:] & (low[2:] == low[1:-1]) & (low[1:-1] == low[:-2]) & (d[2:] < 128))
        apart = gap[1:-1] & alnum[:-2] & alnum[2:]
        apart = np.flatnonzero(apart[:-4] & apart[2:-2] & apart[4:]) if len(apart) > 4 else at[:0]
        return np.unique(np.searchsorted(words.offsets, np.concatenate([at, thrice, apart]), "right") - 1)

    def restore(self, text: str) -> str:
        """The text with each disguised word replaced by its likeliest reading."""
        text = _SPREAD.sub(lambda m: self.decode(re.sub(r"[ ._*-]", "", m[0])), text)
        return _DISGUISED.sub(lambda m: self.decode(m[0]) if self._disguised(m[0]) else m[0], text)

    @staticmethod
    def _disguised(word: str) -> bool:
        body = word.rstrip(_SIGNS)
        return any(c in DISGUISES for c in body) or bool(_REPEATED.search(word))

    def decode(self, word: str) -> str:
        """Viterbi search over the readings of each run of equal characters."""
        best = {(0, 0): (0.0, None)}  # last two symbols: cost, chain of letters
        for run in re.finditer(r"(.)\1*", word.lower(), re.S):
            sign, times = run[1], len(run[0])
            letters = DISGUISES.get(sign, sign)
            cost = _SIGN_COST * times if sign in DISGUISES else 0.0
            options = [(c, n, cost + _REPEAT_COST * (times - n)) for c in letters for n in range(1, min(times, 2) + 1)]
            following: dict = {}
            for (a, b), (so_far, chain) in best.items():
                for c, n, extra in options:
                    x, y, total, symbol = a, b, so_far + extra, _symbol(c)
                    for _ in range(n):
                        total += self.model[x][y][symbol]
                        x, y = y, symbol
                    if total < following.get((x, y), (math.inf,))[0]:
                        following[x, y] = (total, (chain, c * n))
            best = following
        chain = min(((cost + self.model[a][b][0], chain) for (a, b), (cost, chain) in best.items()), key=lambda x: x[0])[1]
        out = []
        while chain:
            chain, part = chain
            out.append(part)
        return "".join(reversed(out))


def _symbol(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0


def _restored(texts: pa.Array, restorer: Restorer) -> pa.Array:
    """Texts in lower case (ASCII) with disguised words restored."""
    values = None
    for at, words in runs(texts):
        for k in restorer.suspects(words):
            values = values or texts.to_pylist()
            values[at + k] = restorer.restore(values[at + k])
    return texts if values is None else pa.array(values, pa.large_string())


def _marks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, texts, text of each feature, feature) of runs: hashes of words and of their beginnings."""
    for at, words in runs(texts, between=~_LETTER):
        lowered = Words(_LOWER[words.data], words.offsets, ~_LETTER)
        docs, found = [lowered.doc], [lowered.hash]
        length = lowered.end - lowered.start
        for k in _BEGINNINGS:
            longer = length > k
            docs.append(lowered.doc[longer])
            found.append(lowered.part(lowered.start[longer], lowered.start[longer] + k) ^ np.uint64(k))
        yield at, words.texts, np.concatenate(docs), np.concatenate(found)


class ToxicityModel:
    """Marks of toxic documents with the probability that each gives, and the restorer."""

    def __init__(self, restorer: Restorer, marks: np.ndarray, chances: np.ndarray, base: float):
        order = np.argsort(marks)
        self.restorer, self.marks, self.chances, self.base = restorer, marks[order], chances[order], base

    def score(self, texts: pa.Array) -> np.ndarray:
        """1 less the probability that no mark in the text makes it toxic."""
        out = np.full(len(texts), -math.log1p(-self.base))
        maybe = np.zeros(1 << 22, bool)
        maybe[(self.marks & np.uint64(len(maybe) - 1)).astype(np.int64)] = True
        for at, n, doc, found in _marks(_restored(texts, self.restorer)) if len(self.marks) else ():
            near = maybe[(found & np.uint64(len(maybe) - 1)).astype(np.int64)]
            doc, found = doc[near], found[near]
            place = np.minimum(np.searchsorted(self.marks, found), len(self.marks) - 1)
            hit = self.marks[place] == found
            out[at : at + n] += np.bincount(doc[hit], -np.log1p(-self.chances[place[hit]]), minlength=n)
        return -np.expm1(-out)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_fitted: int = MAX_FITTED) -> ToxicityModel:
    """Learn the character model from all documents and the marks from at most ``max_fitted`` labelled ones.

    Null labels, null keys and labels without a document are left out; copies of a text count once.
    """
    restorer = Restorer(character_model(docs, text))
    picked = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    picked = picked.orderBy(F.xxhash64("key"), "key", "label").limit(max_fitted)  # a fixed bound for the broadcast
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")
    sample = stored(sample.withColumn("same", F.xxhash64("text")).dropDuplicates(["same", "label"]).select("label", "text"), "toxicity-sample")

    def tally(wanted: np.ndarray | None):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, n, doc, found in _marks(_restored(batch.column(0), restorer)):
                    if wanted is not None:
                        there = wanted[np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)] == found
                        doc, found = doc[there], found[there]
                    order = np.lexsort((doc, found))
                    doc, found = doc[order], found[order]
                    once = np.ones(len(doc), bool)
                    once[1:] = (np.diff(doc) != 0) | (found[1:] != found[:-1])
                    marks, times = np.unique(found[once], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(times)], names=["mark", "n"])

        return count

    def totals(label_value: int, wanted: np.ndarray | None) -> DataFrame:
        rows = sample.filter(F.col("label") == label_value).select("text")
        return rows.mapInArrow(tally(wanted), "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))

    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    base = sizes.get(1, 0) / max(1, sum(sizes.values()))
    often = totals(1, None).filter(F.col("n") >= 3).orderBy(F.desc("n"), "mark").limit(4 * MAX_MARKS).toPandas()
    if often.empty:
        return ToxicityModel(restorer, np.zeros(0, np.uint64), np.zeros(0), base / 10)
    marks = np.sort(often["mark"].to_numpy(np.int64).view(np.uint64))
    clean = totals(0, marks).toPandas().set_index("mark")["n"]
    toxic = often["n"].to_numpy(float)
    chance = (toxic + _DOUBT * base) / (toxic + often["mark"].map(clean).fillna(0).to_numpy(float) + _DOUBT)
    best = np.argsort(-chance, kind="stable")[:MAX_MARKS]
    best = best[chance[best] >= _LEAST]
    return ToxicityModel(restorer, often["mark"].to_numpy(np.int64).view(np.uint64)[best], np.minimum(chance[best], 0.999), base / 10)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Score of a text from 0 to 1, higher for likelier toxic; only the text is looked at.

    Null, empty and wordless texts get the low score of a text without marks.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.fill_null("")), pa.float64())

    return score(F.col(text))
