"""Document quality by a factorisation machine over hashed words and the structure of the text.

The machine weighs every feature and, through a short vector per feature, every pair of features.
The sum over pairs equals half the square of the sum less the sum of squares, so a score costs no
more than a linear model per vector component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.llm.shingles import Words, runs
from geolake.llm.workers import release_memory

#: Words are hashed into so many features, each the share of the text's words that fall there.
WORD_FEATURES = 256

#: Labelled documents that the machine is fitted on at most; they are picked by a hash of their key.
MAX_FITTED = 12_000

_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "|", "!", "#$%&*<>", ".,;:", "\n"]
_IN_CLASS = np.zeros((len(_CLASSES) + 1, 256), bool)
for _k, _class in enumerate(_CLASSES):
    _IN_CLASS[_k, [ord(c) for c in _class]] = True
_IN_CLASS[-1, 128:] = True


def features(words: Words) -> np.ndarray:
    """A row per text: hashed words, shares of character classes, repetition and size."""
    n, texts = np.maximum(np.bincount(words.doc, minlength=words.texts), 1), words.texts
    size = np.maximum(np.diff(words.offsets), 1)
    bucket = (words.hash % np.uint64(WORD_FEATURES)).astype(np.int64)
    hashed = np.bincount(words.doc * WORD_FEATURES + bucket, minlength=texts * WORD_FEATURES).reshape(texts, WORD_FEATURES)
    used = [np.bincount(words.data[a:b], minlength=256) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
    shares = (np.array(used) @ _IN_CLASS.T / size[:, None]).T
    order = np.lexsort((words.hash, words.doc))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(words.doc[order]) != 0) | (np.diff(words.hash[order]) != 0)
    distinct = np.bincount(words.doc[order][new], minlength=texts) / n
    again = (words.doc[1:] == words.doc[:-1]) & (words.hash[1:] == words.hash[:-1])
    repeated = np.bincount(words.doc[1:][again], minlength=texts) / n
    structure = np.column_stack([*np.sqrt(shares), distinct, repeated, size / n / 10, np.log1p(n), distinct * np.log1p(n)])
    return np.hstack([np.sqrt(hashed / n[:, None]), structure]).astype(np.float32)


class FactorisationMachine:
    """Weights of features and of pairs of features; fitted by Adam on the logistic loss."""

    def __init__(self, rank: int = 8, rounds: int = 30, batch: int = 256, rate: float = 0.01, decay: float = 1e-4):
        self.rank, self.rounds, self.batch, self.rate, self.decay = rank, rounds, batch, rate, decay

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -4, 4)

    @staticmethod
    def _margin(x: np.ndarray, bias: np.ndarray, w: np.ndarray, v: np.ndarray) -> np.ndarray:
        return bias[0] + x @ w + 0.5 * ((x @ v) ** 2 - (x**2) @ (v**2)).sum(1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> FactorisationMachine:
        rng = np.random.default_rng(7)
        width = x.shape[1]
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-3
        x = self._scaled(x)
        rate = np.clip(y.mean(), 0.01, 0.99)
        state = [np.array([np.log(rate / (1 - rate))]), np.zeros(width), rng.normal(0, 0.01, (width, self.rank))]
        first, second, step = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state], 0
        for _ in range(self.rounds):
            order = rng.permutation(len(x))
            for at in range(0, len(x), self.batch):
                part = order[at : at + self.batch]
                a, (bias, w, v) = x[part], state
                error = (_logistic(self._margin(a, bias, w, v)) - y[part]) / len(part)
                pairs = a.T @ (error[:, None] * (a @ v)) - v * ((a**2).T @ error)[:, None]
                slopes = [np.array([error.sum()]), a.T @ error + self.decay * w, pairs + 10 * self.decay * v]
                step += 1
                for k, slope in enumerate(slopes):
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope**2 - second[k])
                    state[k] = state[k] - self.rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        self.state = [p.astype(np.float32) for p in state]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self._margin(self._scaled(x), *self.state)).astype(np.float64)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_classifier(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", max_fitted: int = MAX_FITTED) -> FactorisationMachine | None:
    """Fit on at most ``max_fitted`` labelled documents; None when there is none.

    Labels that are null or belong to no document are left out. The picked keys have a fixed bound,
    so they are broadcast, and only their features reach the driver.
    """
    picked = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    picked = picked.orderBy(F.xxhash64("key"), "key", "label").limit(max_fitted)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in runs(batch.column(1)):
                rows = [r.tobytes() for r in features(words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), pa.array(rows, pa.binary())], names=["label", "row"])
        release_memory()

    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key").select("label", "text")
    rows = found.mapInArrow(measured, "label double, row binary").orderBy(F.xxhash64("row"), "label").collect()
    if not rows:
        return None
    x = np.frombuffer(b"".join(bytes(r.row) for r in rows), np.float32).reshape(len(rows), -1)
    return FactorisationMachine().fit(x, np.array([r.label for r in rows]))


def quality_score(model: FactorisationMachine | None, text: str = "text") -> Column:
    """Score of a text from 0 to 1, higher for better; 1 everywhere without a model.

    Only the text is looked at. Null and empty texts get the score of a text without words.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(features(words)) for _, words in runs(texts)]
        release_memory()
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(F.col(text)) if model else F.lit(1.0)
