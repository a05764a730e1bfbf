"""Vectorized word and shingle hashes over Arrow batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes depend only on the words, so every task on every machine gets the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from geolake.llm.workers import worker_cache

#: Texts are hashed in runs of about this many bytes, which bounds the memory of a task.
RUN_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit keys (the splitmix64 finalizer)."""
    x = x + np.uint64(((seed + 1) * _BASE) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from mixed 64-bit keys."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64; those for a usual run are kept by the worker."""

    def make(size: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return worker_cache(f"powers-{base}", "", lambda: make(RUN_BYTES))[:n] if n <= RUN_BYTES else make(n)


class Words:
    """The words of a run of texts: ``doc`` (text number), ``start``, ``end`` and ``hash`` of each.

    ``between`` marks the bytes that stand between words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE):
        self.data, self.offsets, self.texts = data, offsets, len(offsets) - 1
        n = len(data)
        space = np.ones(n + 2, bool)
        space[1:-1] = between[data]
        first, last = ~space[1:-1] & space[:-2], ~space[1:-1] & space[2:]
        inner = offsets[(offsets > 0) & (offsets < n)]
        first[inner] = ~space[1:-1][inner]
        last[inner - 1] = ~space[1:-1][inner - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.doc = np.searchsorted(offsets, self.start, "right") - 1
        self.sums = np.zeros(n + 1, np.uint64)
        if n:
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=self.sums[1:])
            self.back = _powers(_INVERSE, n)
        else:
            self.back = np.ones(1, np.uint64)
        self.hash = self.part(self.start, self.end)

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``, the same wherever they stand."""
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES, between: np.ndarray = SPACE) -> Iterator[tuple[int, Words]]:
    """(number of the first text, words) for successive runs of whole texts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + run_bytes, "right")) - 1)
        to = min(to, len(texts))
        yield at, Words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], between)
        at = to


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, number of its first word in the run, hash) of every run of ``size`` words.

    A text with fewer words gives one shingle of all its words; a text without words gives none.
    """
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    many = np.bincount(words.doc, minlength=words.texts)
    length = np.minimum(many, size)[words.doc]
    left = np.cumsum(many)[words.doc] - np.arange(n)
    first = np.flatnonzero(left >= length)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        there = length[first] > k
        word = words.hash[np.minimum(first + k, n - 1)]
        out = np.where(there, out * np.uint64(_BASE) + word, out)
    return words.doc[first], first, mixed(out)
