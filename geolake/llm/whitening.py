"""Whitened embedding coordinates from a spectral divide-and-conquer of their covariance.

Entries become whole numbers, so sums over any number of rows are exact, and every distinct vector
counts once. The covariance matrix is split by polar decompositions: the orthogonal factor of
``A - shift * I`` is the sign of A's eigenvalues around the shift, which gives the projector on each
side. The upper side is split again until it holds single components. Only sums and the matrix
(dimensions squared) pass through the driver; the components travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.session import stored

#: An entry c becomes floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000

#: Shifts tried before a matrix counts as a multiple of the identity, between its diagonal's quantiles.
_SHIFTS = (0.5, 0.35, 0.65, 0.2, 0.8, 0.1, 0.9, 0.05, 0.95)

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix by dynamically weighted Halley iterations."""
    x = a / np.linalg.norm(a)
    low = max(1 / (np.linalg.norm(np.linalg.pinv(x), 2) * 1.1), _EPS)
    one = np.eye(len(a))
    for _ in range(20):
        g = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + g) + 0.5 * np.sqrt(max(8 - 4 * g + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + g)), 0))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:
            both = np.linalg.qr(np.vstack([np.sqrt(r) * x, one]))[0]
            new = q / r * x + (p - q / r) / np.sqrt(r) * both[: len(a)] @ both[len(a) :].T
        else:
            new = q / r * x + (p - q / r) * np.linalg.solve(one + r * x.T @ x, x.T).T
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-8 and 1 - low < 1e-8:  # it converges cubically
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the upper eigenvalues of a symmetric matrix, and their number.

    None if no shift separates any: the matrix is a multiple of the identity up to rounding.
    """
    size, scale, diagonal = len(a), np.linalg.norm(a), np.diag(a)
    if np.linalg.norm(a - diagonal.mean() * np.eye(size)) <= 4 * _EPS * size * scale:
        return None
    middle, spread = diagonal.mean(), np.linalg.norm(a - diagonal.mean() * np.eye(size)) / np.sqrt(size)
    start = np.random.default_rng(size).standard_normal((size, size))
    best = None
    for shift in [*np.quantile(diagonal, _SHIFTS), middle, *(middle + spread * np.array([-0.5, 0.5, -0.9, 0.9]))]:
        sign = polar_factor(a - shift * np.eye(size))
        upper = (np.eye(size) + (sign + sign.T) / 2) / 2
        many = int(round(np.trace(upper)))
        if not 0 < many < size:
            continue
        basis = np.hstack([upper @ start[:, :many], start[:, many:] - upper @ start[:, many:]])
        basis = np.linalg.qr(basis)[0]
        basis = np.linalg.qr(np.hstack([upper @ basis[:, :many], basis[:, many:] - upper @ basis[:, many:]]))[0]
        left = np.linalg.norm(basis[:, many:].T @ a @ basis[:, :many])
        if best is None or left < best[0]:
            best = left, basis, many
        if left <= 8 * _EPS * size * scale:
            break
    return best and best[1:]


def top_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    found, todo = [], [np.eye(len(a))]
    while todo and sum(x.shape[1] for x in found) < wanted:
        basis = todo.pop()
        inner = basis.T @ a @ basis
        parts = _split((inner + inner.T) / 2) if len(inner) > 1 else None
        if parts is None:
            found.append(basis)
        else:
            turned, many = parts
            todo += [basis @ turned[:, many:], basis @ turned[:, :many]]  # the upper side is next
    vectors = np.hstack(found) if found else np.zeros((len(a), 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """A row per list, all of ``size`` entries."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _whole_entries(size: int):
    """Rows (key, x) of whole numbers from rows (key, vector); vectors with other than ``size`` finite entries go."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _matrix(batch.column(1), size).astype(np.float64)
            good = np.isfinite(entries).all(1)
            x = np.floor(entries[good] * STEPS).astype(np.int64) + OFFSET
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, size, dtype=np.int32)), pa.array(x.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), lists], names=["key", "x"])

    return whole


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray | None:
    """The sum of ``part(x)`` over all blocks of vectors x; one row a task, added in groups before the driver adds those."""
    dtype = np.int64 if kind == "long" else np.float64

    def total(of: Callable[[pa.RecordBatch], np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                if batch.num_rows:
                    found = of(batch) if found is None else found + of(batch)
            if found is not None:
                yield pa.RecordBatch.from_pydict({"part": [found.astype(dtype)]})

        return run

    def again(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1).sum(0)

    parts = rows.select("x").mapInArrow(total(lambda batch: part(_matrix(batch.column(0), size)).reshape(-1)), f"part array<{kind}>")
    sums = [np.array(row.part, dtype) for row in parts.repartition(16).mapInArrow(total(again), f"part array<{kind}>").collect()]
    return sum(sums) if sums else None


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n * x - sums)^2 for each row, exact; null where it exceeds a long."""
    if (np.abs(x - sums / n).max(initial=0) + 1) * n * np.sqrt(x.shape[1]) < 2**31 and n * np.abs(x).max(initial=0) < 2**62:
        return pa.array(((n * x - sums) ** 2).sum(1))
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return pa.array([int(d) if d < 2**63 else None for d in exact], pa.int64())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", wanted: int = 16) -> DataFrame:
    """A row for each vector and each of the ``wanted`` strongest components, numbered from 1.

    Columns: the key, ``component``, ``n`` (distinct vectors x of whole numbers), ``deviation`` (n
    squared times the squared distance from their mean, exact; null beyond a long), ``whitened`` (x on
    the component, with mean 0 and variance 1 over the distinct vectors), ``explained`` (the
    component's share of the variance) and ``identity_error`` (the largest difference between the
    covariance of all whitened columns and the identity).

    Left out are null and empty vectors, those with null or non-finite entries, and those of another
    length than most (the longer on a tie). Components without variance have no rows, so vectors that
    are all equal give none, like an empty table. Rows may repeat, null keys are kept, and other
    columns are not carried.
    """
    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).filter("size(vector) > 0 AND NOT exists(vector, e -> e IS NULL)")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = size.size if size else 1
    whole = rows.filter(F.size("vector") == size).mapInArrow(_whole_entries(size), f"key {kind}, x array<long>")
    fitted = stored(whole.select("x").distinct(), "whitening-distinct")
    names = f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"

    sums = _added(fitted, lambda x: np.append(x.sum(0), len(x)), size, "long")
    if sums is None:
        return vectors.sparkSession.createDataFrame([], names)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    covariance = _added(fitted, lambda x: (x - mean).T @ (x - mean), size).reshape(size, size) / n
    values, axes = top_components(covariance, wanted)
    trace = np.trace(covariance)
    real = values > 4 * _EPS * size * trace
    values, axes = values[real], axes[:, real]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], names)
    scaled = axes / np.sqrt(values)
    spread = _added(fitted, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), size).reshape(len(values), -1) / n
    error = float(np.abs(spread - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, many = _matrix(batch.column(1), size), len(values)
            each = pa.array(np.repeat(np.arange(len(x)), many))
            whitened = (x - mean) @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    _deviation(x, n, sums).take(each),
                    pa.array(whitened.reshape(-1)),
                    pa.array(np.tile(values / trace, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return whole.mapInArrow(project, names)
