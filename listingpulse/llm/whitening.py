"""Whitens embeddings: uncorrelated directions of unit variance, from the singular values of all rows.

The covariance matrix is never formed, since that would square the condition of the data. Tasks
reduce their centred rows by QR to one triangular factor, and factors are merged by QR again.
The last one is small. Householder reflections make it bidiagonal, the quotient-difference
algorithm with shifts finds the singular values to high relative accuracy, and twisted
factorisations give the direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, ByteType, DoubleType, IntegerType, LongType, ShortType, StructField, StructType

from listingpulse.llm.vectors import matrix, merged_over_tasks

EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor of a square matrix: r = Q B right.T, with B upper bidiagonal."""
    r, right = r.copy(), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        return v / (np.linalg.norm(v) or 1.0)

    for k in range(len(r)):
        v = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k + 2 < len(r):
            v = reflector(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step with a shift; the third list is negative where the shift was too large."""
    new_q, new_e, d = [], [], [q[0] - shift]
    for i in range(len(e)):
        new_q.append(d[-1] + e[i])
        if new_q[-1] == 0:
            new_e.append(0.0)
            d.append(q[i + 1] - shift)
        else:
            ratio = q[i + 1] / new_q[-1]
            new_e.append(e[i] * ratio)
            d.append(d[-1] * ratio - shift)
    return [*new_q, d[-1]], new_e, d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by dqds."""
    found, blocks = [], [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (moved + min(q[i], q[i + 1])) or e[i] < 1e-290), None)
        if cut is not None:
            blocks += [(q[: cut + 1], e[:cut], moved), (q[cut + 1 :], e[cut + 1 :], moved)]
            continue
        if len(q) == 1:
            found.append(moved + q[0])
            continue
        if q[0] < q[-1]:  # small values leave at the end
            q, e = q[::-1], e[::-1]
        # The smallest eigenvalue of the last two rows is never below that of all.
        a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
        shift = max(0.0, (a * c - b) / ((a + c) / 2 + np.hypot((a - c) / 2, np.sqrt(b))))
        while True:
            new_q, new_e, d = _sweep(q, e, shift)
            if min(d) >= 0 or shift == 0:
                break
            late = min(d[:-1]) >= 0 and shift + d[-1] > 0  # then this is a close lower bound
            shift = (shift + d[-1]) * (1 - 4 * EPS) if late and shift + d[-1] < shift * 0.999999 else shift / 4 if shift > EPS * (moved + q[-1]) else 0.0
        blocks.append((new_q, new_e, moved + shift))
    return np.array(sorted(found, reverse=True))


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B.T B - value from the top and from the bottom, and how badly each row fits where they meet."""
    n, q, e = len(diagonal), diagonal**2, above**2
    tiny = EPS**2 * (q.max() + (e.max() if n > 1 else 0.0)) or 1e-300
    top, bottom, s, p = np.zeros(n), np.zeros(n), np.full(n, -value), np.full(n, q[-1] - value)
    for i in range(n - 1):
        pivot = s[i] + q[i]
        pivot = pivot if abs(pivot) > tiny else -tiny
        top[i] = diagonal[i] * above[i] / pivot
        s[i + 1] = e[i] * (s[i] / pivot) - value
    for i in reversed(range(n - 1)):
        pivot = p[i + 1] + e[i]
        pivot = pivot if abs(pivot) > tiny else -tiny
        bottom[i] = diagonal[i] * above[i] / pivot
        p[i] = p[i + 1] * (q[i] / pivot) - value
    return top, bottom, np.abs(s + p + value)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors for some squared singular values, as columns.

    A vector starts at the row where the two factorisations meet best. Equal or very close values
    give nearly the same vector there; the next best row then shows another of their space.
    """
    found = np.zeros((len(diagonal), 0))
    for value in values:
        top, bottom, misfit = _twisted(diagonal, above, value)
        best, best_left = None, 0.0
        for r in np.argsort(misfit, kind="stable"):
            z = np.zeros(len(diagonal))
            z[r] = 1.0
            for i in reversed(range(r)):
                z[i] = -top[i] * z[i + 1]
            for i in range(r, len(z) - 1):
                z[i + 1] = -bottom[i] * z[i]
            z /= np.linalg.norm(z)
            z -= found @ (found.T @ z)
            left = np.linalg.norm(z)
            if left > best_left:
                best, best_left = z / left, left
            if left > 0.1:
                break
        best = best - found @ (found.T @ best)
        found = np.column_stack([found, best / np.linalg.norm(best)])
    return found


@dataclass(frozen=True)
class Whitening:
    """``n`` rows with these ``sums``; ``directions`` has a unit column for each of the ``variances``, falling.

    ``total`` is the variance in all directions.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.n, self.sums) @ (self.directions / np.sqrt(self.variances))


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows without their mean; exact for whole numbers up to the division."""
    return (rows * sums.dtype.type(n) - sums) / n


def _whole(vectors: DataFrame, vector: str) -> bool:
    return isinstance(vectors.schema[vector].dataType.elementType, (ByteType, ShortType, IntegerType, LongType))


def fit_whitening(vectors: DataFrame, most: int, vector: str = "vector") -> Whitening:
    """The whitening of all rows' vectors, with up to ``most`` directions.

    Vectors must be complete and equally long (see ``vectors.usable``). Directions without any variance
    are left out, so equal rows, or a single one, have none; nor has an empty table. Repeated rows
    count each time. Vectors of whole numbers are summed and centred exactly.
    """
    kind = np.int64 if _whole(vectors, vector) else np.float64
    rows = vectors.select(vector)
    counted = lambda x: np.concatenate([np.array([len(x)], kind), x.sum(axis=0, dtype=kind)])
    totals = merged_over_tasks(rows, counted, np.add, kind)
    if totals is None:
        return Whitening(0, np.zeros(0, kind), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = int(totals[0]), totals[1:]
    d = len(sums)

    def triangle(x: np.ndarray) -> np.ndarray:
        r = np.linalg.qr(x, mode="r")
        return np.vstack([r, np.zeros((d - len(r), d))]).ravel()

    factor = merged_over_tasks(
        rows, lambda x: triangle(centred(x.astype(kind), n, sums)), lambda a, b: triangle(np.vstack([a.reshape(-1, d), b.reshape(-1, d)]))
    ).reshape(d, d)
    diagonal, above, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, above)
    values = values[values > (max(n, d) * EPS) ** 2 * values[0]][:most]
    return Whitening(n, sums, right @ right_vectors(diagonal, above, values), values / n, float((factor**2).sum() / n))


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "vector") -> DataFrame:
    """Adds ``whitened``, an array with one entry for each direction, to every row."""
    kind, rest = fitted.sums.dtype, vectors.drop("whitened")
    names = [*rest.columns, "whitened"]
    at = names.index(vector)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fitted.variances)
        for batch in batches:
            found = fitted.apply(matrix(batch.column(at)).astype(kind)) if len(batch) else np.zeros((0, k))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * k)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], names=names)

    return rest.mapInArrow(projected, StructType([*rest.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(vectors: DataFrame, fitted: Whitening, vector: str = "vector") -> float:
    """Largest difference between the covariance of the whitened rows and the identity; 0 without directions."""
    k, kind = len(fitted.variances), fitted.sums.dtype

    def moments(x: np.ndarray) -> np.ndarray:
        w = fitted.apply(x.astype(kind))
        mean = w.mean(axis=0)
        return np.concatenate([[len(w)], mean, ((w - mean).T @ (w - mean)).ravel()])

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n, apart = a[0] + b[0], b[1 : k + 1] - a[1 : k + 1]
        squares = a[k + 1 :] + b[k + 1 :] + (a[0] * b[0] / n) * np.outer(apart, apart).ravel()
        return np.concatenate([[n], a[1 : k + 1] + apart * (b[0] / n), squares])

    if not k:
        return 0.0
    found = merged_over_tasks(vectors.select(vector), moments, merge)
    return float(np.abs(found[k + 1 :].reshape(k, k) / found[0] - np.eye(k)).max())
