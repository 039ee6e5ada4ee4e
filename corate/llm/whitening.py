"""Whitening of embeddings: their directions of largest variance, uncorrelated and of variance one.

The covariance matrix is never formed, as squaring would lose half of the digits. Instead

1. blocks of centred rows are reduced by QR, and the triangular factors are merged as a tree into one,
2. Householder reflections make that factor bidiagonal,
3. quotient-difference steps with shifts (dqds) find its singular values, small ones as accurately as large ones,
4. a twisted factorisation at each singular value gives its direction.

Steps 2 to 4 work on one small square matrix, as wide as the vectors are long, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.merging import added, merged

_EPS = np.finfo(np.float64).eps

#: Singular values below this part of the largest one are rounding errors of the centred rows, not variance.
NO_VARIANCE = 1e-8


def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, above, right)`` with ``square = left @ B @ right.T`` for the bidiagonal B and orthogonal factors."""
    a, n = square.copy(), len(square)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 1:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One differential step. Returns new lists and the least remainder, or None if ``shift`` exceeds the least eigenvalue."""
    rest, new_q, new_e = q[0] - shift, [], []
    least = rest
    for coupling, following in zip(e, q[1:]):
        if rest < 0:
            return None
        pivot = rest + coupling
        ratio = following / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(coupling * ratio)
        rest = (rest * ratio if pivot else following) - shift
        least = min(least, rest)
    return (new_q + [rest], new_e, least) if rest >= 0 else None


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All singular values of an upper bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    blocks = [([float(x) for x in (diagonal / scale) ** 2], [float(x) for x in (above / scale) ** 2], 0.0, 0.0)]
    found: list[float] = []
    while blocks:
        q, e, total, guess = blocks.pop()
        if len(q) == 1:
            found.append(total + q[0])
            continue
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS**2 * (total + min(q[i], q[i + 1])) or e[i] < 1e-290), None)
        if cut is not None:  # the parts no longer influence each other
            blocks += [(q[: cut + 1], e[:cut], total, 0.0), (q[cut + 1 :], e[cut + 1 :], total, 0.0)]
            continue
        step = None
        while guess > _EPS * total and (step := _qd_step(q, e, guess)) is None:
            guess /= 4
        if step is None:
            guess, step = 0.0, _qd_step(q, e, 0.0)
        q, e, least = step
        # The least remainder is above the least eigenvalue, and closer to it the smaller the last coupling is.
        blocks.append((q, e, total + guess, max(0.0, least - np.sqrt(e[-1] * max(least, 0.0)))))
    return scale * np.sqrt(np.sort(found)[::-1])


def _twisted(off: np.ndarray, value: float, tiny: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pivots from the top and from the bottom of the tridiagonal matrix with zero diagonal minus ``value``, and the
    remainders where they meet."""
    n = len(off) + 1
    down, up = np.empty(n), np.empty(n)
    down[0] = up[-1] = -value
    for i in range(1, n):
        down[i] = -value - off[i - 1] ** 2 / (down[i - 1] if abs(down[i - 1]) > tiny else -tiny)
        up[-1 - i] = -value - off[-i] ** 2 / (up[-i] if abs(up[-i]) > tiny else -tiny)
    return np.where(np.abs(down) > tiny, down, -tiny), np.where(np.abs(up) > tiny, up, -tiny), np.abs(down + up + value)


def _vector_at(place: int, off: np.ndarray, down: np.ndarray, up: np.ndarray) -> np.ndarray:
    z = np.zeros(len(off) + 1)
    z[place] = 1
    for i in range(place - 1, -1, -1):
        z[i] = -off[i] / down[i] * z[i + 1]
    for i in range(place + 1, len(z)):
        z[i] = -off[i - 1] / up[i] * z[i - 1]
    return z[0::2] / np.linalg.norm(z)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit right singular vector of the bidiagonal matrix for each of ``values``, as rows that are orthogonal.

    The factorisations use the tridiagonal matrix whose eigenvalues are the singular values and their negatives, so
    nothing is squared. Singular values that are close share a space: there, each vector starts where it differs most
    from those before it.
    """
    off = np.insert(above, np.arange(len(above)), diagonal[:-1]) if len(above) else above
    off = np.append(off, diagonal[-1])
    scale = max(np.abs(off).max(), 1e-300)
    vectors = np.zeros((len(values), len(diagonal)))
    start = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-5 * scale:
            start = k
        down, up, remainder = _twisted(off, value, _EPS * _EPS * scale)
        close, best = vectors[start:k], 0.0
        for place in np.argsort(remainder, kind="stable"):
            z = _vector_at(place, off, down, up)
            length = np.linalg.norm(z)
            for _ in range(2):
                z = z - close.T @ (close @ z)
            different = np.linalg.norm(z) / length if length else 0.0
            if different > best and remainder[place] <= max(1e-10 * scale, 4 * remainder.min()):
                best, vectors[k] = different, z / np.linalg.norm(z)
            if different > 0.5 or remainder[place] > 1e-10 * scale and best:
                break
        close = vectors[start:k]
        vectors[k] -= close.T @ (close @ vectors[k])
        vectors[k] /= np.linalg.norm(vectors[k])
    return vectors


@dataclass(frozen=True)
class Whitening:
    """What the fit found: ``n`` vectors with ``sums`` per dimension, the ``variances`` along unit ``directions`` (rows),
    largest first, and the ``total`` variance of all dimensions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` centred and projected on the directions, with variance one along each."""
        return (rows - self.sums / self.n) @ (self.directions.T / np.sqrt(self.variances))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def sound_vectors(embeddings: DataFrame, vector: Column) -> DataFrame:
    """``(vec_id, vector)`` without vectors that are null or empty or have null, NaN or infinite entries. If lengths
    differ, those of the most frequent one stay, the longer one in a tie."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    rows = embeddings.where(sound).select("vec_id", vector.alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == usual["size"]) if usual else rows


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all rows of ``vectors(vec_id, vector)`` as ``sound_vectors`` returns them; None without rows.

    Sums of whole numbers are exact. Directions without variance are left out, so equal vectors have none.
    """
    kind = np.int64 if vectors.schema["vector"].dataType.elementType.typeName() == "long" else np.float64

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        parts = [np.concatenate([[len(rows)], rows.sum(axis=0)]) for rows in _rows(batches)]
        return added(parts) if parts else None

    counted = merged(vectors, sums, added, kind)
    if counted is None:
        return None
    n, total = int(counted[0]), counted[1:]
    width, mean = len(total), total / n

    def triangle(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.linalg.qr(np.vstack([p.reshape(-1, width) for p in parts]), mode="r")
        return np.vstack([rows, np.zeros((width - len(rows), width))])

    def reduced(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        state = None
        for rows in _rows(batches):
            state = triangle([rows - mean] if state is None else [state, rows - mean])
        return state

    factor = merged(vectors, reduced, triangle).reshape(width, width)
    diagonal, above, right = bidiagonal(factor)
    values = singular_values(diagonal, above)
    kept = values[:components][values[:components] > NO_VARIANCE * max(values[0], np.abs(mean).max() * np.sqrt(n) * 1e-6)]
    directions = right_vectors(diagonal, above, kept) @ right.T
    return Whitening(n, total, directions, kept**2 / n, float((values**2).sum() / n))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``(vec_id, vector, whitened array<double>)`` for every row of ``vectors``, repeated rows and null ids included."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in map(fit.whitened, _rows([batch])):
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), lists], ["vec_id", "vector", "whitened"])

    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    return vectors.mapInArrow(rows, f"vec_id long, vector array<{kind}>, whitened array<double>")


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest absolute difference of an entry."""

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        parts = [(w := np.insert(fit.whitened(rows), 0, 1, axis=1)).T @ w for rows in _rows(batches)]
        return added(parts).ravel() if parts else None

    k = len(fit.variances)
    gram = merged(vectors, products, added).reshape(k + 1, k + 1) / fit.n
    return float(np.abs(gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) - np.eye(k)).max(initial=0))


def whitened_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, on a grid of 1/64, with how far the vector is from the mean."""
    grid = F.transform("embedding", lambda c: F.floor(F.lit(64.0) * c.cast("double")) + F.lit(1_000_000))
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = sound_vectors(embeddings, F.col("embedding")).select("vec_id", F.col("vector").alias("embedding"))
    vectors = vectors.select("vec_id", grid.alias("vector"))
    fit = fit_whitening(vectors)
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n = F.lit(fit.n).cast("long")
    from_mean = F.zip_with("vector", F.array(*[F.lit(int(s)).cast("long") for s in fit.sums]), lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))  # null beyond 64 bits
    explained = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances])
    return (
        whiten(vectors, fit)
        .select("vec_id", n.alias("n"), deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", explained[F.col("place")].alias("explained"), F.lit(identity_error(vectors, fit)).alias("identity_error"))
    )
