"""Whitening of vectors by an eigendecomposition that grows with its input.

Each task takes its vectors one by one into the spectrum of their covariance:
a centred vector changes it by a matrix of rank one, whose new eigenvalues
solve a secular equation. Spectra of tasks are combined in the same way, one
eigenvector after the other, as a tree. The result is near; projecting all
vectors on it once more (Rayleigh-Ritz) makes it exact to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes.llm.columns import pick
from tripleframes.llm.trees import combined, per_task
from tripleframes.session import cut_lineage

SCALE, OFFSET = 1024, 100_000


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances ``poles[i] - root[j]``, in row i and column j, for the roots of
    ``1 + sum(weights / (poles - root))``.

    ``poles`` rise and ``weights`` are positive, so one root lies above each
    pole. Each is sought from the nearer of the poles around it, as only such a
    small distance has all its digits. A step puts a simple fraction at both
    poles in place of the whole sum; where that leaves the known bounds, the
    bounds are halved.
    """
    n = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (above - poles) / 2
    at_middle = 1 + (weights[:, None] / ((poles[:, None] - poles) - middle)).sum(axis=0)
    near = np.where((at_middle < 0) & (np.arange(n) < n - 1), np.minimum(np.arange(n) + 1, n - 1),
                    np.arange(n))
    apart = poles[:, None] - poles[near]
    low, high = poles - poles[near], above - poles[near]
    half = low + middle
    low, high = np.where(at_middle < 0, half, low), np.where(at_middle < 0, high, half)
    root = (low + high) / 2
    left, right = poles - poles[near], above - poles[near]
    last = np.arange(n) == n - 1
    up_to = weights[:, None] * np.tri(n).T  # the weights of the poles up to each root's
    for _ in range(100):
        parts = 1 / (apart - root)
        value = 1 + weights @ parts
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        parts *= parts
        slope_left = np.einsum("ij,ij->j", up_to, parts)
        slope_right = np.where(last, 0, weights @ parts - slope_left)
        to_left, to_right = left - root, right - root
        rest = value - to_left * slope_left - to_right * slope_right
        # rest + to_left^2 slope_left / (to_left - x) + ... = 0
        a = rest * (to_left + to_right) + to_left ** 2 * slope_left + to_right ** 2 * slope_right
        b = to_left * to_right * value
        root_of = np.sqrt(np.maximum(a * a - 4 * rest * b, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a > 0, 2 * b / (a + root_of), (a - root_of) / (2 * rest))
            step = np.where(last, to_left + to_left ** 2 * slope_left / rest, step)
        # The error falls with the square of a step, so a small one is the last.
        done = np.abs(step) <= 1e-9 * np.abs(root)
        to = root + step
        root = np.where(done | (to > low) & (to < high), to, (low + high) / 2)
        if done.all():
            break
    return apart - root


class Spectrum:
    """Number, mean, and eigenvectors and eigenvalues of the scatter (the
    covariance times the number) of the vectors added so far. ``sums`` are
    their exact sums."""

    def __init__(self, size: int):
        self.n, self.mean, self.sums = 0, np.zeros(size), np.zeros(size, np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        apart = vector - self.mean
        self.n += 1
        self.mean += apart / self.n
        self.sums += vector
        self._add(apart * np.sqrt((self.n - 1) / self.n))

    def combine(self, other: Spectrum) -> Spectrum:
        """This spectrum with the vectors of another."""
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self._add(np.sqrt(value) * vector)
        both = self.n + other.n
        if both:
            self._add((other.mean - self.mean) * np.sqrt(self.n * (other.n / both)))
            self.mean = self.mean + (other.mean - self.mean) * (other.n / both)
        self.n, self.sums = both, self.sums + other.sums
        return self

    def _add(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` with itself to the scatter."""
        inner = self.vectors.T @ vector
        room = 1e-15 * (self.values[-1] + inner @ inner)
        # Deflation: in the space of equal eigenvalues, one eigenvector is
        # turned towards the new vector, and all that are square to it stay.
        for i in np.flatnonzero(np.diff(self.values) <= room):
            length = np.hypot(inner[i], inner[i + 1])
            if length > 0:
                c, s = inner[i + 1] / length, inner[i] / length
                pair = self.vectors[:, i:i + 2]
                self.vectors[:, i:i + 2] = pair @ np.array([[c, s], [-s, c]])
                inner[i], inner[i + 1] = 0.0, length
        moves = np.flatnonzero(inner ** 2 > room * 1e-1)
        if not len(moves):
            return
        poles, weights = self.values[moves], inner[moves] ** 2
        apart = secular_roots(poles, weights)
        # The weights for which the roots found are exact: with these, the new
        # eigenvectors are square to each other whatever the rounding.
        between = poles[:, None] - poles
        np.fill_diagonal(between, -1)
        weights = np.sqrt(np.abs(np.prod(apart / between, axis=1))) * np.sign(inner[moves])
        turn = weights[:, None] / apart
        turn /= np.sqrt((turn ** 2).sum(axis=0))
        self.vectors[:, moves] = self.vectors[:, moves] @ turn
        self.values[moves] = poles - np.diagonal(apart)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _packed(s: Spectrum) -> np.ndarray:
    # Sums in two parts, which doubles hold exactly.
    return np.concatenate([[s.n], s.mean, s.sums >> 32, s.sums & 0xFFFFFFFF, s.values,
                           s.vectors.ravel()])


def _unpacked(state: np.ndarray, size: int) -> Spectrum:
    s = Spectrum(size)
    rows = state[1:].reshape(-1, size)
    s.n, s.mean, s.values, s.vectors = int(state[0]), rows[0].copy(), rows[3].copy(), rows[4:].copy()
    s.sums = (rows[1].astype(np.int64) << 32) + rows[2].astype(np.int64)
    return s


def spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of the integer column ``x``, near the exact one."""
    def of(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        s = Spectrum(size)
        for batch in batches:
            for vector in _matrix(batch["x"], size):
                s.add(vector)
        return _packed(s) if s.n else None

    state = combined(per_task(vectors.select("x"), of), lambda a, b: _packed(
        _unpacked(a, size).combine(_unpacked(b, size))))
    return None if state is None else _unpacked(state, size)


def _centred(x: np.ndarray, s: Spectrum) -> np.ndarray:
    # From whole numbers, as the mean may be much larger than what is left.
    return (x * s.n - s.sums) / s.n


def refined(vectors: DataFrame, near: Spectrum) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the covariance, falling, and eigenvectors, from all
    vectors' projections on those of ``near``."""
    size = len(near.mean)
    basis = np.linalg.qr(near.vectors)[0]

    def of(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((size, size))
        for batch in batches:
            along = _centred(_matrix(batch["x"], size), near) @ basis
            total += along.T @ along
        return total.ravel()

    total = combined(per_task(vectors.select("x"), of), np.add).reshape(size, size)
    values, turn = np.linalg.eigh(total / near.n)
    found = (basis @ turn)[:, ::-1]
    # Of both directions, the one whose largest entry is positive.
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(size)])
    return np.maximum(values[::-1], 0), found


def whiten(table: DataFrame, components: int = 8, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``
    for each vector and each of the first ``components`` directions of most
    variance (all, if vectors are shorter).

    Entries are first brought to whole numbers, ``floor(SCALE * entry) +
    OFFSET``. ``deviation`` is the vector's squared distance from the mean of
    all ``n`` vectors, times ``n`` squared; it is exact, and null beyond 64
    bits. ``whitened`` has variance 1 along each component, and
    ``identity_error`` is measured on all results. Components in which the
    vectors don't vary have 0 everywhere and are not part of that measure.

    Null and empty vectors, those that hold null or non-finite entries, and
    those of another length than most take no part. Repeated rows and null ids
    do. A table without vectors gives no rows.
    """
    held = pick(table, id_column, vector_column).toDF("id", "v").select(
        "id", F.col("v").cast("array<double>").alias("v"))
    held = held.filter((F.size("v") > 0) & F.forall("v", lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))))
    lengths = held.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    size = next((r["n"] for r in lengths.collect()), 0)
    # Written once, as three passes read the vectors.
    vectors = cut_lineage(held.filter(F.size("v") == size).select("id", F.transform(
        "v", lambda c: F.floor(c * SCALE).cast("long") + OFFSET).alias("x")), "vectors")
    near = spectrum(vectors, size)
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"id {kind}, deviation long, whitened array<double>"
    if near is None:
        values, done = np.empty(0), vectors.sparkSession.createDataFrame([], schema)
        error = total = 0.0
    else:
        values, directions = refined(vectors, near)
        total = values.sum()
        k = min(components, size)
        varies = values[:k] > 1e-12 * total
        onto = directions[:, :k] * np.where(varies, 1 / np.sqrt(np.where(varies, values[:k], 1)), 0)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch["x"], size)
                apart = x * near.n - near.sums
                far = (apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 62
                squared = (apart ** 2).sum(axis=1).tolist()
                for i in np.flatnonzero(far):
                    exact = sum(v * v for v in apart[i].tolist())
                    squared[i] = exact if exact < 1 << 63 else None
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"], "deviation": pa.array(squared, pa.int64()),
                    "whitened": pa.array(list(_centred(x, near) @ onto), pa.list_(pa.float64()))})

        def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros((k + 1, k))
            for batch in batches:
                w = _matrix(batch["whitened"], k)
                sums += np.vstack([w.T @ w, w.sum(axis=0)])
            return sums.ravel()

        done = cut_lineage(vectors.mapInArrow(project, schema), "whitened")
        sums = combined(per_task(done.select("whitened"), moments), np.add).reshape(-1, k) / near.n
        off = np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k))[np.ix_(varies, varies)]
        error = float(off.max()) if off.size else 0.0
    shares = F.array(*(F.lit(float(v / total) if total else 0.0) for v in values[:components])).cast(
        "array<double>")
    return done.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_column), (F.col("at") + 1).alias("component"),
        F.lit(near.n if near else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
