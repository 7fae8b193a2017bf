"""Whiten embeddings: turn them onto their principal components, each with a variance of one.

No task ever holds the vectors.  It keeps the spectrum of those it has seen:
their number, exact sums, and the eigenvalues and eigenvectors of their
scatter about the mean.  A vector changes that scatter by one outer product, so
the new eigenvalues are the roots of a secular equation between the old ones.
Two tasks' spectra are combined the same way, one eigenvector after another.
Rounding errors of many updates are then removed: the scatter is measured once
more in the basis found, and that small matrix is diagonalised.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors become integers, so that sums over any number of them are exact.
SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Below this share of the largest eigenvalue a difference is rounding.
ROUNDING = 1e-14
#: Each step squares a root's relative error; after a smaller step than this the rest is rounding.
SETTLED = 1e-9
STEPS = 60


def _secular_roots(old: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(squares / (old - x))``, one after each of ``old``: the nearer of ``old`` and the distance from it.

    In each step two poles stand in for the terms below and above a root, with
    their values and slopes.  A step that leaves the interval known to hold the
    root is replaced by halving it.
    """
    gap = np.append(old[1:], old[-1] + squares.sum()) - old
    near_next = 1 + (1 / (old - (old + gap / 2)[:, None])) @ squares < 0
    near_next[-1] = False
    start = np.where(near_next, old + gap, old)
    below, above = np.where(near_next, -gap / 2, 0.0), np.where(near_next, 0.0, gap / 2)
    above[-1] = gap[-1]
    poles, lower, root = old - start[:, None], np.tri(len(old)), (below + above) / 2
    own, after = old - start, old + gap - start
    with np.errstate(all="ignore"):
        for _ in range(STEPS):
            inverse = 1 / (poles - root[:, None])
            value = 1 + inverse @ squares
            inverse *= inverse
            slope, left = inverse @ squares, (inverse * lower) @ squares
            below, above = np.where(value < 0, root, below), np.where(value < 0, above, root)
            one, two = own - root, after - root
            a, b, c = (one + two) * value - one * two * slope, one * two * value, value - one * left - two * (slope - left)
            part = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
            step = np.where(a <= 0, (a - part) / (2 * c), 2 * b / (a + part))
            step[-1] = one[-1] + one[-1] ** 2 * slope[-1] / (value[-1] - one[-1] * slope[-1])
            new = root + step
            new = np.where((new >= below) & (new <= above), new, (below + above) / 2)
            done = np.abs(new - root) <= SETTLED * np.abs(root)
            root = new
            if done.all():
                break
    return start, root


def add_outer(values: np.ndarray, vectors: np.ndarray, v: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors after ``weight * v v'`` was added to the matrix they belong to.

    Directions that ``v`` doesn't touch keep their eigenpair.  Of equal
    eigenvalues all but one are turned out of its way first.
    """
    z = vectors.T @ v
    tiny = ROUNDING * max(abs(values[-1]), weight * (z @ z))
    if not tiny:
        return values, vectors
    vectors = vectors.copy()
    runs = np.flatnonzero(np.diff(np.concatenate([[False], np.diff(values) <= tiny, [False]]).astype(np.int8)))
    for a, b in runs.reshape(-1, 2):
        same = slice(a, b + 1)
        mirror, length = z[same].copy(), np.linalg.norm(z[same])
        mirror[0] += math.copysign(length, mirror[0])
        if mirror @ mirror:
            vectors[:, same] -= np.outer(vectors[:, same] @ mirror, mirror * (2 / (mirror @ mirror)))
            z[same] = 0.0
            z[a] = -math.copysign(length, mirror[0])
    moved = weight * np.abs(z) * np.linalg.norm(z) > tiny
    old, z = values[moved], z[moved]
    start, root = _secular_roots(old, weight * z * z)
    distance = old - start[:, None] - root[:, None]
    # The vector for which these roots are exact; with it the eigenvectors are orthogonal to the last digit.
    between = np.abs(old - old[:, None])
    np.fill_diagonal(between, 1.0)
    exact = np.copysign(np.exp((np.log(np.abs(distance)).sum(axis=0) - np.log(between).sum(axis=0)) / 2), z)
    turn = (exact / distance).T
    vectors[:, moved] = vectors[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
    values = values.copy()
    values[moved] = start + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, exact sums and scatter of the integer vectors added so far, the scatter as eigenpairs."""

    def __init__(self, size: int):
        self.n, self.sums = 0, np.zeros(size, np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def _add(self, v: np.ndarray, weight: float) -> None:
        self.values, self.vectors = add_outer(self.values, self.vectors, v, weight)

    def add(self, x: np.ndarray) -> None:
        if self.n:
            self._add(x - self.sums / self.n, self.n / (self.n + 1))
        self.n, self.sums = self.n + 1, self.sums + x

    def merge(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        """Add the vectors of another spectrum."""
        if self.n:
            for value, vector in zip(values, vectors.T, strict=True):
                if value > 0:
                    self._add(vector, value)
            self._add(sums / n - self.sums / self.n, self.n * n / (self.n + n))
        else:
            self.values, self.vectors = values, vectors
        self.n, self.sums = self.n + n, self.sums + sums

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"n": self.n, "sums": self.sums, "numbers": np.concatenate([self.values, self.vectors.ravel()])}],
                                          PARTIAL)


PARTIAL = pa.schema([("n", pa.int64()), ("sums", pa.list_(pa.int64())), ("numbers", pa.list_(pa.float64()))])
PARTIAL_TYPE = "n bigint, sums array<bigint>, numbers array<double>"
Batches = Iterator[pa.RecordBatch]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _integers(column: pa.Array, size: int) -> np.ndarray:
    return np.floor(_matrix(column, size).astype(np.float64) * SCALE).astype(np.int64) + SHIFT


def _fold(partials: DataFrame, merge: Callable[[Batches], Batches]) -> tuple[int, np.ndarray, np.ndarray] | None:
    """One row from many, combined in rounds of ever fewer tasks; the last one holds about as many rows as the first."""
    tasks = partials.sparkSession.sparkContext.defaultParallelism
    for n in (tasks, math.isqrt(tasks), 1):
        partials = partials.repartition(n).mapInArrow(merge, PARTIAL_TYPE)
    row = partials.first()
    return row and (row["n"], np.array(row["sums"], np.int64), np.array(row["numbers"]))


def spectrum(rows: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number and exact sums of the vectors in column ``vector``, and eigenvectors of their scatter."""
    def learn(batches: Batches) -> Batches:
        found = Spectrum(size)
        for batch in batches:
            for x in _integers(batch.column(0), size):
                found.add(x)
        if found.n:
            yield found.row()

    def merge(batches: Batches) -> Batches:
        found = Spectrum(size)
        for batch in batches:
            for part in batch.to_pylist():
                numbers = np.array(part["numbers"])
                found.merge(part["n"], np.array(part["sums"], np.int64), numbers[:size], numbers[size:].reshape(size, size))
        if found.n:
            yield found.row()

    n, sums, numbers = _fold(rows.select("vector").mapInArrow(learn, PARTIAL_TYPE), merge)
    return n, sums, numbers[size:].reshape(size, size)


def covariance(rows: DataFrame, project: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Covariance of what ``project`` makes of column ``vector``; its values must have a mean near 0."""
    def learn(batches: Batches) -> Batches:
        n, total, squares = 0, 0.0, 0.0
        for batch in batches:
            y = project(batch.column(0))
            n, total, squares = n + len(y), total + y.sum(axis=0), squares + y.T @ y
        if n:
            yield pa.RecordBatch.from_pylist([{"n": n, "sums": [], "numbers": np.concatenate([total, squares.ravel()])}], PARTIAL)

    def merge(batches: Batches) -> Batches:
        n, numbers = 0, 0.0
        for batch in batches:
            for part in batch.to_pylist():
                n, numbers = n + part["n"], numbers + np.array(part["numbers"])
        if n:
            yield pa.RecordBatch.from_pylist([{"n": n, "sums": [], "numbers": numbers}], PARTIAL)

    n, _, numbers = _fold(rows.select("vector").mapInArrow(learn, PARTIAL_TYPE), merge)
    size = (math.isqrt(4 * len(numbers) + 1) - 1) // 2
    mean = numbers[:size] / n
    return numbers[size:].reshape(size, size) / n - np.outer(mean, mean)


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and principal component.

    ``n`` vectors were used, all that are not null, hold no null and only finite numbers; the
    others have no rows.  Where lengths differ, the vectors of the most frequent
    length (the greatest of equally frequent ones) are used.  Each number c counts
    as the integer floor(1024 c) + 100000.  ``deviation`` is n² times the squared distance
    from the mean, exact, or null beyond 64 bits.  Components are numbered by falling
    variance, ``explained`` is their share of it, and ``identity_error`` the largest
    difference between the covariance of the results and the identity.  A component
    without variance, as of equal vectors, has ``whitened`` null.  Rows that repeat an id or
    lack one are vectors like others.  An empty table gives no rows.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.where(finite & (F.size(vector_col) > 0)).select(F.col(vector_col).alias("vector"), F.col(id_col).cast("long").alias("vec_id"))
    kind = "vec_id bigint, component int, n bigint, deviation bigint, whitened double"
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return table.sparkSession.createDataFrame([], f"{kind}, explained double, identity_error double")
    size = lengths["size"]
    rows = rows.where(F.size("vector") == size)
    n, sums, basis = spectrum(rows, size)
    basis = np.linalg.qr(basis)[0]

    def centred(column: pa.Array) -> np.ndarray:
        return (n * _integers(column, size) - sums) / n

    variances, turn = np.linalg.eigh(covariance(rows, lambda column: centred(column) @ basis))
    order = np.argsort(-variances)[:components]
    trace, variances, axes = variances.sum(), variances[order], (basis @ turn)[:, order]
    flat = variances <= ROUNDING * size * max(trace, 1.0)
    scaled = axes[:, ~flat] / np.sqrt(variances[~flat])
    error = None if flat.all() else float(np.abs(covariance(rows, lambda column: centred(column) @ scaled) - np.eye((~flat).sum())).max())

    def run(batches: Batches) -> Batches:
        for batch in batches:
            apart = n * _integers(batch.column("vector"), size) - sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 - 2.0 ** 20  # less what rounding may hide
            out = np.full((len(apart), len(order)), np.nan)
            out[:, ~flat] = apart / n @ scaled
            times = len(order)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(apart)), times))),
                 pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(apart))), pa.array(np.full(out.size, n)),
                 pa.array(np.repeat((apart * apart).sum(axis=1), times), mask=np.repeat(~fits, times)), pa.array(out.ravel(), from_pandas=True)],
                ["vec_id", "component", "n", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(v / trace) if trace else 0.0) for v in variances])
    return rows.mapInArrow(run, kind).select(
        "*", F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
