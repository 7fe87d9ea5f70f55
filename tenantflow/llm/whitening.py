"""Whitening of vectors by the principal components of their covariance, found by spectral divide and conquer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm.tables import table

#: Entries become whole numbers: so many steps for each unit, from an offset on.
STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Entries end here, so that whole numbers stay exact.
LARGEST = 2.0 ** 40
ROWS = 5000


def polar_sign(a: np.ndarray) -> np.ndarray:
    """Orthogonal factor of the polar decomposition of a symmetric matrix, by weighted Halley steps on QR factors."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = 1e-16  # no singular value that can be told from 0 is smaller
    for _ in range(30):
        d = (4 * (1 - low ** 2) / low ** 4) ** (1 / 3)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.concatenate([np.sqrt(r) * x, np.eye(n)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        low = min(low * (p + q * low ** 2) / (1 + r * low ** 2), 1 - 1e-16)
        moved = np.abs(new - x).max()
        x = new
        if moved < 1e-14:
            break
    return (x + x.T) / 2


def invariant_subspaces(a: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns.

    The sign of the matrix less its mean eigenvalue projects on the eigenvectors
    above the mean. Both halves are rotated apart and split again, until one
    value, or equal ones, remain.
    """
    n = len(a)
    middle = np.trace(a) / n
    spread = np.abs(a - middle * np.eye(n)).max()
    if n == 1 or spread <= 4e-16 * np.abs(a).max():
        return np.eye(n)
    for nudge in (0, 1e-3, -1e-3, 7e-3, -7e-3, 3e-2, -3e-2):  # an eigenvalue may lie just at the mean
        projector = (polar_sign(a - (middle + nudge * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < n and np.abs(projector @ projector - projector).max() < 1e-10:
            break
    else:
        return np.eye(n)
    upper = np.linalg.qr(projector @ random.normal(size=(n, rank)))[0]
    upper = np.linalg.qr(projector @ upper)[0]
    turn = np.linalg.qr(np.concatenate([upper, random.normal(size=(n, n - rank))], axis=1))[0]
    parts = turn[:, :rank], turn[:, rank:]
    return np.concatenate([v @ invariant_subspaces((m := v.T @ a @ v) / 2 + m.T / 2, random) for v in parts], axis=1)


def spectral_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns; the largest entry of each is positive."""
    scale = np.abs(covariance).max() or 1.0
    a = covariance / scale
    axes = invariant_subspaces(a, np.random.default_rng(5))
    axes = axes @ invariant_subspaces(axes.T @ a @ axes, np.random.default_rng(6))  # once more, without the first pass's rounding
    values = np.einsum("ij,ij->j", axes, a @ axes)
    order = np.argsort(-values, kind="stable")
    axes = axes[:, order]
    return values[order] * scale, axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(a))])


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of whole numbers."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.floor(STEPS * np.clip(rows, -LARGEST, LARGEST)).astype(np.int64) + OFFSET


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of what ``measure`` makes of some rows: each task adds up its own, Spark the tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                total = total + measure(whole_numbers(batch.column(0).slice(at, ROWS)))
        if np.ndim(total):
            yield pa.record_batch({"cell": pa.array(np.arange(len(total))), "value": pa.array(total)})

    cells = vectors.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([c.value for c in sorted(cells)])


def squared_lengths(apart: np.ndarray) -> list[int | None]:
    """Exact sums of squares by row; null where one is too large for a long."""
    if not apart.size or float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2.0 ** 62:
        return (apart * apart).sum(axis=1).tolist()
    exact = (sum(x * x for x in row) for row in apart.tolist())
    return [x if x < 1 << 63 else None for x in exact]


def whiten(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Vectors in the space of their main components, where all have variance 1 and none correlate.

    Returns for each row of ``rows`` that takes part ``vec_id, n, deviation`` and
    ``whitened``, an array with a struct ``component, whitened, explained`` for
    each component, and ``identity_error``. Entries are counted in steps of
    1/1024. All vectors count in the covariance (divisor ``n``) but those that
    are null, hold null or non-finite entries, or differ in length from most;
    these are left out. ``deviation`` is the exact sum of the squares of n times
    each entry less the column's sum, null if it doesn't fit a long. ``explained`` is the component's share of all
    variance. ``identity_error`` is the largest entry by which the covariance of
    the result differs from the identity. Directions without variance give no
    component. Equal rows give equal results. Only sums over vectors reach the
    driver, at most the square of their length.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where((F.size(vector) > 0) & finite)
    widths = known.groupBy(F.size(vector).alias("width")).agg(F.count(F.lit(1)).alias("n"))
    usual = widths.orderBy(F.desc("n"), "width").first()
    width, n = (usual.width, usual.n) if usual else (1, 1)
    known = known.where(F.size(vector) == width).select("vec_id", F.col(vector).alias("vector"))
    vectors = known.select("vector")
    total = summed(vectors, lambda x: x.sum(axis=0), "long") if usual else np.zeros(1, np.int64)
    centred = lambda x: (x - total // n) - (total % n) / n
    square = lambda y: (y.T @ y).ravel()
    covariance = summed(vectors, lambda x: square(centred(x)), "double").reshape(width, width) / n if usual else np.zeros((1, 1))
    values, axes = spectral_components(covariance)
    some = np.flatnonzero(values[:components] > 1e-12 * max(np.trace(covariance), 1e-300))
    values, axes = values[some], axes[:, some]
    project = lambda x: centred(x) @ axes / np.sqrt(values)
    identity = summed(vectors, lambda x: square(project(x)), "double").reshape(len(some), -1) / n if len(some) else np.zeros((0, 0))
    error = float(np.abs(identity - np.eye(len(some))).max(initial=0))
    explained = values / np.trace(covariance) if len(some) else values

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x, k = whole_numbers(part.column(1)), len(some)
                small = float(np.abs(x).max()) * n < 2.0 ** 61
                apart = n * x - total if small else n * x.astype(object) - total
                cells = pa.StructArray.from_arrays(
                    [pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(project(x).ravel()), pa.array(np.tile(explained, len(x)))],
                    ["component", "whitened", "explained"])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * k), cells)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.repeat(n, len(x)), pa.array(squared_lengths(apart), pa.int64()), lists, pa.repeat(error, len(x))],
                    ["vec_id", "n", "deviation", "whitened", "identity_error"])

    of_id = known.schema["vec_id"].dataType.simpleString()
    return known.mapInArrow(apply, f"vec_id {of_id}, n long, deviation long, "
                                   "whitened array<struct<component: int, whitened: double, explained: double>>, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each embedding and main component."""
    return whiten(table(spark, folder, "embeddings")).select("vec_id", "n", "deviation", F.inline("whitened"), "identity_error") \
        .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
