"""Vectors that can be compared by cosine, in tables and in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector takes part in comparisons.

    The vector is not null or zero, all of its components are finite, and it
    has the length that most vectors of the table have.
    """
    widths = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("width")).count()
    usual = widths.orderBy(F.desc("count"), "width").first()
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where((F.size(vector) == (usual.width if usual else -1)) & finite & F.exists(vector, lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as rows of unit length, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if not len(column):
        return np.zeros((0, 0))
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors give equal results wherever they stand."""
    return (a * b).sum(axis=1)
