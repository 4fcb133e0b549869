"""Dense vector operations on array columns, and NumPy helpers for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.functions.scores import is_finite


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the double-precision dot product, or null if lengths differ or an element is null."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def unrolled_dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two fixed-length array columns, unrolled to enable codegen."""
    return F.expr(" + ".join(f"`{left}`[{i}] * `{right}`[{i}]" for i in range(dim)))


def norm(vector: Column | str) -> Column:
    return F.sqrt(dot(vector, vector))


def mean_vector(vector_col: str, dim: int) -> Column:
    """Aggregate a fixed-length array column into its element-wise mean."""
    return F.array(*(F.avg(F.col(vector_col)[i]) for i in range(dim)))


def is_valid_norm(vector_norm: Column) -> Column:
    """Return false for the norm of a null, empty or zero vector, or one with a non-finite element."""
    return is_finite(vector_norm) & (vector_norm > 0)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix, one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def top_k_per_row(
    scores: np.ndarray, k: int, min_score: np.ndarray | float = -np.inf
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of each row's top ``k`` scores.

    Ties are broken by the lowest column index. Scores of ``-inf`` or below ``min_score`` are never
    selected. ``scores`` is modified in place.
    """
    rows = np.arange(len(scores))
    thresholds = np.broadcast_to(min_score, rows.shape)
    results_by_rank = []
    for _ in range(k):
        max_indices = np.arange(len(scores)), scores.argmax(axis=1)
        values = scores[max_indices]
        scores[max_indices] = -np.inf
        is_valid = (values > -np.inf) & (values >= thresholds[rows])
        results_by_rank.append(
            (rows[is_valid], max_indices[1][is_valid], values[is_valid])
        )
        if not is_valid.all():
            rows, scores = rows[is_valid], scores[is_valid]
    rows, columns, values = map(np.concatenate, zip(*results_by_rank, strict=True))
    return rows, columns, values
