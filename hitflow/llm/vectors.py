"""Vectors of a table as numpy matrices of whole numbers, for exact arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True unless the vector is null or holds a null or non-finite component."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector, number)


def longest(vectors: DataFrame, column: str = "embedding") -> int:
    """Length of the longest vector, 0 for an empty table."""
    return vectors.agg(F.coalesce(F.max(F.size(column)), F.lit(0))).first()[0]


def whole_numbers(vectors: pa.Array | pa.ChunkedArray, width: int, scale: int, most: int) -> np.ndarray:
    """A row for each vector with ``floor(scale * x)`` of its components, held
    within -``most`` and ``most``. Shorter vectors are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.array(vectors.value_lengths(), np.int64)
    flat = np.array(vectors.flatten(), np.float64)
    matrix = np.zeros((len(vectors), width), np.int64)
    first = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(vectors)), lengths)
    matrix[row, np.arange(len(flat)) - first[row]] = np.clip(np.floor(flat * scale), -most, most)
    return matrix
