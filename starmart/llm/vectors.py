"""Convert embedding columns to matrices and compute cosine similarity in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUES_PER_CHUNK = 1 << 20


def valid_vector_or_null(column: str) -> Column:
    """Return the vector if it can be normalised, otherwise null.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component.
    """
    vector = F.col(column)
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


class Matrix:
    """Equal-length vectors stored as the rows of a float64 matrix."""

    def __init__(self, vectors: pa.Array | pa.ChunkedArray) -> None:
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        values = (
            vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
        )
        # Scaling by a power of two preserves cosines and avoids overflow or underflow in squares.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.units = self.values / self.norms[:, None]

    def __len__(self) -> int:
        return len(self.values)

    def cosines(
        self, rows: np.ndarray, other: Matrix, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each pair of rows.

        Unlike a matrix product, this always gives identical pairs identical scores.
        """
        dots = np.empty(len(rows))
        chunk_size = max(_VALUES_PER_CHUNK // self.values.shape[1], 1)
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            dots[chunk] = (
                self.values[rows[chunk]] * other.values[other_rows[chunk]]
            ).sum(axis=1)
        return dots / (self.norms[rows] * other.norms[other_rows])
