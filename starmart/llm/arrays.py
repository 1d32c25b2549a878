"""Utilities for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_slices(positions: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of ascending ``positions`` whose values each span less than ``chunk_size``."""
    if len(positions):
        boundaries = np.flatnonzero(np.diff(positions // chunk_size)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *boundaries.tolist(), len(positions)])
        )


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers much faster than an array."""
    values = np.ascontiguousarray(values)
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(offsets * item_bytes).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack_rows(
    rows: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack :func:`pack_rows` output into values and offsets. Null rows are treated as empty."""
    packed = [row or b"" for row in rows.to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, packed), np.int64, len(packed)))
    return np.frombuffer(b"".join(packed), dtype), offsets // np.dtype(dtype).itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
