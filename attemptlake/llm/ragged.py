"""Ragged arrays: variable-length rows stored as a flat NumPy array plus row offsets.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. This matches Arrow's memory layout, so a whole
batch moves between Spark and NumPy without creating a Python object per value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def offsets_from_lengths(lengths) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by the given spans, concatenated in order."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each row to a binary value, which Spark transfers much faster than an array."""
    values = np.ascontiguousarray(values)
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the read-only values and row offsets of a string or binary array with no nulls."""
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = rows.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def joined(rows: pa.Array, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate consecutive binary values within each group delimited by ``group_offsets``."""
    data, offsets = from_binary(rows)
    return to_binary(data, offsets[group_offsets])
