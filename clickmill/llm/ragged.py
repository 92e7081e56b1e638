"""Ragged array helpers: sequences stored in one flat NumPy array, with start offsets in `bounds`.

`bounds` has one more entry than there are sequences; the last is the length of the flat array.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def bounds_of(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive sequences with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of positions."""
    bounds = bounds_of(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode a ragged array as an Arrow binary column with one sequence's raw bytes per row."""
    _, offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary column into flat values and bounds. Nulls become empty sequences."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), bounds_of([])
    column = column.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
