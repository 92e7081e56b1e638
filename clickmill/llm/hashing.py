"""Sliding-window hashes and minimizers over arrays of unsigned 64-bit integers."""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from clickmill.llm.ragged import expand_ranges

# The multipliers of the SplitMix64 finalizer.
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX[0]
    values = (values ^ (values >> 27)) * _MIX[1]
    return values ^ (values >> 31)


def bucket(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to buckets using their high 32 bits."""
    return ((hashes >> 32) * np.asarray(n_buckets, np.uint64) >> 32).astype(np.int64)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of `width` values that fits within one sequence."""
    return expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of `width` hashes."""
    for i, step in enumerate(_doubling_steps(width)):
        combined = hashes[:-step] * (xxh3_64_intdigest(bytes([i]), seed) | 1)
        combined += hashes[step:]
        hashes = combined
    return hashes


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes, leftmost on ties.

    Identical windows select the same relative position, and adjacent windows usually share a
    minimizer, so about 2 / (width + 1) of the positions cover all windows.
    """
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & index_mask).view(np.int64)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to `width` by combining it with a shifted copy."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
