"""A minimal perfect hash function for 128-bit keys, using about three bits per key.

Implements the BBHash construction from Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable
minimal perfect hashing for massive key sets" (2017). Each level is a bitmap with a bit set for
every key that hashes without a collision; colliding keys fall through to the next level. A key's
slot is the rank of its set bit.
"""

from typing import NamedTuple

import numpy as np

from clickmill.llm.hashing import bucket, mix
from clickmill.llm.ragged import bounds_of

_BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash(NamedTuple):
    """The bitmaps of all levels as 64-bit words, and the number of words in each level."""

    words: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys, given as their high and low 64 bits."""
        bitmaps = []
        while len(high):
            n_words = len(high) * _BITS_PER_KEY_AND_LEVEL // 64 + 1
            positions = _positions(high, low, len(bitmaps), n_words)
            is_singleton = np.bincount(positions, minlength=64 * n_words) == 1
            bitmaps.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            has_collision = ~is_singleton[positions]
            if has_collision.all() and len(set(zip(high, low))) < len(high):
                raise ValueError("the keys of a perfect hash must be distinct")
            high = high[has_collision]
            low = low[has_collision]
        words = np.concatenate([np.empty(0, np.uint64), *bitmaps])
        return cls(words, np.array([*map(len, bitmaps)], np.int64))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Map the n known keys to unique slots in [0, n). Unknown keys get any such slot, or -1."""
        word_ranks = bounds_of(np.bitwise_count(self.words))
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (offset, n_words) in enumerate(
            zip(bounds_of(self.levels), self.levels)
        ):
            positions = _positions(high[pending], low[pending], level, n_words)
            word_idx = offset + (positions >> 6)
            words = self.words[word_idx]
            bits = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = words & bits != 0
            ranks = word_ranks[word_idx] + np.bitwise_count(words & (bits - 1))
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _positions(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    return bucket(mix(mix(high + level) ^ low), 64 * n_words)
