"""Vectorized word tokenization for batches of texts. Splits on ASCII whitespace only."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from clickmill.llm.hashing import mix
from clickmill.llm.ragged import bounds_of, from_binary, to_binary

# Words hashed per chunk; small enough to fit in the CPU cache.
_CHUNK_WORDS = 2**15

# Words up to this length use vectorized hashing, eight bytes at a time; longer words are hashed
# individually.
_SHORT_WORD_BYTES = 32

# 2^64 divided by the golden ratio, which spreads small integers across all bits.
_GOLDEN = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Word byte offsets (`starts`, `ends`) into `content`, with text `bounds` as word indices."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> "Words":
        """Split binary texts into words, lowercasing ASCII letters if `lower` is set."""
        content, text_bounds = from_binary(texts)
        if lower:
            content = np.frombuffer(content.tobytes().lower(), np.uint8)
        in_word = _word_byte_mask(content)
        continues_word = np.zeros(len(content) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(content, starts, ends, np.searchsorted(starts, text_bounds))

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary(
            self.content[_word_byte_mask(self.content)],
            bounds_of(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.append(self.content, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk_start in range(0, len(hashes), _CHUNK_WORDS):
            chunk = slice(chunk_start, chunk_start + _CHUNK_WORDS)
            starts, ends, chunk_hashes = (
                self.starts[chunk],
                self.ends[chunk],
                hashes[chunk],
            )
            lengths = (ends - starts).view(np.uint64)
            prefixes = uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8))
            chunk_hashes[:] = mix(prefixes ^ (lengths * _GOLDEN))
            pending = np.flatnonzero(lengths > 8)
            for offset in range(8, _SHORT_WORD_BYTES, 8):
                positions = np.minimum(starts[pending] + offset, ends[pending] - 8)
                chunk_hashes[pending] = mix(
                    chunk_hashes[pending] ^ uint64_view[positions]
                )
                pending = pending[lengths[pending] > offset + 8]
            chunk_hashes[pending] = [
                xxh3_64_intdigest(padded[starts[i] : ends[i]]) for i in pending
            ]
        return hashes


def _word_byte_mask(content: np.ndarray) -> np.ndarray:
    return (content != 0x20) & (content - 0x09 > 0x0D - 0x09)
