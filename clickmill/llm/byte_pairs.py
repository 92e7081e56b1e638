"""Byte-level BPE for a batch of texts: pre-tokenization, pair merging, and decoding."""

import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa

from clickmill.llm.ragged import (
    bounds_of,
    from_binary,
    expand_ranges,
    run_start_mask,
    to_binary,
)

TOKEN = np.dtype("<u4")

# Character classes that determine word boundaries during pre-tokenization.
OTHER, LETTER, NUMBER, SPACE = range(4)

# English contraction suffixes. Each forms a single word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Scanning for the minimum rank is quadratic, so words longer than this many bytes use a heap.
_SHORT_WORD_BYTES = 96


class Codec:
    """BPE encoder and decoder backed by the vocabulary arrays that `bpe.Tokenizer` loads."""

    def __init__(self, tables: Mapping[str, Any]) -> None:
        self._classes = tables["classes"]
        self._special = tables["special"]
        self._byte_ids = tables["byte_ids"]
        self._merged = tables["merged"]
        self._pairs = pd.Index(tables["pairs"])
        self._no_merge = len(self._pairs)
        self._spellings = pa.array([*tables["spellings"], b""], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Each distinct word is merged once."""
        data, offsets = from_binary(texts)
        word_offsets = self._word_bounds(data, offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            self._merge(words.dictionary).take(words.indices), TOKEN
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids into texts. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        data, token_offsets = from_binary(token_bytes)
        texts = to_binary(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenize the texts and return the word offsets.

        A word is a contraction, a run of one character class with an optional leading space, or
        whitespace. A special token is a separate word and acts as a text boundary on both sides.
        """
        classes = self._byte_classes(data)
        starts, lengths = self._special_tokens(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[starts] = is_boundary[starts + lengths] = (
            True
        )
        is_start = np.append(run_start_mask(classes), True)
        # Split off the last character of a whitespace run. An ASCII space prefixes the next word.
        last_spaces = np.flatnonzero(
            (classes == SPACE) & is_start[1:] & ~is_boundary[1:]
        )
        is_start[last_spaces[data[last_spaces] == 0x20] + 1] = False
        for _ in range(2):
            last_spaces -= data[last_spaces] & 0xC0 == 0x80
        is_start[last_spaces] = True
        is_start |= is_boundary
        apostrophes = np.flatnonzero((data == 0x27) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + i]]
                matches = matches[data[matches + i] == letter]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        is_start[expand_ranges(starts + 1, lengths - 1)] = False
        return np.flatnonzero(is_start)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""
        classes = np.append(self._classes[:128], np.full(128, OTHER, np.uint8)).take(
            data
        )
        lead_indices = np.flatnonzero(data >= 0xC0)
        widths = (
            2 + (data[lead_indices] >= 0xE0).astype(int) + (data[lead_indices] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_indices[
                (widths == width) & (lead_indices + width <= len(data))
            ]
            code_points = data[starts].astype(np.int32) & 0x7F >> width
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            for offset in range(width):
                classes[starts + offset] = self._classes.take(code_points, mode="clip")
        return classes

    def _special_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets and lengths of the special tokens in the texts."""
        spans = []
        if self._special:
            longest_first = sorted(self._special, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                matches = pattern.finditer(data.data, start, end)
                spans += [
                    (match.start(), match.end() - match.start()) for match in matches
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return each word's token ids packed as binary."""
        data, offsets = from_binary(words)
        # Write tokens in place at the start of each word, which never has more tokens than bytes.
        ids = self._byte_ids.take(data)
        starts = offsets[:-1]
        counts = np.diff(offsets)
        for token_bytes, token_id in self._special.items():
            if (word := words.index(token_bytes).as_py()) >= 0:
                ids[starts[word]], counts[word] = token_id, 1
        lengths = counts.copy()
        for finished, tokens in self._merge_short(ids, starts, lengths):
            counts[finished] = tokens.shape[1]
            ids[starts[finished, None] + np.arange(tokens.shape[1])] = tokens
        for word in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            tokens = self._merge_long(ids[starts[word] : offsets[word + 1]])
            ids[starts[word] : starts[word] + len(tokens)], counts[word] = tokens, len(
                tokens
            )
        return to_binary(
            ids[expand_ranges(starts, counts)].astype(TOKEN), bounds_of(counts)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `_no_merge` if it has no merge rule."""
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, self._no_merge, ranks)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and fully merged tokens of short words, by descending token count.

        Each word is one row of `tokens` and one row of `ranks`, which holds the merge rank of each
        adjacent pair. Each iteration merges the minimum-rank pair in every row and recomputes the
        two neighbouring ranks. All rows are then one token shorter, and the words of that byte
        length are added to the batch.
        """
        max_len = int(lengths.max(initial=1, where=lengths <= _SHORT_WORD_BYTES))
        words = np.empty(0, np.int64)
        tokens = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.int32)
        for width in range(max_len, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            unmerged = ids[starts[new_words, None] + np.arange(width)]
            words = np.append(words, new_words)
            tokens = np.vstack([tokens, unmerged])
            ranks = np.vstack([ranks, self._ranks(unmerged[:, :-1], unmerged[:, 1:])])

            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(words)), pos]
            can_merge = min_rank < self._no_merge
            yield words[~can_merge], tokens[~can_merge]

            keep_mask = (np.arange(width) != pos[:, None]) & can_merge[:, None]
            words = words[can_merge]
            pos = pos[can_merge]
            merged = self._merged[min_rank[can_merge]]
            tokens = tokens[keep_mask].reshape(len(words), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(words), width - 2)
            tokens[np.arange(len(words)), pos] = merged
            for pair_pos in (pos - 1, pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                cols = pair_pos[rows]
                ranks[rows, cols] = self._ranks(
                    tokens[rows, cols], tokens[rows, cols + 1]
                )
        yield words, tokens

    def _merge_long(self, ids: np.ndarray) -> list[int]:
        """Apply BPE merges to one long word, using a min-heap over a linked list of tokens."""
        tokens, end = ids.tolist(), len(ids)
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), self._no_merge]
        prev_pos = [*range(-1, end)]
        next_pos = [*range(1, end + 1)]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank < self._no_merge]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self._merged[rank]),
                None,
                self._no_merge,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if prev_pos[pos] >= 0 else (pos,):
                pair = (
                    tokens[left] << 32 | tokens[next_pos[left]]
                    if next_pos[left] < end
                    else -1
                )
                ranks[left] = (
                    self._pairs.get_loc(pair) if pair in self._pairs else self._no_merge
                )
                if ranks[left] < self._no_merge:
                    heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]
