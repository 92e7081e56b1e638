"""Remove passages that already occur in an earlier document, using Aho-Corasick automata.

1. Count the minimizers (anchors) of the word windows across the corpus. This prunes most windows.
2. Confirm which remaining windows are duplicated and find the earliest document containing each.
3. Each block requests enough of those phrases to cover its duplicate passages, and the blocks
   containing the earliest documents respond with the phrase text.
4. Each block compiles its phrases into automata and streams all its documents through them.

Hashes are only used to select and route phrases. A word is removed only when an automaton finds an
exact match with an earlier document. The automata are sharded by block, and by size within a
block, so each document is scanned by a bounded number of them regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickmill.llm.blocks import Block, Blocks, Records, frequencies
from clickmill.llm.cargo import BODY, Columns
from clickmill.llm.hashing import bucket, minimizers, mix, window_hashes, window_starts
from clickmill.llm.ragged import (
    distinct,
    merge_spans,
    sequence_indices,
    expand_ranges,
    run_start_mask,
)
from clickmill.llm.words import Words

_NULL_ID = 2**63 - 1

# Whether a block needs a window's text to cover its later occurrences within that block.
_NOT_NEEDED, _NEEDED_IF_REPEATED, _NEEDED = range(3)

# Limit on the total words across all phrases in one automaton. Each word takes about 160 bytes.
_AUTOMATON_WORDS = 500_000

# Words are encoded as two characters to limit fan-out, since a node's children are scanned
# linearly. This is the alphabet size of the first character.
_FIRST_LETTERS = 64


def remove_repeated_phrases(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every `width`-word window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, not the text left after removal. Returns every row with its deduplicated `text`,
    plus `n_words` and `n_removed`. Spacing and line breaks between remaining words are preserved.

    Duplicates within a document, or between rows with the same id, are kept. Null ids sort last.
    Null and empty texts have no words and are unchanged; long texts are not truncated. Other
    columns pass through unless they share a name with an output column. Empty input returns an
    empty DataFrame.
    """
    if width < 1:
        raise ValueError("a phrase has at least one word")
    blocks = Blocks.deal(docs)
    anchor_counts = blocks.tally("anchor_count", partial(_anchor_keys, width))
    windows = blocks.send(
        partial(_emit_candidate_windows, width),
        {"window": np.uint64, "doc_id": np.int64, "place": np.int32, "need": np.uint8},
        anchor_counts,
    )
    sources = blocks.relay(
        _locate_first_occurrences,
        {"source": np.int64, "place": np.int32, "need": bool},
        windows,
    )
    requests = blocks.relay(
        partial(_request_phrases, width), {"place": np.int32}, sources
    )
    responses = blocks.send(
        partial(_serve_phrase_requests, width), {"quotes": np.uint8}, requests
    )
    added_schema = f"{BODY} binary, n_words long, n_removed long"
    return blocks.finish(partial(_remove_phrases, width), added_schema, responses)


def _anchors(
    words: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' minimizer hashes and the number of consecutive windows sharing each."""
    anchor_width = width // 2 + 1
    hashes = window_hashes(words, anchor_width)
    positions = minimizers(hashes, width - anchor_width + 1)[starts]
    run_starts = np.flatnonzero(run_start_mask(positions))
    return mix(hashes[positions[run_starts]]), np.diff(
        run_starts, append=len(positions)
    )


def _anchor_keys(width: int, block: Block, _: Records) -> np.ndarray:
    words = Words.of(block.rows[BODY])
    return _anchors(words.hashes(), window_starts(words.bounds, width), width)[0]


def _emit_candidate_windows(width: int, block: Block, received: Records) -> Records:
    """Emit the block's first occurrence of each distinct window whose anchor is not unique."""
    words = Words.of(block.rows[BODY])
    hashes = words.hashes()
    starts = window_starts(words.bounds, width)
    anchors, n_windows = _anchors(hashes, starts, width)
    positions = starts[
        np.repeat(frequencies(block, anchors, received["anchor_count"]) > 1, n_windows)
    ]
    doc_ids = block.ids(_NULL_ID)[sequence_indices(words.bounds, positions)]
    windows = window_hashes(hashes, width)[positions]
    _, unique_idx, inverse = np.unique(windows, return_index=True, return_inverse=True)
    first_idx = unique_idx[inverse]
    need_levels = np.full(len(positions), _NOT_NEEDED)
    is_later = doc_ids > doc_ids[first_idx]
    need_levels[first_idx[(positions > positions[first_idx]) & ~is_later]] = (
        _NEEDED_IF_REPEATED
    )
    need_levels[
        first_idx[is_later][_covering_window_mask(positions[is_later], width)]
    ] = _NEEDED
    unique_idx.sort()
    # Partition by a second hash, so the 64-bit window hash only has to be unique within a shard.
    return {
        "to": bucket(
            window_hashes(hashes, width, seed=1)[positions[unique_idx]], block.n_blocks
        ),
        "window": windows[unique_idx],
        "doc_id": doc_ids[unique_idx],
        "place": positions[unique_idx],
        "need": need_levels[unique_idx],
    }


def _covering_window_mask(positions: np.ndarray, width: int) -> np.ndarray:
    """Select windows that cover each consecutive run: every `width`-th one, plus the last."""
    is_run_start = run_start_mask(positions - np.arange(len(positions)))
    offsets = positions - positions[is_run_start][np.cumsum(is_run_start) - 1]
    return (offsets % width == 0) | np.roll(is_run_start, -1)


def _locate_first_occurrences(received: Records) -> Records:
    """Send the block and position of each window's first occurrence to the blocks with duplicates.

    `place` is the sender's reported position if that occurrence is itself a duplicate, else -1.
    """
    order = np.lexsort((received["doc_id"], received["window"]))
    is_earliest = run_start_mask(received["window"][order])
    earliest_idx = np.empty_like(order)
    earliest_idx[order] = order[is_earliest][np.cumsum(is_earliest) - 1]
    is_later = received["doc_id"] > received["doc_id"][earliest_idx]
    reply_idx = np.flatnonzero(is_later | (received["need"] == _NEEDED))
    addresses = received["sender"].astype(np.int64) << 32 | received["place"]
    return {
        "to": received["sender"][reply_idx],
        "source": addresses[earliest_idx[reply_idx]],
        "place": np.where(is_later, received["place"], -1)[reply_idx],
        "need": received["need"][reply_idx] != _NOT_NEEDED,
    }


def _request_phrases(width: int, received: Records) -> Records:
    """Request the phrases that cover this block's duplicates from their source blocks."""
    duplicate_idx = np.flatnonzero(received["place"] >= 0)
    duplicate_idx = duplicate_idx[np.argsort(received["place"][duplicate_idx])]
    covering_idx = duplicate_idx[
        _covering_window_mask(received["place"][duplicate_idx], width)
    ]
    addresses = distinct(
        received["source"][np.append(covering_idx, np.flatnonzero(received["need"]))]
    )
    return {"to": addresses >> 32, "place": addresses & 2**32 - 1}


def _serve_phrase_requests(width: int, block: Block, received: Records) -> Records:
    """Respond to each request with the phrase, prefixed by its document id as an extra word."""
    words = Words.of(block.rows[BODY])
    positions = received["place"]
    doc_ids = block.ids(_NULL_ID)[sequence_indices(words.bounds, positions)]
    content = words.content.data
    spans = np.column_stack(
        [doc_ids, words.starts[positions], words.ends[positions + width - 1]]
    )
    payloads = [
        b"%d %s " % (doc_id, content[start:end])
        for doc_id, start, end in spans.tolist()
    ]
    return {
        "to": np.repeat(received["sender"], [*map(len, payloads)]),
        "quotes": np.frombuffer(b"".join(payloads), np.uint8),
    }


def _remove_phrases(width: int, block: Block, received: Records) -> Columns:
    words = Words.of(block.rows[BODY])
    doc_ids = block.ids(_NULL_ID)
    # Pad each document by one position so that spans in adjacent documents are not merged.
    matches = [np.empty(0, np.int64)]
    padded_bounds = words.bounds + np.arange(len(words.bounds))
    for positions, source_ids in _find_occurrences(
        words.spelled(), received["quotes"], width
    ):
        rows = sequence_indices(words.bounds, positions)
        is_duplicate = (source_ids < doc_ids[rows]) & (
            positions + width <= words.bounds[rows + 1]
        )
        matches.append((positions + rows)[is_duplicate])
    starts = np.concatenate(matches)
    starts, ends = merge_spans(starts, starts + width)
    texts = block.texts()
    n_removed = np.zeros(len(doc_ids), np.int64)
    offset = 0
    for row, (low, high) in enumerate(
        pairwise(np.searchsorted(starts, padded_bounds).tolist())
    ):
        text = texts[row]
        doc_slice = slice(*words.bounds[row : row + 2])
        if low < high:
            runs = (
                np.column_stack([starts[low:high], ends[low:high]]) - padded_bounds[row]
            )
            texts[row] = _remove_word_runs(
                text,
                words.starts[doc_slice] - offset,
                words.ends[doc_slice] - offset,
                runs,
            )
            n_removed[row] = np.diff(runs).sum()
        offset += len(text)
    return {BODY: texts, "n_words": np.diff(words.bounds), "n_removed": n_removed}


def _find_occurrences(
    words: pa.Array, quotes: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per automaton, the start positions of phrase matches and their source document ids."""
    payload_words = Words.of(pa.array([quotes.tobytes()])).spelled()
    shard_size = max(_AUTOMATON_WORDS // width, 1) * (width + 1)
    for offset in range(0, len(payload_words), shard_size):
        shard = payload_words[offset : offset + shard_size]
        source_ids = np.array([*map(int, shard[:: width + 1].to_pylist())])
        phrases = shard.filter(
            np.arange(len(shard)) % (width + 1) > 0
        ).dictionary_encode()
        patterns = _encode_word_ids(phrases.indices.to_numpy())
        pattern_length = 2 * width
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in range(len(source_ids)):
            automaton.add_word(
                patterns[i * pattern_length : (i + 1) * pattern_length], i
            )
        automaton.make_automaton()

        # Out-of-vocabulary words reset the automaton, so skip runs between them too short to match.
        word_ids = np.append(
            pc.index_in(words, phrases.dictionary).fill_null(-1), np.int32(-1)
        )
        resets = np.flatnonzero(word_ids < 0)
        run_lengths = np.diff(resets, prepend=-1)
        can_match = run_lengths > width
        scan_idx = expand_ranges(
            (resets - run_lengths + 1)[can_match], run_lengths[can_match]
        )
        matches = np.fromiter(
            chain.from_iterable(automaton.iter(_encode_word_ids(word_ids[scan_idx]))),
            int,
        )
        yield scan_idx[matches[::2] // 2] - width + 1, source_ids[matches[1::2]]


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id (-1 or greater) as two characters from disjoint alphabets."""
    second, first = np.divmod(word_ids + 1, _FIRST_LETTERS)
    code_points = np.column_stack([first + 1, second + 1 + _FIRST_LETTERS])
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _remove_word_runs(
    text: bytes, starts: np.ndarray, ends: np.ndarray, runs: np.ndarray
) -> bytes:
    """Remove runs of words, keeping whichever adjacent separator has more line breaks."""
    parts, cursor = [], 0
    for start, end in runs.tolist():
        if start > 0:
            parts.append(text[cursor : ends[start - 1]])
        cursor = starts[end] if end < len(starts) else len(text)
        if start > 0 and end < len(starts):
            separators = (
                text[ends[start - 1] : starts[start]],
                text[ends[end - 1] : cursor],
            )
            parts.append(max(separators, key=lambda sep: sep.count(b"\n")))
    return b"".join([*parts, text[cursor:]])
