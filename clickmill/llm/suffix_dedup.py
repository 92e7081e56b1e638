"""Exact substring deduplication using a sharded, sparse, enhanced suffix array.

Each minimum-length window selects a content-defined *anchor* (its minimizer), so identical windows
select the same anchor. The windows that share an anchor form its *context*. Contexts with a
recurring anchor are shuffled to that anchor's shard, which sorts the suffixes starting at the
anchors and traverses their longest common prefix (LCP) intervals with a stack. Suffixes in an
interval that also diverge to the left form a maximal repeat group with all of its occurrences.

A hot anchor, with too many distinct contexts for one task (e.g. at the edge of a common passage),
is replaced by longer anchors and finally by the full window, whose contexts are all identical.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from clickmill.llm.blocks import Block, Blocks, ShuffleMessages, Records, frequencies
from clickmill.llm.cargo import BODY, ORIGIN, Columns
from clickmill.llm.hashing import bucket, minimizers, mix, window_hashes
from clickmill.llm.ragged import (
    bounds_of,
    from_binary,
    merge_spans,
    sequence_indices,
    run_start_mask,
)

# Anchor widths to try before falling back to the full window.
_ANCHOR_BYTES = (32, 128)

# An anchor is hot if it has this many contexts beyond those a single string can account for.
_CROWD = 512

# Bytes hashed per chunk; small enough to fit in the CPU cache.
_CHUNK_BYTES = 2**15

_REPEAT_FIELDS = {"context": np.int32, "before": np.int32, "after": np.int32}


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a window of `min_bytes` UTF-8 bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are found in the original input and never cross document boundaries. Returns every row
    with `n_bytes`, `removed_spans` (the maximal removed spans, as half-open byte ranges),
    `n_removed`, `kept_bytes`, and those bytes decoded as `text`, with U+FFFD replacing partially
    removed characters.

    IDs are not used and may be null or duplicated; duplicate rows count as repeats of each other.
    Null text becomes empty, and long texts are not truncated. Other columns pass through unless
    they share a name with an output column. Empty input yields an empty result.
    """
    blocks = Blocks.deal(docs)
    added_schema = (
        "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>,"
        " kept_bytes binary"
    )
    deduped_df = blocks.finish(
        partial(_remove_repeats, min_bytes),
        added_schema,
        *_find_repeats(blocks, min_bytes, _merged_extents),
    )
    return deduped_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def repeat_groups(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return one row per repeat occurrence, with `group_id`, and `start` and `length` in bytes.

    A group lists all occurrences of one substring of at least `min_bytes` bytes. It is maximal
    within its anchor's contexts, which are shorter than twice that length, so a longer repeat is
    reported as a chain of overlapping groups, which `whole_repeats` merges. Together the groups
    cover exactly the bytes that `remove_repeated_spans` removes, and edge cases are handled the
    same way. Rows retain all of their document's columns except the text.
    """
    blocks = Blocks.deal(docs)
    added_schema = "group_id string, start long, length long"
    return blocks.finish(
        partial(_list_repeats, min_bytes),
        added_schema,
        *_find_repeats(blocks, min_bytes, _all_extents),
    )


class _Repeat(NamedTuple):
    """Contexts that match on `before` bytes preceding the anchor and `after` bytes from it on."""

    members: list[int]
    before: int
    after: int


Extents = dict[int, list[tuple[int, int]]]


def _find_repeats(
    blocks: Blocks, min_bytes: int, gather: Callable[[Iterator[_Repeat]], Extents]
) -> list[ShuffleMessages]:
    """Return each block's repeats and the anchor counts it needs to rebuild its contexts."""
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    counts: list[ShuffleMessages] = []
    for width in _anchor_widths(min_bytes):
        counts.append(
            blocks.tally(
                f"count{width}", partial(_pending_anchor_keys, min_bytes), *counts
            )
        )
    fields = {**_REPEAT_FIELDS, "copies": np.uint8, "bytes": f"V{2 * min_bytes}"}
    contexts = blocks.send(partial(_emit_contexts, min_bytes), fields, *counts)
    return [
        blocks.relay(
            partial(_find_shard_repeats, min_bytes, gather), _REPEAT_FIELDS, contexts
        ),
        *counts,
    ]


def _anchor_widths(min_bytes: int) -> list[int]:
    return [*(width for width in _ANCHOR_BYTES if width < min_bytes), min_bytes]


class _Contexts(NamedTuple):
    """Byte ranges of a block's text, each with the position and hash of its anchor."""

    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Contexts":
        return _Contexts(*(column[indexer] for column in self))

    def digests(self, text: np.ndarray) -> np.ndarray:
        """Hash each context to identify the distinct contexts within a block."""
        view = memoryview(text)
        spans = zip(memoryview(self.starts), memoryview(self.ends))
        return (
            np.fromiter((xxh3_64_intdigest(view[a:b]) for a, b in spans), np.uint64)
            + self.keys
        )


def _build_anchor_contexts(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_bytes: int, width: int
) -> _Contexts:
    """Group the windows in the given ranges of `text` by their `width`-byte anchor."""
    concatenated = np.concatenate(
        [text[:0], *(text[a:b] for a, b in zip(starts, ends))]
    )
    byte_hashes = mix(np.arange(1, 257, dtype=np.uint64))
    chunk_results = [(starts[:0], starts[:0], byte_hashes[:0])]
    for offset in range(0, len(concatenated) - min_bytes + 1, _CHUNK_BYTES):
        chunk = concatenated[offset : offset + _CHUNK_BYTES + min_bytes - 1]
        hashes = window_hashes(byte_hashes.take(chunk), width)
        positions = minimizers(hashes, min_bytes - width + 1)
        ctx_starts = np.flatnonzero(run_start_mask(positions))
        chunk_results.append(
            (
                offset + ctx_starts,
                offset + positions[ctx_starts],
                hashes[positions[ctx_starts]],
            )
        )
    ctx_starts, anchors, keys = map(np.concatenate, zip(*chunk_results))
    is_new = run_start_mask(anchors)
    ctx_starts = ctx_starts[is_new]
    anchors = anchors[is_new]
    keys = keys[is_new]
    ctx_ends = np.append(ctx_starts + min_bytes - 1, len(concatenated))[1:]
    # Map back to offsets in `text`, dropping windows that cross a range boundary.
    bounds = bounds_of(ends - starts)
    range_indices = sequence_indices(bounds, anchors)
    shift = starts[range_indices] - bounds[range_indices]
    ctx_starts = np.maximum(ctx_starts + shift, starts[range_indices])
    ctx_ends = np.minimum(ctx_ends + shift, ends[range_indices])
    return _Contexts(ctx_starts, anchors + shift, ctx_ends, mix(keys)).take(
        ctx_ends - ctx_starts >= min_bytes
    )


class _Layout:
    """A block's text and its contexts, as determined by the anchor counts received so far."""

    def __init__(self, min_bytes: int, block: Block, received: Records) -> None:
        self.text, self.bounds = from_binary(block.rows[BODY])
        self._recurring: list[_Contexts] = []
        starts, ends = self.bounds[:-1], self.bounds[1:]
        for width in _anchor_widths(min_bytes):
            self.latest = _build_anchor_contexts(
                self.text, starts, ends, min_bytes, width
            )
            if f"count{width}" not in received:
                break
            counts = frequencies(block, self.latest.keys, received[f"count{width}"])
            is_hot = (counts > _CROWD + 2 * block.n_blocks) & (width < min_bytes)
            self._recurring.append(self.latest.take((counts > 1) & ~is_hot))
            starts = self.latest.starts[is_hot]
            ends = self.latest.ends[is_hot]

    def recurring(self) -> tuple[_Contexts, np.ndarray]:
        """Return the contexts with recurring anchors and their IDs; duplicates share an ID."""
        contexts = _Contexts(*map(np.concatenate, zip(*self._recurring)))
        return contexts, np.unique(contexts.digests(self.text), return_inverse=True)[1]


def _pending_anchor_keys(min_bytes: int, block: Block, received: Records) -> np.ndarray:
    """Return the next anchor keys to count: one per distinct context, two if duplicated locally."""
    layout = _Layout(min_bytes, block, received)
    digests = layout.latest.digests(layout.text)
    _, first_indices, counts = np.unique(digests, return_index=True, return_counts=True)
    return np.repeat(layout.latest.keys[first_indices], np.minimum(counts, 2))


def _emit_contexts(min_bytes: int, block: Block, received: Records) -> Records:
    """Send each distinct context of a recurring anchor to that anchor's shard."""
    layout = _Layout(min_bytes, block, received)
    contexts, context_ids = layout.recurring()
    context_ids, first_indices, counts = np.unique(
        context_ids, return_index=True, return_counts=True
    )
    starts, anchors, ends, keys = contexts.take(first_indices)
    padded = np.zeros((len(context_ids), 2 * min_bytes), np.uint8)
    for row, start, end in zip(padded, starts.tolist(), ends.tolist()):
        row[: end - start] = layout.text[start:end]
    return {
        "to": bucket(keys, block.n_blocks),
        "context": context_ids,
        "before": anchors - starts,
        "after": ends - anchors,
        "copies": np.minimum(counts, 2),
        "bytes": padded.view(f"V{2 * min_bytes}").ravel(),
    }


def _find_shard_repeats(
    min_bytes: int, gather: Callable[[Iterator[_Repeat]], Extents], received: Records
) -> Records:
    """Find the repeats among a shard's contexts and send them back to their source blocks."""
    context_ids: dict[tuple[bytes, bytes], int] = {}
    ids_by_row, counts = [], Counter()
    columns = (received[name].tolist() for name in ("before", "after", "copies"))
    for content, before, after, count in zip(map(bytes, received["bytes"]), *columns):
        context = content[before : before + after], content[:before][::-1]
        ids_by_row.append(context_ids.setdefault(context, len(context_ids)))
        counts[ids_by_row[-1]] += count
    entries = [(*context, context_id) for context, context_id in context_ids.items()]
    suffix_array = sorted(
        entries + [entry for entry in entries if counts[entry[-1]] > 1]
    )
    extents = gather(maximal_repeats(suffix_array, min_bytes))
    matches = [
        (row, *extent)
        for row, context_id in enumerate(ids_by_row)
        for extent in extents.get(context_id, ())
    ]
    row_indices, before, after = np.array(matches, np.int64).reshape(-1, 3).T
    routing = {
        "to": received["sender"][row_indices],
        "context": received["context"][row_indices],
    }
    return {**routing, "before": before, "after": after}


def maximal_repeats(
    suffix_array: Sequence[tuple[bytes, bytes, int]], min_bytes: int
) -> Iterator[_Repeat]:
    """Yield repeat groups of at least `min_bytes` that cannot be extended in either direction.

    Entries are (suffix, reversed preceding bytes, context ID), sorted in ascending order.
    """
    right_lcps = _lcp_lengths([suffix for suffix, _, _ in suffix_array])
    for after, start, end in _lcp_intervals(right_lcps, _anchor_widths(min_bytes)[0]):
        # The interval's suffixes diverge after `after` bytes. Once they are sorted by their
        # preceding bytes, each LCP interval in that order is a set that is left-maximal.
        members = sorted(suffix_array[start:end], key=lambda entry: entry[1])
        left_lcps = _lcp_lengths([preceding for _, preceding, _ in members])
        for before, low, high in _lcp_intervals(left_lcps, max(min_bytes - after, 0)):
            next_bytes = {
                suffix[after : after + 1] for suffix, _, _ in members[low:high]
            }
            if len(next_bytes) > 1 or b"" in next_bytes:
                yield _Repeat(
                    [context_id for _, _, context_id in members[low:high]],
                    before,
                    after,
                )


def _lcp_lengths(sorted_strings: Sequence[bytes]) -> Iterator[int]:
    """Yield the LCP length of each pair of adjacent strings."""
    for left, right in pairwise(sorted_strings):
        length = min(len(left), len(right))
        diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
        yield length - (diff_bits.bit_length() + 7) // 8


def _lcp_intervals(
    lcp_lengths: Iterator[int], min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (depth, start, end) for each node of the LCP interval tree, in post-order."""
    stack: list[tuple[int, int]] = []
    for index, depth in enumerate([*lcp_lengths, -1]):
        start = index
        while stack and stack[-1][0] > depth:
            node_depth, start = stack.pop()
            yield node_depth, start, index + 1
        if depth >= min_depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, start))


def _all_extents(repeats: Iterator[_Repeat]) -> Extents:
    extents = defaultdict(list)
    for members, before, after in repeats:
        for member in set(members):
            extents[member].append((before, after))
    return extents


def _merged_extents(repeats: Iterator[_Repeat]) -> Extents:
    """Merge each context's repeats. All contain its anchor, so their union is a single range."""
    max_before, max_after = {}, {}
    for members, before, after in repeats:
        for member in members:
            if before > max_before.get(member, -1):
                max_before[member] = before
            if after > max_after.get(member, -1):
                max_after[member] = after
    return {
        member: [(before, max_after[member])] for member, before in max_before.items()
    }


def _find_occurrences(
    layout: _Layout, received: Records
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each repeat's document index and start/end block offsets in all identical contexts."""
    contexts, context_ids = layout.recurring()
    repeats = pa.table(
        {name: received[name].astype(np.int64) for name in _REPEAT_FIELDS}
    )
    anchor_positions = pa.table({"context": context_ids, "anchor": contexts.anchors})
    matches = anchor_positions.join(
        repeats, "context", join_type="inner", use_threads=False
    )
    anchors, before, after = (
        matches[name].to_numpy() for name in ("anchor", "before", "after")
    )
    return sequence_indices(layout.bounds, anchors), anchors - before, anchors + after


def _list_repeats(min_bytes: int, block: Block, received: Records) -> Columns:
    layout = _Layout(min_bytes, block, received)
    doc_indices, starts, ends = _find_occurrences(layout, received)
    return {
        ORIGIN: doc_indices,
        "group_id": [
            xxh3_128_hexdigest(layout.text[a:b]) for a, b in zip(starts, ends)
        ],
        "start": starts - layout.bounds[doc_indices],
        "length": ends - starts,
    }


def _remove_repeats(min_bytes: int, block: Block, received: Records) -> Columns:
    layout = _Layout(min_bytes, block, received)
    doc_indices, starts, ends = _find_occurrences(layout, received)
    # Pad each document by one position so that spans in adjacent documents are not merged.
    padded_bounds = layout.bounds + np.arange(len(layout.bounds))
    starts, ends = merge_spans(starts + doc_indices, ends + doc_indices)
    span_bounds = np.searchsorted(starts, padded_bounds)
    doc_starts = np.repeat(padded_bounds[:-1], np.diff(span_bounds))
    starts, ends = starts - doc_starts, ends - doc_starts
    kept_bytes = [
        b"".join(
            text[a:b] for a, b in zip([0, *ends[low:high]], [*starts[low:high], None])
        )
        for text, (low, high) in zip(block.texts(), pairwise(span_bounds))
    ]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "n_bytes": np.diff(layout.bounds),
        "n_removed": np.diff(layout.bounds) - [*map(len, kept_bytes)],
        "removed_spans": pa.ListArray.from_arrays(span_bounds, spans),
        "kept_bytes": kept_bytes,
    }
