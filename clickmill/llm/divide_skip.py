"""T-occurrence search over posting lists, used to find similar sets within one task.

DivideSkip and MergeSkip are from Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches" (2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from clickmill.llm.ragged import bounds_of, expand_ranges

# The paper's coefficient for choosing how many posting lists to treat as long.
_MU = 0.0085


def merge_skip(
    lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield `(value, count)`, in order, for each value in at least `threshold` ascending lists."""
    heap = [(values[0], list_id, 0) for list_id, values in enumerate(lists) if values]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # No value below the threshold-th smallest list head can occur in enough lists.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, pos in popped:
            pos = bisect_left(lists[list_id], target, pos)
            if pos < len(lists[list_id]):
                heappush(heap, (lists[list_id][pos], list_id, pos))


class InvertedIndex:
    """Inverted index over sets whose ids are assigned in ascending order of size.

    `tokens` and `offsets` store the sets as a ragged array. Tokens unique to one set may be
    omitted, so `sizes` is passed separately.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._bounds, self._sizes = offsets, sizes
        # Encode each posting as list base + set id, so one sorted array holds all posting lists.
        self._bases = np.unique(tokens, return_inverse=True)[1] * len(sizes)
        self._postings = np.sort(
            self._bases + np.repeat(np.arange(len(sizes)), np.diff(offsets))
        )

    def spanning_links(
        self, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the pairs with Jaccard similarity of at least `threshold`.

        Sets with equal `labels` are treated as already connected. Connected sets are never
        compared, so a group of n near-duplicates yields n - 1 edges.
        """
        labels = labels.copy()
        for query in reversed(range(len(labels))):
            match_id = query
            while match := next(
                self._partners(query, match_id, threshold, labels), None
            ):
                match_id, _ = match
                labels[labels == labels[query]] = labels[match_id]
                yield query, match_id

    def all_links(
        self, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield every pair of similar sets with different `labels`, and its intersection size."""
        for query in range(len(labels)):
            for match_id, overlap in self._partners(query, query, threshold, labels):
                yield query, match_id, overlap

    def _partners(
        self, query: int, after_id: int, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Use DivideSkip to yield `(id, overlap)` of matches past `after_id` with another label."""
        size, (numerator, denominator) = (
            int(self._sizes[query]),
            threshold.as_integer_ratio(),
        )

        def required_overlap(set_id: int) -> int:
            return -(
                -numerator
                * (size + int(self._sizes[set_id]))
                // (numerator + denominator)
            )

        end_id = np.searchsorted(
            self._sizes, size * denominator // numerator, side="right"
        )
        bases = self._bases[self._bounds[query] : self._bounds[query + 1]]
        starts = np.searchsorted(self._postings, bases + after_id, side="right")
        lengths = np.searchsorted(self._postings, bases + end_id) - starts
        min_overlap = required_overlap(after_id)
        if np.count_nonzero(lengths) < min_overlap:
            return
        n_long = min(
            int(min_overlap / (_MU * math.log2(lengths.max()) + 1)), min_overlap - 1
        )
        short_idx, long_idx = np.split(
            np.argsort(lengths, kind="stable"), [len(bases) - n_long]
        )
        set_ids = self._postings[
            expand_ranges(starts[short_idx], lengths[short_idx])
        ] % len(labels)
        has_other_label = labels[set_ids] != labels[query]
        offsets = bounds_of(has_other_label)[bounds_of(lengths[short_idx])].tolist()
        set_ids = set_ids[has_other_label].tolist()
        short_lists = [set_ids[a:b] for a, b in pairwise(offsets)]
        long_bases = bases[long_idx]
        for candidate, overlap in merge_skip(short_lists, min_overlap - n_long):
            n_missing = required_overlap(candidate) - overlap
            if n_missing > n_long:
                continue
            if (n_present := self._count_present(long_bases + candidate)) >= n_missing:
                yield candidate, overlap + n_present

    def _count_present(self, postings: np.ndarray) -> int:
        """Count how many of `postings` exist, probing the long lists by binary search."""
        found = self._postings.take(
            np.searchsorted(self._postings, postings), mode="clip"
        )
        return np.count_nonzero(found == postings)
