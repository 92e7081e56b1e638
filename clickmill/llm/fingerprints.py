"""Document fingerprints using one-permutation MinHash, built from native column expressions.

Each shingle is hashed once. The high bits select a bin and each bin keeps its minimum hash. An
empty bin is filled from the first non-empty bin in its own random probe sequence, which is the same
for all documents (Shrivastava, "Optimal densification for fast and accurate minwise hashing",
2017). Only the low bits of each bin are stored, and `likeness` corrects for the resulting
collisions (Li and König, "b-bit minwise hashing", 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.arrays import let

# Number of probes per empty bin. If all miss, fall back to ranking the few non-empty bins.
_DRAWS = 8

_WORD_BITS = 32


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of `n_bins` * `bits` bits from lowercase shingles of `width` words.

    Fingerprints are comparable only if they were computed with the same settings.
    """

    width: int = 5
    n_bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.width < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "shingles need a word or more, and bins 1, 2, 4, 8 or 16 bits"
            )
        if self.n_bins < _WORD_BITS or self.n_bins.bit_count() != 1:
            raise ValueError(
                f"the number of bins must be a power of two from {_WORD_BITS} on"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a hex string.

        A text with fewer than `width` words is treated as a single shingle. Null, empty and blank
        texts therefore share one fingerprint, which is dissimilar to all others.
        """
        return let(let(self._minima(self._shingles(text)), self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity in [0, 1] from two fingerprints; null if either is null."""
        digits = _WORD_BITS // 4
        low_bit_mask = sum(1 << bit for bit in range(0, _WORD_BITS, self.bits))

        def count_mismatches(pair: Column) -> Column:
            def add_word_mismatches(acc: Column, word_idx: Column) -> Column:
                a, b = (
                    F.substring(pair[side], word_idx * digits + 1, digits)
                    for side in (0, 1)
                )
                diff = (
                    F.conv(a, 16, 10)
                    .cast("long")
                    .bitwiseXOR(F.conv(b, 16, 10).cast("long"))
                )
                return acc + let(diff, count_nonzero_bins)

            return F.aggregate(self._word_numbers(), F.lit(0), add_word_mismatches)

        def count_nonzero_bins(diff: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR, [F.shiftright(diff, n) for n in range(self.bits)]
            )
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        # Bins with different minima still collide with probability 2 ** -bits.
        mismatches_if_disjoint = self.n_bins * (1 - 2.0**-self.bits)
        estimate = (
            1 - let(F.array(left, right), count_mismatches) / mismatches_if_disjoint
        )
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingles(self, text: Column) -> Column:
        """Return the text's shingle hashes in ascending order. The array is never empty."""
        normalized = F.lower(F.coalesce(text, F.lit("")))
        for whitespace in "\t\n\v\f\r":
            normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))

        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - self.width + 1, F.lit(1))
            )
            return F.transform(
                starts,
                lambda pos: F.xxhash64(
                    F.lit(self.seed), F.slice(words, pos, self.width)
                ),
            )

        return F.sort_array(
            let(F.array_remove(F.split(normalized, " "), ""), hash_shingles)
        )

    def _bin(self, value: Column) -> Column:
        """Map a hash to its zero-based bin index, which is monotonic in the hash."""
        return (
            F.shiftright(value, 65 - self.n_bins.bit_length()).cast("int")
            + self.n_bins // 2
        )

    def _minima(self, sorted_hashes: Column) -> Column:
        """Return the minimum hash of each non-empty bin, in ascending order."""

        def keep_first_per_bin(hashes: Column) -> Column:
            def is_first_in_bin(value: Column, i: Column) -> Column:
                return ~self._bin(value).eqNullSafe(self._bin(F.get(hashes, i - 1)))

            return F.filter(hashes, is_first_in_bin)

        return let(sorted_hashes, keep_first_per_bin)

    def _densify(self, minima: Column) -> Column:
        """Return one value per bin, filling empty bins from non-empty ones."""

        def pad_empty_bins(value: Column, i: Column) -> Column:
            prev_bin = F.coalesce(self._bin(F.get(minima, i - 1)), F.lit(-1))
            padding = F.array_repeat(
                F.lit(None).cast("long"), self._bin(value) - prev_bin - 1
            )
            return F.concat(padding, F.array(value))

        def fill_empty_bins(bins: Column) -> Column:
            def get_bin_value(bin_id: Column) -> Column:
                probes = [
                    F.get(bins, self._bin(F.xxhash64(bin_id, F.lit(-attempt))))
                    for attempt in range(1, _DRAWS + 1)
                ]
                ranks = F.transform(
                    minima, lambda value: F.xxhash64(bin_id, self._bin(value))
                )
                argmin = let(
                    ranks,
                    lambda arr: F.array_position(arr, F.array_min(arr)).cast("int"),
                )
                # Rehash so that bins filled from the same source do not all collide together.
                fill_value = F.xxhash64(
                    F.coalesce(*probes, F.get(minima, argmin - 1)), bin_id
                )
                return F.coalesce(F.get(bins, bin_id), fill_value)

            return F.transform(
                F.sequence(F.lit(0), F.lit(self.n_bins - 1)), get_bin_value
            )

        return let(F.flatten(F.transform(minima, pad_empty_bins)), fill_empty_bins)

    def _pack(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def pack_word(word_idx: Column) -> Column:
            packed = F.aggregate(
                F.slice(values, word_idx * bins_per_word + 1, bins_per_word),
                F.lit(0).cast("long"),
                lambda acc, x: F.shiftleft(acc, self.bits)
                + x.bitwiseAND(2**self.bits - 1),
            )
            return F.lpad(F.hex(packed), _WORD_BITS // 4, "0")

        return F.lower(F.array_join(F.transform(self._word_numbers(), pack_word), ""))

    def _word_numbers(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.n_bins * self.bits // _WORD_BITS - 1))


def add_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from the full `text` without a shuffle.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same
    value. Null text is treated as empty, and nulls in other columns have no effect. Empty input
    produces empty output.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))
