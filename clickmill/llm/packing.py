"""Bin-pack tokenized documents into training sequences to reduce padding.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose
size is bounded by the capacity. The plan is global, covering the whole corpus. Each piece is then
assigned a position based on its rank among pieces of the same length.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clickmill.functions.arrays import constant_array
from clickmill.llm.bpe import Tokenizer
from clickmill.llm.byte_pairs import Codec
from clickmill.llm.cargo import ORIGIN, Columns
from clickmill.llm.ragged import bounds_of, expand_ranges, to_binary
from clickmill.sources.dataset import create_local_dataframe
from clickmill.sources.scratch import materialize

# Approximate maximum size of a salted group when ranking pieces of the same length.
_GROUP_PIECES = 50_000


def split_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Returns one row per piece, with
    `piece` (zero-based), `start` (token offset in the document), `length` and `token_ids` replacing
    the text. A null or empty text yields only the end token. Rows are split independently,
    regardless of id. Other columns pass through unless they share a name with an output column.
    Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    piece_schema = "piece int, start long, length long, token_ids binary"
    return tokenizer.apply(
        docs, "text", partial(_encode_and_split, capacity, end_id), piece_schema
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it. Both start at 0 with no gaps.

    Pieces longer than a third of the capacity are paired, each with the longest such piece that
    fits. Shorter pieces are placed by best-fit decreasing. The input requires `doc_id`, `piece` and
    a `length` from 1 to `capacity`. Null ids, ties and duplicate rows all get distinct positions.
    Other columns pass through unless they share a name with an output column. Empty input returns
    an empty result.
    """
    spark = pieces.sparkSession
    input_df = pieces.drop("sequence_id", "offset")
    materialized = materialize(input_df.select(F.struct("*").alias("given")), "pieces")
    materialized = materialized.withColumn("length", F.col("given.length").cast("int"))
    is_valid = F.col("length").between(1, capacity)
    counts = dict(
        materialized.groupBy(F.when(is_valid, F.col("length"))).count().collect()
    )
    if None in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    plan_schema = ", ".join(f"{name} long" for name in Placement._fields)
    # Broadcast the plan: its size depends on the capacity, not on the number of pieces.
    plan = F.broadcast(
        create_local_dataframe(spark, plan_sequences(counts, capacity), plan_schema)
    )
    return (
        _rank(materialized, counts)
        .join(plan, "length")
        .filter("rank >= first_rank AND rank < first_rank + n_sequences * per_sequence")
        .selectExpr(
            "given.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "used + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `token_ids`, `n_tokens`, and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences, starting at offset `used`."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    used: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements for `counts[length]` pieces of each length, as described in `pack`."""
    planner = _Planner(counts, capacity)
    min_large_length = capacity // 3 + 1
    for length in sorted(counts, reverse=True):
        while planner.left[length]:
            if length >= min_large_length:
                planner.match(length, min_large_length)
            else:
                planner.best_fit(length)
    return planner.placements


class _Planner:
    """A bin-packing planner that tracks consecutive, identically filled sequences as one range."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.left, self.placements = Counter(counts), []
        self._counts = counts
        self._capacity = capacity
        self._n_sequences = 0
        self._by_gap: dict[int, list[range]] = defaultdict(list)

    def match(self, length: int, min_length: int) -> None:
        """Open sequences for pieces of `length`, pairing each with the longest large piece that fits."""
        candidates = range(min(length, self._capacity - length), min_length - 1, -1)
        match_length = next(
            (size for size in candidates if self.left[size] > (size == length)), None
        )
        lengths = [length, match_length] if match_length else [length]
        sequences = self._open(
            min(self.left[size] // lengths.count(size) for size in lengths)
        )
        gap = self._capacity
        for size in lengths:
            gap = self._put(sequences, gap, size, 1)
        self._by_gap[gap].append(sequences)

    def best_fit(self, length: int) -> None:
        """Fill the smallest gaps that fit. A sequence remains the best fit while another piece fits."""
        gaps = (gap for gap in range(length, self._capacity) if self._by_gap.get(gap))
        gap = next(gaps, self._capacity)
        per_sequence = min(gap // length, self.left[length])
        n_required = self.left[length] // per_sequence
        sequences = (
            self._by_gap[gap].pop() if gap < self._capacity else self._open(n_required)
        )
        if remaining := sequences[n_required:]:
            self._by_gap[gap].append(remaining)
        filled = sequences[:n_required]
        self._by_gap[self._put(filled, gap, length, per_sequence)].append(filled)

    def _open(self, count: int) -> range:
        self._n_sequences += count
        return range(self._n_sequences - count, self._n_sequences)

    def _put(self, sequences: range, gap: int, length: int, per_sequence: int) -> int:
        """Record a placement and return the remaining capacity per sequence."""
        rank = self._counts[length] - self.left[length]
        used = self._capacity - gap
        placement = Placement(
            length, rank, sequences.start, len(sequences), per_sequence, used
        )
        self.placements.append(placement)
        self.left[length] -= len(sequences) * per_sequence
        return gap - length * per_sequence


def _encode_and_split(
    capacity: int, end_id: int, codec: Codec, texts: pa.Array
) -> Columns:
    token_ids, bounds = codec.encode(texts)
    token_ids = np.insert(token_ids, bounds[1:], end_id)
    doc_lengths = np.diff(bounds) + 1
    n_pieces = -(-doc_lengths // capacity)
    rows = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = expand_ranges(np.zeros_like(doc_lengths), n_pieces)
    ends = doc_lengths[rows] - (n_pieces[rows] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    return {
        ORIGIN: rows,
        "piece": piece_indices,
        "start": ends - lengths,
        "length": lengths,
        "token_ids": to_binary(token_ids, bounds_of(lengths)),
    }


def _rank(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` per length, salting frequent lengths (e.g. full pieces) to avoid skew."""
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_size = min(_GROUP_PIECES, sum(counts.values()) // (4 * n_partitions) + 1)
    lengths = range(max(counts, default=0) + 1)
    salt_counts = [math.ceil(counts.get(length, 1) / group_size) for length in lengths]
    n_salts = constant_array(str(salt_counts), LongType())[F.col("length")]
    salted = pieces.withColumn(
        "salt", F.pmod(F.xxhash64("given.doc_id", "given.piece"), n_salts)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    groups = salted.groupBy("length", "salt").count().withColumn("earlier", rank_offset)
    group_window = Window.partitionBy("length", "salt").orderBy(
        "given.doc_id", "given.piece"
    )
    numbered = salted.withColumn("number", F.row_number().over(group_window))
    joined = numbered.join(groups, ["length", "salt"])
    return joined.withColumn("rank", F.col("earlier") + F.col("number") - 1)
