"""Test sequence packing against a sequential bin-packing reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.byte_pairs import TOKEN
from clickmill.llm.packing import (
    assemble_sequences,
    split_documents,
    pack,
    plan_sequences,
)
from clickmill.sources.dataset import create_local_dataframe
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    documents,
    load_reference_tokenizer,
    edge_case_rows,
)


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time and return the sorted token counts of the sequences."""
    descending = sorted(lengths, reverse=True)
    bin_sizes = []
    large = [length for length in descending if 3 * length > capacity]
    small = descending[len(large) :]
    while large:
        bin_sizes.append(large.pop(0))
        if paired_length := next(
            (n for n in large if bin_sizes[-1] + n <= capacity), None
        ):
            large.remove(paired_length)
            bin_sizes[-1] += paired_length
    for length in small:
        if best_fit := max(
            (size for size in bin_sizes if size + length <= capacity), default=0
        ):
            bin_sizes.remove(best_fit)
        bin_sizes.append(best_fit + length)
    return sorted(bin_sizes)


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_plan_matches_sequential_packing(case):
    capacity, lengths = case[0], case[1] * 3
    bin_sizes = Counter()
    for step in plan_sequences(Counter(lengths), capacity):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.n_sequences
        ):
            assert bin_sizes[sequence_id] == step.used
            bin_sizes[sequence_id] += step.length * step.per_sequence
    assert sorted(bin_sizes.values()) == pack_sequentially(lengths, capacity)


def test_plan_stays_small_for_trillions_of_chunks():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**10, 1024).tolist(), 1)
    )
    plan = plan_sequences(counts, 1024)
    assert sum(step.n_sequences * step.per_sequence for step in plan) == sum(
        counts.values()
    )
    assert len(plan) < 10 * 1024


def test_edge_case_rows_are_split_and_packed_losslessly(cramped, tokenizer):
    reference_tokenizer = load_reference_tokenizer()
    expected = Counter()
    for doc_id, text in edge_case_rows():
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(end - 64, 0)
            packed_ids = np.array(ids[start:end], TOKEN).tobytes()
            expected[doc_id, chunk_index, start, end - start, packed_ids] += 1
    packed = pack(
        split_documents(documents(cramped, edge_case_rows()), tokenizer, 64, end_id=2),
        64,
    )
    rows = packed.collect()
    sequences = defaultdict(bytes)
    assert Counter(row[:5] for row in rows) == expected
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(sequences[row.sequence_id]) // TOKEN.itemsize
        sequences[row.sequence_id] += row.token_ids
    assembled = assemble_sequences(packed).collect()
    assert {row.sequence_id: row.token_ids for row in assembled} == sequences
    assert sorted(sequences) == [*range(len(sequences))]
    assert sorted(row.n_tokens for row in assembled) == pack_sequentially(
        [r.length for r in rows], 64
    )


def test_extra_columns_empty_tables_and_oversized_chunks(spark, tokenizer):
    def split_and_pack(docs):
        return pack(split_documents(docs, tokenizer, 8, end_id=2), 8)

    assert_preserves_extra_columns(
        split_and_pack, documents(spark, [(1, "a b")]), "offset"
    )
    assert split_and_pack(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(
            create_local_dataframe(
                spark, [(1, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )
