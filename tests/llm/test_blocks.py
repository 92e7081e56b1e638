"""Tests for the utilities shared by the corpus operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickmill.llm.blocks import Blocks, frequencies
from clickmill.llm.cargo import BODY
from clickmill.llm.components import connected_components, merge_labels
from clickmill.llm.hashing import minimizers, mix, window_hashes
from clickmill.llm.neighbours import with_next
from clickmill.llm.ragged import merge_spans
from clickmill.llm.words import Words
from clickmill.sources.dataset import create_local_dataframe
from tests.llm.corpus import row_multiset, documents, label_components

BYTE_FRAGMENTS = [
    b"a" * 8,
    b"a" * 15,
    *(bytes([byte]) for byte in b"ab \x00\x08\t\x0b\r\x0e\x85"),
]


@given(st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join)))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.of(pa.array(texts, pa.binary()))
    expected = b" ".join(texts).split()
    assert words.spelled().to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words.hashes(), expected)))
        == len(set(words.hashes()))
        == len(set(expected))
    )


@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 13))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    hashes = window_hashes(mix(np.array(values, np.uint64)), width).tolist()
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 13))
def test_minimizers_select_leftmost_minimum_hash(values, width):
    starts = range(len(values) - width + 1)
    expected = [i + np.argmin(values[i : i + width]) for i in starts]
    assert minimizers(np.array(values, np.uint64) << 32, width).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merge_spans_combines_overlapping_and_adjacent_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    starts, ends = merge_spans(starts, starts + lengths)
    assert starts.tolist() == sorted(pos for pos in covered if pos - 1 not in covered)
    assert ends.tolist() == sorted(pos + 1 for pos in covered if pos + 1 not in covered)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_merge_labels_assigns_minimum_index_per_component(edges):
    labels = np.arange(20)
    expected = label_components(20, edges)
    for batch in (edges[::2], edges[1::2]):
        merge_labels(labels, *np.array(batch, int).reshape(-1, 2).T)
    assert labels.tolist() == [expected.index(label) for label in expected]


def test_hot_key_is_counted_globally_but_shuffled_once_per_block(cramped):
    words = ["hot"] * 3000 + [f"w{i % 700}" for i in range(1000)]
    blocks = Blocks.deal(documents(cramped, enumerate(words)))
    totals = blocks.tally("total", lambda block, _: Words.of(block.rows[BODY]).hashes())

    def look_up_counts(block, received):
        counts = frequencies(
            block, Words.of(block.rows[BODY]).hashes(), received["total"]
        )
        return {"n": counts.astype(np.int64), "n_rows": [len(counts)] * len(counts)}

    result = blocks.finish(look_up_counts, "n long, n_rows long", totals)
    expected = Counter(words)
    rows = result.collect()
    assert sorted((row.doc_id, row.n) for row in rows) == [
        *enumerate(map(expected.get, words))
    ]
    assert (
        blocks.count > 8
        and max(row.n_rows for row in rows) < 1.5 * len(words) / blocks.count
    )
    assert (
        totals.rows.agg(F.sum(F.length("total")) / 4).first()[0] <= 1000 + blocks.count
    )
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_error_message_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="doc_id, text"):
        Blocks.deal(spark.range(1))


def test_connected_components_contracts_multi_block_graphs(cramped):
    nodes = random.Random(1).sample(range(10**6), 2600)
    groups = [
        nodes[:1200],
        nodes[1200:2400],
        *(nodes[i : i + 2] for i in range(2400, 2600, 2)),
    ]
    chain = zip(groups[0], groups[0][1:])
    star = ((leaf, groups[1][0]) for leaf in groups[1])
    edges = create_local_dataframe(
        cramped, [*chain, *star, *groups[2:], *groups[2:9]], "a long, b long"
    )
    labels = dict(connected_components(edges).collect())
    assert len(labels) == len(nodes)
    assert all(
        {labels[node] for node in group} == {labels[group[0]]} <= {*group}
        for group in groups
    )


def test_with_next_handles_partition_boundaries_and_ties(spark):
    values = [None, *range(300), *[150] * 40]
    df = create_local_dataframe(
        spark, [(value,) for value in reversed(values)], "value int"
    )
    paired = with_next(df, ["value"], ["value"], task_rows=100)
    ordered = [None, *sorted(values[1:])]
    assert row_multiset(paired, "value", "next.value") == Counter(
        zip(ordered, [*ordered[1:], None])
    )
    assert paired.select(F.spark_partition_id()).distinct().count() > 8
