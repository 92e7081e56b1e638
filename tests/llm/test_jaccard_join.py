"""Test T-occurrence search and near-duplicate grouping against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import jaccard_join
from clickmill.llm.divide_skip import InvertedIndex, merge_skip
from clickmill.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from clickmill.llm.ragged import bounds_of
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    label_components,
    min_component_ids,
    edge_case_rows,
    generate_text,
)


def similar_pairs(sets, threshold: Fraction) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (n_common := len(sets[a] & sets[b]))
        and n_common >= threshold * (len(sets[a]) + len(sets[b]) - n_common)
    ]


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def assert_matches_brute_force(spark, rows, width: int, threshold: str):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text, width) for _, text in rows]
    labels = label_components(len(rows), similar_pairs(sets, Fraction(threshold)))
    actual = near_duplicate_groups(
        documents(spark, rows), width, float(threshold)
    ).collect()
    expected = Counter(zip(ids, map(len, sets), min_component_ids(ids, labels)))
    assert Counter(row[:3] for row in actual) == expected
    assert sum(row.kept for row in actual) == len(set(labels))
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def assert_join_matches_brute_force(spark, rows, width: int, threshold: str):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text, width) for _, text in rows]
    labels = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    set_ids = min_component_ids(ids, labels)
    pairs = similar_pairs(sets, Fraction(threshold))
    degrees = Counter(node for pair in pairs for node in pair)
    expected_edges = Counter()
    for a, b in pairs:
        if (labels[a], labels[b]) == (a, b):
            endpoints = sorted(
                [set_ids[a], set_ids[b]], key=lambda x: (x is None, x or 0)
            )
            n_common = len(sets[a] & sets[b])
            expected_edges[
                (*endpoints, n_common, n_common / len(sets[a] | sets[b]))
            ] += 1
    actual = similarity_join(
        corpus.add_extra_columns(documents(spark, rows)), width, float(threshold)
    )
    n_edges = [degrees[i] for i in range(len(rows))]
    assert corpus.row_multiset(actual.members) == Counter(
        zip(ids, map(len, sets), set_ids, n_edges)
    )
    assert expected_edges and corpus.row_multiset(actual.links) == expected_edges


@given(st.lists(st.sets(st.integers(0, 25)).map(sorted), max_size=8), st.integers(1, 6))
def test_merge_skip_finds_values_meeting_occurrence_threshold(posting_lists, threshold):
    counts = Counter(value for values in posting_lists for value in values)
    expected = sorted(item for item in counts.items() if item[1] >= threshold)
    assert [*merge_skip(posting_lists, threshold)] == expected


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=25),
    st.sampled_from(["0.3", "0.6", "0.85", "1"]).map(Fraction),
)
def test_divide_skip_finds_spanning_forest_and_all_similar_pairs(sets, threshold):
    sets.sort(key=len)
    sizes = np.array([*map(len, sets)])
    tokens = np.array([x for token_set in sets for x in token_set])
    index = InvertedIndex(tokens, bounds_of(sizes), sizes)
    edges = [*index.spanning_links(threshold, np.arange(len(sets)))]
    pairs = similar_pairs(sets, threshold)
    n_components = len(set(label_components(len(sets), pairs)))
    assert set(edges) <= set(pairs) and len(edges) == len(sets) - n_components
    assert len(set(label_components(len(sets), edges))) == n_components
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in pairs]
    assert [*index.all_links(threshold, np.arange(len(sets)))] == overlaps


def test_matches_brute_force_on_edge_cases_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(23)]
    boundary_rows = [
        (900, " ".join(words)),
        (901, " ".join(words[:20])),
        (902, " ".join(words[4:])),
    ]
    assert_matches_brute_force(spark, edge_case_rows() + boundary_rows, 4, "0.85")


def test_matches_brute_force_when_skewed_group_and_chain_span_many_tiles(
    cramped, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 2)
    original = generate_text(1, 90)
    chain_words = generate_text(2, 900).split()
    texts = [corpus.mutate_text(original, seed, 1 + seed % 4) for seed in range(330)]
    texts += [" ".join(chain_words[i : i + 80]) for i in range(0, 800, 7)]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(cramped, [*enumerate(texts)], 5, "0.8")


def test_similarity_join_finds_all_pairs_in_edge_case_rows(spark):
    text = generate_text(7, 120)
    near_duplicates = [
        (900, text),
        (None, f"{text} ba"),
        (900, f"ba {text}"),
        (901, text.upper()),
    ]
    assert_join_matches_brute_force(
        spark, edge_case_rows() + near_duplicates, 4, "0.85"
    )


def test_similarity_join_counts_exact_duplicates_without_pairing_them(
    cramped, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_LINKS_PER_BATCH", 7)
    original = generate_text(1, 90)
    chain_words = generate_text(2, 400).split()
    texts = [original] * 100 + [
        corpus.mutate_text(original, seed, 1 + seed % 3) for seed in range(60)
    ]
    texts += [" ".join(chain_words[i : i + 80]) for i in range(0, 300, 4)] * 2
    random.Random(0).shuffle(texts)
    assert_join_matches_brute_force(cramped, [*enumerate(texts)], 5, "0.8")


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 30)
    rows = [
        (7, text),
        (3, f"{text} ba"),
        (None, text),
        (5, other_text),
        (5, other_text),
        (8, ""),
        (9, None),
    ]
    docs = corpus.add_extra_columns(documents(spark, rows))
    expected = [docs.collect()[i] for i in (1, 3, 5, 6)]
    assert (
        sorted(drop_near_duplicates(docs).collect(), key=lambda row: row.doc_id)
        == expected
    )


def test_empty_tables_and_invalid_thresholds(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert [df.collect() for df in similarity_join(documents(spark, []))] == [[], []]
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), threshold=0)
