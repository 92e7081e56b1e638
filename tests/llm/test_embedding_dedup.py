"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from clickmill.llm import embedding_dedup
from clickmill.llm.embedding_dedup import embedding_groups, principal_axes
from clickmill.sources.dataset import create_local_dataframe
from tests.llm.corpus import (
    row_multiset,
    label_components,
    min_component_ids,
    add_extra_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def edge_case_vectors() -> list[tuple]:
    """Return noisy clusters, a similarity chain, duplicates in a hot label, and invalid vectors."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 40))
    clusters = centroids[rng.integers(0, 12, 300)] + rng.normal(0, 0.14, (300, 40))
    angles = np.arange(0, 3, 0.15)[:, None]
    chain = np.cos(angles) * centroids[0] + np.sin(angles) * centroids[1]
    vectors = [
        *(clusters * rng.uniform(0.1, 9, (300, 1))),
        *chain,
        *[centroids[2]] * 150,
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 9 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(2000, [1.0, 2.0], 0), (2001, [2.0, 4.1], 0), (2002, [1.0, 2.0, 0.0], 0)]
    rows += [
        (2003, [1.0, 2.0], None),
        (2004, [1.0, 2.0], None),
        (2005, [1e200, 2e200], 0),
    ]
    return rows + [rows[0], (None, rows[1][1], rows[1][2]), (None, [5.0], 3)]


def brute_force(rows, threshold: float) -> Counter:
    unit_vectors = {
        i: np.array(vector) / math.hypot(*vector)
        for i, (_, vector, label) in enumerate(rows)
        if label is not None
        and any(vector or [])
        and np.isfinite(np.array(vector, float)).all()
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    min_ids = min_component_ids(ids, label_components(len(rows), edges))
    return Counter(
        (vec_id, degrees[i], min_ids[i], vec_id == min_ids[i])
        for i, vec_id in enumerate(ids)
    )


def test_matches_brute_force_over_many_tiles_and_panels(cramped, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_PANEL_ROWS", 25)
    vectors = add_extra_columns(
        create_local_dataframe(cramped, edge_case_vectors(), VECTOR_SCHEMA)
    )
    assert row_multiset(embedding_groups(vectors)) == brute_force(
        edge_case_vectors(), 0.98
    )


def test_threshold_is_inclusive_and_labels_are_optional(spark):
    rows = [(1, [3.0, 4.0], 1), (2, [0.0, 1.0], None), (3, [-3.000001, 4.0], 2)]
    result = embedding_groups(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA), threshold=0.8, label=None
    )
    assert sorted(result.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_principal_axes_are_sorted_by_descending_eigenvalue(spark):
    rows = [
        (0, vector, 0) for vector in [[0.0, 2.0, 0.0]] * 3 + [[0.0, 0.0, 9.0], [7.0]]
    ]
    axes = principal_axes(create_local_dataframe(spark, rows, VECTOR_SCHEMA))
    np.testing.assert_allclose(
        np.abs(axes.T), [[0, 1, 0], [0, 0, 1], [1, 0, 0]], atol=1e-12
    )


def test_empty_table_returns_no_rows(spark):
    assert (
        embedding_groups(create_local_dataframe(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )
