"""Tests for perfect hashing and line deduplication with broadcast and shuffle-based lookups."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickmill.llm.line_dedup import LineIndex, drop_common_lines
from clickmill.llm.perfect_hash import PerfectHash
from tests.compare import physical_plan
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    row_multiset,
    documents,
    edge_case_rows,
)

# Cover lines at and below the 20-character minimum, and non-ASCII uppercase letters.
EDGE_LINES = "\n".join(["é" * 19, "é" * 20, "x" * 19 + "  ", "ü" * 30, ""])
ROWS = [
    *edge_case_rows(),
    (900, EDGE_LINES),
    (901, EDGE_LINES * 2),
    (902, EDGE_LINES.replace("ü", "Ü")),
    (903, "a line that one document has thrice\n" * 3),
]


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))


def brute_force(rows) -> Counter:
    docs_by_key = defaultdict(list)
    expected = Counter()
    for doc_id, text in rows:
        for key in {*map(key_of, (text or "").split("\n"))}:
            docs_by_key[key].append((doc_id is not None, doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line, key in zip(lines, map(key_of, lines))
            if len(key) < 20
            or len(docs_by_key[key]) < 3
            or max(docs_by_key[key])[1] == doc_id
        ]
        expected[
            doc_id, text and "\n".join(retained), len(lines), len(lines) - len(retained)
        ] += 1
    return expected


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    high, low = np.divmod(np.arange(n_keys, dtype=np.uint64), 100)
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == [*range(n_keys)]
    assert 8 * perfect_hash.words.nbytes <= 4 * n_keys + 256
    assert (perfect_hash.slots(high, low + 100) < n_keys).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_small_index_lookup_avoids_shuffle(spark):
    result = drop_common_lines(documents(spark, ROWS))
    assert row_multiset(result) == brute_force(ROWS)
    assert "Exchange" not in physical_plan(result)


def test_large_index_lookup_uses_cogroup_and_matches_brute_force(cramped):
    result = drop_common_lines(documents(cramped, ROWS))
    assert row_multiset(result) == brute_force(ROWS)
    assert "CoGroups" in physical_plan(result) and "Join" not in physical_plan(result)


def test_index_is_reusable_across_documents_and_thresholds(spark):
    shared_line = "a line that two documents hold"
    index = LineIndex.build(documents(spark, [(1, shared_line), (2, shared_line)]))
    new_docs = documents(
        spark, [(9, f"{shared_line}\nand a line that nobody else has")]
    )
    assert [
        index.drop_lines(new_docs, min_docs).first().n_dropped for min_docs in (2, 3)
    ] == [1, 0]


def test_extra_columns_and_empty_tables(spark):
    assert_preserves_extra_columns(
        drop_common_lines, documents(spark, [(1, "a b")]), "n_lines"
    )
    assert drop_common_lines(documents(spark, [])).collect() == []
