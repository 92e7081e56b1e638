"""Test phrase deduplication against a brute-force n-gram search."""

import re
from collections import Counter

import pytest

from clickmill.llm import phrase_dedup
from clickmill.llm.phrase_dedup import remove_repeated_phrases
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    row_multiset,
    documents,
    edge_case_rows,
)


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force(rows, width: int) -> Counter:
    first_doc_by_ngram, expected = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_indices = split_words(text), set()
        for i in range(len(words) - width + 1):
            if first_doc_by_ngram.setdefault(words[i : i + width], doc_id) != doc_id:
                removed_indices.update(range(i, i + width))
        retained = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected[doc_id, len(words), len(removed_indices), retained] += 1
    return expected


@pytest.mark.parametrize("width", [2, 13])
def test_matches_brute_force_on_edge_cases_with_many_automata(
    cramped, monkeypatch, width
):
    monkeypatch.setattr(phrase_dedup, "_AUTOMATON_WORDS", 200)
    result = remove_repeated_phrases(
        documents(cramped, edge_case_rows()), width
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )
    assert actual == brute_force(edge_case_rows(), width)


def test_preserves_whitespace_in_retained_text(spark):
    texts = [
        " a b  c\n",
        "x\ty a b c\n\nz  w",
        "a b c y",
        "v a\nb c ",
        "aa b c",
        "A b c",
        None,
        "",
    ]
    expected = [" a b  c\n", "x\ty\n\nz  w", "y", "v", "aa b c", "A b c", None, ""]
    result = remove_repeated_phrases(documents(spark, enumerate(texts)), width=3)
    assert row_multiset(result, "doc_id", "text") == Counter(enumerate(expected))


def test_extra_columns_and_empty_tables(spark):
    assert_preserves_extra_columns(
        remove_repeated_phrases, documents(spark, [(1, "a b")]), "n_words"
    )
    assert remove_repeated_phrases(documents(spark, [])).collect() == []
