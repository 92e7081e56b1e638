"""Test repeat groups and span removal against brute-force counts of every byte window."""

import re
from collections import Counter, defaultdict

import pytest

from clickmill.llm import suffix_dedup
from clickmill.llm.suffix_dedup import (
    maximal_repeats,
    remove_repeated_spans,
    repeat_groups,
)
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    documents,
    edge_case_rows,
    generate_text,
)


def brute_force_span_removal(rows, length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        expected[doc_id, len(text), len(text) - len(kept_bytes), spans, kept_bytes] += 1
    return expected


def collect_span_removals(spark, rows, length: int) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            (*map(tuple, row.removed_spans),),
            row.kept_bytes,
        )
        for row in remove_repeated_spans(documents(spark, rows), length).collect()
    )


@pytest.mark.parametrize(
    ("length", "crowd"), [(200, 512), (200, -25), (200, -100), (20, 512)]
)
def test_matches_brute_force_across_hot_anchor_thresholds(
    cramped, monkeypatch, length, crowd
):
    monkeypatch.setattr(suffix_dedup, "_CROWD", crowd)
    assert collect_span_removals(
        cramped, edge_case_rows(), length
    ) == brute_force_span_removal(edge_case_rows(), length)


def test_matches_respect_min_length_and_document_boundaries(spark):
    base = generate_text(7, 400).encode("ascii", "ignore").decode()
    short = base[:199]
    exact = base[300:500]
    split = base[600:900]
    texts = [
        f"<{short}>",
        f"({short})",
        f"<{exact}>",
        exact,
        split,
        split[:150],
        split[150:],
    ]
    actual = collect_span_removals(spark, enumerate(texts), 200)
    assert actual == brute_force_span_removal([*enumerate(texts)], 200)
    assert {row[0]: row[3] for row in actual if row[3]} == {
        2: ((1, 201),),
        3: ((0, 200),),
    }


def test_split_multibyte_character_yields_exact_bytes_and_valid_text(spark):
    rows = remove_repeated_spans(
        documents(spark, [(1, "sharedé"), (2, "sharedü")]), 5
    ).collect()
    assert sorted((row.kept_bytes, row.text) for row in rows) == [
        (b"\xa9", "�"),
        (b"\xbc", "�"),
    ]


def test_groups_non_adjacent_suffixes_and_returns_only_maximal_repeats():
    anchor = b"#" * 32
    suffixes = [
        (b"xa", b"1234"),
        (b"xb", b"9"),
        (b"xc", b"1235"),
        (b"yy", b"77"),
        (b"yy", b"77"),
    ]
    entries = [
        (anchor + after, before, index)
        for index, (after, before) in enumerate(suffixes)
    ]
    assert sorted(maximal_repeats(entries, 34)) == [([0, 2], 3, 33), ([3, 4], 2, 34)]


def test_groups_list_all_occurrences_and_cover_removed_bytes(cramped):
    rows = [*enumerate(text for _, text in edge_case_rows()[25:70])]
    texts = [text.encode() for _, text in rows]
    groups = defaultdict(list)
    covered = set()
    for doc_id, group, start, length in repeat_groups(
        documents(cramped, rows)
    ).collect():
        groups[group, texts[doc_id][start : start + length]].append((doc_id, start))
        covered.update((doc_id, pos) for pos in range(start, start + length))
    assert len({group for group, _ in groups}) == len(groups)
    for (_, repeat), positions in groups.items():
        assert len(repeat) >= 200 and len(positions) > 1
        assert sorted(positions) == [
            (n, t.find(repeat)) for n, t in enumerate(texts) if repeat in t
        ]
    assert len(covered) == sum(row[2] for row in brute_force_span_removal(rows, 200))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    assert_preserves_extra_columns(
        remove_repeated_spans, documents(spark, [(1, "a b")]), "n_bytes"
    )
    assert remove_repeated_spans(documents(spark, [])).collect() == []
