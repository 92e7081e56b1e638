"""Test whole repeats against a byte-by-byte extension of each repeat group."""

from collections import defaultdict
from os.path import commonprefix

from clickmill.llm.suffix_dedup import repeat_groups
from clickmill.llm.whole_repeats import whole_repeats
from tests.llm.corpus import documents, edge_case_rows, generate_text, add_extra_columns


def group_occurrences(occurrences_df) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, group, start, length in occurrences_df.collect():
        groups[group].append((-1 if doc_id is None else doc_id, start, length))
    return sorted(tuple(sorted(spans)) for spans in groups.values())


def extend_occurrences(spans, texts) -> tuple:
    left_len = len(
        commonprefix([texts[doc_id][:start][::-1] for doc_id, start, _ in spans])
    )
    right_len = len(commonprefix([texts[doc_id][start:] for doc_id, start, _ in spans]))
    return tuple(
        (doc_id, start - left_len, left_len + right_len) for doc_id, start, _ in spans
    )


def test_extends_groups_in_both_directions_until_occurrences_differ(cramped):
    rows = [*enumerate(text for _, text in edge_case_rows())]
    docs_df = documents(cramped, rows)
    texts = [(text or "").encode() for _, text in rows]
    expected = {
        extend_occurrences(spans, texts)
        for spans in group_occurrences(repeat_groups(docs_df))
    }
    assert len(expected) > 3 and group_occurrences(whole_repeats(docs_df)) == sorted(
        expected
    )


def test_nested_repeat_does_not_split_enclosing_group(spark):
    text = generate_text(3, 3000).encode("ascii", "ignore").decode()
    rows = [
        (1, f"é{text}>"),
        (None, text),
        (None, text),
        (4, f"[{text[2000:5000]}]"),
        (5, None),
    ]
    assert group_occurrences(
        whole_repeats(add_extra_columns(documents(spark, rows)))
    ) == [
        ((-1, 0, len(text)), (-1, 0, len(text)), (1, 2, len(text))),
        ((-1, 2000, 3000), (-1, 2000, 3000), (1, 2002, 3000), (4, 1, 3000)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert whole_repeats(documents(spark, [])).collect() == []
