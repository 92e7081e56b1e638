"""Test main-text extraction on synthetic HTML pages."""

import html
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import queries
from clickmill.llm.html_lines import FURNITURE, read_lines
from clickmill.llm.page_text import align, extract_main_text
from clickmill.llm.stages import read_table
from clickmill.sources.dataset import create_local_dataframe
from tests.llm.corpus import assert_preserves_extra_columns, row_multiset, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"


def unmarked_page(template: str, text: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from article text."""
    lines = [
        f"{template} home",
        f"{template} news",
        *text.split("\n"),
        f"{template} imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def assert_extracts(spark, cases: list[tuple[str | None, str | None, str]]):
    rows = [(i // 2 or None, url, page) for i, (url, page, _) in enumerate(cases)]
    result = extract_main_text(create_local_dataframe(spark, rows, PAGE_SCHEMA))
    expected = Counter((url, text, len(text)) for url, _, text in cases)
    assert row_multiset(result, "url", "text", "n_chars") == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=20), st.lists(st.integers(1, 5), max_size=20)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a: int, b: int) -> int:
        if a == len(left) or b == len(right):
            return 0
        return max(
            lcs_length(a + 1, b),
            lcs_length(a, b + 1),
            lcs_length(a + 1, b + 1) + is_match(a, b),
        )

    def is_match(a: int, b: int) -> bool:
        return left[a] == right[b]

    arrays = np.array(left, int), np.array(right, int)
    left_lcs, right_lcs = (
        array[mask].tolist() for array, mask in zip(arrays, align(*arrays))
    )
    assert left_lcs == right_lcs and len(left_lcs) == lcs_length(0, 0)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p> a\n <b>b</b>c &amp;lt; &#233;&copy;<p>d<br>e",
            ["a bc &lt; é©", "d", "e"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- c -->a < b',
            ["a < b"],
        ),
        (
            "<header>h</header><nav><li>n</nav>a<aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            '<div class="top ad">x</div><p id="cookie-notice">x<p hidden>x<p class="road">a',
            ["a"],
        ),
        (
            "<p>x<article><header><h1>a</h1>by x</header><p>b</div></article><p>x",
            ["a", "b"],
        ),
        (
            '<article>a<div id="comments"><article><p>x</article></div>b</article>',
            ["a", "b"],
        ),
        (
            '<form><div class="has-sidebar"><main><p>a</main></div><label>x</label></form>',
            ["a"],
        ),
        (
            '<ul><li class="share">x<li>a<ul><li>b</ul><li>c</ul><![junk]>d',
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_read_lines_separates_candidate_text_from_boilerplate(page, lines):
    assert [text for text, kind in read_lines(page) if kind != FURNITURE] == lines


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&#;![]-=\"' a1", "p", "li", "<svg", "<b>", "script"])
    )
)
def test_malformed_html_never_raises(fragments):
    assert all(text == text.strip() != "" for text, _ in read_lines("".join(fragments)))


def test_removes_boilerplate_shared_with_nearest_url(cramped):
    cases = []
    for i in range(120):
        host = ("big", "big", "Other")[i % 3]
        section = ("news", "shop")[i % 2]
        url = f"https://{host}.example/{section}/{i}?x=/1"
        text = generate_text(i, 30)
        cases.append((url, unmarked_page(host + section, text), text))
    assert_extracts(cramped, cases)


def test_preserves_text_of_duplicates_quotes_and_edge_case_pages(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    long_text = generate_text(3, 40_000)
    page = unmarked_page("t", text)
    full_text = f"t home\nt news\n{text}\nt imprint"
    make_article = (
        "<article><p>a quoted line</p><div>Print this</div><p>{}</p></article>".format
    )
    cases = [
        ("http://copies.example/a", page, full_text),
        ("http://copies.example/a", page, full_text),
        ("http://copies.example/a/print", page, full_text),
        ("http://alone.example/a", page, full_text),
        (
            "http://quotes.example/1",
            make_article("the first story"),
            "a quoted line\nthe first story",
        ),
        (
            "https://QUOTES.example/2",
            make_article("another story"),
            "a quoted line\nanother story",
        ),
        ("http://long.example/1", unmarked_page("t", long_text), long_text),
        ("http://long.example/2", unmarked_page("t", other_text), other_text),
        (None, page, full_text),
        ("not a url", "", ""),
        ("http://empty.example/", None, ""),
        ("http://empty.example/b", "<nav>x</nav>", ""),
    ]
    assert_extracts(spark, cases)


def test_extra_columns_and_empty_tables(spark):
    pages = create_local_dataframe(
        spark, [(1, "http://a.example/", "<p>a")], PAGE_SCHEMA
    )
    assert_preserves_extra_columns(extract_main_text, pages, "text")
    assert (
        extract_main_text(create_local_dataframe(spark, [], PAGE_SCHEMA)).collect()
        == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark, small_dir):
    expected = Counter()
    for page_id, _, page in read_table(spark, small_dir, "pages").collect():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page_id, "\n".join(filter(None, lines))] += 1
    assert (
        row_multiset(queries.page_texts(spark, small_dir), "page_id", "text")
        == expected
    )
