"""Extract lines of visible text from HTML and classify each line by its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line labels: article prose, boilerplate, or unclassified.
PROSE, FURNITURE, UNMARKED = "p", "f", "u"

# HTML tags grouped by their role in a page.
_HIDDEN_TAGS = frozenset(
    "canvas iframe noscript object script style svg template title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select textarea".split()
)
_LAYOUT_TAGS = frozenset(
    "address article body br center details div dl fieldset figure hr html main ol section summary"
    " table tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsor sponsored subscribe".split()
)


class Line(NamedTuple):
    """The whitespace-normalized text of one block element and its label."""

    text: str
    kind: str


def read_lines(html: str) -> list[Line]:
    """Return a page's non-empty lines in order. Unclosed and unmatched tags are tolerated.

    If the page has text in an article element, or failing that in a main element, all text outside
    it is labeled as boilerplate.
    """
    parser = _LineParser()
    # The parser raises on unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    max_focus = max(
        (element.focus for _, element in parser.lines if not element.is_furniture),
        default=0,
    )

    def classify(element: _OpenElement) -> str:
        if element.is_furniture or element.focus < max_focus:
            return FURNITURE
        return PROSE if max_focus and element.is_prose else UNMARKED

    return [Line(text, classify(element)) for text, element in parser.lines]


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to its text."""

    tag: str = ""
    block: str = ""  # the innermost block element
    focus: int = 0  # content priority: 2 within an article, 1 within the main element
    is_prose: bool = False
    is_furniture: bool = False
    is_unseen: bool = False
    spares: frozenset[str] = (
        frozenset()
    )  # descendant tags exempt from the boilerplate label


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, _OpenElement]] = []
        self._stack = [_OpenElement()]
        self._open = Counter()
        self._pending = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag != "br" and self._stack[-1].block in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(self._stack[-1].block)
        if tag not in _VOID_TAGS:
            self._stack.append(_open_element(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_line()
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pending.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.lines.append((text, self._stack[-1]))
        self._pending.clear()


def _open_element(
    parent: _OpenElement, tag: str, attributes: dict[str, str | None]
) -> _OpenElement:
    _, block, focus, is_prose, is_boilerplate, is_hidden, exempt_tags = parent
    is_hidden = is_hidden or tag in _HIDDEN_TAGS
    has_boilerplate_name = False
    if attributes and tag not in ("html", "body", "main"):
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_hidden = is_hidden or "hidden" in attributes or "display:none" in style
        has_boilerplate_name = _has_boilerplate_name(attributes)
    if tag not in _BLOCK_TAGS:
        is_hidden = is_hidden or (has_boilerplate_name and not is_prose)
        return _OpenElement(
            tag, block, focus, is_prose, is_boilerplate, is_hidden, exempt_tags
        )
    if tag in exempt_tags:
        is_boilerplate, exempt_tags = False, frozenset()
    if tag in _BOILERPLATE_TAGS or has_boilerplate_name:
        exempt_tags = (
            frozenset() if is_boilerplate else _boilerplate_exemptions(tag, focus)
        )
        is_boilerplate = True
    is_main = tag == "main" or attributes.get("role") == "main"
    focus = max(focus, 2 if tag == "article" else int(is_main))
    return _OpenElement(
        tag,
        tag,
        focus,
        is_prose or tag in _PROSE_TAGS,
        is_boilerplate,
        is_hidden,
        exempt_tags,
    )


def _boilerplate_exemptions(tag: str, focus: int) -> frozenset[str]:
    """Return the descendant tags that do not inherit this element's boilerplate label.

    An article's header contains its headline, and some sites wrap the whole page in a form.
    """
    if tag == "header" and focus:
        return _HEADING_TAGS
    return frozenset(["article", "main"] if tag == "form" else [])


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    """Check class, id and role for a boilerplate name, e.g. "left-sidebar" but not "has-sidebar"."""
    names = (
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        .lower()
        .split()
    )
    return any(
        not _BOILERPLATE_KEYWORDS.isdisjoint(re.findall("[a-z]+", name))
        for name in names
        if not name.startswith(("category-", "has-", "no-", "tag-", "with-"))
    )
