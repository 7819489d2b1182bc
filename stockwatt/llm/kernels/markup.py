"""Extract visible lines of text from HTML, using the markup to filter out boilerplate."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# HTML element categories: raw (not rendered as text), void (no end tag) and inline.
RAW_ELEMENTS = "script style title textarea noscript iframe noembed noframes".split()
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_ELEMENTS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    ruby s samp small span strike strong sub sup time tt u var wbr
    """.split())
PROSE_ELEMENTS = "p h1 h2 h3 h4 h5 h6 pre blockquote".split()
# Elements that are implicitly closed by the next sibling with the same tag.
SIBLING_ELEMENTS = frozenset("li dt dd td th tr option".split())
# Elements and class, id or role keywords that indicate boilerplate.
BOILERPLATE_ELEMENTS = (
    "nav menu footer aside form button select dialog template svg".split()
)
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner footer
    contentinfo sidebar complementary widget related share social notice cookie cookies consent
    popup modal newsletter subscribe ad ads advert advertisement sponsor sponsored promo comment
    comments reply replies
    """.split())
# Labels with these words, or on these elements, describe the layout and not the element itself.
LAYOUT_WORDS = frozenset("has with without no".split())
PAGE_ELEMENTS = frozenset("html body main article".split())

TOKEN_PATTERN = re.compile(
    rf"""
    <!--.*?(?:-->|\Z)
    | <(?P<raw>{"|".join(RAW_ELEMENTS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

FURNITURE, HEADER, MAIN, ARTICLE, PROSE, LINK = (1 << bit for bit in range(6))
ROLE_STATES = {"main": MAIN, "article": ARTICLE}
ELEMENT_STATES = {
    **dict.fromkeys(BOILERPLATE_ELEMENTS, FURNITURE),
    **dict.fromkeys(PROSE_ELEMENTS, PROSE),
    **ROLE_STATES,
    "header": HEADER,
    "a": LINK,
}


class Line(NamedTuple):
    """A line of text; ``vouched`` flags a paragraph or heading in an article or main element."""

    text: str
    vouched: bool


def extract_page_lines(page: str) -> list[Line]:
    """Return the candidate main-content lines of a page, in document order.

    If an article or main element contains text, only its lines are returned. Link-only lines
    outside an article are treated as navigation and dropped.
    """
    lines = list(_iter_visible_lines(page))
    for scope in (ARTICLE, MAIN):
        if in_scope := [
            Line(text, bool(state & PROSE)) for text, state in lines if state & scope
        ]:
            return in_scope
    return [Line(text, False) for text, _ in lines]


def _iter_visible_lines(page: str) -> Iterator[tuple[str, int]]:
    for fragments in _iter_text_blocks(page):
        alnum_states = [
            state for text, state in fragments if any(map(str.isalnum, text))
        ]
        is_menu = alnum_states and all(
            state & (LINK | ARTICLE) == LINK for state in alnum_states
        )
        if not is_menu and (
            line := " ".join("".join(text for text, _ in fragments).split())
        ):
            yield line, fragments[-1][1]


def _iter_text_blocks(page: str) -> Iterator[list[tuple[str, int]]]:
    """Yield the unescaped text fragments between block boundaries, each with its state flags."""
    elements = _OpenElements()
    fragments: list[tuple[str, int]] = []
    for text, is_end_tag, name, attributes in _tokenize_html(page):
        if text and elements.shows_text():
            fragments.append((html.unescape(text), elements.state))
        if name:
            name = name.lower()
            if fragments and name not in INLINE_ELEMENTS:
                yield fragments
                fragments = []
            if is_end_tag:
                elements.close(name)
            elif name not in VOID_ELEMENTS:
                elements.open(name, attributes)


def _tokenize_html(page: str) -> Iterator[tuple[str | None, ...]]:
    """Yield each text fragment with the following tag; comments and raw elements have no name."""
    position = 0
    for token in TOKEN_PATTERN.finditer(page):
        yield page[position : token.start()], *token.group("end", "name", "rest")
        position = token.end()
    yield page[position:], "/", "html", ""


class _OpenElements:
    """Stack of open elements; an end tag also closes any unclosed descendants."""

    def __init__(self):
        self.state = 0
        self._stack: list[tuple[str, int]] = [("", 0)]
        self._open: Counter[str] = Counter()

    def shows_text(self) -> bool:
        """Return whether to keep the current text. In headers, only article prose is kept."""
        is_article_prose = self.state & ARTICLE and self.state & PROSE
        return not self.state & FURNITURE and bool(
            is_article_prose or not self.state & HEADER
        )

    def open(self, name: str, attributes: str) -> None:
        if name not in INLINE_ELEMENTS:
            self.close("p")
        if name in SIBLING_ELEMENTS and self._stack[-1][0] == name:
            self.close(name)
        self._stack.append((name, self.state))
        self._open[name] += 1
        element_state = _element_state(name, attributes)
        # A main element resets inherited flags, e.g. from a form that wraps the whole page.
        self.state = (
            element_state if element_state & MAIN else self.state | element_state
        )

    def close(self, name: str) -> None:
        closed = None
        while closed != name and self._open[name]:
            closed, self.state = self._stack.pop()
            self._open[closed] -= 1


def _element_state(name: str, attributes: str) -> int:
    state = ELEMENT_STATES.get(name, 0)
    if not attributes:
        return state
    values = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return FURNITURE
    for label in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in LABEL_WORD_PATTERN.findall(label)}
        if name in PAGE_ELEMENTS:
            words &= {"comment"} if name == "article" else set()
        if words.isdisjoint(LAYOUT_WORDS):
            state |= HEADER * ("header" in words) | FURNITURE * bool(
                words & BOILERPLATE_WORDS
            )
    return state | ROLE_STATES.get(values.get("role"), 0)
