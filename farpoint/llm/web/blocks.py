"""Parse HTML into leaf blocks: runs of visible text, each with its position in the element tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements whose content is never body text.
_OPAQUE_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
    "svg",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr ruby rb rp rt".split()
)
# As in a browser, tags that are neither inline nor block-level do not break a line, but they may
# still contain blocks.
_BLOCK_LEVEL_TAGS = _VOID_TAGS | set(
    "address article aside audio blockquote body button canvas caption center dd details dialog "
    "div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html "
    "label legend li main menu nav object ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "body": {"head"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_OPAQUE_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _OPAQUE_TAGS
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(eq=False, slots=True)
class Element:
    """An element that can contain blocks. Inline elements only add text to the enclosing block."""

    tag: str
    attributes: str
    parent: Element | None


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    element: Element
    link_share: float


@dataclass(slots=True)
class Page:
    """A page's blocks in document order, and its elements with parents before children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(markup: str) -> Page:
    """Parse any text into blocks in linear time, tolerating unclosed, unmatched and truncated tags."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            builder.add_text(markup[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _OPAQUE_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _OPAQUE_END_PATTERNS[tag].search(markup, position).end()
    builder.add_text(markup[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self._current = Element("", "", None)
        self.page = Page([], [self._current])
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_size, self._in_link = 0, False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
        self._parts.append(text)
        if self._in_link:
            self._linked_size += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if tag == "br":
                self._parts.append(" ")
            return
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
            if tag in _VOID_TAGS:
                return
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._leave()
        elif attributes.endswith("/"):
            return
        self._current = Element(tag, attributes, self._current)
        self.page.elements.append(self._current)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._leave() != tag:
                continue

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_density = min(1.0, self._linked_size / len(text))
                self.page.blocks.append(Block(text, self._current, link_density))
            self._parts, self._linked_size = [], 0

    def _leave(self) -> str:
        if self._current.tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
            self._in_link = False
        closed_element, self._current = self._current, self._current.parent
        self._open_tags[closed_element.tag] -= 1
        return closed_element.tag
