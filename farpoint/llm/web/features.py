"""Feature extraction for page blocks, based on their ancestors, text and position.

Features are purely descriptive. The trained weights decide when a class name token indicates
boilerplate and when it does not, as with ``has-sidebar`` on a wrapper around the whole page.
"""

from __future__ import annotations

import re
from collections import Counter

from farpoint.llm.web.blocks import Block, Element, Page

_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre", "blockquote", "li", "dd"}
# Tags that carry no information about an element's role.
_NEUTRAL_TAGS = {"", "html", "body", "div", "p"}
# Cap on inherited features. Deeply nested blocks keep those of their nearest ancestors.
_MAX_ANCESTOR_FEATURES = 96
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STEM_LENGTH = 6


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block of the page."""
    structure = _PageStructure(page)
    context_by_element = {None: ((), False, False)}
    for element in page.elements:
        ancestor_features, in_content, in_headline_container = context_by_element[
            element.parent
        ]
        if element in structure.first and (
            own_features := structure.describe(
                element, in_content or in_headline_container
            )
        ):
            ancestor_features = tuple(
                dict.fromkeys([*ancestor_features, *own_features])
            )[-_MAX_ANCESTOR_FEATURES:]
        position_flags = (
            in_content or element is structure.story,
            in_headline_container or element is structure.headed,
        )
        context_by_element[element] = ancestor_features, *position_flags

    features = []
    for block in page.blocks:
        ancestor_features, in_content, in_headline_container = context_by_element[
            block.element
        ]
        is_inside = in_content or in_headline_container
        features.append(
            [
                *ancestor_features,
                f"place:{in_content}:{structure.headed and in_headline_container}",
                f"headed:{in_headline_container}:{structure.headed and structure.headed.tag}",
                f"tag:{block.element.tag}:{is_inside}",
                f"length:{min(len(block.text).bit_length(), 9)}:{is_inside}",
                f"links:{int(3 * block.link_share + 0.4)}:{is_inside}",
                f"sentence:{block.text[-1] in '.!?。'}:{is_inside}",
                f"copyright:{'©' in block.text}",
                f"title:{block is structure.title}",
            ]
        )
    return features


class _PageStructure:
    """Locates the main content of a page without relying on class names or ids.

    Attributes:
        first: the first block of each element that contains blocks.
        headed: the smallest element containing the last ``h1`` and some paragraph text.
        story: the main content element, which has the most text in its own paragraphs, weighted
            in favour of elements under a heading.
        title: a heading that starts the main content or immediately precedes it.
    """

    def __init__(self, page: Page) -> None:
        self.first: dict[Element, Block] = {}
        self._sizes = Counter()
        self._links = Counter()
        paragraph_chars = Counter()
        own_chars = Counter()
        parents = {element.parent for element in page.elements}
        for block in page.blocks:
            element, text_chars = block.element, len(block.text) * (
                1 - block.link_share
            )
            is_plain_leaf_div = (
                element.tag == "div"
                and not element.attributes
                and element not in parents
            )
            own_chars[
                (
                    element.parent
                    if is_plain_leaf_div or element.tag in _PARAGRAPH_TAGS
                    else element
                )
            ] += text_chars
            paragraph_chars[element] += text_chars * (element.tag == "p")
            self._sizes[element] += text_chars
            self._links[element] += len(block.text) - text_chars
            while element and element not in self.first:
                self.first[element], element = block, element.parent
        for element in reversed(page.elements):
            for totals in (self._sizes, self._links, paragraph_chars):
                totals[element.parent] += totals[element]

        headlines = [
            block.element for block in page.blocks if block.element.tag == "h1"
        ]
        ancestors = _self_and_ancestors(headlines[-1]) if headlines else []
        self.headed = next(
            (element for element in ancestors if paragraph_chars[element]), None
        )
        is_whole_page = (
            self._sizes[self.headed] == self._sizes[None] > 2 * own_chars[self.headed]
        )
        if self.headed and is_whole_page and self.headed is not headlines[-1].parent:
            self.headed = None

        def score_content(element: Element) -> float:
            first_tag = self.first[element].element.tag
            is_under_headline = self.headed and self.headed in (element, element.parent)
            return own_chars[element] * (
                4 if is_under_headline else 2 if first_tag in _HEADING_TAGS else 1
            )

        self.story = max(own_chars, key=score_content, default=None)
        self._around = set(_self_and_ancestors(self.story))
        start = next(
            (i for i, b in enumerate(page.blocks) if b is self.first[self.story]), 0
        )
        title_candidates = reversed(page.blocks[max(0, start - 1) : start + 1])
        self.title = next(
            (block for block in title_candidates if block.element.tag in _HEADING_TAGS),
            None,
        )

    def describe(self, element: Element, is_inside: bool) -> list[str]:
        """Return an element's tag and attribute features, given its relation to the main content."""
        is_plain = element.tag in _NEUTRAL_TAGS and not element.attributes
        if is_plain or element.tag in ("html", "body"):
            return []
        relation = (
            "around" if element in self._around else "inside" if is_inside else "apart"
        )
        text_chars = self._sizes[element]
        link_chars = self._links[element]
        first_block = self.first[element]
        features = (
            [] if element.tag in _NEUTRAL_TAGS else [f"in:{element.tag}:{relation}"]
        )
        if element.tag not in _PARAGRAPH_TAGS:
            features.append(
                f"linked:{relation}:{int(3 * link_chars / (text_chars + link_chars) + 0.5)}"
            )
        if element.tag == "article":
            size_bucket = min(3, int(4 * text_chars / max(1, self._sizes[self.story])))
            features.append(
                f"article:{relation}:{size_bucket}:{first_block.element.tag == 'h1'}"
            )

        attribute_pairs = _ATTRIBUTE_PATTERN.findall(element.attributes)
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in reversed(attribute_pairs)
        }
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
            features.append("hidden")

        names = [*attributes.get("class", "").split(), attributes.get("role", "")]
        names += [element.tag] * ("-" in element.tag)
        # A section's id is usually a link anchor that repeats its heading.
        is_anchor = element.tag == "section" or element.tag in _HEADING_TAGS
        for name, kind in [
            *((name, "name") for name in names),
            (attributes.get("id", ""), "id"),
        ]:
            tokens = [
                token.lower()[:_STEM_LENGTH]
                for token in _NAME_TOKEN_PATTERN.findall(name)
            ]
            kind = (
                "anchor" if kind == "id" and is_anchor and len(tokens) > 1 else "name"
            )
            for index, token in enumerate(tokens):
                position = (
                    "whole" if len(tokens) == 1 else "later" if index else "first"
                )
                features.append(f"{kind}:{token}:{relation == 'around'}:{position}")
                features.append(
                    f"{kind}:{token}:{relation == 'around' and position == 'later'}"
                )
        return features


def _self_and_ancestors(element: Element | None) -> list[Element]:
    """Return an element and its ancestors, nearest first."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path
