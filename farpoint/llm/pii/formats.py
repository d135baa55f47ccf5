"""Regex patterns for strict PII formats, and validation rules that apply to any formatting."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Group 1 captures the PII value. A failed attempt consumes its whole run to keep the scan linear.
_PII_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_LOOSE_EMAIL_PATTERN = re.compile(
    r"(?i).(?:(?:@|[\[(]at[\])]).+(?:\.|dot)| at .+ dot )."
)
_STRICT_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}
_LOOSE_DIGIT_COUNTS = {"card": range(14, 20), "phone": range(8, 16)}
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII span covering code point offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII pattern, ordered by kind and start."""
    for kind in KINDS if "@" in text else KINDS[1:]:
        yield from (
            Span(kind, *match.span())
            for match in _PII_PATTERNS[kind].finditer(text)
            if match[1]
        )


def find_strict_spans(text: str) -> list[Span]:
    """Return valid ``find_pattern_spans`` matches: cards need 16 to 19 digits, phones 8 to 15."""
    return [
        span
        for span in find_pattern_spans(text)
        if is_valid_span(text, span, _STRICT_DIGIT_COUNTS)
    ]


def is_valid_span(
    text: str, span: Span, digit_counts: dict[str, range] = _LOOSE_DIGIT_COUNTS
) -> bool:
    """Check that a span has valid structure and digits for its kind, regardless of separators."""
    span_text = text[span.start : span.end]
    if span.kind == "email":
        return _LOOSE_EMAIL_PATTERN.search(span_text) is not None
    digit_groups = re.findall("[0-9]+", span_text)
    if span.kind == "ip":
        return len(digit_groups) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in digit_groups
        )
    digits = "".join(digit_groups)
    if len(digits) not in digit_counts[span.kind]:
        return False
    return span.kind == "phone" or luhn_checksum(digits) == 0


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[0::2]) + sum(_LUHN_DOUBLED[value] for value in values[1::2])
    ) % 10
