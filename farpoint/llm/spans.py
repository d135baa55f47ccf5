"""Utilities for text spans, represented as ``array<struct<kind, start, end>>`` columns.

Positions are zero-based code point offsets, and ``end`` is exclusive. The column expressions work
within a row, use only Spark built-ins, and scale to texts with many spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reads it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Find the leftmost non-overlapping ``pattern`` matches, filtered by ``predicate`` if given."""

    def match_to_spans(match: Column, start: Column) -> Column:
        spans = F.array(_make_span(F.lit(kind), start, start + F.length(match)))
        return (
            F.when(predicate(match), spans).otherwise(_empty_spans())
            if predicate
            else spans
        )

    return _flat_map_matches(text, pattern, match_to_spans)


def find_spans_within(
    text: Column, pattern: str, find_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``find_fn`` to each match of ``pattern`` and return its spans relative to ``text``."""

    def find_and_shift(match: Column, start: Column) -> Column:
        return F.transform(
            find_fn(match), lambda s: _make_span(s.kind, start + s.start, start + s.end)
        )

    return _flat_map_matches(text, pattern, find_and_shift)


def count_spans_by_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def redact(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range of ``text`` covered by any spans with ``replacement``."""

    def replace_spans(spans: Column) -> Column:
        ends = F.array_sort(F.array_prepend(spans["end"], 0))
        starts = F.array_sort(F.array_append(spans["start"], F.length(text)))
        # With starts and ends sorted independently, each gap runs from the i-th end to the next start.
        gaps = F.filter(
            F.zip_with(
                ends, starts, lambda end, start: _make_span(F.lit("gap"), end, start)
            ),
            lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(spans)),
        )
        return F.array_join(
            F.flatten(F.transform(_blocks(gaps), extract_gap_texts)), replacement
        )

    def extract_gap_texts(gaps: Column) -> Column:
        block_start = gaps[0].start
        block_end = F.element_at(gaps, -1).end
        return let(
            F.substring(text, block_start + 1, block_end - block_start),
            lambda block_text: F.transform(
                gaps,
                lambda gap: F.substring(
                    block_text, gap.start - block_start + 1, gap.end - gap.start
                ),
            ),
        )

    return let(
        spans,
        lambda spans: F.when(F.size(spans) > 0, replace_spans(spans)).otherwise(text),
    )


def get_context_windows(
    matches: Iterable[re.Match], margin: int
) -> list[tuple[int, int]]:
    """Return the merged ``(start, end)`` ranges within ``margin`` characters of any match."""
    windows = []
    for match in matches:
        start = max(0, match.start() - margin)
        if windows and start <= windows[-1][1]:
            start = windows.pop()[0]
        windows.append((start, min(len(match.string), match.end() + margin)))
    return windows


def _flat_map_matches(
    text: Column, pattern: str, span_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``span_fn(match, start)`` to each match of ``pattern`` and flatten the results."""

    def map_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _cumulative_sum(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        spans_per_match = F.zip_with(
            matches, ends, lambda match, end: span_fn(match, end - F.length(match))
        )
        return F.flatten(spans_per_match)

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(F.size(matches) > 0, map_matches(matches)).otherwise(
            _empty_spans()
        ),
    )


def _make_span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def _empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def _blocks(items: Column) -> Column:
    """Split a non-empty array into blocks of at most ``_BLOCK_SIZE`` elements."""
    return let(
        items,
        lambda items: F.transform(
            F.sequence(F.lit(1), F.size(items), F.lit(_BLOCK_SIZE)),
            lambda start: F.slice(items, start, _BLOCK_SIZE),
        ),
    )


def _cumulative_sum(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array, in blocks because each append copies it."""

    def prefix_sums(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def blockwise_prefix_sums(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(F.lit(0), totals), 1, F.size(blocks))
        return F.zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(prefix_sums(offset, block), 2, _BLOCK_SIZE),
        )

    return F.flatten(let(_blocks(values), blockwise_prefix_sums))
