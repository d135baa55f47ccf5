"""Detect and redact personally identifiable information (PII) in a DataFrame of documents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import slice_texts, sanitize_text
from farpoint.llm.pii.formats import KINDS, Span, is_valid_span, find_strict_spans
from farpoint.llm.pii.tagger import Tagger
from farpoint.llm.spans import SPANS_TYPE, redact

# Every strict format contains a digit or "@", so texts with neither can skip strict matching.
_STRICT_PREFILTER_PATTERN = "[0-9@]"
_SLICE_BYTES = 2**19
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def scan_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect PII in the ``text`` column of every row, without a shuffle.

    Returns ``doc_id``, ``strict`` (spans matching a standard format) and ``spans`` (the strict spans
    plus valid, non-overlapping tagger predictions, such as national phone numbers or obfuscated
    addresses). Both arrays are sorted by kind in ``KINDS`` order, then by start offset. Null or
    empty texts have no spans, and long texts are never truncated. Null and duplicate IDs pass
    through, empty input returns no rows, and other columns are ignored regardless of their names.
    """
    return docs.select("doc_id", _findings_column(tagger).alias("found")).select(
        "doc_id", "found.*"
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, marker: str = "[PRIVATE]"
) -> DataFrame:
    """Replace all PII in the ``text`` column with ``marker``, preserving nulls."""
    return docs.withColumn(
        "text", redact(F.col("text"), _findings_column(tagger).spans, marker)
    )


def find_personal_data(
    texts: pa.Array, tagger: Tagger
) -> list[tuple[list[Span], list[Span]]]:
    """Return a ``(strict_spans, all_spans)`` tuple for each text."""
    text_list, findings = texts.to_pylist(), []
    prefilter_matches = pc.match_substring_regex(
        texts, _STRICT_PREFILTER_PATTERN
    ).to_pylist()
    for text, may_have_strict, tagged_spans in zip(
        text_list, prefilter_matches, tagger.tag(text_list)
    ):
        strict_spans, is_covered = (
            find_strict_spans(text) if may_have_strict else []
        ), np.zeros(len(text), bool)
        for span in strict_spans:
            is_covered[span.start : span.end] = True
        non_overlapping = (
            span for span in tagged_spans if not is_covered[span.start : span.end].any()
        )
        extra_spans = [
            span for span in non_overlapping if _is_valid_standalone(text, span)
        ]
        findings.append(
            (strict_spans, sorted(strict_spans + extra_spans, key=_span_sort_key))
        )
    return findings


def _is_valid_standalone(text: str, span: Span) -> bool:
    """Return whether the span is valid and not part of a longer word or number."""
    adjacent_chars = (
        text[max(0, span.start - 1) : span.start] + text[span.end : span.end + 1]
    )
    return not re.search("[A-Za-z0-9]", adjacent_chars) and is_valid_span(text, span)


def _span_sort_key(span: Span) -> tuple[int, int]:
    return KINDS.index(span.kind), span.start


def _findings_column(tagger: Tagger) -> Column:
    @F.arrow_udf(f"strict {SPANS_TYPE}, spans {SPANS_TYPE}")
    def detect_pii(texts: pa.Array) -> pa.Array:
        chunks = slice_texts(texts, _SLICE_BYTES)
        findings = [
            row for chunk in chunks for row in find_personal_data(texts[chunk], tagger)
        ]
        return pa.array(
            findings, pa.struct({"strict": _SPANS_TYPE, "spans": _SPANS_TYPE})
        )

    return detect_pii(sanitize_text())
