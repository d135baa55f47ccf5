"""Detect secrets in text using known formats and sliding-window entropy.

The scan is a single column expression of Spark built-ins, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.spans import find_spans, find_spans_within, let, redact

FORMAT_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_KEY_PATTERN = "[0-9a-f]{32,}"
# Shorter slash-delimited segments of a random key are too often mistaken for words.
_MIN_SEGMENT_LENGTH = 3


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from ``alphabet``.

    A run is a secret if any ``window`` consecutive characters have at least ``min_bits`` of entropy.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# Components of an identifier: words, and the connectors between them, such as XML, By, v2 or 2018.
_WORD_PATTERN = "[A-Za-z][a-z]{2,}+"
_CONNECTOR_PATTERN = (
    "(?:[A-Z]{2,5}(?![a-z])|[A-Z][a-z](?![a-z])|(?<![A-Za-z0-9])[a-z]{1,2}+(?![a-z]))"
)

# Known false positives: strings that look random but are not credentials.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity checksums
    r"(?i)example|placeholder|changeme|dummy|x{6}",  # documentation placeholders
    r"(?i)abcdefgh|01234567|12345678",  # sequential letters and digits
    r"^[0-9+/_-]++$",  # numbers and dates
    r"^(?:[A-Z]*+[a-z]*+(?:[+/_-]++|$))++$",  # plain words
    r"^(?:[A-Z]?[a-z]{3,}+|[A-Z][a-z](?=[A-Z][a-z]{3})|[/_-]v?[0-9]*+)++[0-9]{0,4}$",  # identifiers
    rf"^(?=.*[A-Z_-])(?=.*[a-z]{{5}})(?:{_CONNECTOR_PATTERN}?[0-9]{{0,4}}+(?:{_WORD_PATTERN}|[_-]|$))++$",  # compound identifiers
)


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that ``find_secret_spans`` finds in ``text``.

    A null or empty text has no spans, and long texts are never truncated. Null and duplicate ids
    pass through, empty input returns no rows, and other columns are ignored regardless of name.
    """
    return docs.select(
        "doc_id",
        find_secret_spans(F.col("text"), char_classes, allow_list).alias("spans"),
    )


def redact_secrets(docs: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` with ``replacement``; a null text stays null."""
    return docs.withColumn(
        "text", redact(F.col("text"), find_secret_spans(F.col("text")), replacement)
    )


def find_secret_spans(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return secret spans sorted by start, with ties in ``FORMAT_KINDS``, ``char_classes`` order.

    Three formats are always reported: a value of 8 or more characters assigned to a name such as
    ``password``, an access key id, and 32 or more hex digits. Each character class adds the runs of
    its alphabet that reach its entropy threshold, unless an ``allow_list`` pattern matches in the
    run. Path segments are checked against the allow list individually, and only the matching
    segments are excluded.
    """
    text = F.coalesce(text, F.lit(""))

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    spans = F.concat(
        find_spans(text, "assign", _ASSIGNMENT_PATTERN, has_long_value),
        find_spans(text, "access", _ACCESS_KEY_PATTERN),
        find_spans(text, "hex", _HEX_KEY_PATTERN),
        *(
            _find_high_entropy_spans(text, char_class, allow_list)
            for char_class in char_classes
        ),
    )
    keyed_spans = F.transform(
        spans, lambda span, i: F.struct(span.start, i, span.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"]


def max_window_entropy(
    run: Column, char_class: CharacterClass, early_stop_bits: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits, over all sliding windows of ``run``.

    The run must be at least one window long. A window of w characters with counts c has entropy
    ``log2(w) - sum(c * log2(c)) / w``. Each step changes two counts, so the sum is updated
    incrementally. Counting stops at the first window whose entropy exceeds ``early_stop_bits``.
    """
    width = char_class.window
    terms = [0.0, *(count * math.log2(count) for count in range(1, width + 2))]
    term_deltas = F.array(
        *(F.lit(after - before) for before, after in zip(terms, terms[1:]))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = F.when(i >= width, symbols[i - width]).otherwise(-1)
            increment = term_deltas[acc.counts[incoming]]
            decrement = F.when(
                i >= width, term_deltas[acc.counts[outgoing] - 1]
            ).otherwise(0.0)
            total = acc.total + increment - decrement
            counts = F.transform(
                acc.counts,
                lambda n, symbol: F.when(symbol == incoming, n + 1)
                .when(symbol == outgoing, n - 1)
                .otherwise(n),
            )
            min_total = F.when(i < width, total).otherwise(F.least(acc.least, total))
            is_done = (i >= width) & (
                acc.least < (math.log2(width) - early_stop_bits) * width - 1e-9
            )
            return F.when(is_done | (incoming == outgoing), acc).otherwise(
                make_state(counts, total, min_total)
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0.0), F.lit(0.0)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        ).least

    symbols = F.transform(
        F.split(run, ""), lambda c: F.position(c, F.lit(char_class.alphabet)) - 1
    )
    return math.log2(width) - let(symbols, find_min_total) / width


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    run_pattern = f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}"

    def is_high_entropy(run: Column) -> Column:
        return (
            max_window_entropy(run, char_class, char_class.min_bits)
            >= char_class.min_bits
        )

    def mask_if_allowed(segment: Column) -> Column:
        is_allowed = (F.length(segment) >= _MIN_SEGMENT_LENGTH) & segment.rlike(
            allow_pattern
        )
        return F.when(is_allowed, F.repeat(F.lit(" "), F.length(segment))).otherwise(
            segment
        )

    def scan_run(run: Column) -> Column:
        masked = F.array_join(F.transform(F.split(run, "/"), mask_if_allowed), "/")
        masked = F.regexp_replace(masked, "(?<= )/|/(?= )", " ")
        return find_spans(
            masked,
            char_class.kind,
            run_pattern,
            lambda r: ~r.rlike(allow_pattern) & is_high_entropy(r),
        )

    return find_spans_within(text, run_pattern, scan_run)
