"""Detect licenses in text using dictionary compression, then confirm them with a word-level diff."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import map_text_batches, sanitize_text
from farpoint.llm.license_templates import (
    CUE_REGEX,
    DECISIVE_WORDS,
    NEGATION_REGEX,
    RESTRICTION_REGEX,
    TEMPLATES,
    load_license_texts,
)
from farpoint.llm.spans import get_context_windows

_FINDINGS_SCHEMA = (
    "doc_id long, findings array<struct<license: string, start: long, end: long, saving: double, "
    "confirmed: boolean, missing: array<string>, added: array<string>>>"
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_SLICE_BYTES = 2**23
_SHORTLIST_SIZE = 8
_MIN_KEPT, _MAX_CHANGED = 0.7, 0.25
_MAX_GAP_WORDS = 4
# Templates with at least _BODY_WORDS words are full license bodies. Copies vary in names, addresses
# and numbering, so bodies are aligned on word n-grams and tolerate small differences anywhere.
_BODY_WORDS = 100
_BODY_RUN = 3
_BODY_GAP_WORDS = 200
_MIN_BODY_SAVING, _MAX_BODY_CHANGED = 0.5, 0.1
_NEGATION_PATTERN = re.compile(
    rf"(?i)({NEGATION_REGEX})(?:[^\w.!?]+\w+){{0,3}}[^\w.!?]*\Z"
)
_RESTRICTION_PATTERN = re.compile(f"(?i){RESTRICTION_REGEX}")
_CONTEXT_CHARS = 200


class Finding(NamedTuple):
    """A license match spanning the code points ``[start, end)``.

    Attributes:
        saving: bytes saved by compressing the surrounding block with the template as dictionary,
            as a fraction of the bytes saved on the template's own text.
        confirmed: true if the match is close and nothing in or near it negates or restricts the
            grant. A notice may differ in up to 25% of its words, but not in a name, number or
            negation; a full license body may differ in up to 10%.
        missing: template words that are absent from the matched text.
        added: words in the matched text but not the template, plus any negation or restriction.
    """

    license: str
    start: int
    end: int
    saving: float
    confirmed: bool
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    cue_regex: str = CUE_REGEX,
) -> DataFrame:
    """Scan the full ``text`` of every row for license notices, without a shuffle.

    The text around each match of ``cue_regex`` is a candidate block. Each block is compressed once
    per template, a ``(license, text)`` pair, using the template text as the dictionary. The
    templates that save the most bytes are then diffed against the block word by word. The default
    templates are the standard notices and full bodies of common licenses; a license that is only
    mentioned inside a body is not reported separately.

    Returns ``doc_id``, ``has_license``, the sorted confirmed ``licenses``, and all ``findings``
    ordered by start offset. An unconfirmed ``Finding`` is a modified notice that needs manual
    review. Ties between templates are broken by compression saving, then by template order. Null
    and empty texts have no findings, and long texts are never truncated. Null and duplicate ids
    pass through, empty input returns no rows, and other columns are ignored regardless of name.
    """
    templates = [*TEMPLATES, *load_license_texts()] if templates is None else templates
    cue_pattern = f"(?i){cue_regex}"
    if missing_cue := [
        name
        for name, license_text in templates
        if not re.search(cue_pattern, license_text)
    ]:
        raise ValueError(
            f"a template of {missing_cue[0]} has no cue, so it could never be found"
        )

    scanner = LicenseScanner(templates, cue_pattern)

    def scan_batch(batch: pa.RecordBatch) -> list:
        findings = [[] for _ in range(len(batch))]
        for row in np.flatnonzero(pc.match_substring_regex(batch["text"], cue_pattern)):
            findings[row] = scanner.scan(batch["text"][row].as_py())
        return [batch["doc_id"], findings]

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    confirmed = F.filter("findings", lambda finding: finding.confirmed)["license"]
    return map_text_batches(texts, scan_batch, _FINDINGS_SCHEMA, _SLICE_BYTES).select(
        "doc_id",
        (F.size(confirmed) > 0).alias("has_license"),
        F.array_sort(F.array_distinct(confirmed)).alias("licenses"),
        "findings",
    )


class _Word(NamedTuple):
    spelling: str
    start: int
    end: int


class _Template:
    """A license text and a compressor that uses it as a raw-content dictionary."""

    def __init__(self, name: str, license_text: str) -> None:
        self.name, self.length = name, len(license_text)
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(license_text)
        ]
        self.is_body, content = len(self.words) >= _BODY_WORDS, _encode_words(
            self.words
        )
        self._compressor = _compressor(self.is_body, content)
        baseline_size = len(_compressor(self.is_body).compress(content))
        self._full_saving = max(1, baseline_size - self._size(content))

    def saving(self, block: bytes, baseline_size: int) -> float:
        return (baseline_size - self._size(block)) / self._full_saving

    def _size(self, block: bytes) -> int:
        return len(self._compressor.compress(block))


class LicenseScanner:
    """Matches license notice and body templates against individual texts."""

    def __init__(self, templates: Sequence[tuple[str, str]], cue_pattern: str) -> None:
        self._wordings = templates
        self._cue = re.compile(cue_pattern)

    def scan(self, text: str) -> list[Finding]:
        """Return findings sorted by start. On overlap, prefer a license body, then the best score."""
        is_covered = np.zeros(len(text), bool)
        findings = []
        for templates in self._groups:
            blocks = self._blocks(
                text, is_covered, 2 * max(template.length for template in templates)
            )
            matches = [
                match
                for block in blocks
                for match in self._scan_block(text, block, templates)
            ]
            for _, finding in sorted(matches, key=lambda match: match[0], reverse=True):
                if not is_covered[finding.start : finding.end].any():
                    is_covered[finding.start : finding.end] = True
                    findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)

    @cached_property
    def _groups(self) -> list[list[_Template]]:
        """Body templates, then notice templates. Built per task, as compressors can't be pickled."""
        templates = [_Template(*pair) for pair in self._wordings]
        groups = (
            [t for t in templates if t.is_body == is_body] for is_body in (True, False)
        )
        return [group for group in groups if group]

    def _blocks(
        self, text: str, is_covered: np.ndarray, radius: int
    ) -> Iterator[list[_Word]]:
        """Yield the words around uncovered cues, splitting long spans into overlapping blocks."""
        cues = (cue for cue in self._cue.finditer(text) if not is_covered[cue.start()])
        for start, end in get_context_windows(cues, radius):
            for block_start in range(start, max(start + 1, end - radius), 2 * radius):
                yield _words(text, block_start, min(end, block_start + 3 * radius))

    def _scan_block(
        self, text: str, block: list[_Word], templates: list[_Template]
    ) -> Iterator[tuple[tuple, Finding]]:
        """Yield the best match in a block, then recurse into the words before and after it."""
        content = _encode_words([word.spelling for word in block])
        is_body = templates[0].is_body
        if not self._cue.search(content.decode()):
            return
        baseline_size = len(_compressor(is_body).compress(content))
        savings = [
            (template.saving(content, baseline_size), template)
            for template in templates
        ]
        ranked = sorted(savings, key=lambda entry: entry[0], reverse=True)[
            :_SHORTLIST_SIZE
        ]
        min_saving = _MIN_BODY_SAVING if is_body else 0
        matches = (
            _compare(text, block, *entry) for entry in ranked if entry[0] > min_saving
        )
        if best := max(filter(None, matches), key=lambda match: match[0], default=None):
            yield best
            before = [word for word in block if word.end <= best[1].start]
            after = [word for word in block if word.start >= best[1].end]
            for sub_block in (before, after):
                yield from self._scan_block(text, sub_block, templates)


def _compressor(
    is_body: bool, dict_content: bytes | None = None
) -> zstandard.ZstdCompressor:
    """Build a zstd compressor.

    Notices use optimal parsing without short matches, so chance matches barely affect the size.
    """
    if is_body:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=2**18
        )
    else:
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT,
            min_match=6,
            search_log=4,
            target_length=64,
        )
    dictionary = dict_content and zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_word(word: str) -> str:
    normalized = word.lower().removesuffix(".0")
    return _CANONICAL_SPELLINGS.get(normalized, normalized)


def _words(text: str, start: int, end: int) -> list[_Word]:
    return [
        _Word(_normalize_word(word[0]), *word.span())
        for word in _WORD_PATTERN.finditer(text, start, end)
    ]


def _encode_words(words: Sequence[str]) -> bytes:
    """Join and encode words, padded with spaces because zstd skips matches near either end."""
    return f"        {' '.join(words)}        ".encode()


def _compare(
    text: str, block: list[_Word], saving: float, template: _Template
) -> tuple[tuple, Finding] | None:
    """Diff a template against a block and return ``(score, finding)``, or None if too few words match."""
    tokens = [word.spelling for word in block]
    template_size = len(template.words)
    runs = _find_best_matching_blocks(template, tokens)
    num_matched = sum(run.size for run in runs)
    if num_matched < _MIN_KEPT * template_size:
        return None
    start_idx = runs[0].b
    end_idx = runs[-1].b + runs[-1].size
    matched_in_template = {run.a + i for run in runs for i in range(run.size)}
    matched_in_block = {run.b + i for run in runs for i in range(run.size)}
    missing = [
        word for i, word in enumerate(template.words) if i not in matched_in_template
    ]
    added = [tokens[i] for i in range(start_idx, end_idx) if i not in matched_in_block]

    start = block[start_idx].start
    end = block[end_idx - 1].end
    changed = missing + added
    negation = _NEGATION_PATTERN.search(text[max(0, start - _CONTEXT_CHARS) : start])
    sentence_tail = re.split(r"[.!?]\s", text[end : end + _CONTEXT_CHARS])[0]
    restriction = "-NC" not in template.name and _RESTRICTION_PATTERN.search(
        " ".join([*added, sentence_tail])
    )
    if template.is_body:
        is_close = len(changed) <= _MAX_BODY_CHANGED * template_size
    else:
        has_decisive_change = any(
            word in DECISIVE_WORDS or word[0].isdigit() for word in changed
        )
        is_close = not has_decisive_change and len(changed) <= _MAX_CHANGED * (
            template_size + len(added)
        )
    disqualifiers = (negation and negation[1], restriction and restriction[0])
    added += [phrase.lower() for phrase in disqualifiers if phrase]
    confirmed = is_close and not any(disqualifiers)
    finding = Finding(template.name, start, end, saving, confirmed, missing, added)
    return (is_close, num_matched - len(changed)), finding


def _find_best_matching_blocks(template: _Template, block: list[str]) -> list[Match]:
    """Group matching word runs by proximity and return the group with the most matched words."""
    ngram_size, max_gap = (
        (_BODY_RUN, _BODY_GAP_WORDS) if template.is_body else (1, _MAX_GAP_WORDS)
    )
    sequences = (
        list(zip(*(words[n:] for n in range(ngram_size))))
        for words in (template.words, block)
    )
    groups, prev = [], Match(0, 0, 0)
    for a, b, size in SequenceMatcher(
        None, *sequences, autojunk=False
    ).get_matching_blocks()[:-1]:
        if not groups or b - prev.b - prev.size > max_gap:
            groups.append([])
        overlap = max(0, prev.a + prev.size - a, prev.b + prev.size - b)
        groups[-1].append(
            prev := Match(a + overlap, b + overlap, size + ngram_size - 1 - overlap)
        )
    return max(groups, key=lambda runs: sum(run.size for run in runs), default=[])
