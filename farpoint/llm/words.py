"""Vectorized tokenization of text batches into 64-bit word hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farpoint.llm.batches import RaggedArray, concat_ranges, utf8_bytes

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)
_LONG_WORD_BYTES = 8 * _LANE_BYTES

# Inclusive code point ranges of scripts written without spaces: Thai to Myanmar, Khmer,
# kana to the Han ideographs, compatibility ideographs, half-width kana and the rare ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)
# Inclusive ranges of typographic quotes, dashes, spaces, symbols and full-width punctuation.
_PUNCTUATION_RANGES = (
    (0x0080, 0x00BF),
    (0x2000, 0x303F),
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each bit depends on all others."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def hash_whitespace_words(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    encoded = utf8_bytes(pc.ascii_lower(texts), " ")
    return _hash_runs(
        encoded,
        (encoded.values != 0x20) & ((encoded.values < 0x09) | (encoded.values > 0x0D)),
    )


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash each lowercased alphanumeric token, ignoring punctuation and whitespace.

    In scripts written without spaces, each character is a separate token.
    """
    encoded = utf8_bytes(pc.utf8_lower(texts), " ")
    byte_values = encoded.values
    token_mask = (
        (byte_values - ord("a") < 26)
        | (byte_values - ord("0") < 10)
        | (byte_values >= 0x80)
    )
    starts = np.flatnonzero((byte_values == 0xC2) | (byte_values >= 0xE0))
    code_points, lengths = _decode_utf8(byte_values, starts)
    is_punct, is_unspaced = (
        _in_ranges(code_points, ranges)
        for ranges in (_PUNCTUATION_RANGES, _UNSPACED_SCRIPT_RANGES)
    )
    token_mask[
        concat_ranges(starts[is_punct | is_unspaced], lengths[is_punct | is_unspaced])
    ] = False
    return _hash_runs(encoded, token_mask, starts[is_unspaced], lengths[is_unspaced])


def hash_windows(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per complete sliding window, combining the words at the given ``offsets``."""
    num_windows = max(0, len(word_hashes) - max(offsets))
    hashes = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        hashes += word_hashes[offset : offset + num_windows]
        hashes *= np.uint64(_GOLDEN)
    return hashes


def hash_spans(
    byte_values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty byte spans, vectorized across spans in eight-byte lanes."""
    padded = np.concatenate([byte_values, np.zeros(_LANE_BYTES, np.uint8)])
    lanes = np.ndarray(len(byte_values), "<u8", padded, strides=(1,))

    def read_lane(spans: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            lanes[starts[spans] + offset]
            & _LANE_MASKS[np.minimum(lengths[spans] - offset, _LANE_BYTES)]
        )

    hashes = mix64(mix64(read_lane(slice(None), 0)) + lengths.astype(np.uint64))
    remaining = np.flatnonzero(lengths > _LANE_BYTES)
    for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
        hashes[remaining] = mix64(hashes[remaining] + read_lane(remaining, offset))
        remaining = remaining[lengths[remaining] > offset + _LANE_BYTES]
    for span in remaining:
        hashes[span] = xxhash.xxh3_64_intdigest(
            padded[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def _decode_utf8(
    byte_values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and byte lengths of the multi-byte characters at ``starts``."""
    lead_bytes = byte_values[starts].astype(np.int64)
    lengths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> lengths)
    for offset in range(1, 4):
        remaining = np.flatnonzero(lengths > offset)
        code_points[remaining] = (
            code_points[remaining] << 6 | byte_values[starts[remaining] + offset] & 0x3F
        )
    return code_points, lengths


def _in_ranges(
    code_points: np.ndarray, ranges: Sequence[tuple[int, int]]
) -> np.ndarray:
    return (
        np.searchsorted(np.add(ranges, (0, 1)).ravel(), code_points, "right") % 2 == 1
    )


def _hash_runs(
    encoded: RaggedArray, token_mask: np.ndarray, *extra_spans: np.ndarray
) -> RaggedArray:
    """Hash the runs in ``token_mask``, merged in order with ``extra_spans`` (starts, lengths)."""
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts, lengths = boundaries[0::2], boundaries[1::2] - boundaries[0::2]
    if extra_spans and len(extra_spans[0]):
        insert_at = np.searchsorted(starts, extra_spans[0])
        starts, lengths = (
            np.insert(base, insert_at, extra)
            for base, extra in zip((starts, lengths), extra_spans)
        )
    return RaggedArray(
        hash_spans(encoded.values, starts, lengths),
        np.searchsorted(starts, encoded.offsets),
    )
