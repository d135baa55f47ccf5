"""Shingle sets, MinHash samples, band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from farpoint.llm.batches import RaggedArray, concat_ranges
from farpoint.llm.words import hash_windows, mix64, hash_whitespace_words


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    Attributes:
        min_percent: Minimum Jaccard similarity of the shingle sets, in percent, to link documents.
        shingle_words: Number of words per shingle.
        samples: Number of MinHash samples per document.
        sketch_bits: Size of the parity bitmap the samples are hashed into; a multiple of 64.
        miss_rate: False negative rate for a pair exactly at the threshold, applied separately to
            the bands and the sketches. It drops quickly for more similar pairs.
        block_shingles: Total shingles per block of documents; a task holds two blocks at a time.
        block_documents: Number of documents per block when the documents are short.
    """

    min_percent: int = 80
    shingle_words: int = 5
    samples: int = 256
    sketch_bits: int = 1_024
    miss_rate: float = 1e-6
    block_shingles: int = 2**19
    block_documents: int = 1_024

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent < 100
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                f"need 0 < min_percent < 100 and whole 64-bit sketch words: {self}"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and band size, using the largest size that satisfies ``miss_rate``."""
        for band_size in range(min(32, self.samples), 0, -1):
            collision_prob = (self.min_percent / 100) ** band_size
            n_bands = math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if n_bands * band_size <= self.samples:
                return n_bands, band_size
        raise ValueError(f"too few samples for this threshold and miss rate: {self}")

    @property
    def least_estimate(self) -> float:
        """The estimated similarity below which a pair is rejected without exact verification."""
        similarity = self.min_percent / 100
        load_factor = 2 * self.samples * (1 - similarity) / self.sketch_bits
        sampling_variance = similarity * (1 - similarity) / self.samples
        sketch_variance = self.sketch_bits * (
            math.expm1(4 * load_factor) - 4 * load_factor
        )
        stddev = math.sqrt(
            sampling_variance + sketch_variance / (4 * self.samples) ** 2
        )
        # Subtract an extra standard deviation: the estimate's lower tail is heavier than normal.
        return NormalDist(similarity, stddev).inv_cdf(self.miss_rate) - stddev


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes, padding short texts to one shingle."""
    words = hash_whitespace_words(texts)
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    words = RaggedArray.of_lengths(padded, words.lengths + pad_lengths)

    counts = np.maximum(words.lengths - shingle_words + 1, 0)
    hashes = hash_windows(words.values, range(shingle_words))[
        concat_ranges(words.offsets[:-1], counts)
    ]
    shingles = RaggedArray.of_lengths(mix64(hashes), counts)
    for row in np.flatnonzero(counts > 1):
        shingles.row(row).sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return RaggedArray(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )


def minhash_samples(shingles: RaggedArray, n_samples: int) -> np.ndarray:
    """Return a MinHash row per set from ``n_samples`` fixed permutations; empty sets use zero minima."""
    elements = shingles.values.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_samples + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    nonempty_rows = np.flatnonzero(shingles.lengths)
    starts = shingles.offsets[nonempty_rows]
    permuted = np.empty_like(elements)
    samples = np.zeros((len(shingles.lengths), n_samples), np.uint64)
    for column, multiplier in enumerate(multipliers):
        np.multiply(elements, multiplier, out=permuted)
        samples[nonempty_rows, column] = np.minimum.reduceat(permuted, starts)
    return mix64(samples | np.arange(n_samples, dtype=np.uint64) << 32)


def band_keys(samples: np.ndarray, n_bands: int, band_size: int) -> np.ndarray:
    """Return one LSH key per band of ``band_size`` samples; similar sets are likely to share one."""
    return (
        samples[:, : n_bands * band_size]
        .reshape(-1, n_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(samples: np.ndarray, n_bits: int) -> np.ndarray:
    """Return a parity bitmap per row, packed into 64-bit words, where each sample flips one bit."""
    bit_indices = (samples % n_bits).astype(np.int64) + n_bits * np.arange(
        len(samples)
    )[:, None]
    parities = np.zeros(len(samples) * n_bits, np.uint8)
    np.bitwise_xor.at(parities, bit_indices.ravel(), np.uint8(1))
    return np.packbits(parities).view(np.int64).reshape(len(samples), -1)


def estimate_similarity(
    sketch: np.ndarray, other_sketches: np.ndarray, n_samples: int
) -> np.ndarray:
    """Estimate Jaccard similarities from the XOR of odd sketches, where shared samples cancel out."""
    n_bits = 64 * sketch.shape[-1]
    hamming_distance = np.bitwise_count((sketch ^ other_sketches).view(np.uint64)).sum(
        axis=-1
    )
    return 1 + n_bits / (4 * n_samples) * np.log(
        np.maximum(1 - 2 * hamming_distance / n_bits, 1e-9)
    )
