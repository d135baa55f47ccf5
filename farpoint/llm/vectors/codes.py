"""Binary quantization of randomly rotated unit vectors, with error bounds (Gao and Long, 2024).

A vector's code consists of the signs of its rotated coordinates. Its correction factor is the inner
product of the vector with its own code. The inner product of a query vector with the code, divided
by that factor, is an unbiased estimate of their cosine similarity. The estimate stays unbiased when
the query is quantized to four bits per coordinate with stochastic rounding.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ROTATION_ROUNDS = 3
_CODE_WORD_BITS = 64
_MAX_QUANTIZATION_LEVEL = 15


class QuantizedVectors(NamedTuple):
    """Vectors quantized to about five bits per coordinate. Every field has one row per vector.

    Attributes:
        signs: the binary code, packed into 64-bit words.
        factor: the code's correction factor.
        levels: the rotated coordinates quantized to 16 levels around 0, packed into 64-bit words.
        step: the quantization step between adjacent levels.
    """

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    def rows(self, row_slice: slice) -> QuantizedVectors:
        """Return the codes of the vectors in ``row_slice``."""
        return QuantizedVectors(*(field[row_slice] for field in self))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(unit_vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Pad rows to a multiple of 64 dimensions and apply the same random orthogonal transform to each.

    The transform alternates random sign flips with the Hartley transform, so no matrix is stored.
    """
    rotated = np.pad(
        unit_vectors.astype(np.float32),
        [(0, 0), (0, -unit_vectors.shape[1] % _CODE_WORD_BITS)],
    )
    for signs in rng.choice(np.float32([-1, 1]), (_ROTATION_ROUNDS, rotated.shape[1])):
        spectrum = np.fft.fft(rotated * signs, norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return rotated


def encode(unit_vectors: np.ndarray, seed: int) -> QuantizedVectors:
    """Quantize unit vectors. Codes are only comparable when created with the same seed."""
    rng = np.random.default_rng(seed)
    rotated = rotate(unit_vectors, rng)
    magnitudes = np.abs(rotated)
    dim = rotated.shape[1]
    step = 2 * magnitudes.max(axis=1) / _MAX_QUANTIZATION_LEVEL
    unrounded_levels = rotated / step[:, None] + _MAX_QUANTIZATION_LEVEL / 2
    levels = np.clip(
        unrounded_levels + rng.random(dim), 0, _MAX_QUANTIZATION_LEVEL
    ).astype(np.uint8)
    return QuantizedVectors(
        np.packbits(rotated > 0, axis=1).view(np.int64),
        magnitudes.sum(axis=1) / dim**0.5,
        (levels[:, : dim // 2] << 4 | levels[:, dim // 2 :]).view(np.int64),
        step,
    )


def estimate_cosines(codes: QuantizedVectors, queries: QuantizedVectors) -> np.ndarray:
    """Estimate cosine similarities, with one row per vector in ``codes`` and one column per query."""
    signs = 2 * np.unpackbits(codes.signs.view(np.uint8), axis=1).astype(np.float32) - 1
    packed_levels = queries.levels.view(np.uint8)
    levels = np.hstack(
        [packed_levels >> 4, packed_levels & _MAX_QUANTIZATION_LEVEL], dtype=np.float32
    )
    dequantized = (levels - _MAX_QUANTIZATION_LEVEL / 2) * queries.step[:, None]
    return signs / (codes.factor[:, None] * signs.shape[1] ** 0.5) @ dequantized.T


def standard_errors(
    codes: QuantizedVectors, queries: QuantizedVectors, min_cosine: float
) -> np.ndarray:
    """Bound the standard error of each row of ``estimate_cosines``, for cosines >= ``min_cosine``."""
    dim = _CODE_WORD_BITS * codes.signs.shape[1]
    sign_variance = np.maximum(1 - codes.factor**2, 0) * (1 - min_cosine**2) / (dim - 1)
    rounding_variance = queries.step.max(initial=0) ** 2 / 4
    return np.sqrt(sign_variance + rounding_variance) / codes.factor
