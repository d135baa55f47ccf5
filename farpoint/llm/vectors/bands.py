"""Locality-sensitive hashing (LSH) with bands of sign bits from randomly rotated vectors.

Two vectors at an angle a share a sign bit with probability ``1 - a / pi`` (Charikar, 2002), for any
data distribution. Recall therefore depends only on the settings; the data only affects the cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from farpoint.llm.vectors.codes import rotate

_MAX_BITS = 40


@dataclass(frozen=True)
class Banding:
    """An LSH scheme of ``bands`` keys with ``bits`` sign bits each. Defaults to a single bucket."""

    bands: int = 1
    bits: int = 0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        max_collision_rate: float,
        min_cosine: float,
        miss_rate: float,
    ) -> Banding:
        """Choose the shortest keys that keep the sample's unlinked pairs within ``max_collision_rate``.

        Uses enough bands to miss at most ``miss_rate`` of the pairs at ``min_cosine``.
        """
        cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
        collision_probs = _sign_collision_probability(cosines[cosines < min_cosine])
        meets_target = (
            (collision_probs**bits).sum() <= max_collision_rate * len(cosines)
            for bits in range(_MAX_BITS)
        )
        if not (
            bits := next(
                (bits for bits, ok in enumerate(meets_target) if ok), _MAX_BITS
            )
        ):
            return cls()
        log_miss_per_band = math.log1p(
            -(_sign_collision_probability(min_cosine) ** bits)
        )
        return cls(math.ceil(math.log(miss_rate) / log_miss_per_band), bits)

    def keys(self, unit_vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return one row of band keys per unit vector."""
        rng = np.random.default_rng([seed, 1])
        signs = np.empty((len(unit_vectors), 0), bool)
        while signs.shape[1] < self.bands * self.bits:
            signs = np.hstack([signs, rotate(unit_vectors, rng) > 0])
        band_signs = signs[:, : self.bands * self.bits].reshape(
            len(unit_vectors), self.bands, self.bits
        )
        return band_signs @ (1 << np.arange(self.bits))


def pack_band_keys(keys: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack each row of keys into a signature of 32-bit words, with no padding between keys."""
    signs = (keys[..., None] >> np.arange(bits) & 1).reshape(len(keys), -1)
    return np.packbits(np.pad(signs, [(0, 0), (0, 32 - signs.shape[1] % 32)]), 1).view(
        np.int32
    )


def unpack_band_keys(signatures: np.ndarray, bands: int, bits: int) -> np.ndarray:
    """Unpack the first ``bands`` keys from each signature produced by ``pack_band_keys``."""
    signs = np.unpackbits(signatures.view(np.uint8), axis=1)[:, : bands * bits]
    return signs.reshape(len(signs), bands, bits) @ (1 << np.arange(bits))


def _sign_collision_probability(cosines: np.ndarray | float) -> np.ndarray:
    return 1 - np.arccos(np.maximum(cosines, -1)) / math.pi
