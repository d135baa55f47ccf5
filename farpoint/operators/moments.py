"""Exact count, sum and sum of squares of scores, with support for retracting scores.

This allows a threshold to be updated incrementally from the changed rows alone. In floating
point, subtracting one huge score would lose the others to catastrophic cancellation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MANTISSA_BITS, _LEAST_EXPONENT = 53, -1074
_HALF_BITS = 28


@dataclass(frozen=True)
class Moments:
    """Exact moments of ``count`` scores. The sums exclude the ``overflowed`` non-finite ones."""

    count: int = 0
    overflowed: int = 0
    total: Fraction = Fraction(0)
    squares: Fraction = Fraction(0)

    @classmethod
    def of(cls, changes_df: DataFrame) -> Moments:
        """Compute the delta from adding ``ia`` and retracting ``ia_before``, ignoring nulls.

        A double is an integer mantissa times a power of two. Mantissas are summed per exponent
        (about 2,000 values) and split into high and low halves so that squaring cannot overflow.
        """
        score = F.col("score")
        signed_df = changes_df.selectExpr(
            "stack(2, 1, ia, -1, ia_before) AS (sign, score)"
        ).dropna()
        magnitude = F.floor(F.log2(F.abs(score)))
        exponent = F.greatest(magnitude - _MANTISSA_BITS, F.lit(_LEAST_EXPONENT))
        scaled_df = signed_df.withColumn(
            "exponent", F.when(F.abs(score) < math.inf, exponent)
        )
        scaled_df = scaled_df.withColumn(
            "integer", (score / F.pow(2, "exponent")).cast("long")
        )

        mantissa = F.col("integer")
        high = F.shiftright(mantissa, _HALF_BITS)
        low = mantissa.bitwiseAND(2**_HALF_BITS - 1)
        terms = (F.lit(1), mantissa, high * high, high * low, low * low)
        sums = (F.sum((F.col("sign") * term).cast("decimal(28, 0)")) for term in terms)
        moments = cls()
        for power, count, *term_sums in (
            scaled_df.groupBy("exponent").agg(*sums).collect()
        ):
            if power is None:
                moments += cls(int(count), int(count))
                continue
            scale, (total, high_sq, cross, low_sq) = Fraction(2) ** power, map(
                int, term_sums
            )
            squares = (high_sq << 2 * _HALF_BITS) + (2 * cross << _HALF_BITS) + low_sq
            moments += cls(int(count), 0, total * scale, squares * scale**2)
        return moments

    @classmethod
    def from_text(cls, fields: Sequence[str]) -> Moments:
        """Deserialize the output of ``as_text``."""
        return cls(*map(int, fields[:2]), *map(Fraction, fields[2:]))

    def as_text(self) -> list[str]:
        """Serialize the fields losslessly as strings for storage in JSON."""
        return list(map(str, astuple(self)))

    def __add__(self, other: Moments) -> Moments:
        return Moments(*(a + b for a, b in zip(astuple(self), astuple(other))))

    def threshold(self, sigmas: float) -> float | None:
        """Return the mean plus ``sigmas`` sample standard deviations, or None if ``count < 2``."""
        if self.count < 2:
            return None
        if self.overflowed:
            return math.nan
        mean = self.total / self.count
        variance = (self.squares - mean * self.total) / (self.count - 1)
        stddev = (Decimal(variance.numerator) / variance.denominator).sqrt()
        return float(mean) + sigmas * float(stddev)
