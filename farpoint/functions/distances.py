"""Distance metrics for feature vectors.

Each built-in metric has a NumPy implementation for neighbour search and a Spark expression for
DataFrames of pairs. Both sum coordinates from left to right, so their results are bit-identical.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.functions import screens

# Decimal places for the rounded Euclidean distance and for transaction scores.
DECIMALS = 9

# Unrolled expressions use Spark codegen; above this width they become too large to compile.
_MAX_UNROLLED_WIDTH = 24


@dataclass(frozen=True)
class Metric:
    """A symmetric, non-negative distance that is 0 between equal vectors.

    The triangle inequality is not required.

    Attributes:
        name: identifier used in reports and on the command line.
        arrays: NumPy implementation. Takes two broadcastable arrays with coordinates on the first
            axis and reduces over that axis to return their distances.
        column: Spark implementation. Takes two ``array<double>`` columns and their width, if
            known. Only required by ``pairwise_distances``.
        monotone: whether the distance is non-decreasing in each absolute coordinate difference.
            If so, a search can prune distant regions; otherwise it compares every pair.
        triangle: whether the triangle inequality holds, which allows more pruning of
            high-dimensional vectors.
        screen: prefilter that cheaply estimates distances from queries, targets and radii to avoid
            most calls to ``arrays``. Returns ``None`` for unsupported vectors.
        band: maps a vector column to a bucket key. Vectors in a bucket are at distance 0 from each
            other, and those nearest to any query are first or last in the bucket's sort order.
        score_decimals: decimal places to round distance sums to, for discrete metrics whose equal
            sums must tie exactly.
    """

    name: str
    arrays: Callable[[np.ndarray, np.ndarray], np.ndarray]
    column: Callable[[Column, Column, int | None], Column] | None = None
    monotone: bool = False
    screen: (
        Callable[[np.ndarray, np.ndarray, np.ndarray], screens.Estimates | None] | None
    ) = None
    band: Callable[[Column], Column] | None = None
    score_decimals: int | None = None
    triangle: bool = False


def sum_in_order(terms: np.ndarray) -> np.ndarray:
    """Sum over the first axis from left to right, in place; ``np.sum`` may regroup the terms."""
    total = terms[0]
    for term in terms[1:]:
        total += term
    return total


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a non-negative double in floating point, exactly matching the NumPy implementation."""
    shifted = value * 10.0**decimals + 0.5
    # ``floor`` saturates at the max bigint. Larger doubles are integral and unaffected by "- 1".
    return F.greatest(F.floor(shifted).cast("double"), shifted - 1) / 10.0**decimals


def _abs_diffs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    diffs = a - b
    return np.abs(diffs, out=diffs)


def _euclidean(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    diffs = a - b
    return np.sqrt(sum_in_order(np.square(diffs, out=diffs)))


def _aggregate_abs_diffs(
    a: Column, b: Column, width: int | None, merge: Callable[[Column, Column], Column]
) -> Column:
    if width and width <= _MAX_UNROLLED_WIDTH:
        return reduce(
            merge, (F.abs(F.get(a, i) - F.get(b, i)) for i in range(width)), F.lit(0.0)
        )
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), merge)


def _euclidean_column(a: Column, b: Column, width: int | None) -> Column:
    return F.sqrt(
        _aggregate_abs_diffs(a, b, width, lambda acc, diff: acc + diff * diff)
    )


MANHATTAN = Metric(
    "manhattan",
    arrays=lambda a, b: sum_in_order(_abs_diffs(a, b)),
    column=lambda a, b, width: _aggregate_abs_diffs(
        a, b, width, lambda acc, diff: acc + diff
    ),
    monotone=True,
    screen=screens.on_grid,
    triangle=True,
)
CHEBYSHEV = Metric(
    "chebyshev",
    arrays=lambda a, b: _abs_diffs(a, b).max(axis=0),
    column=lambda a, b, width: _aggregate_abs_diffs(
        a, b, width, lambda acc, diff: F.greatest(acc, diff)
    ),
    monotone=True,
    triangle=True,
)
EUCLIDEAN = Metric(
    "euclidean",
    arrays=lambda a, b: np.floor(_euclidean(a, b) * 10.0**DECIMALS + 0.5)
    / 10.0**DECIMALS,
    column=lambda a, b, width: round_half_up(_euclidean_column(a, b, width), DECIMALS),
    monotone=True,
    screen=screens.by_dot_product,
    triangle=True,
)
EUCLIDEAN_RAW = replace(
    EUCLIDEAN, name="euclidean_raw", arrays=_euclidean, column=_euclidean_column
)

METRICS = {
    metric.name: metric for metric in (MANHATTAN, EUCLIDEAN, CHEBYSHEV, EUCLIDEAN_RAW)
}


def transaction_metric(
    near: float = 50.0,
    far: float = 2000.0,
    day_weight: float = 0.2,
    amount_weight: float = 0.8,
) -> Metric:
    """Build a distance metric for ``[day of month, amount]`` vectors.

    Each day of difference adds ``day_weight``. The amount difference adds 0 if it is at most
    ``near``, ``amount_weight`` if it is at least ``far``, and half of that weight otherwise.
    """
    if not 0 <= near < far or day_weight < 0 or amount_weight < 0:
        raise ValueError(
            "bands must satisfy 0 <= near < far, and weights must not be negative"
        )
    # Scale the weights to integers so that 3 * 0.2 and 0.2 + 0.4 give the same double as 0.6.
    weights = Fraction(str(day_weight)), Fraction(str(amount_weight)) / 2
    scale = math.lcm(*(weight.denominator for weight in weights))
    day_cost, tier_cost = (float(weight * scale) for weight in weights)

    def array_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        day_diff, amount_diff = _abs_diffs(a, b)
        tier = np.add(amount_diff > near, amount_diff >= far, dtype=np.int8)
        return (day_diff * day_cost + tier * tier_cost) / float(scale)

    def column_distance(a: Column, b: Column, _width: int | None) -> Column:
        day_diff = F.abs(a[0] - b[0])
        amount_diff = F.abs(a[1] - b[1])
        tier = (amount_diff > near).cast("int") + (amount_diff >= far).cast("int")
        return (day_diff * day_cost + tier * tier_cost) / float(scale)

    def bucket_key(vector: Column) -> Column:
        # Division by a power of two is exact, and adding 0.0 normalizes -0.0 to 0.0.
        width = 2.0 ** (math.frexp(near)[1] - 1)
        return F.struct(
            vector[0].alias("day"), (F.rint(vector[1] / width) + 0.0).alias("amount")
        )

    return Metric(
        "transaction",
        array_distance,
        column_distance,
        monotone=True,
        band=bucket_key if near >= 1 else None,
        score_decimals=DECIMALS,
    )


TRANSACTION = transaction_metric()
