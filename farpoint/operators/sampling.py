"""Deterministic sampling, batch splitting, block assignment and pivot selection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.draws import DEFAULT_SEED, batch_number, uniform_hash, id_hash
from farpoint.sources.scratch import materialize


def sample_fraction(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``fraction`` of the ids without replacement. Smaller fractions give subsets."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, got {fraction}")
    return df.filter(uniform_hash("sample", seed) < fraction)


def split_weighted(
    df: DataFrame, num_batches: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``batch_no``: batches 1 to ``num_batches - 1`` get 10% of ids each, batch 0 the rest."""
    return df.withColumn("batch_no", batch_number(num_batches, seed))


def random_blocks(
    points: DataFrame, block_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``block``, using the fewest blocks that average at most ``block_size`` rows."""
    num_blocks = max(1, math.ceil(points.count() / block_size))
    return points.withColumn("block", id_hash("block", seed) % num_blocks)


def select_pivots(
    points: DataFrame,
    fraction: float | Column,
    seed: int | Column = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample points with ``draw < fraction``, returning ``pivot_id``, ``draw`` and ``features``.

    If the sample is empty, fall back to the single point with the lowest ``draw``. With ``by``
    this applies per group, and ``fraction`` and ``seed`` may be grouping columns.
    """
    candidates = _pivot_candidates(points, seed, by)
    is_sampled = F.col("draw") < fraction
    pivots = candidates.filter(is_sampled)
    # Check whether the fallback is needed first: neither check reads the feature vectors, whereas
    # the fallback aggregation processes all of them.
    if by:
        pivots = materialize(pivots, "pivots")
        groups = points.select(*by).unionByName(
            pivots.select(*by, "draw"), allowMissingColumns=True
        )
        pivot_counts = groups.groupBy(*by).agg(F.count("draw").alias("_drawn"))
        all_groups_sampled = pivot_counts.filter(F.col("_drawn") == 0).isEmpty()
    else:
        all_groups_sampled = not pivots.isEmpty()
    if all_groups_sampled:
        return pivots
    fallback = candidates.groupBy(*by).agg(
        F.min(F.struct("draw", "pivot_id", "features")).alias("p")
    )
    return pivots.unionByName(fallback.select(*by, "p.*").filter(~is_sampled))


def select_min_draw_pivots_approx(
    points: DataFrame, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select about ``2 * n`` pivots with the lowest ``draw``, and at least ``n`` if available."""
    candidates = _pivot_candidates(points, seed, ())
    fraction = (2 * n + 32) / max(1, points.count())
    while fraction < 1 and candidates.filter(F.col("draw") < fraction).count() < n:
        fraction *= 2
    return candidates.filter(F.col("draw") < fraction)


def select_min_draw_pivots(
    points: DataFrame, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select the ``n`` pivots with the lowest ``draw``, or all points if there are fewer.

    Ties are broken by ascending id. The result passes through a single task, so ``n`` should be
    small, on the order of the square root of the row count.
    """
    return (
        select_min_draw_pivots_approx(points, n, seed)
        .orderBy("draw", "pivot_id")
        .limit(n)
    )


def _pivot_candidates(
    points: DataFrame, seed: int | Column, by: Sequence[str]
) -> DataFrame:
    return points.select(
        *by,
        F.col("id").alias("pivot_id"),
        uniform_hash("pivot", seed).alias("draw"),
        "features",
    )
