"""Two-phase detector: score cheaply within blocks, then rescore the top candidates exactly.

A block score is an upper bound on the exact score, so low scores need no refinement. Both phases
count the point itself, at distance 0, among its k neighbours. With the transaction distance metric,
this is the detector for bank transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distances import TRANSACTION
from farpoint.operators.neighbors import knn_self_join
from farpoint.operators.ranking import in_top_fraction, fraction_to_count, top_fraction
from farpoint.operators.sampling import random_blocks
from farpoint.operators.scoring import score
from farpoint.operators.skew import prevent_broadcast
from farpoint.plans.classification import materialize_and_classify
from farpoint.plans.pruning import top_outlier_fraction, with_reach
from farpoint.settings import Settings, TwoPhaseSettings
from farpoint.sources.scratch import materialize

TRANSACTION_SETTINGS = TwoPhaseSettings(metric=TRANSACTION)


def score_in_blocks(
    points: DataFrame,
    settings: TwoPhaseSettings = TwoPhaseSettings(),
    blocks: Sequence[str] = (),
) -> DataFrame:
    """Compute ``ia`` and ``reach`` within blocks keyed by ``blocks``, or random ones by default."""
    blocked = (
        points if blocks else random_blocks(points, settings.block_rows, settings.seed)
    )
    neighbors = knn_self_join(
        blocked, settings.search, blocks or ["block"], include_self=True
    )
    scored = with_reach(score(neighbors, settings.metric), settings)
    return scored.select(*points.columns, "ia", "reach")


def rescore(
    local_scores: DataFrame, condition: Column, settings: Settings
) -> DataFrame:
    """Rescore the rows that match ``condition`` against the full table.

    The previous score is kept as ``local_ia``, and the previous ``reach`` bounds the search radius.
    """
    with_local_ia = local_scores.withColumn("local_ia", F.col("ia"))
    neighbors = knn_self_join(
        with_local_ia,
        settings.search,
        include_self=True,
        only=condition,
        reach=F.col("reach"),
    )
    return with_reach(score(neighbors, settings.metric), settings)


def refine_candidates(
    local_scores: DataFrame, settings: TwoPhaseSettings = TwoPhaseSettings()
) -> DataFrame:
    """Rescore the top ``refine_fraction`` of a materialized table of block scores."""
    return rescore(
        local_scores, in_top_fraction(local_scores, settings.refine_fraction), settings
    )


def detect_two_phase(
    points: DataFrame,
    settings: TwoPhaseSettings = TwoPhaseSettings(),
    blocks: Sequence[str] = (),
) -> DataFrame:
    """Run both phases, adding the final ``ia``, ``refined``, ``threshold`` and ``classification``.

    Args:
        points: a materialized table with a unique ``id`` and ``features``; other columns are kept.
        settings: model parameters.
        blocks: blocking key columns for the first phase; by default, blocks are random.
    """
    local_scores = materialize(score_in_blocks(points, settings, blocks), "local")
    is_candidate = in_top_fraction(local_scores, settings.refine_fraction)
    marked = local_scores.withColumn("refined", is_candidate)
    refined = rescore(marked, is_candidate, settings).drop("local_ia")
    return materialize_and_classify(
        marked.filter(~is_candidate).unionByName(refined).drop("reach"), settings
    )


def refine_until_stable(
    points: DataFrame, settings: TwoPhaseSettings = TwoPhaseSettings()
) -> DataFrame:
    """Return ``id``, exact ``ia`` and the ``refined_in`` pass for the top ``refine_fraction``.

    Iteratively rescoring the next highest fraction converges when the top fraction contains only
    exact scores, which are then the highest exact scores. Block scores overestimate more as the
    table grows, until the passes cover nearly every point. The passes are therefore replaced by one
    search with early stopping, and each point's pass is derived from the rank of its block score.
    """
    local_scores = materialize(
        score_in_blocks(points, settings).select("id", "ia"), "local"
    )
    rows_per_pass = max(
        1, fraction_to_count(local_scores.count(), settings.refine_fraction)
    )
    refined_in = (
        F.ceil(F.col("score_rank") / rows_per_pass).cast("int").alias("refined_in")
    )
    pass_numbers = top_fraction(local_scores, 1).select("id", refined_in)
    return top_outlier_fraction(points, settings.refine_fraction, settings).join(
        prevent_broadcast(pass_numbers), "id"
    )
