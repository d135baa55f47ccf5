"""k-NN searches with early stopping for points in dense regions.

An exact search spends most of its time on these points, which are clearly not outliers. Here the
search for a point stops as soon as it finds k close neighbours. The score is then an upper bound,
and is recomputed exactly only if that bound is high enough to affect the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.draws import uniform_hash
from farpoint.operators.neighbors import knn_self_join
from farpoint.operators.ranking import in_top_n, fraction_to_count
from farpoint.operators.scoring import score
from farpoint.plans.exact import score_exact
from farpoint.settings import Settings
from farpoint.sources.scratch import materialize

_PILOT_FRACTION = 0.006
_MIN_PILOT_ROWS = 2_000
_SAMPLED_SEARCHES = 500


def estimate_early_stop_distance(
    points: DataFrame, quantile: float, settings: Settings
) -> float:
    """Return a ``quantile`` of the nonzero k-th neighbour distances in a small pilot sample.

    The full table is denser than the sample, so a larger fraction of its points have k neighbours
    within this distance.
    """
    sample_key = uniform_hash("pilot", settings.seed)
    kth_distance = F.get("distances", settings.k - 1)
    sample_fraction = max(_PILOT_FRACTION, _MIN_PILOT_ROWS / max(1, points.count()))
    pilot = score_exact(points.filter(sample_key < sample_fraction), settings)
    # A quantile sketch would depend on task completion order; this bounded sample is deterministic.
    sample = (
        pilot.filter(kth_distance > 0).orderBy(sample_key, "id").limit(_MIN_PILOT_ROWS)
    )
    return sample.agg(F.percentile(kth_distance, quantile)).first()[0] or 0.0


def with_reach(scored: DataFrame, settings: Settings) -> DataFrame:
    """Replace ``distances`` with ``reach``, the k-th distance, which bounds any later search."""
    return scored.withColumn("reach", F.get("distances", settings.k - 1)).drop(
        "distances"
    )


def score_with_early_stop(
    points: DataFrame,
    stop_distance: float,
    settings: Settings,
    include_self: bool = False,
) -> DataFrame:
    """Score and materialize the points, adding ``ia``, ``reach`` and an ``exact`` flag.

    The search stops early for a point with k neighbours within ``stop_distance``, in which case its
    score is only an upper bound.
    """
    neighbors = knn_self_join(
        points, settings.search, include_self=include_self, enough=stop_distance
    )
    if include_self:
        # The search may stop before a point matches itself, leaving its bound too loose to prune.
        with_self = F.slice(F.array_prepend("distances", 0.0), 1, settings.k)
        is_self_missing = F.get("distances", 0) > 0
        neighbors = neighbors.withColumn(
            "distances", F.coalesce(F.when(is_self_missing, with_self), "distances")
        )
    stopped_early = F.coalesce(
        (F.col("reach") > 0) & (F.col("reach") <= stop_distance), F.lit(False)
    )
    scored = with_reach(score(neighbors, settings.metric), settings)
    return materialize(scored.withColumn("exact", ~stopped_early), "scores")


def refine_to_exact(
    scored: DataFrame, condition: Column, settings: Settings, include_self: bool = False
) -> DataFrame:
    """Replace upper bounds with exact scores for the rows that match ``condition``.

    Takes and returns a materialized table with ``ia``, ``reach`` and ``exact``.
    """
    needs_refinement = F.coalesce(condition & ~F.col("exact"), F.lit(False))
    if scored.filter(needs_refinement).isEmpty():
        return scored
    neighbors = knn_self_join(
        scored,
        settings.search,
        include_self=include_self,
        only=needs_refinement,
        reach=F.col("reach"),
    )
    refined = with_reach(score(neighbors, settings.metric), settings).withColumn(
        "exact", F.lit(True)
    )
    return materialize(scored.filter(~needs_refinement).unionByName(refined), "scores")


def top_outliers(
    points: DataFrame, n: int, settings: Settings = Settings()
) -> DataFrame:
    """Return ``id``, ``score_rank`` and ``ia`` of the top ``n`` exact scores, for a small ``n``."""

    def select_top_n(scored: DataFrame) -> DataFrame:
        return scored.select("id", "ia").orderBy(F.desc("ia"), "id").limit(n)

    points = points.select("id", "features")
    bounded = score_with_early_stop(
        points, estimate_early_stop_distance(points, 0.8, settings), settings
    )
    cutoff = _top_n_lower_bound(select_top_n(bounded.filter("exact")), n)
    sorted_entries = F.sort_array(F.collect_list(F.struct(-F.col("ia"), "id", "ia")))
    return (
        select_top_n(refine_to_exact(bounded, F.col("ia") >= cutoff, settings))
        .agg(sorted_entries.alias("entries"))
        .select(F.posexplode("entries").alias("position", "entry"))
        .select("entry.id", (F.col("position") + 1).alias("score_rank"), "entry.ia")
    )


def top_outlier_fraction(
    points: DataFrame, fraction: float, settings: Settings
) -> DataFrame:
    """Return ``id`` and ``ia`` of the top ``fraction`` of points by exact score.

    Each point counts as its own neighbour. An exact search for a sample estimates a score safely
    below the cutoff, which determines the early-stop distance.
    """
    points, n_rows = points.select("id", "features"), points.count()
    is_sampled = uniform_hash("pilot", settings.seed) < _SAMPLED_SEARCHES / max(
        1, n_rows
    )
    pilot = score(
        knn_self_join(points, settings.search, include_self=True, only=is_sampled)
    )
    stop_score = (
        pilot.agg(F.percentile("ia", max(0.0, 0.98 - 1.5 * fraction))).first()[0] or 0.0
    )
    bounded = score_with_early_stop(
        points, stop_score / max(1, settings.k - 1), settings, True
    )

    n = fraction_to_count(n_rows, fraction)
    exact_scores = bounded.filter("exact")
    cutoff = _top_n_lower_bound(exact_scores.filter(in_top_n(exact_scores, n)), n)
    scored = refine_to_exact(
        bounded, F.col("ia") >= cutoff, settings, include_self=True
    )
    return scored.filter(in_top_n(scored, n)).select("id", "ia")


def _top_n_lower_bound(top_scores: DataFrame, n: int) -> float:
    """Return a lower bound on the top ``n`` scores, given the highest exact scores known so far."""
    min_score, n_rows = top_scores.agg(F.min("ia"), F.count("*")).first()
    return 0.0 if n_rows < n else math.inf if min_score is None else min_score
