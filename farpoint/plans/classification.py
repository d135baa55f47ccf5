"""The final classification step of every detector, and utilities for tuning its threshold."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.draws import DEFAULT_SEED, uniform_hash
from farpoint.functions.scores import classify_score, sigma_threshold
from farpoint.operators.evaluation import COUNT_COLUMNS, confusion_matrix
from farpoint.operators.scoring import classify, classify_by_threshold, score_stats
from farpoint.settings import Settings
from farpoint.sources.scratch import materialize, materialize_with_metrics


def materialize_and_classify(
    scored: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``scored`` so its search runs once, then add ``threshold`` and ``classification``."""
    if by:
        return classify(
            materialize(scored, "scores"), settings.sigmas, by, settings.anomaly_label
        )
    threshold = sigma_threshold(F.col("ia"), settings.sigmas)
    materialized, metrics = materialize_with_metrics(
        scored, "scores", threshold=threshold
    )
    return classify_by_threshold(
        materialized, metrics["threshold"], settings.anomaly_label
    )


def sweep_sigmas(
    scored: DataFrame, candidates: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``threshold`` and confusion counts for each candidate ``sigmas`` in one pass.

    Thresholds are computed over all scores; ``by`` only groups the counts.
    """
    stats = score_stats(scored, 0).first()
    mean, stddev = (
        F.lit(value).cast("double") for value in (stats.mean_ia, stats.stddev_ia)
    )
    sigmas = F.explode(F.lit([float(candidate) for candidate in candidates]))
    # An unlabelled placeholder is not counted, but gives every candidate a row even on empty input.
    placeholder = scored.sparkSession.range(1).select()
    classified = (
        scored.select(*by, "ia", "label")
        .unionByName(placeholder, allowMissingColumns=True)
        .withColumn("sigmas", sigmas)
        .withColumn("threshold", mean + F.col("sigmas") * stddev)
        .withColumn("classification", classify_score(F.col("ia"), F.col("threshold")))
    )
    return confusion_matrix(classified, ["sigmas", "threshold", *by])


def learn_sigmas(
    scored: DataFrame,
    candidates: Sequence[float],
    train_fraction: float = 0.6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with the ``sigmas`` that maximises training F1, and its held-out counts.

    Ties go to the largest candidate, because it raises the fewest alerts.
    """
    is_training = F.col("training")
    split = scored.withColumn("training", uniform_hash("split", seed) < train_fraction)
    tp = F.col("tp")
    errors = F.col("fp") + F.col("fn")
    f1 = F.max(F.when(is_training, F.try_divide(2 * tp, 2 * tp + errors)))
    held_out_counts = [
        F.sum(F.when(~is_training, F.col(name)).otherwise(0)).alias(name)
        for name in COUNT_COLUMNS
    ]
    return (
        sweep_sigmas(split, candidates, ["training"])
        .groupBy("sigmas", "threshold")
        .agg(F.coalesce(f1, F.lit(0.0)).alias("f1"), *held_out_counts)
        .orderBy(F.desc("f1"), F.desc("sigmas"))
        .limit(1)
        .drop("f1")
    )


def clip_threshold(scored: DataFrame, sigmas: float, max_passes: int = 10) -> DataFrame:
    """Apply sigma clipping: drop scores above the threshold and recompute it until none exceed it.

    Extreme scores inflate the standard deviation and so mask milder outliers. The result has one
    row per pass: ``round_no``, the ``n_points`` used, their ``threshold``, and ``n_removed``.
    """
    passes, upper_bound = [], math.inf
    stats = score_stats(scored, sigmas).first()
    for round_no in range(1, max_passes + 1):
        clipped_stats = stats
        if stats.threshold is not None and stats.max_ia > stats.threshold:
            upper_bound = min(upper_bound, stats.threshold)
            clipped_stats = score_stats(
                scored.filter(F.col("ia") <= upper_bound), sigmas
            ).first()
        passes.append(
            (
                round_no,
                stats.n_points,
                stats.threshold,
                stats.n_points - clipped_stats.n_points,
            )
        )
        if clipped_stats is stats:
            break
        stats = clipped_stats
    schema = pa.schema(
        {
            "round_no": "int32",
            "n_points": "int64",
            "threshold": "double",
            "n_removed": "int64",
        }
    )
    return scored.sparkSession.createDataFrame(
        pa.table(list(zip(*passes)), schema=schema)
    )
