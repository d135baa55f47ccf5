"""Compute anomaly scores, thresholds and classifications from neighbour lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions import scores
from farpoint.functions.distances import Metric
from farpoint.operators.membership import anti_join
from farpoint.operators.skew import lookup_join


def score(neighbors_df: DataFrame, metric: Metric | None = None) -> DataFrame:
    """Add the anomaly index ``ia``, computed as the sum of ``distances``."""
    decimals = metric.score_decimals if metric else None
    return neighbors_df.withColumn(
        "ia", scores.anomaly_index(F.col("distances"), decimals)
    )


def score_stats(
    scored_df: DataFrame, sigmas: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, min, max, mean, sample standard deviation and threshold of ``ia``."""
    ia = F.col("ia")
    return scored_df.groupBy(*by).agg(
        F.count(ia).alias("n_points"),
        F.min(ia).alias("min_ia"),
        F.max(ia).alias("max_ia"),
        scores.mean_score(ia).alias("mean_ia"),
        F.stddev_samp(ia).alias("stddev_ia"),
        scores.sigma_threshold(ia, sigmas).alias("threshold"),
    )


def classify(
    scored_df: DataFrame,
    sigmas: float,
    by: Sequence[str] = (),
    anomaly_label: str = scores.ANOMALY,
) -> DataFrame:
    """Add the global or per-group ``threshold`` and the resulting ``classification``.

    This reads ``scored_df`` twice, so materialize it first to avoid recomputing the search.
    """
    threshold = scores.sigma_threshold(F.col("ia"), sigmas)
    thresholds_df = scored_df.groupBy(*by).agg(threshold.alias("threshold"))
    if not by:
        return classify_by_threshold(scored_df, thresholds_df.first()[0], anomaly_label)
    return _with_classification(
        lookup_join(scored_df.drop("threshold"), thresholds_df, by), anomaly_label
    )


def classify_by_threshold(
    scored_df: DataFrame, threshold: float | None, anomaly_label: str = scores.ANOMALY
) -> DataFrame:
    """Like ``classify``, but use a precomputed threshold."""
    return _with_classification(
        scored_df.withColumn("threshold", F.lit(threshold).cast("double")),
        anomaly_label,
    )


def apply_refined_scores(local_df: DataFrame, refined_df: DataFrame) -> DataFrame:
    """Overwrite ``ia`` for the ids in ``refined_df``, and add ``local_ia`` and ``refined``."""
    updates_df = refined_df.select("id", F.col("ia").alias("_patch"))
    updated_cols = {
        "local_ia": F.col("ia"),
        "refined": F.col("_patch").isNotNull(),
        "ia": F.coalesce("_patch", "ia"),
    }
    return (
        local_df.join(updates_df, "id", "left").withColumns(updated_cols).drop("_patch")
    )


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, id_bytes: int | None = None
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df`` by id. The operation is idempotent.

    Unchanged rows are not shuffled. ``id_bytes`` is passed to ``anti_join`` as ``size``.
    """
    unchanged_df = anti_join(existing_df, updates_df.select("id"), id_bytes)
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def _with_classification(scored_df: DataFrame, anomaly_label: str) -> DataFrame:
    classification = scores.classify_score(
        F.col("ia"), F.col("threshold"), anomaly_label
    )
    return scored_df.withColumn("classification", classification)
