"""Update feature vectors in a result and rescore only the points that may be affected."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators.membership import key_bytes, prefilter_by_keys
from farpoint.operators.scoring import upsert
from farpoint.plans.expiry import rescore_near
from farpoint.plans.pivot import sample_pivots
from farpoint.settings import PivotSettings
from farpoint.sources.scratch import materialize_with_metrics


def correct_points(
    history: DataFrame,
    corrections: DataFrame,
    settings: PivotSettings = PivotSettings(),
    pivots: DataFrame | None = None,
) -> DataFrame:
    """Update ``features`` in the materialized ``history``, adding ``corrected`` and ``ia_before``.

    A point is rescored within its cell if an old or new vector lies within its stored k-th
    neighbour distance. Cell centres keep their previous vectors. No-op corrections and those for
    unknown ids are ignored, so applying corrections is idempotent.
    """
    updates = corrections.select("id", F.col("features").alias("correction"))
    updates, update_metrics = materialize_with_metrics(updates, "corrections")
    matched = prefilter_by_keys(
        history, updates.select("id"), update_metrics["rows"]
    ).join(updates, "id")
    changed = matched.filter(F.col("features") != F.col("correction"))
    changed, change_metrics = materialize_with_metrics(
        changed, "changed", ids=F.sum(key_bytes("id"))
    )
    corrected = changed.withColumns(
        {"features": F.col("correction"), "corrected": F.lit(True)}
    )
    points = history.withColumn("corrected", F.lit(False))
    points = upsert(points, corrected.drop("correction"), change_metrics["ids"] or 0)

    changed_vectors = changed.select(
        F.explode(F.array("features", "correction")).alias("features")
    )
    reach = F.coalesce(F.get("distances", settings.k - 1), F.lit(math.inf))
    pivots = sample_pivots(history, settings) if pivots is None else pivots
    return rescore_near(points, changed_vectors, reach, pivots, settings)
