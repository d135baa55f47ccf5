"""Explain flagged points by the features that distinguish them from their neighbours."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.scores import is_flagged
from farpoint.functions.vectors import elementwise_sum
from farpoint.operators.neighbors import knn_self_join
from farpoint.operators.scoring import score
from farpoint.operators.skew import lookup_join
from farpoint.plans.classification import materialize_and_classify
from farpoint.plans.pivot import build_cells
from farpoint.settings import PivotSettings


def explain_outliers(
    points: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Return the pivot detector's anomalies, each with its ``ia`` broken down by feature.

    ``gaps`` holds, for each feature, the sum of the absolute differences to the neighbours; under
    the Manhattan distance it adds up to ``ia``. ``top_feature`` is the 1-based index of the largest
    gap, and ``top_share`` is its fraction of the total, close to 1 for a spike in a single feature.
    """
    members = build_cells(points.select("id", "features"), settings)
    knn_results = knn_self_join(
        members, replace(settings.search, with_ids=True), ["pivot_id"]
    )
    classified = materialize_and_classify(score(knn_results, settings.metric), settings)

    edges = classified.filter(is_flagged()).select(
        "id", "ia", "features", F.explode_outer("neighbor_ids").alias("neighbor_id")
    )
    # A neighbour shared by many anomalies is a hot key, so both joins use deduplicated neighbours.
    neighbors = classified.select(
        F.col("id").alias("neighbor_id"), F.col("features").alias("other")
    )
    neighbor_lookup = neighbors.join(
        edges.select("neighbor_id").distinct(), "neighbor_id", "left_semi"
    )
    differences = F.zip_with("features", "other", lambda a, b: F.abs(a - b))
    explained = (
        lookup_join(edges, neighbor_lookup, ["neighbor_id"])
        .groupBy("id", "ia")
        .agg(elementwise_sum(F.sort_array(F.collect_list(differences))).alias("gaps"))
    )
    max_gap = F.array_max("gaps")
    total_gap = F.aggregate("gaps", F.lit(0.0), lambda acc, x: acc + x)
    return explained.withColumns(
        {
            "top_feature": F.array_position("gaps", max_gap).cast("int"),
            "top_share": F.try_divide(max_gap, total_gap),
        }
    )
