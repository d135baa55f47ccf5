"""Score readings with missing features and impute them from the nearest complete readings.

Missing features are encoded as NaN, which the distance metric ignores. A single search over one
copy of the complete readings therefore handles every missingness pattern, and can still prune on
the features that are present.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distances import MANHATTAN, Metric, sum_in_order
from farpoint.functions.vectors import elementwise_sum
from farpoint.operators.membership import prefilter_by_keys
from farpoint.operators.neighbors import Search, knn_join, thin_copies
from farpoint.operators.salting import salted_lookup
from farpoint.operators.scoring import classify_by_threshold, score, score_stats
from farpoint.operators.skew import prevent_broadcast
from farpoint.parallel import run_concurrently
from farpoint.plans.exact import score_exact
from farpoint.settings import Settings
from farpoint.sources.scratch import materialize, materialize_with_metrics

NAN_MANHATTAN = Metric(
    "manhattan_where_present",
    lambda a, b: sum_in_order(np.fmax(np.abs(a - b), 0)),
    monotone=True,
)


def detect_incomplete(
    readings: DataFrame, width: int, settings: Settings = Settings()
) -> DataFrame:
    """Impute, score and classify the readings that are missing some but not all features.

    Null, NaN and infinite values count as missing. A reading's neighbours are the k nearest
    complete readings in the whole table, measured on the features it has, with ties broken by the
    smallest id. Missing values are imputed with the neighbours' mean, and the score is scaled up to
    the full ``width``. The threshold is computed from the exact scores of the complete readings.

    Args:
        readings: a unique integer ``id`` and ``features``; vectors of other widths are ignored.
        width: the number of features.
        settings: the model settings. Only Manhattan scores can be scaled in this way.

    Returns:
        ``id``, ``n_missing``, the imputed ``features``, ``ia``, ``threshold`` and
        ``classification``. The result is empty if there are no complete readings.
    """
    if settings.metric != MANHATTAN:
        raise ValueError(f"gaps can only be bridged for {MANHATTAN.name} distances")
    features = F.col("features").cast("array<double>")
    nan_encoded = F.transform(
        features, lambda x: F.when(F.abs(x) < math.inf, x).otherwise(math.nan)
    )
    df = readings.filter(F.size("features") == width).select(
        "id", nan_encoded.alias("features")
    )
    df = df.withColumn("n_missing", F.size(F.filter("features", lambda x: F.isnan(x))))
    df = materialize(df.filter(F.col("n_missing") < width), "readings")
    complete = df.filter("n_missing = 0").drop("n_missing")

    def compute_threshold() -> float | None:
        return (
            score_stats(score_exact(complete, settings), settings.sigmas)
            .first()
            .threshold
        )

    def impute_and_score() -> DataFrame:
        return _impute_missing(df.filter("n_missing > 0"), complete, settings.k)

    threshold, scored = run_concurrently(
        readings.sparkSession, [compute_threshold, impute_and_score]
    )
    scaled = scored.withColumn("ia", F.col("ia") * width / (width - F.col("n_missing")))
    return classify_by_threshold(scaled, threshold, settings.anomaly_label)


def _impute_missing(incomplete: DataFrame, complete: DataFrame, k: int) -> DataFrame:
    # The search breaks ties by the largest id, so invert the bits to prefer the smallest instead.
    donors = materialize(
        thin_copies(complete, k).withColumn("id", F.bitwise_not("id")), "donors"
    )
    search = Search(k, NAN_MANHATTAN, with_ids=True, settle_ties=True)
    scored, metrics = materialize_with_metrics(
        score(knn_join(incomplete, donors, search)), "nearest"
    )
    scored = prevent_broadcast(scored)

    edges = scored.select("id", F.posexplode("neighbor_ids").alias("rank", "donor"))
    donor_vectors = donors.select(F.col("id").alias("donor"), "features")
    donor_lookup = prefilter_by_keys(
        donor_vectors, edges.select("donor"), k * metrics["rows"]
    )
    ranked_vectors = F.sort_array(F.collect_list(F.struct("rank", "features"))).features
    sums = salted_lookup(edges, donor_lookup, "donor", "id").groupBy("id")
    sums = sums.agg(elementwise_sum(ranked_vectors).alias("sums"))
    num_neighbors = F.size("distances")
    imputed = F.zip_with(
        "features", "sums", lambda value, total: F.nanvl(value, total / num_neighbors)
    )
    return scored.join(sums, "id").select(
        "id", "n_missing", imputed.alias("features"), "ia"
    )
