"""Maintenance queries for saved results: migration, settings checks, corrections and retention."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.distances import CHEBYSHEV
from farpoint.jobs.results import ResultStore
from farpoint.operators.evaluation import confusion_outcome, quality_metrics
from farpoint.operators.scoring import classify
from farpoint.parallel import run_concurrently
from farpoint.plans.exact import score_exact
from farpoint.plans.pivot import build_cells, detect_pivot
from farpoint.queries import inputs
from farpoint.settings import PivotSettings, SettingsMismatchError
from farpoint.sources.csv_files import export_result, read_notes, write_result
from farpoint.sources.scratch import materialize, new_scratch_path, scratch_scope
from farpoint.sources.tables import read_table

RETENTION_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)


def continue_labelled_result(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the labelled feed into a result whose vectors end with the label, and evaluate it.

    The initial result simulates a legacy writer that treats the label as an extra feature in
    neighbour distances. Later steps read only the saved folder and exclude labels from new distances.
    """
    history = materialize(
        inputs.history(spark, sf_dir, "label").dropna(subset="label"), "points"
    )
    features_with_label = F.array_append("features", F.col("label").cast("double"))
    store = ResultStore(
        spark, new_scratch_path(spark, "result"), id_type="bigint", label_last=True
    )
    legacy_scores = score_exact(
        build_cells(history).withColumn("features", features_with_label),
        by=["pivot_id"],
    )
    write_result(classify(legacy_scores, store.settings.sigmas), store.folder)

    store.update(inputs.read_feed(spark, sf_dir, "label", labelled=True))
    result = store.read()
    quality_metrics(result).write.csv(f"{store.folder}-report", header=True)
    return result.select(
        "id", "label", "distances", "ia", confusion_outcome().alias("outcome")
    )


def update_matching_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save results under three configurations, then try to update each with default settings."""
    results_dir = new_scratch_path(spark, "results")
    history = inputs.materialize_history(spark, sf_dir)

    def save_and_try_update(settings: PivotSettings) -> DataFrame:
        store = ResultStore.under(
            spark, results_dir, settings, "bigint", as_parquet=True
        )
        store.save(detect_pivot(history, settings))
        try:
            ResultStore(spark, store.folder, id_type="bigint").update(
                inputs.read_feed(spark, sf_dir)
            )
            status = "updated"
        except SettingsMismatchError:
            status = "refused"
        metadata = read_notes(spark, store.folder)
        settings_cols = (F.lit(metadata[name]).alias(name) for name in ("k", "metric"))
        result_cols = F.lit(status).alias("status"), "ia", "classification"
        return store.read().select(*settings_cols, "id", *result_cols)

    configs = PivotSettings(), PivotSettings(k=30), PivotSettings(metric=CHEBYSHEV)
    results = run_concurrently(
        spark, [partial(save_and_try_update, settings) for settings in configs]
    )
    return reduce(DataFrame.union, results)


def apply_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the scored history from a single CSV file and apply resent feed rows as corrections."""
    csv_store = ResultStore(
        spark, f"{new_scratch_path(spark, 'result')}.csv", id_type="bigint"
    )
    with scratch_scope(spark):
        export_result(
            detect_pivot(inputs.materialize_history(spark, sf_dir)), csv_store.folder
        )
    feed = read_table(spark, sf_dir, "point_feed")
    result = csv_store.correct(
        feed, ["arrival_no"], into=new_scratch_path(spark, "result")
    )
    return result.select(
        "id", "corrected", "ia_before", "distances", "ia", "classification"
    )


def expire_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the scored history, delete readings before the retention cutoff and rescore the rest."""
    points = inputs.materialize_history(spark, sf_dir, "captured_at")
    store = ResultStore(spark, new_scratch_path(spark, "result"), id_type="bigint")
    store.save(detect_pivot(points.drop("captured_at")))
    retained = store.expire(points, RETENTION_CUTOFF)
    return retained.select("id", "ia_before", "distances", "ia", "classification")
