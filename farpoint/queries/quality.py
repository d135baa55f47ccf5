"""Queries for selecting thresholds and evaluating classifications against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farpoint.jobs import experiments
from farpoint.operators import evaluation, scoring
from farpoint.operators.features import assemble_features
from farpoint.plans import classification
from farpoint.plans.pivot import score_in_cells
from farpoint.queries import inputs
from farpoint.settings import Settings
from farpoint.sources.scratch import materialize, new_scratch_path


def score_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of summary statistics and the threshold for the pivot detector's scores."""
    return scoring.score_stats(_materialize_scores(spark, sf_dir), Settings.sigmas)


def classify_sigma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify saved scores at two sigmas without repeating the neighbour search."""
    return scoring.classify(_materialize_scores(spark, sf_dir), 2.0).drop("threshold")


def sigma_clip_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the threshold for each of up to ten sigma-clipping iterations."""
    return classification.clip_threshold(
        _materialize_scores(spark, sf_dir), Settings.sigmas, 10
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pivot detector's confusion matrix per sensor, using one global threshold."""
    scored = _materialize_scores(spark, sf_dir, "sensor_id", "label")
    return evaluation.confusion_matrix(
        scoring.classify(scored, Settings.sigmas), ["sensor_id"]
    )


def quality_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion counts and rates from the pivot detector's materialized result."""
    classified = scoring.classify(
        _materialize_scores(spark, sf_dir, "label"), Settings.sigmas
    )
    return evaluation.quality_metrics(materialize(classified, "result"))


def ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for the pivot detector's scores."""
    return evaluation.ranking_metrics(_materialize_scores(spark, sf_dir, "label"))


def sweep_sigmas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion counts for thresholds from 0 to 6 sigmas in steps of 0.5."""
    scored = _materialize_scores(spark, sf_dir, "label")
    return classification.sweep_sigmas(scored, [step / 2 for step in range(13)])


def learn_sigma_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune sigmas from 0 to 6 in steps of 0.25 on a 60% training split and test on the rest."""
    scored = _materialize_scores(spark, sf_dir, "label")
    return classification.learn_sigmas(scored, [step / 4 for step in range(25)])


def sample_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the two-phase detector on 70, 80, 90 and 100% of the labelled dataset."""
    dataset = inputs.export_labelled_dataset(spark, sf_dir)
    result_path = new_scratch_path(spark, "result")
    return experiments.run_samples(spark, dataset, result_path, parallelism=4).drop(
        "seconds"
    )


def online_vs_two_phase_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the quality of online updates and a full recompute after each of five batches."""
    points = materialize(
        assemble_features(inputs.labelled_rows(spark, sf_dir)), "points"
    )
    return experiments.compare_online_and_two_phase(points, parallelism=3).drop(
        "seconds"
    )


def _materialize_scores(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    scored = score_in_cells(inputs.materialize_history(spark, sf_dir, *columns))
    return materialize(scored.select("id", "ia", *columns), "scores")
