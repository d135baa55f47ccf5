"""Queries that run each streaming job over a stored feed until all input is processed."""

from __future__ import annotations

from statistics import median_low

from pyspark.sql import DataFrame, SparkSession

from farpoint.queries import inputs
from farpoint.queries.inputs import BANDS
from farpoint.sources.scratch import materialize, new_scratch_path
from farpoint.sources.tables import table_path
from farpoint.streaming import online
from farpoint.streaming.admission import AdmissionValidator
from farpoint.streaming.cell_counts import CellCounter
from farpoint.streaming.frozen import StaticHistoryScorer
from farpoint.streaming.movements import MovementDetector
from farpoint.streaming.online import OnlineDetector
from farpoint.streaming.store import ScoreStore


def detect_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run online detection from empty state and return each reading's final score and class."""
    result = _run_online_detector(spark, sf_dir).result()
    return result.select("id", "batch_no", "distances", "ia", "classification")


def batch_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quality metrics for the online detector's cumulative result after each batch."""
    return _run_online_detector(spark, sf_dir, online.quality).logged(online.quality)


def stream_class_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alerts that the online detector raised or cleared in each batch."""
    return _run_online_detector(spark, sf_dir, online.class_changes).logged(
        online.class_changes
    )


def resume_stream_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap online detection from the history, stop halfway and resume in a new job."""
    job_dir = new_scratch_path(spark, "job")
    feed_path = _get_feed_path(sf_dir)
    initial_detector = OnlineDetector(spark, job_dir, BANDS)
    initial_detector.start_from(inputs.history(spark, sf_dir))
    initial_detector.catch_up(
        feed_path, until=median_low(initial_detector.announce(feed_path) or [0])
    )

    resumed_detector = OnlineDetector(spark, job_dir, BANDS)
    resumed_detector.catch_up(feed_path)
    return resumed_detector.result().select("id", "distances", "ia", "classification")


def stream_versioned_result(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each reading's neighbour distances with its validity range.

    Ranges are expressed in steps, where the history is step 0.
    """
    detector = OnlineDetector(spark, new_scratch_path(spark, "job"), BANDS)
    detector.start_from(inputs.history(spark, sf_dir))
    detector.backfill(_get_feed_path(sf_dir))
    return ScoreStore(spark, detector.state.folder).revisions("distances", "ia")


def stream_admission_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-batch counts of admitted rows and of rejected rows by reason."""
    known_ids = materialize(inputs.history(spark, sf_dir).select("id"), "ids")
    validator = AdmissionValidator(
        spark, new_scratch_path(spark, "job"), BANDS, known_ids
    )
    validator.backfill(_get_feed_path(sf_dir))
    return validator.report()


def stream_score_against_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and classify each valid feed row against the static history and its threshold."""
    history = inputs.materialize_history(spark, sf_dir)
    scorer = StaticHistoryScorer(spark, new_scratch_path(spark, "job"), BANDS, history)
    scorer.backfill(_get_feed_path(sf_dir))
    return scorer.scores.all_commits()


def stream_cell_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incoming readings per reference spectrum (pivot) and capture day."""
    pivots = inputs.read_given_pivots(spark, sf_dir)
    counter = CellCounter(spark, new_scratch_path(spark, "job"), BANDS, pivots)
    counter.backfill(_get_feed_path(sf_dir))
    return counter.counts()


def detect_movement_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bank movement's exact score on arrival, final score and final class."""
    detector = MovementDetector(spark, new_scratch_path(spark, "job"))
    detector.backfill(table_path(sf_dir, "bank_movements"))
    return detector.result().drop("features", "threshold")


def _get_feed_path(sf_dir: str) -> str:
    return table_path(sf_dir, "point_feed")


def _run_online_detector(
    spark: SparkSession, sf_dir: str, *logs: online.LogTransform
) -> OnlineDetector:
    detector = OnlineDetector(spark, new_scratch_path(spark, "job"), BANDS, logs=logs)
    detector.backfill(_get_feed_path(sf_dir))
    return detector
