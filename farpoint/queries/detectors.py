"""End-to-end outlier detection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from farpoint.functions.distances import CHEBYSHEV, EUCLIDEAN
from farpoint.functions.text import json_number
from farpoint.jobs import detection, experiments
from farpoint.jobs.results import ResultStore
from farpoint.operators.features import drop_conflicting_ids, filter_valid_vectors
from farpoint.operators.sampling import split_weighted
from farpoint.plans import (
    approximate,
    exact,
    explanation,
    incidents,
    peeling,
    pivot,
    pruning,
)
from farpoint.plans.incomplete import detect_incomplete
from farpoint.queries import inputs
from farpoint.settings import PivotSettings
from farpoint.sources.csv_files import read_result
from farpoint.sources.scratch import materialize, new_scratch_path, scratch_scope
from farpoint.sources.tables import read_table, repartition_small_scan

_RESULT_COLUMNS = ("ia", "classification")


def detect_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the labelled dataset within pivot cells, reading and writing CSV."""
    dataset = inputs.export_labelled_dataset(spark, sf_dir)
    result = detection.run_pivot(spark, dataset, new_scratch_path(spark, "result"))
    return result.select("id", "distances", *_RESULT_COLUMNS)


def online_detection_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score 60% of the labelled dataset, then merge four batches into the saved result."""
    result_path = new_scratch_path(spark, "result")
    report = experiments.run_online(
        spark, inputs.export_labelled_dataset(spark, sf_dir), result_path
    )
    report.write.csv(f"{result_path}-report", header=True)
    result = split_weighted(
        read_result(spark, result_path), experiments.DEFAULT_BATCHES
    )
    return result.select("id", "batch_no", "distances", *_RESULT_COLUMNS)


def detect_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the scored history as CSV, then merge the whole feed into that result as one batch."""
    store = ResultStore(spark, new_scratch_path(spark, "result"), id_type="bigint")
    with scratch_scope(spark):
        store.save(pivot.detect_pivot(inputs.materialize_history(spark, sf_dir)))
    return store.update(inputs.read_feed(spark, sf_dir)).select(
        "id", "is_new", "distances", *_RESULT_COLUMNS
    )


def detect_two_phase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the labelled dataset in blocks with the top 10% rescored, reading and writing CSV."""
    dataset = inputs.export_labelled_dataset(spark, sf_dir)
    result = detection.run_two_phase(spark, dataset, new_scratch_path(spark, "result"))
    return result.select("id", "ia", "refined", "classification")


def detect_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pivot detector on each uploaded file, regardless of its header and column count."""
    lines = read_table(spark, sf_dir, "csv_lines")
    result = detection.run_uploads(lines, new_scratch_path(spark, "results"))
    return result.select("file_id", "id", *_RESULT_COLUMNS)


def detect_pivot_euclidean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pivot detector on the wide readings with the rounded Euclidean distance."""
    points = inputs.materialize_wide_points(spark, sf_dir)
    return pivot.detect_pivot(points, PivotSettings(metric=EUCLIDEAN)).select(
        "id", *_RESULT_COLUMNS
    )


def detect_pivot_chebyshev(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pivot detector with the Chebyshev distance, which highlights single-band spikes."""
    points = inputs.materialize_history(spark, sf_dir)
    return pivot.detect_pivot(points, PivotSettings(metric=CHEBYSHEV)).select(
        "id", *_RESULT_COLUMNS
    )


def detect_pivot_sqrt_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pivot detector with sqrt(n) cells for n points."""
    points = inputs.materialize_history(spark, sf_dir)
    settings = PivotSettings()
    result = pivot.detect_pivot(
        points, settings, pivot.sample_sqrt_pivots(points, settings)
    )
    return result.select("id", "pivot_id", *_RESULT_COLUMNS)


def detect_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every reading by its exact nearest neighbours in the whole history."""
    return exact.detect_exact(inputs.materialize_history(spark, sf_dir)).select(
        "id", *_RESULT_COLUMNS
    )


def detect_per_sensor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each sensor's readings separately, using a per-sensor threshold."""
    points = inputs.materialize_history(spark, sf_dir, "sensor_id")
    result = exact.detect_exact(points, by=["sensor_id"])
    return result.select("id", "sensor_id", "ia", "threshold", "classification")


def detect_event_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect outlier events by their value, hour of day and JSON property ``k``."""
    events = repartition_small_scan(read_table(spark, sf_dir, "events"))
    event_time = F.col("ts")
    if isinstance(events.schema["ts"].dataType, TimestampType):
        event_time = F.to_utc_timestamp(event_time, F.current_timezone())
    property_k = json_number(F.col("props"), "k")
    vectors = events.select(
        F.col("event_id").alias("id"),
        # Explode a single-element array so the filters below do not each re-parse the JSON.
        F.explode(F.array(F.array("value", F.hour(event_time), property_k))).alias(
            "features"
        ),
    )
    points = materialize(
        drop_conflicting_ids(filter_valid_vectors(vectors, 3)), "points"
    )
    return pivot.detect_pivot(points).select("id", *_RESULT_COLUMNS)


def score_incomplete_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify readings with missing bands and impute those bands from their neighbours."""
    readings = (
        read_table(spark, sf_dir, "points")
        .select("id", "features")
        .dropDuplicates(["id"])
    )
    return detect_incomplete(readings, inputs.BANDS).drop("threshold")


def explain_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bands in which each anomalous reading differs from its neighbours."""
    return explanation.explain_outliers(inputs.materialize_history(spark, sf_dir))


def group_alerts_into_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the feed against the history and group similar alerts into incidents."""
    return incidents.group_alerts(*inputs.materialize_history_and_batch(spark, sf_dir))


def peel_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect outliers in three rounds, removing each round's outliers before the next."""
    outliers = peeling.remove_outliers_iteratively(
        inputs.materialize_history(spark, sf_dir), layers=3
    )
    return outliers.select("id", "round_no", "ia", "threshold")


def top_outliers_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 wide readings with the highest exact scores."""
    return pruning.top_outliers(inputs.materialize_wide_points(spark, sf_dir), 100)


def approx_knn_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find approximate neighbours for each wide reading, with every score within 10% of exact."""
    points = inputs.materialize_wide_points(spark, sf_dir)
    scored = approximate.score_approximately(points, slack=0.1, with_ids=True)
    return scored.select("id", "neighbor_ids", "ia")


def approx_detect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate ``detect_exact`` with at most 5% missed outliers and 5% false alarms."""
    return approximate.detect_approximately(
        inputs.materialize_history(spark, sf_dir)
    ).drop("threshold")
