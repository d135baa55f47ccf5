"""Data preparation queries: parsing, validation, sampling, and saving and loading results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farpoint.jobs import datasets
from farpoint.operators import features, sampling
from farpoint.plans.classification import materialize_and_classify
from farpoint.plans.exact import score_exact
from farpoint.plans.pivot import detect_pivot, sample_pivots
from farpoint.queries import inputs
from farpoint.settings import PivotSettings, Settings
from farpoint.sources.csv_files import read_dataset, read_result, write_result
from farpoint.sources.scratch import new_scratch_path
from farpoint.sources.tables import read_table
from farpoint.sources.uploads import read_records


def read_points_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the lines of the uploaded files into id and fields, flagging malformed records."""
    return read_records(read_table(spark, sf_dir, "csv_lines"))


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the labelled dataset into validated points with an id, feature vector and label."""
    return features.assemble_features(inputs.labelled_rows(spark, sf_dir))


def quarantine_bad_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid labelled rows and count them by id and reason."""
    clean_path = new_scratch_path(spark, "clean")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return datasets.quarantine_bad_rows(
        inputs.labelled_rows(spark, sf_dir), clean_path, quarantine_path
    )


def sample_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 70% sample of the readings, including invalid ones."""
    readings = read_table(spark, sf_dir, "points").select("id", "sensor_id", "label")
    return sampling.sample_fraction(readings, 0.7).dropDuplicates(["id"])


def split_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the readings deterministically into 60% history and four batches of 10%."""
    return sampling.split_weighted(
        read_table(spark, sf_dir, "points").select("id").distinct(), 5
    )


def select_pivots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 0.1% of the readings, and at least one, as the pivot detector's cell centres."""
    return sample_pivots(inputs.history(spark, sf_dir), PivotSettings())


def save_and_reload_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip per-sensor scores through a CSV result, including empty distance lists."""
    points = inputs.materialize_history(spark, sf_dir, "sensor_id")
    result_path = new_scratch_path(spark, "result")
    write_result(
        materialize_and_classify(score_exact(points, by=["sensor_id"]), Settings()),
        result_path,
    )
    return read_result(spark, result_path, "bigint")


def export_scores_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the saved pivot result as an external consumer would: five string columns per row."""
    return read_dataset(spark, _save_pivot_result(spark, sf_dir), strict=True)


def load_scores_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the saved ids, feature vectors and distances that the incremental detector needs."""
    result = read_result(spark, _save_pivot_result(spark, sf_dir), "bigint")
    return result.select("id", "features", "distances")


def _save_pivot_result(spark: SparkSession, sf_dir: str) -> str:
    result_path = new_scratch_path(spark, "result")
    write_result(detect_pivot(inputs.materialize_history(spark, sf_dir)), result_path)
    return result_path
