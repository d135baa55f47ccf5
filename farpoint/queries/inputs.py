"""Readers that load the input tables and filter them to their valid rows.

- ``points``: the history of 12-band sensor readings; rows sharing an id are duplicates.
- ``point_feed``: later readings in numbered batches, with duplicate and reused ids.
- ``wide_points``: 96-band readings with unique ids.
- ``given_pivots``: spectra that an analyst supplies as cell centres.
- ``labelled_rows``: a labelled dataset as read from CSV, with every column a string.
- ``csv_lines``: uploaded CSV files, one row per line.
- ``bank_movements`` and ``watch_movements``: bank transactions and watchlist patterns to compare.
- ``events``: application events with a value, a timestamp and JSON properties.

The ``materialize_*`` functions return a scratch table, for plans that scan their input repeatedly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farpoint.jobs.datasets import Dataset
from farpoint.operators.features import (
    assemble_transactions,
    deduplicate_by_id,
    filter_valid_vectors,
)
from farpoint.plans.incremental import filter_new_ids
from farpoint.sources.csv_files import write_dataset
from farpoint.sources.scratch import materialize, new_scratch_path
from farpoint.sources.tables import read_table, repartition_small_scan

BANDS = 12
WIDE_BANDS = 96


def history(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Read the valid rows of ``points``, deduplicated by id, with any extra ``columns``."""
    readings = read_table(spark, sf_dir, "points").select("id", "features", *columns)
    return filter_valid_vectors(readings, BANDS).dropDuplicates(["id"])


def materialize_history(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Materialize ``history`` as a scratch table."""
    return materialize(history(spark, sf_dir, *columns), "points")


def read_feed(
    spark: SparkSession, sf_dir: str, *columns: str, labelled: bool = False
) -> DataFrame:
    """Read the earliest valid ``point_feed`` row per id, skipping null labels if ``labelled``."""
    readings = filter_valid_vectors(read_table(spark, sf_dir, "point_feed"), BANDS)
    if labelled:
        readings = readings.dropna(subset="label")
    return deduplicate_by_id(readings, ["arrival_no"]).select(
        "id", "features", *columns
    )


def materialize_history_and_batch(
    spark: SparkSession, sf_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the history and one batch of all feed readings whose ids are not in it."""
    history_df = materialize_history(spark, sf_dir, *columns)
    return history_df, materialize(
        filter_new_ids(read_feed(spark, sf_dir, *columns), history_df), "batch"
    )


def read_wide_points(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Read the valid rows of ``wide_points``."""
    readings = read_table(spark, sf_dir, "wide_points").select(
        "id", "features", *columns
    )
    return filter_valid_vectors(repartition_small_scan(readings), WIDE_BANDS)


def materialize_wide_points(
    spark: SparkSession, sf_dir: str, *columns: str
) -> DataFrame:
    """Materialize ``read_wide_points`` as a scratch table."""
    return materialize(read_wide_points(spark, sf_dir, *columns), "points")


def read_given_pivots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid spectra from ``given_pivots``."""
    return filter_valid_vectors(read_table(spark, sf_dir, "given_pivots"), BANDS)


def read_movements(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Read the first valid entry per bank transaction as ``id``, ``features`` and ``columns``."""
    entries = repartition_small_scan(read_table(spark, sf_dir, "bank_movements"))
    return assemble_transactions(entries, ["entry_no"]).select(
        "id", "features", *columns
    )


def materialize_movements(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Materialize ``read_movements`` as a scratch table."""
    return materialize(read_movements(spark, sf_dir, *columns), "movements")


def labelled_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw, unparsed rows of ``labelled_rows``."""
    return repartition_small_scan(read_table(spark, sf_dir, "labelled_rows"))


def export_labelled_dataset(spark: SparkSession, sf_dir: str) -> Dataset:
    """Export ``labelled_rows`` unchanged as CSV, the input format of the jobs."""
    path = new_scratch_path(spark, "dataset")
    write_dataset(labelled_rows(spark, sf_dir), path)
    return Dataset(path, multi_line=True)
