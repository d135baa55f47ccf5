"""Pairwise distance queries, limited to one site's few readings or a small reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.distances import (
    CHEBYSHEV,
    EUCLIDEAN,
    EUCLIDEAN_RAW,
    MANHATTAN,
    TRANSACTION,
)
from farpoint.operators.features import transaction_vector, filter_valid_vectors
from farpoint.operators.pairwise import distances_within, pairwise_distances
from farpoint.queries import inputs
from farpoint.sources.tables import read_table


def pairwise_manhattan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Manhattan distance between readings from the same site."""
    points = inputs.materialize_history(spark, sf_dir, "site_id")
    return distances_within(points, MANHATTAN, ["site_id"], inputs.BANDS)


def pairwise_euclidean_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the unrounded Euclidean distance between wide readings from the same site."""
    points = inputs.materialize_wide_points(spark, sf_dir, "site_id")
    return distances_within(points, EUCLIDEAN_RAW, ["site_id"])


def pairwise_chebyshev(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Chebyshev distance between new and historical readings from the same site."""
    history_df, batch_df = inputs.materialize_history_and_batch(
        spark, sf_dir, "site_id"
    )
    return pairwise_distances(
        batch_df, history_df, CHEBYSHEV, ["site_id"], inputs.BANDS
    )


def pairwise_euclidean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rounded Euclidean distance from each feed reading to the analyst's spectra."""
    spectra = inputs.read_given_pivots(spark, sf_dir).withColumnRenamed(
        "pivot_id", "id"
    )
    return pairwise_distances(
        inputs.read_feed(spark, sf_dir), spectra, EUCLIDEAN, width=inputs.BANDS
    )


def pairwise_transaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the day-and-amount distance from each bank transaction to the watchlist patterns."""
    watchlist = read_table(spark, sf_dir, "watch_movements")
    patterns = watchlist.filter(F.col("day_of_month").between(1, 31)).select(
        F.col("watch_id").alias("id"), transaction_vector().alias("features")
    )
    transactions = inputs.read_movements(spark, sf_dir)
    return pairwise_distances(
        transactions, filter_valid_vectors(patterns, 2), TRANSACTION
    )
