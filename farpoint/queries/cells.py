"""Queries that expose the individual steps of the pivot and incremental detectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.distances import MANHATTAN, Metric, sum_in_order
from farpoint.jobs.detection import save_learned_pivots
from farpoint.operators import cells, neighbors
from farpoint.operators.neighbors import Search
from farpoint.operators.pairwise import pairwise_distances
from farpoint.operators.scoring import score, upsert
from farpoint.operators.skew import lookup_join
from farpoint.plans import incremental, pivot
from farpoint.queries import inputs
from farpoint.settings import PivotSettings
from farpoint.sources.scratch import materialize, new_scratch_path
from farpoint.sources.versions import VersionedTable

_SETTINGS = PivotSettings()


def _canberra(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    abs_diffs = np.abs(a - b)
    magnitudes = np.abs(a) + np.abs(b)
    return sum_in_order(
        np.divide(abs_diffs, magnitudes, out=abs_diffs, where=magnitudes > 0)
    )


CANBERRA = Metric("canberra", _canberra, monotone=True)


def assign_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's nearest reference spectrum and the distance to it."""
    points = inputs.history(spark, sf_dir)
    pivots = inputs.read_given_pivots(spark, sf_dir)
    members = cells.assign_cells(points, pivots, MANHATTAN).dropna(subset="pivot_id")
    return members.select("id", "pivot_id", F.col("pivot_distance").alias("distance"))


def build_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize each reading's assignment to a random pivot and return per-cell statistics."""
    members = pivot.build_cells(inputs.history(spark, sf_dir)).drop("features")
    return cells.describe_cells(materialize(members, "membership"))


def knn_within_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's five nearest neighbours within its cell, one row per rank."""
    members = pivot.build_cells(inputs.materialize_history(spark, sf_dir))
    search = Search(_SETTINGS.k, MANHATTAN, with_ids=True)
    exploded_distances = F.posexplode("distances").alias("position", "distance")
    return (
        neighbors.knn_self_join(members, search, ["pivot_id"])
        .select("id", "pivot_id", "neighbor_ids", exploded_distances)
        .select(
            "id",
            (F.col("position") + 1).alias("neighbor_rank"),
            "pivot_id",
            F.get("neighbor_ids", "position").alias("neighbor_id"),
            "distance",
        )
    )


def anomaly_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's score within its cell and the number of neighbours it is based on."""
    scored = pivot.score_in_cells(inputs.materialize_history(spark, sf_dir))
    return scored.select("id", F.size("distances").alias("n_neighbors"), "ia")


def knn_custom_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cells and scores with a user-defined metric, the Canberra distance."""
    points = inputs.materialize_history(spark, sf_dir)
    scored = pivot.score_in_cells(points, PivotSettings(metric=CANBERRA))
    return scored.select("id", "pivot_id", "ia")


def k_smallest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's five smallest distances to the reference spectra, and their sum."""
    spectra = inputs.read_given_pivots(spark, sf_dir).withColumnRenamed(
        "pivot_id", "id"
    )
    points = inputs.history(spark, sf_dir)
    pairs = pairwise_distances(
        points, spectra, MANHATTAN, width=inputs.BANDS, keep_unpaired=True
    )
    return score(
        neighbors.k_smallest(pairs.withColumnRenamed("left_id", "id"), _SETTINGS.k)
    )


def merge_k_smallest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each historical reading's same-sensor neighbours per batch, then merge the lists."""
    history = inputs.materialize_history(spark, sf_dir, "sensor_id")
    feed = inputs.read_feed(spark, sf_dir, "sensor_id", "batch_no").dropna(
        subset="sensor_id"
    )
    new_readings = materialize(incremental.filter_new_ids(feed, history), "batch")
    batches_by_sensor = new_readings.groupBy("sensor_id").agg(
        F.collect_set("batch_no").alias("batches")
    )
    query_points = lookup_join(history, batches_by_sensor, ["sensor_id"]).select(
        *history.columns,
        F.coalesce(F.array_size("batches"), F.lit(0)).alias("n_lists"),
        F.explode_outer("batches").alias("batch_no"),
    )
    partials = neighbors.knn_join(
        query_points, new_readings, _SETTINGS.search, ["sensor_id", "batch_no"]
    )
    return score(neighbors.merge_k_smallest(partials, _SETTINGS.k, ["id", "n_lists"]))


def align_batch_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the historical and new readings in each cell of the history."""
    history, batch = inputs.materialize_history_and_batch(spark, sf_dir)
    return cells.count_new_points_by_cell(
        incremental.align_cells(history, batch, _SETTINGS)
    )


def knn_new_vs_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each new reading against only the historical readings in its cell."""
    history, batch = inputs.materialize_history_and_batch(spark, sf_dir)
    members = materialize(
        incremental.align_cells(history, batch, _SETTINGS), "membership"
    )
    is_new = F.col("is_new")
    scored = incremental.score_against_history(
        members.filter(is_new), members.filter(~is_new), _SETTINGS
    )
    return scored.select("id", "pivot_id", "distances", "ia")


def refresh_history_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return previous and updated scores of historical readings in cells the batch affects."""
    _, merged = _score_history_and_merge_batch(spark, sf_dir)
    return merged.filter(~F.col("is_new")).select("id", "ia_before", "distances", "ia")


def combine_scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scores for the batch and for the historical readings in the cells it affects."""
    _, merged = _score_history_and_merge_batch(spark, sf_dir)
    return merged.select("id", "is_new", "distances", "ia")


def upsert_batch_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new and changed scores into a versioned table, recording each row's ``action``."""
    scored, merged = _score_history_and_merge_batch(spark, sf_dir)
    initial_snapshot = scored.select(
        "id", F.lit("unchanged").alias("action"), F.col("ia").alias("ia_before"), "ia"
    )
    table = VersionedTable(
        spark, new_scratch_path(spark, "table"), initial_snapshot.schema, keep=1
    )
    table.commit((0,), initial_snapshot)

    is_changed = F.col("distances") != F.col("distances_before")
    action = F.when(F.col("is_new"), "inserted").when(is_changed, "updated")
    changes = (
        merged.withColumn("action", action)
        .dropna(subset="action")
        .select(*initial_snapshot.columns)
    )
    table.commit((1,), upsert(table.latest(), materialize(changes, "changes")))
    return table.latest()


def learn_pivots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn one pivot per thousand readings and save them with the schema of the given pivots."""
    return save_learned_pivots(
        inputs.materialize_history(spark, sf_dir), new_scratch_path(spark, "pivots")
    )


def _score_history_and_merge_batch(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    history, batch = inputs.materialize_history_and_batch(spark, sf_dir)
    scored = materialize(pivot.score_in_cells(history), "scores")
    return scored, incremental.merge_batch(scored, batch)
