"""Incremental detector: merge a batch into a previous result without recomputing the history.

Pivots are sampled from the history only. New points are scored against the historical points in
their cell, and historical points keep their stored distances unless a new point in the same cell
is closer. Points in the same batch are never compared with each other, so a burst of similar
outliers cannot mask itself; the result therefore depends on the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.scores import anomaly_index, smallest
from farpoint.functions.text import named
from farpoint.limits import Limits
from farpoint.operators.cells import (
    assign_cells,
    make_cell_assigner,
    filter_to_shared_cells,
)
from farpoint.operators.membership import key_bytes
from farpoint.operators.moments import Moments
from farpoint.operators.neighbors import knn_across, knn_join
from farpoint.operators.projection import drop_columns
from farpoint.operators.scoring import classify_by_threshold, score, upsert
from farpoint.operators.skew import prevent_broadcast
from farpoint.plans.classification import materialize_and_classify
from farpoint.plans.pivot import sample_pivots, score_in_cells
from farpoint.settings import PivotSettings
from farpoint.sources.scratch import materialize, materialize_with_metrics, row_count

_MERGE_DETAIL_COLUMNS = ("pivot_id", "pivot_distance", "distances_before")
# Columns that every merge recomputes, and therefore drops from the history.
_DERIVED_COLUMNS = (
    *_MERGE_DETAIL_COLUMNS,
    "ia_before",
    "ia",
    "threshold",
    "classification",
)
# A full refresh requires a batch that touches this fraction of the cells and can update this
# fraction of the neighbour lists.
_BROAD_CELL_SHARE, _BROAD_LIST_SHARE = 0.8, 0.3


def filter_new_ids(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Drop batch rows whose id is in ``history``, so a resent point is not its own neighbour."""
    return batch.join(prevent_broadcast(history.select("id")), "id", "left_anti")


def align_cells(
    history: DataFrame,
    batch: DataFrame,
    settings: PivotSettings,
    pivots: DataFrame | None = None,
) -> DataFrame:
    """Union history and batch with an ``is_new`` flag, and assign them to the history's cells."""
    pivots = sample_pivots(history, settings) if pivots is None else pivots
    combined = union_old_and_new(history, batch)
    return assign_cells(combined, pivots, settings.metric).drop("pivot_distance")


def union_old_and_new(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union both tables with an ``is_new`` flag, filling missing columns with nulls."""
    return history.withColumn("is_new", F.lit(False)).unionByName(
        batch.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def score_against_history(
    batch: DataFrame, history: DataFrame, settings: PivotSettings
) -> DataFrame:
    """Score ``batch`` against ``history`` points with the same ``pivot_id``, updating neither."""
    candidates = filter_to_shared_cells(
        history.select("id", "features", "pivot_id"), batch
    )
    return score(
        knn_join(batch, candidates, settings.search, ["pivot_id"]), settings.metric
    )


def merge_batch_in_cells(
    history: DataFrame,
    batch: DataFrame,
    settings: PivotSettings,
    max_rows: int,
    width: int,
) -> DataFrame:
    """Like ``merge_batch``, for at most ``max_rows`` points that already have a ``pivot_id``."""
    members = union_old_and_new(
        history.withColumnRenamed("distances", "distances_before"), batch
    )
    distances_before = F.col("distances_before")
    kth_before = F.get(distances_before, settings.k - 1)
    shape = (max_rows, width)
    neighbors = knn_across(
        members, "is_new", settings.search, ["pivot_id"], kth_before, shape
    )
    updated_columns = {
        "distances": smallest(
            F.coalesce(F.concat(distances_before, "distances"), "distances"), settings.k
        ),
        "ia_before": anomaly_index(distances_before, settings.metric.score_decimals),
    }
    return score(neighbors.withColumns(updated_columns), settings.metric)


def has_changed_distances() -> Column:
    """Return a predicate for ``merge_batch`` rows that are new or whose distances changed."""
    return ~F.col("distances").eqNullSafe(F.col("distances_before"))


def merge_batch(
    history: DataFrame,
    batch: DataFrame,
    settings: PivotSettings = PivotSettings(),
    pivots: DataFrame | None = None,
) -> DataFrame:
    """Score ``batch`` and rescore the ``history`` points in the affected cells.

    ``history`` must be nonempty and have a ``distances`` column. Historical points in cells with no
    new points are neither shuffled nor returned. All other points are returned with ``is_new``,
    their cell, their current ``distances`` and ``ia``, and their ``distances_before`` and
    ``ia_before`` (null for new points).
    """
    old_members, new_members, shape = _assign_batch_cells(
        history, batch, settings, pivots
    )
    return merge_batch_in_cells(
        filter_to_shared_cells(old_members, new_members), new_members, settings, *shape
    )


def update_result(
    history: DataFrame | None,
    batch: DataFrame,
    settings: PivotSettings = PivotSettings(),
    pivots: DataFrame | None = None,
    keep_untouched: bool = True,
) -> DataFrame:
    """Like ``detect_incremental``, for callers that persist the result themselves.

    Only changed rows are materialized. Unchanged rows are still read from ``history``, and are
    neither shuffled for the upsert nor joined to compute the threshold. If the batch affects nearly
    all of a large history, every row is materialized instead, which is cheaper than an upsert.
    """
    if history is None or not row_count(history):
        scored = score_in_cells(materialize(batch, "batch"), settings, pivots)
        return _classify_result(scored.withColumn("is_new", F.lit(True)), settings)
    old_members, new_members, shape = _assign_batch_cells(
        history, filter_new_ids(batch, history), settings, pivots
    )
    existing = score(
        drop_columns(history, *_DERIVED_COLUMNS), settings.metric
    ).withColumn("is_new", F.lit(False))
    if keep_untouched and _needs_full_refresh(new_members, history, settings, pivots):
        refreshed = merge_batch_in_cells(old_members, new_members, settings, *shape)
        output_columns = dict.fromkeys(
            existing.columns
            + drop_columns(refreshed, *_MERGE_DETAIL_COLUMNS, "ia_before").columns
        )
        materialized = materialize(
            refreshed.select(*map(named, output_columns)), "scores"
        )
        moments = Moments.of(
            materialized.select("ia", F.lit(None).cast("double").alias("ia_before"))
        )
        return classify_by_threshold(
            materialized, moments.threshold(settings.sigmas), settings.anomaly_label
        )

    affected = merge_batch_in_cells(
        filter_to_shared_cells(old_members, new_members), new_members, settings, *shape
    )
    if not keep_untouched:
        return _classify_result(affected, settings)

    changed = drop_columns(
        affected.filter(has_changed_distances()), *_MERGE_DETAIL_COLUMNS
    )
    changes, metrics = materialize_with_metrics(
        changed, "changes", ids=F.sum(key_bytes("id"))
    )
    scores = changes.select("ia", "ia_before").unionByName(existing.select("ia"), True)
    merged = upsert(existing, changes.drop("ia_before"), metrics["ids"] or 0)
    threshold = Moments.of(scores).threshold(settings.sigmas)
    return classify_by_threshold(merged, threshold, settings.anomaly_label)


def detect_incremental(
    history: DataFrame | None,
    batch: DataFrame,
    settings: PivotSettings = PivotSettings(),
    pivots: DataFrame | None = None,
    keep_untouched: bool = True,
) -> DataFrame:
    """Merge ``batch`` into ``history`` and return the classified result with an ``is_new`` flag.

    Args:
        history: a previous result. If it is ``None`` or empty, the batch is scored from scratch.
        batch: points with unique ids. Ids already in the history are ignored, so applying a batch
            is idempotent.
        settings: model parameters, which must match those used for the history.
        pivots: cell centres to use instead of sampling them from the history.
        keep_untouched: if false, omit historical points in cells that received no new points.
    """
    return materialize(
        update_result(history, batch, settings, pivots, keep_untouched), "scores"
    )


def _assign_batch_cells(
    history: DataFrame,
    batch: DataFrame,
    settings: PivotSettings,
    pivots: DataFrame | None,
) -> tuple[DataFrame, DataFrame, tuple[int, int]]:
    """Assign cells and return the history, the materialized batch and (total rows, width)."""
    old_points = drop_columns(history, *_DERIVED_COLUMNS)
    pivots = sample_pivots(old_points, settings) if pivots is None else pivots
    assign = make_cell_assigner(pivots, settings.metric)
    new_members, metrics = materialize_with_metrics(
        assign(batch), "batch", width=F.max(F.size("features"))
    )
    return (
        assign(old_points),
        new_members,
        (row_count(history) + metrics["rows"], metrics["width"] or 0),
    )


def _needs_full_refresh(
    new_members: DataFrame,
    history: DataFrame,
    settings: PivotSettings,
    pivots: DataFrame | None,
) -> bool:
    """Check whether so much of a large history may change that an upsert would save nothing."""
    history_rows = row_count(history)
    estimated_updates = settings.k * row_count(new_members)
    if (
        history_rows <= Limits.of(history).tile_rows
        or estimated_updates < _BROAD_LIST_SHARE * history_rows
    ):
        return False
    n_cells = (
        history_rows * settings.pivot_fraction if pivots is None else pivots.count()
    )
    return (
        new_members.select("pivot_id").distinct().count() >= _BROAD_CELL_SHARE * n_cells
    )


def _classify_result(scored: DataFrame, settings: PivotSettings) -> DataFrame:
    return materialize_and_classify(
        drop_columns(scored, *_MERGE_DETAIL_COLUMNS, "ia_before"), settings
    )
