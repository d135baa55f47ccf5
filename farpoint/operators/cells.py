"""Voronoi cells: groups of points that share the same nearest pivot."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distances import Metric
from farpoint.operators.membership import prefilter_by_keys
from farpoint.operators.neighbors import Search, prepared_lookup
from farpoint.operators.projection import drop_columns
from farpoint.operators.skew import (
    GROUP_KEY,
    group_key,
    join_side_table,
    build_side_table,
)


def assign_cells(
    points_df: DataFrame, pivots_df: DataFrame, metric: Metric, by: Sequence[str] = ()
) -> DataFrame:
    """Add each point's nearest ``pivot_id`` and ``pivot_distance``, null if there are no pivots.

    Ties go to the highest ``pivot_id``. Small pivot tables are broadcast; large ones are shuffled.
    """
    return make_cell_assigner(pivots_df, metric, by)(points_df)


def make_cell_assigner(
    pivots_df: DataFrame, metric: Metric, by: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Return an ``assign_cells`` transform that reuses the same pivots across DataFrames."""
    cell_columns = {
        "pivot_id": F.get("neighbor_ids", 0),
        "pivot_distance": F.get("distances", 0),
    }
    return _make_cell_setter(cell_columns, pivots_df, metric, by)


def update_cell_assignments(
    assigned_df: DataFrame, new_pivots_df: DataFrame, metric: Metric
) -> DataFrame:
    """Incrementally update the result of ``assign_cells`` with additional pivots.

    Each point is compared only with the new pivots, using its current pivot distance as the search
    radius. The result matches a full assignment against all pivots.
    """
    current_id = F.col("pivot_id")
    current_distance = F.col("pivot_distance")
    new_id = F.get("neighbor_ids", 0)
    new_distance = F.get("distances", 0)
    should_reassign = (new_distance < current_distance) | (
        (new_distance == current_distance) & (new_id > current_id)
    )
    cell_columns = {
        "pivot_id": F.when(should_reassign, new_id).otherwise(current_id),
        "pivot_distance": F.least(new_distance, current_distance),
    }
    return _make_cell_setter(
        cell_columns, new_pivots_df, metric, within=current_distance
    )(assigned_df)


def filter_to_shared_cells(assigned_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Keep rows whose ``pivot_id`` appears in ``other_df``, without shuffling unmatched rows."""
    join_key = group_key(["pivot_id"]).alias(GROUP_KEY)
    cell_lookup = build_side_table(
        other_df.select(join_key).distinct().withColumn("_shared", F.lit(True))
    )
    if not cell_lookup.is_small:
        assigned_df = prefilter_by_keys(
            assigned_df, other_df.select("pivot_id"), cell_lookup.table.count()
        )
    return (
        join_side_table(assigned_df, cell_lookup, ["pivot_id"])
        .filter("_shared")
        .drop("_shared")
    )


def describe_cells(assigned_df: DataFrame) -> DataFrame:
    """Compute ``n_points``, ``radius`` and ``mean_distance`` to the pivot per non-empty cell."""
    return assigned_df.groupBy("pivot_id").agg(
        F.count("*").alias("n_points"),
        F.max("pivot_distance").alias("radius"),
        F.avg("pivot_distance").alias("mean_distance"),
    )


def count_new_points_by_cell(assigned_df: DataFrame) -> DataFrame:
    """Count ``n_old`` and ``n_new`` per cell by ``is_new``; ``touched`` flags any new point."""
    return assigned_df.groupBy("pivot_id").agg(
        F.count_if(~F.col("is_new")).alias("n_old"),
        F.count_if("is_new").alias("n_new"),
        F.bool_or("is_new").alias("touched"),
    )


def _make_cell_setter(
    cell_columns: dict[str, Column],
    pivots_df: DataFrame,
    metric: Metric,
    by: Sequence[str] = (),
    within: Column | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that finds the nearest pivot and derives ``cell_columns`` from it."""
    # Deduplicate pivots: only the highest id can win a tie, so duplicates cost one comparison.
    unique_pivots_df = pivots_df.groupBy(*by, "features").agg(
        F.max("pivot_id").alias("id")
    )
    search = Search(1, metric, with_ids=True, settle_ties=True)
    find_nearest = prepared_lookup(unique_pivots_df, search, by, within)

    def set_cell_columns(points_df: DataFrame) -> DataFrame:
        assigned_df = find_nearest(
            points_df.withColumnRenamed("distances", "_own")
        ).withColumns(cell_columns)
        return drop_columns(assigned_df, "neighbor_ids", "distances").withColumnRenamed(
            "_own", "distances"
        )

    return set_cell_columns
