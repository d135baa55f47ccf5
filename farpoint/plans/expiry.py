"""Remove points from a result and rescore the points that had them as neighbours."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.limits import Limits
from farpoint.operators.cells import (
    assign_cells,
    make_cell_assigner,
    filter_to_shared_cells,
)
from farpoint.operators.membership import key_bytes, prefilter_by_keys, anti_join
from farpoint.operators.neighbors import (
    Search,
    knn_join,
    knn_self_join,
    prepared_lookup,
)
from farpoint.operators.scoring import score
from farpoint.plans.pivot import sample_pivots
from farpoint.settings import PivotSettings
from farpoint.sources.scratch import materialize, materialize_with_metrics, row_count

# Once about this fraction of the neighbour lists loses an entry, recomputing them all is cheaper.
_WIDESPREAD_FRACTION = 0.25


def remove_points(
    history: DataFrame,
    removals: DataFrame,
    settings: PivotSettings = PivotSettings(),
    pivots: DataFrame | None = None,
) -> DataFrame:
    """Drop ``removals`` by id from the materialized ``history``, returning ``ia`` and ``ia_before``.

    A point is affected if a removed point lies within its largest stored neighbour distance.
    Affected points are rescored against the remaining points in their cell. Cells stay the same,
    even if their pivot is removed.
    """
    ids = removals.select("id").distinct()
    ids, metrics = materialize_with_metrics(
        ids, "leaving", bytes=F.sum(key_bytes("id"))
    )
    removed = prefilter_by_keys(history, ids, metrics["rows"]).join(
        ids, "id", "left_semi"
    )
    remaining = anti_join(history, ids, metrics["bytes"] or 0)
    pivots = sample_pivots(history, settings) if pivots is None else pivots
    is_large = metrics["rows"] > Limits.of(history).tile_rows
    is_widespread = is_large and metrics[
        "rows"
    ] * settings.k >= _WIDESPREAD_FRACTION * row_count(history)
    rescore = _rescore_by_cell if is_widespread else rescore_near
    return rescore(remaining, removed, F.array_max("distances"), pivots, settings)


def rescore_near(
    points: DataFrame,
    vectors: DataFrame,
    reach: Column,
    pivots: DataFrame,
    settings: PivotSettings,
) -> DataFrame:
    """Rescore, within its cell, each point that has one of ``vectors`` within distance ``reach``.

    The distance check spans all cells, because a stored neighbour list may have been computed with
    different pivots. Every point keeps its previous score as ``ia_before``.
    """
    stored = points.withColumn("reach", reach).withColumnRenamed("distances", "stored")
    find_nearest = prepared_lookup(
        _distinct(vectors), Search(1, settings.metric), within=_just_above_reach()
    )
    marked = (
        find_nearest(stored)
        .withColumn("affected", _is_within_reach())
        .drop("distances", "reach")
    )

    members = assign_cells(marked, pivots, settings.metric).withColumnRenamed(
        "ia", "ia_before"
    )
    members = materialize(members.drop("pivot_distance"), "members")
    candidates = filter_to_shared_cells(members, members.filter("affected"))
    recomputed = knn_self_join(
        candidates, settings.search, ["pivot_id"], only=F.col("affected")
    )
    unaffected = members.filter(~F.col("affected")).withColumn(
        "distances", F.col("stored")
    )
    scored = score(unaffected.unionByName(recomputed), settings.metric)
    return scored.drop("stored", "affected", "pivot_id")


def _rescore_by_cell(
    points: DataFrame,
    vectors: DataFrame,
    reach: Column,
    pivots: DataFrame,
    settings: PivotSettings,
) -> DataFrame:
    """Return the same rows as ``rescore_near``, optimised for ``vectors`` that affect most cells.

    Every point's neighbour list is first recomputed within its cell. The ``reach`` check only
    matters where the list changed, and then the vector is nearly always in the same cell. As a
    result, few points, if any, need a cross-cell check.
    """
    metric = settings.metric
    cell_assigner = make_cell_assigner(pivots, metric)
    nearest_search = Search(1, metric)
    targets = materialize(_distinct(vectors), "vectors")
    stored = points.withColumn("reach", reach).withColumnRenamed("distances", "stored")
    neighbors = knn_self_join(
        cell_assigner(stored).drop("pivot_distance"), settings.search, ["pivot_id"]
    )
    recomputed = materialize(
        neighbors.withColumnRenamed("distances", "fresh"), "searched"
    )

    is_unchanged = F.col("fresh").eqNullSafe(F.col("stored"))
    in_cell_matches = knn_join(
        recomputed.filter(~is_unchanged),
        cell_assigner(targets),
        nearest_search,
        ["pivot_id"],
        _just_above_reach(),
    )
    checked, metrics = materialize_with_metrics(
        in_cell_matches, "checked", doubtful=F.count_if(~_is_within_reach())
    )
    if metrics["doubtful"]:
        unmatched = checked.filter(~_is_within_reach()).drop("distances")
        cross_cell_matches = knn_join(
            unmatched, targets, nearest_search, within=_just_above_reach()
        )
        checked = checked.filter(_is_within_reach()).unionByName(cross_cell_matches)
    combined = recomputed.filter(is_unchanged).unionByName(
        checked, allowMissingColumns=True
    )
    distances = F.when(_is_within_reach(), F.col("fresh")).otherwise(F.col("stored"))
    scored = score(
        combined.withColumnRenamed("ia", "ia_before").withColumn(
            "distances", distances
        ),
        metric,
    )
    return scored.drop("stored", "fresh", "reach", "pivot_id")


def _distinct(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select("features").distinct().withColumn("id", F.xxhash64("features"))
    )


def _just_above_reach() -> Column:
    return F.col("reach") * (1 + sys.float_info.epsilon) + sys.float_info.min


def _is_within_reach() -> Column:
    return F.coalesce(F.get("distances", 0) <= F.col("reach"), F.lit(False))
