"""Group similar alerts into incidents to separate isolated outliers from bursts and new clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distances import Metric
from farpoint.operators.cells import make_cell_assigner
from farpoint.operators.components import connected_components
from farpoint.operators.neighbors import Search, knn_across, knn_self_join
from farpoint.operators.ranking import running_totals
from farpoint.operators.salting import salted_lookup, with_group_summary
from farpoint.operators.scoring import score, score_stats
from farpoint.plans.incremental import score_against_history
from farpoint.plans.pivot import sample_pivots
from farpoint.settings import PivotSettings
from farpoint.sources.scratch import materialize

_INITIAL_NEIGHBORS = 16


def group_alerts(
    history: DataFrame, batch: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Return the alerts in ``batch`` with ``ia``, ``incident_id`` and the incident's ``n_alerts``.

    An alert is a point whose score against the historical points in its cell exceeds the threshold
    of ``history``. Two alerts are linked if they are at most ``threshold / k`` apart, the distance
    at which k neighbours would make a point normal. Both inputs must be materialized and have
    integer ids.
    """
    cell_assigner = make_cell_assigner(
        sample_pivots(history, settings), settings.metric
    )
    history_members, batch_members = (
        materialize(cell_assigner(points), "members") for points in (history, batch)
    )
    history_scores = score(
        knn_self_join(history_members, settings.search, ["pivot_id"]), settings.metric
    )
    threshold = score_stats(history_scores, settings.sigmas).first().threshold
    scored = score_against_history(batch_members, history_members, settings).select(
        "id", "features", "ia"
    )
    alerts = materialize(
        scored.filter(F.col("ia") > F.lit(threshold).cast("double")), "alerts"
    )

    roots = cluster_within_radius(
        alerts, (threshold or 0.0) / settings.k, settings.metric
    )
    incident_id = F.coalesce("root", "id").alias("incident_id")
    grouped = alerts.join(roots, "id", "left").select("id", "ia", incident_id)
    with_counts = with_group_summary(
        grouped, "incident_id", "id", n_alerts=F.count("*")
    )
    return with_counts.select(*grouped.columns, "n_alerts")


def cluster_within_radius(
    points: DataFrame, radius: float, metric: Metric
) -> DataFrame:
    """Compute ``connected_components`` of all pairs within ``radius``, without enumerating them.

    Each point is first linked to a few nearest neighbours. An edge can then only be missing between
    two points whose neighbour lists were full. Those points repeatedly search for their nearest
    point in another component until none is within the radius. Each iteration at least halves the
    number of components left to merge.
    """
    neighbors = knn_self_join(
        points.select("id", "features"), Search(_INITIAL_NEIGHBORS, metric, True)
    )
    adjacency = _neighbors_within_radius(neighbors, radius)
    roots = connected_components(adjacency.select("id", F.explode("near")))
    candidates = adjacency.filter(F.size("near") == _INITIAL_NEIGHBORS).drop("near")
    while (
        neighbors := _nearest_in_other_components(candidates, roots, radius, metric)
    ) is not None:
        adjacency = _neighbors_within_radius(neighbors, radius)
        roots = connected_components(
            adjacency.select("id", F.explode("near")).union(roots)
        )
        candidates = adjacency.drop("near").distinct()
    return roots


def _neighbors_within_radius(neighbors: DataFrame, radius: float) -> DataFrame:
    """Materialize the rows that have neighbours within ``radius``, with those ids as ``near``."""
    near_ids = F.filter(
        "neighbor_ids", lambda _, i: F.col("distances")[i] <= radius
    ).alias("near")
    return materialize(
        neighbors.select("id", "features", near_ids).filter(F.size("near") > 0), "near"
    )


def _nearest_in_other_components(
    points: DataFrame, roots: DataFrame, radius: float, metric: Metric
) -> DataFrame | None:
    """Find each point's nearest neighbours in other components, or ``None`` if there are no others.

    Any two component numbers differ in at least one bit, so one search per bit covers every pair.
    """
    with_roots = points.join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    components = materialize(with_roots.select("root").distinct(), "components")
    if (num_components := components.count()) < 2:
        return None
    component_numbers = running_totals(
        components, [F.col("root")], {"number": F.lit(1)}, num_components
    )
    bit_position = F.explode(F.lit(list(range((num_components - 1).bit_length()))))
    numbered = materialize(
        salted_lookup(with_roots, component_numbers, "root", "id"), "numbered"
    )
    split_by_bit = numbered.withColumn("bit", bit_position).withColumn(
        "side", F.bit_get("number", "bit") == 1
    )
    distance_bound = F.lit(math.nextafter(radius, math.inf))
    return knn_across(
        split_by_bit, "side", Search(1, metric, True), ["bit"], within=distance_bound
    )
