import random

import pytest
from pyspark.sql import functions as F

from farpoint.functions.distances import MANHATTAN
from farpoint.operators.components import connected_components
from farpoint.operators.salting import salted_lookup, with_group_summary
from farpoint.plans.incidents import cluster_within_radius, group_alerts
from farpoint.settings import PivotSettings
from tests.brute_force import manhattan
from tests.frames import collect_by_id, make_df, make_points_df, collect_sorted_tuples


def expected_component_roots(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {
        node: min(members)
        for node, members in components.items()
        if min(members) != node
    }


@pytest.mark.parametrize("task_rows", [10**6, 150])
def test_connected_components_with_long_chain_hub_and_random_edges(
    spark, set_limits, task_rows
):
    set_limits(taskRows=task_rows)
    rng = random.Random(0)
    chain = rng.sample(range(-200, 200), 400)
    random_edges = [
        (rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(150)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((10**15, node) for node in range(700, 900)),
        *random_edges * 2,
        (5, 5),
    ]
    components_df = connected_components(make_df(spark, edges, "a long, b long"))
    assert collect_by_id(components_df, "root") == expected_component_roots(edges)


def test_salted_joins_preserve_all_rows_with_a_hot_key(spark):
    skewed_df = spark.range(600).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 3) AS key")
    summary_df = with_group_summary(skewed_df, "key", "id", size=F.count("*"))
    assert collect_by_id(summary_df, "size") == {
        key: 2 if key % 3 else 200 for key in range(600)
    }
    lookup_df = make_df(
        spark, [(-1, "hot"), (0, "first"), (999, "unused")], "key long, name string"
    )
    assert collect_by_id(salted_lookup(skewed_df, lookup_df, "key", "id"), "name") == {
        key: "hot" if key % 3 == 0 else "first" if key < 3 else None
        for key in range(600)
    }


@pytest.mark.parametrize("radius", [0, 10])
def test_dense_clusters_merge_through_edges_missing_from_knn_lists(spark, radius):
    starts = [0, 12, 24, 36.5, 48.5, 100, 200]
    vectors = [[start + n % 3, 0] for start in starts for n in range(60)] + [
        [111, 0],
        [500, 1],
    ]
    points = dict(zip(random.Random(0).sample(range(1_000), len(vectors)), vectors))
    edges = [
        (a, b)
        for a in points
        for b in points
        if manhattan(points[a], points[b]) <= radius
    ]
    clusters_df = cluster_within_radius(
        make_points_df(spark, points), radius, MANHATTAN
    )
    assert collect_by_id(clusters_df, "root") == expected_component_roots(edges)


def test_alerts_form_incidents_only_if_there_is_a_threshold(spark):
    batch_df = make_points_df(
        spark, {10: [2], 11: [52], 12: [51], 13: [50], 14: [53.5]}
    )
    history_df = make_points_df(spark, {key: [key] for key in range(5)})
    settings = PivotSettings(k=1)
    assert collect_sorted_tuples(group_alerts(history_df, batch_df, settings)) == [
        (11, 48, 11, 3),
        (12, 47, 11, 3),
        (13, 46, 11, 3),
        (14, 49.5, 14, 1),
    ]
    assert group_alerts(history_df.filter("id = 0"), batch_df, settings).count() == 0
