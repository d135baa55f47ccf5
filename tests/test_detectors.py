import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.functions.distances import MANHATTAN, METRICS
from farpoint.operators.cells import assign_cells, update_cell_assignments
from farpoint.plans import centres, exact, explanation, pruning, sweeps, two_phase
from farpoint.plans.incremental import detect_incremental
from farpoint.plans.peeling import remove_outliers_iteratively
from farpoint.plans.pivot import detect_pivot
from farpoint.settings import PivotSettings, TwoPhaseSettings
from tests import brute_force
from tests.frames import collect_by_id, make_df, make_points_df, collect_sorted_tuples

GRID = {key: [key % 4, key // 4] for key in range(12)} | {12: [20, 20]}
LINE = {key: [x] for key, x in enumerate([0, 1, 3, 5, 10, 11, 14, 100], 1)}
POINTS = brute_force.make_edge_case_points(200)


def collect_anomaly_ids(result_df):
    return {
        key
        for key, label in collect_by_id(result_df, "classification").items()
        if label == "anomaly"
    }


def make_line_pivots_df(spark):
    return make_points_df(
        spark, {key: LINE[key] for key in (1, 5, 8)}, id_name="pivot_id"
    )


@pytest.mark.parametrize(
    ("name", "distances", "threshold"),
    [
        ("manhattan", [35, 36], 64.719163),
        ("euclidean", [24.758836806, 25.455844123], 45.825861),
        ("chebyshev", [18, 18], 32.905095),
    ],
)
def test_detects_single_outlier_in_grid(spark, name, distances, threshold):
    settings = PivotSettings(k=2, metric=METRICS[name], pivot_fraction=0)
    result_df = detect_pivot(make_points_df(spark, GRID), settings)
    assert collect_by_id(result_df, "distances") == dict.fromkeys(range(12), [1, 1]) | {
        12: distances
    }
    assert result_df.first().threshold == pytest.approx(threshold)
    assert collect_anomaly_ids(result_df) == {12}


def test_neighbor_search_stops_at_cell_boundaries(spark):
    result_df = detect_pivot(
        make_points_df(spark, LINE), PivotSettings(k=2), make_line_pivots_df(spark)
    )
    assert collect_by_id(result_df, "pivot_id", "distances") == {
        1: (1, [1, 3]),
        2: (1, [1, 2]),
        3: (1, [2, 3]),
        4: (5, [5, 6]),
        5: (5, [1, 4]),
        6: (5, [1, 3]),
        7: (5, [3, 4]),
        8: (8, []),
    }


def test_ties_resolve_to_largest_pivot_id_for_all_search_strategies(spark, regime):
    points = {key: [key % 15, key // 15] for key in range(225)}
    prefixes = ["", "z", "é", "\uffff", "\U0001f600"]
    pivots = {
        f"{prefixes[key % 5]}{key}": [key * 2 % 14, key // 7 * 2 % 12]
        for key in range(60)
    }
    pivots_df = make_points_df(spark, pivots, "string", "pivot_id")
    expected = {key: brute_force.cell(vector, pivots) for key, vector in points.items()}
    points_df = make_points_df(spark, points)
    is_initial = F.hash("pivot_id") > 0
    assert (
        collect_by_id(assign_cells(points_df, pivots_df, MANHATTAN), "pivot_id")
        == expected
    )
    initial_df = assign_cells(points_df, pivots_df.filter(is_initial), MANHATTAN)
    assert (
        collect_by_id(
            update_cell_assignments(
                initial_df, pivots_df.filter(~is_initial), MANHATTAN
            ),
            "pivot_id",
        )
        == expected
    )


def test_pivot_detector_matches_brute_force(spark, regime):
    result_df = detect_pivot(
        make_points_df(spark, POINTS), PivotSettings(pivot_fraction=0.04, seed=3)
    )
    (expected,) = brute_force.online_neighbor_lists([POINTS], 5, 0.04, seed=3)
    assert collect_by_id(result_df, "distances") == expected
    assert (
        collect_anomaly_ids(result_df)
        == brute_force.find_anomalies(brute_force.scores(expected))
        != set()
    )


@pytest.mark.parametrize(
    "detect", [detect_pivot, two_phase.detect_two_phase, exact.detect_exact]
)
def test_empty_and_single_point_inputs(spark, detect):
    assert detect(make_points_df(spark, {})).count() == 0
    result_df = detect(make_points_df(spark, {1: [4]}))
    assert collect_by_id(result_df, "ia", "classification") == {1: (0, "normal")}


def test_batch_is_compared_only_with_history(spark):
    settings = PivotSettings(k=2)
    pivots_df = make_line_pivots_df(spark)
    history_df = detect_pivot(make_points_df(spark, LINE), settings, pivots_df)
    batch_df = make_points_df(spark, {9: [12], 10: [12.5], 5: [13]})
    affected_distances = {
        4: [5, 6],
        5: [1, 2],
        6: [1, 1],
        7: [1.5, 2],
        9: [1, 2],
        10: [1.5, 1.5],
    }

    result_df = detect_incremental(history_df, batch_df, settings, pivots_df)
    assert (
        collect_by_id(result_df, "distances")
        == collect_by_id(history_df, "distances") | affected_distances
    )
    assert {
        key for key, is_new in collect_by_id(result_df, "is_new").items() if is_new
    } == {9, 10}

    replayed_df = detect_incremental(result_df, batch_df, settings, pivots_df)
    assert collect_by_id(replayed_df, "ia", "classification") == collect_by_id(
        result_df, "ia", "classification"
    )

    affected_df = detect_incremental(
        history_df, batch_df, settings, pivots_df, keep_untouched=False
    )
    assert collect_by_id(affected_df, "distances") == affected_distances


def test_successive_batches_match_brute_force(spark, set_limits):
    set_limits(tileRows=32)
    batches = [
        {},
        POINTS,
        *(brute_force.make_edge_case_points(120, 3, s, s * 100) for s in (2, 3)),
    ]
    result_df = None
    for batch, expected in zip(
        batches, brute_force.online_neighbor_lists(batches, 5, 0.03)
    ):
        settings = PivotSettings(pivot_fraction=0.03)
        result_df = detect_incremental(
            result_df, make_points_df(spark, batch), settings
        )
        assert collect_by_id(result_df, "distances") == expected
        assert collect_anomaly_ids(result_df) == brute_force.find_anomalies(
            brute_force.scores(expected)
        )


def test_batch_count_sweep_handles_empty_leading_batches(spark):
    points = {
        key: v for key, v in POINTS.items() if brute_force.draw("split", key) >= 0.2
    }
    batches = [
        {
            key: v
            for key, v in points.items()
            if int(10 * brute_force.draw("split", key)) == batch_index
        }
        for batch_index in range(10)
    ]
    scores = brute_force.scores(
        brute_force.online_neighbor_lists(batches, 5, 0.05)[-1]
    ).values()
    labelled_df = make_points_df(spark, points).withColumn("label", F.lit(0))
    row = sweeps.sweep_batch_count(
        labelled_df, [10], PivotSettings(pivot_fraction=0.05)
    ).first()
    assert row.threshold == pytest.approx(
        statistics.mean(scores) + 3 * statistics.stdev(scores)
    )
    assert row.tn + row.fp == len(points)


@pytest.mark.parametrize(
    ("fraction", "scores", "refined"),
    [
        (0, [2, 3, 2, 3, 18, 14, 30, 3], set()),
        (0.3, [2, 3, 2, 3, 1, 14, 29, 3], {5, 7}),
        (1, [1, 1, 1, 2, 1, 1, 29, 3], set(range(1, 9))),
    ],
)
def test_two_phase_rescores_only_top_fraction(spark, fraction, scores, refined):
    rows = [(key, [x], key % 2) for key, x in enumerate([0, 1, 2, 4, 20, 21, 50, 7], 1)]
    points_df = make_df(spark, rows, "id int, features array<double>, shard int")
    settings = TwoPhaseSettings(k=2, refine_fraction=fraction)
    assert collect_by_id(
        two_phase.detect_two_phase(points_df, settings, ["shard"]), "ia", "refined"
    ) == {key: (score, key in refined) for key, score in enumerate(scores, 1)}


def test_transaction_scores_are_exact_multiples_of_one_fifth(spark):
    transactions = {key: [key * 5 % 31 + 1, key * 700.0] for key in range(40)}
    result_df = two_phase.detect_two_phase(
        make_points_df(spark, transactions), two_phase.TRANSACTION_SETTINGS
    )
    neighbor_lists = brute_force.neighbor_lists(
        transactions, 5, brute_force.transaction, include_self=True
    )
    assert collect_by_id(result_df, "ia") == {
        key: round(5 * sum(distances)) / 5 for key, distances in neighbor_lists.items()
    }


def test_refine_until_stable_matches_iterative_rescoring(spark):
    def compute_scores(**kwargs):
        distance = brute_force.euclidean_raw
        neighbor_lists = brute_force.neighbor_lists(
            POINTS, 5, distance, include_self=True, **kwargs
        )
        return brute_force.scores(neighbor_lists)

    scores = compute_scores(group=lambda key: brute_force.id_hash("block", key) % 8)
    exact_scores = compute_scores()
    pass_by_id = {}
    while not pass_by_id or not pass_by_id.keys() >= set(
        brute_force.top_ids_by_score(scores, 20)
    ):
        pass_number = len(pass_by_id) // 20 + 1
        for key in brute_force.top_ids_by_score(
            {k: s for k, s in scores.items() if k not in pass_by_id}, 20
        ):
            scores[key], pass_by_id[key] = exact_scores[key], pass_number

    points_df = make_points_df(spark, POINTS)
    result_df = two_phase.refine_until_stable(
        points_df, TwoPhaseSettings(block_rows=25)
    )
    assert max(pass_by_id.values()) > 2
    assert collect_by_id(result_df, "ia", "refined_in") == {
        key: (exact_scores[key], pass_by_id[key])
        for key in brute_force.top_ids_by_score(scores, 20)
    }


def test_top_outliers_when_limit_exceeds_point_count(spark):
    scores = brute_force.scores(brute_force.neighbor_lists(GRID, 5))
    assert collect_by_id(
        pruning.top_outliers(make_points_df(spark, GRID), 100), "score_rank", "ia"
    ) == {
        key: (rank, scores[key])
        for rank, key in enumerate(brute_force.top_ids_by_score(scores, 100), 1)
    }


@pytest.mark.parametrize("count", [3, 600])
def test_top_outliers_with_early_stopping_match_brute_force(spark, count):
    points = brute_force.make_edge_case_points(900)
    scores = brute_force.scores(brute_force.neighbor_lists(points, 5))
    top_df = pruning.top_outliers(make_points_df(spark, points), count)
    assert collect_by_id(top_df, "score_rank", "ia") == {
        key: (rank, scores[key])
        for rank, key in enumerate(brute_force.top_ids_by_score(scores, count), 1)
    }


def test_iterative_removal_finds_masked_outlier_and_terminates(spark):
    points_df = make_points_df(spark, GRID | {13: [5_000, 5_000]})
    outliers_df = remove_outliers_iteratively(
        points_df, 5, PivotSettings(k=2, pivot_fraction=0)
    )
    assert collect_by_id(outliers_df, "round_no") == {13: 1, 12: 2}


def test_explanations_identify_top_contributing_feature(spark, set_limits):
    set_limits(broadcastBytes=0)
    points = dict.fromkeys(range(60), [1, 2, 3]) | {60: [1, 92, 13], 61: [-99, 2, 3]}
    explanations_df = explanation.explain_outliers(
        make_points_df(spark, points), PivotSettings(k=2)
    )
    assert collect_sorted_tuples(explanations_df) == [
        (60, 200, [0, 180, 20], 2, 0.9),
        (61, 200, [200, 0, 0], 1, 1),
    ]


def test_compare_pivots_evaluates_each_set_independently(spark):
    pivot_sets = {
        "one": {1: [0, 0, 0]},
        "three": {key: POINTS[key] for key in (0, 1, 2)},
    }
    labelled_df = make_points_df(spark, POINTS).withColumn("label", F.lit(1))
    pivot_dfs = {
        name: make_points_df(spark, p, id_name="pivot_id")
        for name, p in pivot_sets.items()
    }

    def expected_row(name, pivots):
        cells = {
            key: brute_force.cell(vector, pivots) for key, vector in POINTS.items()
        }
        neighbor_lists = brute_force.neighbor_lists(POINTS, 5, group=cells.get)
        cell_sizes = Counter(cells.values())
        n_anomalies = len(
            brute_force.find_anomalies(brute_force.scores(neighbor_lists))
        )
        return (
            name,
            len(cell_sizes),
            max(cell_sizes.values()),
            n_anomalies,
            0,
            0,
            len(POINTS) - n_anomalies,
        )

    assert collect_sorted_tuples(sweeps.compare_pivots(labelled_df, pivot_dfs)) == [
        expected_row(*item) for item in pivot_sets.items()
    ]


def test_learned_pivots_outperform_random_pivots_and_approximate_cell_medians(spark):
    pivots_df = centres.learn_pivots(make_points_df(spark, POINTS), 6)
    rows = collect_sorted_tuples(pivots_df)
    assert [row[0] for row in rows] == [1, 2, 3, 4, 5, 6]

    def compute_cost(points, pivots):
        return sum(brute_force.nearest(vector, pivots, 1)[0] for vector in points)

    pivots = {row[0]: row[1] for row in rows}
    cost_at_medians = 0
    for key, centre, n_points, total_distance in rows:
        members = [v for v in POINTS.values() if brute_force.cell(v, pivots) == key]
        assert (n_points, total_distance) == (
            len(members),
            compute_cost(members, [centre]),
        )
        cost_at_medians += compute_cost(
            members, [[statistics.median(axis) for axis in zip(*members)]]
        )
    random_pivot_ids = sorted(POINTS, key=lambda key: brute_force.draw("pivot", key))[
        :6
    ]
    total_cost = sum(row[3] for row in rows)
    assert 0.98 * total_cost <= cost_at_medians
    assert total_cost < compute_cost(
        POINTS.values(), [POINTS[key] for key in random_pivot_ids]
    )
    assert detect_pivot(make_points_df(spark, POINTS), pivots=pivots_df).count() == len(
        POINTS
    )


@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        (PivotSettings, {"k": 0}),
        (PivotSettings, {"sigmas": float("nan")}),
        (PivotSettings, {"pivot_fraction": 2}),
        (PivotSettings, {"anomaly_label": "normal"}),
        (TwoPhaseSettings, {"refine_fraction": -0.1}),
        (TwoPhaseSettings, {"block_rows": 0}),
    ],
)
def test_rejects_invalid_settings(kind, arguments):
    with pytest.raises(ValueError):
        kind(**arguments)
