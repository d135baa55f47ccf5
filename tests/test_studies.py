"""Test studies and reports on small synthetic tables against pure-Python reference implementations.

The points lie on a coarse grid and a third are duplicates, so distances and scores tie. Labels
include nulls and a value that is neither 0 nor 1.
"""

import math
import statistics
from collections import Counter
from datetime import UTC, date, datetime
from itertools import count, islice

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farpoint.plans import sweeps
from farpoint.queries import cells, detectors, quality, studies
from farpoint.settings import TwoPhaseSettings
from tests import brute_force
from tests.brute_force import (
    confusion_counts,
    draw,
    find_anomalies,
    manhattan,
    scores,
    threshold,
)
from tests.frames import collect_by_id, make_df, collect_sorted_tuples

# IDs are chosen so that even this small dataset has several pivots for each seed.
PIVOT_IDS = [
    key
    for seed in studies.SEEDS
    for key in islice(
        (key for key in count(1_000) if draw("pivot", key, seed) < 0.001), 4
    )
]
EXISTING_POINTS = dict(
    zip([*PIVOT_IDS, *range(200)], brute_force.make_edge_case_points(200, 12).values())
)
NEW_POINTS = {
    key: vector
    for key, vector in brute_force.make_edge_case_points(90, 12, 2, 300).items()
    if key % 2
}
NEW_POINTS |= {
    key: [x + 1 for x in EXISTING_POINTS[PIVOT_IDS[1]]] for key in range(400, 406)
}
NEW_POINTS |= {key: [900.0 + key] * 12 for key in range(410, 416)}
LABELS = {
    key: 1 if n % 47 == 1 else [0, 0, 0, 0, None, 1, 2][n % 7]
    for n, key in enumerate(EXISTING_POINTS)
}
LABELS_BY_STRING_ID = {
    str(key): label for key, label in LABELS.items() if label is not None
}
POINTS_BY_STRING_ID = {key: EXISTING_POINTS[int(key)] for key in LABELS_BY_STRING_ID}
MONTHS = [date(2024, 1, 1), date(2024, 2, 1), None]
TRANSACTIONS = {key: [1 + key % 2, 25.0 * (key % 5)] for key in range(120)}
TRANSACTIONS |= {120: [20, -9_000.0], 121: [25, 9_000.0], 122: [31, 5_000.5]}
ACCOUNTS = {key: [None, 7][key % 2] if key > 40 else 8 for key in TRANSACTIONS}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    feature_columns = zip(
        (f"f{n:02}" for n in range(1, 13)), zip(*POINTS_BY_STRING_ID.values())
    )
    tables = {
        "points": {
            "id": EXISTING_POINTS,
            "features": EXISTING_POINTS.values(),
            "label": LABELS.values(),
        },
        "point_feed": {
            "arrival_no": NEW_POINTS,
            "id": NEW_POINTS,
            "features": NEW_POINTS.values(),
        },
        "labelled_rows": {"id": POINTS_BY_STRING_ID}
        | {name: map(str, values) for name, values in feature_columns}
        | {"label": map(str, LABELS_BY_STRING_ID.values())},
        "bank_movements": {
            "day_of_month": (str(day) for day, _ in TRANSACTIONS.values()),
            "amount": (str(amount) for _, amount in TRANSACTIONS.values()),
            "id": map(str, TRANSACTIONS),
            "account_id": ACCOUNTS.values(),
            "statement_month": (MONTHS[key % 3] for key in TRANSACTIONS),
            "entry_no": TRANSACTIONS,
        },
    }
    data_dir = tmp_path_factory.mktemp("tables")
    for name, columns in tables.items():
        table = pa.table({column: list(values) for column, values in columns.items()})
        pq.write_table(table, data_dir / f"{name}.parquet")
    return lambda query: query(spark, str(data_dir))


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def assign_cells(points, centres, distance=manhattan):
    return {
        key: brute_force.cell(vector, centres, distance)
        for key, vector in points.items()
    }


def compute_cell_scores(points=EXISTING_POINTS, k=5, distance=manhattan, centres=None):
    cell_by_id = assign_cells(
        points, centres or brute_force.pivots(points, 0.001), distance
    )
    return scores(brute_force.neighbor_lists(points, k, distance, cell_by_id.get))


def group_ids_by_cell(points):
    cell_by_id = assign_cells(points, brute_force.pivots(EXISTING_POINTS, 0.001))
    return {
        pivot: [key for key in points if cell_by_id[key] == pivot]
        for pivot in sorted({*cell_by_id.values()})
    }


def compute_two_phase_scores(points, refine_percent=10, num_blocks=1):
    def score_within_groups(group_fn):
        return scores(
            brute_force.neighbor_lists(
                points, 5, brute_force.euclidean_raw, group_fn, True
            )
        )

    local_scores = score_within_groups(
        lambda key: brute_force.id_hash("block", key) % num_blocks
    )
    exact_scores = score_within_groups(lambda _: 0)
    return local_scores | {
        key: exact_scores[key]
        for key in brute_force.top_ids_by_score(
            local_scores, len(local_scores) * refine_percent // 100
        )
    }


def build_evaluation_row(param_value, score_by_id):
    return (
        param_value,
        threshold(score_by_id),
        *confusion_counts(find_anomalies(score_by_id), LABELS),
    )


def test_sweep_k(run):
    assert collect_sorted_tuples(run(studies.sweep_k)) == approx_rows(
        *(build_evaluation_row(k, compute_cell_scores(k=k)) for k in (1, 3, 5, 10, 30))
    )


def test_sweep_sigmas(run):
    score_by_id = compute_cell_scores()
    assert collect_sorted_tuples(run(quality.sweep_sigmas)) == approx_rows(
        *(
            (
                sigmas,
                threshold(score_by_id, sigmas),
                *confusion_counts(find_anomalies(score_by_id, sigmas), LABELS),
            )
            for sigmas in (step / 2 for step in range(13))
        )
    )


def test_sweep_pivot_fraction(run):
    def build_expected_row(fraction):
        centres = brute_force.pivots(EXISTING_POINTS, fraction)
        cell_sizes = Counter(assign_cells(EXISTING_POINTS, centres).values())
        anomalies = find_anomalies(compute_cell_scores(centres=centres))
        return (
            fraction,
            len(cell_sizes),
            max(cell_sizes.values()),
            *confusion_counts(anomalies, LABELS),
        )

    assert collect_sorted_tuples(run(studies.sweep_pivot_fraction)) == [
        build_expected_row(f) for f in (0.0005, 0.001, 0.01)
    ]


def test_sweep_refine_percent_with_multiple_blocks(spark):
    rows = [(key, vector, LABELS[key]) for key, vector in EXISTING_POINTS.items()]
    points_df = make_df(spark, rows, "id bigint, features array<double>, label int")
    report_df = sweeps.sweep_refine_percent(
        points_df, [0, 1, 5, 10], TwoPhaseSettings(block_rows=25)
    )
    assert collect_sorted_tuples(report_df) == approx_rows(
        *(
            build_evaluation_row(p, compute_two_phase_scores(EXISTING_POINTS, p, 8))
            for p in (0, 1, 5, 10)
        )
    )


def test_compare_distances(run):
    distances = brute_force.chebyshev, brute_force.euclidean, manhattan
    assert collect_sorted_tuples(run(studies.compare_distances)) == approx_rows(
        *(
            build_evaluation_row(
                distance.__name__, compute_cell_scores(distance=distance)
            )
            for distance in distances
        )
    )


def test_seed_stability(run):
    runs = [
        compute_cell_scores(centres=brute_force.pivots(EXISTING_POINTS, 0.001, seed))
        for seed in studies.SEEDS
    ]
    anomaly_counts = Counter(
        key for score_by_id in runs for key in find_anomalies(score_by_id)
    )
    assert anomaly_counts and collect_sorted_tuples(run(studies.seed_stability)) == [
        (key, anomaly_counts[key], min(r[key] for r in runs), max(r[key] for r in runs))
        for key in sorted(anomaly_counts)
    ]


def build_comparison_rows(first_scores, second_scores, first_name, second_name):
    flagged_by = dict.fromkeys(
        find_anomalies(first_scores), first_name
    ) | dict.fromkeys(find_anomalies(second_scores), second_name)
    flagged_by |= dict.fromkeys(
        find_anomalies(first_scores) & find_anomalies(second_scores), "both"
    )
    return [
        (key, first_scores[key], second_scores[key], name)
        for key, name in sorted(flagged_by.items())
    ]


def test_compare_detectors(run):
    expected = build_comparison_rows(
        compute_cell_scores(),
        compute_two_phase_scores(EXISTING_POINTS),
        "pivot",
        "two_phase",
    )
    assert collect_sorted_tuples(run(studies.compare_detectors)) == expected != []


def test_incremental_vs_recompute(run):
    incremental_scores = scores(
        brute_force.online_neighbor_lists([EXISTING_POINTS, NEW_POINTS], 5, 0.001)[-1]
    )
    rows = build_comparison_rows(
        incremental_scores,
        compute_cell_scores(EXISTING_POINTS | NEW_POINTS),
        "incremental",
        "recomputed",
    )
    mismatches = [row for row in rows if row[3] != "both"]
    assert (
        collect_sorted_tuples(run(studies.incremental_vs_recompute)) == mismatches != []
    )


def test_pivot_score_error(run):
    approx_scores = compute_cell_scores()
    exact_scores = scores(brute_force.neighbor_lists(EXISTING_POINTS, 5))

    def build_expected_row(pivot, keys):
        means = (
            statistics.mean(score_by_id[key] for key in keys)
            for score_by_id in (approx_scores, exact_scores)
        )
        return (
            pivot,
            len(keys),
            sum(approx_scores[key] != exact_scores[key] for key in keys),
            *means,
        )

    assert approx_scores != exact_scores
    assert collect_sorted_tuples(run(studies.pivot_score_error)) == approx_rows(
        *(
            build_expected_row(*cell)
            for cell in group_ids_by_cell(EXISTING_POINTS).items()
        )
    )


def test_sample_quality_report(run):
    def build_expected_row(fraction):
        sample = {
            key: v
            for key, v in POINTS_BY_STRING_ID.items()
            if draw("sample", key) < fraction
        }
        counts = confusion_counts(
            find_anomalies(compute_two_phase_scores(sample)),
            {key: LABELS_BY_STRING_ID[key] for key in sample},
        )
        return fraction, *counts, *brute_force.classification_metrics(*counts)

    assert collect_sorted_tuples(run(quality.sample_quality_report)) == [
        build_expected_row(f) for f in (0.7, 0.8, 0.9, 1)
    ]


def test_online_vs_two_phase_report(run):
    cumulative_batches = [
        {
            key: vector
            for key, vector in POINTS_BY_STRING_ID.items()
            if draw("split", key) < tenths / 10
        }
        for tenths in range(6, 11)
    ]
    expected = []
    for batch_no, (points, neighbor_lists) in enumerate(
        zip(
            cumulative_batches,
            brute_force.online_neighbor_lists(cumulative_batches, 5, 0.001),
        )
    ):
        for name, score_by_id in (
            ("online", scores(neighbor_lists)),
            ("two_phase", compute_two_phase_scores(points)),
        ):
            counts = confusion_counts(
                find_anomalies(score_by_id),
                {key: LABELS_BY_STRING_ID[key] for key in points},
            )
            expected.append(
                (batch_no, name, *counts, *brute_force.classification_metrics(*counts))
            )
    assert collect_sorted_tuples(run(quality.online_vs_two_phase_report)) == expected


def compute_transaction_scores(keys):
    transactions = {key: TRANSACTIONS[key] for key in keys}
    neighbor_lists = brute_force.neighbor_lists(
        transactions, 5, brute_force.transaction, include_self=True
    )
    return {key: round(score, 9) for key, score in scores(neighbor_lists).items()}


def test_detect_pivot_sqrt_cells(run):
    min_draw_ids = sorted(EXISTING_POINTS, key=lambda key: draw("pivot", key))[
        : math.ceil(math.sqrt(len(EXISTING_POINTS)))
    ]
    centres = {key: EXISTING_POINTS[key] for key in min_draw_ids}
    cell_by_id = assign_cells(EXISTING_POINTS, centres)
    score_by_id = compute_cell_scores(centres=centres)
    classes = dict.fromkeys(EXISTING_POINTS, "normal") | dict.fromkeys(
        find_anomalies(score_by_id), "anomaly"
    )
    assert collect_sorted_tuples(run(detectors.detect_pivot_sqrt_cells)) == [
        (key, cell_by_id[key], score_by_id[key], classes[key])
        for key in sorted(EXISTING_POINTS)
    ]


def test_knn_custom_metric(run):
    def canberra(a, b):
        return brute_force.total(
            abs(x - y) / (abs(x) + abs(y) or 1) for x, y in zip(a, b)
        )

    cell_by_id = assign_cells(
        EXISTING_POINTS, brute_force.pivots(EXISTING_POINTS, 0.001), canberra
    )
    assert collect_by_id(run(cells.knn_custom_metric), "pivot_id", "ia") == {
        key: (cell_by_id[key], score)
        for key, score in compute_cell_scores(distance=canberra).items()
    }


def test_build_cells(run):
    distances_by_pivot = {
        p: [manhattan(EXISTING_POINTS[p], EXISTING_POINTS[key]) for key in keys]
        for p, keys in group_ids_by_cell(EXISTING_POINTS).items()
    }
    assert collect_sorted_tuples(run(cells.build_cells)) == approx_rows(
        *(
            (pivot, len(distances), max(distances), statistics.mean(distances))
            for pivot, distances in distances_by_pivot.items()
        )
    )


def test_align_batch_cells(run):
    new_point_counts = {
        pivot: len(keys) for pivot, keys in group_ids_by_cell(NEW_POINTS).items()
    }
    assert collect_sorted_tuples(run(cells.align_batch_cells)) == [
        (pivot, len(keys), new_point_counts.get(pivot, 0), pivot in new_point_counts)
        for pivot, keys in group_ids_by_cell(EXISTING_POINTS).items()
    ]


def test_detect_event_outliers_drops_invalid_json_and_conflicting_duplicates(
    spark, tmp_path
):
    valid_props = ['{"k":4}', ' {"a": [{"k": 1}], "k": 6.5} ', '{"k":-1e1}']
    # Synthetic properties that are intentionally invalid.
    invalid_props = [
        '{"k":4} junk',
        '{"k":4}]',
        '{"k":4},{"k":5}',
        '{"k":4}{}',
        '[{"k":4}]',
        "{'k':4}",
    ]
    invalid_props += [
        '{"k":4',
        '{"k":"4"}',
        '{"k":NaN}',
        '{"k":null}',
        '{"K":4}',
        "4",
        "",
        None,
    ]
    ids = [*range(len(valid_props + invalid_props)), 0, 99, 99]
    props = [*valid_props, *invalid_props, valid_props[0], *valid_props[:2]]
    event_time = datetime(2024, 1, 1, 12, tzinfo=UTC)
    events = {
        "event_id": ids,
        "props": props,
        "value": [1.0] * len(ids),
        "ts": [event_time] * len(ids),
    }
    pq.write_table(pa.table(events), tmp_path / "events.parquet")
    result_df = detectors.detect_event_outliers(spark, str(tmp_path))
    assert collect_by_id(result_df, "ia") == {0: 16.5, 1: 19, 2: 30.5}
