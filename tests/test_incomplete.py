import math

import pytest

from farpoint.functions.distances import CHEBYSHEV
from farpoint.plans.incomplete import detect_incomplete
from farpoint.settings import Settings
from tests import brute_force
from tests.frames import collect_by_id, make_df

READINGS_SCHEMA = "id bigint, features array<double>"
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)


def expected_row(vector, complete):
    observed_dims = [
        i for i, x in enumerate(vector) if x is not None and math.isfinite(x)
    ]
    distances = {
        key: sum(abs(vector[i] - v[i]) for i in observed_dims)
        for key, v in complete.items()
    }
    neighbor_ids = sorted(distances, key=lambda key: (distances[key], key))[:5]
    means = [
        sum(column) / len(neighbor_ids)
        for column in zip(*map(complete.get, neighbor_ids))
    ]
    imputed = [
        vector[i] if i in observed_dims else mean for i, mean in enumerate(means)
    ]
    return (
        3 - len(observed_dims),
        imputed,
        sum(map(distances.get, neighbor_ids)) * 3 / len(observed_dims),
    )


def test_all_missing_value_patterns_match_brute_force(spark, regime):
    complete = brute_force.make_edge_case_points(150, first_id=-75)
    incomplete = {
        key: [
            MISSING_VALUES[key % 4] if 1 + key % 6 >> i & 1 else x
            for i, x in enumerate(vector)
        ]
        for key, vector in brute_force.make_edge_case_points(
            100, seed=2, first_id=1_001
        ).items()
    }
    invalid = dict(
        enumerate([None, [], [1.0, None], [None] * 3, [1.0, 2.0, 3.0, None]], 2_000)
    )
    readings_df = make_df(
        spark, (complete | incomplete | invalid).items(), READINGS_SCHEMA
    )
    result_df = detect_incomplete(readings_df, 3)

    expected = {
        key: expected_row(vector, complete) for key, vector in incomplete.items()
    }
    threshold = brute_force.threshold(
        brute_force.scores(brute_force.neighbor_lists(complete, 5))
    )
    assert collect_by_id(
        result_df, "n_missing", "features", "ia", "classification"
    ) == {
        key: (*row, "anomaly" if row[2] > threshold else "normal")
        for key, row in expected.items()
    }
    assert any(row[2] > threshold for row in expected.values())


def test_one_or_zero_complete_readings(spark):
    rows = [(1, [None, 50.0]), (2, [1.0, 2.0])]
    result_df = detect_incomplete(make_df(spark, rows, READINGS_SCHEMA), 2)
    assert collect_by_id(result_df, "features", "ia", "classification") == {
        1: ([1, 50], 96, "normal")
    }
    assert detect_incomplete(make_df(spark, rows[:1], READINGS_SCHEMA), 2).count() == 0
    with pytest.raises(ValueError, match="manhattan"):
        detect_incomplete(
            make_df(spark, rows, READINGS_SCHEMA), 2, Settings(metric=CHEBYSHEV)
        )


def test_tables_that_scale_with_incomplete_rows_are_not_broadcast(spark, capsys):
    rows = [(key, [float(key), 1.0 if key % 5 else None]) for key in range(40)]
    detect_incomplete(make_df(spark, rows, READINGS_SCHEMA), 2).explain()
    joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "BroadcastHashJoin" in line
    ]
    # Only the bounded set of key digests may be broadcast.
    assert joins and all("_digest" in line for line in joins)
