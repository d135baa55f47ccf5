"""Tests for updating saved results across crashes, settings changes and expiry."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from farpoint.cli import main
from farpoint.functions.distances import CHEBYSHEV
from farpoint.jobs.results import ResultStore
from farpoint.settings import PivotSettings, SettingsMismatchError
from tests import brute_force
from tests.frames import collect_by_id, make_df, make_points_df, collect_sorted_tuples

SETTINGS = PivotSettings(pivot_fraction=0.03)
OLD = brute_force.make_edge_case_points(120)
NEW = brute_force.make_edge_case_points(40, 3, 2, 500)
CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)


def read_file_contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.fixture
def saved(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "result"), SETTINGS, "bigint")
    store.update(make_points_df(spark, OLD))
    return store


@pytest.mark.parametrize(
    "other",
    [
        {"settings": PivotSettings(k=6)},
        {"settings": PivotSettings(metric=CHEBYSHEV)},
        {"label_last": True},
    ],
)
def test_mismatched_settings_raise_and_leave_files_unchanged(
    spark, tmp_path, saved, other
):
    files_before = read_file_contents(tmp_path)
    with pytest.raises(SettingsMismatchError):
        ResultStore(spark, saved.folder, id_type="bigint", **other).update(
            make_points_df(spark, NEW)
        )
    assert read_file_contents(tmp_path) == files_before


def make_capture_times_df(spark, keys):
    offsets = [timedelta(microseconds=-1), timedelta(0), None, timedelta(days=9)]
    rows = [(key, None if key % 4 == 2 else CUTOFF + offsets[key % 4]) for key in keys]
    return make_df(spark, rows, "id bigint, captured_at timestamp")


def test_expiry_recomputes_scores_within_original_cells(spark, saved, regime):
    pivots = brute_force.pivots(OLD, 0.03)
    cell_by_id = {key: brute_force.cell(vector, pivots) for key, vector in OLD.items()}
    remaining = {key: vector for key, vector in OLD.items() if key % 4}
    scores_before = brute_force.scores(
        brute_force.neighbor_lists(OLD, 5, group=cell_by_id.get)
    )
    distances_after = brute_force.neighbor_lists(remaining, 5, group=cell_by_id.get)

    result_df = saved.expire(make_capture_times_df(spark, OLD), CUTOFF)
    assert collect_by_id(result_df, "ia_before", "distances") == {
        key: (scores_before[key], distances_after[key]) for key in distances_after
    }


def test_expiry_after_updates_removes_stale_distances_and_is_idempotent(
    spark, tmp_path, saved
):
    saved.update(
        make_points_df(spark, NEW),
        make_points_df(spark, {0: [0, 0, 0]}, id_name="pivot_id"),
    )
    make_capture_times_df(spark, OLD | NEW).write.parquet(
        times_path := str(tmp_path / "times")
    )
    command = ["expire", times_path, saved.folder, "--before", "2024-02-01T00:00Z"]
    main([*command, "--pivot-fraction", "0.2"])
    rows = collect_by_id(saved.read(), "features", "distances", "classification")
    assert rows.keys() == {key for key in OLD | NEW if key % 4}
    for vector, distances, _ in rows.values():
        assert set(distances) <= {
            brute_force.manhattan(vector, row[0]) for row in rows.values()
        }
    main(command)
    assert (
        collect_by_id(saved.read(), "features", "distances", "classification") == rows
    )


def test_parquet_result_updates_match_csv_and_preserve_format(spark, tmp_path, saved):
    parquet_store = ResultStore.under(
        spark, str(tmp_path / "compact"), SETTINGS, "bigint", True
    )
    parquet_store.update(make_points_df(spark, OLD))
    files_before = read_file_contents(tmp_path / "compact")
    with pytest.raises(SettingsMismatchError):
        ResultStore(spark, parquet_store.folder, PivotSettings(k=6)).update(
            make_points_df(spark, NEW)
        )
    assert read_file_contents(tmp_path / "compact") == files_before

    for result_dir in (saved.folder, parquet_store.folder):
        ResultStore(spark, result_dir, SETTINGS, "bigint").update(
            make_points_df(spark, NEW)
        )
    assert parquet_store.read().dtypes == saved.read().dtypes
    assert collect_sorted_tuples(parquet_store.read()) == collect_sorted_tuples(
        saved.read()
    )
    assert {path.suffix for path in (tmp_path / "compact").rglob("part-*")} == {
        ".parquet"
    }
