"""Tests for partial, duplicate, out-of-order and late deliveries."""

import pytest
from pyspark.errors import StreamingQueryException

from farpoint.streaming.deliveries import DeliveryJob
from farpoint.streaming.journal import (
    MARKER_COLUMN,
    Journal,
    DeliveryProgress,
    send_deliveries,
)
from tests.frames import make_df, collect_sorted_tuples

FEED_SCHEMA = "batch_no int, arrival_no long, note string"


class RecordingSink(DeliveryJob):
    def __init__(self, spark, root):
        super().__init__(spark, str(root), FEED_SCHEMA)
        self.applied = {}

    def apply(self, delivery):
        arrival_nos = [
            arrival_no for _, arrival_no, _ in collect_sorted_tuples(delivery.rows)
        ]
        assert self.applied.setdefault(delivery.batch_no, arrival_nos) == arrival_nos
        assert delivery.size == len(arrival_nos)


def make_batch_df(spark, batch_no, arrival_nos):
    return make_df(
        spark, [(batch_no, arrival_no, "") for arrival_no in arrival_nos], FEED_SCHEMA
    ).coalesce(1)


def make_marker_df(spark, batch_no, row_count):
    return make_df(
        spark, [(batch_no, row_count)], f"batch_no int, {MARKER_COLUMN} long"
    ).coalesce(1)


def test_deliveries_are_applied_in_order_once_complete(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")

    def append_and_run(*dfs):
        for df in dfs:
            df.write.parquet(input_dir, mode="append")
        job = RecordingSink(spark, tmp_path / "job")
        job.catch_up(input_dir, files_per_trigger=1, needs_marks=True)
        return job

    job = append_and_run(
        make_batch_df(spark, 1, [0, 1]),
        make_batch_df(spark, 2, [5]),
        make_marker_df(spark, 2, 1),
    )
    assert not job.applied and job.journal.waiting() == {
        1: DeliveryProgress(2, None),
        2: DeliveryProgress(1, 1),
    }
    job = append_and_run(
        make_marker_df(spark, 1, 4),
        make_batch_df(spark, 1, [1, 2, 2]),
        make_marker_df(spark, 3, 0),
    )
    assert not job.applied and job.journal.waiting()[1] == DeliveryProgress(3, 4)
    job = append_and_run(make_batch_df(spark, 1, [3]))
    assert list(job.applied.items()) == [(1, [0, 1, 2, 3]), (2, [5]), (3, [])]
    assert not job.journal.waiting() and job.journal.late().isEmpty()


def test_out_of_order_files_without_markers_are_applied_after_all_input_is_read(
    spark, tmp_path
):
    for batch_no, arrival_nos in ((2, [7]), (1, [1]), (2, [6]), (1, [2])):
        make_batch_df(spark, batch_no, arrival_nos).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
    job = RecordingSink(spark, tmp_path / "job")
    job.catch_up(str(tmp_path / "inbox"), files_per_trigger=1)
    assert list(job.applied.items()) == [(1, [1, 2]), (2, [6, 7])]


def test_no_data_loss_on_crash_before_close_or_planned_stop(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    send_deliveries(
        make_batch_df(spark, 1, [1, 1]).union(make_batch_df(spark, 2, [2])), input_dir
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Journal, "close_next", lambda journal, _: journal.waiting() and 1 / 0
        )
        RecordingSink(spark, tmp_path / "job").catch_up(input_dir)
    job = RecordingSink(spark, tmp_path / "job")
    job.catch_up(input_dir, until=1)
    assert job.applied == {1: [1]} and job.journal.waiting() == {
        2: DeliveryProgress(1, 1)
    }
    job.catch_up(input_dir)
    assert job.applied == {1: [1], 2: [2]}
    assert len(list((tmp_path / "job/journal/pieces").iterdir())) == 1


def test_null_sequence_numbers_and_expected_count_override(spark, tmp_path):
    journal = RecordingSink(spark, tmp_path).journal
    null_keys_df = make_df(
        spark,
        [(4, None, "a"), (4, None, "a"), (4, None, "b"), (None, 1, "c")],
        FEED_SCHEMA,
    )
    assert journal.count_deliveries(null_keys_df) == {4: 2}
    for df in (null_keys_df, make_marker_df(spark, 4, 3), null_keys_df):
        journal.stage(df)
    assert journal.close_next(needs_mark=False) is None
    journal.expect({4: 2})
    assert collect_sorted_tuples(journal.close_next().rows) == [
        (4, None, "a"),
        (4, None, "b"),
    ]
    journal.stage(
        null_keys_df.union(make_batch_df(spark, 4, [9])).union(
            make_batch_df(spark, 3, [8])
        )
    )
    assert collect_sorted_tuples(journal.late()) == [
        (3, 8, ""),
        (4, 9, ""),
        (None, 1, "c"),
    ]
    assert journal.last_closed().size == 2
