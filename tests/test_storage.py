from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from farpoint.sources.scratch import (
    materialize,
    materialize_job,
    release,
    new_scratch_path,
    scratch_scope,
)
from farpoint.sources.versions import VersionedTable
from tests.frames import collect_sorted_tuples


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_mock_session(spark_context, checkpoint_dir):
    conf = SimpleNamespace(get=lambda key, default: checkpoint_dir)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_path_is_under_configured_checkpoint_dir(spark, tmp_path):
    path = new_scratch_path(
        make_mock_session(spark.sparkContext, str(tmp_path)), "scores"
    )
    assert Path(path).is_relative_to(tmp_path)


def test_cluster_session_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session(cluster_context, None), "scores")


def test_local_session_falls_back_to_temp_dir_without_setting_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    spark_context = spark.sparkContext
    monkeypatch.setattr(spark_context, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark_context, "setCheckpointDir", pytest.fail)
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(
            new_scratch_path(make_mock_session(spark_context, None), "scores")
        ).parents[1]
        == tmp_path
    )


def test_materialize_job_deletes_intermediate_tables(spark):
    intermediate_dirs = []

    def job():
        intermediate_df = materialize(spark.range(3), "step")
        intermediate_dirs.append(get_table_dir(intermediate_df))
        return intermediate_df.filter("id > 0")

    assert collect_sorted_tuples(materialize_job(spark, job, "result")) == [(1,), (2,)]
    assert not intermediate_dirs[0].exists()


def test_release_accepts_only_the_original_materialized_df(spark):
    materialized_df = materialize(spark.range(3), "table")
    table_dir = get_table_dir(materialized_df)
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(table_dir)))
    release(materialized_df)
    assert not table_dir.exists()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_dir = get_table_dir(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        inner_dir = get_table_dir(materialize(spark.range(3), "inside"))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_versioned_table_ignores_replayed_and_incomplete_commits(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), spark.range(0).schema)
    assert (
        collect_sorted_tuples(table.latest())
        == collect_sorted_tuples(table.all_commits())
        == []
    )
    table.commit((-1,), spark.range(0, 1))
    table.commit((9, 2), spark.range(1, 2))
    table.commit((9, 2), spark.range(50))
    table.commit((10, 1), spark.range(2, 3))
    assert collect_sorted_tuples(table.all_commits()) == [(0,), (1,), (2,)]

    (get_table_dir(table.latest()) / "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.latest()) == [(1,)] and not table.has_reached(
        (10, 1)
    )
    table.commit((10, 1), spark.range(7, 8))
    assert collect_sorted_tuples(table.all_commits()) == [(0,), (1,), (7,)]


def test_retention_preserves_commits_from_previous_runs(spark, tmp_path):
    schema = spark.range(0).schema
    VersionedTable(spark, str(tmp_path), schema).commit((0,), spark.range(1))
    table = VersionedTable(spark, str(tmp_path), schema, keep=1)
    for version in (1, 2, 3):
        table.commit((version,), table.latest())
    assert sorted(path.name[0] for path in tmp_path.iterdir()) == ["0", "3"]
