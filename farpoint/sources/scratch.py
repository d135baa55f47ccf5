"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, cuts the lineage of iterative jobs, and lets
later steps read only the columns they need. Everything lies in a subfolder that this process
makes for itself, and goes with it when the process ends. Only a local session may leave the
setting out; its subfolder then lies in the machine's temporary folder.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from farpoint.sources.folders import resolve_hadoop_path
from farpoint.sources.tables import write_with_metrics

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_session_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for a temporary table or directory."""
    parent = _current_scope.get() or _get_session_folder(spark)
    return f"{parent}/{name}-{uuid4().hex}"


def materialize(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to scratch storage and return a DataFrame that reads it back."""
    return _write_and_reload(table, new_scratch_path(table.sparkSession, name))


def materialize_with_metrics(
    table: DataFrame, name: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``table``, collecting its row count (``rows``) and aggregates in one pass."""
    path = new_scratch_path(table.sparkSession, name)
    metrics = write_with_metrics(table, path, **aggregates)
    materialized_df = _read_materialized(table, path)
    _row_counts[materialized_df] = metrics["rows"]
    return materialized_df, metrics


def row_count(table: DataFrame) -> int:
    """Return the row count, using the one cached by ``materialize_with_metrics`` if available."""
    return _row_counts[table] if table in _row_counts else table.count()


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, name)
    with scratch_scope(spark):
        return _write_and_reload(job(), path)


def release(materialized_df: DataFrame) -> None:
    """Delete a table returned by ``materialize``. Call only once nothing else will read it."""
    fs, hadoop_path = resolve_hadoop_path(
        materialized_df.sparkSession, _materialized_paths.pop(materialized_df)
    )
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit, so that they don't accumulate in loops."""
    folder = new_scratch_path(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _write_and_reload(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return _read_materialized(table, path)


def _read_materialized(table: DataFrame, path: str) -> DataFrame:
    materialized_df = table.sparkSession.read.schema(table.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_session_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _session_folders:
        folder = f"{scratch_root}/farpoint-{uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _session_folders[scratch_root] = folder
    return _session_folders[scratch_root]
