"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """List a folder recursively and return file sizes keyed by relative path."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return _sizes(fs, fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else {}


def list_data_file_sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the sizes of the data files that Spark reads for a file, folder or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    sizes = _sizes(fs, fs.globStatus(hadoop_path) or [])
    return [size for name, size in sizes.items() if is_data_file(name)]


def is_data_file(path: str) -> bool:
    """Return whether a path names a data file rather than a marker, checksum or metadata file."""
    return not path.rpartition("/")[2].startswith(("_", "."))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` on commit, even on clusters that disable it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the success marker of a completed write."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(marker_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, returning ``None`` if missing and ``{}`` if partial or corrupt."""
    try:
        text = read_text(spark, path)
        return None if text is None else json.loads(text)
    except json.JSONDecodeError:
        return {}
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return {}


def _sizes(
    fs: JavaObject, statuses: Iterable[JavaObject], prefix: str = ""
) -> dict[str, int]:
    sizes = {}
    for status in statuses:
        hadoop_path = status.getPath()
        relative_path = prefix + hadoop_path.getName()
        if status.isDirectory():
            sizes |= _sizes(fs, fs.listStatus(hadoop_path), f"{relative_path}/")
        else:
            sizes[relative_path] = status.getLen()
    return sizes
