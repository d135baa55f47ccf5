"""Versioned Parquet tables with atomic commits, so a crash never exposes a partial write."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farpoint.sources.folders import (
    resolve_hadoop_path,
    is_complete,
    list_names,
    writer_with_success_marker,
)
from farpoint.sources.tables import read_parquet_folders

Version = tuple[int, ...]


class VersionedTable:
    """A table with one subdirectory per commit. Assumes a single writer and increasing versions.

    Each write attempt uses a new subdirectory, which is committed once it contains Spark's success
    marker. Read the table as a snapshot with ``latest``, or as an append-only log with
    ``all_commits``.

    Args:
        keep: for snapshot tables, the number of commits written by this instance to retain.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keep: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keep = keep
        self._written: list[str] = []

    def version(self) -> Version:
        """Return the latest committed version, or an empty tuple if there are no commits."""
        latest_commit = self._newest()
        return latest_commit[0] if latest_commit else ()

    def has_reached(self, version: Version) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        return self.version() >= version

    def commit(self, version: Version, table: DataFrame) -> None:
        """Commit ``table`` as ``version``; a no-op if that or a later version is committed."""
        if self.has_reached(version):
            return
        path = f"{self.folder}/{'_'.join(map(str, version))}.{uuid4().hex}"
        writer_with_success_marker(table.to(self.schema.toNullable())).parquet(path)
        self._written.append(path)
        while self.keep and len(self._written) > self.keep:
            fs, hadoop_path = resolve_hadoop_path(self.spark, self._written.pop(0))
            fs.delete(hadoop_path, True)

    def latest(self) -> DataFrame:
        """Read the latest commit, or return an empty DataFrame if there are no commits."""
        latest_commit = self._newest()
        return self._read([latest_commit[1]] if latest_commit else [])

    def all_commits(self) -> DataFrame:
        """Read the union of all commits."""
        return self._read(
            [path for _, path in self._attempts() if is_complete(self.spark, path)]
        )

    def _newest(self) -> tuple[Version, str] | None:
        attempts = sorted(self._attempts(), reverse=True)
        return next(
            (attempt for attempt in attempts if is_complete(self.spark, attempt[1])),
            None,
        )

    def _attempts(self) -> list[tuple[Version, str]]:
        return [
            (
                tuple(map(int, name.partition(".")[0].split("_"))),
                f"{self.folder}/{name}",
            )
            for name in list_names(self.spark, self.folder)
            if not name.startswith(("_", "."))
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        return read_parquet_folders(self.spark, paths, self.schema)
