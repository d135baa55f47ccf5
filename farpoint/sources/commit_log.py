"""An append-only commit log that is safe on any file system, as it never renames or overwrites."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from farpoint.sources.folders import read_json_record, write_text


class CommitLog:
    """A folder of sequentially numbered JSON files, supporting one writer and multiple readers.

    A record is committed once its file is fully written. A partial file left by a crash keeps its
    sequence number but is skipped. Data is written before the record that references it, so
    writing the record is the commit point.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._records: list[dict] = []
        self._files = self._settled = 0

    def records(self) -> list[dict]:
        """Return all committed records in order, fetching only those added since the last call."""
        # A trailing partial file may be a write in progress, so read it again.
        self._files = self._settled
        while (record := read_json_record(self.spark, self._next_file)) is not None:
            self._files += 1
            if record:
                self._records.append(record)
                self._settled = self._files
        return self._records

    def append(self, record: dict) -> None:
        """Commit a record. Fails if another writer has appended one since the last read."""
        write_text(self.spark, self._next_file, json.dumps(record))
        self.records()

    @property
    def _next_file(self) -> str:
        return f"{self.folder}/{self._files:010}.json"
