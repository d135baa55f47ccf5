"""Buffer deliveries that span micro-batches until they are complete.

Triggers and rate limits split a stream at arbitrary points, so a micro-batch may contain part of
one delivery or parts of several. The producer therefore sends a marker with each delivery's
distinct row count. A marker is a feed row with only ``batch_no`` and ``delivery_rows`` set, so it
works with any source, and it may arrive before, among or after the data rows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.operators.membership import prefilter_by_keys
from farpoint.sources.commit_log import CommitLog
from farpoint.sources.scratch import materialize, scratch_scope
from farpoint.sources.tables import read_parquet_folders
from farpoint.sources.versions import Version

MARKER_COLUMN = "delivery_rows"

_log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """A complete delivery: all ``size`` distinct rows of one ``batch_no``."""

    rows: DataFrame
    batch_no: int
    size: int

    @property
    def version(self) -> Version:
        """The table version used for this delivery's commits."""
        return (self.batch_no,)

    def namesakes(self, stored_df: DataFrame) -> DataFrame:
        """Prefilter ``stored_df`` to this delivery's ids, allowing a few false positives.

        Joining against the result instead of the full table keeps a small delivery's shuffle small.
        """
        ids = self.rows.select(F.col("id").try_cast(stored_df.schema["id"].dataType))
        return prefilter_by_keys(stored_df, ids, self.size)


class DeliveryProgress(NamedTuple):
    """A delivery's received row count, and the expected count from its marker, if any."""

    received: int
    expected: int | None


class _DeliveryChunk(NamedTuple):
    """Row counts and sequence number range for one delivery's rows in one micro-batch."""

    batch_no: int | None
    size: int
    numbered: int
    first: int | None
    last: int | None
    path: str = ""
    is_late: bool = False

    def may_share_rows(self, other: _DeliveryChunk) -> bool:
        if self.numbered < self.size or other.numbered < other.size:
            return True
        return self.first <= other.last and other.first <= self.last


def send_deliveries(df: DataFrame, inbox: str) -> None:
    """Write complete deliveries to ``inbox``, markers first so no reader applies a partial one."""
    path = f"{inbox}/{uuid4().hex}"
    df.distinct().groupBy("batch_no").agg(
        F.count("*").alias(MARKER_COLUMN)
    ).write.parquet(f"{path}-marks")
    df.write.parquet(path)


class Journal:
    """Stores each feed row exactly once, even if it is resent or a micro-batch is replayed.

    Deliveries are closed in ascending order and are immutable once closed, so every retry sees the
    same rows. The sequence numbers in ``sequence_col`` are usually enough to rule out duplicates
    cheaply; full rows are compared only when they are not.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, sequence_col: str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.sequence = sequence_col
        self.schema = schema.toNullable()
        self._log = CommitLog(spark, f"{folder}/log")
        self._records_read = 0
        self._pieces: dict[int | None, list[_DeliveryChunk]] = {}
        self._open: dict[int, DeliveryProgress] = {}
        self._closed: int | None = None

    def stage(self, df: DataFrame) -> None:
        """Persist a micro-batch's markers and any of its rows that are not already staged."""
        self._refresh()
        df = df.to(StructType([*self.schema]).add(MARKER_COLUMN, "long"))
        chunks, markers = self._survey(df)
        df = df.filter(F.col(MARKER_COLUMN).isNull())
        write_id = uuid4().hex
        overlapping_chunks = [
            staged_chunk
            for chunk in chunks
            for staged_chunk in self._pieces.get(chunk.batch_no, [])
            if chunk.may_share_rows(staged_chunk)
        ]
        with scratch_scope(self.spark):
            if overlapping_chunks or any(
                chunk.numbered < chunk.size for chunk in chunks
            ):
                sequence_df = df.select(self.sequence)
                num_rows = sum(chunk.size for chunk in chunks)
                staged_df = prefilter_by_keys(
                    self._read(overlapping_chunks), sequence_df, num_rows
                )
                df = materialize(df.subtract(staged_df.to(df.schema)), "fresh")
                chunks, _ = self._survey(df)
            if chunks:
                partition_key = F.coalesce(
                    F.col("batch_no").cast("string"), F.lit("None")
                )
                writer = (
                    df.drop(MARKER_COLUMN).withColumn("delivery", partition_key).write
                )
                writer.parquet(
                    f"{self.folder}/pieces/{write_id}", partitionBy="delivery"
                )
        chunks = [
            c._replace(
                path=f"{write_id}/delivery={c.batch_no}",
                is_late=self._has_passed(c.batch_no),
            )
            for c in chunks
        ]
        if chunks or markers:
            self._log.append({"pieces": chunks, "marks": list(markers.items())})
        if late_count := sum(chunk.size for chunk in chunks if chunk.is_late):
            _log.warning(
                "%d rows came after their delivery and stay in %s",
                late_count,
                self.folder,
            )

    def expect(self, row_counts: Mapping[int, int]) -> None:
        """Set expected row counts manually, e.g. for a backfill or to skip lost rows."""
        self._refresh()
        self._log.append({"marks": list(row_counts.items())})

    def count_deliveries(self, df: DataFrame) -> dict[int, int]:
        """Count the distinct rows per ``batch_no`` in a stored table of complete deliveries."""
        df = df.to(self.schema).withColumn(MARKER_COLUMN, F.lit(None).cast("long"))
        chunks, _ = self._survey(df)
        if any(chunk.numbered < chunk.size for chunk in chunks):
            chunks, _ = self._survey(df.distinct())
        return {
            chunk.batch_no: chunk.size for chunk in chunks if chunk.batch_no is not None
        }

    def waiting(self) -> dict[int, DeliveryProgress]:
        """Return the open deliveries that have rows or a marker, ordered by ``batch_no``."""
        self._refresh()
        return dict(sorted(self._open.items()))

    def close_next(self, needs_mark: bool = True) -> Delivery | None:
        """Close and return the first open delivery if it is complete. Until then, later ones wait."""
        if not (pending := self.waiting()):
            return None
        batch_no, (received, expected) = next(iter(pending.items()))
        if needs_mark if expected is None else received < expected:
            return None
        self._log.append({"closes": batch_no})
        return self.last_closed()

    def last_closed(self) -> Delivery | None:
        """Return the most recently closed delivery, if any."""
        self._refresh()
        if self._closed is None:
            return None
        chunks = [
            chunk for chunk in self._pieces.get(self._closed, []) if not chunk.is_late
        ]
        return Delivery(
            self._read(chunks), self._closed, sum(chunk.size for chunk in chunks)
        )

    def late(self) -> DataFrame:
        """Return new rows that arrived with a null ``batch_no`` or one at or below the last closed.

        These rows are never applied.
        """
        self._refresh()
        return self._read(
            [c for chunks in self._pieces.values() for c in chunks if c.is_late]
        )

    def _survey(self, df: DataFrame) -> tuple[list[_DeliveryChunk], dict[int, int]]:
        is_data_row = F.col(MARKER_COLUMN).isNull()
        sequence_no = F.when(is_data_row, F.col(self.sequence))
        aggregates = (
            F.count_if(is_data_row),
            F.count_distinct(sequence_no),
            F.min(sequence_no),
            F.max(sequence_no),
        )
        batch_stats = (
            df.groupBy("batch_no").agg(*aggregates, F.max(MARKER_COLUMN)).collect()
        )
        chunks = [_DeliveryChunk(*stats) for *stats, _ in batch_stats]
        markers = {
            batch_no: marker
            for batch_no, *_, marker in batch_stats
            if marker is not None
        }
        return [chunk for chunk in chunks if chunk.size], markers

    def _refresh(self) -> None:
        records = self._log.records()
        for record in records[self._records_read :]:
            for chunk in map(_DeliveryChunk._make, record.get("pieces", [])):
                self._pieces.setdefault(chunk.batch_no, []).append(chunk)
                self._advance(chunk.batch_no, chunk.size)
            for batch_no, expected in record.get("marks", []):
                self._advance(batch_no, 0, expected)
            if "closes" in record:
                self._closed = record["closes"]
                del self._open[self._closed]
        self._records_read = len(records)

    def _advance(
        self, batch_no: int | None, num_rows: int, marker: int | None = None
    ) -> None:
        if not self._has_passed(batch_no):
            received, expected = self._open.get(batch_no, (0, None))
            self._open[batch_no] = DeliveryProgress(
                received + num_rows, expected if marker is None else marker
            )

    def _has_passed(self, batch_no: int | None) -> bool:
        return batch_no is None or (
            self._closed is not None and batch_no <= self._closed
        )

    def _read(self, chunks: list[_DeliveryChunk]) -> DataFrame:
        paths = [f"{self.folder}/pieces/{chunk.path}" for chunk in chunks]
        return read_parquet_folders(self.spark, paths, self.schema)
