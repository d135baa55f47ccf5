"""Base class for streaming jobs that apply complete, numbered deliveries exactly once, in order.

A batch can change the score of any stored point and, through the threshold, the classification of
every point. Per-key streaming state cannot express that, so jobs run in ``foreachBatch`` and keep
their state in versioned tables. Commits are versioned by delivery number, which makes replays
idempotent, whether Spark retries a micro-batch, the producer resends a file, or the stream's
checkpoint is lost.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farpoint.sources.folders import is_file
from farpoint.sources.scratch import scratch_scope
from farpoint.sources.versions import Version, VersionedTable
from farpoint.streaming.journal import MARKER_COLUMN, Delivery, Journal

READING_FEED_SCHEMA = (
    "arrival_no bigint, batch_no int, arrived_at timestamp, id bigint, sensor_id bigint, "
    "site_id bigint, captured_at timestamp, features array<double>, label int"
)
MOVEMENT_FEED_SCHEMA = (
    "day_of_month string, amount string, id string, batch_no int, entry_no bigint"
)

# Sorts before the version of every delivery.
INITIAL_VERSION: Version = (-(2**63) - 1,)


class DeliveryJob(ABC):
    """A job over a feed with a ``batch_no`` column, with tables and checkpoint under ``root``.

    Attributes:
        journal: buffers each delivery until all the rows declared by its marker have arrived.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed_schema: str,
        sequence_col: str = "arrival_no",
    ) -> None:
        self.spark, self.root = spark, root
        self.feed_schema = StructType.fromDDL(feed_schema)
        self.journal = Journal(spark, f"{root}/journal", self.feed_schema, sequence_col)

    @abstractmethod
    def apply(self, delivery: Delivery) -> None:
        """Process one delivery and commit the results. Implementations must be idempotent."""

    def start(
        self, feed: DataFrame, until: float = math.inf, **trigger: object
    ) -> StreamingQuery:
        """Consume any streaming DataFrame of data rows and markers, resuming from the checkpoint.

        Deliveries with a ``batch_no`` above ``until`` are staged but deferred to a later run.
        """

        def process_micro_batch(micro_batch_df: DataFrame, _batch_id: int) -> None:
            self.journal.stage(micro_batch_df)
            self._apply_whole_deliveries(until)

        # The previous run may have stopped between closing a delivery and applying it.
        if delivery := self.journal.last_closed():
            self._apply(delivery)
        self._apply_whole_deliveries(until)
        writer = feed.writeStream.foreachBatch(process_micro_batch)
        writer = writer.option("checkpointLocation", f"{self.root}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def read_inbox(self, inbox: str, files_per_trigger: int | None = None) -> DataFrame:
        """Stream Parquet from ``inbox``, either a directory (read recursively) or a single file."""
        if is_file(self.spark, inbox):
            # The file source only accepts a directory or a glob pattern.
            parent, separator, filename = inbox.rpartition("/")
            inbox = f"{parent}{separator}{{{filename}}}"
        reader = self.spark.readStream.schema(
            StructType([*self.feed_schema]).add(MARKER_COLUMN, "long")
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(inbox, recursiveFileLookup=True)

    def catch_up(
        self,
        inbox: str,
        files_per_trigger: int | None = None,
        until: float = math.inf,
        needs_marks: bool = False,
    ) -> None:
        """Process the data that has arrived in ``inbox`` since the last run, then stop.

        A delivery with a marker always waits for all its rows. Unless ``needs_marks`` is set, one
        without a marker is assumed to have been moved in atomically, and is applied once the inbox
        has been fully read.
        """
        feed = self.read_inbox(inbox, files_per_trigger)
        self.start(feed, until, availableNow=True).awaitTermination()
        self._apply_whole_deliveries(until, needs_marks)

    def announce(self, archive_path: str) -> list[int]:
        """Register markers for a complete Parquet table and return its sorted batch numbers."""
        reader = self.spark.read.schema(self.feed_schema)
        row_counts = self.journal.count_deliveries(
            reader.parquet(archive_path, recursiveFileLookup=True)
        )
        self.journal.expect(row_counts)
        return sorted(row_counts)

    def backfill(self, archive_path: str, files_per_trigger: int | None = None) -> None:
        """Stream a complete table, applying each delivery as soon as all its rows are read."""
        self.announce(archive_path)
        self.catch_up(archive_path, files_per_trigger)

    def columns(self, feed_columns: list[str], extra_ddl: str = "") -> StructType:
        """Build a schema from ``feed_columns`` followed by the fields in ``extra_ddl``."""
        fields = [self.feed_schema[column] for column in feed_columns]
        return StructType(
            fields + (StructType.fromDDL(extra_ddl).fields if extra_ddl else [])
        )

    def table(
        self,
        name: str,
        feed_columns: list[str],
        extra_ddl: str = "",
        keep: int | None = None,
    ) -> VersionedTable:
        """Return the versioned table ``name`` under ``root``, with a schema from ``columns``."""
        schema = self.columns(feed_columns, extra_ddl)
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, keep)

    def _apply_whole_deliveries(self, until: float, needs_marks: bool = True) -> None:
        while min(self.journal.waiting(), default=until) <= until:
            if not (delivery := self.journal.close_next(needs_marks)):
                return
            self._apply(delivery)

    def _apply(self, delivery: Delivery) -> None:
        with scratch_scope(self.spark):
            self.apply(delivery)
