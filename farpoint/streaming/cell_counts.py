"""Daily row counts per cell, for monitoring a feed for drift and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.distances import MANHATTAN, Metric
from farpoint.operators.cells import assign_cells
from farpoint.operators.features import deduplicate_by_id, filter_valid_vectors
from farpoint.plans.incremental import filter_new_ids
from farpoint.sources.scratch import materialize
from farpoint.streaming.deliveries import READING_FEED_SCHEMA, DeliveryJob
from farpoint.streaming.journal import Delivery

_SECONDS_PER_DAY = 86_400


class CellCounter(DeliveryJob):
    """Counts the first valid row of each id, grouped by nearest pivot and UTC capture day.

    There is no watermark: a late row is always counted toward its capture day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        width: int,
        pivots: DataFrame,
        metric: Metric = MANHATTAN,
        feed_schema: str = READING_FEED_SCHEMA,
    ) -> None:
        super().__init__(spark, root, feed_schema)
        self.width = width
        self.pivots = pivots
        self.metric = metric
        self.counted_ids = self.table("ids", ["id"])
        pivot_type = pivots.schema["pivot_id"].dataType.simpleString()
        totals_ddl = f"pivot_id {pivot_type}, capture_day date, n_points bigint, total_distance double"
        self.totals = self.table("totals", [], totals_ddl, keep=2)

    def apply(self, delivery: Delivery) -> None:
        if self.counted_ids.has_reached(delivery.version):
            return
        epoch_days = F.floor(F.unix_seconds("captured_at") / _SECONDS_PER_DAY).cast(
            "int"
        )
        batch_df = deduplicate_by_id(
            filter_valid_vectors(delivery.rows, self.width), ["arrival_no"]
        ).select(
            "id", "features", F.date_from_unix_date(epoch_days).alias("capture_day")
        )
        seen_ids = delivery.namesakes(self.counted_ids.all_commits())
        new_df = materialize(filter_new_ids(batch_df, seen_ids), "batch")
        increments_df = assign_cells(new_df, self.pivots, self.metric).select(
            "pivot_id",
            "capture_day",
            F.lit(1).alias("n_points"),
            F.col("pivot_distance").alias("total_distance"),
        )
        totals_df = (
            increments_df.dropna(subset="pivot_id")
            .unionByName(self.totals.latest())
            .groupBy("pivot_id", "capture_day")
            .agg(*(F.sum(name).alias(name) for name in ("n_points", "total_distance")))
        )
        # Commit the ids last, so a retry still treats the delivery's rows as new.
        self.totals.commit(delivery.version, totals_df)
        self.counted_ids.commit(delivery.version, new_df)

    def counts(self) -> DataFrame:
        """Return ``n_points`` and ``mean_distance`` by ``pivot_id`` and ``capture_day``."""
        mean_distance = F.col("total_distance") / F.col("n_points")
        return (
            self.totals.latest()
            .withColumn("mean_distance", mean_distance)
            .drop("total_distance")
        )
