"""Alerting against a static history, which is cheap and independent of how the feed is batched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.scores import classify_score
from farpoint.operators.features import filter_valid_vectors
from farpoint.operators.neighbors import thin_copies
from farpoint.plans.classification import materialize_and_classify
from farpoint.plans.incremental import score_against_history
from farpoint.plans.pivot import build_cells, sample_pivots, score_in_cells
from farpoint.settings import PivotSettings
from farpoint.sources.scratch import materialize, scratch_scope
from farpoint.sources.versions import VersionedTable
from farpoint.streaming.deliveries import (
    INITIAL_VERSION,
    READING_FEED_SCHEMA,
    DeliveryJob,
)
from farpoint.streaming.journal import Delivery


class StaticHistoryScorer(DeliveryJob):
    """Scores each valid row against the ``history`` in its cell and appends it to ``scores``.

    The pivots, cells and threshold come from running the pivot detector on the history. They are
    persisted on the first run and reused afterwards, even if ``history`` changes. Late rows,
    duplicate ids and ids already in the history are scored like any other row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        width: int,
        history: DataFrame,
        settings: PivotSettings = PivotSettings(),
        feed_schema: str = READING_FEED_SCHEMA,
    ) -> None:
        super().__init__(spark, root, feed_schema)
        self.width, self.settings = width, settings
        self.scores = self.table(
            "scores", ["arrival_no", "id"], "ia double, classification string"
        )
        id_type = history.schema["id"].dataType.simpleString()
        cell_ddl = f"pivot_id {id_type}, features array<double>"
        members_table = self.table("members", [], f"id {id_type}, {cell_ddl}")
        pivots_table = self.table("pivots", [], f"{cell_ddl}, threshold double")
        if not pivots_table.has_reached(INITIAL_VERSION):
            with scratch_scope(spark):
                self._freeze(history, members_table, pivots_table)
        self.members = members_table.latest()
        self.pivots = pivots_table.latest()
        self.threshold = self.pivots.agg(F.max("threshold")).first()[0]

    def _freeze(
        self,
        history: DataFrame,
        members_table: VersionedTable,
        pivots_table: VersionedTable,
    ) -> None:
        settings = self.settings
        pivots_df = sample_pivots(history, settings)
        scored_df = score_in_cells(
            history.select("id", "features"), settings, pivots_df
        )
        classified_df = materialize_and_classify(scored_df.drop("distances"), settings)
        members_table.commit(
            INITIAL_VERSION, thin_copies(classified_df, settings.k, ["pivot_id"])
        )
        threshold = classified_df.select("threshold").limit(1).scalar()
        pivots_table.commit(
            INITIAL_VERSION, pivots_df.withColumn("threshold", threshold)
        )

    def apply(self, delivery: Delivery) -> None:
        if self.scores.has_reached(delivery.version):
            return
        # The neighbor search needs a unique ``id``, and only ``arrival_no`` is unique here.
        batch_df = filter_valid_vectors(delivery.rows, self.width).select(
            F.col("arrival_no").alias("id"), F.col("id").alias("reading"), "features"
        )
        assigned_df = materialize(
            build_cells(batch_df, self.settings, self.pivots), "batch"
        )
        threshold = F.lit(self.threshold).cast("double")
        classification = classify_score(
            F.col("ia"), threshold, self.settings.anomaly_label
        )
        scored_df = score_against_history(
            assigned_df, self.members, self.settings
        ).select(
            F.col("id").alias("arrival_no"),
            F.col("reading").alias("id"),
            "ia",
            classification.alias("classification"),
        )
        self.scores.commit(delivery.version, scored_df)
