"""Online detection of illicit bank transactions, with exact scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.features import assemble_transactions
from farpoint.plans.incremental import union_old_and_new, filter_new_ids
from farpoint.plans.two_phase import TRANSACTION_SETTINGS, rescore
from farpoint.settings import Settings
from farpoint.sources.scratch import materialize
from farpoint.streaming.deliveries import MOVEMENT_FEED_SCHEMA, DeliveryJob
from farpoint.streaming.journal import Delivery
from farpoint.streaming.store import ScoreStore


class MovementDetector(DeliveryJob):
    """Maintains each transaction's current score (``ia``) and score on arrival (``arrival_ia``).

    Scores are computed against all transactions seen so far. Each delivery upserts only its new
    transactions and those whose score it changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = TRANSACTION_SETTINGS,
        feed_schema: str = MOVEMENT_FEED_SCHEMA,
    ) -> None:
        super().__init__(spark, root, feed_schema, "entry_no")
        self.settings = settings
        state_ddl = "id bigint, features array<double>, arrival_ia double, ia double, reach double"
        self.state = ScoreStore(spark, f"{root}/state", self.columns([], state_ddl))

    def apply(self, delivery: Delivery) -> None:
        if self.state.has_reached(delivery.batch_no):
            return
        batch_df = assemble_transactions(delivery.rows, ["entry_no"]).select(
            "id", "features"
        )
        new_df = materialize(
            filter_new_ids(batch_df, delivery.namesakes(self.state.unmerged_rows())),
            "batch",
        )
        previous_columns = {"ia_before": F.col("ia"), "reach_before": F.col("reach")}
        combined_df = union_old_and_new(
            self.state.rows().withColumns(previous_columns), new_df
        )
        # Skip transactions that already have k neighbors at distance zero: their score cannot
        # change, and in a large bank they are the majority.
        has_k_neighbors = F.lit(self.state.moments().count >= self.settings.k)
        is_score_final = has_k_neighbors & F.col("ia").eqNullSafe(0.0)
        changed_df = rescore(combined_df, ~is_score_final, self.settings).filter(
            "NOT (ia <=> ia_before AND reach <=> reach_before)"
        )
        scored_df = changed_df.withColumn("arrival_ia", F.coalesce("arrival_ia", "ia"))
        self.state.commit(delivery.batch_no, scored_df)

    def result(self) -> DataFrame:
        """Return all transactions seen so far with their current classification."""
        return self.state.result(self.settings).drop("reach", "was_flagged")
