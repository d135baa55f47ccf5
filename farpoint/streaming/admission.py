"""Validate a feed and deduplicate it by id before it reaches the detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.vectors import is_valid_vector
from farpoint.operators.skew import lookup_join
from farpoint.streaming.deliveries import READING_FEED_SCHEMA, DeliveryJob
from farpoint.streaming.journal import Delivery

QUARANTINE_REASONS = ("invalid", "known", "repeated")


class AdmissionValidator(DeliveryJob):
    """Appends valid rows with new ids to ``admitted`` and all other rows to ``quarantine``.

    A quarantined row is tagged with the first of the ``QUARANTINE_REASONS`` that applies:
    ``invalid`` if it does not have ``width`` finite features, ``known`` if its id is in
    ``history``, or ``repeated`` if an earlier valid row in the feed had the same id. There is no
    watermark, so late rows are accepted and ids never expire.

    Args:
        history: a materialized table with a unique ``id`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        width: int,
        history: DataFrame,
        feed_schema: str = READING_FEED_SCHEMA,
    ) -> None:
        super().__init__(spark, root, feed_schema)
        self.width, self.history = width, history
        self.admitted = self.table("admitted", self.feed_schema.names)
        self.quarantine = self.table(
            "quarantine", self.feed_schema.names, "reason string"
        )

    def apply(self, delivery: Delivery) -> None:
        if self.admitted.has_reached(delivery.version):
            return
        is_valid = is_valid_vector(self.width)
        seen_ids = self.history.select("id", F.lit("known").alias("_seen")).unionByName(
            self.admitted.all_commits().select("id", F.lit("repeated").alias("_seen"))
        )
        duplicate_ids = (
            delivery.rows.filter(is_valid)
            .groupBy("id")
            .agg(F.min("arrival_no").alias("_first"), F.count("*").alias("_rows"))
            .join(delivery.namesakes(seen_ids), "id", "left")
            .filter(F.col("_seen").isNotNull() | (F.col("_rows") > 1))
        )
        reason = F.coalesce(
            F.when(~is_valid, "invalid"),
            "_seen",
            F.when(F.col("arrival_no") > F.col("_first"), "repeated"),
        )
        tagged_df = lookup_join(
            delivery.rows, duplicate_ids, ["id"], row_id="arrival_no"
        )
        tagged_df = tagged_df.withColumn("reason", reason)
        # Commit admitted rows last, so a retry doesn't treat the delivery's own ids as duplicates.
        self.quarantine.commit(
            delivery.version, tagged_df.filter(F.col("reason").isNotNull())
        )
        self.admitted.commit(
            delivery.version, tagged_df.filter(F.col("reason").isNull())
        )

    def report(self) -> DataFrame:
        """Return ``n_rows``, a count per quarantine reason, and ``n_admitted`` by ``batch_no``."""
        all_rows = self.quarantine.all_commits().unionByName(
            self.admitted.all_commits(), allowMissingColumns=True
        )
        return all_rows.groupBy("batch_no").agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
                for reason in QUARANTINE_REASONS
            ),
            F.count_if(F.col("reason").isNull()).alias("n_admitted"),
        )
