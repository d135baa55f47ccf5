"""Persisted pivot detector results that later jobs update incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.text import truncate_to_int
from farpoint.operators.features import deduplicate_by_id, filter_valid_vectors
from farpoint.plans.classification import materialize_and_classify
from farpoint.plans.corrections import correct_points
from farpoint.plans.expiry import remove_points
from farpoint.plans.incremental import update_result
from farpoint.settings import PivotSettings, require_matching_settings
from farpoint.sources.csv_files import has_result, read_notes, read_result, write_result
from farpoint.sources.parquet_results import (
    is_parquet_result,
    read_parquet_result,
    write_parquet_result,
)
from farpoint.sources.replacement import finish_replacement
from farpoint.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class ResultStore:
    """Reads and writes a result directory using fixed detector settings.

    The k, distance metric and layout are saved as metadata and must match for a result to be
    updated. Results written by other programs have no metadata and skip this check. They may also
    be a single file of any size, which is read but never overwritten.

    Attributes:
        label_last: the last element of each saved vector is the label rather than a feature.
        as_parquet: write Parquet instead of CSV. An existing Parquet result always stays Parquet.
    """

    spark: SparkSession
    folder: str
    settings: PivotSettings = PivotSettings()
    id_type: str = "string"
    label_last: bool = False
    as_parquet: bool = False

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        settings: PivotSettings,
        id_type: str = "string",
        as_parquet: bool = False,
    ) -> ResultStore:
        """Return the store for these settings under a dataset's ``root`` result directory."""
        folder = f"{root}/k{settings.k}-{settings.metric.name}"
        return cls(spark, folder, settings, id_type, as_parquet=as_parquet)

    def save(self, result_df: DataFrame, **metadata: object) -> DataFrame:
        """Overwrite the saved result with classified rows and metadata; return ``result_df``."""
        output_df = result_df
        if self.label_last:
            label = F.coalesce(
                "label", F.raise_error("this layout needs a label in every row")
            )
            output_df = result_df.withColumn(
                "features", F.array_append("features", label.cast("double"))
            )
        as_parquet = self.as_parquet or is_parquet_result(self.spark, self.folder)
        writer = write_parquet_result if as_parquet else write_result
        writer(output_df, self.folder, notes=self._recorded | metadata)
        return result_df

    def read(self) -> DataFrame:
        """Read the saved rows, splitting ``label`` from ``features`` if ``label_last`` is set."""
        reader = (
            read_parquet_result
            if is_parquet_result(self.spark, self.folder)
            else read_result
        )
        df = reader(self.spark, self.folder, self.id_type)
        if not self.label_last:
            return df
        return df.withColumn(
            "label", truncate_to_int(F.element_at("features", -1))
        ).withColumn("features", F.slice("features", 1, F.size("features") - 1))

    def history(self) -> DataFrame | None:
        """Load and materialize the saved result for an update, or return ``None`` if missing."""
        finish_replacement(self.spark, self.folder)
        if not has_result(self.spark, self.folder):
            return None
        require_matching_settings(
            self.folder, read_notes(self.spark, self.folder), self._recorded
        )
        # Results written by other programs may have unsorted distance arrays.
        df = self.read().withColumn("distances", F.sort_array("distances"))
        return materialize_with_metrics(df, "history")[0]

    def fold(
        self,
        history_df: DataFrame | None,
        batch_df: DataFrame,
        pivots: DataFrame | None = None,
    ) -> DataFrame:
        """Merge a batch with the history, classify all rows and add ``is_new``, without saving."""
        points_df = batch_df.select("id", "features", *["label"] * self.label_last)
        return update_result(history_df, points_df, self.settings, pivots)

    def update(self, batch_df: DataFrame, pivots: DataFrame | None = None) -> DataFrame:
        """Merge a batch into the saved result, creating it if needed, and return all rows.

        Only the saved vectors and distances are reused; scores and classes are recomputed.
        """
        return self.save(self.fold(self.history(), batch_df, pivots))

    def expire(
        self,
        timestamps_df: DataFrame,
        cutoff: datetime,
        pivots: DataFrame | None = None,
    ) -> DataFrame:
        """Remove points captured before ``cutoff`` and recompute the scores that depended on them.

        ``timestamps_df`` maps ``id`` to ``captured_at``; points without a timestamp are retained.
        Returns the remaining rows with ``ia_before``. Idempotent for a given cutoff.
        """
        cutoff_ts = F.lit(cutoff.isoformat()).cast(
            timestamps_df.schema["captured_at"].dataType
        )
        expired_ids = timestamps_df.filter(F.col("captured_at") < cutoff_ts).select(
            F.col("id").cast(self.id_type)
        )
        updated_df = remove_points(self._existing(), expired_ids, self.settings, pivots)
        return self.save(materialize_and_classify(updated_df, self.settings))

    def correct(
        self,
        corrections_df: DataFrame,
        order_by: Sequence[str] = (),
        into: str | None = None,
        pivots: DataFrame | None = None,
    ) -> DataFrame:
        """Apply corrected ``features`` to existing points by ``id`` and recompute affected scores.

        Corrections must be finite and match the saved vector dimension. For each id, the latest
        valid one by ``order_by`` is used. The result is saved in place, or to the ``into``
        directory if given, and is returned with ``corrected`` and ``ia_before``.
        """
        history_df = self._existing()
        (dimension,) = history_df.select(F.size("features")).first() or (0,)
        valid_df = filter_valid_vectors(
            corrections_df.withColumn("id", F.col("id").try_cast(self.id_type)),
            dimension,
        )
        latest_df = deduplicate_by_id(
            valid_df, [F.desc(name) for name in (*order_by, "features")]
        )
        updated_df = correct_points(history_df, latest_df, self.settings, pivots)
        target_store = replace(self, folder=into or self.folder)
        return target_store.save(materialize_and_classify(updated_df, self.settings))

    def _existing(self) -> DataFrame:
        if (history_df := self.history()) is None:
            raise FileNotFoundError(f"no saved result in {self.folder}")
        return history_df

    @property
    def _recorded(self) -> dict[str, object]:
        settings = self.settings
        return {
            "k": settings.k,
            "metric": settings.metric.name,
            "label_last": self.label_last,
        }
