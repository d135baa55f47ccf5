"""Online detection that updates every point's score and classification as readings arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.draws import uniform_hash
from farpoint.functions.scores import is_flagged
from farpoint.operators.cells import assign_cells, update_cell_assignments
from farpoint.operators.evaluation import quality_metrics
from farpoint.operators.features import deduplicate_by_id, filter_valid_vectors
from farpoint.operators.membership import prefilter_by_keys
from farpoint.operators.neighbors import knn_self_join
from farpoint.operators.scoring import score
from farpoint.parallel import run_concurrently
from farpoint.plans.incremental import (
    has_changed_distances,
    merge_batch_in_cells,
    filter_new_ids,
)
from farpoint.plans.pivot import build_cells, sample_pivots
from farpoint.settings import PivotSettings, require_matching_settings
from farpoint.sources.scratch import materialize_with_metrics
from farpoint.sources.tables import read_parquet_folders
from farpoint.sources.versions import VersionedTable
from farpoint.streaming.deliveries import (
    INITIAL_VERSION,
    READING_FEED_SCHEMA,
    DeliveryJob,
)
from farpoint.streaming.journal import Delivery
from farpoint.streaming.store import ScoreStore

# Maps the result after each delivery to rows appended to a log table named after the function.
LogTransform = Callable[[DataFrame], DataFrame]


def class_changes(result: DataFrame) -> DataFrame:
    """Return log entries for the alerts that a delivery ``raised`` or ``cleared``."""
    change = F.when(is_flagged(), "raised").otherwise("cleared").alias("change")
    return result.filter(is_flagged() != F.col("was_flagged")).select(
        "id", change, "ia"
    )


def quality(result: DataFrame) -> DataFrame:
    """Return log entries with the evaluation counts and rates over all labelled points so far."""
    return quality_metrics(result)


class OnlineDetector(DeliveryJob):
    """Merges each delivery as the incremental detector does, and upserts only the changed rows.

    The first valid row for each id is kept and never deleted, so the set of sampled pivots only
    grows. Each point is stored with its cell assignment, so existing points only need comparing
    with new pivots. A delivery scans the stored points, shuffles the affected cells, and writes the
    points that are new, have new neighbor distances or have moved to another cell.

    Args:
        width: the number of features in a valid row.
        settings: the model settings. Those affecting neighbor lists must not change between runs.
        logs: transforms to log after each delivery, such as ``class_changes`` or ``quality``.

    Attributes:
        state: the score store, with one step for the history, if any, and one per delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        width: int,
        settings: PivotSettings = PivotSettings(),
        logs: Sequence[LogTransform] = (),
        feed_schema: str = READING_FEED_SCHEMA,
    ) -> None:
        super().__init__(spark, root, feed_schema)
        self.width, self.settings = width, settings
        self._carried = [
            c for c in ("id", "batch_no", "label") if c in self.feed_schema.names
        ]
        pivot_ddl = f"pivot_id {self.feed_schema['id'].dataType.simpleString()}, features array<double>"
        state_ddl = (
            f"{pivot_ddl}, pivot_distance double, distances array<double>, ia double"
        )
        self.state = ScoreStore(
            spark, f"{root}/state", self.columns(self._carried, state_ddl)
        )
        self._pivot_schema = self.columns([], pivot_ddl)
        self._is_drawn = uniform_hash("pivot", settings.seed) < settings.pivot_fraction
        self._model = {
            name: getattr(settings, name) for name in ("k", "seed", "pivot_fraction")
        }
        self._model["metric"] = settings.metric.name
        for stored_settings in self.state.notes()[:1]:
            require_matching_settings(root, stored_settings, self._model)
        self._logs = {
            log: VersionedTable(
                spark, f"{root}/{log.__name__}", self._entries(log, -1, 0).schema
            )
            for log in logs
        }

    def start_from(self, points: DataFrame) -> None:
        """Bootstrap the state by scoring historical ``points``; a no-op if state already exists."""
        if not self.state.has_reached(*INITIAL_VERSION):
            self._begin(*INITIAL_VERSION, points)

    def apply(self, delivery: Delivery) -> None:
        if not self.state.has_reached(delivery.batch_no):
            batch_df = deduplicate_by_id(
                filter_valid_vectors(delivery.rows, self.width), ["arrival_no"]
            )
            batch_df = batch_df.select(*self._carried, "features")
            if self.state.moments().count:
                self._fold(delivery, batch_df)
            else:
                self._begin(delivery.batch_no, batch_df)
        for log, table in self._logs.items():
            if not table.has_reached(delivery.version):
                table.commit(
                    delivery.version, self._entries(log, None, delivery.batch_no)
                )

    def result(self, as_of: int | None = None) -> DataFrame:
        """Return all points with their cell and classification, latest or as of batch ``as_of``."""
        return self.state.result(self.settings, self.state.step_of(as_of))

    def logged(self, log: LogTransform) -> DataFrame:
        """Return all entries of one of the ``logs``, each with the ``batch_no`` that produced it."""
        return self._logs[log].all_commits()

    def _begin(self, version: int, points: DataFrame) -> None:
        points, counts = materialize_with_metrics(
            points, "batch", drawn=F.count_if(self._is_drawn)
        )
        pivot_set = self._store_pivots(points, counts["drawn"])
        members_df = build_cells(
            points, self.settings, pivot_set and self._pivots([pivot_set])
        )
        neighbors_df = knn_self_join(members_df, self.settings.search, ["pivot_id"])
        scored_df = (
            score(neighbors_df, self.settings.metric) if counts["rows"] else None
        )
        self.state.commit(
            version, scored_df, pivots=pivot_set, is_first=True, **self._model
        )

    def _fold(self, delivery: Delivery, batch_df: DataFrame) -> None:
        state = self.state
        unmerged_df = self.state.unmerged_rows()
        metric = self.settings.metric
        batch_metadata = [
            metadata for metadata in state.notes() if "pivots" in metadata
        ]
        pivot_sets = [
            metadata["pivots"] for metadata in batch_metadata if metadata["pivots"]
        ]
        pivots_df = (
            self._pivots(pivot_sets)
            if pivot_sets
            else sample_pivots(unmerged_df, self.settings)
        )
        # Pivots take effect in the next batch, except the first batch's, which apply immediately.
        pending_set = (
            None if batch_metadata[-1].get("is_first") else batch_metadata[-1]["pivots"]
        )
        stored_df = state.rows().withColumn("cell_before", F.col("pivot_id"))

        def assign_new_points() -> tuple[DataFrame, dict]:
            assigned_df = assign_cells(
                filter_new_ids(batch_df, delivery.namesakes(unmerged_df)),
                pivots_df,
                metric,
            )
            aggregates = {"drawn": F.count_if(self._is_drawn)}
            aggregates["cells"] = F.approx_count_distinct("pivot_id")
            return materialize_with_metrics(assigned_df, "batch", **aggregates)

        def reassign_existing_points() -> DataFrame:
            if pivot_sets in ([], [pending_set]):
                # The only cell so far belongs to a fallback pivot, which may have been replaced.
                return assign_cells(stored_df, pivots_df, metric)
            return (
                update_cell_assignments(stored_df, self._pivots([pending_set]), metric)
                if pending_set
                else stored_df
            )

        (new_df, counts), existing_df = run_concurrently(
            self.spark, [assign_new_points, reassign_existing_points]
        )
        if not counts["rows"]:
            state.commit(delivery.batch_no, None)
            return

        def find_changes() -> DataFrame:
            has_moved = F.col("pivot_id") != F.col("cell_before")
            affected_df = prefilter_by_keys(
                existing_df, new_df.select("pivot_id"), counts["cells"], has_moved
            )
            merged_df = merge_batch_in_cells(
                affected_df, new_df, self.settings, total_rows, self.width
            )
            return merged_df.filter(has_changed_distances() | has_moved)

        total_rows = state.moments().count + counts["rows"]
        store_pivots = partial(self._store_pivots, new_df, counts["drawn"])
        changes_df, new_pivot_set = run_concurrently(
            self.spark, [find_changes, store_pivots]
        )
        state.commit(delivery.batch_no, changes_df, pivots=new_pivot_set)

    def _store_pivots(self, points: DataFrame, num_pivots: int) -> str | None:
        """Write a batch's pivots under a unique name, so loading them needs no scan of the state."""
        if not num_pivots:
            return None
        pivots_df = points.filter(self._is_drawn).select(
            F.col("id").alias("pivot_id"), "features"
        )
        name = uuid4().hex
        pivots_df.write.parquet(f"{self.root}/pivots/{name}")
        return name

    def _pivots(self, names: Sequence[str]) -> DataFrame:
        paths = [f"{self.root}/pivots/{name}" for name in names]
        return read_parquet_folders(self.spark, paths, self._pivot_schema)

    def _entries(self, log: LogTransform, step: int | None, batch_no: int) -> DataFrame:
        entries_df = log(self.state.result(self.settings, step))
        return entries_df.select(F.lit(batch_no).alias("batch_no"), "*")
