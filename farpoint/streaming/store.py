"""Merge-on-read score table with incremental commits and time travel.

Each commit is one step. It writes a delta of upserted rows, then a log record listing the table's
layers: the base and the deltas on top of it. Each row stores the step of the row it supersedes, so
a read needs a single anti-join regardless of the number of layers, and that join does not shuffle
the unaffected rows. The log record also stores the moments of all scores.
"""

from __future__ import annotations

from bisect import bisect_right
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.operators.membership import key_bytes, anti_join
from farpoint.operators.moments import Moments
from farpoint.operators.scoring import classify_by_threshold
from farpoint.operators.skew import top_n_per_group
from farpoint.settings import Settings
from farpoint.sources.commit_log import CommitLog
from farpoint.sources.tables import read_parquet_folders, write_with_metrics

_LINEAGE_SCHEMA = "step int, replaces int, ia_before double"
_INITIAL_COMMIT_STATE = {"step": -1, "layers": [], "moments": Moments().as_text()}


class ScoreStore:
    """Table of ``ia`` scores keyed by ``id``, for a single writer with increasing versions.

    Storage is append-only, so a crash at any point leaves the last commit intact.
    Methods that take a zero-based ``step`` read the snapshot at that step, by default the latest.

    Args:
        data_schema: Schema of the table. Optional if the store already has a commit.
        max_layers: The newest layers are compacted when a commit exceeds this many layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_schema: StructType | None = None,
        max_layers: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.max_layers = max(1, max_layers)
        self._log = CommitLog(spark, f"{folder}/log")
        self._last_merge: tuple[list[dict], DataFrame] | None = None
        if records := self._log.records():
            self.schema = StructType.fromJson(records[0]["schema"])
        elif data_schema is None:
            raise FileNotFoundError(f"no scores are stored in {folder}")
        else:
            self.schema = StructType(
                [*data_schema, *StructType.fromDDL(_LINEAGE_SCHEMA)]
            ).toNullable()

    def versions(self) -> list[int]:
        """Return the committed versions in step order."""
        return sorted({record["version"] for record in self._log.records()})

    def step_of(self, version: int | None) -> int | None:
        """Return the latest step committed at or before ``version``."""
        return None if version is None else bisect_right(self.versions(), version) - 1

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        return any(record["version"] >= version for record in self._log.records()[-1:])

    def notes(self) -> list[dict]:
        """Return the commit metadata for each step."""
        return [
            *{
                record["step"]: record["notes"] for record in self._log.records()
            }.values()
        ]

    def moments(self, step: int | None = None) -> Moments:
        """Return the moments of all scores from the commit log, without scanning the data."""
        return Moments.from_text(self._record(step)["moments"])

    def rows(self, step: int | None = None) -> DataFrame:
        """Return the latest row for each id, with the ``step`` that wrote it."""
        return self._merged(self._record(step)["layers"])

    def unmerged_rows(self) -> DataFrame:
        """Scan the layers without filtering superseded rows. Use only for immutable columns."""
        return self._read(self._record()["layers"])

    def result(
        self, settings: Settings = Settings(), step: int | None = None
    ) -> DataFrame:
        """Return the classified ``rows``, with ``was_flagged`` as of the previous step."""
        step = self._record(step)["step"]
        previous_threshold, threshold = (
            self.moments(s).threshold(settings.sigmas) for s in (step - 1, step)
        )
        previous_score = F.when(F.col("step") == step, F.col("ia_before")).otherwise(
            F.col("ia")
        )
        was_flagged = F.coalesce(
            previous_score > F.lit(previous_threshold).cast("double"), F.lit(False)
        )
        scores_df = self.rows(step).withColumn("was_flagged", was_flagged)
        return classify_by_threshold(
            scores_df.drop("step", "replaces", "ia_before"),
            threshold,
            settings.anomaly_label,
        )

    def revisions(self, *columns: str) -> DataFrame:
        """Return the change history (SCD Type 2) of ``columns`` for each ``id``.

        ``valid_from`` (inclusive) and ``valid_to`` (exclusive) are steps. ``valid_to`` is null for
        the current value.
        """
        deltas_df = self._read(
            [record["delta"] for record in self._log.records() if record["delta"]]
        )
        window = Window.partitionBy("id").orderBy("step")
        values = F.struct(*columns)
        compared_df = deltas_df.withColumn(
            "_same", values.eqNullSafe(F.lag(values).over(window))
        )
        validity_cols = F.col("step").alias("valid_from"), F.lead("step").over(
            window
        ).alias("valid_to")
        return compared_df.filter(~F.col("_same")).select(
            "id", *validity_cols, *columns
        )

    def commit(
        self, version: int, changes_df: DataFrame | None, **notes: object
    ) -> None:
        """Upsert ``changes_df`` as the next step. No-op if ``version`` was already reached.

        An updated row must carry the ``step`` of the row it replaces, and that row's score as
        ``ia_before``. For a new id, both are null or absent.
        """
        if self.has_reached(version):
            return
        last_record = self._record()
        step = last_record["step"] + 1
        record = {name: last_record[name] for name in ("layers", "moments")}
        record |= {"version": version, "step": step, "delta": None, "notes": notes}
        if not step:
            record["schema"] = self.schema.jsonValue()
        if changes_df is not None:
            versioned_df = changes_df.withColumnRenamed("step", "_was").withColumn(
                "step", F.lit(step)
            )
            delta = self._write(
                versioned_df.drop("replaces").withColumnRenamed("_was", "replaces")
            )
            moments = Moments.from_text(last_record["moments"]) + Moments.of(
                self._read([delta])
            )
            record |= {"delta": delta, "moments": moments.as_text()}
            record["layers"] = [*last_record["layers"], delta]
        self._log.append(record)
        if len(record["layers"]) > self.max_layers:
            self.compact(_find_compaction_start(record["layers"]))

    def compact(self, start_index: int = 0) -> None:
        """Merge the layers from ``start_index`` onward, by default into a new base.

        Compaction does not change query results.
        """
        record = self._record()
        retained_layers = record["layers"][:start_index]
        layers_to_merge = record["layers"][start_index:]
        if len(layers_to_merge) < 2:
            return
        if retained_layers:
            # The latest row inherits the earliest ``replaces`` of its id, so that the superseded
            # row in the retained layers is still filtered out.
            min_replaced_step = F.min("replaces").over(Window.partitionBy("id"))
            compacted_df = self._read(layers_to_merge).withColumn(
                "replaces", min_replaced_step
            )
            compacted_df = top_n_per_group(compacted_df, ["id"], [F.desc("step")])
        else:
            compacted_df = self._merged(layers_to_merge).drop("replaces")
        self._log.append(
            record
            | {"delta": None, "layers": [*retained_layers, self._write(compacted_df)]}
        )

    def _record(self, step: int | None = None) -> dict:
        candidates = (
            r
            for r in reversed(self._log.records())
            if step is None or r["step"] <= step
        )
        return next(candidates, _INITIAL_COMMIT_STATE)

    def _write(self, df: DataFrame) -> dict:
        """Write a layer and return its name, row count and the size of the keys it supersedes."""
        name = uuid4().hex
        superseded_key_bytes = F.coalesce(F.sum(key_bytes("id", "replaces")), F.lit(0))
        metrics = write_with_metrics(
            df.to(self.schema),
            f"{self.folder}/layers/{name}",
            hides=superseded_key_bytes,
        )
        return {"name": name} | metrics

    def _read(self, layers: list[dict]) -> DataFrame:
        paths = [f"{self.folder}/layers/{layer['name']}" for layer in layers]
        return read_parquet_folders(self.spark, paths, self.schema)

    def _merged(self, layers: list[dict]) -> DataFrame:
        """Read ``layers`` and filter out superseded rows.

        Layers are immutable, so repeated reads of the same layers reuse one key filter.
        """
        if (cached := self._last_merge) and cached[0] == layers:
            return cached[1]
        updates_df = self._read([layer for layer in layers if layer["hides"]])
        superseded_keys_df = updates_df.select(
            "id", F.col("replaces").alias("step")
        ).dropna()
        merged_df = anti_join(
            self._read(layers),
            superseded_keys_df,
            sum(layer["hides"] for layer in layers),
        )
        self._last_merge = layers, merged_df
        return merged_df


def _find_compaction_start(layers: list[dict]) -> int:
    """Return the index of the oldest layer with no more rows than all later layers combined.

    Falls back to the second-to-last layer. This limits write amplification: a large layer is only
    rewritten once as many rows have changed as it contains.
    """
    row_counts = [layer["rows"] for layer in layers]
    candidates = (
        i
        for i, row_count in enumerate(row_counts[:-1])
        if row_count <= sum(row_counts[i + 1 :])
    )
    return next(candidates, len(row_counts) - 2)
