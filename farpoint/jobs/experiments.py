"""Jobs that run a detector repeatedly on a labelled dataset and report quality metrics per run.

Each report row has the confusion matrix counts, the five rates, and the detection time in
``seconds``. Metrics are computed on the result as read back from its output folder.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.jobs.datasets import Dataset
from farpoint.jobs.results import ResultStore
from farpoint.operators.evaluation import COUNT_COLUMNS, RATE_COLUMNS, quality_metrics
from farpoint.operators.sampling import sample_fraction, split_weighted
from farpoint.operators.skew import prevent_broadcast
from farpoint.parallel import run_concurrently
from farpoint.plans.incremental import detect_incremental
from farpoint.plans.two_phase import detect_two_phase
from farpoint.settings import PivotSettings, TwoPhaseSettings
from farpoint.sources.csv_files import read_classes, read_notes, write_result
from farpoint.sources.scratch import release, scratch_scope

DEFAULT_BATCHES = 5
DEFAULT_FRACTIONS = (0.7, 0.8, 0.9, 1.0)

_ONLINE_REPORT_SCHEMA = pa.schema(
    {"batch_no": "int32"}
    | dict.fromkeys(COUNT_COLUMNS, "int64")
    | dict.fromkeys((*RATE_COLUMNS, "seconds"), "double")
)


def evaluate_result(points: DataFrame, folder: str) -> DataFrame:
    """Evaluate the result in ``folder`` against the points' labels, as one row of metrics."""
    return _compute_quality_metrics(read_classes(points.sparkSession, folder), points)


def run_online(
    spark: SparkSession,
    dataset: Dataset,
    folder: str,
    settings: PivotSettings = PivotSettings(),
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge a dataset into the saved result in batches, reporting one row per ``batch_no``.

    Each batch after the first contains 10% of the points. An existing result in the folder is
    extended. The report is checkpointed with each batch, so rerunning an interrupted job produces
    the same result and report rows as an uninterrupted run.
    """
    points = split_weighted(dataset.points(spark), batches, settings.seed)
    store = ResultStore(spark, folder, settings)
    split_hash = points.agg(
        F.bit_xor(F.xxhash64("id", "batch_no", F.lit(batches)))
    ).first()[0]
    history_df, metadata = store.history(), read_notes(spark, folder)
    report = metadata.get("report", []) if metadata.get("split") == split_hash else []

    def evaluate_last_batch() -> None:
        if report:
            report[-1] |= _compute_quality_metrics(history_df, points).first().asDict()

    def merge_next_batch() -> tuple[DataFrame, float]:
        start_time = time.perf_counter()
        result_df = store.fold(
            history_df, points.filter(F.col("batch_no") == len(report))
        )
        return result_df, time.perf_counter() - start_time

    # Reload the saved result once per batch, both to evaluate that batch and to merge the next.
    while len(report) < batches:
        with scratch_scope(spark):
            _, (result_df, seconds) = run_concurrently(
                spark, [evaluate_last_batch, merge_next_batch]
            )
            report.append({"batch_no": len(report), "seconds": seconds})
            store.save(result_df, split=split_hash, report=report)
        if history_df is not None:
            release(history_df)
        history_df = store.history() if len(report) < batches else store.read()
    evaluate_last_batch()
    return spark.createDataFrame(pa.Table.from_pylist(report, _ONLINE_REPORT_SCHEMA))


def run_samples(
    spark: SparkSession,
    dataset: Dataset,
    folder: str,
    settings: TwoPhaseSettings = TwoPhaseSettings(),
    fractions: Sequence[float] = DEFAULT_FRACTIONS,
    parallelism: int = 1,
) -> DataFrame:
    """Run the two-phase detector from scratch on nested samples, with one row per ``fraction``.

    With ``parallelism`` above 1, runs are concurrent and ``seconds`` is the wait time for each.
    """
    points = dataset.points(spark)
    samples = (
        sample_fraction(points, fraction, settings.seed) for fraction in fractions
    )
    runs = [partial(detect_two_phase, sample, settings) for sample in samples]
    report_rows, start_time = [], time.perf_counter()
    with scratch_scope(spark):
        for result_df, fraction in zip(
            run_concurrently(spark, runs, parallelism), fractions
        ):
            seconds = time.perf_counter() - start_time
            write_result(result_df, folder)
            report_rows.append(
                _build_report_row(
                    evaluate_result(points, folder), seconds, fraction=float(fraction)
                )
            )
            start_time = time.perf_counter()
    return spark.createDataFrame(pa.concat_tables(report_rows))


def compare_online_and_two_phase(
    points: DataFrame,
    online_settings: PivotSettings = PivotSettings(),
    two_phase_settings: TwoPhaseSettings = TwoPhaseSettings(),
    batches: int = DEFAULT_BATCHES,
    parallelism: int = 1,
) -> DataFrame:
    """Compare incremental updates with full recomputes, one row per ``batch_no`` and ``detector``.

    For each batch, the ``online`` detector updates its result and ``two_phase`` reruns from scratch
    on the same points. Nothing is saved. Keep ``parallelism`` at 1 for comparable ``seconds``.
    """
    spark = points.sparkSession
    points, batch_col = split_weighted(points, batches, online_settings.seed), F.col(
        "batch_no"
    )

    def run_incremental() -> pa.Table:
        report_rows, history_df = [], None
        with scratch_scope(spark):
            for batch_no in range(batches):
                start_time = time.perf_counter()
                history_df = detect_incremental(
                    history_df, points.filter(batch_col == batch_no), online_settings
                )
                seconds, metrics_df = time.perf_counter() - start_time, quality_metrics(
                    history_df
                )
                report_rows.append(
                    _build_report_row(
                        metrics_df, seconds, batch_no=batch_no, detector="online"
                    )
                )
        return pa.concat_tables(report_rows)

    def run_full_recompute(batch_no: int) -> pa.Table:
        with scratch_scope(spark):
            start_time = time.perf_counter()
            result_df = detect_two_phase(
                points.filter(batch_col <= batch_no), two_phase_settings
            )
            seconds = time.perf_counter() - start_time
            metrics_df = quality_metrics(result_df)
            return _build_report_row(
                metrics_df, seconds, batch_no=batch_no, detector="two_phase"
            )

    runs = [
        run_incremental,
        *(partial(run_full_recompute, batch_no) for batch_no in range(batches)),
    ]
    report = pa.concat_tables(run_concurrently(spark, runs, parallelism))
    return spark.createDataFrame(report.sort_by("batch_no"))


def _compute_quality_metrics(predictions_df: DataFrame, points: DataFrame) -> DataFrame:
    return quality_metrics(
        predictions_df.join(prevent_broadcast(points.select("id", "label")), "id")
    )


def _build_report_row(
    metrics_df: DataFrame, seconds: float, **run_params: object
) -> pa.Table:
    """Collect a run's report row eagerly, because the next run overwrites its result."""
    param_cols = (F.lit(value).alias(name) for name, value in run_params.items())
    return metrics_df.select(
        *param_cols, "*", F.lit(seconds).alias("seconds")
    ).toArrow()
