"""Find outliers in a data set or a feed by the distances to each row's nearest neighbours."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farpoint.functions.distances import METRICS
from farpoint.functions.draws import MAX_BATCHES
from farpoint.jobs import detection, experiments
from farpoint.jobs.datasets import Dataset
from farpoint.jobs.results import ResultStore
from farpoint.operators.evaluation import quality_metrics
from farpoint.operators.features import ColumnLayout
from farpoint.plans.two_phase import TRANSACTION_SETTINGS
from farpoint.settings import PivotSettings, Settings, TwoPhaseSettings
from farpoint.sources.csv_files import write_result
from farpoint.streaming.journal import send_deliveries
from farpoint.streaming.online import OnlineDetector, class_changes, quality
from farpoint.streaming.store import ScoreStore

Command = Callable[[SparkSession, Namespace], DataFrame]

_MODEL_OPTIONS = {
    "k": "neighbours per score",
    "sigmas": "standard deviations between the mean score and the threshold",
    "seed": "fixes every random choice",
    "anomaly_label": "class name for anomalies",
    "pivot_fraction": "share of the points that centre a cell",
    "refine_fraction": "share of the points rescored against the whole table",
    "block_rows": "points per block in the first phase",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and print its report or class counts."""
    options = _parser().parse_args(argv)
    output_df = options.run(
        SparkSession.builder.appName("farpoint").getOrCreate(), options
    )
    if "classification" in output_df.columns:
        output_df = (
            output_df.groupBy("classification").count().orderBy("classification")
        )
    output_df.show(100, truncate=False)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farpoint", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, summary: str) -> ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        sub.set_defaults(run=handler)
        return sub

    def add_detector(
        name: str, job: Callable[..., DataFrame], settings: Settings, summary: str
    ) -> ArgumentParser:
        sub = add_command(name, _detect, summary)
        sub.set_defaults(job=job)
        _add_dataset_arguments(sub, "folder for the CSV result")
        _add_model_arguments(sub, settings)
        return sub

    pivot = PivotSettings()
    two_phase = TwoPhaseSettings()
    transaction = TRANSACTION_SETTINGS
    expire = add_command("expire", _expire, "remove old points from a saved result")
    expire.add_argument(
        "times", help="Parquet table with the id and captured_at of the points"
    )
    expire.add_argument("result", help="folder of the saved CSV result")
    expire.add_argument(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="as in 2024-02-01T00:00Z",
    )
    _add_model_arguments(expire, pivot)
    correct = add_command(
        "correct", _correct, "replace the points of a saved result that came again"
    )
    _add_dataset_arguments(correct, "folder or single file of the saved CSV result")
    correct.add_argument(
        "--into", help="folder for the repaired result, if not the same"
    )
    _add_model_arguments(correct, pivot)
    for sub in (
        expire,
        correct,
        add_detector(
            "pivot",
            detection.run_pivot,
            pivot,
            "classify a data set within pivot cells",
        ),
        add_detector(
            "update", detection.run_update, pivot, "fold a data set into a saved result"
        ),
    ):
        sub.add_argument(
            "--pivots", help="Parquet table of cell centres: pivot_id and features"
        )
        sub.add_argument(
            "--label-last", action="store_true", help="saved vectors end in the label"
        )
    add_detector(
        "two-phase",
        detection.run_two_phase,
        two_phase,
        "score in blocks, rescore suspects",
    )
    add_detector(
        "transactions",
        detection.run_transactions,
        transaction,
        "classify bank movements",
    )

    online = add_detector(
        "online", experiments.run_online, pivot, "fold in batches, evaluating each"
    )
    online.add_argument(
        "--batches",
        type=int,
        choices=range(1, MAX_BATCHES + 1),
        default=experiments.DEFAULT_BATCHES,
        help="each batch after the first holds a tenth of the rows",
    )
    samples = add_detector(
        "samples", experiments.run_samples, two_phase, "evaluate runs on samples"
    )
    samples.add_argument(
        "--fractions",
        type=float,
        nargs="+",
        default=experiments.DEFAULT_FRACTIONS,
        help="sizes",
    )

    learn = add_command(
        "learn-pivots", _train, "learn cell centres for the --pivots option"
    )
    _add_dataset_arguments(learn, "new folder for the Parquet table of centres")
    _add_model_arguments(learn, pivot, only=("seed", "pivot_fraction"))
    evaluate = add_command(
        "evaluate", _evaluate, "measure a saved result against the labels"
    )
    _add_dataset_arguments(evaluate, "folder of the saved CSV result")
    report = add_command(
        "report", _report, "measure a result that was saved with --label-last"
    )
    report.add_argument("result", help="folder of the saved CSV result")
    quarantine = add_command(
        "quarantine", _quarantine, "set aside the rows that cannot be used"
    )
    _add_dataset_arguments(
        quarantine, "new folder for the tables 'clean' and 'quarantine'"
    )

    stream = add_command(
        "stream", _stream, "keep scores current as a feed's deliveries arrive"
    )
    stream.add_argument(
        "inbox", help="folder in which the deliveries appear as Parquet files"
    )
    stream.add_argument("state", help="folder for the job's progress, result and logs")
    stream.add_argument(
        "--width", type=int, required=True, help="features in a usable row"
    )
    stream.add_argument(
        "--every", help="keep applying marked deliveries, as in '1 minute'"
    )
    stream.add_argument(
        "--files-per-trigger", type=int, help="most files to take in at once"
    )
    stream.add_argument(
        "--needs-marks", action="store_true", help="hold unmarked deliveries back"
    )
    _add_model_arguments(stream, pivot)
    send = add_command(
        "send", _send, "put deliveries into an inbox, each with its mark"
    )
    send.add_argument(
        "deliveries", help="Parquet table of whole deliveries, told by batch_no"
    )
    send.add_argument("inbox", help="folder that a stream follows")
    snapshot = add_command(
        "snapshot", _snapshot, "save a stream's result as it was after a delivery"
    )
    snapshot.add_argument("state", help="folder of the stream's job")
    snapshot.add_argument("result", help="folder for the CSV result")
    snapshot.add_argument(
        "--as-of", type=int, help="batch_no of the delivery, if not the last"
    )
    _add_model_arguments(snapshot, pivot, only=("sigmas", "anomaly_label"))
    return parser


def _add_dataset_arguments(parser: ArgumentParser, result_help: str) -> None:
    add = parser.add_argument
    add("dataset", help="CSV file or folder with a header")
    add("result", help=result_help)
    add(
        "--id-column",
        default=ColumnLayout.id_column,
        help="name of the id column, in any case",
    )
    add(
        "--features",
        nargs="+",
        help="feature columns, if not all but the id and the label",
    )
    add(
        "--unlabelled",
        action="store_true",
        help="the last column is a feature, not a label",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on an invalid row instead of skipping it",
    )
    add(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )


def _add_model_arguments(
    parser: ArgumentParser, defaults: Settings, only: Sequence[str] = ()
) -> None:
    parser.set_defaults(defaults=defaults)
    for name, help_text in _MODEL_OPTIONS.items():
        if name in (only or vars(defaults)):
            default = getattr(defaults, name)
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
    if not only and defaults.metric.name in METRICS:
        parser.add_argument(
            "--distance",
            choices=METRICS,
            default=defaults.metric.name,
            help="between vectors",
        )


def _build_dataset(options: Namespace) -> Dataset:
    features = tuple(options.features) if options.features else None
    layout = ColumnLayout(options.id_column, not options.unlabelled, features)
    return Dataset(options.dataset, layout, options.strict, options.multi_line)


def _build_settings(options: Namespace) -> Settings:
    overrides = {
        name: getattr(options, name) for name in _MODEL_OPTIONS if name in options
    }
    if "distance" in options:
        overrides["metric"] = METRICS[options.distance]
    return replace(options.defaults, **overrides)


def _detect(spark: SparkSession, options: Namespace) -> DataFrame:
    option_names = ("batches", "fractions", "label_last")
    job_kwargs = {
        name: getattr(options, name) for name in option_names if name in options
    }
    if "pivots" in options:
        job_kwargs["pivots"] = _pivots(spark, options)
    return options.job(
        spark,
        _build_dataset(options),
        options.result,
        _build_settings(options),
        **job_kwargs,
    )


def _pivots(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return spark.read.parquet(options.pivots) if options.pivots else None


def _expire(spark: SparkSession, options: Namespace) -> DataFrame:
    store = ResultStore(
        spark, options.result, _build_settings(options), label_last=options.label_last
    )
    return store.expire(
        spark.read.parquet(options.times), options.before, _pivots(spark, options)
    )


def _correct(spark: SparkSession, options: Namespace) -> DataFrame:
    store = ResultStore(
        spark, options.result, _build_settings(options), label_last=options.label_last
    )
    corrections_df = _build_dataset(options).points(spark)
    return store.correct(
        corrections_df, into=options.into, pivots=_pivots(spark, options)
    )


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    return quality_metrics(ResultStore(spark, options.result, label_last=True).read())


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    points = _build_dataset(options).points(spark)
    pivots_df = detection.save_learned_pivots(
        points, options.result, _build_settings(options)
    )
    return pivots_df.describe("n_points", "total_distance")


def _evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    return experiments.evaluate_result(
        _build_dataset(options).points(spark), options.result
    )


def _quarantine(spark: SparkSession, options: Namespace) -> DataFrame:
    output_paths = f"{options.result}/clean", f"{options.result}/quarantine"
    rejected_df = _build_dataset(options).quarantine(spark, *output_paths)
    return (
        rejected_df.groupBy("reason")
        .sum("n_rows")
        .toDF("reason", "n_rows")
        .orderBy("reason")
    )


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    logs = [class_changes, quality]
    detector = OnlineDetector(
        spark, options.state, options.width, _build_settings(options), logs
    )
    if options.every:
        stream_df = detector.read_inbox(options.inbox, options.files_per_trigger)
        detector.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        detector.catch_up(
            options.inbox, options.files_per_trigger, needs_marks=options.needs_marks
        )
    return detector.result()


def _send(spark: SparkSession, options: Namespace) -> DataFrame:
    deliveries_df = spark.read.parquet(options.deliveries)
    send_deliveries(deliveries_df, options.inbox)
    return deliveries_df.groupBy("batch_no").count().orderBy("batch_no")


def _snapshot(spark: SparkSession, options: Namespace) -> DataFrame:
    store = ScoreStore(spark, f"{options.state}/state")
    result_df = store.result(_build_settings(options), store.step_of(options.as_of))
    metadata = {name: store.notes()[0][name] for name in ("k", "metric")}
    write_result(result_df, options.result, notes=metadata)
    return result_df
