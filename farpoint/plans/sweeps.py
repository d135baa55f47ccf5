"""Parameter sweeps on labelled points.

The runs of a sweep share their common computation. The rest goes through a single search with the
parameter as a grouping column, rather than through a separate chain of jobs per value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distances import Metric
from farpoint.functions.draws import MAX_BATCHES, batch_number
from farpoint.functions.scores import is_flagged, smallest
from farpoint.operators.cells import assign_cells
from farpoint.operators.evaluation import (
    COUNT_COLUMNS,
    confusion_counts,
    confusion_matrix,
)
from farpoint.operators.neighbors import knn_across, knn_self_join
from farpoint.operators.ranking import in_top_fraction
from farpoint.operators.sampling import select_pivots
from farpoint.operators.scoring import classify, score
from farpoint.plans.classification import materialize_and_classify
from farpoint.plans.pivot import build_cells, sample_pivots, score_in_cells
from farpoint.plans.two_phase import rescore, score_in_blocks
from farpoint.settings import PivotSettings, Settings, TwoPhaseSettings
from farpoint.sources.scratch import materialize


def sweep_k(
    points: DataFrame, choices: Sequence[int], settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Report the threshold and confusion counts per ``k``, from one search with the largest."""
    max_k_scores = score_in_cells(points, replace(settings, k=max(choices)))
    runs = _explode_choices(max_k_scores, "k", choices).withColumn(
        "distances", F.slice("distances", 1, F.col("k"))
    )
    return _report(score(runs, settings.metric), "k", choices, settings)


def compare_distances(
    points: DataFrame,
    metrics: Sequence[Metric],
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Report the threshold and confusion counts per ``metric``, using the same pivots for all."""
    pivots = materialize(sample_pivots(points, settings), "pivots")
    runs = [
        score_in_cells(points, replace(settings, metric=metric), pivots).withColumn(
            "metric", F.lit(metric.name)
        )
        for metric in metrics
    ]
    names = [metric.name for metric in metrics]
    return _report(reduce(DataFrame.unionByName, runs), "metric", names, settings)


def sweep_pivot_fraction(
    points: DataFrame,
    choices: Sequence[float],
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Report ``n_cells``, ``largest_cell`` and confusion counts per ``pivot_fraction``."""
    runs = _explode_choices(points, "pivot_fraction", choices)
    pivots = select_pivots(
        runs, F.col("pivot_fraction"), settings.seed, ["pivot_fraction"]
    )
    return _cell_report(runs, pivots, "pivot_fraction", choices, settings)


def compare_pivots(
    points: DataFrame,
    choices: dict[str, DataFrame],
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Report ``n_cells``, ``largest_cell`` and confusion counts per pivot ``strategy``.

    ``choices`` maps strategy names to pivot tables, which must all have the same id type.
    """
    pivot_tables = (
        pivots.select(F.lit(name).alias("strategy"), "pivot_id", "features")
        for name, pivots in choices.items()
    )
    names = list(choices)
    pivots = reduce(DataFrame.unionByName, pivot_tables)
    return _cell_report(
        _explode_choices(points, "strategy", names), pivots, "strategy", names, settings
    )


def seed_stability(
    points: DataFrame, seeds: Sequence[int], settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Report ``n_flags``, ``min_ia`` and ``max_ia`` for points flagged under any pivot seed."""
    runs = _explode_choices(points, "seed", seeds)
    pivots = select_pivots(runs, settings.pivot_fraction, F.col("seed"), ["seed"])
    scored = score_in_cells(runs, settings, pivots, ["seed"]).select("seed", "id", "ia")
    return (
        materialize_and_classify(scored, settings, ["seed"])
        .groupBy("id")
        .agg(
            F.count_if(is_flagged()).cast("int").alias("n_flags"),
            F.min("ia").alias("min_ia"),
            F.max("ia").alias("max_ia"),
        )
        .filter(F.col("n_flags") > 0)
    )


def sweep_refine_percent(
    points: DataFrame,
    choices: Sequence[int],
    settings: TwoPhaseSettings = TwoPhaseSettings(),
) -> DataFrame:
    """Report the threshold and confusion counts per ``refine_percent``, rescoring only once."""
    local_scores = materialize(score_in_blocks(points, settings), "local")
    candidate_filters = {
        percent: in_top_fraction(local_scores, percent / 100) for percent in choices
    }
    is_candidate = candidate_filters[max(choices)]
    refined = rescore(local_scores, is_candidate, settings).select(
        "id", "label", F.col("local_ia").alias("ia"), F.col("ia").alias("exact_ia")
    )
    unrefined = local_scores.filter(~is_candidate).select("id", "label", "ia")
    combined = refined.unionByName(unrefined, allowMissingColumns=True)
    runs = [
        F.struct(
            F.lit(percent).alias("refine_percent"),
            F.when(is_refined, F.col("exact_ia")).otherwise(F.col("ia")).alias("ia"),
        )
        for percent, is_refined in candidate_filters.items()
    ]
    scored = combined.select("id", "label", F.inline(F.array(*runs)))
    return _report(scored, "refine_percent", choices, settings)


def sweep_batch_count(
    points: DataFrame, choices: Sequence[int], settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Report the online detector's final threshold and confusion counts per ``n_batches``.

    The points are split into ten folds, numbered by the ``tenth`` column. A run of n batches scores
    the folds up to ``10 - n`` from scratch, then merges each later fold. The pairs compared in a
    merge depend only on which points preceded it, not on their scores, so all merges are computed
    in one search and shared between the runs.
    """
    if not all(1 <= n_batches <= MAX_BATCHES for n_batches in choices):
        raise ValueError(f"batch counts must be from 1 to {MAX_BATCHES}, got {choices}")
    folds = _materialize_folds(points, settings)
    first_nonempty_fold = folds.agg(F.min("tenth")).first()[0] or 0
    start_steps = sorted(
        {max(first_nonempty_fold, MAX_BATCHES - n_batches) for n_batches in choices}
    )
    # A pivot sampled from several folds, even a fallback pivot, is also a pivot of its own fold.
    fold_pivots = sample_pivots(folds, settings, ["tenth"]).withColumnRenamed(
        "pivot_id", "id"
    )
    fold, step = F.col("tenth"), F.col("step")

    def assign_step_cells(steps: Sequence[int], max_pivot_fold: Column) -> DataFrame:
        """Assign the points up to each step to pivots from the folds up to ``max_pivot_fold``."""
        candidates = _explode_choices(fold_pivots, "step", steps).filter(
            fold <= max_pivot_fold
        )
        pivots = sample_pivots(candidates, settings, ["step"])
        members = _explode_choices(folds, "step", steps).filter(fold <= step)
        # The globally nearest pivot is also the nearest in every step that includes it.
        is_pivot_available = F.col("pivot_tenth") <= max_pivot_fold
        reassigned = assign_cells(
            members.filter(~is_pivot_available), pivots, settings.metric, ["step"]
        )
        return (
            members.filter(is_pivot_available)
            .unionByName(reassigned.select(*members.columns))
            .drop("pivot_tenth")
        )

    def to_partial_results(neighbors: DataFrame, is_start: bool) -> DataFrame:
        entry = F.struct("step", F.lit(is_start).alias("is_start"), "distances")
        return neighbors.select("id", "label", entry.alias("entry"))

    cell_keys = ["step", "pivot_id"]
    partials = to_partial_results(
        knn_self_join(assign_step_cells(start_steps, step), settings.search, cell_keys),
        True,
    )
    if merge_steps := range(min(start_steps) + 1, MAX_BATCHES):
        members = assign_step_cells(merge_steps, step - 1).withColumn(
            "is_new", fold == step
        )
        neighbors = knn_across(members, "is_new", settings.search, cell_keys)
        partials = partials.unionByName(to_partial_results(neighbors, False))

    def is_in_run(entry: Column) -> Column:
        start_step = F.greatest(
            F.lit(first_nonempty_fold), MAX_BATCHES - F.col("n_batches")
        )
        return F.when(entry.is_start, entry.step == start_step).otherwise(
            entry.step > start_step
        )

    entries_by_point = partials.groupBy("id", "label").agg(
        F.collect_list("entry").alias("entries")
    )
    merged_distances = smallest(
        F.flatten(F.filter("entries", is_in_run)["distances"]), settings.k
    )
    runs = _explode_choices(entries_by_point, "n_batches", choices).withColumn(
        "distances", merged_distances
    )
    return _report(score(runs, settings.metric), "n_batches", choices, settings)


def _materialize_folds(points: DataFrame, settings: PivotSettings) -> DataFrame:
    """Materialize the points with their fold (``tenth``), global cell and ``pivot_tenth``."""
    fold_columns = (
        batch_number(MAX_BATCHES, settings.seed, id_column).alias(name)
        for id_column, name in (("id", "tenth"), ("pivot_id", "pivot_tenth"))
    )
    members = build_cells(points, settings).select(
        "id", "label", "features", "pivot_id", *fold_columns
    )
    return materialize(members, "tenths")


def _explode_choices(table: DataFrame, name: str, choices: Sequence) -> DataFrame:
    return table.withColumn(name, F.explode(F.lit(list(choices))))


def _report(
    scored: DataFrame, name: str, choices: Sequence, settings: Settings
) -> DataFrame:
    materialized = materialize(scored.select(name, "id", "label", "ia"), "scores")
    counts = confusion_matrix(
        classify(materialized, settings.sigmas, [name]), [name, "threshold"]
    )
    return _fill_missing_choices(counts, name, choices)


def _cell_report(
    runs: DataFrame,
    pivots: DataFrame,
    name: str,
    choices: Sequence,
    settings: PivotSettings,
) -> DataFrame:
    scored = score_in_cells(runs, settings, pivots, [name])
    summary = (
        materialize_and_classify(
            scored.select(name, "id", "pivot_id", "label", "ia"), settings, [name]
        )
        .groupBy(name, "pivot_id")
        .agg(F.count("*").alias("n_points"), *confusion_counts())
        .groupBy(name)
        .agg(
            F.count("*").alias("n_cells"),
            F.max("n_points").alias("largest_cell"),
            *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
        )
    )
    return _fill_missing_choices(summary, name, choices)


def _fill_missing_choices(
    summary: DataFrame, name: str, choices: Sequence
) -> DataFrame:
    """Add a row with zero counts for each parameter value whose run has no points."""
    all_choices = _explode_choices(
        summary.sparkSession.range(1, numPartitions=1).select(), name, choices
    )
    count_columns = [column for column, dtype in summary.dtypes if dtype == "bigint"]
    return all_choices.join(summary, name, "left").fillna(0, count_columns)
