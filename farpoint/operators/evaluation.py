"""Evaluation metrics against ground truth, where ``label`` 1 is an anomaly and 0 is normal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.scores import is_flagged
from farpoint.operators.ranking import running_totals

COUNT_COLUMNS = ("tp", "tn", "fp", "fn")
RATE_COLUMNS = ("accuracy", "precision", "recall", "specificity", "f1")


def confusion_counts() -> list[Column]:
    """Return the aggregate expressions for ``COUNT_COLUMNS``.

    Unlabelled rows are ignored, and labels other than 0 and 1 count as ``fn``.
    """
    label, flagged = F.col("label"), is_flagged()
    tp = F.count_if((label == 1) & flagged)
    tn = F.count_if((label == 0) & ~flagged)
    fp = F.count_if((label == 0) & flagged)
    fn = F.count(label) - tp - tn - fp
    return [count.alias(name) for count, name in zip((tp, tn, fp, fn), COUNT_COLUMNS)]


def confusion_outcome() -> Column:
    """Return which of the ``COUNT_COLUMNS`` a row counts towards, or null if it is unlabelled."""
    label, flagged = F.col("label"), is_flagged()
    negative_outcome = F.when(flagged, "fp").otherwise("tn")
    return (
        F.when(label == 0, negative_outcome)
        .when((label == 1) & flagged, "tp")
        .when(label != 0, "fn")
    )


def confusion_matrix(classified_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four ``COUNT_COLUMNS``, overall or per group."""
    return classified_df.groupBy(*by).agg(*confusion_counts())


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add the five ``RATE_COLUMNS`` as percentages, rounded half-up to two decimals.

    F1 is computed from the rounded precision and recall. Undefined precision or F1 is 0, and the
    other undefined rates are null. Integer arithmetic avoids floating-point error on exact halves.
    """
    tp, tn, fp, fn = map(F.col, COUNT_COLUMNS)
    precision = F.coalesce(_rounded_ratio(10_000 * tp, tp + fp), F.lit(0))
    recall = _rounded_ratio(10_000 * tp, tp + fn)
    basis_points = (
        _rounded_ratio(10_000 * (tp + tn), tp + tn + fp + fn),
        precision,
        recall,
        _rounded_ratio(10_000 * tn, tn + fp),
        F.coalesce(
            _rounded_ratio(2 * precision * recall, precision + recall), F.lit(0)
        ),
    )
    return counts_df.withColumns(
        {name: rate / 100 for name, rate in zip(RATE_COLUMNS, basis_points)}
    )


def quality_metrics(classified_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``COUNT_COLUMNS`` and ``RATE_COLUMNS``, overall or per group."""
    return with_rates(confusion_matrix(classified_df, by))


def ranking_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row of threshold-independent metrics for the ``ia`` scores of a materialized table.

    ``roc_auc`` is the probability that an anomaly scores higher than a normal point, with ties
    counted as half. ``average_precision`` is the mean precision when each anomaly's score is used
    as the threshold. Only labels 0 and 1 are included, counted in ``n_normal`` and
    ``n_anomalies``. Undefined metrics are null.
    """
    positives, negatives, cum_tp, cum_flagged = map(
        F.col, ("anomalies", "normal", "caught", "alarms")
    )
    score_counts_df = (
        scored_df.filter(F.col("label").isin(0, 1))
        .groupBy("ia")
        .agg(
            F.sum("label").alias("anomalies"), F.sum(1 - F.col("label")).alias("normal")
        )
    )
    cumsum_inputs = {"caught": positives, "alarms": positives + negatives}
    mean_positives_above = F.try_divide(
        F.sum(negatives * (cum_tp - positives / 2)), F.sum(negatives)
    )
    precision_sum = F.sum(positives * (cum_tp / cum_flagged))
    return running_totals(
        score_counts_df, [F.desc("ia")], cumsum_inputs, scored_df.count()
    ).agg(
        F.coalesce(F.sum(positives), F.lit(0)).alias("n_anomalies"),
        F.coalesce(F.sum(negatives), F.lit(0)).alias("n_normal"),
        F.try_divide(mean_positives_above, F.sum(positives)).alias("roc_auc"),
        F.try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
    )


def _rounded_ratio(numerator: Column, denominator: Column) -> Column:
    divisor = F.when(denominator > 0, 2 * denominator)
    return F.call_function("div", 2 * numerator + denominator, divisor)
