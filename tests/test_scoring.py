import math
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from farpoint.operators import evaluation, ranking, scoring
from farpoint.plans import classification
from tests import brute_force
from tests.frames import collect_by_id, make_df, collect_sorted_tuples

TIED_SCORES = {f"p{number}": float(number * number % 7) for number in range(300)}


def make_scores_df(spark, scores, id_type="string"):
    return make_df(spark, scores.items(), f"id {id_type}, ia double")


def test_empty_neighbor_list_scores_zero(spark):
    neighbors_df = make_df(
        spark, [(1, [1, 2.5]), (2, [])], "id int, distances array<double>"
    )
    assert collect_by_id(scoring.score(neighbors_df), "ia") == {1: 3.5, 2: 0}


@pytest.mark.parametrize("values", [[], [5.0], [0.1] * 10, [0.7] * 1_000])
def test_equal_scores_are_classified_as_normal(spark, values):
    scored_df = make_scores_df(spark, dict(enumerate(values)), "int").coalesce(1)
    classes = collect_by_id(scoring.classify(scored_df, 0), "classification")
    assert list(classes.values()) == ["normal"] * len(values)


def test_classify_computes_threshold_per_group(spark, regime):
    rows = [
        (1, None, 1.0),
        (2, None, 3.0),
        (3, "a", 100.0),
        (4, "b", 5.0),
        (5, "b", 5.0),
    ]
    scored_df = make_df(spark, rows, "id int, sensor string, ia double")
    classified_df = scoring.classify(scored_df, 0.5, ["sensor"], anomaly_label="odd")
    assert collect_by_id(classified_df, "threshold", "classification") == {
        1: (pytest.approx(2 + math.sqrt(0.5)), "normal"),
        2: (pytest.approx(2 + math.sqrt(0.5)), "odd"),
        3: (None, "normal"),
        4: (5, "normal"),
        5: (5, "normal"),
    }


def test_score_stats_on_empty_input(spark):
    assert collect_sorted_tuples(scoring.score_stats(make_scores_df(spark, {}), 3)) == [
        (0, *[None] * 5)
    ]


def test_refined_scores_replace_local_scores_even_if_higher(spark):
    local_df = make_scores_df(spark, {"a": 1, "b": 2})
    refined_df = make_scores_df(spark, {"b": 9, "c": 3})
    updated_df = scoring.apply_refined_scores(local_df, refined_df)
    assert collect_by_id(updated_df, "local_ia", "refined", "ia") == {
        "a": (1, False, 1),
        "b": (2, True, 9),
    }


def test_upsert_is_idempotent(spark):
    changes_df = make_scores_df(spark, {"b": 9, "c": 3})
    upserted_df = scoring.upsert(make_scores_df(spark, {"a": 1, "b": 2}), changes_df)
    assert (
        collect_sorted_tuples(upserted_df)
        == collect_sorted_tuples(scoring.upsert(upserted_df, changes_df))
        == [("a", 1), ("b", 9), ("c", 3)]
    )


@pytest.mark.parametrize(("fraction", "count"), [(0.001, 0), (0.29, 87), (1, 300)])
def test_top_fraction_breaks_ties_by_id_across_partitions(
    spark, set_limits, fraction, count
):
    set_limits(taskRows=200)
    scored_df = make_scores_df(spark, TIED_SCORES)
    expected = brute_force.top_ids_by_score(TIED_SCORES, count)
    assert collect_by_id(ranking.top_fraction(scored_df, fraction), "score_rank") == {
        key: rank for rank, key in enumerate(expected, 1)
    }
    top_df = scored_df.filter(ranking.in_top_fraction(scored_df, fraction))
    assert set(collect_by_id(top_df, "ia")) == set(expected)


@pytest.mark.parametrize("fraction", [0.000004, 0.1, 0.999998])
def test_in_top_fraction_converges_with_many_tied_scores(spark, set_limits, fraction):
    set_limits(tileRows=1_000)
    scored_df = spark.range(500_000).selectExpr(
        "id", "IF(id % 3 = 0, 990D, id * 7919 % 1000) AS ia"
    )
    scores = {key: 990 if key % 3 == 0 else key * 7919 % 1000 for key in range(500_000)}
    expected = brute_force.top_ids_by_score(scores, round(500_000 * fraction))
    top_df = scored_df.filter(ranking.in_top_fraction(scored_df, fraction))
    assert collect_sorted_tuples(top_df.agg(F.count("*"), F.sum("id"))) == [
        (len(expected), sum(expected))
    ]


def test_in_top_fraction_raises_on_duplicate_ids_instead_of_looping(spark, set_limits):
    set_limits(tileRows=16)
    with pytest.raises(ValueError, match="ids must be unique"):
        ranking.in_top_fraction(spark.range(100).selectExpr("1 AS id", "0D AS ia"), 0.5)


@pytest.mark.parametrize("rows", [1, 7, 995, 200_000])
def test_approx_quantile_cutoff_is_a_score_near_target_rank(spark, rows):
    scored_df = spark.range(rows).withColumn(
        "ia", F.floor(F.col("id") * 7919 % rows / 3) * 1.0
    )
    scores_desc = sorted((key * 7919 % rows // 3 for key in range(rows)), reverse=True)
    ((cutoff, count),) = (
        ranking.above_quantile(scored_df, 0.1).groupBy("cutoff").count().collect()
    )
    assert (
        cutoff in scores_desc[max(1, rows * 99 // 1000) - 1 : math.ceil(rows * 0.101)]
    )
    assert count == sum(score >= cutoff for score in scores_desc)


def test_confusion_matrix_with_null_and_unknown_labels(spark):
    rows = [
        (label, prediction)
        for label in (0, 1, 2, None)
        for prediction in ("normal", "anomaly", "odd")
    ]
    classified_df = make_df(spark, rows, "label int, classification string")
    assert collect_sorted_tuples(evaluation.confusion_matrix(classified_df)) == [
        (2, 1, 2, 4)
    ]


def test_ranking_metrics_with_ties_across_ranges_and_invalid_labels(spark, set_limits):
    set_limits(taskRows=200)
    rows = [(n, float(n * n % 53), [0, 1, 0, 0, None, 2, 0][n % 7]) for n in range(300)]
    positives, negatives = (
        [ia for _, ia, label in rows if label == target_label]
        for target_label in (1, 0)
    )
    auc = mean((a > b) + (a == b) / 2 for a in positives for b in negatives)
    average_precision = mean(
        sum(b >= a for b in positives) / sum(b >= a for b in positives + negatives)
        for a in positives
    )
    scored_df = make_df(spark, rows, "id int, ia double, label int")
    assert collect_sorted_tuples(evaluation.ranking_metrics(scored_df)) == [
        (
            len(positives),
            len(negatives),
            pytest.approx(auc),
            pytest.approx(average_precision),
        )
    ]
    assert collect_sorted_tuples(
        evaluation.ranking_metrics(scored_df.filter("label = 2"))
    ) == [(0, 0, None, None)]


def test_rates_round_half_up_and_f1_uses_rounded_rates(spark):
    cases = {
        (2, 5, 1, 2): (70.0, 66.67, 50.0, 83.33, 57.14),
        (1, 4, 0, 5): (50.0, 100.0, 16.67, 100.0, 28.58),
        (1, 0, 31, 0): (3.13, 3.13, 100.0, 0.0, 6.07),
        (0, 8, 0, 2): (80.0, 0.0, 0.0, 100.0, 0.0),
        (0, 10, 0, 0): (100.0, 0.0, None, 100.0, 0.0),
        (0, 0, 0, 0): (None, 0.0, None, None, 0.0),
        (10**12, 10**13, 0, 10**12): (91.67, 100.0, 50.0, 100.0, 66.67),
    }
    counts_df = make_df(spark, cases, "tp bigint, tn bigint, fp bigint, fn bigint")
    assert {
        row[:4]: row[4:]
        for row in collect_sorted_tuples(evaluation.with_rates(counts_df))
    } == cases


def test_sigma_clipping_stops_when_nothing_is_removed(spark):
    values = [1.0, 2.0] * 20 + [20.0, 1000.0]
    iterations_df = classification.clip_threshold(
        make_scores_df(spark, dict(enumerate(values)), "int"), 3
    )
    assert collect_sorted_tuples(iterations_df) == [
        (
            iteration,
            n,
            pytest.approx(mean(values[:n]) + 3 * stdev(values[:n])),
            num_removed,
        )
        for iteration, n, num_removed in [(1, 42, 1), (2, 41, 1), (3, 40, 0)]
    ]
    assert collect_sorted_tuples(
        classification.clip_threshold(make_scores_df(spark, {}), 3)
    ) == [(1, 0, None, 0)]


def test_learn_sigmas_selects_largest_candidate_without_labels(spark):
    scored_df = make_scores_df(spark, {"a": 1, "b": 1}).withColumn(
        "label", F.lit(None).cast("int")
    )
    assert collect_sorted_tuples(classification.learn_sigmas(scored_df, [1, 2])) == [
        (2, 1, 0, 0, 0, 0)
    ]
