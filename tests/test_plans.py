"""Tests for physical plan properties that results on small tables cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F

from farpoint.operators.neighbors import k_smallest
from farpoint.plans.incremental import merge_batch, update_result
from farpoint.plans.pivot import build_cells, score_in_cells
from farpoint.queries import cells, distances, inputs
from farpoint.sources.scratch import materialize
from tests.frames import collect_by_id, make_points_df


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def test_cell_assignment_needs_no_shuffle_and_scoring_needs_one(spark, tables, plan):
    history_df, batch_df = inputs.materialize_history_and_batch(spark, tables)
    assert count_shuffles(plan(build_cells(history_df))) == 0
    assert count_shuffles(plan(score_in_cells(history_df))) == 1
    assert (
        count_shuffles(
            plan(
                merge_batch(history_df.withColumn("distances", F.lit([1.0])), batch_df)
            )
        )
        == 1
    )


def test_points_in_unaffected_cells_skip_the_search_shuffle(spark, plan):
    history_df = make_points_df(spark, {1: [0], 2: [1], 3: [50], 4: [51]})
    pivots_df = make_points_df(spark, {1: [0], 3: [50]}, id_name="pivot_id")
    history_df = materialize(
        history_df.withColumn("distances", F.lit([1.0])), "history"
    )
    merged_df = merge_batch(
        history_df, make_points_df(spark, {5: [2]}), pivots=pivots_df
    )
    assert collect_by_id(merged_df, "distances") == {1: [1, 2], 2: [1, 1], 5: [1, 2]}
    assert re.search(
        r"\bExchange .*BroadcastHashJoin[^\n]*Inner", plan(merged_df), re.DOTALL
    )


@pytest.mark.parametrize("broadcast_bytes", [2**25, 40_000])
def test_update_does_not_shuffle_unchanged_rows(
    spark, tables, plan, set_limits, broadcast_bytes
):
    history_df, batch_df = inputs.materialize_history_and_batch(spark, tables)
    scored_df = materialize(score_in_cells(history_df), "history")
    set_limits(broadcastBytes=broadcast_bytes)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan_text = plan(update_result(scored_df, batch_df))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    if broadcast_bytes == 2**25:
        assert count_shuffles(plan_text) == 0
    else:
        # One shuffle for the changed ids and one for the rows that pass their Bloom filter.
        assert count_shuffles(plan_text) == 2
        assert re.search(
            r"\bExchange [^\n]*\n[^\n]*\n[^\n]*BroadcastHashJoin[^\n]*_words", plan_text
        )


def test_scans_prune_unused_columns(spark, tables, plan):
    assert "struct<id:bigint,features:array<double>>" in plan(
        inputs.history(spark, tables)
    )
    assert "memo" not in plan(inputs.read_movements(spark, tables))


def test_window_group_limit_reduces_hot_keys_before_the_shuffle(spark, tables, plan):
    distances_df = spark.range(100).selectExpr("id % 3 AS id", "DOUBLE(id) AS distance")
    for reduced_df in (inputs.read_feed(spark, tables), k_smallest(distances_df, 5)):
        assert re.search(
            r"Exchange.*WindowGroupLimit[^\n]*Partial", plan(reduced_df), re.DOTALL
        )


@pytest.mark.parametrize(
    "query",
    [distances.pairwise_euclidean, distances.pairwise_manhattan, cells.k_smallest],
)
def test_distance_queries_avoid_cross_joins_and_python_udfs(spark, tables, plan, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", plan(query(spark, tables))
    )


def test_rounded_distance_codegen_stays_below_jit_method_size_limit(
    spark, tables, capsys
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        distances.pairwise_euclidean(spark, tables).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000
