import math

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from farpoint.functions.distances import MANHATTAN, TRANSACTION
from farpoint.operators import neighbors
from farpoint.operators.neighbors import Search
from farpoint.operators.search import load
from farpoint.operators.search.roles import with_roles
from tests import brute_force
from tests.frames import collect_by_id, make_df, make_points_df, collect_sorted_tuples

MANHATTAN_5NN_SEARCH = Search(5, MANHATTAN)
POINTS = brute_force.make_edge_case_points(150)


def test_self_join_with_skewed_small_and_null_groups(spark, regime):
    def get_group(key):
        return None if key < 100 else "" if key == 149 else str(key % 9)

    rows = [(key, vector, get_group(key)) for key, vector in POINTS.items()]
    points_df = make_df(spark, rows, "id bigint, features array<double>, sensor string")
    result_df = neighbors.knn_self_join(points_df, MANHATTAN_5NN_SEARCH, ["sensor"])
    assert result_df.columns == [*points_df.columns, "distances"]
    assert collect_by_id(result_df, "distances") == brute_force.neighbor_lists(
        POINTS, 5, group=get_group
    )


def test_neighbor_ids_exclude_self_and_match_distances(spark, regime):
    points = {f"p{key}": vector for key, vector in list(POINTS.items())[:90]}
    points_df = make_points_df(spark, points, "string")
    result_df = neighbors.knn_self_join(points_df, Search(5, MANHATTAN, with_ids=True))
    actual = collect_by_id(result_df, "distances", "neighbor_ids")
    assert {key: row[0] for key, row in actual.items()} == brute_force.neighbor_lists(
        points, 5
    )
    for key, (distances, ids) in actual.items():
        assert len(set(ids) - {key}) == 5
        assert [
            brute_force.manhattan(points[key], points[other]) for other in ids
        ] == distances


def test_query_filter_does_not_restrict_targets(spark, regime):
    transactions = {
        key: [key % 31 + 1, (key * key % 17) * 50.0 * (key % 7)] for key in range(90)
    }
    result_df = neighbors.knn_self_join(
        make_points_df(spark, transactions),
        Search(5, TRANSACTION),
        include_self=True,
        only=F.when(F.col("id") < 30, True),
    )
    expected = brute_force.neighbor_lists(
        transactions, 5, brute_force.transaction, include_self=True
    )
    assert collect_by_id(result_df, "distances") == {
        key: expected[key] for key in range(30)
    }


def test_banded_search_is_exact_for_dense_and_boundary_transactions(spark, set_limits):
    set_limits(tileRows=200)
    dense_points = [[1 + key % 2, (key * 37 % 190 - 95) / 2] for key in range(400)]
    boundary_amounts = [
        -2047.5,
        -2046.5,
        -97.5,
        -96.5,
        -0.0,
        96.0,
        97.0,
        2046.0,
        1e18,
        1e18 + 128,
        -1e308,
    ]
    transactions = dict(
        enumerate(
            dense_points
            + [[day, amount] for day in (1, 3, 9) for amount in boundary_amounts]
        )
    )
    points_df = make_points_df(spark, transactions).withColumn(
        "month", F.when(F.col("id") % 9 == 0, 1)
    )
    result_df = neighbors.knn_self_join(points_df, Search(5, TRANSACTION), ["month"])
    assert result_df.columns == [*points_df.columns, "distances"]
    assert collect_by_id(result_df, "distances") == brute_force.neighbor_lists(
        transactions, 5, brute_force.transaction, group=lambda key: key % 9 == 0
    )


def test_k_larger_than_tile_size(spark, set_limits):
    set_limits(tileRows=16)
    result_df = neighbors.knn_self_join(
        make_points_df(spark, POINTS), Search(40, MANHATTAN)
    )
    assert collect_by_id(result_df, "distances") == brute_force.neighbor_lists(
        POINTS, 40
    )


@pytest.mark.parametrize("join", [neighbors.knn_join, neighbors.knn_lookup])
def test_join_with_different_id_types(spark, regime, join):
    targets = {
        f"t{key}": v for key, v in brute_force.make_edge_case_points(40, seed=2).items()
    }
    search = Search(2, MANHATTAN, with_ids=True)
    result_df = join(
        make_points_df(spark, POINTS), make_points_df(spark, targets, "string"), search
    )
    actual = collect_by_id(result_df, "distances", "neighbor_ids")
    assert actual.keys() == POINTS.keys()
    for key, (distances, ids) in actual.items():
        assert distances == brute_force.nearest(POINTS[key], targets.values(), 2)
        assert distances == [
            brute_force.manhattan(POINTS[key], targets[other]) for other in ids
        ]


@pytest.mark.parametrize("join", [neighbors.knn_join, neighbors.knn_lookup])
def test_join_with_empty_targets_or_queries(spark, join):
    single_point_df = make_points_df(spark, {1: [0]})
    empty_df = make_points_df(spark, {})
    assert collect_by_id(
        join(single_point_df, empty_df, MANHATTAN_5NN_SEARCH), "distances"
    ) == {1: []}
    assert join(empty_df, single_point_df, MANHATTAN_5NN_SEARCH).count() == 0


@pytest.mark.parametrize("tile_rows", [16, 60, 500])
def test_knn_across_when_all_some_or_no_groups_are_tiled(spark, set_limits, tile_rows):
    set_limits(tileRows=tile_rows)
    points_df = make_points_df(spark, POINTS).selectExpr(
        "*", "id >= 100 AS late", "id % 5 = 0 AS cell"
    )

    def get_opposite_side_vectors(key):
        same_cell_ids = (
            other for other in POINTS if (other % 5 == 0) == (key % 5 == 0)
        )
        return [
            POINTS[other] for other in same_cell_ids if (other >= 100) != (key >= 100)
        ]

    assert collect_by_id(
        neighbors.knn_across(points_df, "late", MANHATTAN_5NN_SEARCH, ["cell"]),
        "distances",
    ) == {
        key: brute_force.nearest(vector, get_opposite_side_vectors(key), 5)
        for key, vector in POINTS.items()
    }


@pytest.mark.parametrize("join", [neighbors.knn_join, neighbors.knn_lookup])
def test_groups_that_span_arrow_batches_and_pages(spark, set_limits, join):
    set_limits(tileRows=8)
    targets = dict(list(POINTS.items())[:8])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        result_df = join(
            make_points_df(spark, POINTS),
            make_points_df(spark, targets),
            MANHATTAN_5NN_SEARCH,
        )
        actual = collect_by_id(result_df, "distances")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == {
        key: brute_force.nearest(v, targets.values(), 5) for key, v in POINTS.items()
    }


def test_neighbors_beyond_the_bound_have_infinite_distance_and_null_id(spark):
    points_df = make_points_df(spark, {1: [0], 2: [10]}).withColumn(
        "late", F.col("id") == 2
    )
    search = Search(1, MANHATTAN, with_ids=True)
    bound = F.when(~F.col("late"), 3.0)
    result_df = neighbors.knn_across(points_df, "late", search, within=bound)
    assert collect_by_id(result_df, "distances", "neighbor_ids") == {
        1: ([math.inf], [None]),
        2: ([10], [1]),
    }


def test_duplicate_queries_are_balanced_across_partitions(spark):
    queries_df = spark.range(80_000).withColumn("features", F.lit([1.0, 2.0]))
    result_df = neighbors.knn_join(
        queries_df, make_points_df(spark, {0: [0, 0]}), MANHATTAN_5NN_SEARCH
    )
    partition_sizes = [
        n for _, n in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) <= 2 * 80_000 / min(
        16, spark.sparkContext.defaultParallelism
    )


def test_load_estimate_detects_oversized_group_outside_heavy_group_list(
    spark, set_limits, monkeypatch
):
    set_limits(tileRows=32)
    monkeypatch.setattr(load, "_MAX_HEAVY_GROUPS", 4)
    points_df = spark.range(1_050).selectExpr(
        "id", "array(0D) AS features", "id DIV 100 AS cell"
    )
    points_df = with_roles(points_df, query=True, target=F.col("id") >= 990)
    estimate = load.estimate_load(points_df, ["cell"])
    assert (estimate.rows, estimate.most_targets, estimate.fits) == (1_050, 50, False)


def test_skewed_group_when_group_count_exceeds_heavy_group_limit(spark, set_limits):
    set_limits(tileRows=500)
    points_df = spark.range(31_000).selectExpr(
        "id", "array(DOUBLE(id)) AS features", "LEAST(id DIV 2, 15000) AS pair"
    )
    result_df = neighbors.knn_self_join(points_df, Search(1, MANHATTAN), ["pair"])
    assert collect_sorted_tuples(result_df.groupBy("distances").count()) == [
        ([1], 31_000)
    ]


def test_duplicate_vectors_skip_tiling_and_are_balanced_across_partitions(
    spark, set_limits
):
    set_limits(tileRows=4_096)
    points_df = spark.range(60_000).selectExpr(
        "id", "array(DOUBLE(IF(id < 3, id + 1, 0))) features"
    )
    result_df = neighbors.knn_self_join(points_df, Search(5, MANHATTAN, with_ids=True))
    assert not result_df.inputFiles()
    neighbor_count = F.size(F.array_except("neighbor_ids", F.array("id", F.lit(None))))
    assert collect_sorted_tuples(
        result_df.groupBy("distances", neighbor_count).count()
    ) == [
        ([0, 0, 0, 0, 0], 5, 59_997),
        ([1, 1, 1, 1, 1], 5, 1),
        ([1, 1, 2, 2, 2], 5, 1),
        ([1, 2, 3, 3, 3], 5, 1),
    ]
    partition_sizes = [
        n for _, n in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 2 * 60_000 / min(
        16, spark.sparkContext.defaultParallelism
    )


def test_duplicates_on_the_larger_side_do_not_displace_the_smaller_side(
    spark, set_limits
):
    set_limits(tileRows=64)
    points_df = spark.range(300).selectExpr(
        "id", "array(0D) AS features", "id < 2 AS late"
    )
    result_df = neighbors.knn_across(points_df, "late", MANHATTAN_5NN_SEARCH)
    assert collect_sorted_tuples(result_df.groupBy("distances").count()) == [
        ([0] * 2, 298),
        ([0] * 5, 2),
    ]


def test_thin_copies_keeps_at_most_k_rows_per_vector(spark):
    points_df = make_points_df(spark, {1: [0], 2: [0], 3: [0], 4: [1]})
    assert set(collect_by_id(neighbors.thin_copies(points_df, 2), "features")) == {
        1,
        2,
        4,
    }


def test_duplicate_ids_raise_instead_of_splitting_indefinitely(spark, set_limits):
    set_limits(tileRows=16)
    duplicates_df = spark.range(100).selectExpr("1L AS id", "array(0D) AS features")
    with pytest.raises(Exception, match="ids must be unique"):
        neighbors.knn_self_join(duplicates_df, MANHATTAN_5NN_SEARCH)


def test_mismatched_vector_lengths_raise(spark):
    with pytest.raises(PythonException, match="same, nonzero length"):
        neighbors.knn_self_join(
            make_points_df(spark, {1: [0], 2: [0, 1]}), MANHATTAN_5NN_SEARCH
        ).collect()


def test_k_smallest_keeps_ties_and_skips_null_and_nan(spark):
    distances_by_id = {
        1: [1, 2, 3, 1.5, 0.5],
        2: [1, 1, 1, 1],
        3: [math.nan, 2, None],
        4: [None],
    }
    rows = [(key, value) for key, values in distances_by_id.items() for value in values]
    result_df = neighbors.k_smallest(make_df(spark, rows, "id int, distance double"), 3)
    assert collect_by_id(result_df, "distances") == {
        1: [0.5, 1, 1.5],
        2: [1, 1, 1],
        3: [2],
        4: [],
    }


def test_merge_k_smallest_with_empty_lists(spark):
    rows = [
        (1, [1, 4, 6]),
        (1, []),
        (1, [2, 4]),
        (2, []),
        *((3, [9, n]) for n in range(8)),
    ]
    merged_df = neighbors.merge_k_smallest(
        make_df(spark, rows, "id int, distances array<double>"), 3
    )
    assert collect_by_id(merged_df, "distances") == {1: [1, 2, 4], 2: [], 3: [0, 1, 2]}
