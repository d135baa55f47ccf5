import pytest
from pyspark.sql import functions as F

from farpoint.functions.draws import id_hash
from farpoint.operators import sampling
from tests import brute_force
from tests.frames import collect_by_id, make_df, make_points_df

POINTS = {key: [key] for key in range(500)}


def collect_pivot_ids(pivots_df):
    return sorted(row.pivot_id for row in pivots_df.collect())


def test_id_hash_uses_utf8_encoding(spark):
    keys = ["7", "07", "año", "区", "a:b"]
    df = make_df(spark, [(key,) for key in keys], "id string").withColumn(
        "hash", id_hash("pivot")
    )
    hashes = collect_by_id(df, "hash")
    assert hashes == {key: brute_force.id_hash("pivot", key) for key in keys}
    assert hashes["7"] == 1436291316


@pytest.mark.parametrize("fraction", [0, 0.7, 1])
def test_sample_is_independent_of_partitioning(spark, fraction):
    sample_df = sampling.sample_fraction(
        spark.range(500).repartition(7), fraction, seed=5
    )
    assert sorted(row.id for row in sample_df.collect()) == [
        key for key in range(500) if brute_force.draw("sample", key, 5) < fraction
    ]


@pytest.mark.parametrize("batches", [1, 5, 10])
def test_split_weighted_assigns_ten_percent_to_each_later_batch(spark, batches):
    split_df = sampling.split_weighted(spark.range(20_000), batches)
    fractions = {
        batch: n / 20_000 for batch, n in split_df.groupBy("batch_no").count().collect()
    }
    expected = dict.fromkeys(range(batches), 0.1) | {0: (11 - batches) / 10}
    assert fractions == pytest.approx(expected, abs=0.01)


def test_rejects_out_of_range_arguments(spark):
    for num_batches in (0, 11):
        with pytest.raises(ValueError):
            sampling.split_weighted(spark.range(1), num_batches)
    with pytest.raises(ValueError):
        sampling.sample_fraction(spark.range(1), 1.5)


@pytest.mark.parametrize("fraction", [0, 0.05])
def test_selects_at_least_one_pivot(spark, fraction):
    pivots_df = sampling.select_pivots(make_points_df(spark, POINTS), fraction)
    assert collect_pivot_ids(pivots_df) == sorted(brute_force.pivots(POINTS, fraction))


def test_selects_at_least_one_pivot_per_group(spark):
    df = make_points_df(spark, POINTS).withColumn("file", F.col("id") % 25)
    groups = [{key: [key] for key in POINTS if key % 25 == file} for file in range(25)]
    assert collect_pivot_ids(sampling.select_pivots(df, 0.05, by=["file"])) == sorted(
        key for group in groups for key in brute_force.pivots(group, 0.05)
    )


@pytest.mark.parametrize("count", [0, 23, 600])
def test_select_min_draw_pivots(spark, count):
    ids_by_draw = sorted(POINTS, key=lambda key: brute_force.draw("pivot", key))
    pivots_df = sampling.select_min_draw_pivots(make_points_df(spark, POINTS), count)
    assert collect_pivot_ids(pivots_df) == sorted(ids_by_draw[:count])


def test_select_min_draw_pivots_when_all_draws_are_high(spark):
    ids_by_draw = sorted(POINTS, key=lambda key: brute_force.draw("pivot", key))[300:]
    df = make_points_df(spark, {key: [key] for key in ids_by_draw})
    assert collect_pivot_ids(sampling.select_min_draw_pivots(df, 3)) == sorted(
        ids_by_draw[:3]
    )
