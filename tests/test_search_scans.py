"""Tests that size estimation for a search does not repeatedly recompute its input."""

import pyarrow as pa
from pyspark.sql import functions as F

from farpoint.functions.distances import MANHATTAN
from farpoint.operators.neighbors import Search, knn_across
from farpoint.operators.sampling import select_pivots
from tests.frames import collect_by_id, collect_sorted_tuples


def test_knn_across_with_many_duplicates_scans_input_twice(spark, set_limits):
    set_limits(tileRows=256)
    rows_scanned = spark.sparkContext.accumulator(0)

    @F.arrow_udf("boolean")
    def track_scans(values: pa.Array) -> pa.Array:
        rows_scanned.add(len(values))
        return values

    points_df = spark.range(0, 1_000, 1, 2).selectExpr(
        "id", "array(DOUBLE(id % 2)) AS features"
    )
    points_df = points_df.withColumns(
        {"side": F.col("id") % 2 == 0, "cell": track_scans(F.col("id") < 0)}
    )
    neighbors_df = knn_across(points_df, "side", Search(2, MANHATTAN), ["cell"])
    assert collect_by_id(neighbors_df, "distances") == dict.fromkeys(
        range(1_000), [1.0, 1.0]
    )
    assert rows_scanned.value == 2 * 1_000


def test_multi_seed_pivots_are_not_recomputed_on_repeated_reads(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    @F.arrow_udf("double")
    def tracked_fraction(seeds: pa.Array) -> pa.Array:
        rows_scanned.add(len(seeds))
        return pa.repeat(0.05, len(seeds))

    points_df = spark.range(0, 1_000, 1, 2).selectExpr(
        "id", "array(DOUBLE(id)) AS features"
    )
    seeded_df = points_df.withColumn("seed", F.explode(F.lit([1, 2])))
    pivots_df = select_pivots(
        seeded_df, tracked_fraction("seed"), F.col("seed"), ["seed"]
    )
    rows = collect_sorted_tuples(pivots_df)
    assert rows == [
        (s, *row)
        for s in (1, 2)
        for row in collect_sorted_tuples(select_pivots(points_df, 0.05, s))
    ]
    assert collect_sorted_tuples(pivots_df) == rows and rows_scanned.value == 2 * 1_000
