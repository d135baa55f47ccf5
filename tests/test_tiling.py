"""Tests for searches over groups that are split into many tiles."""

import re

from pyspark.sql import functions as F

from farpoint.functions.distances import MANHATTAN
from farpoint.operators.neighbors import Search, knn_join
from farpoint.operators.search import tiling
from farpoint.operators.search.load import estimate_load
from farpoint.operators.search.roles import as_targets
from tests.frames import collect_by_id


def test_hot_tile_with_many_splits_is_planned_in_bounded_memory(spark, set_limits):
    set_limits(tileRows=32)
    targets_df = spark.range(0, 5_000, 1, 2).selectExpr(
        "id", "array(DOUBLE(id)) AS features"
    )
    queries_df = targets_df.withColumn("features", F.array(F.lit(5.25)))
    neighbors_df = knn_join(queries_df, targets_df, Search(3, MANHATTAN))
    assert collect_by_id(neighbors_df, "distances") == dict.fromkeys(
        range(5_000), [0.25, 0.75, 1.25]
    )


def test_codegen_for_thousands_of_tiles_stays_under_jit_method_size_limit(
    spark, set_limits, capsys
):
    set_limits(tileRows=4)
    targets_df = as_targets(
        spark.range(2**13).selectExpr("id", "array(DOUBLE(id % 100)) AS features")
    )
    tiled_df = tiling._with_tile(targets_df, [], "tile", estimate_load(targets_df, []))
    assert [size for _, size in tiled_df.groupBy("tile").count().collect()] == [
        2
    ] * 2**12
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tiled_df.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000
