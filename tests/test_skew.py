import re

import pytest
from pyspark.sql import functions as F

from farpoint.limits import Limits
from farpoint.operators import skew
from tests.frames import collect_by_id, make_df


def test_group_key_is_unique_per_value_combination(spark):
    values = [None, "", ",", ":", "1", "1:1", ":0", ":0,", "a:1,b"]
    df = make_df(spark, [(a, b) for a in values for b in values], "a string, b string")
    assert df.select(skew.group_key(["a", "b"])).distinct().count() == len(values) ** 2


def test_lookup_join_with_hot_null_and_missing_keys(spark, regime):
    sensor_by_id = {
        row_id: None if row_id % 2 else row_id % 10 for row_id in range(600)
    }
    df = make_df(spark, sensor_by_id.items(), "id bigint, sensor int")
    name_by_sensor = {None: "unknown", 0: "zero", 2: "two", 99: "unused"}
    lookup_df = make_df(spark, name_by_sensor.items(), "sensor int, name string")
    joined_df = skew.lookup_join(df, lookup_df, ["sensor"])
    assert joined_df.columns == ["id", "sensor", "name"]
    assert collect_by_id(joined_df, "name") == {
        row_id: name_by_sensor.get(key) for row_id, key in sensor_by_id.items()
    }


def test_hot_key_slice_count_is_proportional_to_row_count(spark):
    keyed_df = spark.range(90_000).selectExpr(
        "id", f"IF(id % 3 = 0, 'hot', STRING(id)) AS {skew.GROUP_KEY}"
    )
    ((key, num_slices),) = skew.find_hot_keys(keyed_df, 1_000, "slices").collect()
    assert key == "hot" and 25 <= num_slices <= 35


def test_cluster_by_splits_only_hot_keys_across_partitions(spark, set_limits):
    set_limits(tileRows=1_000)
    df = spark.range(900_000).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 100) AS cell")
    clustered_df = skew.cluster_by(df, ["cell"], 900_000).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts_df = clustered_df.groupBy("cell").agg(
        F.countDistinct("task").alias("tasks"), F.max("id")
    )
    assert [row.cell for row in partition_counts_df.filter("tasks > 1").collect()] == [
        -1
    ]


def test_only_small_tables_are_collected(spark, set_limits):
    set_limits(broadcastBytes=100_000)
    assert skew.build_side_table(spark.range(10)).rows.num_rows == 10
    assert skew.build_side_table(spark.range(10_000)).rows.num_rows == 10_000
    assert not skew.build_side_table(
        spark.range(2).selectExpr("repeat('x', 60000) AS text")
    ).is_small
    large_table = skew.build_side_table(spark.range(20_000))
    assert (
        not large_table.is_small
        and large_table.table.inputFiles()
        and large_table.table.count() == 20_000
    )


def test_limits():
    limits = Limits(cores=8)
    assert limits.tasks_for(0) == 8
    assert limits.tasks_for(10**11) == 10**5
    assert limits.tasks_for(10**12) == limits.tasks_for(10**13) == 2**17
    assert limits.for_width(12) == limits
    assert limits.for_width(96).tile_rows * 6 <= limits.tile_rows
    with pytest.raises(ValueError):
        Limits(cores=8, fan_out=1)


def test_rows_larger_than_estimated_are_measured_before_collect(
    spark, set_limits, monkeypatch
):
    set_limits(broadcastBytes=100_000)
    wide_df = spark.range(90).selectExpr(
        "id", "array_repeat(DOUBLE(id), 5000) AS features"
    )
    original_to_arrow = type(wide_df).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(wide_df), "toArrow", spy_to_arrow)
    assert not skew.build_side_table(wide_df).is_small
    assert skew.build_side_table(wide_df.filter("id < 2")).rows.num_rows == 2
    assert max(table.nbytes for table in collected_tables) <= 100_000


def test_broadcast_joins_use_bigint_keys_instead_of_strings(spark, capsys):
    df = spark.range(100).selectExpr("id", "id % 3 AS sensor")
    lookup_df = make_df(spark, [(1, "one")], "sensor bigint, name string")
    keyed_df = skew.lookup_join(df, lookup_df, ["sensor"]).withColumn(
        skew.GROUP_KEY, skew.group_key(["id"])
    )
    hot_keys_df = make_df(spark, [("4:1", 7)], f"{skew.GROUP_KEY} string, slices int")
    joined_df = skew.with_slice_count(keyed_df, hot_keys_df, "slices")
    joined_df.explain()
    join_keys = re.findall(
        r"BroadcastMode\(List\((.*)\),false\)", capsys.readouterr().out
    )
    assert len(join_keys) == 2
    assert all(re.fullmatch(r"input\[\d+, bigint, \w+\]", key) for key in join_keys)
    expected = {
        n: ("one" if n % 3 == 1 else None, 7 if n == 4 else 1) for n in range(100)
    }
    assert collect_by_id(joined_df, "name", "slices") == expected


def test_lookup_join_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key: F.length(key).cast("long"))
    lookup_df = make_df(spark, [(1, "one"), (2, "two")], "id bigint, name string")
    joined_df = skew.lookup_join(spark.range(3), lookup_df, ["id"])
    assert collect_by_id(joined_df, "name") == {0: None, 1: "one", 2: "two"}
