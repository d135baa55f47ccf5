"""Tests for the driver-side cost of filtering by large key sets."""

import pyarrow.compute as pc
import pytest

from farpoint.operators import membership
from farpoint.operators.membership import prefilter_by_keys, anti_join
from farpoint.settings import PivotSettings
from farpoint.streaming.journal import Delivery
from farpoint.streaming.online import OnlineDetector
from tests import brute_force
from tests.frames import collect_by_id, make_points_df


@pytest.mark.parametrize("is_anti", [False, True])
def test_bloom_filter_uses_about_one_byte_per_key(spark, monkeypatch, is_anti):
    word_counts = []
    original_create_df = spark.createDataFrame

    def spy_create_df(blocks):
        word_counts.append(len(pc.list_flatten(blocks["_words"])))
        return original_create_df(blocks)

    monkeypatch.setattr(spark, "createDataFrame", spy_create_df)
    df = spark.range(200_000)
    keys_df = spark.range(0, 2_000_000, 2)
    filtered_df = (
        anti_join(df, keys_df) if is_anti else prefilter_by_keys(df, keys_df, 1_000_000)
    )
    even, odd = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert len(word_counts) == 1 and 8 * word_counts[0] <= 2**20
    if is_anti:
        assert (even, odd) == (0, 100_000)
    else:
        assert even == 100_000 and odd < 4_000


def test_large_delivery_into_few_cells_skips_bloom_filter_on_cell_keys(
    spark, tmp_path, monkeypatch
):
    filtered_columns = []
    original_filter = membership._through_filter

    def spy_filter(rows, keys, count):
        filtered_columns.extend(keys.columns)
        return original_filter(rows, keys, count)

    monkeypatch.setattr(membership, "_through_filter", spy_filter)
    monkeypatch.setattr(membership, "_MAX_DIGESTS", 20)
    history = brute_force.make_edge_case_points(120)
    batch = brute_force.make_edge_case_points(40, 3, 2, 500)
    detector = OnlineDetector(
        spark, str(tmp_path), 3, PivotSettings(pivot_fraction=0.03)
    )
    detector.start_from(make_points_df(spark, history))
    batch_df = make_points_df(spark, batch).selectExpr(
        "*", "id arrival_no", "1 batch_no", "0 label"
    )
    detector.apply(Delivery(batch_df, 1, len(batch)))
    assert (
        collect_by_id(detector.result(), "distances")
        == brute_force.online_neighbor_lists([history, batch], 5, 0.03)[1]
    )
    assert filtered_columns == ["id"]
