"""Tests for the score store, its running moments, and the key filters used to merge changes."""

import math
import random
import statistics

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.operators import membership
from farpoint.operators.membership import prefilter_by_keys, anti_join
from farpoint.operators.moments import Moments
from farpoint.settings import Settings
from farpoint.sources.commit_log import CommitLog
from farpoint.streaming.store import ScoreStore
from tests import brute_force
from tests.frames import collect_by_id, make_df, collect_sorted_tuples

CHANGES_SCHEMA = "ia double, ia_before double"


def put(store, version, scores):
    changes_df = make_df(store.spark, scores.items(), "id string, ia double")
    current_df = store.rows().selectExpr("id", "step", "ia AS ia_before")
    store.commit(version, changes_df.join(current_df, "id", "left") if scores else None)


def make_score_store(spark, path, **options):
    return ScoreStore(
        spark, str(path), StructType.fromDDL("id string, ia double"), **options
    )


def test_moments_stay_exact_after_removing_extreme_scores(spark):
    rng = random.Random(0)
    retained_scores = [
        0.0,
        5e-324,
        1.0,
        4.0,
        math.nextafter(4, 0),
        *(rng.random() for _ in range(500)),
    ]
    extreme_scores = [1e150, 2.0**900, 1.7976931348623157e308, math.inf, math.nan]
    after_insert = Moments.of(
        make_df(
            spark,
            [(score, None) for score in retained_scores + extreme_scores],
            CHANGES_SCHEMA,
        )
    )
    assert math.isnan(after_insert.threshold(3))
    after_removal = after_insert + Moments.of(
        make_df(spark, [(None, score) for score in extreme_scores], CHANGES_SCHEMA)
    )
    assert Moments.from_text(after_removal.as_text()) == after_removal
    assert after_removal.threshold(3) == statistics.mean(
        retained_scores
    ) + 3 * statistics.stdev(retained_scores)
    assert (
        Moments.of(make_df(spark, [(0.1, None)] * 7, CHANGES_SCHEMA)).threshold(3)
        == 0.1
    )
    assert (
        Moments.of(make_df(spark, [(0.1, None)], CHANGES_SCHEMA)).threshold(3) is None
    )


@pytest.mark.parametrize("broadcast_bytes", [2**25, 16_000, 0])
def test_anti_join_is_exact_and_prefilter_has_no_false_negatives(
    spark, set_limits, broadcast_bytes
):
    set_limits(broadcastBytes=broadcast_bytes)
    df = spark.range(50_000).selectExpr("-id AS other", "INT(id) AS id")
    keys_df = spark.range(0, 60_000, 20).union(spark.range(0, 100, 20))
    unmatched_df = anti_join(df, keys_df)
    assert unmatched_df.columns == df.columns
    assert unmatched_df.selectExpr("count(*)", "count_if(id % 20 = 0)").first() == (
        47_500,
        0,
    )

    candidates_df = prefilter_by_keys(df, keys_df, 3_005, also=F.col("other") == -1)
    ids = set(collect_by_id(candidates_df, "other"))
    assert candidates_df.columns == df.columns and ids >= {1, *range(0, 50_000, 20)}
    assert len(ids) < 2_600 or not broadcast_bytes


@pytest.mark.parametrize(
    ("max_layers", "broadcast_bytes"), [(16, 2**25), (2, 2**25), (3, 600)]
)
def test_reads_snapshot_at_every_step(
    spark, tmp_path, set_limits, max_layers, broadcast_bytes
):
    set_limits(broadcastBytes=broadcast_bytes)
    store = make_score_store(spark, tmp_path, max_layers=max_layers)
    rng = random.Random(1)
    snapshots = [{}]
    for step, keys in enumerate(
        [range(60), [3, 70], [], [3, 70, 71], [3, 4], range(90)]
    ):
        scores = {str(key): rng.paretovariate(2) for key in keys}
        put(store, 10 * step, scores)
        snapshots.append(snapshots[-1] | scores)
        assert (
            len({file.rpartition("/")[0] for file in store.rows().inputFiles()})
            <= max_layers
        )
    put(store, 50, {"replayed": 1.0})
    store.compact()

    reader = ScoreStore(spark, str(tmp_path))
    assert (
        reader.versions() == [0, 10, 20, 30, 40, 50]
        and reader.unmerged_rows().count() == 90
    )
    for step, (previous, current) in enumerate(zip(snapshots, snapshots[1:])):
        previous_anomalies, current_anomalies = (
            brute_force.find_anomalies(snapshot, sigmas=1)
            for snapshot in (previous, current)
        )
        result_df = reader.result(Settings(sigmas=1), step)
        assert collect_by_id(result_df, "ia", "was_flagged", "classification") == {
            key: (
                score,
                key in previous_anomalies,
                "anomaly" if key in current_anomalies else "normal",
            )
            for key, score in current.items()
        }
    assert collect_sorted_tuples(reader.revisions("ia").filter("id = '70'")) == [
        ("70", step, end_step, snapshots[step + 1]["70"])
        for step, end_step in ((1, 3), (3, 5), (5, None))
    ]


def test_small_commits_do_not_rewrite_large_base_layer(spark, tmp_path):
    store = make_score_store(spark, tmp_path, max_layers=2)
    put(store, 0, {str(key): 1.0 for key in range(1_000)})
    for version in range(1, 5):
        put(store, version, {str(version): 2.0})
    assert spark.read.parquet(f"{tmp_path}/layers/*").count() < 1_020


def test_commit_log_ignores_truncated_record_and_rejects_concurrent_writer(
    spark, tmp_path
):
    log = CommitLog(spark, str(tmp_path))
    for number in range(2):
        log.append({"number": number})
    (tmp_path / "0000000001.json").write_text('{"numb')
    first_writer = CommitLog(spark, str(tmp_path))
    second_writer = CommitLog(spark, str(tmp_path))
    assert first_writer.records() == second_writer.records() == [{"number": 0}]
    first_writer.append({"number": 2})
    with pytest.raises(Py4JJavaError, match="already exists"):
        second_writer.append({"number": 3})
    assert second_writer.records() == [{"number": 0}, {"number": 2}]


def test_superseded_row_filter_is_reused_across_reads_of_same_step(
    spark, tmp_path, set_limits, monkeypatch
):
    store = make_score_store(spark, tmp_path)
    put(store, 0, {"a": 1.0, "b": 2.0})
    put(store, 1, {"a": 3.0})
    filter_key_counts = []
    original_filter = membership._through_filter

    def spy_filter(df, keys_df, count):
        filter_key_counts.append(count)
        return original_filter(df, keys_df, count)

    monkeypatch.setattr(membership, "_through_filter", spy_filter)
    set_limits(broadcastBytes=0)
    assert (
        collect_by_id(store.result(), "ia")
        == collect_by_id(store.rows(), "ia")
        == {"a": 3, "b": 2}
    )
    put(store, 2, {"b": 4.0})
    assert (
        collect_by_id(store.result(), "ia")
        == collect_by_id(store.rows(), "ia")
        == {"a": 3, "b": 4}
    )
    assert filter_key_counts == [1, 2]
    assert collect_by_id(store.rows(1), "ia") == {"a": 3, "b": 2}
