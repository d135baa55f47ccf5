"""Test the per-iteration cost of learning cell centres."""

from farpoint.plans import centres
from farpoint.sources.scratch import materialize
from tests.frames import make_points_df, collect_sorted_tuples


def test_each_iteration_assigns_points_once(spark, monkeypatch, capsys):
    udf_counts = []

    def materialize_spy(df, name):
        df.explain()
        udf_counts.append(capsys.readouterr().out.count("ArrowEvalPython"))
        return materialize(df, name)

    monkeypatch.setattr(centres, "materialize", materialize_spy)
    pivots_df = centres.learn_pivots(
        make_points_df(spark, {1: [0], 2: [4], 3: [10]}), 1
    )
    assert collect_sorted_tuples(pivots_df) == [(1, [4.0], 3, 10.0)]
    assert set(udf_counts) == {1}
