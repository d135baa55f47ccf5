import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from farpoint.llm.mixing import (
    MixSettings,
    assign_round_robin_weights,
    mix_documents,
    plan_mix,
)
from farpoint.llm.prefix_sums import with_prefix_sums
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    add_conflicting_columns,
    collect_by_key,
    generate_text,
    split_on_whitespace,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(sizes, weights, share=1, epochs=3):
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    targets, remaining = dict.fromkeys(sizes, 0), Fraction(share) * sum(sizes.values())
    while uncapped:
        allocations = {
            s: remaining * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        if not (
            over_cap := {
                source
                for source in uncapped
                if allocations[source] > epochs * sizes[source]
            }
        ):
            return targets | allocations
        targets |= {source: epochs * sizes[source] for source in over_cap}
        uncapped, remaining = uncapped - over_cap, remaining - sum(
            targets[source] for source in over_cap
        )
    return targets


def make_edge_case_corpus():
    rng = random.Random(3)
    sources = ["web"] * 12 + ["books"] * 5 + ["Zines", "é", "\U0001f600", "￮", "", None]
    rows = [
        (doc_id, rng.choice(sources), generate_text(rng.randint(1, 40), doc_id))
        for doc_id in range(400)
    ]
    rows += [(400, "web", None), (401, "silent", " \t\n"), (None, "web", "a\x0bb\xa0c")]
    return [
        *rows,
        (402, "web", generate_text(20_000, 1)),
        *[(7, "books", " the same row ")] * 150,
    ]


def test_prefix_sums_carry_across_batches_and_range_partitions(spark):
    names = ["hot"] * 12 + [None, "a", "z"]
    rows = [(names[key % len(names)], key, key % 7) for key in range(90_000)]
    df = make_df(spark, rows, "name string, key long, amount long")
    expected, totals = {}, Counter()
    for name, key, amount in rows:
        expected[key] = totals[name]
        totals[name] += amount
    result_df = with_prefix_sums(df, ["name"], ["key"], before="amount")
    assert collect_by_key(result_df.select("key", "before")) == expected


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sorted_sources = [
        "",
        "Zines",
        "books",
        "silent",
        "web",
        "é",
        "￮",
        "\U0001f600",
        None,
    ]
    weights_df = assign_round_robin_weights(
        make_df(spark, make_edge_case_corpus(), DOCUMENTS_SCHEMA), (5, 2, 1)
    )
    assert collect_by_key(weights_df) == dict(zip(sorted_sources, cycle((5, 2, 1))))


@pytest.mark.parametrize(("share", "epochs"), [(1, 3), (0.25, 1), (9, 2), (0, 3)])
def test_each_source_is_sampled_to_its_exact_word_budget(spark, share, epochs):
    rows = make_edge_case_corpus()
    weights = {"web": 1, "books": 2, "Zines": 9, "é": 1, "silent": 4, None: 3}
    weights_df = make_df(
        spark, [*weights.items(), ("absent", 5), ("", None), ("", -1)], WEIGHTS_SCHEMA
    )
    docs_df = add_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "1 AS size", "2 AS weight")
    plan = plan_mix(docs_df, weights_df, MixSettings(share, epochs)).collect()

    word_counts = [
        (doc_id, source, len(split_on_whitespace(text)))
        for doc_id, source, text in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        word_counts
    )
    sizes = {
        s: sum(size for _, source, size in word_counts if source == s)
        for _, s, _ in word_counts
    }
    for source, target in expected_targets(sizes, weights, share, epochs).items():
        source_rows = sorted(
            (r for r in plan if r.source == source), key=lambda r: (r.before, r.size)
        )
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert [row.before for row in source_rows] == [
            0,
            *accumulate(row.size for row in source_rows[:-1]),
        ]
        remaining = int(target + Fraction(1, 2))
        expected_taken = [0] * len(source_rows)
        for index, row in [*enumerate(source_rows)] * epochs:
            expected_taken[index] += min(remaining, row.size)
            remaining -= min(remaining, row.size)
        assert [row.taken for row in source_rows] == expected_taken and remaining == 0


def test_plan_depends_on_seed_but_not_on_partitioning(spark, set_limits):
    docs_df = make_df(spark, make_edge_case_corpus(), DOCUMENTS_SCHEMA)
    weights_df = make_df(spark, [("web", 1), ("books", 1)], WEIGHTS_SCHEMA)
    plan = collect_sorted_tuples(plan_mix(docs_df, weights_df))
    assert (
        collect_sorted_tuples(plan_mix(docs_df, weights_df, MixSettings(seed=1)))
        != plan
    )
    set_limits(taskRows=30, broadcastBytes=0)
    assert (
        collect_sorted_tuples(plan_mix(docs_df.repartition(5, "text"), weights_df))
        == plan
    )


def test_mix_word_counts_match_plan(spark):
    rows = make_edge_case_corpus()
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    weights_df = make_df(spark, [("web", 2), ("books", 1)], WEIGHTS_SCHEMA)
    mixed_rows = mix_documents(add_conflicting_columns(docs_df), weights_df).collect()
    words_by_doc = Counter()
    for row in mixed_rows:
        assert len(split_on_whitespace(row.text)) == row.n_words > 0
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, _, text in rows
        )
        words_by_doc[row.doc_id] += row.n_words
    assert words_by_doc == collect_by_key(
        plan_mix(docs_df, weights_df).filter("taken > 0").groupBy("doc_id").sum("taken")
    )
    assert len({row.shuffle_key for row in mixed_rows}) == len(mixed_rows)
    assert {row.epoch for row in mixed_rows if row.source == "books"} == {0, 1, 2}


def test_empty_corpus_returns_empty_mix(spark):
    docs_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    assert (
        mix_documents(docs_df, assign_round_robin_weights(docs_df, (1,))).count() == 0
    )
