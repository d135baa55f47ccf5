import random
import re
from itertools import combinations

import pytest

from farpoint.llm.decontamination import (
    SeedSettings,
    contamination_report,
    drop_contaminated,
    find_overlaps,
    find_empty_items,
)
from farpoint.sources.scratch import materialize
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    add_conflicting_columns,
    make_documents_df,
    collect_by_key,
    generate_text,
    words,
)

ITEM_WORDS = [f"item{n}" for n in range(13)]


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, "item_id long, text string"))


def brute_force_matches(text, item):
    """Yield ``(start, end, match count)`` per alignment where at least 11 of 13 words match."""
    text, item = (re.findall(r"[^\W_]+", value.lower()) for value in (text, item))
    for offset in range(-len(item), len(text)):
        overlap = range(max(0, offset), min(len(text), offset + len(item)))
        windows = (overlap[start : start + 13] for start in range(len(overlap) - 12))
        window_matches = [
            [pos for pos in window if text[pos] == item[pos - offset]]
            for window in windows
        ]
        if matched := {
            pos for window in window_matches if len(window) >= 11 for pos in window
        }:
            yield min(matched), max(matched) + 1, len(matched)


@pytest.mark.parametrize("settings", [SeedSettings(), SeedSettings(shard_bytes=500)])
def test_overlaps_match_brute_force(spark, settings):
    rng, items, texts = (
        random.Random(0),
        {n: words(20 + 4 * n, n) for n in range(6)},
        {},
    )
    for key in range(80):
        excerpt = rng.choice(items)[rng.randrange(8) :][: rng.randint(10, 40)]
        excerpt = [word if rng.random() > 0.15 else "changed" for word in excerpt]
        texts[key] = (
            f"{generate_text(key % 9, -key)} {', '.join(excerpt).upper()}. {generate_text(key % 4, 99)}"
        )
    items = {key: " ".join(item) for key, item in items.items()}

    overlaps_df = find_overlaps(
        make_documents_df(spark, texts.items()),
        make_benchmark_df(spark, items.items()),
        settings,
    )
    expected = [
        (k, n, *o)
        for k in texts
        for n in items
        for o in brute_force_matches(texts[k], items[n])
    ]
    assert collect_sorted_tuples(overlaps_df.drop("text_hash", "item_words")) == sorted(
        expected
    )
    assert 30 < len(expected) < 75


def test_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if n in positions else word for n, word in enumerate(ITEM_WORDS))
        for positions in substitutions
    ]
    report_df = contamination_report(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, " ".join(ITEM_WORDS))]),
    )
    assert collect_by_key(report_df, "contaminated") == {
        key: len(positions) == 2 for key, positions in enumerate(substitutions)
    }


@pytest.mark.parametrize("settings", [SeedSettings(), SeedSettings(shard_bytes=500)])
def test_substitution_tolerance_scales_with_item_length(spark, settings):
    items = {size: [f"item{size}word{n}" for n in range(size)] for size in range(1, 13)}
    cases = [
        (size, positions)
        for size in items
        for k in range(3)
        for positions in combinations(range(size), k)
    ]
    # Synthetic quotes with deliberately corrupted words.
    texts = [
        ["x" if n in positions else word for n, word in enumerate(items[size])]
        for size, positions in cases
    ]
    overlaps_df = find_overlaps(
        make_documents_df(
            spark, [(key, f"before {' '.join(text)}") for key, text in enumerate(texts)]
        ),
        make_benchmark_df(
            spark, [(size, " ".join(item)) for size, item in items.items()]
        ),
        settings,
    )
    assert collect_sorted_tuples(
        overlaps_df.select("doc_id", "item_id", "matched")
    ) == [
        (key, n, n - len(positions))
        for key, (n, positions) in enumerate(cases)
        if len(positions) <= (n >= 7)
    ]


def test_edge_case_documents_and_items(spark):
    quote = " ".join(ITEM_WORDS)
    short_item = "one two three four five six seven eight"
    items = [
        (9, quote),
        (8, quote),
        (8, quote),
        (7, f"{quote}!"),
        (6, None),
        (5, ""),
        (4, "yes no"),
    ]
    items = make_benchmark_df(spark, [*items, (None, short_item)])
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes no"),
        (4, short_item.replace("one two", "1 2")),
    ]
    clean_rows += [(None, "fine")]
    contaminated_rows = [
        (5, f"{generate_text(200_000, 0)} {quote}"),
        (6, short_item),
        (6, short_item),
        (None, quote),
        (3, quote),
    ]
    contaminated_rows += [(7, short_item.replace("one", "1"))]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows)

    assert collect_sorted_tuples(
        drop_contaminated(docs_df, items)
    ) == collect_sorted_tuples(make_documents_df(spark, clean_rows))
    report_df = contamination_report(docs_df, items)
    assert collect_sorted_tuples(report_df.filter("doc_id in (1, 3, 5, 6)")) == [
        (1, False, 0, 0, None, 0),
        (3, False, 0, 0, None, 1),
        (3, True, 2, 13, 7, 0),
        (5, True, 2, 13, 7, 0),
        *[(6, True, 1, 8, None, 0)] * 2,
    ]
    assert (
        drop_contaminated(docs_df, items, SeedSettings(telling_words=1)).count()
        == len(clean_rows) - 1
    )
    assert collect_sorted_tuples(find_empty_items(items)) == [(5,), (6,)]


@pytest.mark.parametrize("settings", [SeedSettings(), SeedSettings(shard_bytes=0)])
def test_matches_six_word_item_and_scripts_without_spaces(spark, settings):
    # Synthetic benchmark questions.
    chinese = "一列火车从甲站开往乙站，每小时行驶八十公里，三小时后还剩多少公里？"
    items = {1: "Which planet has the shortest day?", 2: chinese}
    items |= {3: "แมวสามตัวมีกี่ขา", 4: "𠮷野家は何店"}
    texts = {key: f"答：{item}好" for key, item in items.items()}
    texts |= {
        5: chinese.replace("，", ", ").replace("八", "九")[4:24],
        6: "一列火车每天从北京开往上海。",
    }
    docs_df = make_documents_df(spark, texts.items())
    benchmark_df = make_benchmark_df(spark, items.items())
    actual = collect_by_key(
        contamination_report(docs_df, benchmark_df, settings),
        "item_id",
        "matched_words",
    )
    assert actual == {
        1: (1, 6),
        2: (2, 30),
        3: (3, 16),
        4: (4, 6),
        5: (2, 15),
        6: (None, 0),
    }


def test_common_prefix_does_not_inflate_materialized_or_shuffled_rows(
    spark, monkeypatch
):
    prefix, materialized = generate_text(8, 0), []
    docs_df = make_documents_df(
        spark, [(key, f"{prefix} {generate_text(500, key)}") for key in range(1, 201)]
    )
    benchmark_df = make_benchmark_df(
        spark, [(key, f"{prefix} {generate_text(20, key, 'de')}") for key in range(500)]
    )

    def materialize_spy(df, name):
        materialized.append((df.columns, (result_df := materialize(df, name)).count()))
        return result_df

    monkeypatch.setattr("farpoint.llm.decontamination.materialize", materialize_spy)
    assert (
        find_overlaps(docs_df, benchmark_df, SeedSettings(shard_bytes=0)).count() == 0
    )
    assert [row_count for columns, row_count in materialized if "text" in columns] == [
        500
    ]
    assert (
        sum(row_count for columns, row_count in materialized if "doc_id" in columns)
        < 5 * 200
    )


def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    quote = " ".join(ITEM_WORDS)
    sharded_settings = SeedSettings(shard_bytes=0)
    benchmark_df = make_benchmark_df(
        spark,
        [(1, quote), (None, f"{quote} more"), (3, None), (4, generate_text(30, 0))],
    )
    rows = [
        *((key, f"{key} {quote}") for key in range(200)),
        (7, None),
        *[(None, quote)] * 2,
    ]
    docs_df = make_documents_df(spark, [*rows, (8, generate_text(30, 0)), (9, "")])
    expected = collect_sorted_tuples(find_overlaps(docs_df, benchmark_df))
    original_to_arrow = type(docs_df).toArrow

    def guarded_to_arrow(df):
        assert "text" not in df.columns
        return original_to_arrow(df)

    monkeypatch.setattr(type(docs_df), "toArrow", guarded_to_arrow)
    assert (
        collect_sorted_tuples(
            find_overlaps(docs_df, benchmark_df, SeedSettings(shard_bytes=100))
        )
        == expected
    )
    assert len(expected) > 400
    assert (
        find_overlaps(
            docs_df, make_benchmark_df(spark, [(1, "yes no")]), sharded_settings
        ).count()
        == 0
    )


def test_empty_inputs(spark):
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    docs_df = make_documents_df(spark, [(1, generate_text(30, 0))])
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 1


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask hits"):
        SeedSettings(masks=("#######",))
    with pytest.raises(ValueError, match="no mask hits 7 words"):
        SeedSettings(short_masks=("####",))
