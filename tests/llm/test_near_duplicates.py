import random

import numpy as np
import pyarrow as pa
import pytest

from farpoint.llm import near_duplicates, odd_sketch
from farpoint.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from farpoint.llm.odd_sketch import MinHashSettings
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    collect_by_key,
    generate_text,
    brute_force_components,
    split_on_whitespace,
    words,
)


def shingles(text):
    tokens = split_on_whitespace(text)
    return {b" ".join(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {
        b""
    }


def brute_force_clusters(texts, min_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_near_duplicate(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    roots = brute_force_components(shingle_sets, is_near_duplicate)
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
    return edited


@pytest.mark.parametrize(
    "settings",
    [MinHashSettings(85), MinHashSettings(80, block_shingles=800, block_documents=8)],
)
def test_clusters_match_brute_force_near_similarity_threshold(spark, settings):
    rng = random.Random(0)
    original = words(100, 1)
    passage = words(70, 2)
    edit_chain = [words(90, 3)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    variants = [apply_random_edits(original, rng.randint(0, 3), rng) for _ in range(90)]
    edited_variants = [apply_random_edits(variant, 1, rng) for variant in variants[:30]]
    overlapping = [passage + words(rng.randint(1, 30), seed) for seed in range(10, 50)]
    unrelated = [words(40, seed) for seed in range(50, 70)]
    word_lists = [*edit_chain, *variants, *edited_variants, *overlapping, *unrelated]
    texts = dict(
        zip(rng.sample(range(-500, 500), len(word_lists)), map(" ".join, word_lists))
    )

    expected = brute_force_clusters(texts, settings.min_percent)
    assert (
        collect_by_key(
            find_near_duplicates(make_documents_df(spark, texts.items()), settings)
        )
        == expected
    )
    assert 40 < sum(is_kept for *_, is_kept in expected.values()) < 150


def test_prunes_documents_sharing_only_boilerplate_from_hot_buckets(spark, monkeypatch):
    texts = {
        doc_id: f"{generate_text(200, -1)} {generate_text(45, doc_id)}"
        for doc_id in range(2, 400)
    }
    texts[1] = f"{texts[2]} more"
    original_spanning_links = near_duplicates.spanning_links
    bucket_row_counts = []

    def spy_spanning_links(members_df, *args):
        bucket_row_counts.append(members_df.count())
        return original_spanning_links(members_df, *args)

    monkeypatch.setattr(near_duplicates, "spanning_links", spy_spanning_links)
    settings = MinHashSettings(85, block_documents=8)
    actual = collect_by_key(
        find_near_duplicates(make_documents_df(spark, texts.items()), settings)
    )
    assert actual == brute_force_clusters(texts, 85) and not actual[2][-1]
    assert bucket_row_counts[0] < len(texts) / 4


def test_handles_threshold_ties_and_short_empty_and_very_long_texts(spark):
    numbered_words = [f"w{n}" for n in range(24)]
    long_doc_words = words(200_000, 0)
    texts = [
        numbered_words,
        numbered_words[:21],
        numbered_words[4:],
        long_doc_words,
        long_doc_words[:-9],
        ["a"] * 9,
        ["A"] * 5,
        ["a"],
    ]
    texts = [
        *map(" ".join, texts),
        "One\ttwo",
        " one\r\nTWO ",
        "É",
        "é",
        None,
        None,
        "",
        " \n",
    ]
    texts = dict(enumerate(texts))
    actual = collect_by_key(
        find_near_duplicates(
            make_documents_df(spark, texts.items()), MinHashSettings(85)
        )
    )
    assert actual == brute_force_clusters(texts, 85)
    assert [
        doc_id for doc_id, (*_, is_kept) in sorted(actual.items()) if not is_kept
    ] == [1, 4, 6, 9]


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    text_a = generate_text(30, 1)
    text_b = generate_text(30, 2)
    rows = [
        (3, text_a),
        (3, text_a),
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (4, text_b),
        (6, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        make_documents_df(spark, [rows[0], *rows[4:]])
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    settings, errors = MinHashSettings(85), []
    for seed in range(200):
        tokens = words(404, seed)
        pair = " ".join(tokens), " ".join(tokens[: 404 - seed * 60 // 200])
        samples = odd_sketch.minhash_samples(
            odd_sketch.shingle_sets(pa.array(pair), 5), 256
        )
        estimate = odd_sketch.estimate_similarity(
            *odd_sketch.odd_sketches(samples, 1_024), 256
        )
        shingles_a, shingles_b = map(shingles, pair)
        errors.append(
            estimate - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
        assert estimate > settings.least_estimate
    assert abs(np.mean(errors)) < 0.005 and np.std(errors) < 0.02


@pytest.mark.parametrize("percent", [50, 80, 85, 99])
def test_lsh_banding_bounds_false_negative_rate(percent):
    num_bands, rows_per_band = MinHashSettings(percent).banding
    assert (
        1 - (percent / 100) ** rows_per_band
    ) ** num_bands <= 1e-6 and num_bands * rows_per_band <= 256
