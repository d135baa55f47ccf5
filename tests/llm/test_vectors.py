import math

import numpy as np
import pytest

from farpoint.llm.vectors import codes
from farpoint.llm.vectors.bands import Banding
from farpoint.llm.vectors.duplicates import CosineSettings, find_similar_vectors
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    add_conflicting_columns,
    collect_by_key,
    brute_force_components,
)


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )


def make_vectors_at_cosine(unit_vectors, cosines, rng):
    """Return a random unit vector at exactly the given cosine similarity to each input vector."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = codes.normalize_vectors(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize(
    ("settings", "limits"),
    [
        (CosineSettings(), {}),
        (CosineSettings(bucket_rows=40, block_rows=30), {}),
        (CosineSettings(bucket_rows=40, block_rows=30), {"broadcastBytes": 0}),
    ],
)
def test_neighbor_counts_and_clusters_match_brute_force(
    spark, set_limits, settings, limits
):
    set_limits(**limits)
    rng = np.random.default_rng(0)
    base_vectors = codes.normalize_vectors(rng.normal(size=(150, 48)))
    near_duplicates = make_vectors_at_cosine(
        base_vectors[:60], rng.uniform(0.94, 1, 60), rng
    )
    dense_cluster = make_vectors_at_cosine(
        base_vectors[[0] * 120], rng.uniform(0.93, 1, 120), rng
    )
    unit_vectors = np.vstack(
        [base_vectors, near_duplicates, dense_cluster, base_vectors[[0, 0, 0, 1, 149]]]
    )
    unit_vectors = unit_vectors[rng.permutation(len(unit_vectors))]
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    roots = brute_force_components(
        range(len(unit_vectors)), lambda a, b: is_similar[a, b]
    )

    vectors = (unit_vectors * rng.choice([0.5, 4], (len(unit_vectors), 1))).tolist()
    assert collect_by_key(
        find_similar_vectors(make_embeddings_df(spark, enumerate(vectors)), settings)
    ) == {
        key: (is_similar[key].sum() - 1, root, root == key)
        for key, root in roots.items()
    }


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    similar_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (22, [1, 1, 0]),
        (23, [-1, -1]),
        (None, [1, 1]),
    ]
    assert collect_sorted_tuples(
        find_similar_vectors(make_embeddings_df(spark, rows))
    ) == [
        *((key, 0, key, True) for key in range(12)),
        *((key, 2, 20, key == 20) for key, _ in similar_rows),
        *((key, 0, key, True) for key in (22, 23, None)),
    ]


def test_distinct_vectors_with_same_id_are_matched_independently(spark):
    rows = [
        (5, [1, 0]),
        (5, [0, 1]),
        (5, [1, 0, 0]),
        (3, [1, 0.1]),
        (7, [0.1, 1]),
        (8, [0.2, 1]),
    ]
    assert sorted(
        collect_sorted_tuples(find_similar_vectors(make_embeddings_df(spark, rows)))
    ) == [
        (3, 1, 3, True),
        (5, 0, 5, True),
        (5, 1, 3, False),
        (5, 2, 5, True),
        (7, 2, 5, False),
        (8, 2, 5, False),
    ]


def test_vector_with_extra_null_element_is_not_a_duplicate(spark):
    rows = [(1, [1, 2]), (2, [1, 2]), (3, [1, None, 2])]
    assert collect_by_key(find_similar_vectors(make_embeddings_df(spark, rows)))[3] == (
        0,
        3,
        True,
    )


def test_empty_input(spark):
    assert find_similar_vectors(make_embeddings_df(spark, [])).count() == 0


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    unit_vectors = codes.normalize_vectors(rng.normal(size=(2_000, 100)) ** 9)
    base_codes, query_codes = (
        codes.encode(rows, 0)
        for rows in (unit_vectors, make_vectors_at_cosine(unit_vectors, 0.95, rng))
    )
    errors = codes.estimate_cosines(base_codes, query_codes).diagonal() - 0.95
    z_scores = errors / codes.standard_errors(base_codes, query_codes, 0.95)
    assert abs(errors.mean()) < 0.002
    assert (
        0.7 < z_scores.std() < 1
        and np.abs(z_scores).max() < CosineSettings.code_deviations
    )


@pytest.mark.parametrize("share", [1e-2, 1e-6])
@pytest.mark.parametrize("offset", [0, 0.5], ids=["even", "one-sided"])
def test_banding_has_high_recall_at_threshold_and_low_collision_rate(share, offset):
    rng = np.random.default_rng(2)
    unit_vectors = codes.normalize_vectors(rng.normal(offset, size=(2_000, 64)))
    banding = Banding.fit(unit_vectors[:500], share, 0.95, CosineSettings.miss_rate)
    keys, neighbor_keys = (
        banding.keys(rows, 0)
        for rows in (unit_vectors, make_vectors_at_cosine(unit_vectors, 0.95, rng))
    )
    assert (keys == neighbor_keys).any(axis=1).mean() >= 0.99
    assert (keys[:500, None] == keys[500:1_000]).mean() < 2 * share
