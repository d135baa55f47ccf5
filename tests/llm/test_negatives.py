import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.llm.batches import RaggedArray
from farpoint.llm.vectors.bit_planes import SubsetSums, reshape_by_group, pack_planes
from farpoint.llm.vectors.negatives import MiningSettings, mine_hard_negatives
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def dot_product(a, b):
    return sum(x * y for x, y in zip(a, b))


def expected_triples(
    rows, is_anchor, num_positives=5, num_negatives=5, score_band=(80, 100)
):
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    }
    triples = []
    for anchor_id in filter(is_anchor, quantized):
        anchor_vector, anchor_label = quantized[anchor_id]
        ranked = sorted(
            (-dot_product(anchor_vector, v), vec_id, label)
            for vec_id, (v, label) in quantized.items()
        )
        positives = [
            (vec_id, -s)
            for s, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -s) for s, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[:num_positives]:
            hard_negatives = [
                (vec_id, s)
                for vec_id, s in negatives
                if score_band[0] * positive_score
                <= 100 * s
                <= score_band[1] * positive_score
            ]
            top_negatives = enumerate(hard_negatives[:num_negatives], 1)
            triples += [
                (anchor_id, positive_id, rank, vec_id, positive_score, s)
                for rank, (vec_id, s) in top_negatives
            ]
    return sorted(triples)


def make_edge_case_vectors(count):
    """Generate labeled vectors followed by edge-case rows.

    Components are coarsely quantized to force score ties. A third of the generated vectors are
    duplicates, and half share a single label.
    """
    rng = random.Random(5)
    rows = [
        (i - 20, [rng.randint(-4, 4) / 7 for _ in range(11)], i % 2 * rng.randint(1, 6))
        for i in range(count)
    ]
    rows = [
        (vec_id, rows[1][1] if vec_id % 3 == 0 else vector, label)
        for vec_id, vector, label in rows
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 11,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e300],
        [0.5] * 300,
        [-3e3],
    ]
    rows += [(100_000 + 10 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rare_label_rows = [
        (200_000, [1.0], 77),
        (200_010, [1.0], 78),
        (200_011, [-1.0], 78),
    ]
    return [
        *rows,
        *rows[:30],
        *rare_label_rows,
        (None, [1.0], 1),
        (300_000, [1.0], None),
    ]


@pytest.mark.parametrize("magnitude", [1, 150, 5_000, 2**28])
def test_subset_sum_lookups_return_exact_dot_products(magnitude):
    rng = random.Random(magnitude)
    vectors = [
        [rng.randint(-magnitude, magnitude) for _ in range(n % 27)] for n in range(60)
    ]
    vectors += [[magnitude] * 26, [-magnitude] * 26]
    ragged = RaggedArray.of_lengths(
        np.array(sum(vectors, []), np.int64), list(map(len, vectors))
    )
    num_planes = 1 + magnitude.bit_length()
    scores = SubsetSums(ragged).scores(
        reshape_by_group(pack_planes(ragged, num_planes), num_planes)
    )
    assert scores.tolist() == [[dot_product(a, b) for a in vectors] for b in vectors]


@pytest.mark.parametrize("block_bytes", [2**24, 3_000])
def test_edge_case_vectors_match_brute_force_across_block_sizes(spark, block_bytes):
    rows = make_edge_case_vectors(500)
    vectors_df = add_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    settings = MiningSettings(block_bytes=block_bytes)
    triples = collect_sorted_tuples(
        mine_hard_negatives(vectors_df, F.col("vec_id") % 10 == 0, settings)
    )
    assert (
        triples == expected_triples(rows, lambda vec_id: vec_id % 10 == 0)
        and len(triples) > 500
    )


def test_custom_counts_and_score_band_across_multiple_chunks(spark):
    rows = make_edge_case_vectors(20_000)
    settings = MiningSettings(2, 7, 33, 95)
    triples_df = mine_hard_negatives(
        make_df(spark, rows, VECTORS_SCHEMA), F.col("vec_id") % 997 == 0, settings
    )
    assert collect_sorted_tuples(triples_df) == expected_triples(
        rows, lambda vec_id: vec_id % 997 == 0, 2, 7, (33, 95)
    )


def test_returns_no_rows_for_empty_input_or_no_anchors(spark):
    assert (
        mine_hard_negatives(make_df(spark, [], VECTORS_SCHEMA), F.lit(True)).count()
        == 0
    )
    assert (
        mine_hard_negatives(
            make_df(spark, make_edge_case_vectors(9), VECTORS_SCHEMA), F.lit(False)
        ).count()
        == 0
    )
