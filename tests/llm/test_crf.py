from itertools import product

import numpy as np
import pytest

from farpoint.llm import crf
from farpoint.llm.batches import RaggedArray

RNG = np.random.default_rng(0)
EMISSIONS = RaggedArray.of_lengths(RNG.normal(size=(10, 3)), [4, 0, 1, 5])
TRANSITIONS = RNG.normal(size=(3, 3))


def path_scores(emissions, transitions):
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


def negative_log_likelihood(emissions, transitions, labels):
    loss = 0
    for row in np.flatnonzero(emissions.lengths):
        scores_by_path = path_scores(emissions.row(row), transitions)
        gold_path = tuple(RaggedArray(labels, emissions.offsets).row(row))
        loss += (
            np.logaddexp.reduce(list(scores_by_path.values()))
            - scores_by_path[gold_path]
        )
    return loss


def directional_derivative(loss, weights, direction, step=1e-5):
    return (loss(weights + step * direction) - loss(weights - step * direction)) / (
        2 * step
    )


def test_viterbi_matches_brute_force():
    scores_per_row = (path_scores(EMISSIONS.row(row), TRANSITIONS) for row in (0, 2, 3))
    expected = [
        label for scores in scores_per_row for label in max(scores, key=scores.get)
    ]
    assert crf.viterbi(EMISSIONS, TRANSITIONS).tolist() == expected


def test_viterbi_breaks_ties_by_lowest_label():
    uniform_emissions = RaggedArray.of_lengths(np.zeros((3, 2)), [3])
    assert crf.viterbi(uniform_emissions, np.zeros((2, 2))).tolist() == [0] * 3


def test_gradients_match_finite_differences():
    labels = RNG.integers(0, 3, 10)
    emission_grad, transition_grad = crf.loss_gradients(EMISSIONS, TRANSITIONS, labels)
    emission_direction = RNG.normal(size=(10, 3))
    transition_direction = RNG.normal(size=(3, 3))

    def compute_loss(step):
        perturbed = RaggedArray(
            EMISSIONS.values + step * emission_direction, EMISSIONS.offsets
        )
        return negative_log_likelihood(
            perturbed, TRANSITIONS + step * transition_direction, labels
        )

    expected = (emission_grad * emission_direction).sum() + (
        transition_grad * transition_direction
    ).sum()
    assert directional_derivative(compute_loss, 0, 1) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("places", "pieces", "stickiness"), [(1, 9, 0), (30, 1, 0), (7, 60, 9)]
)
def test_chunked_viterbi_matches_full_sequence_viterbi(places, pieces, stickiness):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        transitions = rng.normal(size=(4, 4)) + stickiness * np.eye(4)
        emissions = rng.normal(size=(places, 4, pieces))
        full_sequence = RaggedArray.of_lengths(
            emissions.transpose(2, 0, 1).reshape(-1, 4), [places * pieces]
        )
        expected = crf.viterbi(full_sequence, transitions)
        assert crf.viterbi_chunked(emissions, transitions).tolist() == expected.tolist()
