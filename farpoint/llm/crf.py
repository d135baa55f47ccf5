"""A linear-chain conditional random field, vectorized across sequences (Lafferty et al., 2001).

``emissions`` has one row of label scores for each position of each sequence, and
``transitions[a, b]`` is the score for a transition from label ``a`` to label ``b``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from farpoint.llm.batches import RaggedArray
from farpoint.llm.learning import softmax


def viterbi(emissions: RaggedArray, transitions: np.ndarray) -> np.ndarray:
    """Return the best label path of each sequence, concatenated. Ties go to the lower label."""
    best_scores = emissions.values.astype(np.float64)
    backpointers = np.zeros(best_scores.shape, np.int8)
    for indices in _steps(emissions):
        path_scores = best_scores[indices - 1][:, :, None] + transitions
        backpointers[indices] = path_scores.argmax(axis=1)
        best_scores[indices] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for indices in _steps(emissions, backwards=True):
        labels[indices - 1] = backpointers[indices, labels[indices]]
    return labels


def viterbi_chunked(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Run ``viterbi`` on one long sequence, with ``scores`` indexed by position, label and chunk.

    All chunks are first decoded independently in parallel. Each is then recomputed from its
    neighbour's actual boundary values until it converges with its earlier result, which usually
    takes only a few steps (Maleki, Musuvathi and Mytkowicz, 2014).
    """
    best_scores = np.empty_like(scores)
    labels = np.empty(scores[:, 0].shape, np.int8)

    def forward_step(
        position: int, chunks: np.ndarray | slice, prev_scores: np.ndarray
    ) -> np.ndarray:
        new_scores = (prev_scores[:, None] + transitions[..., None]).max(
            axis=0
        ) + scores[position][:, chunks]
        return new_scores - new_scores.max(axis=0)

    def backward_step(
        position: int, chunks: np.ndarray | slice, next_labels: np.ndarray
    ) -> np.ndarray:
        prefix_scores = best_scores[::-1, :, ::-1][position][:, chunks].T
        return (prefix_scores + transitions.T.take(next_labels, axis=0)).argmax(axis=1)

    _fill_until_converged(best_scores, scores[0] - scores[0].max(axis=0), forward_step)
    _fill_until_converged(
        labels[::-1, ::-1], best_scores[-1].argmax(axis=0)[::-1], backward_step
    )
    return labels.T.ravel()


def loss_gradients(
    emissions: RaggedArray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission and transition gradients of the negative log-likelihood of ``labels``."""
    emission_probs = softmax(emissions.values.astype(np.float64))
    exp_transitions = np.exp(transitions, dtype=float)
    forward = emission_probs.copy()
    backward = np.ones_like(emission_probs)
    for indices in _steps(emissions):
        forward[indices] = _normalize_rows(
            forward[indices - 1] @ exp_transitions * emission_probs[indices]
        )
    for indices in _steps(emissions, backwards=True):
        backward[indices - 1] = _normalize_rows(
            (backward[indices] * emission_probs[indices]) @ exp_transitions.T
        )

    next_indices = np.flatnonzero(np.diff(emissions.owners) == 0) + 1
    left = forward[next_indices - 1]
    right = backward[next_indices] * emission_probs[next_indices]
    transition_grads = (
        (left / (left @ exp_transitions * right).sum(1, keepdims=True)).T
        @ right
        * exp_transitions
    )
    np.subtract.at(
        transition_grads, (labels[next_indices - 1], labels[next_indices]), 1
    )
    emission_grads = _normalize_rows(forward * backward)
    emission_grads[np.arange(len(labels)), labels] -= 1
    return emission_grads, transition_grads


def _fill_until_converged(
    table: np.ndarray, initial_guess: np.ndarray, step_fn: Callable[..., np.ndarray]
) -> None:
    """Fill a table indexed by position and chunk in place, using the recurrence ``step_fn``.

    Each chunk starts from its ``initial_guess``, which only has to be correct for the first chunk.
    """
    table[0] = initial_guess
    for position in range(1, len(table)):
        table[position] = step_fn(position, slice(None), table[position - 1])
    chunks = np.arange(1, table.shape[-1])
    while len(chunks):
        for position in range(len(table)):
            new_values = step_fn(
                position, chunks, table[position - 1][..., chunks - (position == 0)]
            )
            changed = np.atleast_2d(new_values != table[position][..., chunks]).any(
                axis=0
            )
            table[position][..., chunks], chunks = new_values, chunks[changed]
            if not len(chunks):
                return
        chunks = chunks[chunks + 1 < table.shape[-1]] + 1


def _steps(sequences: RaggedArray, backwards: bool = False) -> Iterator[np.ndarray]:
    """Yield the flat indices of each time step after the first, for all sequences that reach it."""
    order = np.argsort(sequences.lengths)
    starts = sequences.offsets[order]
    lengths = sequences.lengths[order]
    steps = range(1, lengths.max(initial=0))
    for step in reversed(steps) if backwards else steps:
        yield starts[lengths.searchsorted(step, "right") :] + step


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
