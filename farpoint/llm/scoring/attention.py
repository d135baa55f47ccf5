"""A small causal self-attention language model in NumPy (Vaswani et al., 2017).

A single attention layer with a residual connection predicts the class of the next subword (Goodman,
2001), then the subword itself with a hierarchical softmax over that class (Morin and Bengio, 2005).
This gives exact probabilities without a softmax over the full vocabulary. A ``fork`` is an internal
node of a class's binary tree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np

from farpoint.llm.batches import RaggedArray, concat_ranges
from farpoint.llm.learning import Weights, sum_outer_products, softmax
from farpoint.llm.scoring.sparse import (
    SparseGradient,
    RowOccurrences,
    scatter_add_small,
)
from farpoint.llm.scoring.trees import build_class_trees

# Weight tables with sparse gradients: each batch touches only some of their rows.
SPARSE_TABLES = ("embedding", "fork", "fork_bias")

_SMOOTHING = 0.1
_INFERENCE_BATCH_SIZE = 256
# Clip the log-odds at each tree node so that the odds do not overflow float32.
_MAX_LOG_ODDS = 80
# A sum of exponentials between this value and its reciprocal has not overflowed or lost precision.
_MAX_SAFE_EXP_SUM = 1e12


@dataclass(frozen=True)
class ModelConfig:
    """Model size hyperparameters.

    Attributes:
        context: Number of tokens per window.
        stride: Number of tokens scored at the end of each window, so that each has more than
            ``context - stride`` tokens of left context.
        width: Embedding dimension.
        embedded: Number of most frequent subwords that get a dedicated embedding; the rest share
            their class embedding. Defaults to all subwords.
        classes: Maximum number of subword classes.
    """

    context: int = 16
    stride: int = 12
    width: int = 16
    embedded: int | None = None
    classes: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError(
                f"the stride must be positive and at most the context: {self}"
            )


class ContextWindows(NamedTuple):
    """Concatenated token ``ids`` with padding around each text, and each window's start offset."""

    ids: np.ndarray
    starts: RaggedArray


@dataclass(frozen=True)
class AttentionModel:
    """Model weights, plus each token ID's input symbol, class and path from ``build_class_trees``.

    The lookup tables have one entry beyond the vocabulary, for the padding token.
    """

    shape: ModelConfig
    symbols: np.ndarray
    classes: np.ndarray
    paths: RaggedArray
    weights: Weights

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, forms: np.ndarray, config: ModelConfig, seed: int = 0
    ) -> AttentionModel:
        """Initialize an untrained model that predicts the smoothed unigram distribution of ``counts``.

        ``forms`` holds a small integer category for each token ID. Each class groups tokens with
        the same form and similar frequency.
        """
        probs = (counts + _SMOOTHING) / (counts + _SMOOTHING).sum()
        order = np.lexsort((-counts, forms))
        cumulative_probs = (np.cumsum(probs[order]) - probs[order])[np.argsort(order)]
        bins = (cumulative_probs * max(1, config.classes - int(forms.max()))).astype(
            int
        )
        classes = np.unique(bins + forms, return_inverse=True)[1]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        class_probs = np.bincount(classes, probs)
        num_embedded = len(counts) if config.embedded is None else config.embedded
        symbols = np.where(
            ranks < num_embedded, 1 + len(class_probs) + ranks, 1 + classes
        )
        paths, log_odds = build_class_trees(probs, classes)

        rng = np.random.default_rng(seed)
        width = config.width
        row_counts = {"embedding": symbols.max() + 1, "position": config.context}
        row_counts |= dict.fromkeys(("query", "key", "value"), width)
        weights = {
            name: rng.normal(0, 0.5 * width**-0.5, (n, width))
            for name, n in row_counts.items()
        }
        weights |= {
            "output": np.zeros((width, len(class_probs))),
            "bias": np.log(class_probs),
        }
        weights |= {"fork": np.zeros((len(log_odds), width)), "fork_bias": log_odds}
        return cls(
            config,
            np.append(symbols, 0),
            np.append(classes, 0),
            RaggedArray.of_lengths(paths.values, np.append(paths.lengths, 0)),
            {name: value.astype(np.float32) for name, value in weights.items()},
        )

    @property
    def filler(self) -> int:
        """The ID of the padding token placed before and after each text."""
        return len(self.symbols) - 1

    @cached_property
    def _path_spans(self) -> np.ndarray:
        return np.column_stack([self.paths.offsets[1:], self.paths.lengths]).astype(
            np.int32
        )

    def forks_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every ``2 * node + branch`` on the paths of ``ids``, and its token's index in ``ids``."""
        ends, lengths = self._path_spans.take(ids, axis=0).T
        token_indices = np.arange(len(ids)).repeat(lengths)
        path_indices = (ends - lengths.cumsum()).take(token_indices)
        path_indices += np.arange(len(path_indices))
        return self.paths.values.take(path_indices), token_indices

    def lay_out(self, texts: RaggedArray) -> ContextWindows:
        """Build overlapping windows that score each token of each text exactly once."""
        stride = self.shape.stride
        left_padding = self.shape.context - self.shape.stride + 1
        window_counts = -(-texts.lengths // stride)
        padded_lengths = left_padding + stride * window_counts
        offsets = np.cumsum(padded_lengths) - padded_lengths
        ids = np.full(padded_lengths.sum(), self.filler)
        ids[concat_ranges(offsets + left_padding, texts.lengths)] = texts.values
        starts = offsets.repeat(window_counts) + stride * concat_ranges(
            0 * window_counts, window_counts
        )
        return ContextWindows(ids, RaggedArray.of_lengths(starts, window_counts))

    def cut(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row per start offset, holding the window's token IDs plus the next token's."""
        return ids[starts[:, None] + np.arange(self.shape.context + 1)]

    def log10_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the log10 probability of each tokenized text."""
        ids, starts = self.lay_out(texts)
        window_log_probs = np.empty(len(starts.values))
        for batch_start in range(0, len(window_log_probs), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = self.cut(ids, starts.values[batch])
            window_log_probs[batch] = _ForwardPass(
                self, self.weights, windows
            ).log_probabilities()
        return np.bincount(
            starts.owners, window_log_probs, len(texts.lengths)
        ) / np.log(10)

    def gradients(
        self, weights: Weights, windows: np.ndarray
    ) -> dict[str, SparseGradient]:
        """Return the negative log-likelihood gradients at ``weights`` for windows from ``cut``."""
        return _ForwardPass(self, weights, windows).gradients()


class _ForwardPass:
    """A forward pass over a batch of windows.

    The key projection is applied to the queries and the value projection after attention. This is
    equivalent to the usual order but only projects the scored positions. Both softmaxes run along
    axis 0, where NumPy reduces fastest. The computation is CPU-cache-bound, so arrays are updated in
    place and each output layer completes its forward and backward passes before the next starts.
    """

    def __init__(
        self, model: AttentionModel, weights: Weights, windows: np.ndarray
    ) -> None:
        self.model = model
        self.weights = weights
        stride = model.shape.stride
        self.targets = windows[:, -stride:].ravel()
        self.unscored = (self.targets == model.filler).nonzero()[0]
        self.symbols = model.symbols.take(windows[:, :-1])
        self.inputs = weights["embedding"].take(self.symbols, axis=0)
        self.inputs += weights["position"]
        self.asking = self.inputs[:, -stride:].copy()
        self.both_maps = weights["query"] @ weights["key"].T
        self.attention = self._attend()
        self.attended = self.attention.transpose(1, 2, 0) @ self.inputs
        states = _project(self.attended, weights["value"])
        states += self.asking
        self.states = states.reshape(len(self.targets), -1)

    def log_probabilities(self) -> np.ndarray:
        """Return the total natural log probability of the scored tokens in each window."""
        num_windows = len(self.inputs)
        del self.inputs, self.asking, self.attention, self.attended
        log_probs = self._class_logs() + self._fork_logs()
        log_probs[self.unscored] = 0
        return log_probs.reshape(num_windows, -1).sum(axis=1)

    def gradients(self) -> dict[str, SparseGradient]:
        """Backpropagate the negative sum of ``log_probabilities``."""
        grads = {}
        grad_states = self._back_from_classes(grads)
        grad_states += self._back_from_forks(grads)
        self._back_through_attention(grad_states.reshape(self.asking.shape), grads)
        return grads

    def _attend(self) -> np.ndarray:
        scores = self._meetings(self.asking, self.both_maps)
        scores += _causal_mask(*scores.shape)
        # Attention logits keep growing during training, so unlike class logits, always subtract the max.
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= 1 / scores.sum(axis=0)
        return scores

    def _class_scores(self) -> np.ndarray:
        inputs = np.empty(
            (self.states.shape[1] + 1, len(self.states)), self.states.dtype
        )
        inputs[:-1], inputs[-1] = self.states.T, 1
        layer_params = self.weights["output"].T, self.weights["bias"][:, None]
        return np.concatenate(layer_params, axis=1) @ inputs

    def _class_odds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unnormalized (class, token) probabilities, per-token sums and flat target indices."""
        num_tokens = len(self.targets)
        target_indices = self.model.classes.take(self.targets) * num_tokens + np.arange(
            num_tokens
        )
        return *_unnormalized_softmax(self._class_scores), target_indices

    def _class_logs(self) -> np.ndarray:
        exp_scores, normalizers, target_indices = self._class_odds()
        return np.log(
            np.maximum(
                exp_scores.take(target_indices) / normalizers, np.finfo(np.float32).tiny
            )
        )

    def _back_from_classes(self, grads: dict[str, SparseGradient]) -> np.ndarray:
        grad_scores, normalizers, target_indices = self._class_odds()
        grad_scores.reshape(-1)[target_indices] -= normalizers
        normalizers[self.unscored] = np.inf
        grad_scores *= 1 / normalizers
        grads["output"] = SparseGradient.whole((grad_scores @ self.states).T)
        grads["bias"] = SparseGradient.whole(
            grad_scores @ np.ones(len(normalizers), normalizers.dtype)
        )
        return grad_scores.T @ self.weights["output"].T

    def _choices(self) -> _PathDecisions:
        path_codes, token_indices = self.model.forks_of(self.targets)
        nodes = (path_codes >> 1).astype(np.intp)
        signs = (1 - 2 * (path_codes & 1)).astype(self.states.dtype)
        weights = self.weights["fork"].take(nodes, axis=0)
        states = self.states.take(token_indices, axis=0)
        odds = np.einsum("ij,ij->i", weights, states)
        odds += self.weights["fork_bias"].take(nodes)
        odds *= signs
        np.exp(np.minimum(odds, _MAX_LOG_ODDS, out=odds), out=odds)
        return _PathDecisions(nodes, token_indices, signs, weights, states, odds)

    def _fork_logs(self) -> np.ndarray:
        decisions = self._choices()
        return -np.bincount(
            decisions.tokens, np.log(1 + decisions.odds_against), len(self.targets)
        )

    def _back_from_forks(self, grads: dict[str, SparseGradient]) -> np.ndarray:
        nodes, token_indices, grad_logits, weights, states, odds_against = (
            self._choices()
        )
        grad_logits *= odds_against / (1 + odds_against)
        occurrences = RowOccurrences(nodes, len(self.weights["fork"]))
        expanded_grad = grad_logits.repeat(states.shape[1]).reshape(states.shape)
        states *= expanded_grad
        weights *= expanded_grad
        del expanded_grad
        grad_states = scatter_add_small(token_indices, weights, len(self.states))
        grads["fork"], grads["fork_bias"] = occurrences.summed(
            states
        ), occurrences.summed(grad_logits)
        return grad_states

    def _back_through_attention(
        self, grad_states: np.ndarray, grads: dict[str, SparseGradient]
    ) -> None:
        weights, attention = self.weights, self.attention
        grads["value"] = SparseGradient.whole(
            sum_outer_products(self.attended, grad_states)
        )
        del self.attended, self.states
        value_weights_t = weights["value"].T.copy()
        grad_inputs = attention.swapaxes(0, 1) @ _project(grad_states, value_weights_t)
        grad_scores = self._meetings(grad_states, value_weights_t)
        grad_scores -= np.einsum("ijk,ijk->jk", attention, grad_scores)
        grad_scores *= attention
        grad_inputs += grad_scores.swapaxes(0, 1) @ _project(
            self.asking, self.both_maps
        )
        grad_queries = grad_scores.transpose(1, 2, 0) @ self.inputs
        grad_query_key = sum_outer_products(self.asking, grad_queries)
        grad_states += _project(grad_queries, self.both_maps.T.copy())
        grad_inputs[:, -grad_states.shape[1] :] += grad_states

        embedding_table = weights["embedding"]
        grads["query"] = SparseGradient.whole(grad_query_key @ weights["key"])
        grads["key"] = SparseGradient.whole(grad_query_key.T @ weights["query"])
        grads["position"] = SparseGradient.whole(grad_inputs.sum(axis=0))
        occurrences = RowOccurrences(self.symbols.ravel(), len(embedding_table))
        grads["embedding"] = occurrences.summed(
            grad_inputs.reshape(-1, embedding_table.shape[1])
        )

    def _meetings(self, queries: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute ``query @ matrix @ input``, indexed by (input position, window, query position)."""
        num_windows, stride, width = queries.shape
        projected = (matrix.T @ queries.reshape(-1, width).T).reshape(
            width, num_windows, stride
        )
        products = np.empty((self.inputs.shape[1], num_windows, stride), queries.dtype)
        np.matmul(self.inputs, projected.swapaxes(0, 1), out=products.swapaxes(0, 1))
        return products


class _PathDecisions(NamedTuple):
    """For each node on a token's path: the branch sign, both vectors and the odds against the branch."""

    forks: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    states: np.ndarray
    odds_against: np.ndarray


@lru_cache(maxsize=4)
def _causal_mask(context: int, windows: int, stride: int) -> np.ndarray:
    """Return the additive attention mask that stops a position from attending to later ones."""
    is_future = np.arange(context)[:, None, None] > np.arange(context - stride, context)
    return np.where(is_future, -np.inf, 0).astype(np.float32).repeat(windows, axis=1)


def _unnormalized_softmax(
    compute_scores: Callable[[], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return values proportional to ``exp(compute_scores())`` along axis 0, and their sums.

    Scores are recomputed with a max-shifted softmax only if a sum falls outside the safe range.
    """
    exp_scores = compute_scores()
    with np.errstate(over="ignore"):
        normalizers = np.exp(exp_scores, out=exp_scores).sum(axis=0)
    if (
        normalizers.min() < 1 / _MAX_SAFE_EXP_SUM
        or normalizers.max() > _MAX_SAFE_EXP_SUM
    ):
        return softmax(compute_scores(), axis=0), np.ones_like(normalizers)
    return exp_scores, normalizers


def _project(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``vectors @ matrix`` as a single matrix multiplication instead of one per window."""
    return (vectors.reshape(-1, len(matrix)) @ matrix).reshape(vectors.shape)
