"""A character-level bidirectional LSTM with CRF transitions (Huang, Xu and Yu, 2015), in NumPy.

Array axes are (time, direction, unit, window). The backward direction receives reversed input, so
a single loop runs both directions. Gates and cell states use the activation ``x / sqrt(1 + x**2)``,
which costs a fifth as much as ``tanh`` and makes it affordable to process every character.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from farpoint.llm import crf
from farpoint.llm.batches import RaggedArray
from farpoint.llm.learning import Weights, fit, scatter_add
from farpoint.llm.pii.examples import Example
from farpoint.llm.pii.formats import KINDS, Span

# Characters with a dedicated symbol ID. The rest are classified as space, letter or other.
_LITERAL_CHARS = string.digits + string.punctuation
_SPACE, _LETTER, _OTHER = range(3)
# An ASCII letter is encoded as a case-insensitive hash of itself and the two preceding characters.
_FIRST_TRIGRAM = 3 + len(_LITERAL_CHARS)
_TRIGRAMS = 4_093
_NUM_SYMBOLS = _FIRST_TRIGRAM + _TRIGRAMS
# Each embedding is a shared family embedding (e.g. all letters) plus a small per-symbol offset.
_SYMBOL_FAMILIES = np.array(
    [0, 1, 2, 3, *[4] * 9, *range(13, _FIRST_TRIGRAM), *[_LETTER] * _TRIGRAMS]
)
_OWN_SHARE, _OWN_DECAY = 0.5, 0.02
# BIO labels: 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2 continues it.
_NUM_LABELS = 1 + 2 * len(KINDS)
_INVALID_TRANSITION_SCORE = -1e4
_EMBEDDING_DIM = 8
_TRAINING_WINDOWS, _TRAINING_CHARS = 24, 80
_INFERENCE_BATCH_SIZE = 400


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM-CRF. Windows start every ``stride`` characters and overlap by ``2 * margin``."""

    weights: Weights
    stride: int = 160
    margin: int = 40

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, regardless of its length.

        Each window scores the characters between its margins, which only provide context. Windows
        are decoded in parallel and merged into the best label sequence for the full text, so a span
        can cross any number of window boundaries. A window never contains more than one text.
        """
        if not texts:
            return []
        lengths = np.array([len(text) for text in texts])
        padded_lengths = -(-(lengths + self.margin) // self.stride) * self.stride
        offsets = np.cumsum(padded_lengths) - padded_lengths
        padded_text = "".join(
            text.ljust(size) for text, size in zip(texts, padded_lengths)
        )
        scores = self._scores(
            _encode_text(f"{' ' * self.margin}{padded_text}{' ' * self.margin}")
        )

        # Force padding to the outside label, which also keeps the texts' label sequences independent.
        text_ends = (offsets + lengths).repeat(padded_lengths // self.stride)
        is_padding = np.arange(self.stride)[
            :, None
        ] >= text_ends - self.stride * np.arange(len(text_ends))
        scores[:, 1:] += (is_padding * np.float32(_INVALID_TRANSITION_SCORE))[:, None]
        scores[0, 2::2, :1] += _INVALID_TRANSITION_SCORE
        labels = crf.viterbi_chunked(scores, self.weights["transitions"])

        spans = [[] for _ in texts]
        tagged_positions = np.flatnonzero(labels)
        begin_indices = np.flatnonzero(labels[tagged_positions] % 2)
        for start, length in zip(
            tagged_positions[begin_indices],
            np.diff(begin_indices, append=len(tagged_positions)).tolist(),
        ):
            row = offsets.searchsorted(start, "right") - 1
            local_start = int(start - offsets[row])
            word_start = _extend_to_word_start(
                texts[row], local_start, spans[row][-1].end if spans[row] else 0
            )
            spans[row].append(
                Span(KINDS[labels[start] // 2], word_start, local_start + length)
            )
        return spans

    def _scores(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores by (position, label, window), keeping only the current state."""
        weights = self.weights
        stride = self.stride
        margin = self.margin
        starts = np.arange(0, len(symbols) - 2 * margin, stride)
        steps = np.arange(stride + margin)
        embedding = np.ascontiguousarray(_build_embedding_table(weights).T)
        batch_scores = []
        for batch_starts in np.array_split(
            starts, -(-len(starts) // _INFERENCE_BATCH_SIZE)
        ):
            batch_scores.append(
                scores := np.tile(
                    weights["bias"][:, None], (stride, 1, len(batch_starts))
                )
            )
            for direction, positions in enumerate(
                [steps, stride + 2 * margin - 1 - steps]
            ):
                input_ids = symbols.take(batch_starts + positions[:, None]).astype(
                    np.intp
                )
                cell = _LSTMCell(weights["gates"][direction], len(batch_starts))
                output_weights = weights["output"][direction]
                for step, position in enumerate((positions - margin).tolist()):
                    embedding.take(
                        input_ids[step], axis=1, out=cell.letters, mode="clip"
                    )
                    cell.advance()
                    if step >= margin:
                        scores[position] += output_weights @ cell.state
        return np.concatenate(batch_scores, axis=2)


def _extend_to_word_start(text: str, start: int, min_start: int) -> int:
    """Move a mid-word span start back to the word boundary, so the prefix is also redacted."""
    while (
        start > min_start
        and (pair := text[start - 1 : start + 1]).isascii()
        and pair.isalpha()
    ):
        start -= 1
    return start


def train_tagger(
    examples: Sequence[Example],
    hidden_size: int = 16,
    steps: int = 1_200,
    seed: int = 0,
) -> Tagger:
    """Train a tagger with ``hidden_size`` units per direction on random windows of the examples."""
    symbols = _encode_text(
        " ".join([*(example.text for example in examples), " " * _TRAINING_CHARS])
    )
    labels = np.zeros(len(symbols), np.int64)
    offset = 0
    for text, spans in examples:
        for kind, start, end in spans:
            labels[offset + start : offset + end] = 2 * KINDS.index(kind) + 2
            labels[offset + start] -= 1
        offset += len(text) + 1
    rng = np.random.default_rng(seed)

    def compute_gradients(weights: Weights) -> Weights:
        starts = rng.integers(0, len(symbols) - _TRAINING_CHARS + 1, _TRAINING_WINDOWS)
        positions = starts + np.arange(_TRAINING_CHARS)[:, None]
        grads = _ForwardPass(weights, symbols[positions]).gradients(labels[positions])
        return grads | {"symbol": grads["symbol"] + _OWN_DECAY * weights["symbol"]}

    return Tagger(
        fit(_init_weights(hidden_size, rng), compute_gradients, steps, rate=0.04)
    )


def _init_weights(hidden_size: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "gates": (2, 4 * hidden_size, hidden_size + _EMBEDDING_DIM + 1),
        "output": (2, _NUM_LABELS, hidden_size),
    }
    weights = {
        name: rng.normal(0, hidden_size**-0.5, shape) for name, shape in shapes.items()
    }
    weights["gates"][:, hidden_size : 2 * hidden_size, -1] += 1.5
    weights["family"] = rng.normal(0, 1, (_FIRST_TRIGRAM, _EMBEDDING_DIM))
    weights |= {
        "symbol": np.zeros((_NUM_SYMBOLS, _EMBEDDING_DIM)),
        "bias": np.zeros(_NUM_LABELS),
    }
    prev_label, next_label = np.indices((_NUM_LABELS, _NUM_LABELS))
    is_inside = (next_label > 0) & (next_label % 2 == 0)
    weights["transitions"] = _INVALID_TRANSITION_SCORE * (
        is_inside & (prev_label != next_label) & (prev_label != next_label - 1)
    )
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _build_embedding_table(weights: Weights) -> np.ndarray:
    return (
        weights["family"].take(_SYMBOL_FAMILIES, axis=0)
        + _OWN_SHARE * weights["symbol"]
    )


class _LSTMCell:
    """LSTM state for a batch of windows, in one or both directions, updated in place.

    ``inputs`` concatenates the hidden state (``state``), the character embeddings (``letters``) and
    a constant 1 for the bias. ``memory`` is the cell state and ``squashed`` is its activation.
    """

    def __init__(self, weights: np.ndarray, num_windows: int) -> None:
        *direction_dims, num_rows, num_cols = weights.shape
        self._weights = weights
        hidden_size = num_rows // 4
        self.inputs = np.ones((*direction_dims, num_cols, num_windows), weights.dtype)
        self.state, self.letters, _ = np.split(self.inputs, [hidden_size, -1], axis=-2)
        self.gates, self._spare = np.empty(
            (2, *direction_dims, num_rows, num_windows), weights.dtype
        )
        self._parts = np.split(self.gates, 4, axis=-2)
        self._shares, self._small = (
            self.gates[..., :-hidden_size, :],
            self._spare[..., :hidden_size, :],
        )
        self.memory, self.squashed = np.zeros((2, *self.state.shape), weights.dtype)
        self.state[:] = 0

    def advance(self) -> None:
        """Run one time step on the embeddings in ``letters``."""
        input_gate, forget_gate, output_gate, candidate = self._parts
        np.matmul(self._weights, self.inputs, out=self.gates)
        _activation(self.gates, self._spare, out=self.gates)
        self._shares *= 0.5
        self._shares += 0.5
        self.memory *= forget_gate
        self.memory += np.multiply(input_gate, candidate, out=self._small)
        np.multiply(
            output_gate,
            _activation(self.memory, self._small, out=self.squashed),
            out=self.state,
        )


def _activation(values: np.ndarray, scratch: np.ndarray, out: np.ndarray) -> np.ndarray:
    np.square(values, out=scratch)
    scratch += 1
    return np.divide(values, np.sqrt(scratch, out=scratch), out=out)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    complement = np.abs(1 - activations * activations)
    return complement * np.sqrt(complement)


class _ForwardPass:
    """A forward pass over windows of symbols, caching activations for backpropagation through time."""

    def __init__(self, weights: Weights, symbols: np.ndarray) -> None:
        self.weights = weights
        self.symbols = np.stack([symbols, symbols[::-1]], axis=1)
        cell = _LSTMCell(weights["gates"], symbols.shape[1])
        self.inputs, self.gates, self.memories, self.squashed, self.states = (
            np.empty((len(symbols), *buffer.shape), buffer.dtype)
            for buffer in (
                cell.inputs,
                cell.gates,
                cell.memory,
                cell.squashed,
                cell.state,
            )
        )
        for step, embeddings in enumerate(
            _build_embedding_table(weights)[self.symbols].swapaxes(2, 3)
        ):
            cell.letters[:] = embeddings
            self.inputs[step], self.memories[step] = cell.inputs, cell.memory
            cell.advance()
            self.gates[step], self.squashed[step] = cell.gates, cell.squashed
            self.states[step] = cell.state
        forward_scores, backward_scores = (weights["output"] @ self.states).swapaxes(
            0, 1
        )
        self.scores = forward_scores + backward_scores[::-1] + weights["bias"][:, None]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the negative log-likelihood of ``labels`` for each weight."""
        (steps, num_windows), weights = labels.shape, self.weights
        flat_scores = self.scores.transpose(2, 0, 1).reshape(-1, _NUM_LABELS)
        emissions = RaggedArray.of_lengths(flat_scores, [steps] * num_windows)
        targets = labels.T.ravel()
        grad_scores, grad_transitions = crf.loss_gradients(
            emissions, weights["transitions"], targets
        )
        grad_scores = grad_scores.reshape(num_windows, steps, -1).transpose(1, 2, 0)
        grad_outputs = np.stack([grad_scores, grad_scores[::-1]], axis=1).astype(
            self.gates.dtype, "C"
        )
        grad_gates, grad_embeddings = self._through_time(
            weights["output"].mT @ grad_outputs
        )
        grad_lookups = grad_embeddings.mT.reshape(-1, _EMBEDDING_DIM)
        grad_symbols = scatter_add(self.symbols.ravel(), grad_lookups, _NUM_SYMBOLS)
        return {
            "family": scatter_add(_SYMBOL_FAMILIES, grad_symbols, _FIRST_TRIGRAM),
            "symbol": _OWN_SHARE * grad_symbols,
            "gates": (grad_gates @ self.inputs.mT).sum(axis=0),
            "output": (grad_outputs @ self.states.mT).sum(axis=0),
            "bias": grad_scores.sum(axis=(0, 2)),
            "transitions": grad_transitions,
        }

    def _through_time(self, grad_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        input_gate, forget_gate, output_gate, candidate = np.split(
            self.gates, 4, axis=2
        )
        grad_gates = 0.5 * _activation_derivative(2 * self.gates - 1)
        grad_input_gate, grad_forget_gate, grad_output_gate, grad_candidate = np.split(
            grad_gates, 4, axis=2
        )
        grad_input_gate *= candidate
        grad_forget_gate *= self.memories
        grad_output_gate *= self.squashed
        grad_candidate[:] = input_gate * _activation_derivative(candidate)
        dhidden_dcell = output_gate * _activation_derivative(self.squashed)
        hidden_size = candidate.shape[2]

        grad_inputs = np.empty_like(self.inputs)
        gate_weights_t = self.weights["gates"].mT.copy()
        grad_hidden = grad_cell = np.zeros_like(grad_states[0])
        for step in reversed(range(len(grad_gates))):
            grad_hidden = grad_hidden + grad_states[step]
            grad_cell = grad_cell + grad_hidden * dhidden_dcell[step]
            grad_output_gate[step] *= grad_hidden
            for grad_gate in (grad_input_gate, grad_forget_gate, grad_candidate):
                grad_gate[step] *= grad_cell
            grad_hidden = np.matmul(
                gate_weights_t, grad_gates[step], out=grad_inputs[step]
            )[:, :hidden_size]
            grad_cell = grad_cell * forget_gate[step]
        return grad_gates, grad_inputs[:, :, hidden_size:-1]


def _encode_char(character: str) -> int:
    if character in _LITERAL_CHARS:
        return 3 + _LITERAL_CHARS.index(character)
    if character in string.ascii_letters:
        return _FIRST_TRIGRAM + string.ascii_lowercase.index(character.lower())
    return _SPACE if character.isspace() else _LETTER if character.isalnum() else _OTHER


def _encode_text(text: str) -> np.ndarray:
    code_points = np.frombuffer(f"  {text}".encode("utf-32-le"), "<i4").astype(np.intp)
    lookup = np.bincount(code_points).astype(np.int32)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [_encode_char(chr(code)) for code in distinct_codes]
    char_ids = lookup.take(code_points)
    trigram_hashes = (
        (char_ids[:-2] * 71 + char_ids[1:-1]) * 71 + char_ids[2:]
    ) % _TRIGRAMS
    return np.where(
        char_ids[2:] < _FIRST_TRIGRAM, char_ids[2:], _FIRST_TRIGRAM + trigram_hashes
    )
