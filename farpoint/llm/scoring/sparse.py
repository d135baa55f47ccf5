"""Sparse gradient updates whose cost scales with the rows a batch uses, not the vocabulary size."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache
from typing import NamedTuple

import numpy as np

from farpoint.llm.learning import Weights

_SUM_DECAY = 0.9
_SQUARE_DECAY = 0.99
_LEAST_ROOT = 1e-7
# Small enough for a chunk of rows and their indices to fit in the CPU cache.
_ROW_CHUNK_SIZE = 2_048
_STEP_COUNT_BATCH_SIZE = 64


class SparseGradient(NamedTuple):
    """The gradient with respect to distinct ``rows`` of a table; it is 0 for all other rows."""

    rows: np.ndarray | slice
    values: np.ndarray

    @classmethod
    def whole(cls, values: np.ndarray) -> SparseGradient:
        """Create a dense gradient that covers every row."""
        return cls(slice(None), values)


class RowOccurrences:
    """Row indices, possibly with duplicates, into tables that have ``size`` rows."""

    def __init__(self, rows: np.ndarray, size: int) -> None:
        is_used = np.zeros(size, bool)
        compact_indices = np.empty(size, np.intp)
        is_used[rows] = True
        self._distinct = is_used.nonzero()[0]
        compact_indices[self._distinct] = np.arange(len(self._distinct))
        self._places = compact_indices.take(rows)

    def summed(self, values: np.ndarray) -> SparseGradient:
        """Sum per-occurrence values into a gradient with one entry per distinct row."""
        return SparseGradient(
            self._distinct, scatter_add_small(self._places, values, len(self._distinct))
        )


def scatter_add_small(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """A ``scatter_add`` for contiguous values and the small tables used in every step."""
    sums = np.zeros((size, *values.shape[1:]), values.dtype)
    if values.ndim == 1:
        np.add.at(sums, rows, values)
        return sums
    cell_dtype, cell_indices = _flat_cell_indices(
        values.dtype, values.shape[1], size.bit_length()
    )
    flat_sums = sums.view(cell_dtype).ravel()
    updates = values.view(cell_dtype)
    for start in range(0, len(rows), _ROW_CHUNK_SIZE):
        chunk = slice(start, start + _ROW_CHUNK_SIZE)
        np.add.at(
            flat_sums,
            cell_indices.take(rows[chunk], axis=0).ravel(),
            updates[chunk].ravel(),
        )
    return sums


class SparseAdam:
    """Adam (Kingma and Ba, 2015) that only updates, and counts ``steps`` for, rows with a gradient.

    Tables not in ``sparse_names`` always have a dense gradient and are updated as one flat vector.
    """

    def __init__(self, weights: Weights, sparse_names: Collection[str]) -> None:
        self._dense = [name for name in weights if name not in sparse_names]
        self._joint = _init_adam_state(
            np.concatenate([weights[name] for name in self._dense], axis=None)
        )
        self._tables = {name: _SparseTable(weights[name]) for name in sparse_names}
        ends = np.cumsum([weights[name].size for name in self._dense])
        views = dict(zip(self._dense, np.split(self._joint[0], ends)))
        views |= {name: table.state[0] for name, table in self._tables.items()}
        self.weights = {
            name: views[name].reshape(value.shape) for name, value in weights.items()
        }
        self._calls = 0

    @property
    def steps(self) -> dict[str, np.ndarray]:
        """The number of updates applied to each row of each table."""
        dense_steps = {
            name: np.full(len(value), self._calls)
            for name, value in self.weights.items()
        }
        return dense_steps | {
            name: table.steps() for name, table in self._tables.items()
        }

    def step(self, gradients: dict[str, SparseGradient], rate: float) -> None:
        """Apply one update to ``weights`` in place. May overwrite the arrays in ``gradients``."""
        self._calls += 1
        rate *= (1 - _SQUARE_DECAY**self._calls) ** 0.5 / (1 - _SUM_DECAY**self._calls)
        for name, table in self._tables.items():
            table.move(*gradients[name], rate)
        dense_gradient = np.concatenate(
            [gradients[name].values for name in self._dense], axis=None
        )
        _apply_adam_update(self._joint, dense_gradient, rate)


class _SparseTable:
    """A table's Adam state (see ``_init_adam_state``) and its per-row step counts."""

    def __init__(self, weights: np.ndarray) -> None:
        self.state = _init_adam_state(np.column_stack([weights]))
        self._steps = np.zeros(len(weights), np.int64)
        self._uncounted = []
        # Viewing each row as a single element makes NumPy's write-back several times faster.
        self._items = self.state.view(f"V{self.state.itemsize * self.state.shape[2]}")

    def move(self, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        row_state = self.state.take(rows, axis=1)
        _apply_adam_update(row_state.reshape(3, -1), gradient.ravel(), rate)
        for table, updated_rows in zip(self._items, row_state.view(self._items.dtype)):
            table.put(rows, updated_rows)
        self._uncounted.append(rows)
        if len(self._uncounted) == _STEP_COUNT_BATCH_SIZE:
            self.steps()

    def steps(self) -> np.ndarray:
        if self._uncounted:
            self._steps += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._steps)
            )
            self._uncounted = []
        return self._steps


def _init_adam_state(weights: np.ndarray) -> np.ndarray:
    """Stack the weights with two decayed sums: 10x Adam's first moment and 100x its second."""
    state = np.zeros((3, *weights.shape), weights.dtype)
    state[0] = weights
    return state


def _apply_adam_update(state: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    weights, grad_sum, squared_grad_sum = state
    grad_sum *= _SUM_DECAY
    grad_sum += gradient
    squared_grad_sum *= _SQUARE_DECAY
    squared_grad_sum += np.square(gradient, out=gradient)
    update = np.sqrt(squared_grad_sum, out=gradient)
    update += _LEAST_ROOT
    np.divide(grad_sum, update, out=update)
    update *= rate
    weights -= update


@cache
def _flat_cell_indices(
    number: np.dtype, width: int, row_bits: int
) -> tuple[np.dtype, np.ndarray]:
    """Return the dtype and flat indices of a table's cells; a complex cell packs two columns."""
    cell_dtype = number if width % 2 else np.result_type(number, np.complex64)
    cells_per_row = width * number.itemsize // cell_dtype.itemsize
    return cell_dtype, np.arange(cells_per_row << row_bits).reshape(-1, cells_per_row)
