"""Minimum-cost repair of conversation turn order, using dynamic programming in O(sqrt(n)) memory.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant pairs. The state between two turns is the role of the last retained turn. A backward
pass computes the remaining cost from each state, checkpointing that vector only every sqrt(n)
turns. The forward pass recomputes one block at a time from its checkpoint and picks an edit on a
minimum-cost path, breaking ties alphabetically.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

STATES = START, SYSTEM, USER, ASSISTANT = range(4)
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE, INSERT, KEEP, REROLE = "DIKR"

# For each state, the role that an inserted or reassigned turn must have.
_EXPECTED_ROLE = (USER, USER, ASSISTANT, USER)
_ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# For each state, the number of turns to insert if the conversation ends in that state.
_MISSING_TURN_COUNTS = (0, 2, 1, 0)

# The first letter of a turn's role, and its fault if any.
Turn = tuple[str, str | None]
# The remaining cost from each state, relative to the minimum over all states.
CostVector = tuple[float, ...]


class EditCosts(NamedTuple):
    """Positive edit costs. Keeping is free; ``truncated`` penalizes retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class EditStep(NamedTuple):
    """An edit with its source turn position (``None`` for inserts) and assigned role, if any."""

    edit: str
    position: int | None
    role: str | None


class Repair(NamedTuple):
    """An edit sequence and its total cost, which is infinite if no valid repair exists."""

    cost: float
    steps: list[EditStep]

    @property
    def audit(self) -> str:
        """The edit sequence as a string of one-letter codes."""
        return "".join(step.edit for step in self.steps)


class RepairSolver:
    """Finds minimum-cost repairs for a fixed set of edit costs.

    Only relative costs within a vector matter, and they take few distinct values, so the
    transition for each cost vector and turn is memoized.
    """

    def __init__(self, edit_costs: EditCosts = EditCosts()) -> None:
        if (
            min(edit_costs.rerole, edit_costs.delete, edit_costs.insert) <= 0
            or edit_costs.truncated < 0
        ):
            raise ValueError(f"edits must have positive prices: {edit_costs}")
        self.prices = edit_costs
        self._back, self._forth = cache(self._step_back), cache(self._tight_edits)

    def repair(
        self, turns: Sequence[Turn], state: int = START, end: int | None = None
    ) -> Repair:
        """Return the minimum-cost repair of ``turns`` from ``state``, breaking ties by audit.

        If ``end`` is given, the conversation continues past ``turns`` and the repair must finish
        in that state.
        """
        if end is None:
            costs = tuple(
                num_missing * self.prices.insert for num_missing in _MISSING_TURN_COUNTS
            )
        else:
            costs = tuple(
                0 if final_state == end else math.inf for final_state in STATES
            )
        stride = math.isqrt(len(turns)) + 1
        checkpoints = [costs]
        base_cost = 0
        for position in reversed(range(len(turns))):
            costs, cost_delta = self._back(turns[position], costs)
            base_cost += cost_delta
            if position % stride == 0:
                checkpoints.append(costs)
        repair = Repair(base_cost + checkpoints.pop()[state], [])
        if repair.cost == math.inf:
            return repair

        for start in range(0, len(turns), stride):
            block = turns[start : start + stride]
            cost_stack = [checkpoints.pop()]
            for turn in block[:0:-1]:
                cost_stack.append(self._back(turn, cost_stack[-1])[0])
            for position, turn in enumerate(block, start):
                best_edits, state = self._forth(turn, state, cost_stack.pop())
                for edit, role in best_edits:
                    repair.steps.append(
                        EditStep(edit, None if edit == INSERT else position, role)
                    )
        while end is None and _MISSING_TURN_COUNTS[state]:
            state = _EXPECTED_ROLE[state]
            repair.steps.append(EditStep(INSERT, None, _ROLE_NAMES[state]))
        return repair

    def _step_back(
        self, turn: Turn, next_costs: CostVector
    ) -> tuple[CostVector, float]:
        """Return the normalized cost vector before ``turn`` and the increase in minimum cost."""
        costs = [
            min(
                edit_cost + next_costs[next_state]
                for _, edit_cost, next_state in self._moves(turn, state)
            )
            for state in STATES
        ]
        # A third consecutive insertion would only cycle back to the state after the first.
        for _ in range(2):
            costs = [
                min(cost, self.prices.insert + costs[role])
                for cost, role in zip(costs, _EXPECTED_ROLE)
            ]
        return tuple(cost - min(costs) for cost in costs), min(costs)

    def _tight_edits(
        self, turn: Turn, state: int, next_costs: CostVector
    ) -> tuple[list[tuple], int]:
        """Return the optimal ``(edit, role)`` pairs until ``turn`` is consumed, and the next state."""
        (costs, cost_delta), best_edits, edit = self._back(turn, next_costs), [], INSERT
        while edit == INSERT:
            candidates = [
                (
                    self.prices.insert + cost_delta + costs[_EXPECTED_ROLE[state]],
                    INSERT,
                    _EXPECTED_ROLE[state],
                )
            ]
            candidates += [
                (cost + next_costs[target], op, target)
                for op, cost, target in self._moves(turn, state)
            ]
            _, edit, state = min(candidates)
            best_edits.append(
                (edit, _ROLE_NAMES[state] if edit in (INSERT, REROLE) else None)
            )
        return best_edits, state

    def _moves(self, turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield ``(edit, cost, next_state)`` for each edit that consumes ``turn``."""
        (role_initial, fault), edit_costs = turn, self.prices
        yield DELETE, edit_costs.delete, state
        if fault in (BLANK, DUPLICATE):
            return
        penalty = edit_costs.truncated if fault == TRUNCATED else 0
        expected_role = _EXPECTED_ROLE[state]
        if role_initial == _ROLE_NAMES[expected_role][0]:
            yield KEEP, penalty, expected_role
        else:
            yield REROLE, penalty + edit_costs.rerole, expected_role
        if role_initial == "s" and state == START:
            yield KEEP, penalty, SYSTEM
