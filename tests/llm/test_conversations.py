"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
import tracemalloc
from itertools import count, pairwise, product

import pytest

from farpoint.llm.conversations import edits
from farpoint.llm.conversations.edits import EditCosts, RepairSolver
from farpoint.llm.conversations.repair import (
    repair_conversations,
    repair_report,
    explode_repaired_turns,
)
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import add_conflicting_columns, collect_by_key

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def options(turn):
    """Yield ``(edit code, cost, output turns)`` for each edit allowed on a turn."""
    role, text, fault = turn
    yield "D", 4, []
    if fault not in ("blank", "duplicate"):
        penalty = 3 * (fault == "truncated")
        yield "K", penalty, [(role, text)]
        yield from (
            ("R", 3 + penalty, [(new_role, text)]) for new_role in ("user", "assistant")
        )


def role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def enumerate_repairs(turns, budget, prefix=()):
    """Yield the audit string of every valid edit sequence within ``budget``, by brute force."""
    if budget < 0 or not VALID_ROLE_PREFIX.fullmatch(role_initials(prefix)):
        return
    if not turns and VALID_ROLE_SEQUENCE.fullmatch(role_initials(prefix)):
        yield ""
    for new_role in ("user", "assistant"):
        yield from (
            "I" + suffix
            for suffix in enumerate_repairs(
                turns, budget - 3, [*prefix, (new_role, "")]
            )
        )
    for edit, cost, output_turns in options(turns[0]) if turns else ():
        suffixes = enumerate_repairs(turns[1:], budget - cost, [*prefix, *output_turns])
        yield from (edit + suffix for suffix in suffixes)


def repair_by_dynamic_programming(turns):
    """Return the optimal ``(cost, audit, turns)``, tracking the best full path per last role."""

    def prune(paths):
        valid_paths = [
            path
            for path in paths
            if VALID_ROLE_PREFIX.fullmatch(role_initials(path[2]))
        ]
        # Later edits can reorder audits of different lengths, so keep the best of each length.
        sorted_paths = sorted(valid_paths, reverse=True)
        min_cost_by_role = {
            role_initials(path[2][-1:]): path[0] for path in sorted_paths
        }
        cheapest = (
            path
            for path in sorted_paths
            if path[0] == min_cost_by_role[role_initials(path[2][-1:])]
        )
        return list(
            {
                (role_initials(path[2][-1:]), len(path[1])): path for path in cheapest
            }.values()
        )

    def extend_with_inserts(paths):
        for _ in range(2):
            insertions = product(paths, ("user", "assistant"))
            extended = [
                (c + 3, audit + "I", [*prefix, (role, "")])
                for (c, audit, prefix), role in insertions
            ]
            paths = prune(paths + extended)
        return paths

    paths = [(0, "", [])]
    for turn in turns:
        transitions = product(extend_with_inserts(paths), list(options(turn)))
        paths = prune(
            [
                (c + d, a + e, prefix + output)
                for (c, a, prefix), (e, d, output) in transitions
            ]
        )
    return min(
        path
        for path in extend_with_inserts(paths)
        if VALID_ROLE_SEQUENCE.fullmatch(role_initials(path[2]))
    )


def expected_report(rows):
    """Return the expected report row for one conversation's ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    turns, seen = [], set()
    for _, role, text in sorted(rows, key=lambda row: (row[0] is not None, row)):
        stripped = text.strip(" \t\n\x0b\x0c\r")
        fault_flags = [
            not stripped,
            (role, text) in seen,
            not stripped.endswith((".", "!", "?")),
            True,
        ]
        turns.append((role, text, (*edits.FAULTS, None)[fault_flags.index(True)]))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    cost, audit, repaired_turns = repair_by_dynamic_programming(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(sum(turn[2] == fault for turn in turns) for fault in edits.FAULTS),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired_turns).encode()
        ).hexdigest(),
    )


def generate_conversation(length, seed):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "cut off", "Why?\n", " \t", "", None, "…", "\xa0", "Ñ!"]
    return [
        (
            rng.choice([i, i, i + 3, None]),
            rng.choice(roles),
            rng.choice(texts) if rng.random() < 0.4 else f"Turn {i}.",
        )
        for i in range(length)
    ]


@pytest.mark.parametrize("length", range(5))
def test_repair_minimizes_cost_and_breaks_ties_lexicographically(length):
    turn_variants = [
        *product(("system", "user", "assistant", "tool"), [""], (None, "truncated"))
    ]
    conversations = list(
        product([*turn_variants, ("user", "", "blank")], repeat=length)
    )
    for turns in random.Random(0).sample(conversations, min(len(conversations), 800)):
        min_cost = next(
            cost for cost in count() if list(enumerate_repairs(turns, cost))
        )
        repair = RepairSolver().repair([(role[0], fault) for role, _, fault in turns])
        assert (repair.cost, repair.audit) == (
            min_cost,
            min(enumerate_repairs(turns, min_cost)),
        )
        assert repair_by_dynamic_programming(turns)[:2] == (min_cost, repair.audit)


def test_cost_vectors_use_sqrt_memory():
    turns = [("ua"[i % 7 % 2], None) for i in range(10_000)]
    solver = RepairSolver()
    tracemalloc.start()
    repair = solver.repair(turns)
    retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(repair.audit) > len(turns) and peak_bytes - retained_bytes < len(turns)


def test_custom_edit_costs_change_repair():
    turns = [("u", None), ("u", None), ("a", None)]
    assert RepairSolver().repair(turns).audit == "KIKK"
    assert RepairSolver(EditCosts(delete=2)).repair(turns).audit == "DKK"


@pytest.mark.parametrize("segment_bytes", [2**21, 2_000, 1])
def test_edge_case_conversations_match_reference_at_any_segment_size(
    spark, segment_bytes
):
    conversations = {
        seed: generate_conversation(1 + seed % 12, seed) for seed in range(60)
    }
    conversations |= {
        100: generate_conversation(400, 1),
        101: [(1, "user", "Again.")] * 90,
        None: conversations[9],
    }
    conversations[102] = [(0, "user", "word " * 600_000 + "."), (None, None, None)]
    rows = [
        (conv_id, *row)
        for conv_id, conversation in conversations.items()
        for row in conversation
    ]
    random.Random(0).shuffle(rows)
    turns_df = add_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)).selectExpr(
        "*", "1 AS weight", "2 AS segment"
    )
    repaired_df = repair_conversations(turns_df, segment_bytes=segment_bytes)
    assert collect_by_key(repair_report(repaired_df)) == {
        k: expected_report(c) for k, c in conversations.items()
    }
    assert (repaired_df.filter("conv_id = 100").count() > 10) == (segment_bytes < 2**21)


def test_repaired_turns_include_source_turn_and_edit(spark):
    conversation = [
        ("tool", "Ready?"),
        ("user", ""),
        ("assistant", "Yes."),
        ("user", "Thanks!"),
    ]
    turns_df = make_df(
        spark, [(7, i, *turn) for i, turn in enumerate(conversation)], TURNS_SCHEMA
    )
    assert collect_sorted_tuples(
        explode_repaired_turns(repair_conversations(turns_df))
    ) == [
        (7, 0, 0, 0, "user", "Ready?", "R"),
        (7, 0, 1, 2, "assistant", "Yes.", "K"),
        (7, 0, 2, 3, "user", "Thanks!", "K"),
        (7, 0, 3, None, "assistant", "", "I"),
    ]


def test_empty_input_returns_empty_report(spark):
    assert (
        repair_report(repair_conversations(make_df(spark, [], TURNS_SCHEMA))).count()
        == 0
    )
