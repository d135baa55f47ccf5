"""Repair the turn order of arbitrarily long conversations at minimum edit cost.

The unit of work is a size-bounded segment. Nearly all conversations fit in one segment and need a
single shuffle. Longer ones are split into segments that are repaired by separate tasks. Each
segment reports its transition cost between every pair of states. These costs alone determine the
checkpoints at segment boundaries, and therefore each segment's start and end state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from farpoint.llm.batches import sanitize_text
from farpoint.llm.conversations import edits
from farpoint.llm.conversations.edits import (
    FAULTS,
    STATES,
    EditCosts,
    RepairSolver,
    Turn,
)
from farpoint.llm.prefix_sums import with_prefix_sums
from farpoint.operators.salting import with_group_summary
from farpoint.operators.skew import GROUP_KEY, group_key, lookup_join
from farpoint.sources.scratch import materialize

COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = list(".!?")
_VALID_ROLE_PAIRS = ["su", "ua", "au"]
# Estimated size overhead per turn, excluding its text.
_TURN_BYTES = 256
# A segment's start and end state, plus the role initial and number of the preceding turn.
_BOUNDARY_SCHEMA = pa.schema(
    {
        "state": "int32",
        "end": "int32",
        "initial_before": "string",
        "turn_before": "int64",
    }
)


def repair_conversations(
    turns: DataFrame, edit_costs: EditCosts = EditCosts(), segment_bytes: int = 2**21
) -> DataFrame:
    """Return the ``repaired`` turns, ``audit`` and ``COUNTS`` per ``conv_id`` and ``segment``.

    Each turn is flagged with the first fault that applies: ``blank``, ``duplicate`` (same role and
    text as an earlier turn) or ``truncated`` (no trailing ``.``, ``!`` or ``?``). Blank and
    duplicate turns are always deleted. ``gaps`` counts missing turn numbers, and ``illegal`` counts
    invalid role transitions between adjacent turns. Roles are matched by their first letter.
    ``audit`` has one letter per edit: Delete, Insert, Keep or Rerole. Inserted turns have empty text.

    Null turn numbers sort first and ties are broken by role and then text, so a repeated row is a
    duplicate. Null text is blank, a null role is never valid, and rows with a null ``conv_id`` form
    one conversation. A single text is never split, regardless of size. Empty input returns no
    rows. Extra columns are ignored, regardless of their names.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        edit_costs: cost of each edit operation.
        segment_bytes: conversations above this size are segmented and flagged as ``split``. Does
            not affect which edits are chosen.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    df = turns.select("conv_id", F.col("turn").cast("long"), role, sanitize_text())
    df = df.withColumn("weight", F.octet_length("text").cast("long") + _TURN_BYTES)
    sizes_df = df.groupBy("conv_id").agg(F.sum("weight").alias("total"))
    oversized_df = materialize(sizes_df.where(F.col("total") > segment_bytes), "large")
    if oversized_df.isEmpty():
        return _repair_segments(_build_single_segments(df), edit_costs)
    df = lookup_join(df, oversized_df, ["conv_id"], "turn")
    split_df = _split_into_segments(df.where("total IS NOT NULL"), segment_bytes)
    segments_df = _build_single_segments(df.where("total IS NULL")).unionByName(
        _with_boundary_states(split_df, edit_costs)
    )
    return _repair_segments(segments_df, edit_costs)


def explode_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output to one row per turn, indexed by segment and place."""
    exploded_df = repairs_df.select(
        "conv_id", "segment", F.posexplode("repaired").alias("place", "entry")
    )
    return exploded_df.select("conv_id", "segment", "place", "entry.*")


def repair_report(repairs_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its ``COUNTS``, ``audit`` and ``repaired_sha256``.

    The digest covers the newline-joined ``role:text`` lines. Partial SHA-256 digests cannot be
    merged, so the segments of a split conversation are streamed in order through a single task.
    """
    lines = F.transform(
        "repaired", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )
    transcript = F.array_join(lines, "\n")
    report_cols = ["conv_id", *COUNTS, "audit"]
    unsplit_df = repairs_df.where("NOT split").select(
        *report_cols, F.sha2(transcript, 256)
    )
    unsplit_df = unsplit_df.toDF(*report_cols, "repaired_sha256")
    schema = unsplit_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
            counts, audits, digest, separator = (
                dict.fromkeys(COUNTS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for row in conv_segments:
                counts = {name: count + row[name] for name, count in counts.items()}
                audits.append(row["audit"])
                if row["transcript"]:
                    digest.update(separator + row["transcript"].encode())
                    separator = b"\n"
            text_fields = {
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | counts | text_fields], arrow_schema
            )

    split_df = repairs_df.where("split").select(
        *report_cols, "segment", transcript.alias("transcript")
    )
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return unsplit_df.unionByName(sorted_df.mapInArrow(merge_segments, schema))


def _collect_turns() -> Column:
    """Aggregate a segment's turns into a sorted array with fault labels. Requires ``is_repeat``."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", edits.BLANK)
        .when(F.col("is_repeat"), edits.DUPLICATE)
        .when(~last_char.isin(_SENTENCE_TERMINATORS), edits.TRUNCATED)
    )
    shape = F.struct(F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    turn = F.struct("turn", "role", "text", "is_repeat", shape.alias("shape"))
    return F.sort_array(F.collect_list(turn)).alias("turns")


def _build_single_segments(df: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged_df = df.repartition("conv_id").withColumn(
        "is_repeat", F.row_number().over(duplicate_window) > 1
    )
    default_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in from_arrow_schema(_BOUNDARY_SCHEMA)
    }
    default_cols |= {
        "segment": F.lit(0).cast("long"),
        "state": F.lit(edits.START),
        "split": F.lit(False),
    }
    return flagged_df.groupBy("conv_id").agg(_collect_turns()).withColumns(default_cols)


def _split_into_segments(df: DataFrame, segment_bytes: int) -> DataFrame:
    """Build and materialize segments. For very large totals, size and count grow as sqrt(total)."""
    order_by = ["turn", "role", "text"]
    offsets_df = with_prefix_sums(
        materialize(df, "turns"), ["conv_id"], order_by, offset="weight"
    )
    offsets_df = offsets_df.withColumn(
        "message", F.sha2(group_key(["conv_id", "role", "text"]), 256)
    )
    segment_size = F.greatest(
        F.lit(segment_bytes), F.sqrt(F.col("total") * _TURN_BYTES)
    )
    segments_df = (
        with_group_summary(offsets_df, "message", "offset", first=F.min("offset"))
        .withColumn("is_repeat", F.col("offset") > F.col("first"))
        .groupBy("conv_id", F.floor(F.col("offset") / segment_size).alias("segment"))
        .agg(
            _collect_turns(),
            F.bool_or(F.expr("offset + weight = total")).alias("is_last"),
        )
    )
    return materialize(
        segments_df.withColumn(GROUP_KEY, group_key(["conv_id"])), "segments"
    )


def _with_boundary_states(segments_df: DataFrame, edit_costs: EditCosts) -> DataFrame:
    transitions = _apply_solver_udf(
        _compute_transition_costs,
        edit_costs,
        "costs array<double>, ranks array<int>",
        "is_last",
    )
    summaries_df = segments_df.withColumns(
        {"last": F.element_at("turns", -1), "crossing": transitions}
    )
    summaries_df = summaries_df.select(
        GROUP_KEY, "segment", "last.shape.initial", "last.turn", "crossing.*"
    )
    schema = StructType(
        [
            *summaries_df.select(GROUP_KEY, "segment").schema,
            *from_arrow_schema(_BOUNDARY_SCHEMA),
        ]
    )
    boundaries_df = summaries_df.groupBy(GROUP_KEY).applyInArrow(
        _link_segments, schema.toNullable()
    )
    joined_df = segments_df.join(boundaries_df, [GROUP_KEY, "segment"]).drop(
        GROUP_KEY, "is_last"
    )
    return joined_df.withColumn("split", F.lit(True))


def _compute_transition_costs(
    editor: RepairSolver, turns: tuple[Turn, ...], is_last: bool
) -> dict:
    """Return the minimum cost and lexicographic audit rank for each start and end state pair."""
    end_states = [None if is_last else end for end in STATES]
    repairs = [
        editor.repair(turns, state, end) for state in STATES for end in end_states
    ]
    audits = [repair.audit for repair in repairs]
    ranks = [sum(other < audit for other in audits) for audit in audits]
    return {"costs": [float(repair.cost) for repair in repairs], "ranks": ranks}


def _link_segments(summaries: pa.Table) -> pa.Table:
    """Resolve boundary states by running the backward and forward passes over whole segments."""
    summaries = summaries.sort_by("segment")
    costs, ranks = (
        summaries[name]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATES), len(STATES))
        for name in ("costs", "ranks")
    )
    checkpoints = [np.zeros(len(STATES))]
    for cost_matrix in costs[:0:-1]:
        checkpoints.append((cost_matrix + checkpoints[-1]).min(axis=1))
    states = [edits.START]
    for cost_matrix, rank_matrix in zip(costs[:-1], ranks):
        total_costs = cost_matrix[states[-1]] + checkpoints.pop()
        states.append(int(np.lexsort((rank_matrix[states[-1]], total_costs))[0]))
    lagged_cols = (
        [None, *summaries[name][:-1].to_pylist()] for name in ("initial", "turn")
    )
    boundaries = pa.table(
        [states, [*states[1:], None], *lagged_cols], schema=_BOUNDARY_SCHEMA
    )
    return boundaries.add_column(0, GROUP_KEY, summaries[GROUP_KEY]).add_column(
        1, "segment", summaries["segment"]
    )


def _apply_solver_udf(
    func: Callable[..., dict], edit_costs: EditCosts, ddl: str, *extra_cols: str
) -> Column:
    """Call ``func`` with a solver and each segment's role initials and faults in an Arrow UDF.

    The turn text is never serialized to Python.
    """
    return_type = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def solver_udf(segments: pa.Array) -> pa.Array:
        cached_func = cache(partial(func, RepairSolver(edit_costs)))
        results = [
            cached_func(
                tuple((turn["initial"], turn["fault"]) for turn in shape), *extra_args
            )
            for shape, *extra_args in map(dict.values, segments.to_pylist())
        ]
        return pa.array(results, arrow_type)

    return solver_udf(F.struct("turns.shape", *extra_cols))


def _solve_segment(
    editor: RepairSolver, turns: tuple[Turn, ...], state: int, end: int | None
) -> dict:
    repair = editor.repair(turns, state, end)
    retained_steps = [
        step._asdict() for step in repair.steps if step.edit != edits.DELETE
    ]
    return {"cost": repair.cost, "audit": repair.audit, "steps": retained_steps}


def _repair_segments(segments_df: DataFrame, edit_costs: EditCosts) -> DataFrame:
    def build_repaired_turn(step: Column) -> Column:
        source = F.get("turns", step.position)
        return F.struct(
            source.turn.alias("turn"),
            F.coalesce(step.role, source.role).alias("role"),
            F.coalesce(source.text, F.lit("")).alias("text"),
            step.edit.alias("edit"),
        )

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        prev_initial = F.coalesce(
            F.get("turns", index - 1).shape.initial, "initial_before"
        )
        return ~F.concat(prev_initial, turn.shape.initial).isin(_VALID_ROLE_PAIRS)

    def count_faults(fault: str) -> Column:
        return F.size(F.filter("turns", lambda turn: turn.shape.fault == fault))

    turn_numbers = F.array_distinct(
        F.array_compact(F.array_append("turns.turn", F.col("turn_before")))
    )
    gap_count = (
        F.array_max(turn_numbers) - F.array_min(turn_numbers) + 1 - F.size(turn_numbers)
    )
    illegal_count = F.size(F.filter("turns", is_illegal_transition))
    counts = (
        F.coalesce(gap_count, F.lit(0)),
        *map(count_faults, FAULTS),
        illegal_count,
        F.col("repair.cost"),
    )
    ddl = "cost long, audit string, steps array<struct<edit: string, position: int, role: string>>"
    return segments_df.withColumn(
        "repair", _apply_solver_udf(_solve_segment, edit_costs, ddl, "state", "end")
    ).select(
        "conv_id",
        "segment",
        "split",
        F.transform("repair.steps", build_repaired_turn).alias("repaired"),
        "repair.audit",
        *(count.cast("long").alias(name) for name, count in zip(COUNTS, counts)),
    )
