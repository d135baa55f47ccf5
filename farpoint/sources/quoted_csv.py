"""Parallel reader for CSV files whose quoted fields may contain line breaks.

Spark reads each multiline CSV file in one task, because a task that starts mid-file cannot know
whether it is inside quotes. Here each task speculatively scans its block for both start states.
Each block's end states are summarized in one small row, and chaining those rows from the start of
the file resolves the actual start state of every block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.sources.folders import list_data_file_sizes
from farpoint.sources.scratch import materialize

# Only a leading quote opens a quoted field; a mid-field quote, as in 5" disk, is a literal.
_OPEN_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?>{_OPEN_FIELD_PATTERN}"[^,]*+|[^",][^,]*+|),)*+{_OPEN_FIELD_PATTERN}\z'
)
_QUOTE_STATE_SCHEMA = (
    "struct<record: long, begins_inside: boolean, ends_inside: boolean>"
)
_LINES_SCHEMA = f"file long, block long, line long, text string, outside {_QUOTE_STATE_SCHEMA}, inside {_QUOTE_STATE_SCHEMA}"
_MIN_BLOCK_BYTES = 2**22


def read_multiline_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str | None,
    **options: object,
) -> DataFrame:
    """Read comma-separated files with a header, matching ``spark.read.csv(multiLine=True)``.

    Quotes must be escaped by doubling, and lines must end with LF or CRLF. Files that are small,
    or numerous enough to parallelize well, are read unsplit. Larger files are split into blocks,
    which costs one extra scan if no record spans lines, and a materialized copy of the lines
    otherwise.
    """
    unsplit_df = spark.read.options(**options).csv(list(paths), schema, multiLine=True)
    if not _has_oversized_file(spark, paths):
        return unsplit_df
    lines = spark.read.text(list(paths), lineSep="\n")
    text = F.col("value")
    has_embedded_cr = text.contains("\r") & text.rlike(r"\r(?!\z)")
    if lines.filter(_ends_in_quotes(text) | has_embedded_cr).isEmpty():
        return spark.read.options(**options).csv(list(paths), unsplit_df.schema)
    return _parse_records(_records(lines), unsplit_df.schema, options)


def _has_oversized_file(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether a file exceeds the max partition size or is large enough to cause skew."""
    conf_value = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.match(r"(\d+)([kmgtp]?)", conf_value).groups()
    max_partition_bytes = int(number) << 10 * " kmgtp".index(unit)
    sizes = [size for path in paths for size in list_data_file_sizes(spark, path)]
    skew_threshold = 2 * sum(sizes) / spark.sparkContext.defaultParallelism
    return max(sizes, default=0) > min(
        max_partition_bytes, max(_MIN_BLOCK_BYTES, skew_threshold)
    )


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES_PATTERN)


def _records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records, numbered per file. Single-line records avoid a shuffle."""
    text = F.col("value")
    flagged_lines = lines.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        text,
        _ends_in_quotes(text).alias("opens"),
        _ends_in_quotes(F.concat(F.lit('"'), text)).alias("stays_open"),
    )
    # Materialize because a rescan may split the files differently, e.g. after losing an executor.
    line_states = materialize(
        flagged_lines.mapInArrow(_track_quote_states, _LINES_SCHEMA), "lines"
    )
    state = F.when(F.col("is_inside"), F.col("inside")).otherwise(F.col("outside"))
    numbered_lines = line_states.join(
        F.broadcast(_resolve_block_start_states(line_states)), ["file", "block"]
    ).select(
        "file",
        (F.col("records_before") + state.record).alias("record"),
        F.struct("block", "line", "text").alias("part"),
        (state.begins_inside | state.ends_inside).alias("is_partial"),
    )
    single_line_df = numbered_lines.filter(
        ~F.col("is_partial") & ~F.col("part.text").isin("", "\r")
    )
    joined_text = F.array_join(F.sort_array(F.collect_list("part")).text, "\n").alias(
        "text"
    )
    multiline_df = (
        numbered_lines.filter("is_partial").groupBy("file", "record").agg(joined_text)
    )
    records = single_line_df.select("record", "part.text").union(
        multiline_df.select("record", "text")
    )
    return records.withColumn("text", F.rtrim("text", F.lit("\r")))


def _track_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each line's quote state and block-local record number for both block start states."""
    for _, block_batches in groupby(_split_batches_by_block(batches), itemgetter(0)):
        line_offset = 0
        end_states = {"outside": (False, 0), "inside": (True, 0)}
        for _, batch in block_batches:
            opens, stays_open = (
                np.asarray(batch[name]) for name in ("opens", "stays_open")
            )
            is_blank = np.asarray(pc.is_in(batch["value"], pa.array(["", "\r"])))
            columns = {"file": batch["file"], "block": batch["block"]}
            columns |= {
                "line": line_offset + np.arange(len(batch)),
                "text": batch["value"],
            }
            for name, (is_inside, record_count) in end_states.items():
                states = _compute_quote_states(is_inside, opens, stays_open)
                record_numbers = record_count + np.cumsum(~states[:-1] & ~is_blank)
                state_fields = {
                    "record": record_numbers,
                    "begins_inside": states[:-1],
                    "ends_inside": states[1:],
                }
                columns[name] = pa.record_batch(state_fields).to_struct_array()
                end_states[name] = states[-1], record_numbers[-1]
            line_offset += len(batch)
            yield pa.record_batch(columns)


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch["file"], batch["block"]])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(keys)]):
            yield keys[start].tolist(), batch[start:stop]


def _compute_quote_states(
    initial_state: bool, opens: np.ndarray, stays_open: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open before each line and after the last line.

    Each line either resets the state to a fixed value, preserves it or toggles it.
    """
    toggle_parity = np.logical_xor.accumulate(np.append(False, opens & ~stays_open))
    is_reset = np.append(True, opens == stays_open)
    last_reset_idx = np.maximum.accumulate(np.arange(len(toggle_parity)) * is_reset)
    return (
        np.append(initial_state, opens)[last_reset_idx]
        ^ toggle_parity
        ^ toggle_parity[last_reset_idx]
    )


def _resolve_block_start_states(line_states: DataFrame) -> DataFrame:
    """Return each block's initial quote state and record offset, as one small row per file split."""
    last_line_states = F.max_by(F.struct("outside", "inside"), "line").alias("ends")
    blocks = line_states.groupBy("file", "block").agg(last_line_states).toArrow()
    blocks = blocks.sort_by([("file", "ascending"), ("block", "ascending")])
    start_states = []
    record_offsets = []
    for _, file_blocks in groupby(blocks.to_pylist(), itemgetter("file")):
        is_inside, record_count = False, 0
        for block in file_blocks:
            start_states.append(is_inside)
            record_offsets.append(record_count)
            end_state = block["ends"]["inside" if is_inside else "outside"]
            is_inside = end_state["ends_inside"]
            record_count = record_count + end_state["record"]
    state_columns = {"is_inside": start_states, "records_before": record_offsets}
    table = pa.table(
        {"file": blocks["file"], "block": blocks["block"], **state_columns}
    )
    return line_states.sparkSession.createDataFrame(table)


def _parse_records(records: DataFrame, schema: StructType, options: dict) -> DataFrame:
    """Parse assembled records, applying the reader options for headers and malformed rows."""
    is_data_row = F.col("record") > 1
    text = F.col("text")
    if options.get("enforceSchema") is False:
        is_valid_header = (
            F.lower(F.replace(text, F.lit('"'))) == ",".join(schema.names).lower()
        )
        error_message = F.concat(
            F.lit("CSV header does not conform to the schema: "), text
        )
        is_data_row = F.when(is_data_row | is_valid_header, is_data_row).otherwise(
            F.raise_error(error_message)
        )

    corrupt_col = options.get("columnNameOfCorruptRecord", "_corrupt_record")
    parse_schema = (
        schema
        if corrupt_col in schema.names
        else StructType([*schema]).add(corrupt_col, "string")
    )
    permissive_options = options | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": corrupt_col,
    }
    # Exploding a single-element array prevents the filters below from re-evaluating from_csv.
    parsed_fields = F.inline(
        F.array(F.from_csv(text, parse_schema.toDDL(), permissive_options))
    )
    parsed_df = records.filter(is_data_row).select(parsed_fields)
    is_well_formed = F.col(corrupt_col).isNull()
    error_message = F.concat(F.lit("MALFORMED record: "), F.col(corrupt_col))
    filters_by_mode = {
        "DROPMALFORMED": is_well_formed,
        "FAILFAST": F.when(is_well_formed, True).otherwise(
            F.raise_error(error_message)
        ),
    }
    return parsed_df.filter(filters_by_mode.get(options.get("mode"), F.lit(True))).to(
        schema
    )
