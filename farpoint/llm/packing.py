"""Bounded-space online bin packing of tokenized documents into training sequences."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farpoint.llm.batches import slice_texts, sanitize_text
from farpoint.llm.subwords import SubwordTokenizer
from farpoint.sources.scratch import materialize

EOS_TOKEN_ID = 0

_ID_BYTES = 4
_BATCH_ROWS = 512
_SEQUENCES_PER_TASK = 2**32
_TASKS_PER_LEVEL = 2**26
_PACKED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        open_windows: Maximum number of open bins (sequences) per task, which bounds memory use.
        max_gap: Maximum padding in a finished sequence. Larger gaps are filled by splitting a
            chunk, so 0 means no padding and ``capacity`` never splits a document that fits in one
            sequence.
        fan_in: Number of tasks whose leftovers are merged by a single task.
    """

    capacity: int = 1_024
    open_windows: int = 64
    max_gap: int = 8
    fan_in: int = 256

    def __post_init__(self) -> None:
        if (
            self.capacity < 1
            or self.open_windows < 1
            or self.max_gap < 0
            or self.fan_in < 2
        ):
            raise ValueError(f"sizes must be positive and fan_in at least 2: {self}")


def pack_documents(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append the EOS token (ID 0), and pack them into sequences.

    Each partition is packed in one streaming pass, without a shuffle. Only the bins still open at
    the end of a partition are shuffled and repacked, by progressively fewer tasks.

    Returns one row per chunk: ``doc_id``, ``doc_tokens``, ``start`` within the document, ``ids`` as
    little-endian 32-bit integers, ``length``, ``sequence_id`` (unique but not consecutive) and
    ``offset`` within the sequence. A null or empty text yields only the EOS token, and long texts
    are split. Every row is packed, including duplicates and rows with a null ID; extra columns are
    ignored. Best-fit ties go to the oldest bin. The layout depends on the partitioning of ``docs``,
    so a different cluster size may produce a different, equally valid one. Empty input returns no
    rows.
    """
    tokenizer = SubwordTokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunk_documents(batches, tokenizer, settings.capacity)
        return _bins_to_record_batches(
            pack_chunks(chunks, settings, is_last=False), level=0
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    with closing(tokenizer):
        packed = materialize(
            texts.mapInArrow(pack_partition, from_arrow_schema(_PACKED_SCHEMA)),
            "packed",
        )
    return _repack_leftovers(packed, settings, level=1).drop("is_leftover")


def assemble_sequences(
    chunks: DataFrame, capacity: int = PackingSettings.capacity
) -> DataFrame:
    """Concatenate ``pack_documents`` chunks into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity`` with token ID 0, unless their length is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids)
    )
    n_tokens = F.col("n_tokens")
    padded_ids = F.rpad(
        "ids", capacity * _ID_BYTES, F.lit(EOS_TOKEN_ID.to_bytes(_ID_BYTES, "little"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids"))
        .withColumn(
            "ids",
            F.when(F.bit_count(n_tokens) == 1, F.col("ids")).otherwise(padded_ids),
        )
    )


class DocumentChunk(NamedTuple):
    """A contiguous slice of one document's token IDs."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in the chunk."""
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split the chunk into its first ``length`` tokens and the remainder."""
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass(eq=False)
class SequenceBin:
    """A bin holding the chunks of one sequence. ``is_leftover`` marks it for repacking."""

    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)
    is_leftover: bool = False

    def take(self, chunk: DocumentChunk) -> DocumentChunk | None:
        """Add as much of ``chunk`` as fits and return the overflow, if any."""
        head, tail = chunk.cut(self.room) if chunk.length > self.room else (chunk, None)
        self.pieces.append(head)
        self.room -= head.length
        return tail


def pack_chunks(
    chunks: Iterable[DocumentChunk], settings: PackingSettings, is_last: bool
) -> Iterator[SequenceBin]:
    """Pack chunks of at most ``capacity`` tokens using best fit with a bounded number of open bins.

    Bins still open at the end are marked as leftovers, or consolidated if ``is_last`` is set.
    """
    open_bins: list[SequenceBin] = []
    for chunk in chunks:
        length = chunk.length
        if length == settings.capacity:
            yield SequenceBin(0, [chunk])
            continue
        best_fit = min(
            (seq_bin for seq_bin in open_bins if seq_bin.room >= length),
            key=_remaining_capacity,
            default=None,
        )
        if best_fit is None:
            if len(open_bins) == settings.open_windows:
                fullest = min(open_bins, key=_remaining_capacity)
                if fullest.room > settings.max_gap:
                    chunk = fullest.take(chunk)
                open_bins.remove(fullest)
                yield fullest
            open_bins.append(best_fit := SequenceBin(settings.capacity))
        best_fit.take(chunk)
        if not best_fit.room:
            open_bins.remove(best_fit)
            yield best_fit
    if is_last:
        yield from _consolidate_bins(open_bins, settings.max_gap)
        return
    for seq_bin in open_bins:
        seq_bin.is_leftover = True
        yield seq_bin


def _remaining_capacity(window: SequenceBin) -> int:
    return window.room


def _consolidate_bins(bins: list[SequenceBin], max_gap: int) -> Iterator[SequenceBin]:
    """Fill gaps larger than ``max_gap`` in the fullest bins with chunks from the emptiest ones."""
    bins = sorted(bins, key=_remaining_capacity)
    while bins:
        fullest = bins.pop(0)
        while bins and fullest.room > max_gap:
            emptiest = bins[-1]
            chunk = emptiest.pieces.pop()
            emptiest.room += chunk.length
            if overflow := fullest.take(chunk):
                emptiest.take(overflow)
            if not emptiest.pieces:
                bins.pop()
        yield fullest


def _repack_leftovers(
    packed: DataFrame, settings: PackingSettings, level: int
) -> DataFrame:
    """Return a materialized DataFrame's finished sequences plus its leftovers, repacked longest first."""
    n_tasks = max(1, math.ceil(len(packed.inputFiles()) / settings.fan_in))

    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            DocumentChunk(**row) for batch in batches for row in batch.to_pylist()
        )
        return _bins_to_record_batches(
            pack_chunks(chunks, settings, is_last=n_tasks == 1), level
        )

    # Materialize even at the last level, because sequence IDs depend on the task's partition ID.
    repacked = materialize(
        packed.where("is_leftover")
        .repartition(n_tasks, "sequence_id")
        .sortWithinPartitions(F.desc("length"), "sequence_id", "offset")
        .select(*DocumentChunk._fields)
        .mapInArrow(repack_partition, packed.schema),
        "packed",
    )
    if n_tasks > 1:
        repacked = _repack_leftovers(repacked, settings, level + 1)
    return packed.where(~F.col("is_leftover")).unionByName(repacked)


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: SubwordTokenizer, capacity: int
) -> Iterator[DocumentChunk]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            encoded = tokenizer.encode(batch["text"][row_slice], EOS_TOKEN_ID)
            for row, doc_id in enumerate(batch["doc_id"][row_slice].to_pylist()):
                token_ids = encoded.row(row).astype("<u4", copy=False)
                for start in range(0, len(token_ids), capacity):
                    yield DocumentChunk(
                        doc_id,
                        len(token_ids),
                        start,
                        token_ids[start : start + capacity].tobytes(),
                    )


def _bins_to_record_batches(
    bins: Iterator[SequenceBin], level: int
) -> Iterator[pa.RecordBatch]:
    """Convert bins to record batches, assigning sequence IDs unique across tasks and levels."""
    first_id = (
        level * _TASKS_PER_LEVEL + TaskContext.get().partitionId()
    ) * _SEQUENCES_PER_TASK

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, seq_bin in enumerate(bins, first_id):
            offset = 0
            for chunk in seq_bin.pieces:
                yield *chunk, chunk.length, sequence_id, offset, seq_bin.is_leftover
                offset += chunk.length

    for rows in batched(iter_rows(), _BATCH_ROWS):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PACKED_SCHEMA
        )
