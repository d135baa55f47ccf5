"""Size-bounded Arrow text batches and flat NumPy views for processing text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
MAX_SLICE_ROWS = 4_096

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from an Arrow list array, which must not contain nulls."""
        lengths = pc.list_value_length(list_array).to_numpy()
        return cls.of_lengths(pc.list_flatten(list_array).to_numpy(), lengths)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return RaggedArray(
        matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
    ).to_lists()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_weight``; oversized items get their own slice."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        upper_bound = cumulative_weights[start] - weights[start] + max_weight
        stop = max(
            start + 1, int(np.searchsorted(cumulative_weights, upper_bound, "right"))
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices bounded by ``max_bytes`` and ``MAX_SLICE_ROWS``, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy()
    return slice_by_weight(
        np.maximum(sizes, -(-max_bytes // MAX_SLICE_ROWS)), max_bytes
    )


def utf8_bytes(texts: pa.Array, suffix: str = "") -> RaggedArray:
    """Return the UTF-8 bytes of each text with ``suffix`` appended."""
    suffixed = pc.binary_join_element_wise(texts.cast(pa.string()), suffix, "")
    _, offsets, data = suffixed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(suffixed) + 1).astype(np.int64)
    return RaggedArray(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 8 MB, unless the session already configures a size.

    The JVM and Python both retain the memory of their largest batch, and the default is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def sanitize_text(col_name: str = "text") -> Column:
    """Return a ``text`` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias("text")


def document_key() -> Column:
    """Build a ``(doc_id, text_hash)`` key to distinguish documents with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def select_keyed_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``document_key`` fields, the sanitized ``text`` and any ``extra_cols``."""
    keyed_df = docs_df.select(document_key().alias("key"), sanitize_text(), *extra_cols)
    return keyed_df.select("key.*", *keyed_df.columns[1:])


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of ``df``, which needs a ``sanitize_text`` column.

    ``func`` must return the columns of ``schema``. Its memory use scales with ``max_bytes`` or the
    longest single text, regardless of partition size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], max_bytes):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)
