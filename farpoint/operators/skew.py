"""Joins and aggregations that stay balanced under data skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from farpoint.functions.text import named
from farpoint.limits import Limits
from farpoint.sources.scratch import materialize

GROUP_KEY = "_key"

_ESTIMATED_BYTES_BY_TYPE = {"array": 1_024, "string": 256}
_VALUE_BYTES = 8
_MAX_HOT_KEYS = 65_536
_SAMPLES_PER_SLICE = 64


def group_key(columns: Sequence[str]) -> Column:
    """Build a null-safe composite string key that is equal exactly when all ``columns`` are."""
    string_cols = (F.col(name).cast("string") for name in columns)
    return F.concat_ws(
        ",", *(F.concat_ws(":", col, F.length(col)) for col in string_cols)
    )


def hash_sample(stride: int, *columns: str | Column) -> Column:
    """Return a deterministic filter for size estimates that keeps about 1 in ``stride`` values."""
    return F.pmod(F.xxhash64(*columns), F.lit(stride)) == 0


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows of each group. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= count).drop("_rank")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the input is not broadcast.

    Spark estimates sizes from compressed files, which for narrow tables can be a hundredth of the
    size of the hash table that the driver would have to build.
    """
    return df.hint("merge")


class SideTable(NamedTuple):
    """The lookup side of a join. ``rows`` is collected only if it is small enough to broadcast."""

    table: DataFrame
    rows: pa.Table | None

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast limit."""
        return self.rows is not None


def build_side_table(df: DataFrame, row_bytes: int | None = None) -> SideTable:
    """Check ``df`` against the broadcast limit, materializing it if one bounded fetch is incomplete.

    Row sizes are estimated on the executors before anything is collected. The initial fetch takes
    only rows within ``row_bytes`` (by default a generous estimate from the schema), and only as
    many of them as the limit allows.
    """
    broadcast_limit = Limits.of(df).broadcast_bytes
    default_row_bytes = sum(
        _ESTIMATED_BYTES_BY_TYPE.get(field.dataType.typeName(), 16)
        for field in df.schema
    )
    max_row_bytes = row_bytes or default_row_bytes
    row_size = sum(
        _estimate_bytes(named(field.name), field.dataType) for field in df.schema
    )
    row_fits = row_size <= max_row_bytes
    masked = df.select(
        *(F.when(row_fits, named(name)).alias(name) for name in df.columns), row_fits
    )
    collected = masked.limit(broadcast_limit // max_row_bytes + 1).toArrow()
    if (
        collected.num_rows * max_row_bytes <= broadcast_limit
        and pc.all(collected[-1], min_count=0).as_py()
    ):
        return SideTable(df, collected.select(df.columns))
    df = materialize(df, "side")
    can_broadcast = df.agg(F.sum(row_size)).first()[0] <= broadcast_limit
    return SideTable(df, df.toArrow() if can_broadcast else None)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in Arrow, in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        size = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size = F.array_size(value).cast("long") * _VALUE_BYTES
    elif isinstance(data_type, ArrayType | MapType):
        size = F.octet_length(value.cast("string")).cast("long") * _VALUE_BYTES
    else:
        return F.lit(_VALUE_BYTES)
    return F.coalesce(size, F.lit(0)) + _VALUE_BYTES


def find_hot_keys(
    keyed: DataFrame, rows_per_slice: int, slice_count_col: str, row_id: str = "id"
) -> DataFrame:
    """Return the ``GROUP_KEY`` values with well over ``rows_per_slice`` rows and their slice counts.

    Only the most frequent keys are returned, which bounds the size of the result. Omitting a key
    never affects correctness: its rows simply stay in one slice.
    """
    stride = max(1, rows_per_slice // _SAMPLES_PER_SLICE)
    return (
        keyed.filter(hash_sample(stride, row_id))
        .groupBy(GROUP_KEY)
        .agg(
            F.round(F.count("*") * (stride / rows_per_slice))
            .cast("int")
            .alias(slice_count_col)
        )
        .filter(F.col(slice_count_col) > 1)
        .orderBy(F.desc(slice_count_col), GROUP_KEY)
        .limit(_MAX_HOT_KEYS)
    )


def with_slice_count(
    keyed: DataFrame, hot_keys: DataFrame, slice_count_col: str
) -> DataFrame:
    """Add ``slice_count_col`` from a ``find_hot_keys`` result, defaulting to 1 for other keys."""
    return _join_broadcast(keyed, hot_keys).fillna(1, [slice_count_col])


def _join_broadcast(keyed: DataFrame, small_df: DataFrame) -> DataFrame:
    """Broadcast left join on ``GROUP_KEY``, using its hash as the join key.

    For a broadcast with a string key, the driver allocates a memory page of up to 64 MB even for a
    single row, and a search creates many broadcasts. With a numeric key it starts at 1 MB.
    """
    key_text = F.col(GROUP_KEY)
    key_hash = F.xxhash64(GROUP_KEY)
    small_text = F.col("_small_text")
    hashed = keyed.withColumns({GROUP_KEY: key_hash, "_key_text": key_text})
    lookup = small_df.withColumns(
        {"_small_key": key_hash, "_small_text": key_text}
    ).drop(GROUP_KEY)
    # Use between(), because an equality predicate would make the strings part of the join key again.
    same_text = F.col("_key_text").between(small_text, small_text)
    joined = hashed.join(
        F.broadcast(lookup),
        (F.col(GROUP_KEY) == F.col("_small_key")) & same_text,
        "left",
    )
    return joined.withColumn(GROUP_KEY, F.col("_key_text")).drop(
        "_key_text", "_small_key", "_small_text"
    )


def assign_slice(slice_count_col: str, row_id: str = "id") -> Column:
    """Return the slice (salt value) for a row on the salted side of a join."""
    return F.pmod(F.hash(row_id), F.col(slice_count_col))


def all_slices(slice_count_col: str) -> Column:
    """Return an array of all slices of a key, for the replicated side of a join."""
    return F.sequence(F.lit(0), F.col(slice_count_col) - 1)


def cluster_by(df: DataFrame, by: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition ``num_rows`` rows by group, salting hot groups across several partitions."""
    keyed = df.withColumn(GROUP_KEY, group_key(by))
    limits = Limits.of(df)
    sliced = with_slice_count(
        keyed, find_hot_keys(keyed, limits.tile_rows, "_slices"), "_slices"
    )
    num_partitions = limits.tasks_for(num_rows)
    return sliced.repartition(num_partitions, GROUP_KEY, assign_slice("_slices")).drop(
        GROUP_KEY, "_slices"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_id: str = "id",
    row_bytes: int | None = None,
) -> DataFrame:
    """Null-safe left join to a lookup table with one row per key.

    A small ``lookup`` is broadcast. A large one is shuffled, with hot keys salted by ``row_id`` to
    spread them across tasks. Pass ``row_bytes`` if the rows of ``lookup`` are unusually large.
    """
    side_table = build_side_table(
        lookup.withColumn(GROUP_KEY, group_key(on)).drop(*on), row_bytes
    )
    return join_side_table(df, side_table, on, row_id)


def join_side_table(
    df: DataFrame, side_table: SideTable, on: Sequence[str], row_id: str = "id"
) -> DataFrame:
    """Run ``lookup_join`` against a prebuilt side table with ``GROUP_KEY`` in place of ``on``."""
    keyed = df.withColumn(GROUP_KEY, group_key(on))
    if side_table.is_small:
        local_df = df.sparkSession.createDataFrame(
            side_table.rows, side_table.table.schema
        )
        return _join_broadcast(keyed, local_df).drop(GROUP_KEY)

    hot_keys = find_hot_keys(keyed, Limits.of(df).task_rows, "_slices", row_id)
    salted = with_slice_count(keyed, hot_keys, "_slices").withColumn(
        "_slice", assign_slice("_slices", row_id)
    )
    replicated = with_slice_count(side_table.table, hot_keys, "_slices").withColumn(
        "_slice", F.explode(all_slices("_slices"))
    )
    join_keys = [GROUP_KEY, "_slices", "_slice"]
    return salted.join(replicated, join_keys, "left").drop(*join_keys)
