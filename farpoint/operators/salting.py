"""Salted shuffle joins that stay balanced when the join key is heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of a long. Adaptive query execution splits partitions that are still too large.
_NUM_SALTS = 64


def with_group_summary(
    df: DataFrame,
    key: str,
    row_id: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    Unlike a window, this never shuffles a whole group to one partition: the aggregates use
    partial aggregation, and the join back is salted by ``row_id``.
    """
    salted_df = _with_salt(df, row_id)
    agg_df = salted_df.groupBy(key).agg(
        _salt_bitmask(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return _join_by_salt(
        salted_df, agg_df if having is None else agg_df.filter(having), key, "inner"
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join to a lookup table of any size with unique keys, salting ``df`` by ``row_id``."""
    salted_df = _with_salt(df, row_id)
    matched_df = salted_df.groupBy(key).agg(_salt_bitmask()).join(lookup_df, key)
    return _join_by_salt(salted_df, matched_df, key, "left")


def _with_salt(df: DataFrame, row_id: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), F.lit(_NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _join_by_salt(
    salted_df: DataFrame, groups_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on key and salt, replicating group rows only to used salts to keep small keys cheap."""
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("_salts", salt) == 1)
    replicated_df = groups_df.withColumn("_salt", F.explode_outer(used_salts)).drop(
        "_salts"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
