"""Helpers for joining wide document rows to narrow key and lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.limits import Limits
from farpoint.operators.salting import salted_lookup
from farpoint.sources.scratch import materialize

_BROADCAST_BYTES_PER_KEY = 64


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose ``key`` is (``semi``) or is not (``anti``) in the single-column ``keys_df``.

    The keys are counted and, if few enough, broadcast to avoid shuffling the wide rows.
    """
    keys_df = materialize(keys_df.toDF("key"), "keys")
    keyed_df = df.select(key.alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(
        F.broadcast(keys_df) if _is_broadcastable(keys_df) else keys_df, "key", how
    ).select("row.*")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join a lookup table with one number per key: broadcast if small, otherwise salted."""
    lookup_df = materialize(lookup_df, "numbers")
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_lookup(df, lookup_df, key, row_id)


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() * _BROADCAST_BYTES_PER_KEY <= Limits.of(df).broadcast_bytes
