"""Filter a large, wide table by a set of keys without shuffling the non-matching rows.

Key sets of up to a few megabytes are broadcast directly. Larger ones are broadcast as a
bounded-size Bloom filter, which still resolves nearly every row map-side. ``keys`` must contain
only the key columns, named as in ``rows``, and may contain duplicates.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.limits import Limits
from farpoint.operators.projection import drop_columns
from farpoint.operators.skew import prevent_broadcast

# Hash table overhead per entry, excluding the key's own bytes.
_ENTRY_BYTES = 32
# Each key sets a few bits of one 64-bit word. At two keys per word, the false positive rate is
# 1 in 2,000.
_BITS_PER_KEY = 5
_KEYS_PER_WORD = 2
_WORDS_PER_BLOCK = 64
# The filter passes through the driver for every job that uses it, so above 1 MB it is packed
# more densely, up to a false positive rate of 1 in 30.
_SPARSE_WORDS, _MOST_KEYS_PER_WORD = 2**17, 8
# Above this many keys, a Bloom filter is cheaper to broadcast than the key hashes.
_MAX_DIGESTS = 2**17
# The equivalent limit for full keys. The driver builds a hash table three times this size.
_MAX_KEY_BYTES = 2**22


def key_bytes(*columns: str) -> Column:
    """Estimate the bytes that one row's key counts against the broadcast limit."""
    return (
        sum(F.octet_length(F.col(name).cast("string")) for name in columns)
        + _ENTRY_BYTES
    )


def anti_join(rows: DataFrame, keys: DataFrame, size: int | None = None) -> DataFrame:
    """Anti-join two materialized tables. ``size`` is the sum of ``key_bytes``, if known."""
    if size is None:
        size = keys.agg(F.sum(key_bytes(*keys.columns))).first()[0]
    if not size:
        return rows
    if size <= min(_MAX_KEY_BYTES, Limits.of(rows).broadcast_bytes):
        return rows.join(F.broadcast(keys), keys.columns, "left_anti").to(rows.schema)
    joined_df, may_match = _through_filter(rows, keys, keys.count())
    misses, hits = (
        joined_df.filter(cond).to(rows.schema) for cond in (~may_match, may_match)
    )
    return misses.unionByName(
        hits.join(prevent_broadcast(keys), keys.columns, "left_anti")
    )


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, count: int, also: Column | None = None
) -> DataFrame:
    """Keep rows that match ``keys`` or satisfy ``also``, allowing a few false positives.

    ``count`` is an upper bound on the number of keys. ``rows`` is never shuffled, regardless of
    how many keys there are.
    """
    if count > _MAX_DIGESTS or count * _ENTRY_BYTES > Limits.of(rows).broadcast_bytes:
        joined_df, may_match = _through_filter(rows, keys, count)
    else:
        key_hash = _digest(rows, keys)
        hashes_df = keys.select(key_hash.alias("_digest"))
        join_cond = key_hash == F.col("_digest")
        if also is None:
            return rows.join(F.broadcast(hashes_df), join_cond, "left_semi")
        joined_df = rows.join(F.broadcast(hashes_df.distinct()), join_cond, "left")
        may_match = F.col("_digest").isNotNull()
    filtered_df = joined_df.filter(may_match if also is None else may_match | also)
    return drop_columns(filtered_df, "_digest", "_block", "_words")


def _digest(rows: DataFrame, keys: DataFrame) -> Column:
    """Hash the key columns, cast to a common type so that both tables hash consistently."""
    common_schema = rows.select(*keys.columns).union(keys).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _through_filter(
    rows: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter of ``keys`` and join each row to its block of the filter.

    Returns the joined DataFrame and the membership predicate to evaluate on it.
    """
    num_words = max(
        min(count // _KEYS_PER_WORD, _SPARSE_WORDS), count // _MOST_KEYS_PER_WORD
    )
    num_words = min(num_words, Limits.of(rows).broadcast_bytes // 8)
    words = np.zeros(
        (max(1, num_words // _WORDS_PER_BLOCK), _WORDS_PER_BLOCK), np.int64
    )

    key_hash = _digest(rows, keys)
    one = F.lit(1).cast("long")
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(words.size)
    ).cast("int")
    bits = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, n) for n in bits),
    )
    populated = (
        keys.groupBy(word_index.alias("place"))
        .agg(F.bit_or(mask).alias("word"))
        .toArrow()
    )
    words.flat[populated["place"].to_numpy()] = populated["word"].to_numpy()

    blocks = pa.table({"_block": np.arange(len(words)), "_words": list(words)})
    bloom_df = F.broadcast(rows.sparkSession.createDataFrame(blocks))
    joined_df = rows.join(
        bloom_df, F.floor(word_index / _WORDS_PER_BLOCK) == F.col("_block")
    )
    return (
        joined_df,
        F.get("_words", word_index % _WORDS_PER_BLOCK).bitwiseAND(mask) == mask,
    )
