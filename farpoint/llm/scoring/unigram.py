"""Baseline scoring with a smoothed unigram model fitted on all training documents."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import RaggedArray, select_keyed_texts, map_text_batches
from farpoint.llm.words import hash_whitespace_words
from farpoint.sources.scratch import materialize

_EOS_HASH = 0
_COUNT_SLICE_BYTES = 8 * 2**20
_PREFIX_BITS = 20
_PARTIAL_SCORES_SCHEMA = "doc_id long, text_hash long, n_tokens long, n_known long, log_counts double, rare array<long>"


def score_by_word_counts(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    max_broadcast_words: int = 2**18,
) -> DataFrame:
    """Score every ``doc_id, text`` row using word counts from the rows matching ``is_training``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-sequence (EOS) token
    is appended. A token seen c times among N training tokens, V of them distinct, has probability
    ``(c + smoothing) / (N + smoothing * (V + 1))``. Words are identified by a 64-bit hash.

    The vocabulary grows with the corpus, so at most ``max_broadcast_words`` of the most frequent
    words are broadcast. The rest go through a shuffle join, which therefore has no hot keys.

    Returns, for every row, ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (N), ``base_score`` (the log10 probability of the text) and ``text_hash``. A
    null or empty text consists of the EOS token only. Duplicate rows are each counted, null ids
    pass through, a null condition is treated as false, and other columns are ignored.
    """
    training_flag = F.coalesce(is_training, F.lit(False)).alias("learns")
    texts_df = select_keyed_texts(docs, training_flag)
    vocabulary_df = materialize(
        map_text_batches(
            texts_df,
            _count_words,
            "word long, uses long, count long",
            _COUNT_SLICE_BYTES,
        )
        .groupBy("word")
        .agg(
            F.floor(F.log2(F.sum("uses"))).alias("magnitude"),
            F.sum("count").alias("count"),
        ),
        "vocabulary",
    )
    total_tokens, distinct_tokens, min_magnitude = _summarize_vocabulary(
        vocabulary_df, max_broadcast_words
    )
    is_common = F.col("magnitude") >= min_magnitude
    partial_scores_df = _score_common_words(
        texts_df, vocabulary_df.filter(is_common), smoothing
    )

    correction = F.log10((F.col("count") + smoothing) / smoothing)
    rare_scores_df = (
        partial_scores_df.select("row", F.explode("rare").alias("word"))
        .join(vocabulary_df.filter(~is_common & (F.col("count") > 0)), "word")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(correction).alias("rare_gain"))
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_gain", F.lit(0))
    log_total = math.log10(total_tokens + smoothing * (distinct_tokens + 1))
    return partial_scores_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        "text_hash",
    )


def _hash_tokens(texts: pa.Array) -> RaggedArray:
    words = hash_whitespace_words(texts)
    hashes = np.insert(words.values, words.offsets[1:], _EOS_HASH).view(np.int64)
    return RaggedArray.of_lengths(hashes, words.lengths + 1)


def _count_words(batch: pa.RecordBatch) -> list[np.ndarray]:
    tokens = _hash_tokens(batch["text"])
    words, counts = np.unique(tokens.values, return_counts=True)
    held_out_tokens = np.sort(
        tokens.values[np.repeat(~np.asarray(batch["learns"]), tokens.lengths)]
    )
    return [
        words,
        counts,
        counts - np.bincount(words.searchsorted(held_out_tokens), minlength=len(words)),
    ]


def _summarize_vocabulary(
    vocabulary_df: DataFrame, max_broadcast_words: int
) -> tuple[int, int, int]:
    """Return total and distinct training token counts and the minimum magnitude to broadcast."""
    histogram_df = vocabulary_df.groupBy("magnitude").agg(
        F.count("*"), F.sum("count"), F.count_if(F.col("count") > 0)
    )
    num_words = total_tokens = distinct_tokens = min_magnitude = 0
    for magnitude, bin_words, bin_tokens, bin_distinct in sorted(
        histogram_df.collect(), reverse=True
    ):
        num_words = num_words + bin_words
        total_tokens = total_tokens + bin_tokens
        distinct_tokens = distinct_tokens + bin_distinct
        if num_words > max_broadcast_words:
            min_magnitude = max(min_magnitude, magnitude + 1)
    return total_tokens, distinct_tokens, min_magnitude


def _score_common_words(
    texts_df: DataFrame, common_words_df: DataFrame, smoothing: float
) -> DataFrame:
    """Return materialized partial scores with a ``row`` id, treating ``rare`` words as unseen."""
    table = common_words_df.select("word", "count").toArrow().sort_by("word")
    sorted_hashes = np.append(table["word"].to_numpy(), np.iinfo(np.int64).max)
    broadcast_lookup = texts_df.sparkSession.sparkContext.broadcast(
        (
            sorted_hashes,
            np.append(table["count"].to_numpy(), -1),
            _build_prefix_index(sorted_hashes),
        )
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        tokens = _hash_tokens(batch["text"])
        counts = _lookup_counts(tokens.values, *broadcast_lookup.value)
        n_rare, n_known, log_counts = (
            np.add.reduceat(token_values, tokens.offsets[:-1])
            for token_values in (
                counts < 0,
                counts > 0,
                np.log10(np.maximum(counts, 0) + smoothing),
            )
        )
        rare_lists = RaggedArray.of_lengths(
            tokens.values[counts < 0], n_rare
        ).to_lists()
        return [
            batch["doc_id"],
            batch["text_hash"],
            tokens.lengths,
            n_known,
            log_counts,
            rare_lists,
        ]

    scored_df = map_text_batches(texts_df, score_batch, _PARTIAL_SCORES_SCHEMA)
    materialized_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    broadcast_lookup.destroy()
    return materialized_df


def _build_prefix_index(sorted_hashes: np.ndarray) -> np.ndarray:
    """Map each hash prefix to the position in ``sorted_hashes`` where its search starts."""
    prefixes = np.arange(2**_PREFIX_BITS) << (64 - _PREFIX_BITS)
    return sorted_hashes.searchsorted(prefixes).astype(np.int32)


def _lookup_counts(
    word_hashes: np.ndarray,
    sorted_hashes: np.ndarray,
    counts: np.ndarray,
    prefix_index: np.ndarray,
) -> np.ndarray:
    """Return each word's count, or -1 if it is not in ``sorted_hashes``.

    Hashes are uniformly distributed, so few lookups need to scan past their start position.
    """
    positions = prefix_index.take(word_hashes >> (64 - _PREFIX_BITS)).astype(np.intp)
    pending = np.flatnonzero(sorted_hashes.take(positions) < word_hashes)
    while len(pending):
        positions[pending] += 1
        pending = pending[sorted_hashes[positions[pending]] < word_hashes[pending]]
    return np.where(
        sorted_hashes.take(positions) == word_hashes, counts.take(positions), -1
    )
