"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of a text or a language. N-grams are 1 to 5 bytes long and
are taken from the lowercased letters, with a single space between words. The distance from a text
to a language is the sum of the rank differences of the text's n-grams (the out-of-place measure).
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.batches import (
    document_key,
    map_text_batches,
    concat_ranges,
    run_starts,
    slice_texts,
    sanitize_text,
)
from farpoint.llm.joins import filter_by_keys
from farpoint.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 5
_MAX_LANGUAGES = 1_024
_SLICE_BYTES = 2**18
_COUNT_BITS, _INDEX_BITS = 21, 30

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles for all languages, stored as parallel arrays sorted by n-gram.

    Attributes:
        languages: language names, in alphabetical order.
        size: maximum number of n-grams per profile, and the distance penalty for a missing n-gram.
    """

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def classify(
        self, texts: pa.Array, max_ngrams: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest language and its score, ``1 - distance / max_distance``."""
        text_ids, ngrams, ranks = _top_ngrams(texts, min(max_ngrams, self.size))
        encoded = pa.array(ngrams).dictionary_encode()
        left, right = (
            np.searchsorted(self.grams, encoded.dictionary, side)[encoded.indices]
            for side in ("left", "right")
        )
        profile_idx = concat_ranges(left, right - left)
        query_idx = np.repeat(np.arange(len(ngrams)), right - left)
        num_classes = len(self.languages) + 1
        similarity = np.bincount(
            text_ids[query_idx] * num_classes + self.language_numbers[profile_idx],
            self.size - np.abs(self.ranks[profile_idx] - ranks[query_idx]),
            len(texts) * num_classes,
        ).reshape(len(texts), num_classes)
        ngrams_per_text = np.bincount(text_ids, minlength=len(texts))
        nearest = np.where(ngrams_per_text > 0, similarity.argmax(axis=1), -1)
        scores = similarity.max(axis=1) / (self.size * np.maximum(ngrams_per_text, 1))
        return np.array([*self.languages, UNDETERMINED], object)[nearest], scores


def train_profiles(
    labelled_df: DataFrame, size: int = 4_000, documents_per_language: int = 2_000
) -> LanguageProfiles:
    """Train one profile of ``size`` n-grams per language from ``doc_id, text, lang`` rows.

    Languages with more than ``documents_per_language`` rows are deterministically downsampled to
    about that many, so rare languages stay represented. Rows with a null ``lang`` or no letters are
    ignored. Frequency ties are broken by shorter n-gram first, then by byte order.
    """
    df = labelled_df.select("doc_id", "lang", sanitize_text()).filter(
        F.col("lang").isNotNull()
    )
    lang_counts = df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    fractions = {lang: documents_per_language / count for lang, count in lang_counts}
    fraction_map = F.create_map(
        *(F.lit(value) for entry in fractions.items() for value in entry)
    )
    uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    sample = df.filter(
        uniform_hash < fraction_map.cast("map<string, double>")[F.col("lang")]
    )

    by_frequency = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    entries = (
        map_text_batches(
            sample, _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", (F.row_number().over(by_frequency) - 1).alias("rank"))
        .filter(F.col("rank") < size)
        .toArrow()
        .sort_by("gram")
    )
    languages, language_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy()
    return LanguageProfiles(tuple(languages), size, ngrams, language_ids, ranks)


def predict_language(profiles: LanguageProfiles, max_ngrams: int = 300) -> Column:
    """Predict ``struct<lang_pred, score>`` from the top ``max_ngrams`` n-grams of the full ``text``.

    The score is 1 if every n-gram has the same rank in the language profile and 0 if the profile
    contains none of them. Null texts and texts without letters get ``und`` with score 0, as does
    every text if the profiles are empty. Ties are broken alphabetically by language.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        labels = np.empty(len(texts), object)
        scores = np.empty(len(texts))
        for chunk in slice_texts(texts, _SLICE_BYTES):
            labels[chunk], scores[chunk] = profiles.classify(texts[chunk], max_ngrams)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(sanitize_text())


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row, as defined by ``predict_language``.

    Predictions depend only on ``text``. Null and duplicate ids pass through, and other columns are
    ignored.
    """
    predictions = docs.select("doc_id", predict_language(profiles).alias("guess"))
    return predictions.select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    allowed_languages: Collection[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep the rows of ``docs`` in ``allowed_languages`` (default: any trained language), unchanged.

    Drops texts without letters and texts scoring below ``min_score``, such as noise or a script
    that no profile covers. If the profiles are empty and no languages are specified, there is no
    basis for rejecting a text with letters, so all such texts are kept.
    """
    if allowed_languages is None and not profiles.languages:
        _log.warning(
            "no language was learned, so only texts without letters are removed"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = docs.select(
        document_key().alias("key"), predict_language(profiles).alias("guess")
    )
    predictions = materialize(predictions, "languages")
    prediction = F.col("guess")
    languages = list(
        profiles.languages if allowed_languages is None else allowed_languages
    )
    rejected = predictions.filter(
        ~prediction.lang_pred.isin(languages) | (prediction.score < min_score)
    )
    return filter_by_keys(docs, document_key(), rejected.select("key"), "anti")


def _count_ngrams_by_language(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    languages = batch["lang"].dictionary_encode()
    language_ids, ngrams, counts = _count_ngrams(
        batch["text"], languages.indices.to_numpy()
    )
    return languages.dictionary.take(language_ids), ngrams, counts


def _normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to space-delimited lowercase words and concatenate them as UTF-8 bytes.

    Returns the buffer, with zero padding after each text, and each text's unpadded byte length.
    """
    padding = _MAX_NGRAM_LENGTH - 1
    padded = [f" {text} {' ' * padding}" for text in pc.utf8_lower(texts).to_pylist()]
    ends = np.cumsum([len(text) for text in padded])
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    codepoints = np.where(is_letter, codepoints, ord(" "))
    codepoints[ends[:, None] - np.arange(1, padding + 1)] = 0
    keep_mask = (codepoints != ord(" ")) | (np.roll(codepoints, 1) != ord(" "))
    utf8_bytes = np.frombuffer(
        codepoints[keep_mask].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return (
        utf8_bytes,
        np.diff(np.flatnonzero(utf8_bytes == 0)[::padding], prepend=-padding) - padding,
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group, given one group id per text.

    Returns group ids, n-grams and counts, ordered by n-gram length, group id and n-gram. Only the
    longest n-grams need sorting, since the shorter ones are their prefixes.
    """
    utf8_bytes, text_lengths = _normalize_to_bytes(texts)
    num_windows = len(utf8_bytes) - _MAX_NGRAM_LENGTH + 1
    keys = np.zeros(num_windows, np.int64)
    for position in range(_MAX_NGRAM_LENGTH):
        keys <<= 8
        keys |= utf8_bytes[position : position + num_windows]
    keys = keys[utf8_bytes[:num_windows] != 0]
    keys |= np.repeat(group_ids.astype(np.int64) << 8 * _MAX_NGRAM_LENGTH, text_lengths)
    keys.sort()

    results = []
    total = len(keys)
    first_indices = np.arange(len(keys))
    for length in range(_MAX_NGRAM_LENGTH, 0, -1):
        runs = run_starts(keys)
        keys = keys[runs]
        first_indices = first_indices[runs]
        ngrams = keys & (256**length - 1)
        is_valid = ((ngrams & 0xFF) != 0) & (ngrams != ord(" "))
        counts = np.diff(first_indices, append=total)
        results.append(
            (keys[is_valid] >> 8 * length, ngrams[is_valid], counts[is_valid])
        )
        keys >>= 8
    return tuple(np.concatenate(column[::-1]) for column in zip(*results))


def _top_ngrams(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, n-gram and rank of each text's ``size`` most frequent n-grams."""
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    inverted_counts = np.maximum(2**_COUNT_BITS - counts, 0)
    sorted_keys = np.sort(
        (text_ids << _COUNT_BITS | inverted_counts) << _INDEX_BITS
        | np.arange(len(ngrams))
    )
    ngrams_per_text = np.bincount(text_ids, minlength=len(texts))
    top_sizes = np.minimum(ngrams_per_text, size)
    top_idx = sorted_keys[
        concat_ranges(np.cumsum(ngrams_per_text) - ngrams_per_text, top_sizes)
    ] & (2**_INDEX_BITS - 1)
    return (
        text_ids[top_idx],
        ngrams[top_idx],
        concat_ranges(np.zeros_like(top_sizes), top_sizes),
    )
