"""Train the attention model on a corpus, and score documents with it."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import (
    RaggedArray,
    select_keyed_texts,
    map_text_batches,
    matrix_to_list_array,
    slice_texts,
)
from farpoint.llm.learning import Weights
from farpoint.llm.scoring.attention import SPARSE_TABLES, AttentionModel, ModelConfig
from farpoint.llm.scoring.sparse import SparseAdam
from farpoint.llm.subwords import SubwordTokenizer
from farpoint.llm.words import mix64
from farpoint.sources.scratch import materialize

_TRAIN_BATCH_SIZE = 128
# Shard count and shard size grow at the same rate until the maximum size is reached. More shards
# increase parallelism, but each model replica only trains on its own shard.
_MIN_SHARD_TOKENS = 2**18
_MAX_SHARD_TOKENS = 2**26


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the attention model.

    Attributes:
        start_windows: maximum number of windows in the warm-start sample, which gives all tasks
            the same initial weights.
        start_steps: number of gradient steps on the warm-start sample.
        passes: number of epochs after the warm start. Each epoch reshards the corpus, trains one
            model replica on every window of each shard, and averages the replicas.
    """

    start_windows: int = 32_768
    start_steps: int = 500
    passes: int = 1
    seed: int = 0


@dataclass(frozen=True)
class TokenizedCorpus:
    """A materialized corpus with columns ``doc_id``, ``text_hash``, ``learns`` and ``ids``.

    ``learns`` flags the training rows, and ``ids`` holds the packed token ids of each text followed
    by an end-of-sequence (EOS) token. ``forms`` is ``SubwordTokenizer.forms`` plus an EOS entry.
    """

    rows: DataFrame
    forms: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that can hold every token id."""
        return _token_id_dtype(len(self.forms))


def tokenize_corpus(
    docs: DataFrame, is_training: Column, tokenizer_path: str | None = None
) -> TokenizedCorpus:
    """Tokenize ``doc_id, text`` rows once and flag the training rows; a null flag is false."""
    tokenizer = SubwordTokenizer(docs.sparkSession, tokenizer_path)
    eos_id = len(tokenizer.forms)
    forms = np.append(tokenizer.forms, tokenizer.forms.max())

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = tokenizer.encode(batch["text"], eos_id)
        ids = RaggedArray(ids.values.astype(_token_id_dtype(eos_id + 1)), ids.offsets)
        packed_ids = [ids.row(i).tobytes() for i in range(len(batch))]
        return [batch["doc_id"], batch["text_hash"], batch["learns"], packed_ids]

    texts_df = select_keyed_texts(docs, is_training.alias("learns"))
    tokens_df = map_text_batches(
        texts_df,
        encode_batch,
        "doc_id long, text_hash long, learns boolean, ids binary",
    )
    with closing(tokenizer):
        return TokenizedCorpus(materialize(tokens_df, "tokens"), forms)


def train_model(
    corpus: TokenizedCorpus,
    config: ModelConfig = ModelConfig(),
    settings: TrainingSettings = TrainingSettings(),
) -> AttentionModel:
    """Train on the flagged rows. If there are none, the model is uniform over all subwords.

    Shard assignment and the order within each shard are derived from a hash of each document, so
    the result does not depend on input order or partitioning.
    """
    corpus = replace(corpus, rows=corpus.rows.filter("learns"))
    counts = _count_token_ids(corpus)
    model = AttentionModel.from_counts(counts, corpus.forms, config, settings.seed)
    if not counts.any():
        return model
    fraction = 2 * settings.start_windows * config.stride / counts.sum()
    model = replace(model, weights=_fit_sample(corpus, model, fraction, settings))
    num_tokens = counts.sum()
    num_shards = math.ceil(
        max(math.sqrt(num_tokens / _MIN_SHARD_TOKENS), num_tokens / _MAX_SHARD_TOKENS)
    )
    for epoch in range(1, settings.passes + 1):
        model = replace(
            model, weights=_fit_shards(corpus, model, num_shards, settings.seed + epoch)
        )
    return model


def score_documents(corpus: TokenizedCorpus, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``n_subwords`` and the log10 probability ``score`` of each full text.

    Every subword and the EOS token are scored exactly once, regardless of text length. A null or
    empty text consists of the EOS token only. Null and duplicate ids pass through; the last column,
    ``text_hash``, distinguishes such rows. Empty input returns no rows, and extra input columns are
    dropped during tokenization.
    """
    id_dtype = corpus.id_type

    @F.arrow_udf("double")
    def score_udf(packed_ids: pa.Array) -> pa.Array:
        scores = np.empty(len(packed_ids))
        for row_slice, sequences in _unpack_token_ids(packed_ids, id_dtype):
            scores[row_slice] = model.log10_probabilities(sequences)
        return pa.array(scores)

    n_subwords = (
        (F.octet_length("ids") / id_dtype.itemsize).cast("long").alias("n_subwords")
    )
    return corpus.rows.select(
        "doc_id", n_subwords, score_udf("ids").alias("score"), "text_hash"
    )


def _token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size).newbyteorder("<")


def _unpack_token_ids(
    packed_ids: pa.Array, id_dtype: np.dtype
) -> Iterator[tuple[slice, RaggedArray]]:
    for row_slice in slice_texts(packed_ids):
        ids = np.frombuffer(b"".join(packed_ids[row_slice].to_pylist()), id_dtype)
        lengths = (
            pc.binary_length(packed_ids[row_slice]).to_numpy() // id_dtype.itemsize
        )
        yield row_slice, RaggedArray.of_lengths(ids, lengths)


def _count_token_ids(corpus: TokenizedCorpus) -> np.ndarray:
    vocabulary_size = len(corpus.forms)
    id_dtype = corpus.id_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size)
        for batch in batches:
            for _, sequences in _unpack_token_ids(batch["ids"], id_dtype):
                counts += np.bincount(sequences.values, minlength=vocabulary_size)
        yield _entries(counts)

    return _sum_over_tasks(corpus.rows.select("ids"), count_partition, vocabulary_size)


def _entries(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"place": indices, "value": vector[indices].astype(np.float64)}
    )


def _sum_over_tasks(df: DataFrame, partition_fn: Callable, size: int) -> np.ndarray:
    """Sum the length-``size`` vectors that ``partition_fn`` yields as sparse ``_entries``."""
    sums = (
        df.mapInArrow(partition_fn, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _with_shuffle_key(corpus: TokenizedCorpus, seed: int) -> DataFrame:
    return corpus.rows.select(
        F.xxhash64("doc_id", "text_hash", F.lit(seed)).alias("key"), "ids"
    )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that boundaries depend only on row sizes, not on the input batching."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        *full_slices, last_slice = slice_texts(combined["ids"])
        yield from (combined[row_slice] for row_slice in full_slices)
        remainder = [combined[last_slice]]
    yield from remainder


def _sample_windows(
    batches: Iterator[pa.RecordBatch],
    model: AttentionModel,
    fraction: float,
    id_dtype: np.dtype,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deterministically sample a fraction of the windows in rows from ``_with_shuffle_key``.

    Yields batches of random draws and their windows, each sorted by draw.
    """
    for batch in batches:
        for row_slice, sequences in _unpack_token_ids(batch["ids"], id_dtype):
            ids, starts = model.lay_out(sequences)
            keys = batch["key"][row_slice].to_numpy() - starts.offsets[:-1]
            keys = keys[starts.owners] + np.arange(len(starts.values))
            # A double has 53 bits of precision; with more, a draw could round up to 1 and its
            # window would be dropped.
            draws = (mix64(keys.view(np.uint64)) >> 11) / 2.0**53
            sampled = np.flatnonzero(draws < fraction)
            sampled = sampled[np.argsort(draws[sampled])]
            yield draws[sampled], model.cut(ids, starts.values[sampled])


def _fit_sample(
    corpus: TokenizedCorpus,
    model: AttentionModel,
    fraction: float,
    settings: TrainingSettings,
) -> Weights:
    id_dtype = corpus.id_type

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for draws, windows in _sample_windows(batches, model, fraction, id_dtype):
            yield pa.record_batch(
                {"draw": draws, "window": matrix_to_list_array(windows)}
            )

    sample_df = _with_shuffle_key(corpus, settings.seed).mapInArrow(
        sample_partition, "draw double, window array<long>"
    )
    window_lists = (
        sample_df.orderBy("draw", "window")
        .limit(settings.start_windows)
        .toArrow()["window"]
    )
    windows = RaggedArray.of_lists(window_lists).values.reshape(
        -1, model.shape.context + 1
    )
    rng = np.random.default_rng(settings.seed)
    batch_size = min(_TRAIN_BATCH_SIZE, len(windows))
    optimizer = SparseAdam(model.weights, SPARSE_TABLES)
    num_steps = settings.start_steps if batch_size else 0
    for step in range(num_steps):
        gradients = model.gradients(optimizer.weights, rng.choice(windows, batch_size))
        optimizer.step(gradients, rate=0.02 * (1 - step / num_steps))
    return optimizer.weights


def _fit_shards(
    corpus: TokenizedCorpus, model: AttentionModel, num_shards: int, seed: int
) -> Weights:
    """Train one replica per shard, then average each parameter row weighted by its step count."""
    id_dtype = corpus.id_type
    initial_weights = model.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = SparseAdam(initial_weights, SPARSE_TABLES)
        for _, windows in _sample_windows(_rebatch(batches), model, 1, id_dtype):
            for start in range(0, len(windows), _TRAIN_BATCH_SIZE):
                batch = windows[start : start + _TRAIN_BATCH_SIZE]
                optimizer.step(model.gradients(optimizer.weights, batch), rate=0.003)
        weighted_tables = (
            steps[:, None]
            * np.column_stack([np.ones(len(steps)), optimizer.weights[name]])
            for name, steps in optimizer.steps.items()
        )
        yield _entries(np.concatenate([table.ravel() for table in weighted_tables]))

    ends = np.cumsum([len(value) + value.size for value in initial_weights.values()])
    sharded_df = _with_shuffle_key(corpus, seed).repartitionById(
        num_shards, F.pmod("key", F.lit(num_shards)).cast("int")
    )
    sums = np.split(
        _sum_over_tasks(
            sharded_df.sortWithinPartitions("key"), train_partition, ends[-1]
        ),
        ends[:-1],
    )
    return {
        name: _average_weights(value, total)
        for (name, value), total in zip(initial_weights.items(), sums)
    }


def _average_weights(initial: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each row's step-weighted mean; rows with no steps keep their ``initial`` value."""
    initial_rows = np.column_stack([initial])
    steps, weighted_sums = np.hsplit(
        sums.reshape(len(initial_rows), 1 + initial_rows.shape[1]), [1]
    )
    means = np.where(steps > 0, weighted_sums / np.maximum(steps, 1), initial_rows)
    return means.reshape(initial.shape).astype(initial.dtype)
