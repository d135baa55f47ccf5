"""Byte-level BPE encoding of full texts, with a cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from farpoint.llm.batches import RaggedArray, slice_texts, utf8_bytes
from farpoint.llm.words import hash_spans

_DEFAULT_FILE = "byte_bpe_50k.json"
_SPACE_SYMBOL = "Ġ"
_CACHE_SLOTS = 2**22
_MAX_CACHED_WORDS = 3 * 2**19
_MAX_CACHED_IDS = 6 * 2**20
_BYTES_PER_CALL = 2**15


class SubwordTokenizer:
    """A tokenizer that is broadcast to executors, so only the driver needs the tokenizer file.

    Workers cache tokenized words across tasks until ``close`` is called.

    Args:
        path: a byte-level BPE file for the ``tokenizers`` library, with no normalizer or prefix
            space. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Attributes:
        forms: for each token id, a code for its letter case and whether it has a leading space.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        tokenizer_file = Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE))
        config = json.loads(content := tokenizer_file.read_bytes())
        if not _splits_at_spaces(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        # Each character in these token strings represents one byte.
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        for added_token in config["added_tokens"]:
            id_to_token[added_token["id"]] = (
                added_token["content"].encode().decode("latin-1")
            )
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        self.forms = np.array([_token_variant(token) for token in tokens], np.int8)
        token_byte_lengths = np.array([len(token) for token in tokens])
        self._shared = spark.sparkContext.broadcast(
            {"tokenizer": (content, token_byte_lengths)}
        )

    def encode(self, texts: pa.Array, eos_id: int) -> RaggedArray:
        """Return each text's token ids, identical to the tokenizer's output, plus ``eos_id``."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(*state["tokenizer"])
        ids = state["encoder"].encode(texts)
        ids_with_eos = np.insert(ids.values.astype(np.uint32), ids.offsets[1:], eos_id)
        return RaggedArray.of_lengths(ids_with_eos, ids.lengths + 1)

    def close(self) -> None:
        """Destroy the broadcast to free worker memory. Materialize encoded DataFrames first."""
        self._shared.destroy()


def _token_variant(token: str) -> int:
    stripped = token.removeprefix(_SPACE_SYMBOL)
    case = [stripped.isupper(), stripped.istitle(), stripped.islower(), True].index(
        True
    )
    return 2 * case + (stripped != token)


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            set(token["content"]).isdisjoint(" \n,.")
            for token in config["added_tokens"]
        )
    )


class _CachingEncoder:
    """An encoder that caches token ids per word, keyed by a 64-bit hash.

    There is no eviction, since the first words seen include the frequent ones. Word ids start at 1,
    and the low bits of a hash select the slot that stores the word id.
    """

    def __init__(self, content: bytes, token_byte_lengths: np.ndarray) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._token_bytes = token_byte_lengths
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._count = 1
        self._hashes = np.zeros(_MAX_CACHED_WORDS, np.uint64)
        self._offsets = np.zeros(_MAX_CACHED_WORDS, np.int32)
        self._ids = np.zeros(
            _MAX_CACHED_IDS, np.min_scalar_type(len(token_byte_lengths))
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes, text_offsets = utf8_bytes(texts)
        word_offsets = _safe_split_offsets(text_bytes, text_offsets)
        hashes = hash_spans(text_bytes, word_offsets[:-1], np.diff(word_offsets))
        word_ids = self._slots.take(
            (hashes & (_CACHE_SLOTS - 1)).view(np.int64)
        ).astype(np.intp)

        misses = np.flatnonzero(self._hashes.take(word_ids) != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        word_ids[misses] = self._count + inverse
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)
        new_words = pa.LargeStringArray.from_buffers(len(hashes), *buffers).take(
            misses[first_indices]
        )
        self._append(new_hashes, self._tokenize(new_words))

        ids_by_word = RaggedArray(self._ids, self._offsets).take(word_ids)
        return RaggedArray(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _append(self, hashes: np.ndarray, ids: RaggedArray) -> None:
        """Store words under the next word ids. If the cache is full, the next call overwrites them."""
        start = self._count
        end = self._count + len(hashes)
        self._ids = _written(self._ids, self._offsets[start], ids.values)
        self._offsets = _written(
            self._offsets, start, self._offsets[start] + ids.offsets
        )
        if end <= _MAX_CACHED_WORDS and self._offsets[end] <= _MAX_CACHED_IDS:
            slots = hashes & (_CACHE_SLOTS - 1)
            insertable = np.flatnonzero(self._slots[slots] == 0)
            self._slots[slots[insertable]] = start + insertable
            self._hashes[start:end], self._count = hashes, end

    def _tokenize(self, words: pa.Array) -> RaggedArray:
        id_chunks = [np.empty(0, np.uint32)]
        for word_slice in slice_texts(words, _BYTES_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [np.asarray(words[word_slice]).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        token_ends = np.cumsum(self._token_bytes[ids])
        return RaggedArray(
            ids, np.searchsorted(token_ends, utf8_bytes(words).offsets, "right")
        )


def _written(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at index ``start`` and return the array, growing it if needed."""
    if start + len(values) > len(array):
        array = np.pad(array, (0, 2 * len(values)))
    array[start : start + len(values)] = values
    return array


def _safe_split_offsets(text_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the word boundaries where splitting preserves tokenization.

    A token never spans a visible character and the whitespace after it, or a letter and a following
    comma or period. Visible characters include printable ASCII and U+00C0 to U+07FF.
    """
    is_visible = (text_bytes > 0x20) & (text_bytes < 0x7F)
    is_visible[1:] |= (text_bytes[:-1] >= 0xC3) & (text_bytes[:-1] <= 0xDF)
    is_letter = (text_bytes | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    for preceding_mask, (delimiter_a, delimiter_b) in (
        (is_visible, b" \n"),
        (is_letter, b",."),
    ):
        is_boundary[1:-1] |= preceding_mask[:-1] & (
            (text_bytes[1:] == delimiter_a) | (text_bytes[1:] == delimiter_b)
        )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
