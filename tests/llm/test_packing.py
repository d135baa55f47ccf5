import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farpoint.llm.packing import (
    PackingSettings,
    DocumentChunk,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import make_documents_df, generate_text


def token_ids(texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encode = tokenizer.encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def reassemble_pieces(chunks, key_col, offset_col):
    """Return the token IDs of each document or sequence, asserting its chunks are contiguous."""
    ids_by_key = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == len(ids_by_key[chunk[key_col]])
        assert 4 * chunk.length == len(chunk.ids) > 0
        ids_by_key[chunk[key_col]] += np.frombuffer(chunk.ids, "<u4").tolist()
    return ids_by_key


def packed_lengths(lengths, settings, is_last=True):
    chunks = [
        DocumentChunk(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    return [
        [chunk.length for chunk in window.pieces]
        for window in pack_chunks(chunks, settings, is_last)
    ]


@pytest.mark.parametrize(
    "settings", [PackingSettings(), PackingSettings(128, 3, 0, fan_in=2)]
)
def test_documents_round_trip_and_sequences_are_nearly_full(spark, settings):
    rng = random.Random(0)
    texts = [generate_text(rng.choice([3, 40, 300]), seed) for seed in range(200)]
    texts = dict(
        enumerate([*texts, generate_text(60_000, 0), None, "", "  é😀\n\n", "!", "!"])
    )
    chunks = pack_documents(
        make_documents_df(spark, texts.items()).repartition(5), settings
    ).collect()

    expected = token_ids(texts)
    assert reassemble_pieces(chunks, "doc_id", "start") == expected
    assert all(chunk.doc_tokens == len(expected[chunk.doc_id]) for chunk in chunks)
    sequence_lengths = sorted(
        map(len, reassemble_pieces(chunks, "sequence_id", "offset").values())
    )
    assert (
        settings.capacity - settings.max_gap
        <= sequence_lengths[1]
        <= sequence_lengths[-1]
        <= settings.capacity
    )


def test_uses_best_fit_and_flushes_fullest_window_when_none_fits():
    no_split_settings = PackingSettings(capacity=10, open_windows=2, max_gap=10)
    assert packed_lengths([5, 7, 2, 6, 4], no_split_settings) == [[7, 2], [6, 4], [5]]
    assert packed_lengths([6, 6, 3], no_split_settings) == [[6, 3], [6]]


@given(st.lists(st.integers(1, 16)), st.integers(0, 16), st.integers(1, 4))
@trials(deadline=None)
def test_preserves_token_count_and_only_last_sequence_may_exceed_max_gap(
    lengths, max_gap, open_windows
):
    sequences = packed_lengths(lengths, PackingSettings(16, open_windows, max_gap))
    assert sum(map(sum, sequences)) == sum(lengths) and all(
        min(chunk_lengths) > 0 for chunk_lengths in sequences
    )
    assert all(
        16 - max_gap <= sum(chunk_lengths) <= 16 for chunk_lengths in sequences[:-1]
    )


@pytest.mark.parametrize(
    ("rows", "n_ids"), [([(1, "a"), (1, "a")], 4), ([(None, "a b")], 1_024)]
)
def test_packs_duplicate_and_null_ids_and_skips_padding_at_power_of_two_length(
    spark, rows, n_ids
):
    ((_, n_tokens, ids),) = collect_sorted_tuples(
        assemble_sequences(pack_documents(make_documents_df(spark, rows)))
    )
    expected = token_ids(dict(rows))[rows[0][0]] * len(rows)
    assert np.frombuffer(ids, "<u4").tolist() == expected + [0] * (n_ids - n_tokens)


def test_handles_empty_input(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0


def test_sequence_ids_are_stable_after_coalesce(spark):
    chunks_df = pack_documents(
        make_documents_df(
            spark, [(doc_id, generate_text(500, doc_id)) for doc_id in range(6)]
        )
    )
    assert sorted(chunks_df.coalesce(1).collect()) == sorted(chunks_df.collect())
