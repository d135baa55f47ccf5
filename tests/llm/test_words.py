import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farpoint.llm.batches import MAX_SLICE_ROWS, slice_texts
from farpoint.llm.subwords import SubwordTokenizer
from farpoint.llm.words import hash_normalized_words, hash_whitespace_words
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *"aAb.'s1 \n\t\x00\x0b\x1f",
    "  ",
    "É",
    "é",
    "\xa0",
    " ",
    "\x85",
    "区",
    "😀",
    "x" * 31,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
    max_size=5,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_whitespace_words(pa.array(["skipped", *texts])[1:])
    expected = [corpus.split_on_whitespace(text) for text in texts]
    assert hashes.lengths.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(all_words))
        == len(set(hashes.values))
        == len(set(zip(all_words, hashes.values)))
    )


def test_normalized_word_hashes_ignore_case_and_punctuation():
    hashes = hash_normalized_words(
        pa.array(["Él dijo: 42, ¿no?", "“ÉL”\xa0dijo—42\n\nNO!!!", "el dijo 42 no"])
    )
    assert np.array_equal(hashes.row(0), hashes.row(1))
    assert (hashes.row(0) != hashes.row(2)).tolist() == [True, False, False, False]


def test_slices_respect_size_limits_and_cover_each_text_once():
    texts = pa.array(["x" * 9_000, *[""] * 9_000, "y" * 5_000, "z" * 5_000])
    chunks = [texts[row_slice].to_pylist() for row_slice in slice_texts(texts, 8_192)]
    assert [text for chunk in chunks for text in chunk] == texts.to_pylist()
    assert all(len(chunk) == 1 or len("".join(chunk)) <= 8_192 for chunk in chunks)
    assert max(map(len, chunks)) == MAX_SLICE_ROWS


def test_subword_ids_match_reference_tokenizer(spark):
    tokenizer = SubwordTokenizer(spark)
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")

    @given(TEXTS_STRATEGY | st.lists(st.text()))
    @settings(deadline=None, max_examples=400)
    def assert_matches_reference(texts):
        encoded = tokenizer.encode(pa.array(texts, pa.string()), 7)
        assert [encoded.row(row).tolist() for row in range(len(texts))] == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_matches_reference()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
