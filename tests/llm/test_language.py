from collections import Counter

import pytest

from farpoint.llm.language import identify_languages, filter_by_language, train_profiles
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    add_conflicting_columns,
    make_documents_df,
    collect_by_key,
    generate_text,
)

LANGUAGES = sorted(SYLLABLES)
TRAINING_ROWS = [
    (key, generate_text(60, key, LANGUAGES[key % 3]), LANGUAGES[key % 3])
    for key in range(60)
]


def labelled(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, lang string")
    )


def ranks(texts, size):
    counts = Counter()
    for text in texts:
        letters = "".join(char if char.isalpha() else " " for char in text.lower())
        encoded = f" {' '.join(letters.split())} ".encode()
        counts.update(
            encoded[i : i + n] for n in range(1, 6) for i in range(len(encoded) - n + 1)
        )
    del counts[b" "]
    sorted_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:size])}


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [
        (90, None, "en"),
        (91, "12 34", "xx"),
        (92, "unlabelled", None),
        (None, "", "de"),
    ]
    return train_profiles(labelled(spark, TRAINING_ROWS + invalid_rows), size=800)


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    reference_profiles = {
        language: ranks([t for _, t, label in TRAINING_ROWS if label == language], 800)
        for language in LANGUAGES
    }

    def predict(text):
        doc_profile = ranks([text], 300)
        distances = {
            language: sum(
                abs(profile[ngram] - rank) if ngram in profile else 800
                for ngram, rank in doc_profile.items()
            )
            for language, profile in reference_profiles.items()
        }
        nearest = min(distances, key=distances.get)
        return nearest, pytest.approx(1 - distances[nearest] / (800 * len(doc_profile)))

    texts = [
        f"{generate_text(n, n, LANGUAGES[n % 3]).title()}, 42!\x00{generate_text(3, n)}"
        for n in range(40)
    ]
    texts += [
        "区",
        "e",
        f"{generate_text(50, 0, 'ru')} {generate_text(60_000, 0, 'de')}",
    ]
    predictions = collect_by_key(
        identify_languages(make_documents_df(spark, enumerate(texts)), profiles)
    )
    assert predictions == {key: predict(text) for key, text in enumerate(texts)}


def test_held_out_accuracy_with_small_training_sample(spark):
    sampled_profiles = train_profiles(
        labelled(spark, TRAINING_ROWS), documents_per_language=8
    )
    rows = [
        (key, generate_text(6, 1_000 + key, LANGUAGES[key % 3])) for key in range(300)
    ]
    predictions = collect_by_key(
        identify_languages(make_documents_df(spark, rows), sampled_profiles),
        "lang_pred",
    )
    assert (
        sum(language == LANGUAGES[key % 3] for key, language in predictions.items())
        >= 297
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, profiles):
    english_row = (1, generate_text(9, 0))
    german_row = (None, generate_text(9, 0, "de"))
    unknown_rows = [(2, None), (3, ""), (4, "12 ² _ 😀"), (5, "区区区 区")]
    docs_df = make_documents_df(
        spark, [english_row, english_row, german_row, *unknown_rows]
    )
    assert collect_sorted_tuples(identify_languages(docs_df, profiles))[2:5] == [
        (key, "und", 0) for key in (2, 3, 4)
    ]
    assert collect_sorted_tuples(
        filter_by_language(docs_df, profiles)
    ) == collect_sorted_tuples(
        make_documents_df(spark, [english_row] * 2 + [german_row])
    )
    assert collect_sorted_tuples(
        filter_by_language(docs_df, profiles, ["de"])
    ) == collect_sorted_tuples(make_documents_df(spark, [german_row]))


def test_empty_inputs(spark):
    empty_profiles = train_profiles(labelled(spark, []))
    assert collect_sorted_tuples(
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_profiles)
    ) == [(1, "und", 0)]
    assert filter_by_language(make_documents_df(spark, []), empty_profiles).count() == 0
