"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from farpoint.llm.pii import tagger as network
from farpoint.llm.pii.examples import generate_examples, sample_examples
from farpoint.llm.pii.formats import Span, find_strict_spans
from farpoint.llm.pii.scan import (
    find_personal_data,
    redact_personal_data,
    scan_personal_data,
)
from farpoint.llm.pii.tagger import Tagger, train_tagger
from farpoint.llm.spans import SPANS_TYPE
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value if char.isdigit()][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        return {
            "email": True,
            "ip": kind == "ip" and all(int(octet) <= 255 for octet in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    candidates = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(
        spark,
        [
            (doc_id, generate_text(60, doc_id, ("en", "de")[doc_id % 2]))
            for doc_id in range(100)
        ],
    )


@pytest.fixture(scope="module")
def tagger(corpus):
    return train_tagger(generate_examples(corpus))


def test_strict_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@...+ -()aZ_é7",
        "255",
        "256",
        "0001",
        "1.2.3",
        "a.b",
        "4111 1111 1111 1111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(5_000)]
    expected = [brute_force_spans(text) for text in texts]
    assert [find_strict_spans(text) for text in texts] == expected
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)


def test_strict_spans_take_linear_time_on_long_runs():
    assert (
        find_strict_spans(f"@ {'a' * 300_000} {'7' * 300_000}.1.1.1 +1{'(' * 300_000}")
        == []
    )


def reference_character_scores(weights, symbols):
    def activation(x):
        return x / np.sqrt(1 + x * x)

    scores = np.tile(weights["bias"], (len(symbols), 1))
    for direction, positions in enumerate(
        [range(len(symbols)), reversed(range(len(symbols)))]
    ):
        hidden_state = cell_state = np.zeros(weights["output"].shape[2])
        for position in positions:
            inputs = [
                *hidden_state,
                *network._build_embedding_table(weights)[symbols[position]],
                1,
            ]
            input_gate, forget_gate, output_gate, candidate = np.split(
                activation(weights["gates"][direction] @ inputs), 4
            )
            cell_state = (1 + forget_gate) / 2 * cell_state + (
                1 + input_gate
            ) / 2 * candidate
            hidden_state = (1 + output_gate) / 2 * activation(cell_state)
            scores[position] += weights["output"][direction] @ hidden_state
    return scores


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    return {
        n: rng.normal(0, 0.5, w.shape) for n, w in network._init_weights(3, rng).items()
    }


def test_batched_window_scores_match_unbatched_reference(weights):
    symbols = network._encode_text("Call +49 30 é at a@b.de!")
    scores = Tagger(weights, stride=6, margin=3)._scores(symbols)
    for window in range(3):
        expected = reference_character_scores(weights, symbols[6 * window :][:12])[3:-3]
        assert scores[:, :, window] == pytest.approx(expected)


def test_gradients_match_finite_differences(weights):
    symbols = network._encode_text("at 1.2 a")
    labels = np.array([0, 0, 0, 3, 4, 4, 0, 1])

    def crf_loss(perturbed_weights):
        emissions = reference_character_scores(perturbed_weights, symbols)
        transitions = perturbed_weights["transitions"]
        log_alpha = emissions[0]
        for emission in emissions[1:]:
            log_alpha = np.logaddexp.reduce(log_alpha[:, None] + transitions) + emission
        gold_score = (
            emissions[range(8), labels].sum()
            + transitions[labels[:-1], labels[1:]].sum()
        )
        return np.logaddexp.reduce(log_alpha) - gold_score

    gradients = network._ForwardPass(weights, symbols[:, None]).gradients(
        labels[:, None]
    )
    for name, value in weights.items():
        step = 1e-6 * np.random.default_rng(1).normal(size=value.shape)
        loss_minus, loss_plus = (
            crf_loss(weights | {name: value + sign * step}) for sign in (-1, 1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), 1e-4
        )


def exact_match_rate(tagger, phone_numbers):
    templates = [
        "Ring {} tomorrow",
        "Our office: {}.",
        "You can reach Maria on {} after six",
    ]
    cases = [
        (template.format(number), number)
        for number in phone_numbers
        for template in templates
    ]
    results = find_personal_data(pa.array([text for text, _ in cases]), tagger)
    return np.mean(
        [
            [text[span.start : span.end] for span in spans] == [number]
            for (text, number), (_, spans) in zip(cases, results)
        ]
    )


def test_detects_national_phone_numbers_in_unseen_sentences(tagger):
    phone_numbers = [
        "0161 496 0000",
        "02 9876 5432",
        "(0113) 496-0123",
        "0800 123 4567",
        "06-12345678",
    ]
    phone_numbers += [
        "212/555-0147",
        "03-1234-5678",
        "(20) 7946 0958",
        "089 / 123 456 78",
        "415 5550132",
    ]
    assert exact_match_rate(tagger, phone_numbers) >= 0.7


def test_detects_phone_numbers_with_unseen_digit_groupings(tagger):
    phone_numbers = [
        "98765 43210",
        "612 345 678",
        "(11) 91234-5678",
        "55 1234 5678",
        "0412 34 567",
    ]
    phone_numbers += [
        "138 0013 8000",
        "(61) 5550 1234",
        "030 12345 678",
        "91 123 45 67",
        "021 5550 123",
    ]
    assert exact_match_rate(tagger, phone_numbers) >= 0.5


def test_tagger_uses_preceding_context_to_classify_numbers(tagger):
    texts = [
        f"thely {cue} 415-555-0132 whered"
        for cue in ("phone", "part no", "Order number")
    ]
    assert [len(spans) for spans in tagger.tag(texts)] == [1, 0, 0]


def test_tagger_precision_and_recall_on_held_out_examples(corpus, tagger):
    examples = generate_examples(corpus, size=500, seed=1)
    predictions = tagger.tag([example.text for example in examples])
    predicted_spans = {
        (i, span) for i, spans in enumerate(predictions) for span in spans
    }
    gold_spans = {
        (i, span) for i, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted_spans & gold_spans) >= 0.93 * max(
        len(predicted_spans), len(gold_spans)
    )


def test_detects_spans_across_window_boundaries(tagger):
    address = "annabella [at] postoffice [dot] org"
    texts = [
        f"{generate_text(40, 0)[:start]} {address} {generate_text(20, 1)}"
        for start in range(20, 100)
    ]
    assert tagger.tag(texts) == [
        [("email", n + 1, n + 1 + len(address))] for n in range(20, 100)
    ]


def test_model_detects_format_variants_and_ignores_lookalikes(tagger):
    pii_values = [
        "(415) 555-0132",
        "415-555-0132",
        "3782 822463 10005",
        "10[.]20[.]30[.]40",
    ]
    non_pii_values = [
        "2024-03-15",
        "$1,234.50",
        "v1.22.3",
        "4111111111111112",
        "300.1.2.3",
        "ISBN 978-3",
    ]
    texts = [f"thely and {value} whered sting" for value in pii_values + non_pii_values]
    results = find_personal_data(pa.array(texts), tagger)
    assert [
        [text[s.start : s.end] for s in spans]
        for text, (_, spans) in zip(texts, results)
    ] == [
        *([value] for value in pii_values),
        *[[]] * len(non_pii_values),
    ]


def test_handles_edge_case_rows_and_very_long_text(spark, tagger):
    long_text = f"{generate_text(100_000, 0)} {'pp. 7 and ' * 2_000}😀 10.0.0.1"
    duplicate_row = (1, "é a@b.org")
    email_spans = [("email", 2, 9)]
    docs_df = make_documents_df(
        spark,
        [
            duplicate_row,
            duplicate_row,
            (2, None),
            (3, ""),
            (4, long_text),
            (None, "plain"),
        ],
    )
    ip_spans = [("ip", len(long_text) - 8, len(long_text))]
    assert collect_sorted_tuples(scan_personal_data(docs_df, tagger)) == [
        *[(1, email_spans, email_spans)] * 2,
        (2, [], []),
        (3, [], []),
        (4, ip_spans, ip_spans),
        (None, [], []),
    ]
    redacted_df = redact_personal_data(docs_df.filter("doc_id < 4"), tagger, "*")
    assert collect_sorted_tuples(redacted_df) == collect_sorted_tuples(
        make_documents_df(spark, [*[(1, "é *")] * 2, (2, None), (3, "")])
    )


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    minimal_tagger = train_tagger(generate_examples(empty_df), steps=2)
    assert scan_personal_data(empty_df, minimal_tagger).count() == 0


def test_trains_tagger_from_annotated_passages(spark):
    rows = [(f"call {n:04} now", [("phone", 5, 9)]) for n in range(0, 9_000, 90)]
    annotated_df = make_df(
        spark, [*rows, (None, []), ("x", None)], f"text string, spans {SPANS_TYPE}"
    )
    examples = sample_examples(annotated_df, 60)
    assert len(examples) == 60
    assert train_tagger(examples, steps=40).tag(["call 7777 now"]) == [
        [Span("phone", 5, 9)]
    ]
