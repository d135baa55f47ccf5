import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.llm.batches import RaggedArray
from farpoint.llm.learning import Adam
from farpoint.llm.scoring.attention import AttentionModel, ModelConfig
from farpoint.llm.scoring.neural import (
    TrainingSettings,
    score_documents,
    tokenize_corpus,
    train_model,
)
from farpoint.llm.scoring.sparse import SparseAdam, SparseGradient, scatter_add_small
from farpoint.llm.scoring.unigram import score_by_word_counts
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    collect_by_key,
    generate_text,
    split_on_whitespace,
)

EDGE_CASE_ROWS = [
    (90, None),
    (91, ""),
    (92, "É é A a"),
    (92, "É é A a"),
    (None, "unheard of"),
]


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    config = ModelConfig(6, 4, width=5, embedded=3, classes=4)
    base_model = AttentionModel.from_counts(
        np.array([9, 0, 30, 2, 2, 14, 5]), np.arange(7) % 2, config
    )
    return replace(
        base_model,
        weights={n: rng.normal(0, 0.5, w.shape) for n, w in base_model.weights.items()},
    )


def log10_probabilities(model, sequences):
    ids = np.array([token for tokens in sequences for token in tokens])
    return model.log10_probabilities(
        RaggedArray.of_lengths(ids, [len(tokens) for tokens in sequences])
    )


def reference_log_probability(model, tokens):
    weights, (context, stride) = model.weights, (
        model.shape.context,
        model.shape.stride,
    )
    padded = [model.filler] * (context - stride + 1) + tokens
    total = 0
    for position, token in enumerate(tokens):
        window = padded[position - position % stride : position + context - stride + 1]
        inputs = (
            weights["embedding"][model.symbols[window]]
            + weights["position"][: len(window)]
        )
        attention = np.exp(inputs @ weights["key"] @ (inputs[-1] @ weights["query"]))
        state = inputs[-1] + attention / attention.sum() @ inputs @ weights["value"]
        exp_logits = np.exp(state @ weights["output"] + weights["bias"])
        total += math.log(exp_logits[model.classes[token]] / exp_logits.sum())
        for node, branch in (divmod(edge, 2) for edge in model.paths.row(token)):
            exp_logits = 1, math.exp(
                weights["fork"][node] @ state + weights["fork_bias"][node]
            )
            total += math.log(exp_logits[branch] / sum(exp_logits))
    return total / math.log(10)


def test_batched_scoring_matches_causal_reference(model):
    rng = random.Random(0)
    sequences = [rng.choices(range(7), k=length) for length in (1, 3, 4, 5, 23, 1_500)]
    expected = [reference_log_probability(model, tokens) for tokens in sequences]
    assert log10_probabilities(model, sequences) == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(model):
    prefix = [2, 5, 0, 0, 6]
    prefix_prob, *extended_probs = 10 ** log10_probabilities(
        model, [prefix, *([*prefix, n] for n in range(7))]
    )
    assert sum(extended_probs) == pytest.approx(prefix_prob)


@pytest.mark.parametrize("shift", [-2_000, 2_000])
def test_extreme_logits_do_not_overflow_or_underflow(model, shift):
    tokens = [2, 5, 0, 0, 6, 1, 3]
    weights = model.weights
    scaled_model = replace(model, weights=weights | {"key": 30 * weights["key"]})
    shifted_model = replace(
        scaled_model, weights=scaled_model.weights | {"bias": weights["bias"] + shift}
    )
    assert log10_probabilities(shifted_model, [tokens]) == pytest.approx(
        [reference_log_probability(scaled_model, tokens)]
    )


@pytest.mark.parametrize("shape", [(), (3,), (16,)])
def test_scatter_add_matches_naive_loop(shape):
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 40, 5_000)
    values = rng.normal(size=(5_000, *shape))
    expected = np.array([values[rows == row].sum(axis=0) for row in range(41)])
    assert scatter_add_small(rows, values, 41) == pytest.approx(expected)


def test_sparse_adam_matches_dense_adam_and_skips_inactive_rows():
    rng = np.random.default_rng(0)
    active_rows = np.array([4, 1])
    shapes = {"matrix": (3, 2), "table": (6, 4), "vector": (5,), "list": (6,)}
    initial_weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    dense_adam = Adam(initial_weights)
    sparse_adam = SparseAdam(initial_weights, ["table", "list"])
    for _ in range(70):
        dense_grads = {name: rng.normal(size=shape) for name, shape in shapes.items()}
        sparse_grads = {
            name: SparseGradient.whole(value.copy())
            for name, value in dense_grads.items()
        }
        for name in ("table", "list"):
            dense_grads[name][[0, 2, 3, 5]], sparse_grads[name] = 0, SparseGradient(
                active_rows, dense_grads[name][active_rows]
            )
        dense_adam.step(dense_grads, 0.01)
        sparse_adam.step(sparse_grads, 0.01)
    assert all(
        sparse_adam.weights[name] == pytest.approx(dense_adam.weights[name])
        for name in shapes
    )
    assert sparse_adam.steps["table"].tolist() == [0, 70, 0, 0, 70, 0]
    assert (
        list(sparse_adam.steps) == list(shapes)
        and sparse_adam.steps["matrix"].tolist() == [70] * 3
    )


def test_gradients_match_finite_differences(model):
    tokens = [2, 5, 0, 0, 6, 1, 3, 2, 2, 4]
    rng = np.random.default_rng(1)
    ids, starts = model.lay_out(RaggedArray.of_lengths(np.array(tokens), [len(tokens)]))
    gradients = model.gradients(model.weights, model.cut(ids, starts.values))
    for name, weight in model.weights.items():
        gradient = np.zeros_like(weight)
        gradient[gradients[name].rows] = gradients[name].values
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = (
            model.weights | {name: model.weights[name] + sign * step}
            for sign in (-1, 1)
        )
        before, after = (
            log10_probabilities(replace(model, weights=w), [tokens])[0]
            for w in perturbed
        )
        assert (before - after) * math.log(10) / 2 == pytest.approx(
            (gradient * step).sum(), 1e-4
        )


@pytest.mark.parametrize(
    "settings",
    [TrainingSettings(), TrainingSettings(start_steps=0, passes=5)],
    ids=["default", "only in tasks"],
)
def test_trained_model_scores_held_out_text_above_shuffled_text(spark, settings):
    rng = random.Random(0)
    phrases = ["the red fox", "a blue bird", "one old man", "my new car"]
    texts = [" ".join(rng.choices(phrases, k=300)) for _ in range(100)]
    shuffled = " ".join(rng.sample(texts[0].split(), 900))
    docs_df = make_documents_df(spark, [*enumerate(texts), (-1, shuffled)])
    corpus = tokenize_corpus(docs_df, F.col("doc_id") > 0)
    scores = collect_by_key(
        score_documents(corpus, train_model(corpus, settings=settings)), "score"
    )
    assert scores[0] > 0.5 * 900 * math.log10(1 / 12) > scores[-1]


def test_untrained_model_has_unigram_probabilities_and_distinct_embeddings():
    counts = np.arange(3_000) % 50
    model = AttentionModel.from_counts(counts, np.arange(3_000) % 2, ModelConfig())
    assert len(set(model.symbols)) == 3_001
    actual = 10 ** log10_probabilities(model, [[token] for token in range(3_000)])
    assert actual == pytest.approx((counts + 0.1) / (counts + 0.1).sum(), 1e-4)


def test_context_disambiguates_subwords_in_same_class(spark):
    rng = random.Random(0)
    phrases = [" red fox", " blue bird"]
    texts = ["".join(rng.choices(phrases, k=100)) for _ in range(20)]
    held_out = [(-1, " red fox blue bird" * 20), (-2, " red bird blue fox" * 20)]
    corpus = tokenize_corpus(
        make_documents_df(spark, [*enumerate(texts), *held_out]), F.col("doc_id") >= 0
    )
    corpus = replace(corpus, forms=np.zeros_like(corpus.forms))
    scores = collect_by_key(
        score_documents(corpus, train_model(corpus, ModelConfig(classes=1))), "score"
    )
    assert scores[-1] > scores[-2] + 20


def test_training_uses_each_token_once(spark, monkeypatch):
    token_count = spark.sparkContext.accumulator(0)

    class CountingModel(AttentionModel):
        def gradients(self, weights, windows):
            token_count.add(
                int((windows[:, -self.shape.stride :] != self.filler).sum())
            )
            return super().gradients(weights, windows)

    monkeypatch.setattr("farpoint.llm.scoring.neural.AttentionModel", CountingModel)
    docs_df = make_documents_df(
        spark, [(key, "a" + " a" * 7 * key) for key in range(100)]
    )
    corpus = tokenize_corpus(docs_df, F.col("doc_id") >= 10)
    train_model(corpus, settings=TrainingSettings(start_steps=0))
    assert token_count.value == sum(7 * key + 2 for key in range(10, 100))


def test_scores_edge_case_rows_with_empty_training_set(spark):
    corpus = tokenize_corpus(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "a" + " a" * 299_999)]),
        F.lit(False),
    )
    scored = collect_sorted_tuples(score_documents(corpus, train_model(corpus)))
    assert [row[:2] for row in scored[:3]] == [(1, 300_001), (90, 1), (91, 1)] and len(
        scored
    ) == 6
    assert all(
        score == pytest.approx(-n * math.log10(50_258), 1e-5)
        for _, n, score, _ in scored
    )


@pytest.mark.parametrize("common_words", [0, 30, 10**6])
def test_word_count_scores_match_brute_force(spark, common_words):
    rows = [
        *((key, generate_text(80, key)) for key in range(30)),
        (30, generate_text(100_000, 0)),
        *EDGE_CASE_ROWS,
    ]
    tokenized_rows = [(key, [*split_on_whitespace(text), "end"]) for key, text in rows]
    counts = Counter(
        t
        for key, tokens in tokenized_rows
        if key is not None and key % 3
        for t in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    def expected_row(key, tokens):
        score = pytest.approx(
            math.fsum(math.log10((counts[t] + 0.1) / total) for t in tokens), 1e-9
        )
        return (
            key,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            score,
        )

    result_df = score_by_word_counts(
        make_documents_df(spark, rows), F.col("doc_id") % 3 > 0, 0.1, common_words
    )
    assert collect_sorted_tuples(result_df.drop("text_hash")) == [
        expected_row(*row) for row in tokenized_rows
    ]


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    corpus = tokenize_corpus(empty_df, F.lit(True))
    assert score_documents(corpus, train_model(corpus)).count() == 0
    assert score_by_word_counts(empty_df, F.lit(True)).count() == 0
