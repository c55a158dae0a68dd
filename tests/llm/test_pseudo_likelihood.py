"""Tests that the window network computes exact gradients and probabilities and learns word order."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from stayframe.llm.pseudo_likelihood import (
    fit_language_model,
    score_documents,
    tokenize_texts,
)
from stayframe.llm.window_network import WindowNetwork
from tests.helpers import assert_rows_equal
from tests.llm.corpora import make_corpus, random_words, edge_case_rows

SENTENCE_SLOTS = [
    ["the", "a"],
    ["cat", "dog", "bird"],
    ["sees", "hears"],
    ["my", "your"],
    ["tree", "house", "boat"],
    ["."],
]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return [rng.choice(slot) for _ in range(count) for slot in SENTENCE_SLOTS]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_corpus(
            spark, [(i, " ".join(generate_sentences(i, 60))) for i in range(300)]
        )
    )


def test_gradient_matches_finite_differences():
    network = WindowNetwork(6, 4, 2, 3, 5)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.ones(4))))
    rows = rng.integers(0, 6, 13)
    classes = np.array([0, 3, -1, 1, 2, 2, -1, 3, 0])

    def loss(params):
        return -network.log_probabilities(params, rows)[classes, np.arange(9)][
            classes >= 0
        ].sum()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, rows, classes) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_masked_token_probabilities_sum_to_one(model):
    candidates = [word for slot in SENTENCE_SLOTS for word in slot] + ["\n", "unseen"]
    probs = {
        word: math.exp(
            model.token_scores(tokenize_texts([f"the cat {word} my tree"]))[2]
        )
        for word in candidates
    }
    assert (
        sum(probs.values()) == pytest.approx(1, abs=1e-4)
        and probs["sees"] + probs["hears"] > 0.9
    )


def test_token_score_uses_left_and_right_context(model):
    texts = ["the cat sees my tree", "my . sees my tree", "the cat sees . the"]
    valid_score, bad_left_score, bad_right_score = (
        model.token_scores(tokenize_texts([text]))[2] for text in texts
    )
    assert valid_score > max(bad_left_score, bad_right_score)


def test_held_out_prose_has_lower_perplexity_than_shuffled_words_and_junk(spark, model):
    words = generate_sentences("held out", 40)
    texts = [words, random.Random(0).sample(words, len(words)), ["#$%"] * 80]
    scored_df = score_documents(
        make_corpus(spark, enumerate(map(" ".join, texts))), model
    )
    perplexities = dict(scored_df.select("row.doc_id", "perplexity").collect())
    assert (
        perplexities[0] < 3 and 5 * perplexities[0] < perplexities[1] < perplexities[2]
    )


def test_document_score_is_sum_of_window_scores_regardless_of_batch(spark, model):
    words = generate_sentences("long", 400)
    expected = sum(
        model.token_scores(
            tokenize_texts([" ".join(words[max(0, position - 2) : position + 3])])
        )[min(position, 2)]
        for position in range(len(words) + 1)
    )
    docs = make_corpus(
        spark, [(1, "a dog"), (2, " ".join(words)), (3, "my boat")]
    ).coalesce(1)
    actual = score_documents(docs, model).collect()[1]
    assert (actual.n_tokens, actual.log_likelihood) == (
        2401,
        pytest.approx(expected, rel=1e-5),
    )


@pytest.mark.parametrize("vocabulary_size", [5, 1_000])
def test_untrained_model_uses_exact_unigram_frequencies_for_any_vocabulary_size(
    spark, as_if_large, vocabulary_size
):
    rng = random.Random(4)
    words = random_words(4, 150)
    texts = [
        rng.choices(words, [1 / rank for rank in range(1, 151)], k=50)
        for _ in range(20)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    counts = Counter(token for _, text in rows for token in [*text, "\n"])
    docs = make_corpus(spark, [(doc_id, " ".join(text)) for doc_id, text in rows])
    actual = score_documents(
        docs, fit_language_model(docs, vocabulary_size=vocabulary_size, epochs=0)
    ).collect()
    assert_rows_equal([row.row for row in actual], docs.collect())
    for row in actual:
        expected = sum(
            math.log(counts[token] / counts.total())
            for token in [*row.row.text.split(), "\n"]
        )
        oov_correction = row.n_tokens * math.log1p(1 / counts.total())
        assert row.log_likelihood == pytest.approx(expected - oov_correction, rel=1e-5)


def test_trains_on_and_scores_edge_case_rows(spark):
    docs = make_corpus(spark, edge_case_rows())
    actual = score_documents(
        docs, fit_language_model(docs, vocabulary_size=100)
    ).collect()
    assert_rows_equal([row.row for row in actual], docs.collect())
    assert all(1 < row.perplexity < math.inf for row in actual)
    assert {row.row.doc_id: row.n_tokens for row in actual}.items() >= {
        9001: 1,
        9002: 1,
        9004: 30_001,
    }.items()


def test_empty_corpus_returns_no_rows(spark):
    empty_df = make_corpus(spark, [])
    assert score_documents(empty_df, fit_language_model(empty_df)).collect() == []
