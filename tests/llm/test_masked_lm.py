"""Tests for window network numerical correctness and masked language model training."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpora import apply_to_texts, make_corpus
from vitrine.llm.masked_lm import Settings, train_masked_model
from vitrine.llm.window_network import BOUNDARY_TOKEN, WindowNetwork
from vitrine.llm.word_classes import NUM_CONTEXT_TOKENS, PROFILE_WIDTH, profile_indices

SMALL_SETTINGS = Settings(vocabulary_bits=14, stages=2, shard_tokens=60_000)

# Synthetic grammar: each sentence position has its own vocabulary.
SENTENCE_TEMPLATE = [
    "the a",
    "red old tall",
    "cat dog owl fox",
    "sees likes",
    "some no",
    "jam tea",
    ".",
]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(slot.split()) for slot in SENTENCE_TEMPLATE * count)


@pytest.fixture(scope="module")
def training(spark):
    return make_corpus(spark, [generate_sentences(seed, 100) for seed in range(300)])


@pytest.fixture(scope="module")
def model(training):
    return train_masked_model(training, SMALL_SETTINGS)


class TestNetwork:
    network = WindowNetwork(tokens=6, classes=3, radius=1, width=2, hidden=4)

    @pytest.fixture
    def weights(self):
        size = len(self.network.initial_weights(np.ones(3) / 3, seed=0))
        return np.random.default_rng(1).normal(size=size)

    def score(self, weights, tokens, targets, counts=(3,)):
        return self.network.log_probabilities(
            weights, *map(np.array, (tokens, counts, targets))
        )

    def test_gradient_matches_finite_differences(self, weights):
        def loss(perturbed_weights):
            return -self.score(perturbed_weights, [1, 2, 1], [0, 2, 1]).mean()

        windows = np.array([[BOUNDARY_TOKEN, 2], [1, 1], [2, BOUNDARY_TOKEN]])
        steps = np.eye(len(weights)) * 1e-6
        numeric_grad = [
            (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
        ]
        analytic_grad = self.network.gradient(weights, windows, np.array([0, 2, 1]))
        np.testing.assert_allclose(analytic_grad, numeric_grad, atol=1e-6)

    def test_prediction_is_bidirectional_and_ignores_masked_token_and_other_texts(
        self, weights
    ):
        def predict_middle(tokens, counts=(3,)):
            return [
                self.score(weights, tokens, [0, target, 0], counts)[1]
                for target in range(3)
            ]

        assert np.exp(predict_middle([1, 2, 3])).sum() == pytest.approx(1)
        assert (
            predict_middle([4, 2, 3])
            != predict_middle([1, 2, 3])
            == predict_middle([1, 5, 3])
            != predict_middle([1, 2, 4])
        )
        assert predict_middle([1, 2, 3], counts=(2, 1)) == predict_middle(
            [1, 2, 4], counts=(2, 1)
        )


def test_held_out_text_has_lower_perplexity_than_shuffled_or_oov_text(spark, model):
    held_out_text = generate_sentences("held out", 50)
    shuffled_text = " ".join(random.Random(0).sample(held_out_text.split(), 350))
    held_out, shuffled, oov = apply_to_texts(
        spark, [held_out_text, shuffled_text, "qq zz " * 175], model.score
    )

    assert held_out.n_tokens == shuffled.n_tokens == oov.n_tokens == 350
    assert held_out.perplexity < 4 < 16 < shuffled.perplexity < oov.perplexity
    assert held_out.context_gain > 1 > 0 > shuffled.context_gain
    assert held_out.log_prob == pytest.approx(-350 * math.log(held_out.perplexity))


def test_profiles_count_adjacent_tokens_within_each_text():
    flat_indices = profile_indices(
        np.array([0, 1, 900, 1, 0]), np.array([3, 0, 1, 1]), profiled=2
    )
    before_one = (1, 0)
    after_zero = (0, NUM_CONTEXT_TOKENS + 1)
    after_one = (1, PROFILE_WIDTH - 1)
    actual = sorted(divmod(index, PROFILE_WIDTH) for index in flat_indices)
    assert actual == [after_zero, before_one, after_one]


def test_distinguishes_equally_frequent_words_by_context(spark):
    def generate_phrases(seed, prefixes=("the", "to")):
        rng = random.Random(seed)
        patterns = rng.choices(list(zip(prefixes, ("noun", "verb"))), k=400)
        return " ".join(
            f"{prefix} {word_class}{rng.randrange(300)}"
            for prefix, word_class in patterns
        )

    model = train_masked_model(
        make_corpus(spark, [generate_phrases(seed) for seed in range(300)]),
        SMALL_SETTINGS,
    )
    correct, swapped = apply_to_texts(
        spark,
        [generate_phrases("new"), generate_phrases("new", ("to", "the"))],
        model.score,
    )
    assert (
        correct.perplexity < 1.1 * math.sqrt(300)
        and swapped.perplexity > 4 * correct.perplexity
    )


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_masked_model(training.repartition(5), SMALL_SETTINGS)
    np.testing.assert_allclose(retrained_model.weights, model.weights, atol=1e-4)


def test_edge_case_rows_have_finite_scores(odd_docs):
    score_col = train_masked_model(odd_docs, SMALL_SETTINGS).score(odd_docs.text)
    rows = odd_docs.select("text", score_col).collect()

    assert len(set(rows)) == len({text for text, _ in rows})
    for text, score in rows:
        if (text or "").strip():
            assert -math.inf < score.log_prob < 0 and score.n_tokens >= len(
                text.split()
            )
        else:
            assert score == (0, 0.0, None, None)


def test_empty_corpus_yields_uniform_model(spark, no_docs):
    (score,) = apply_to_texts(
        spark, ["any text"], train_masked_model(no_docs, SMALL_SETTINGS).score
    )
    assert score.perplexity == pytest.approx(2**14, rel=1e-4)
