"""Test CRF marginals against brute-force enumeration, and line labels learned from document labels."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import apply_to_texts, make_corpus, generate_text
from vitrine.llm.chain_crf import forward_backward
from vitrine.llm.quality import train_quality_model
from vitrine.storage import create_small_dataframe

LABELS_SCHEMA = "doc_id long, label int"


def generate_spam(seed, word_count):
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, word_count).upper().replace(" ", "!! ")


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 7, 2])
    transitions = rng.normal(size=(2, 2))
    emissions = rng.normal(scale=2, size=lengths.sum())
    expected_unary = []
    expected_pairwise = np.zeros((2, 2))
    for chain in np.split(emissions, lengths.cumsum()[:-1]):
        labellings = list(product((0, 1), repeat=len(chain)))
        potentials = np.exp(
            [chain @ y + sum(transitions[p] for p in pairwise(y)) for y in labellings]
        )
        expected_unary.extend(potentials @ labellings / potentials.sum())
        for labelling, probability in zip(labellings, potentials / potentials.sum()):
            for pair in pairwise(labelling):
                expected_pairwise[pair] += probability

    actual = forward_backward(emissions, transitions, lengths)
    np.testing.assert_allclose(actual[0], expected_unary)
    np.testing.assert_allclose(actual[1], expected_pairwise)


def test_marginals_stay_finite_on_long_chain_with_extreme_emissions():
    emissions = np.tile([1e6, -1e6], 20_000)
    marginals, _ = forward_backward(emissions, np.eye(2) * 5, np.array([40_000]))
    np.testing.assert_allclose(marginals, emissions > 0, atol=1e-6)


def test_lines_are_classified_and_weighted_by_length(spark):
    texts = [
        (
            generate_text(n, 80)
            if n % 4
            else f"{generate_text(n, 10)}\n{generate_spam(n, 70)}"
        )
        for n in range(200)
    ]
    labels = create_small_dataframe(
        spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA
    )
    model = train_quality_model(make_corpus(spark, texts), labels)

    mixed_text = f"{generate_text('a', 40)}\n\n{generate_spam('b', 30)}\n{generate_text('c', 20)}"
    (result,) = apply_to_texts(spark, [mixed_text], model.score)
    assert [round(score) for score in result.line_scores] == [1, 1, 1, 1, 0, 0, 0, 1, 1]
    line_lengths = [len(line) for line in mixed_text.splitlines() if line]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=line_lengths), abs=1e-6
    )
    assert np.trace(model.crf.transitions) > np.trace(model.crf.transitions[::-1])


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (4, 0), (6, 0), (1, 1), (7, None), (None, 0)]]
)
def test_scoring_handles_edge_case_rows_and_labels(spark, odd_docs, labels):
    model = train_quality_model(
        odd_docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    rows = odd_docs.select("text", model.score(odd_docs.text)["score"]).collect()

    assert len(set(rows)) == len(dict(rows))
    for text, score in rows:
        if not (text or "").strip():
            assert score == 0
        else:
            assert 0 <= score <= 1 if labels else score == 0.5
