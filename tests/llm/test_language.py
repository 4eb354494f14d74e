"""Tests for cross-parsing against naive substring search, and language ID on synthetic text."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import LONG, REPEATED, SHARED_ID, apply_to_texts, generate_text
from vitrine.llm.arrays import Texts
from vitrine.llm.language import learn_languages
from vitrine.llm.suffix_automaton import LANE_BYTES, Lanes, build_edges
from vitrine.storage import create_small_dataframe

LABELLED_TEXT_SCHEMA = "text string, lang string"


def count_phrases(text, reference_text):
    num_phrases, match = 0, None
    for i, char in enumerate(text):
        match = "" if i and i % LANE_BYTES == 0 else match
        if match is not None and match + char in reference_text:
            match += char
        else:
            num_phrases, match = num_phrases + 1, char
    return num_phrases


@pytest.mark.parametrize("size", [1, 7, 3000])
def test_phrase_counts_equal_greedy_longest_match_parse(size):
    rng = random.Random(size)
    reference_text = "".join(rng.choices("aabc", k=size))
    texts = [
        "".join(rng.choices("aaaabbccd", k=length))
        for length in (0, 1, 9, 255, 256, 257, 2000)
    ]
    texts.append(reference_text)
    actual = Lanes.of(Texts.of(pa.array(texts))).count_phrases(
        build_edges(reference_text.encode())
    )
    assert list(actual) == [count_phrases(text, reference_text) for text in texts]


def test_identifies_known_languages_and_rejects_unknown_text(spark):
    rows = [(generate_text(seed, 200, "ka"), "ka") for seed in range(60)] + [
        (generate_text("few", 60, "el"), "el")
    ]
    identifier = learn_languages(
        create_small_dataframe(spark, rows, LABELLED_TEXT_SCHEMA)
    )
    texts = [
        generate_text("a", 8),
        generate_text("b", 8, "el").upper(),
        "\u4e2d\u6587" * 20,
        "12 + 3!",
    ]
    ka, el, unknown, digits = apply_to_texts(spark, texts, identifier.identify)

    assert (ka.lang_pred, el.lang_pred, digits.lang_pred) == ("ka", "el", "und")
    assert min(ka.score, el.score) > 0.9 and digits.score == 0
    assert [row.rejected for row in (ka, el, unknown, digits)] == [
        False,
        False,
        True,
        True,
    ]


def test_ties_resolve_to_more_frequent_language(spark):
    rows = [("same", "a"), ("same", "b"), ("same", "b")]
    identifier = learn_languages(
        create_small_dataframe(spark, rows, LABELLED_TEXT_SCHEMA)
    )
    assert apply_to_texts(spark, ["same"], identifier.identify)[0][:2] == ("b", 0.5)


def test_edge_case_rows_are_classified_by_text(spark, odd_docs, no_docs):
    prediction_col = learn_languages(odd_docs).identify(odd_docs.text)
    lang_by_text = dict(odd_docs.select("text", prediction_col["lang_pred"]).collect())

    assert {
        lang_by_text[text] for text in (None, "", " \t\r\n", "\U0001f600" * 300)
    } == {"und"}
    assert {lang_by_text[text] for text in (LONG, REPEATED, SHARED_ID)} == {"ka"}
    assert apply_to_texts(spark, ["word", None], learn_languages(no_docs).identify) == [
        ("und", 0, None, False),
        ("und", 0, None, True),
    ]
