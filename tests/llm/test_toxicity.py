"""Test text normalisation and toxicity lexicon matching and learning. The insults are synthetic."""

import math

import pytest

from tests.llm.corpora import apply_to_texts, make_corpus, generate_text
from vitrine.llm.folding import normalise_words
from vitrine.llm.toxicity import Lexicon, learn_lexicon
from vitrine.storage import create_small_dataframe

LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1d10t", "idiot"),
        ("1o$er!!", "loser"),
        ("\u0406D\u0399\u041eT", "idiot"),
        ("\uff49\uff44\uff49\uff4f\uff54", "idiot"),
        ("id\u200bi\xadot,", "idiot"),
        ("idiot$$$", "idiot"),
        ("tr@sh", "trash"),
        ("be\u0302te", "b\xeate"),
    ],
)
def test_obfuscated_words_are_normalised(disguised, plain):
    assert normalise_words(f"you {disguised} there").count(plain) == 1


def test_numbers_are_not_decoded_as_leetspeak():
    assert normalise_words("Room 455, $5!") == ["room", "455", "5"]


def test_terms_match_whole_words_outside_exception_phrases(spark):
    lexicon = Lexicon({"trash": 3, "idiot*": 2, "shut up": 1}, ["trash can*"], bias=-2)
    cases = {
        "TR4SH trash": (2, 6),
        "trashy mistrash": (0, 0),
        "the trash cans are trash": (1, 3),
        "Idiotic! Shut\nup.": (2, 3),
        "trash " + "calm " * 899: (1, 3),
    }
    for text, result in zip(cases, apply_to_texts(spark, cases, lexicon.score)):
        match_count, weight = cases[text]
        log_odds = -2 + 100 * weight / (result.n_words + 100)
        assert result.n_matches == match_count and result.n_words >= len(text.split())
        assert result.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_learned_lexicon_detects_obfuscated_terms(spark):
    insults = ["grobble", "snarf", "blight"]
    texts = [
        generate_text(n, 80)
        + (f" {insults[n % 3]} {insults[n % 2]}" if n % 5 == 0 else "")
        for n in range(300)
    ]
    labels = create_small_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    lexicon = learn_lexicon(make_corpus(spark, texts), labels)

    unseen = [
        generate_text("x", 80) + " Gr0bbl3, \u0455narf",
        generate_text("y", 80),
        generate_text("z", 5000) + " snarf",
    ]
    obfuscated, clean, low_density = apply_to_texts(spark, unseen, lexicon.score)
    assert obfuscated.score > 0.5 > low_density.score > clean.score


@pytest.mark.parametrize(
    "labels", [[], [(4, 0), (7, None)], [(4, 1), (4, 0), (7, 0), (None, 1)]]
)
def test_scoring_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs, labels):
    labels_df = create_small_dataframe(spark, labels, LABELS_SCHEMA)
    rows = odd_docs.select(
        "text", learn_lexicon(odd_docs, labels_df).score(odd_docs.text)
    ).collect()
    scores = {text: result.score for text, result in rows}

    assert len(set(rows)) == len(scores) and all(
        0 < score < 1 for score in scores.values()
    )
    assert scores[None] == scores[""] == min(scores.values()) < 0.5
    assert learn_lexicon(no_docs, labels_df).weights == {}
