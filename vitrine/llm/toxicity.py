"""Toxicity scoring with a weighted lexicon, matched against normalised text using Aho-Corasick.

Match weights are summed and divided by the text length. Matches inside an exception phrase are
ignored. The lexicon can be written by hand or learned from labels.

Null and empty texts have no matches and get the lexicon's lowest score. Overlapping terms all count.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrays import flatten_lists, run_ids
from vitrine.llm.corpus import flat_map_texts, map_texts
from vitrine.llm.folding import normalise_words
from vitrine.llm.learning import Adam, sample_labelled_documents, sigmoid

# Common English phrases in which an otherwise abusive word is harmless.
EXCEPTION_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can*",
)

# Added to every word count so that a single match does not dominate the score of a short text.
_SMOOTHING_WORDS = 100

# Learned terms are whole words, or prefixes of this length that cover inflected forms.
_STEM_LETTERS = 5

# Minimum log-likelihood ratio for a candidate term's association with toxic documents.
_MIN_EVIDENCE = 5.0

# Cap the bias so that a text with no matches is never toxic, regardless of class balance.
_MAX_BIAS = -1.0

_EXCEPTION = -1


class Lexicon:
    """Weighted terms and exception phrases. An entry ending in ``*`` matches as a prefix.

    The score is the logistic function of ``bias`` plus the matched weight per hundred words.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Iterable[str] = EXCEPTION_PHRASES,
        bias: float = -4.0,
    ):
        self.weights, self.bias = dict(weights), bias
        self._automaton = ahocorasick.Automaton()
        for term_id, entry in [
            *enumerate(weights),
            *((_EXCEPTION, e) for e in exceptions),
        ]:
            if words := normalise_words(entry):
                pattern = " " + " ".join(words) + ("" if entry.endswith("*") else " ")
                self._automaton.add_word(pattern, (term_id, len(pattern)))

    def score(self, text: Column) -> Column:
        """Return a struct of the toxicity ``score`` (0 to 1), ``n_words`` and ``n_matches``."""
        weights = np.array(list(self.weights.values()), float)

        def score_batch(texts: pa.Array) -> dict:
            matches = self._match_all(texts)
            row_ids, term_ids, counts, frequencies = _compute_term_frequencies(matches)
            weighted_sums = np.bincount(
                row_ids, weights[term_ids] * frequencies, len(texts)
            )
            return {
                "score": sigmoid(self.bias + weighted_sums),
                "n_words": matches["n_words"],
                "n_matches": np.bincount(row_ids, counts, len(texts)).astype(np.int64),
            }

        return map_texts(
            score_batch, "score double, n_words long, n_matches long", text
        )

    def matches(self, text: Column) -> Column:
        """Return a struct of ``n_words``, the IDs of the matched ``terms`` and their ``counts``."""
        return map_texts(
            self._match_all, "n_words long, terms array<int>, counts array<int>", text
        )

    def _match_all(self, texts: pa.Array) -> dict[str, pa.Array]:
        normalised = [normalise_words(text) for text in texts.to_pylist()]
        term_counts = [self._count_terms(words) for words in normalised]
        return {
            "n_words": pa.array(map(len, normalised), pa.int64()),
            "terms": pa.array([list(c) for c in term_counts], pa.list_(pa.int32())),
            "counts": pa.array(
                [list(c.values()) for c in term_counts], pa.list_(pa.int32())
            ),
        }

    def _count_terms(self, words: list[str]) -> Counter:
        if self._automaton.kind == ahocorasick.EMPTY:
            return Counter()
        self._automaton.make_automaton()
        line = f" {' '.join(words)} "
        matches = [
            (n, last + 1 - size, last + 1)
            for last, (n, size) in self._automaton.iter(line)
        ]
        exception_mask = bytearray(len(line))
        for term_id, start, end in matches:
            if term_id == _EXCEPTION:
                end = line.index(" ", end - 1) + 1
                exception_mask[start:end] = b"\1" * (end - start)
        return Counter(
            term_id for term_id, start, end in matches if 0 in exception_mask[start:end]
        )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = EXCEPTION_PHRASES,
    max_documents: int = 50_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Learn a lexicon from the ``labels`` (``doc_id``, ``label``) of at most ``max_documents``.

    The ``max_terms`` words and stems most strongly associated with toxic documents are weighted by
    a logistic regression with non-negative weights. Unless both classes are present, the lexicon is
    empty and gives every text the same score, below 0.5.
    """
    exceptions = tuple(exceptions)
    sample = sample_labelled_documents(docs, labels, max_documents)
    llr_by_term = _select_candidate_terms(sample, max_terms)
    matches = Lexicon(llr_by_term, exceptions).matches(F.col("text"))
    examples = (
        sample.select("label", F.xxhash64("text").alias("draw"), matches.alias("found"))
        .select("draw", "label", "found.*")
        .distinct()
        .orderBy("draw", "label")
        .limit(max_documents)
        .toArrow()
    )
    bias, weights = _fit_term_weights(
        examples, np.array(list(llr_by_term.values()), float)
    )
    return Lexicon(
        {t: float(w) for t, w in zip(llr_by_term, weights) if w > 0}, exceptions, bias
    )


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return terms at least twice as common in toxic documents, with their log-likelihood ratios.

    A word counts once per document, and a stem once per distinct word that shares it.
    """

    def extract_terms(texts: pa.Array) -> dict:
        terms = [list(set(normalise_words(text))) for text in texts.to_pylist()]
        for words in terms:
            words += [
                word[:_STEM_LETTERS] + "*"
                for word in words
                if len(word) > _STEM_LETTERS
            ]
        row_ids = run_ids(np.array([len(words) for words in terms], int))
        return {"row": row_ids, "term": [term for words in terms for term in words]}

    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_component(count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(count * F.log(count / (toxic + clean) / expected_rate))

    ranked = (
        flat_map_texts(sample, extract_terms, "term string")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter(toxic / base_rate >= 2 * clean / (1 - base_rate))
        .select(
            "term",
            (
                llr_component(toxic, base_rate) + llr_component(clean, 1 - base_rate)
            ).alias("evidence"),
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
    )
    return dict(ranked.take(max_terms))


def _compute_term_frequencies(matches: pa.Table | dict) -> tuple[np.ndarray, ...]:
    """Return the row ID, term ID, count and count per 100 words of each matched text-term pair."""
    term_ids, lengths = flatten_lists(matches["terms"])
    counts, _ = flatten_lists(matches["counts"])
    row_ids = run_ids(lengths)
    return (
        row_ids,
        term_ids,
        counts,
        100.0 * counts / (matches["n_words"].to_numpy()[row_ids] + _SMOOTHING_WORDS),
    )


def _fit_term_weights(
    examples: pa.Table, llr_scores: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the logistic regression and return its bias and term weights.

    Each weight is regularised in inverse proportion to the term's log-likelihood ratio, so a rare
    word that occurs by chance in a few toxic documents gets zero if a stronger term explains them.
    """
    labels = examples["label"].to_numpy()
    row_ids, term_ids, _, frequencies = _compute_term_frequencies(examples)
    weights = np.zeros(len(llr_scores) + 1)
    weights[-1] = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    optimiser = Adam(weights, rate=0.1)
    for _ in range(500 if len(llr_scores) else 0):
        error = (
            sigmoid(
                weights[-1]
                + np.bincount(row_ids, weights[term_ids] * frequencies, len(labels))
            )
            - labels
        )
        loss_grad = np.bincount(term_ids, error[row_ids] * frequencies, len(llr_scores))
        penalty_grad = (0.5 + 0.1 * weights[:-1]) / llr_scores
        optimiser.step(np.append(loss_grad + penalty_grad, error.sum()))
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return min(float(weights[-1]), _MAX_BIAS), weights[:-1]
