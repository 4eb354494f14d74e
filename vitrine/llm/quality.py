"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Each line is represented by its own features and those of the previous and next lines. A document's
score is the length-weighted mean of its lines' marginal probabilities of being good, which is the
expected fraction of good text.

Blank lines are skipped. Null and entirely blank texts score 0. A model trained without any labelled
lines scores all other texts 0.5.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import arrays
from vitrine.llm.arrays import Texts
from vitrine.llm.chain_crf import ChainCRF, fit_chain_crf
from vitrine.llm.corpus import flat_map_texts, map_texts
from vitrine.llm.learning import sample_labelled_documents

# Byte classes: uppercase letters, digits, symbols, prose punctuation and non-ASCII.
_BYTE_CLASSES = arrays.build_byte_class_table(
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    b".,;:'\"()-?",
    bytes(range(128, 256)),
)
_SENTENCE_ENDS = arrays.build_byte_class_table(b".!?\"'")
_LOWER_CASE = arrays.build_byte_class_table(string.ascii_lowercase.encode())
_NUM_LINE_FEATURES = 12


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features, with the mean and scale (``spread``) used to standardise them."""

    mean: np.ndarray
    spread: np.ndarray
    crf: ChainCRF

    def score(self, text: Column) -> Column:
        """Return a struct of the text's ``score`` and the ``line_scores`` of its non-blank lines."""
        return map_texts(self._score, "score double, line_scores array<float>", text)

    def _score(self, texts: pa.Array) -> dict:
        lines, line_counts = _split_lines(texts)
        features = (_shapes(lines, line_counts) - self.mean) / self.spread
        good_probs = self.crf.marginals(
            _add_context_features(features, line_counts), line_counts
        )
        row_ids = arrays.run_ids(line_counts)
        lengths = np.diff(lines.offsets)
        good_bytes, total_bytes = (
            np.bincount(row_ids, weights, len(texts))
            for weights in (good_probs * lengths, lengths)
        )
        return {
            "score": (good_bytes / np.maximum(total_bytes, 1)).round(9),
            "line_scores": arrays.to_list_array(
                good_probs.astype(np.float32), line_counts
            ),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 60_000,
) -> QualityModel:
    """Train on at most ``max_lines`` lines from at most ``max_documents`` labelled documents.

    The labels (``doc_id``, ``label``) are document-level, but bad documents also contain good lines.
    An initial model is therefore trained on individual lines, each with its document's label. Lines
    of bad documents that it predicts as good are relabelled, and the CRF is trained on the result.
    """

    def extract_features(texts: pa.Array) -> dict:
        lines, line_counts = _split_lines(texts)
        features = _shapes(lines, line_counts)
        return {
            "row": arrays.run_ids(line_counts),
            "place": arrays.positions_in_run(line_counts),
            "shape": arrays.to_list_array(
                features.ravel(), np.full(len(features), _NUM_LINE_FEATURES)
            ),
        }

    sample = sample_labelled_documents(docs, labels, max_documents).withColumn(
        "draw", F.xxhash64("text")
    )
    features_df = flat_map_texts(
        sample, extract_features, "place long, shape array<double>"
    ).distinct()
    lines = features_df.orderBy("draw", "label", "place").limit(max_lines).toArrow()

    features = arrays.flatten_lists(lines["shape"])[0].reshape(-1, _NUM_LINE_FEATURES)
    weak_labels = lines["label"].to_numpy()
    line_counts = np.diff(
        np.flatnonzero(lines["place"].to_numpy() == 0), append=len(lines)
    )
    scaling_input = features if len(features) else np.zeros((1, _NUM_LINE_FEATURES))
    mean = scaling_input.mean(axis=0)
    scale = scaling_input.std(axis=0) + 0.05
    features = (features - mean) / scale

    unit_counts = np.ones(len(features), int)
    isolated_features = _add_context_features(features, unit_counts)
    predicted_good = (
        fit_chain_crf(isolated_features, unit_counts, weak_labels).marginals(
            isolated_features, unit_counts
        )
        > 0.5
    )
    crf = fit_chain_crf(
        _add_context_features(features, line_counts),
        line_counts,
        weak_labels | predicted_good,
    )
    return QualityModel(mean, scale, crf)


def _split_lines(texts: pa.Array) -> tuple[Texts, np.ndarray]:
    """Return the trimmed, non-blank lines of all texts and the line count per text."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    is_non_blank = pc.greater(pc.binary_length(lines), 0)
    row_ids = pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy()
    return Texts.of(lines.filter(is_non_blank)), np.bincount(
        row_ids, minlength=len(texts)
    )


def _shapes(lines: Texts, line_counts: np.ndarray) -> np.ndarray:
    """Compute ``_NUM_LINE_FEATURES`` language-independent features for each line."""
    starts = lines.offsets[:-1]
    ends = lines.offsets[1:]
    lengths = ends - starts
    num_classes = int(_BYTE_CLASSES.max()) + 1
    flat_indices = np.repeat(
        np.arange(len(lengths)) * num_classes, lengths
    ) + _BYTE_CLASSES.take(lines.data)
    class_counts = np.bincount(
        flat_indices, minlength=len(lengths) * num_classes
    ).reshape(-1, num_classes)

    words = lines.tokens(arrays.NON_WHITESPACE_CLASSES)
    word_count = np.maximum(words.counts, 1)
    word_keys = arrays.run_ids(words.counts) << 31 | words.slots(31)

    def runs_per_word(keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(keys[arrays.run_starts(keys)] >> 31, minlength=len(lengths))
            / word_count
        )

    line_keys = arrays.hash_spans(lines.data, starts, ends) + arrays.splitmix64(
        arrays.run_ids(line_counts)
    )
    _, inverse, occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    return np.column_stack(
        (
            class_counts[:, 1:] / lengths[:, None],
            np.log(lengths),
            np.log(lengths / word_count),
            runs_per_word(word_keys),
            runs_per_word(np.sort(word_keys)),
            _LOWER_CASE[lines.data[starts]],
            _SENTENCE_ENDS[lines.data[ends - 1]],
            np.log(occurrences[inverse]),
        )
    )


def _add_context_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Append the adjacent lines' features (zeros at document boundaries) and a bias term."""
    is_first = arrays.positions_in_run(line_counts) == 0
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features, -1, axis=0) * ~np.roll(is_first, -1)[:, None]
    return np.column_stack(
        (features, prev_features, next_features, np.ones(len(features)))
    )
