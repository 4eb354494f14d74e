"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each token is predicted from its left and right context, and a document's score is the sum of these
conditional log-probabilities. Tokens are lower-cased words and runs of punctuation in a hashed
vocabulary. They are clustered into classes by their contexts across the corpus (see
``word_classes``): the network predicts the class, and corpus counts give the token's probability
within that class (Goodman, 2001).

The network is trained on the whole corpus by iterative parameter mixing (McDonald et al., 2010).
Documents are hash-partitioned into stages, and each stage into shards of bounded size. Each shard
trains its own copy of the weights, and their average initialises the next stage. Sharding depends
only on the data, so training is deterministic across clusters and task retries.

Null and empty texts have no tokens, log-probability 0 and null perplexity. Training rows are
deduplicated by id and text. An empty corpus gives a uniform distribution over tokens.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import arrays
from vitrine.llm.arrays import Texts, Tokens
from vitrine.llm.corpus import (
    SPARSE_ENTRY_SCHEMA,
    to_sparse_entries,
    count_slots,
    map_texts,
    sum_sparse_entries,
)
from vitrine.llm.window_network import BOUNDARY_TOKEN, WindowNetwork
from vitrine.llm.word_classes import PROFILE_WIDTH, cluster_profiles, profile_indices

# Clustering rarer tokens would overfit to the few contexts in which they occur.
_MIN_TOKEN_COUNT = 8


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    The ``clustered_tokens`` most frequent tokens are clustered by context, and the rest share one
    class. The ``embedded_tokens`` most frequent have their own embeddings, and the rest use their
    class embedding.
    """

    vocabulary_bits: int = 20
    classes: int = 48
    clustered_tokens: int = 2**14
    embedded_tokens: int = 2048
    radius: int = 2
    width: int = 8
    hidden: int = 24
    stages: int = 4
    shard_tokens: int = 2**19
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Input ids and within-class log-probabilities by slot, classes by input, and class priors."""

    bits: int
    input_of: np.ndarray
    log_share: np.ndarray
    class_of: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def of(
        cls, counts: np.ndarray, profiles: np.ndarray, settings: Settings
    ) -> "Vocabulary":
        """Build a vocabulary by assigning each slot to a class.

        Unseen slots share roughly the probability mass of those seen once (Good-Turing smoothing).
        """
        unigram_probs = np.sort(counts)[::-1] + (
            np.count_nonzero(counts == 1) + 1
        ) / len(counts)
        unigram_probs /= unigram_probs.sum()
        cluster_ids = cluster_profiles(profiles, max(settings.classes - 1, 1))
        classes = np.full(len(counts), cluster_ids.max(initial=-1) + 1)
        classes[: len(cluster_ids)] = cluster_ids
        class_priors = np.bincount(classes, unigram_probs)

        # Input id order: the boundary token, one id per class for rare tokens, then frequent tokens.
        embedded_classes = classes[: settings.embedded_tokens]
        input_to_class = np.concatenate(
            ([0], np.arange(len(class_priors)), embedded_classes)
        )
        inputs = BOUNDARY_TOKEN + 1 + classes
        inputs[: len(embedded_classes)] = np.arange(
            len(input_to_class) - len(embedded_classes), len(input_to_class)
        )
        rank = _rank_by_frequency(counts)
        log_prob_in_class = np.log(unigram_probs / class_priors[classes]).astype(
            np.float32
        )
        slot_to_input = inputs[rank].astype(np.min_scalar_type(len(input_to_class)))
        return cls(
            settings.vocabulary_bits,
            slot_to_input,
            log_prob_in_class[rank],
            input_to_class,
            class_priors,
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary, a network and its trained weights."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return a struct of ``n_tokens``, ``log_prob``, ``perplexity`` and ``context_gain``.

        ``context_gain`` is the improvement in log-probability over a unigram baseline, in nats per
        token. It is near zero or negative for words in random order.
        """
        schema = (
            "n_tokens long, log_prob double, perplexity double, context_gain double"
        )
        return map_texts(self._score, schema, text)

    def _score(self, texts: pa.Array) -> dict:
        vocabulary = self.vocabulary
        tokens = _tokenize(texts)
        slots = tokens.slots(vocabulary.bits)
        counts = tokens.counts
        inputs = vocabulary.input_of[slots]
        classes = vocabulary.class_of[inputs]
        class_log_probs = self.network.log_probabilities(
            self.weights, inputs, counts, classes
        )

        rows = arrays.run_ids(counts)
        divisor = np.maximum(counts, 1)
        log_prob = np.bincount(
            rows, class_log_probs + vocabulary.log_share[slots], len(counts)
        )
        gain = np.bincount(
            rows,
            class_log_probs - np.log(vocabulary.class_shares)[classes],
            len(counts),
        )
        return {
            "n_tokens": counts,
            "log_prob": log_prob,
            "perplexity": pa.array(np.exp(-log_prob / divisor), mask=counts == 0),
            "context_gain": pa.array(gain / divisor, mask=counts == 0),
        }


def train_masked_model(
    docs: DataFrame, settings: Settings = Settings()
) -> MaskedLanguageModel:
    """Count tokens and their contexts across the corpus, then train the model for one epoch."""
    bits = settings.vocabulary_bits
    counts = count_slots(docs, lambda texts: _tokenize(texts).slots(bits), 2**bits)
    vocabulary = Vocabulary.of(
        counts, _build_context_profiles(docs, counts, settings), settings
    )
    slot_to_input = vocabulary.input_of
    input_to_class = vocabulary.class_of
    shape = settings.radius, settings.width, settings.hidden
    network = WindowNetwork(len(input_to_class), len(vocabulary.class_shares), *shape)
    input_dtype = slot_to_input.dtype
    learning_rate = settings.learning_rate

    def encode(texts: pa.Array) -> dict:
        tokens = _tokenize(texts)
        inputs_per_text = np.split(
            slot_to_input[tokens.slots(bits)], np.cumsum(tokens.counts)[:-1]
        )
        return {"inputs": [inputs.tobytes() for inputs in inputs_per_text]}

    def train_stage(shards: DataFrame, initial_weights: np.ndarray) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            packed = Texts.of(shard.sort_by("draw")["inputs"].combine_chunks())
            inputs = packed.data.view(input_dtype)
            lengths = np.diff(packed.offsets) // input_dtype.itemsize
            trained_weights = network.train(
                initial_weights, inputs, lengths, input_to_class[inputs], learning_rate
            )
            return pa.table(
                to_sparse_entries(
                    np.append(trained_weights - initial_weights, 1.0) * len(inputs)
                )
            )

        totals = sum_sparse_entries(
            shards.groupBy("shard").applyInArrow(train_shard, SPARSE_ENTRY_SCHEMA),
            len(initial_weights) + 1,
        )
        return (initial_weights + totals[:-1] / max(totals[-1], 1)).astype(np.float32)

    hashed_docs = docs.select(
        "text", F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw")
    )
    num_shards = max(
        1, math.ceil(counts.sum() / settings.stages / settings.shard_tokens)
    )
    shard_id = F.pmod(F.shiftright("draw", 16), num_shards).alias("shard")
    encoded = map_texts(encode, "inputs binary", F.col("text"))["inputs"].alias(
        "inputs"
    )
    weights = network.initial_weights(vocabulary.class_shares, settings.seed)
    for stage in range(settings.stages):
        stage_docs = hashed_docs.filter(F.pmod("draw", settings.stages) == stage)
        weights = train_stage(
            stage_docs.select(shard_id, "draw", encoded).distinct(), weights
        )
    return MaskedLanguageModel(vocabulary, network, weights)


def _build_context_profiles(
    docs: DataFrame, counts: np.ndarray, settings: Settings
) -> np.ndarray:
    """Build context profiles for the tokens to be clustered, in descending order of frequency."""
    num_profiles = min(
        settings.clustered_tokens, np.count_nonzero(counts >= _MIN_TOKEN_COUNT)
    )
    bits = settings.vocabulary_bits
    rank = np.minimum(_rank_by_frequency(counts), num_profiles).astype(np.int32)

    def extract_indices(texts: pa.Array) -> np.ndarray:
        tokens = _tokenize(texts)
        return profile_indices(rank[tokens.slots(bits)], tokens.counts, num_profiles)

    return count_slots(docs, extract_indices, num_profiles * PROFILE_WIDTH).reshape(
        -1, PROFILE_WIDTH
    )


def _rank_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(np.argsort(-counts, kind="stable"))


def _tokenize(texts: pa.Array) -> Tokens:
    return Texts.of(pc.utf8_lower(texts)).tokens(arrays.WORD_AND_PUNCTUATION_CLASSES)
