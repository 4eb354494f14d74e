"""Word vectors, and text embeddings computed as the mean of a text's token vectors.

Vectors are learned from co-occurrence counts (see ``cooccurrence``) or, optionally, by skip-gram
training. Either way the result is a standard Spark ML pipeline that any session can load.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import RegexTokenizer, Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import NON_STOP_WORD_PATTERN
from vitrine.ml.cooccurrence import cooccurrence_vectors
from vitrine.storage import cached, materialize, write_text_atomically, temporary_folder

TEXT = "text"
EMBEDDING = "embedding"

EMBEDDING_DIM = 100
SEED = 1234

# Spark ML broadcasts the word vector table, so the vocabulary size must be bounded.
MAX_VOCABULARY = 1_000_000

_TOKENS = "kept_tokens"
_TEXTS_PER_TASK = 25_000


class SkipGram(NamedTuple):
    """Spark Word2Vec settings. Its tasks race, so multi-partition training is nondeterministic."""

    epochs: int
    partitions: int


@contextmanager
def corpus(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows materialized, shuffled and cached for iterative training.

    Rows are shuffled by their hash so that training does not depend on the storage layout. A small
    corpus gets few partitions, since task startup overhead would outweigh the work.
    """
    materialized = materialize(texts)
    row_hash = F.xxhash64(*texts.columns)
    num_partitions = 1 + materialized.count() // _TEXTS_PER_TASK
    with cached(
        materialized.repartition(num_partitions, row_hash).sortWithinPartitions(
            row_hash
        )
    ) as shuffled:
        yield shuffled


def fit_word_vectors(
    texts: DataFrame,
    width: int = EMBEDDING_DIM,
    seed: int = SEED,
    skip_gram: SkipGram | None = None,
    max_vocabulary: int = MAX_VOCABULARY,
) -> PipelineModel:
    """Fit a pipeline on a ``corpus`` to map the ``text`` column to ``embedding``.

    Every distinct token gets its own vector, so exceeding ``max_vocabulary`` raises ``ValueError``.
    """
    tokenizer = RegexTokenizer(
        inputCol=TEXT, outputCol=_TOKENS, pattern=NON_STOP_WORD_PATTERN, gaps=False
    )
    sentences = tokenizer.transform(texts)
    vocab_size = sentences.select(F.explode(_TOKENS)).distinct().count()
    if vocab_size > max_vocabulary:
        raise ValueError(
            f"The texts have {vocab_size:,} distinct tokens, and vectors for at most"
            f" {max_vocabulary:,} may be broadcast. Raise max_vocabulary if the memory allows it."
        )
    if not vocab_size:
        # The model needs at least one word. This one is never a token, so all embeddings are zero.
        sentences = texts.sparkSession.range(1).select(
            F.array(F.lit("-")).alias(_TOKENS)
        )

    word2vec = Word2Vec(
        inputCol=_TOKENS, outputCol=EMBEDDING, vectorSize=width, seed=seed
    )
    if skip_gram:
        epochs, partitions = skip_gram
        word2vec.setParams(
            minCount=1, stepSize=0.05, maxIter=epochs, numPartitions=partitions
        )
        return PipelineModel([tokenizer, word2vec.fit(sentences)])
    vectors = cooccurrence_vectors(sentences, _TOKENS, width, seed)
    return PipelineModel([tokenizer, _to_word2vec_model(vectors, word2vec)])


def embed(
    model: PipelineModel, df: DataFrame, text: Column, output_col: str
) -> DataFrame:
    """Add the embedding of ``text`` as an array of doubles; zeros for a text without tokens."""
    embedded = model.transform(df.withColumn(TEXT, text))
    return embedded.select(
        *df.columns, vector_to_array(F.col(EMBEDDING)).alias(output_col)
    )


def _to_word2vec_model(vectors: DataFrame, estimator: Word2Vec) -> Word2VecModel:
    """Build a model from precomputed vectors, which Spark ML accepts only as a saved model."""
    spark = vectors.sparkSession
    model_dir = temporary_folder(vectors.sparkSession)
    param_names = ("inputCol", "outputCol", "vectorSize", "seed")
    metadata = {
        "class": "org.apache.spark.ml.feature.Word2VecModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "paramMap": {name: estimator.getOrDefault(name) for name in param_names},
        "defaultParamMap": {},
    }
    vectors.write.parquet(f"{model_dir}/data")
    write_text_atomically(
        spark, f"{model_dir}/metadata/part-00000", json.dumps(metadata)
    )
    return Word2VecModel.load(model_dir)
