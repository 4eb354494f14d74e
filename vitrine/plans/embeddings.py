"""Word vectors of the type texts, for finding related terms and for use as features elsewhere."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import kept_tokens
from vitrine.ml.word_vectors import TEXT, corpus, embed, fit_word_vectors
from vitrine.operators.neighbours import nearest_neighbours
from vitrine.plans.labelling import objects, tokenize
from vitrine.schema import KEY, TYPE_TEXT
from vitrine.storage import materialize


def _fit_type_word_vectors(records: DataFrame) -> PipelineModel:
    with corpus(objects(records).withColumnRenamed(TYPE_TEXT, TEXT)) as texts:
        return fit_word_vectors(texts)


def find_nearest_words(records: DataFrame) -> DataFrame:
    """Return each distinct token of the type texts with its vector and nearest neighbour."""
    model = _fit_type_word_vectors(records)
    vocabulary = (
        tokenize(records)
        .select(F.explode("kept_tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
    vectors = materialize(embed(model, vocabulary, F.col("token"), "word_vector"))
    return nearest_neighbours(vectors, "token", "word_vector")


def embed_objects(records: DataFrame) -> DataFrame:
    """Embed each object's type text as ``features``, the mean of its token vectors."""
    model = _fit_type_word_vectors(records)
    token_count = F.size(kept_tokens(F.col(TYPE_TEXT)))
    embedded = embed(model, objects(records), F.col(TYPE_TEXT), "features")
    return embedded.select(KEY, token_count.alias("token_count"), "features")
