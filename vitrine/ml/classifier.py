"""A text classifier that feeds standardised mean word vectors to a small multilayer perceptron."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.ml.word_vectors import (
    EMBEDDING,
    SEED,
    TEXT,
    EMBEDDING_DIM,
    SkipGram,
    corpus,
    fit_word_vectors,
)
from vitrine.storage import require_replaceable, create_small_dataframe

CLASS_NAMES = "class_names"
PREDICTED = "predicted_class"
PROBABILITIES = "probabilities"

_EXAMPLE_SCHEMA = f"{TEXT} string, {CLASS_NAMES} array<string>"

# Gain is the standard deviation of the initial weights times sqrt(fan-in). Many correlated features
# would saturate a sigmoid, while a sigmoid reduces its input's standard deviation to a quarter.
_FEATURE_GAIN, _SIGMOID_GAIN = 0.4, 5.5


@dataclass(frozen=True)
class Settings:
    """Architecture and training hyperparameters, independent of the dataset size."""

    width: int = EMBEDDING_DIM
    hidden_layers: tuple[int, ...] = (6, 5)
    max_iterations: int = 128
    block_size: int = 512
    seed: int = SEED
    skip_gram: SkipGram | None = None

    @property
    def for_words(self) -> tuple[int, int, SkipGram | None]:
        """The settings that determine the word vectors."""
        return self.width, self.seed, self.skip_gram


def fit_network(
    train_df: DataFrame, num_classes: int, settings: Settings
) -> MultilayerPerceptronClassificationModel:
    """Train the perceptron on ``features`` and ``label``."""
    layers = [settings.width, *settings.hidden_layers, num_classes]
    return MultilayerPerceptronClassifier(
        layers=layers,
        initialWeights=_glorot_initial_weights(layers, settings.seed),
        maxIter=settings.max_iterations,
        blockSize=settings.block_size,
        seed=settings.seed,
    ).fit(train_df)


def _glorot_initial_weights(layers: Sequence[int], seed: int) -> DenseVector:
    """Return random initial weights that avoid sigmoid saturation (Glorot and Bengio, 2010).

    With Spark's default initialisation, the signal vanishes through the narrow layers, and reaching
    the same accuracy takes two to four times as many iterations.
    """
    rng, params = np.random.default_rng(seed), []
    for depth, (fan_in, fan_out) in enumerate(pairwise(layers)):
        gain, input_mean = (_SIGMOID_GAIN, 0.5) if depth else (_FEATURE_GAIN, 0.0)
        weights = rng.normal(scale=gain / math.sqrt(fan_in), size=(fan_in, fan_out))
        params += [weights.ravel(), -input_mean * weights.sum(axis=0)]
    return DenseVector(np.concatenate(params))


@dataclass(frozen=True)
class TrainingSet:
    """Training rows of ``features`` and ``label``, with the fitted text featurizer."""

    rows: DataFrame
    featurizer: PipelineModel
    classes: list[str]

    @classmethod
    def prepare(
        cls, examples: DataFrame, classes: Sequence[str], settings: Settings
    ) -> Self:
        """Learn features from a ``corpus`` of ``text`` and ``class_names``, keeping other columns.

        Each text produces one row per class name but is read and embedded only once. This matters
        for a bulk lot, whose text is very long and has nearly every label.
        """
        if examples.isEmpty():
            # With no training data, always predict the first class.
            placeholder = create_small_dataframe(
                examples.sparkSession, [("", [classes[0]])], _EXAMPLE_SCHEMA
            )
            examples = examples.unionByName(placeholder, allowMissingColumns=True)

        embedder = fit_word_vectors(examples, *settings.for_words)
        # Unscaled word vectors have very small values, so sigmoid layers would learn very slowly.
        scaler = StandardScaler(inputCol=EMBEDDING, outputCol="features", withMean=True)
        featurizer = PipelineModel(
            [*embedder.stages, scaler.fit(embedder.transform(examples))]
        )
        return cls(
            build_labelled_features(examples, featurizer, classes),
            featurizer,
            list(classes),
        )


def build_labelled_features(
    examples: DataFrame, featurizer: PipelineModel, classes: Sequence[str]
) -> DataFrame:
    """Replace ``text`` and ``class_names`` with ``features`` and ``label``, one row per name."""
    featurized = featurizer.transform(examples).select(*examples.columns, "features")
    exploded = featurized.withColumn("class_name", F.explode(CLASS_NAMES)).drop(
        TEXT, CLASS_NAMES
    )
    return StringIndexerModel.from_labels(
        list(classes), "class_name", "label"
    ).transform(exploded)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted Spark ML pipeline from text to class name. It is empty if there were no classes."""

    model: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        classes: Sequence[str],
        settings: Settings = Settings(),
    ) -> Self:
        """Fit on examples with a ``text`` and ``class_names``, which must be among ``classes``."""
        if not classes:
            return cls(PipelineModel([]))
        with corpus(examples) as shuffled:
            return cls.fit_prepared(
                TrainingSet.prepare(shuffled, classes, settings), settings
            )

    @classmethod
    def fit_prepared(cls, training: TrainingSet, settings: Settings) -> Self:
        """Fit only the network, using already prepared features."""
        network = fit_network(training.rows, len(training.classes), settings)
        label_decoder = IndexToString(
            inputCol="prediction", outputCol=PREDICTED, labels=training.classes
        )
        return cls(PipelineModel([*training.featurizer.stages, network, label_decoder]))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a classifier written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save all stages and the class names, overwriting any existing model."""
        require_replaceable(SparkSession.active(), path, ("metadata", "stages"))
        self.model.write().overwrite().save(path)

    @property
    def classes(self) -> list[str]:
        """The class names, in the order of ``probabilities``."""
        return self.model.stages[-1].getLabels() if self.model.stages else []

    def classify(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``predicted_class`` and ``probabilities``, without a shuffle.

        ``text`` must not be null. Out-of-vocabulary words count as zero vectors. An empty
        classifier adds nulls.
        """
        if not self.classes:
            null_col = F.lit(None)
            return df.withColumns(
                {
                    PREDICTED: null_col.cast("string"),
                    PROBABILITIES: null_col.cast("array<double>"),
                }
            )
        scored = self.model.transform(df.withColumn(TEXT, text))
        probabilities = vector_to_array(F.col("probability")).alias(PROBABILITIES)
        return scored.select(*df.columns, PREDICTED, probabilities)
