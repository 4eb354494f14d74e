"""Hyperparameter tuning for the classifier using cross-validation."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.concurrency import side_by_side
from vitrine.ml.classifier import (
    CLASS_NAMES,
    Settings,
    TextClassifier,
    TrainingSet,
    fit_network,
    build_labelled_features,
)
from vitrine.ml.word_vectors import corpus

FOLD = "fold"

DEFAULT_CANDIDATES = tuple(
    Settings(width, hidden_layers, iterations)
    for width, hidden_layers, iterations in product(
        (32, 100), ((6, 5), (16,)), (24, 128)
    )
)


def cross_validate(
    examples: DataFrame,
    classes: Sequence[str],
    candidates: Sequence[Settings],
    num_folds: int,
) -> tuple[dict[Settings, float], Settings, TextClassifier]:
    """Return each candidate's accuracy, the best candidate, and its model refitted on all examples.

    Examples must have a 0-based ``fold``. Ties go to the earlier candidate. Word vectors and
    scaling are refitted with each fold held out, to avoid data leakage. Only candidates with the
    same word vector settings share them.
    """
    spark = examples.sparkSession
    families = defaultdict(list)
    for settings in candidates:
        families[settings.for_words].append(settings)

    with corpus(examples) as shuffled:
        trials = product(families.values(), range(num_folds))
        jobs = (
            partial(_count_correct_predictions, shuffled, classes, *trial)
            for trial in trials
        )
        correct_counts = sum(side_by_side(spark, *jobs), Counter())
        num_labels = shuffled.select(F.explode(CLASS_NAMES)).count()
        accuracy = {
            settings: correct_counts[settings] / max(num_labels, 1)
            for settings in candidates
        }
        best = max(accuracy, key=accuracy.get)
        training = TrainingSet.prepare(shuffled, classes, best)
        return accuracy, best, TextClassifier.fit_prepared(training, best)


def _count_correct_predictions(
    examples: DataFrame, classes: Sequence[str], family: Sequence[Settings], fold: int
) -> Counter[Settings]:
    """Count each candidate's correct predictions on ``fold`` after training on the other folds."""
    training = TrainingSet.prepare(
        examples.filter(F.col(FOLD) != fold), classes, family[0]
    )
    validation_df = build_labelled_features(
        examples.filter(F.col(FOLD) == fold), training.featurizer, classes
    )

    # Score all networks in one pass so that the validation texts are embedded only once.
    correct_cols = [f"is_right_{index}" for index in range(len(family))]
    is_correct = F.col("prediction") == F.col("label")
    for settings, correct_col in zip(family, correct_cols):
        scored = fit_network(training.rows, len(classes), settings).transform(
            validation_df
        )
        validation_df = scored.select(
            *validation_df.columns, is_correct.alias(correct_col)
        )
    return Counter(
        dict(zip(family, validation_df.agg(*map(F.count_if, correct_cols)).first()))
    )
