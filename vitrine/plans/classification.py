"""Train classifiers on dictionary labels to classify objects the dictionary does not cover."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.concurrency import side_by_side
from vitrine.functions.intervals import next_cleaning_dates
from vitrine.ml.classifier import (
    CLASS_NAMES,
    PREDICTED,
    PROBABILITIES,
    Settings,
    TextClassifier,
)
from vitrine.ml.tuning import DEFAULT_CANDIDATES, FOLD, cross_validate
from vitrine.ml.word_vectors import TEXT
from vitrine.operators.partitioning import spread
from vitrine.plans.labelling import objects, with_best_label, with_labels
from vitrine.plans.records import filter_valid_records
from vitrine.plans.schedules import (
    export_schedule,
    schedule_by_class,
    get_modal_intervals,
)
from vitrine.schema import CLASS, ENTRY_ID, KEY, TITLE, TYPE_TEXT
from vitrine.storage import materialize, create_small_dataframe

logger = logging.getLogger(__name__)

TRAIN_FRACTION = 0.3
SPLIT_SEED = 112

# Each class adds an output to the network and a probability to every scored row.
MAX_CLASSES = 10_000

_SPLIT_BUCKETS = 1_000_000


def side(train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """Assign 'train' or 'test' by hashing the key, so the splits are stable and disjoint."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), KEY), F.lit(_SPLIT_BUCKETS))
    return F.when(bucket < train_fraction * _SPLIT_BUCKETS, "train").otherwise("test")


def labelled_objects(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return a row per object and entry that labels it, with the train/test split in ``side``."""
    labelled = with_labels(objects(records), dictionary)
    return labelled.select(KEY, ENTRY_ID, TYPE_TEXT, CLASS, side().alias("side"))


def index_classes(labelled: DataFrame) -> DataFrame:
    """Index the classes from 0 by descending label frequency. The classifier uses this order."""
    counts = labelled.groupBy(CLASS).agg(F.count("*").alias("labels"))
    # This unpartitioned window has one row per dictionary class, regardless of collection size.
    by_frequency = Window.orderBy(F.desc("labels"), CLASS)
    return counts.withColumn("label_index", F.row_number().over(by_frequency) - 1)


def _collect_class_names(labelled: DataFrame) -> list[str]:
    classes = index_classes(labelled).orderBy("label_index")
    names = [row[CLASS] for row in classes.take(MAX_CLASSES + 1)]
    if len(names) > MAX_CLASSES:
        raise ValueError(f"The dictionary gives more than {MAX_CLASSES} classes.")
    return names


def _build_training_examples(labelled: DataFrame, text_col: str) -> DataFrame:
    return (
        labelled.filter(F.col("side") == "train")
        .groupBy(KEY, F.col(text_col).alias(TEXT))
        .agg(F.sort_array(F.collect_list(CLASS)).alias(CLASS_NAMES))
    )


def train(
    labelled: DataFrame, text_col: str = TYPE_TEXT, settings: Settings = Settings()
) -> TextClassifier:
    """Fit a classifier on the training split. Classes are indexed across both splits."""
    training_text = F.when(F.col("side") == "train", F.col(text_col)).alias(text_col)
    labels = materialize(labelled.select(KEY, CLASS, "side", training_text))
    return TextClassifier.fit(
        _build_training_examples(labels, text_col),
        _collect_class_names(labels),
        settings,
    )


def predict(
    classifier: TextClassifier, df: DataFrame, text_col: str = TYPE_TEXT
) -> DataFrame:
    """Add ``predicted_class`` and ``probabilities``. Returns no rows if there are no classes."""
    return classifier.classify(
        df if classifier.classes else df.limit(0), F.col(text_col)
    )


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count scored labels by split, actual and predicted class, with each split's ``accuracy``."""
    counts = scored.groupBy("side", F.col(CLASS).alias("actual_class"), PREDICTED).agg(
        F.count("*").alias("pairs")
    )
    correct = F.when(
        F.col("actual_class") == F.col(PREDICTED), F.col("pairs")
    ).otherwise(0)
    split_window = Window.partitionBy("side")
    accuracy = F.sum(correct).over(split_window) / F.sum("pairs").over(split_window)
    return counts.withColumn("accuracy", accuracy)


def compute_class_metrics(scored: DataFrame) -> DataFrame:
    """Compute ``precision``, ``recall`` and ``f1`` per class, with the underlying counts.

    Accuracy alone can hide a rare class that is never predicted, whose objects would then get
    another class's cleaning intervals.
    """
    is_correct = F.col(CLASS) == F.col(PREDICTED)
    exploded = scored.select(
        is_correct.alias("is_right"), F.posexplode(F.array(CLASS, PREDICTED))
    )
    is_label = F.col("pos") == 0
    counts = exploded.groupBy(F.col("col").alias(CLASS)).agg(
        F.count_if(is_label).alias("labels"),
        F.count_if(~is_label).alias("predictions"),
        F.count_if(is_label & F.col("is_right")).alias("correct"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("correct", "predictions"),
            "recall": F.try_divide("correct", "labels"),
            "f1": 2 * F.col("correct") / (F.col("labels") + F.col("predictions")),
        }
    )


def classify_objects(records: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Return every object with its ``predicted_class``, materialized to avoid rescoring."""
    return materialize(
        predict(classifier, spread(objects(records), KEY)).drop(PROBABILITIES)
    )


def log_held_out_accuracy(classified: DataFrame, dictionary: DataFrame) -> None:
    """Log the accuracy on the held-out test split, measured against the dictionary labels."""
    held_out = with_labels(classified.filter(side() == "test"), dictionary)
    logger.info("Accuracy on held-out labels: %s", _accuracy(held_out))


def _accuracy(scored: DataFrame) -> float | None:
    return scored.agg(F.avg((F.col(CLASS) == F.col(PREDICTED)).cast("int"))).first()[0]


def classify_and_schedule(
    records: DataFrame, dictionary: DataFrame, today: date, output_dir: str
) -> DataFrame:
    """Classify every object with a new model, export the cleaning schedule and return it."""
    classified = classify_objects(records, train(labelled_objects(records, dictionary)))
    schedule = schedule_by_class(classified, PREDICTED, dictionary, today)
    side_by_side(
        records.sparkSession,
        lambda: export_schedule(schedule, output_dir),
        lambda: log_held_out_accuracy(classified, dictionary),
    )
    return schedule


def verify_saved_model(
    records: DataFrame, dictionary: DataFrame, model_dir: str
) -> DataFrame:
    """Train and save a classifier, then score all objects with the fitted and reloaded models."""
    fitted = train(labelled_objects(records, dictionary))
    fitted.save(model_dir)

    flagged = with_best_label(objects(records), dictionary).select(
        KEY, TYPE_TEXT, F.col(CLASS).isNotNull().alias("labelled")
    )
    baseline = predict(fitted, flagged).withColumnRenamed(PREDICTED, "fitted_class")
    return predict(TextClassifier.load(model_dir), baseline.drop(PROBABILITIES)).select(
        KEY,
        "labelled",
        "fitted_class",
        PREDICTED,
        F.array_max(PROBABILITIES).alias("probability"),
    )


def suggest_classes(
    records: DataFrame,
    dictionary: DataFrame,
    classifier: TextClassifier,
    top_k: int = 3,
) -> DataFrame:
    """Return the ``top_k`` most probable classes for each object the dictionary cannot label."""
    unlabelled = with_best_label(objects(records), dictionary).filter(
        F.col(CLASS).isNull()
    )
    classes = F.lit(classifier.classes).cast("array<string>").alias("class")
    top_classes = F.slice(
        F.sort_array(F.arrays_zip(PROBABILITIES, classes), asc=False), 1, top_k
    )
    return (
        predict(classifier, unlabelled.select(KEY, TYPE_TEXT))
        .select(KEY, F.posexplode(top_classes).alias("index", "suggestion"))
        .select(
            KEY,
            (F.col("index") + 1).alias("position"),
            F.col("suggestion.class").alias("suggested_class"),
            F.col(f"suggestion.{PROBABILITIES}").alias("probability"),
        )
    )


def find_label_disagreements(
    labelled: DataFrame, classifier: TextClassifier
) -> DataFrame:
    """Return the labelled objects whose predicted class is not among their ``labels``.

    The model-based schedule uses the prediction, so these objects get another class's intervals.
    """
    scored = predict(classifier, labelled).withColumn(
        "probability", F.array_max(PROBABILITIES)
    )
    return (
        scored.groupBy(KEY, TYPE_TEXT, PREDICTED)
        .agg(
            F.max("probability").alias("probability"),
            F.sort_array(F.collect_set(CLASS)).alias("labels"),
        )
        .filter(~F.array_contains("labels", F.col(PREDICTED)))
    )


def _predict_from_descriptions(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return valid records with their best label, if any, and a description-based prediction."""
    descriptions = filter_valid_records(records).select(
        KEY,
        TYPE_TEXT,
        F.concat_ws(" ", TITLE, "materials_name", "techniques_name").alias("clues"),
    )
    classifier = train(
        with_labels(descriptions, dictionary).withColumn("side", side()), "clues"
    )
    return predict(
        classifier, with_best_label(spread(descriptions, KEY), dictionary), "clues"
    )


def classify_by_description(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Classify all valid records from title, materials and techniques.

    The type text only supplies the labels, so records without one get a class too.
    """
    return _predict_from_descriptions(records, dictionary).select(
        KEY,
        (F.coalesce(TYPE_TEXT, F.lit("")) == "").alias("untyped"),
        F.when(F.col(CLASS).isNull(), "unlabelled").otherwise(side()).alias("side"),
        PREDICTED,
    )


def schedule_every_record(
    records: DataFrame, dictionary: DataFrame, today: date
) -> DataFrame:
    """Assign a class and both cleaning dates to every valid record, with or without a type text.

    Uses the dictionary label if there is one and falls back to a model trained on descriptions;
    ``classified_by`` records the source. Returns no rows if the dictionary yields no labels.
    """
    classified = _predict_from_descriptions(records, dictionary).select(
        KEY,
        F.coalesce(CLASS, PREDICTED).alias(CLASS),
        F.when(F.col(CLASS).isNull(), "model")
        .otherwise("dictionary")
        .alias("classified_by"),
    )
    # Materialize the intervals so Spark can either broadcast them or split a skewed class.
    schedule = classified.join(materialize(get_modal_intervals(dictionary)), CLASS)
    return schedule.select(*classified.columns, *next_cleaning_dates(F.lit(today)))


def tune_classifier(
    labelled: DataFrame,
    model_dir: str,
    candidates: Sequence[Settings] = DEFAULT_CANDIDATES,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate the candidate settings on the training split and save the best classifier.

    Returns a row per candidate. Only the ``chosen`` one is scored on the test split, which is held
    out from model selection. Folds are assigned per object, like the train/test split.
    """
    labelled = materialize(labelled.select(KEY, TYPE_TEXT, CLASS, "side"))
    report = []
    if classes := _collect_class_names(labelled):
        examples = _build_training_examples(labelled, TYPE_TEXT)
        examples = examples.withColumn(FOLD, F.pmod(F.hash(KEY), F.lit(folds)))
        cv_scores, best_settings, classifier = cross_validate(
            examples, classes, candidates, folds
        )
        classifier.save(model_dir)
        test_accuracy = _accuracy(
            predict(classifier, labelled.filter(F.col("side") == "test"))
        )
        for settings, score in cv_scores.items():
            is_best = settings == best_settings
            hyperparams = (
                settings.width,
                list(settings.hidden_layers),
                settings.max_iterations,
            )
            report.append(
                (*hyperparams, score, is_best, test_accuracy if is_best else None)
            )
    return create_small_dataframe(
        labelled.sparkSession,
        report,
        "vector_width int, hidden_layers array<int>, max_iterations int,"
        " validation_accuracy double, chosen boolean, test_accuracy double",
    )
