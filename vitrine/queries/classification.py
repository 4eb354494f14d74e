"""Queries for word embeddings and the type classifier."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.intervals import NEXT_CONSERVATION, NEXT_REGULAR
from vitrine.ml.classifier import PREDICTED
from vitrine.plans import classification, embeddings
from vitrine.queries import AS_OF
from vitrine.queries.shared_sql import LABELS
from vitrine.schema import CLASS, ENTRY_ID, KEY, TYPE_TEXT
from vitrine.sources.tables import read_records_and_dictionary, read_table
from vitrine.storage import scratch_folder


def _load_labelled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.labelled_objects(
        *read_records_and_dictionary(spark, data_dir)
    )


def index_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the classes by descending frequency among the dictionary labels."""
    return classification.index_classes(_load_labelled_objects(spark, data_dir))


CLASS_INDEX_SQL = f"""
SELECT artefact_type, count(*) AS labels,
       CAST(row_number() OVER (ORDER BY count(*) DESC, artefact_type) - 1 AS INT) AS label_index
FROM {LABELS} GROUP BY artefact_type
"""


def split_labelled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled objects deterministically into 30% training and 70% test data."""
    return _load_labelled_objects(spark, data_dir).drop(TYPE_TEXT)


def learn_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a vector for every word in the type texts and find each word's nearest neighbour."""
    return embeddings.find_nearest_words(
        read_table(spark, data_dir, "catalogue_records")
    )


def embed_object_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each object's type text as a feature vector."""
    return embeddings.embed_objects(read_table(spark, data_dir, "catalogue_records"))


def train_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the type classifier on the dictionary's labels and score the training and test sets."""
    labelled = _load_labelled_objects(spark, data_dir)
    scored = classification.predict(classification.train(labelled), labelled)
    return scored.select(KEY, ENTRY_ID, CLASS, "side", PREDICTED)


def evaluate_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the type classifier's confusion matrix and accuracy on the training and test sets."""
    return classification.compute_confusion_matrix(
        train_type_classifier(spark, data_dir)
    )


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the type classifier's per-class precision and recall on the test set."""
    scored = train_type_classifier(spark, data_dir)
    return classification.compute_class_metrics(scored.filter("side = 'test'"))


def overruled_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that the classifier would not schedule under any of their dictionary classes."""
    labelled = _load_labelled_objects(spark, data_dir)
    return classification.find_label_disagreements(
        labelled, classification.train(labelled)
    )


def classify_and_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier, classify every object and export its next cleaning dates."""
    schedule = classification.classify_and_schedule(
        *read_records_and_dictionary(spark, data_dir),
        AS_OF.date(),
        scratch_folder(spark, "schedule"),
    )
    return schedule.select(
        KEY, ENTRY_ID, TYPE_TEXT, PREDICTED, CLASS, NEXT_REGULAR, NEXT_CONSERVATION
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted classifier, reload it and classify all objects without retraining."""
    folder = scratch_folder(spark, "model")
    return classification.verify_saved_model(
        *read_records_and_dictionary(spark, data_dir), folder
    )


def suggest_classes_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three classes for each object that the dictionary cannot label."""
    classifier = classification.train(_load_labelled_objects(spark, data_dir))
    return classification.suggest_classes(
        *read_records_and_dictionary(spark, data_dir), classifier
    )


def classify_untyped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify records from title, materials and techniques, so that untyped ones get a class."""
    return classification.classify_by_description(
        *read_records_and_dictionary(spark, data_dir)
    )


def schedule_every_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule cleaning for all valid records by dictionary class, falling back to a predicted class."""
    return classification.schedule_every_record(
        *read_records_and_dictionary(spark, data_dir), AS_OF.date()
    )


def tune_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune vector size, layers and iterations by cross-validation and save the best model."""
    return classification.tune_classifier(
        _load_labelled_objects(spark, data_dir), scratch_folder(spark, "tuned-model")
    )
