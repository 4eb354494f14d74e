"""End-to-end pipeline from raw CSV to documents, a catalogue table and a cleaning schedule."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.concurrency import side_by_side
from vitrine.functions.documents import Provenance
from vitrine.functions.keys import document_file_name
from vitrine.ml.classifier import PREDICTED, Settings, TextClassifier
from vitrine.plans.classification import (
    classify_objects,
    labelled_objects,
    log_held_out_accuracy,
    train,
)
from vitrine.plans.ingest import merge_files
from vitrine.plans.publishing import export_catalogue, export_documents
from vitrine.plans.schedules import export_schedule, schedule_by_class
from vitrine.schema import KEY, TITLE, TYPE_TEXT
from vitrine.sources.catalogue import read_catalogue
from vitrine.sources.dictionary import read_dictionary
from vitrine.storage import materialize


@dataclass(frozen=True)
class RunOutputs:
    """DataFrames backed by a run's output files, plus its predictions and classifier."""

    documents: DataFrame
    catalogue: DataFrame
    schedule: DataFrame
    classified: DataFrame
    classifier: TextClassifier

    def summary(self) -> DataFrame:
        """Return each exported record's document name, predicted class and schedule row count."""
        schedule_counts = self.schedule.groupBy(KEY).count()
        return (
            self.catalogue.join(self.classified.select(KEY, PREDICTED), KEY, "left")
            .join(schedule_counts, KEY, "left")
            .select(
                KEY,
                TYPE_TEXT,
                TITLE,
                document_file_name(F.col(KEY)).alias("file_name"),
                PREDICTED,
                F.zeroifnull("count").alias("schedule_rows"),
            )
        )


def run_catalogue(
    spark: SparkSession,
    catalogue_path: str,
    dictionary_path: str,
    output_dir: str,
    now: datetime | None = None,
    csv_files: int | None = None,
    classifier: TextClassifier | None = None,
    escape: str = '"',
    settings: Settings = Settings(),
) -> RunOutputs:
    """Merge the catalogue, classify its objects and write all outputs, overwriting earlier ones.

    Outputs go to the subdirectories ``documents``, ``name_collisions``, ``catalogue`` and
    ``schedule``. The CSV is parsed and merged once; downstream steps read only the columns they
    need from the result. Unless a ``classifier`` is given, one is trained concurrently with the
    document and catalogue exports.
    """
    now = now or datetime.now()
    provenance = Provenance(f"{output_dir}/documents", now)
    records, dictionary = side_by_side(
        spark,
        lambda: merge_files(read_catalogue(spark, catalogue_path, escape=escape)),
        lambda: materialize(read_dictionary(spark, dictionary_path)),
    )
    model, documents, catalogue = side_by_side(
        spark,
        lambda: classifier
        or train(labelled_objects(records, dictionary), settings=settings),
        lambda: export_documents(records, provenance, f"{output_dir}/name_collisions"),
        lambda: export_catalogue(records, f"{output_dir}/catalogue", csv_files),
    )

    classified = classify_objects(records, model)
    due_dates = schedule_by_class(classified, PREDICTED, dictionary, now.date())
    schedule, _ = side_by_side(
        spark,
        lambda: export_schedule(due_dates, f"{output_dir}/schedule", csv_files),
        lambda: log_held_out_accuracy(classified, dictionary),
    )
    return RunOutputs(documents, catalogue, schedule, classified, model)
