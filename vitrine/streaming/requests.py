"""Streaming jobs that respond to JSON requests for object classification."""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.intervals import (
    NEXT_CONSERVATION,
    NEXT_REGULAR,
    next_cleaning_dates,
)
from vitrine.functions.json import parse_object, string_value
from vitrine.ml.classifier import PREDICTED, TextClassifier
from vitrine.plans.labelling import with_best_label
from vitrine.schema import CLASS, TYPE_TEXT
from vitrine.sinks.tables import AppendOnlyTable
from vitrine.storage import cached
from vitrine.streaming.replays import DeduplicatingJob


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace the JSON ``payload`` with its type text, or null if missing, empty or malformed."""
    type_text_field = parse_object(F.col("payload"), f"{TYPE_TEXT} variant")[TYPE_TEXT]
    parsed = requests.withColumn(TYPE_TEXT, type_text_field).drop("payload")
    return parsed.withColumn(
        TYPE_TEXT, F.nullif(string_value(F.col(TYPE_TEXT)), F.lit(""))
    )


@dataclass(frozen=True)
class RequestJob(DeduplicatingJob):
    """Writes one response per ``request_id``, including for malformed requests."""

    id_column = "request_id"
    answer_columns: ClassVar[str]

    @property
    def answers(self) -> AppendOnlyTable:
        """The responses written so far."""
        return self._log("answers", f"request_id long, {self.answer_columns}")

    @abstractmethod
    def answer(self, requests: DataFrame) -> DataFrame:
        """Return a response for each parsed request."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_requests(super().prepare(stream))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.answers.add(batch_id, self.answer(batch))

    def result(self) -> DataFrame:
        return self.answers.read()


@dataclass(frozen=True)
class DictionaryTagger(RequestJob):
    """Responds with the best-matching dictionary class and cleaning dates based on ``sent_at``."""

    dictionary: DataFrame

    answer_columns = (
        f"status string, {CLASS} string, {NEXT_REGULAR} date, {NEXT_CONSERVATION} date"
    )

    def answer(self, requests: DataFrame) -> DataFrame:
        status = (
            F.when(F.col(TYPE_TEXT).isNull(), "unreadable")
            .when(F.col(CLASS).isNull(), "unmatched")
            .otherwise("matched")
        )
        return with_best_label(requests, self.dictionary).select(
            "request_id",
            status.alias("status"),
            CLASS,
            *next_cleaning_dates(F.to_date("sent_at")),
        )


@dataclass(frozen=True)
class ClassRecommender(RequestJob):
    """Responds with a classifier's prediction, which also covers text with no dictionary match."""

    classifier: TextClassifier

    answer_columns = f"{TYPE_TEXT} string, {PREDICTED} string"

    def answer(self, requests: DataFrame) -> DataFrame:
        text = F.col(TYPE_TEXT)
        return self.classifier.classify(requests, F.coalesce(text, F.lit(""))).select(
            "request_id",
            text,
            F.when(text.isNotNull(), F.col(PREDICTED)).alias(PREDICTED),
        )
