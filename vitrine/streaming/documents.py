"""Incremental updates to a search index table from the document landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sinks.tables import AppendOnlyTable, IncrementalTable
from vitrine.sources.documents import with_parsed_document
from vitrine.sources.tables import SCHEMAS
from vitrine.storage import cached
from vitrine.streaming.job import StreamJob


def _get_latest_versions(entries: DataFrame) -> DataFrame:
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("modified_at")
    version = F.struct("file_name", "modified_at", "title", "body")
    latest_version = F.min_by(version, F.struct(age, "file_name"))
    return (
        entries.groupBy("id")
        .agg(latest_version.alias("newest"), F.sum("versions").alias("versions"))
        .select("id", "newest.*", "versions")
    )


@dataclass(frozen=True)
class DocumentIndexer(StreamJob):
    """Keeps the most recently modified document per ID, breaking ties by lowest file name."""

    @property
    def index(self) -> IncrementalTable:
        """The latest full document for each ID, with the number of ``versions`` seen."""
        schema = (
            f"id string, {SCHEMAS['stored_documents']}, title string, versions long"
        )
        return self._table("index", schema, combine=_get_latest_versions)

    @property
    def rejected(self) -> AppendOnlyTable:
        """Dead-letter table for files that are not a single JSON object with an ID."""
        return self._log("rejected", SCHEMAS["stored_documents"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_document(batch, "id", "title")
        with cached(
            parsed.select(*batch.columns, "document.id", "document.title")
        ) as files:
            has_id = F.col("id").isNotNull()
            self.rejected.add(batch_id, files.filter(~has_id).select(batch.columns))
            valid_documents = files.filter(has_id).withColumn("versions", F.lit(1))
            self.index.add(batch_id, _get_latest_versions(valid_documents))

    def result(self) -> DataFrame:
        return self.index.read()
