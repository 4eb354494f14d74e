"""Publish records as CSV tables, search documents, index updates and messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.documents import Provenance, document, build_document_json
from vitrine.functions.keys import (
    DOCUMENT_SUFFIX,
    document_file_name,
    document_id,
    may_have_file_name_collision,
    stable_uuid,
)
from vitrine.operators.partitioning import broadcast_or_salted_join, salted_join, spread
from vitrine.plans.records import filter_valid_records
from vitrine.schema import KEY, TITLE, TYPE_TEXT
from vitrine.sinks.exports import export_csv, export_json_lines, export_parquet
from vitrine.sinks.files import export_files, is_valid_file_name, with_file_bodies
from vitrine.sinks.tables import VersionedTable
from vitrine.sources.documents import read_document_export
from vitrine.storage import materialize

logger = logging.getLogger(__name__)

# The index and the topic on which the search service expects documents.
INDEX_NAME = "books"
TOPIC = "books-testing-messages-broadcast"


def export_catalogue(
    records: DataFrame, folder: str, num_files: int | None = None
) -> DataFrame:
    """Write the valid records as a CSV table of id, key, type text and title."""
    row_id = stable_uuid("catalogue", F.col(KEY)).alias("id")
    table = filter_valid_records(records).select(row_id, KEY, TYPE_TEXT, TITLE)
    return export_csv(table, folder, files=num_files)


def name_collisions(records: DataFrame) -> DataFrame:
    """Find valid records that share a document file name. ``survives`` flags each name's lowest key."""
    file_names = filter_valid_records(records).select(
        KEY, document_file_name(F.col(KEY)).alias("file_name")
    )
    collisions = (
        file_names.groupBy("file_name")
        .agg(F.count("*").alias("sharing"), F.min(KEY).alias("lowest"))
        .filter(F.col("sharing") > 1)
    )
    return salted_join(file_names, collisions, ["file_name"], size="sharing").select(
        KEY, "file_name", "sharing", (F.col(KEY) == F.col("lowest")).alias("survives")
    )


def find_displaced_keys(records: DataFrame) -> DataFrame:
    """Return the key and file name of each record dropped because a lower key has the same file name.

    Few keys can be displaced, so only records that share a file name with those keys are compared.
    """
    file_names = filter_valid_records(records).select(
        KEY, document_file_name(F.col(KEY)).alias("file_name")
    )
    candidates = file_names.filter(may_have_file_name_collision(F.col(KEY)))
    same_name_keys = file_names.join(
        candidates.select("file_name").distinct(), "file_name", "left_semi"
    )
    min_keys = same_name_keys.groupBy("file_name").agg(F.min(KEY).alias(KEY))
    return candidates.join(min_keys, KEY, "left_anti")


def get_publishable_records(
    records: DataFrame, displaced_keys: DataFrame | None = None
) -> DataFrame:
    """Return the valid, non-displaced records with their ``file_name``, in a single scan.

    File name collisions are resolved up front using only the keys. Pass ``displaced_keys`` if the
    result of ``find_displaced_keys`` is already materialized.
    """
    if displaced_keys is None:
        displaced_keys = materialize(find_displaced_keys(records))
    joined = broadcast_or_salted_join(
        filter_valid_records(records), displaced_keys, [KEY], "left"
    )
    publishable = joined.filter(F.isnull("file_name"))
    return publishable.withColumn("file_name", document_file_name(F.col(KEY)))


def export_documents(
    records: DataFrame, provenance: Provenance, report_folder: str
) -> DataFrame:
    """Write a line ``{"file_name": ..., "document": {...}}`` per document to ``provenance.path``.

    Keys dropped by a file name collision are written to ``report_folder`` and their count is
    logged. Returns a scan of the export, with each ``document`` as JSON text.
    """
    displaced_keys = export_parquet(find_displaced_keys(records), report_folder)
    documents = get_publishable_records(spread(records, KEY), displaced_keys).select(
        "file_name", document(provenance).alias("document")
    )
    export_json_lines(documents, provenance.path)
    if displaced_count := displaced_keys.count():
        logger.warning(
            "%d keys lose their file name to a lower key; see %s",
            displaced_count,
            report_folder,
        )
    return read_document_export(records.sparkSession, provenance.path)


def unpack_documents(spark: SparkSession, export_folder: str, folder: str) -> DataFrame:
    """Write each document of an export to a separate file using ``write_document_files``."""
    documents = read_document_export(spark, export_folder).withColumnRenamed(
        "document", "body"
    )
    return write_document_files(documents, folder)


def write_document_files(documents: DataFrame, folder: str) -> DataFrame:
    """Create or overwrite one file per document in ``folder``, leaving other files untouched.

    Invalid file names, e.g. from a key containing a slash, are skipped, logged and returned.
    """
    skipped = export_files(documents, folder).select("file_name")
    if count := skipped.count():
        examples = [row.file_name for row in skipped.take(5)]
        logger.warning(
            "%d documents have a name that no file can have: %r", count, examples
        )
    return skipped


def refresh_files(
    records: DataFrame, existing_files: DataFrame, provenance: Provenance
) -> DataFrame:
    """Write every record's document into the folder ``provenance.path``, and read all files back.

    ``existing_files`` holds the ``file_name`` of each document already in the folder. The ``action``
    for each file name is 'unusable', 'replaced', 'created' or 'kept'.
    """
    displaced_keys = materialize(find_displaced_keys(records))
    publishable = get_publishable_records(spread(records, KEY), displaced_keys)
    write_document_files(
        publishable.withColumn("body", build_document_json(provenance)), provenance.path
    )

    existing_names = existing_files.select("file_name", F.lit(True).alias("was_there"))
    action = (
        F.when(~is_valid_file_name(F.col("file_name")), "unusable")
        .when(F.isnull(KEY), "kept")
        .when(F.col("was_there"), "replaced")
        .otherwise("created")
    )
    joined = publishable.join(existing_names, "file_name", "full")
    file_actions = joined.select("file_name", action.alias("action"), KEY)
    valid_files = with_file_bodies(
        file_actions.filter("action <> 'unusable'"), provenance.path
    )
    return valid_files.unionByName(
        file_actions.filter("action = 'unusable'"), allowMissingColumns=True
    )


def build_index_requests(
    records: DataFrame, provenance: Provenance, index: str = INDEX_NAME
) -> DataFrame:
    """Build one PUT request per valid record, without sending it."""
    doc_id = document_id(F.col(KEY))
    return filter_valid_records(records).select(
        KEY,
        doc_id.alias("doc_id"),
        F.lit("PUT").alias("method"),
        F.concat(F.lit(f"/{index}/_doc/"), F.url_encode(doc_id)).alias("url_path"),
        F.lit("application/json").alias("content_type"),
        build_document_json(provenance).alias("body"),
    )


def _build_initial_index_entries(stored_documents: DataFrame) -> DataFrame:
    file_name = F.col("file_name")
    return stored_documents.filter(file_name.endswith(DOCUMENT_SUFFIX)).select(
        F.left(file_name, F.length(file_name) - len(DOCUMENT_SUFFIX)).alias("doc_id"),
        F.lit(None).cast("string").alias(KEY),
        "body",
    )


def upsert_index(
    records: DataFrame,
    stored_documents: DataFrame,
    index: VersionedTable,
    provenance: Provenance,
) -> DataFrame:
    """Upsert an index entry for every publishable record, leaving other entries unchanged.

    If the index has no version yet, it is initialized from ``stored_documents`` without parsing them.
    """
    doc_id = document_id(F.col(KEY)).alias("doc_id")
    publishable = get_publishable_records(
        spread(records, KEY), materialize(find_displaced_keys(records))
    )
    entries = publishable.select(
        doc_id, KEY, build_document_json(provenance).alias("body")
    )
    changed_ids = filter_valid_records(records).select(doc_id).distinct()
    return index.upsert(
        entries, _build_initial_index_entries(stored_documents), "created", changed_ids
    )


def publish_messages(
    records: DataFrame, provenance: Provenance, topic: str = TOPIC
) -> DataFrame:
    """Write a message per valid record to the outbox table at ``provenance.path``.

    The ``topic``, ``key`` and ``value`` columns match the schema expected by Spark's Kafka sink.
    """
    run_id = f"{topic} {provenance.created_at.isoformat()}"
    messages = filter_valid_records(records).select(
        F.lit(topic).alias("topic"),
        stable_uuid(run_id, F.col(KEY)).alias("key"),
        build_document_json(provenance).alias("value"),
    )
    return export_parquet(messages, provenance.path)
