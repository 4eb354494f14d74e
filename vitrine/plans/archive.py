"""Validation, sync and recovery plans for documents published by earlier releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.cells import CELLS, unpack_cells
from vitrine.functions.documents import Provenance, build_document_json, metadata
from vitrine.functions.keys import document_file_name, is_valid_key
from vitrine.operators.partitioning import spread
from vitrine.plans.publishing import get_publishable_records
from vitrine.schema import KEY, TITLE, TYPE_TEXT, VALUE_COLUMNS, get_published_name
from vitrine.sinks.exports import export_parquet
from vitrine.sinks.tables import VersionedTable
from vitrine.sources.documents import parse_time_stamp, with_parsed_document
from vitrine.storage import materialize


def validate_documents(stored_documents: DataFrame, output_dir: str) -> DataFrame:
    """Assign each stored document a ``status``: its first failed validation check, or 'ok'.

    Results are written to ``output_dir``. Unreadable bodies are quarantined there in full, with
    their file names, in the ``readable=false`` partition.
    """
    document = F.col("document")
    created_at = parse_time_stamp(document["createdDate"])
    status = (
        F.when(document.isNull(), "unreadable")
        .when(document["id"].isNull(), "no_id")
        .when(document["metadata"].isNull(), "no_metadata")
        .when(created_at.isNull(), "bad_date")
        .when(~document["title"].eqNullSafe(document["metadata"][TITLE]), "wrong_title")
        .when(document_file_name(document["id"]) != F.col("file_name"), "wrong_name")
        .otherwise("ok")
    )
    results = with_parsed_document(
        stored_documents, "id", "title", "createdDate", "roles", "metadata"
    ).select(
        "file_name",
        status.alias("status"),
        "document.id",
        "document.title",
        created_at.alias("created_at"),
        "document.roles",
        f"document.metadata.{TYPE_TEXT}",
        F.when(document.isNull(), F.col("body")).alias("body"),
        document.isNotNull().alias("readable"),
    )
    return export_parquet(results, output_dir, split_by="readable").drop(
        "body", "readable"
    )


def sync_documents(
    records: DataFrame,
    stored_documents: DataFrame,
    target: VersionedTable,
    provenance: Provenance,
) -> DataFrame:
    """Sync the ``target`` table with the records, seeding it from ``stored_documents`` if new.

    A document is built and written only if it is new or its metadata differs from the record;
    unchanged documents keep their body and timestamp. Documents without a record are deleted.
    Returns the key and ``action`` for each file name: 'add', 'rewrite', 'keep' or 'delete'.
    """
    if (current := target.read()) is None:
        current = stored_documents.select("file_name", "modified_at", "body")
    joined = get_publishable_records(records).join(
        spread(current, "file_name"), "file_name", "full"
    )
    action = (
        F.when(F.col(KEY).isNull(), "delete")
        .when(F.col("body").isNull(), "add")
        .when(F.col("document.metadata").eqNullSafe(metadata()), "keep")
        .otherwise("rewrite")
    )
    with_action = with_parsed_document(joined, "metadata").withColumn("action", action)
    body = F.when(
        F.col("action").isin("add", "rewrite"), build_document_json(provenance)
    )
    report = materialize(
        with_action.select("file_name", "action", KEY, body.alias("body"))
    )

    now = (
        F.lit(provenance.created_at.isoformat())
        .cast("timestamp_ntz")
        .alias("modified_at")
    )
    changes = report.filter(F.isnotnull("body")).select("file_name", now, "body")
    target.upsert(
        changes, current, changed_keys=report.filter("action <> 'keep'")[["file_name"]]
    )
    return report.drop("body")


def restore_records(
    stored_documents: DataFrame, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Rebuild the master table in ``output_dir`` from documents, with each record's ``file_name``.

    Each valid key takes all its cells from its most recently modified document, with ties broken
    by lowest file name. Documents without a valid key in readable metadata are written to
    ``quarantine_dir``.
    """
    cells = F.array(
        *(F.col(f"document.metadata.{get_published_name(c)}") for c in VALUE_COLUMNS)
    )
    key = F.col(f"document.metadata.{KEY}")
    has_valid_key = is_valid_key(key).eqNullSafe(True)
    parsed = materialize(
        with_parsed_document(stored_documents, "metadata").select(
            F.when(has_valid_key, key).alias(KEY),
            cells.alias(CELLS),
            "file_name",
            "modified_at",
            F.when(~has_valid_key, F.col("body")).alias("body"),
        )
    )
    export_parquet(parsed.filter(F.isnull(KEY)).drop(KEY, CELLS), quarantine_dir)

    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("modified_at")
    latest = F.min_by(F.struct(CELLS, "file_name"), F.struct(age, "file_name")).alias(
        "newest"
    )
    latest_per_key = parsed.filter(F.isnotnull(KEY)).groupBy(KEY).agg(latest)
    return export_parquet(
        unpack_cells(latest_per_key.select(KEY, "newest.*")), output_dir
    )


def diff_document_fields(records: DataFrame, stored_documents: DataFrame) -> DataFrame:
    """Return a row per document and column that differs from the current record with that id."""
    documents = with_parsed_document(stored_documents, "id", "metadata").select(
        "file_name",
        F.col("document.id").alias(KEY),
        F.col("document.metadata").alias("published"),
    )
    outdated = (
        documents.filter(F.col("published").isNotNull())
        .join(records, KEY)
        .filter(F.col("published") != metadata())
    )
    fields = ", ".join(
        f"'{c}', published.{get_published_name(c)}, {c}" for c in VALUE_COLUMNS
    )
    stack_expr = (
        f"stack({len(VALUE_COLUMNS)}, {fields}) AS (column_name, old_value, new_value)"
    )
    unpivoted = outdated.selectExpr("file_name", KEY, stack_expr)
    return unpivoted.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "file_name", "column_name", KEY, "old_value", "new_value"
    )
