"""Queries for exports, search documents and documents archived by earlier releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.documents import Provenance, flatten_content
from vitrine.functions.json import extract_json_fields
from vitrine.plans import archive, publishing
from vitrine.plans.ingest import merge_files
from vitrine.plans.records import filter_valid_records
from vitrine.queries import AS_OF
from vitrine.queries.ingest import INGESTED_RECORDS_SQL
from vitrine.queries.shared_sql import (
    IS_VALID,
    VALID_RECORDS,
    unpivot_cells_sql,
    document_id_sql,
    render_per_column,
)
from vitrine.schema import CATALOGUE_COLUMNS, KEY
from vitrine.sinks.tables import VersionedTable
from vitrine.sources.catalogue import read_catalogue
from vitrine.sources.documents import read_document_export
from vitrine.sources.tables import read_repartitioned, read_table, table_path
from vitrine.storage import scratch_folder

_PARAGRAPHS = render_per_column("'  {published}: ' || {name}", CATALOGUE_COLUMNS)
_CONTENT = rf"""chr(10) || array_to_string(list_transform([{_PARAGRAPHS}], lambda paragraph:
    array_to_string(list_transform(regexp_extract_all(paragraph, '(?s)[\w :.]+|.'), lambda piece:
        CASE WHEN piece = '\' THEN '\\'
             WHEN piece = '"' THEN '\'
             WHEN piece = ',' THEN chr(10)
             WHEN piece IN ('{{', '}}') THEN ''
             WHEN unicode(piece) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(piece) - 7]
             WHEN regexp_matches(piece, '[\x00-\x1f<>&=''\x{{2028}}\x{{2029}}]')
                 THEN printf('\u%04x', unicode(piece))
             ELSE piece END
    ), '')
), chr(10) || chr(10)) || chr(10)"""

READABLE_DOCUMENTS = """(
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^[[:space:]]*[{]')
                   THEN CAST(body AS JSON) END AS doc
    FROM stored_documents
)"""
_HAS_METADATA = "json_type(doc, '$.metadata') IS NOT DISTINCT FROM 'OBJECT'"


def _publishable_records_sql(relation: str) -> str:
    return f"""(
        SELECT *, {document_id_sql()} || '.json' AS file_name FROM {relation} WHERE {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY accession_no_csv) = 1
    )"""


def _create_provenance(spark: SparkSession, label: str) -> Provenance:
    return Provenance(scratch_folder(spark, label), AS_OF)


def _export_documents(
    records_df: DataFrame, document_schema: str = "string"
) -> DataFrame:
    spark = records_df.sparkSession
    provenance = _create_provenance(spark, "documents")
    publishing.export_documents(
        records_df, provenance, scratch_folder(spark, "name-collisions")
    )
    return read_document_export(spark, provenance.path, document_schema)


def export_catalogue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid records as a four-column CSV table with an id per row."""
    records_df = read_table(spark, data_dir, "catalogue_records")
    return publishing.export_catalogue(records_df, scratch_folder(spark, "catalogue"))


def export_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each valid record as a nested JSON document, named after its key."""
    exported_df = _export_documents(read_table(spark, data_dir, "catalogue_records"))
    json_schema = "id string, title string, metadata map<string, string>"
    return exported_df.select(
        "*", extract_json_fields(F.col("document"), json_schema)
    ).select(
        "file_name",
        "id",
        "title",
        F.size("metadata").alias("metadata_fields"),
        "document",
    )


def csv_to_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the source CSV files directly to JSON search documents."""
    rows_df = read_catalogue(spark, table_path(data_dir, "catalogue_files"))
    document_schema = (
        "struct<id string, title string, content string, metadata map<string, string>>"
    )
    exported_df = _export_documents(merge_files(rows_df), document_schema).select(
        "file_name", "document.*"
    )
    return exported_df.withColumn("metadata_fields", F.size("metadata")).drop(
        "metadata"
    )


DOCUMENTS_FROM_FILES_SQL = f"""
SELECT file_name, accession_no_csv AS id, title_text AS title, {_CONTENT} AS content,
       CAST(list_count([{render_per_column("{name}", CATALOGUE_COLUMNS)}]) AS INT) AS metadata_fields
FROM {_publishable_records_sql(f"({INGESTED_RECORDS_SQL})")}
"""


def flatten_record_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid record into the plain-text content of its search document."""
    valid_df = filter_valid_records(
        read_repartitioned(spark, data_dir, "catalogue_records")
    )
    return valid_df.select(KEY, flatten_content().alias("content"))


FLAT_CONTENT_SQL = (
    f"SELECT accession_no_csv, {_CONTENT} AS content FROM {VALID_RECORDS}"
)


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose keys map to the same document file name and flag the one retained."""
    return publishing.name_collisions(read_table(spark, data_dir, "catalogue_records"))


NAME_COLLISIONS_SQL = f"""
SELECT *, count(*) OVER name AS sharing,
       accession_no_csv = min(accession_no_csv) OVER name AS survives
FROM (SELECT accession_no_csv, {document_id_sql()} || '.json' AS file_name FROM {VALID_RECORDS})
WINDOW name AS (PARTITION BY file_name)
QUALIFY sharing > 1
"""


def index_upsert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search-index PUT request per valid record."""
    records_df = read_repartitioned(spark, data_dir, "catalogue_records")
    return publishing.build_index_requests(
        records_df, Provenance(f"/{publishing.INDEX_NAME}/_doc/", AS_OF)
    )


def upsert_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each record's document into the search-index table and return the updated table."""
    provenance = _create_provenance(spark, "search-index")
    index_df = publishing.upsert_index(
        read_table(spark, data_dir, "catalogue_records"),
        read_table(spark, data_dir, "stored_documents"),
        VersionedTable(spark, provenance.path, "doc_id"),
        provenance,
    )
    return index_df.select("doc_id", "action", KEY, "body")


def publish_document_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid record's document to a topic's outbox as a keyed message."""
    records_df = read_repartitioned(spark, data_dir, "catalogue_records")
    outbox_df = publishing.publish_messages(
        records_df, _create_provenance(spark, "outbox")
    )
    parsed_df = outbox_df.select(
        "*", extract_json_fields(F.col("value"), "id string, title string")
    )
    return parsed_df.select(
        "id",
        "topic",
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
        "title",
    )


def read_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored document and quarantine those that cannot be parsed."""
    documents_df = read_repartitioned(spark, data_dir, "stored_documents")
    return archive.validate_documents(documents_df, scratch_folder(spark, "validation"))


DOCUMENT_STATUS_SQL = f"""
SELECT file_name,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN id IS NULL THEN 'no_id'
            WHEN NOT {_HAS_METADATA} THEN 'no_metadata'
            WHEN created_at IS NULL THEN 'bad_date'
            WHEN title IS DISTINCT FROM (doc ->> '$.metadata.title_text') THEN 'wrong_title'
            WHEN file_name <> {document_id_sql("id")} || '.json' THEN 'wrong_name'
            ELSE 'ok' END AS status,
       id, title, created_at, CAST(doc -> 'roles' AS VARCHAR[]) AS roles,
       doc ->> '$.metadata.object_work_type' AS object_work_type
FROM (
    SELECT *, doc ->> 'id' AS id, doc ->> 'title' AS title,
           CASE WHEN regexp_full_match(doc ->> 'createdDate', '[0-9]{{14}}')
                THEN try_strptime(doc ->> 'createdDate', '%Y%m%d%H%M%S') END AS created_at
    FROM {READABLE_DOCUMENTS}
)
"""


def refresh_document_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one file per stored document, then refresh the files in place from the records."""
    provenance = _create_provenance(spark, "document-files")
    documents_df = read_repartitioned(spark, data_dir, "stored_documents")
    publishing.write_document_files(documents_df, provenance.path)
    records_df = read_table(spark, data_dir, "catalogue_records")
    return publishing.refresh_files(records_df, documents_df, provenance)


def restore_records_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master table from the latest usable document for each key."""
    return archive.restore_records(
        read_repartitioned(spark, data_dir, "stored_documents"),
        scratch_folder(spark, "restored-records"),
        scratch_folder(spark, "unusable-documents"),
    )


RESTORED_RECORDS_SQL = f"""
SELECT {render_per_column("doc ->> '$.metadata.{published}' AS {name}", CATALOGUE_COLUMNS)}, file_name
FROM {READABLE_DOCUMENTS}
WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY accession_no_csv ORDER BY modified_at DESC, file_name) = 1
"""


def sync_document_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a working copy of the stored documents with the records; report the action per file."""
    provenance = _create_provenance(spark, "synced-documents")
    return archive.sync_documents(
        read_table(spark, data_dir, "catalogue_records"),
        read_table(spark, data_dir, "stored_documents"),
        VersionedTable(spark, provenance.path, "file_name"),
        provenance,
    )


_IS_CURRENT = render_per_column(
    "(doc ->> '$.metadata.{published}') IS NOT DISTINCT FROM {name}",
    CATALOGUE_COLUMNS,
    " AND ",
)
SYNC_ACTIONS_SQL = f"""
SELECT file_name,
       CASE WHEN accession_no_csv IS NULL THEN 'delete'
            WHEN body IS NULL THEN 'add'
            WHEN {_IS_CURRENT} THEN 'keep'
            ELSE 'rewrite' END AS action,
       accession_no_csv
FROM {_publishable_records_sql("catalogue_records")} FULL JOIN {READABLE_DOCUMENTS} USING (file_name)
"""


def document_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between the current records and their stored documents."""
    return archive.diff_document_fields(
        read_table(spark, data_dir, "catalogue_records"),
        read_repartitioned(spark, data_dir, "stored_documents"),
    )


FIELD_CHANGES_SQL = f"""
SELECT file_name, column_name, accession_no_csv,
       doc ->> ('$.metadata.' || if(column_name = 'image', 'Image', column_name)) AS old_value,
       cell AS new_value
FROM {READABLE_DOCUMENTS} JOIN {unpivot_cells_sql("catalogue_records")} ON (doc ->> 'id') = accession_no_csv
WHERE {_HAS_METADATA} AND position > 1 AND old_value IS DISTINCT FROM new_value
"""
