"""Readers for the Parquet tables in a data folder. Schemas are explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.partitioning import spread
from vitrine.schema import CATALOGUE_DDL

SCHEMAS = {
    # Ragged spreadsheet rows: a record spans several rows, and usually only the first has the key.
    "catalogue_rows": f"row_id long, sheet_id long, {CATALOGUE_DDL}",
    # Raw CSV exports of catalogue rows, one file per table row.
    "catalogue_files": "file_id long, file_name string, exported_at timestamp_ntz, body string",
    # The master table: one merged record per key.
    "catalogue_records": CATALOGUE_DDL,
    # Published JSON documents.
    "stored_documents": "file_name string, modified_at timestamp_ntz, body string",
    # The current type dictionary, followed by its next version as raw CSV lines.
    "object_types": (
        "entry_id long, object_type string, artefact_type string,"
        " regular_cleaning string, conservation_cleaning int"
    ),
    "object_type_lines": "line_no long, line string",
    # A vocabulary that grows with the collection.
    "thesaurus_terms": "term_id long, term string, facet string",
    # Text feed lines, with event time (ts) and arrival time.
    "feed_lines": (
        "line_id long, feed string, ts timestamp_ntz, arrived_at timestamp_ntz, value string"
    ),
    # Object classification requests with JSON payloads.
    "type_requests": "request_id long, sent_at timestamp_ntz, payload string",
    # Object measurements as feature vectors.
    "feature_vectors": "vector_id long, dims int, indices array<int>, vals array<double>",
    # Condition reports, as whole CSV files without a declared schema.
    "survey_files": "file_id long, body string",
    # A text corpus.
    "documents": "doc_id long, text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def is_table(path: str) -> bool:
    """Check whether ``path`` refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read and repartition a table so costly per-row work uses all cores, even for one file."""
    df = read_table(spark, data_dir, table_name)
    return spread(df, df.columns[0])


def read_records_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the master table and the current type dictionary."""
    records_df = read_table(spark, data_dir, "catalogue_records")
    return records_df, read_table(spark, data_dir, "object_types")
