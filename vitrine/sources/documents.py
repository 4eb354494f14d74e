"""Readers and parsers for published JSON documents."""

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.json import PARSER_OPTIONS, parse_object
from vitrine.schema import CATALOGUE_COLUMNS, get_published_name
from vitrine.sources.loose_files import file_name, modified_at
from vitrine.storage import to_arrow_uri, create_small_dataframe

_METADATA_DDL = ", ".join(
    f"{get_published_name(name)} string" for name in CATALOGUE_COLUMNS
)

# Document fields and their types. Dates are strings in yyyyMMddHHmmss format.
DOCUMENT_FIELDS = {
    "id": "string",
    "title": "string",
    "source": "string",
    "path": "string",
    "content": "string",
    "createdDate": "string",
    "version": "int",
    "latest": "boolean",
    "roles": "array<string>",
    "metadata": f"struct<{_METADATA_DDL}>",
    "nlpDate": "string",
    "connectorId": "int",
    "tags": "struct<tagId string>",
}

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"
)


def with_parsed_document(df: DataFrame, *field_names: str) -> DataFrame:
    """Parse the given fields of ``body`` (all by default) into a ``document`` struct column.

    The struct is null if ``body`` is not a single JSON object.
    """
    ddl = ", ".join(
        f"{name} {DOCUMENT_FIELDS[name]}" for name in field_names or DOCUMENT_FIELDS
    )
    # Spark never inlines a generator's output, so filters on the document do not parse it again.
    parsed = F.explode(F.array(parse_object(F.col("body"), ddl)))
    return df.withColumn("document", parsed)


def parse_time_stamp(stamp: Column) -> Column:
    """Parse a 14-digit yyyyMMddHHmmss string as ``timestamp_ntz``, returning null if invalid."""
    iso = F.regexp_replace(stamp, _TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(stamp.rlike(_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz"))


def read_document_export(
    spark: SparkSession, folder: str, document_ddl: str = "string"
) -> DataFrame:
    """Read ``file_name`` and ``document`` from an export.

    ``document_ddl`` sets the type of ``document``: a raw JSON string by default, or a struct.
    """
    reader = spark.read.schema(f"file_name string, document {document_ddl}")
    return reader.options(**PARSER_OPTIONS).json(folder)


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with one JSON file per document into the ``stored_documents`` schema."""
    files_df = spark.read.text(folder, wholetext=True)
    non_empty_files_df = files_df.select(
        file_name(), modified_at(), F.col("value").alias("body")
    )

    # Spark returns no rows for zero-byte files, so add them from the folder listing.
    file_system, root = FileSystem.from_uri(to_arrow_uri(spark, folder))
    empty_files = [
        (file.base_name, file.mtime, "")
        for file in file_system.get_file_info(FileSelector(root))
        if file.size == 0 and not file.base_name.startswith((".", "_"))
    ]
    empty_files_df = create_small_dataframe(
        spark, empty_files, "file_name string, modified_at timestamp, body string"
    )
    return non_empty_files_df.union(
        empty_files_df.withColumn(
            "modified_at", empty_files_df.modified_at.cast("timestamp_ntz")
        )
    )
