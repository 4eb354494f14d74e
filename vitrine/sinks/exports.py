"""File exports. Executors write in parallel, and a rerun overwrites the previous export."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter

from vitrine.functions.json import PARSER_OPTIONS
from vitrine.storage import require_replaceable

_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging-",
)

# Cap the file size: multi-line CSV is not splittable, so one task has to read each file in full.
_MAX_CSV_ROWS_PER_FILE = 2_000_000

_CSV_FORMAT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    rows: DataFrame, folder: str, header: bool = True, files: int | None = None
) -> DataFrame:
    """Write RFC 4180 CSV and read it back. Use ``files=1`` for a small single-file export.

    All values round-trip exactly: null is written as an empty field and an empty string as ``""``.
    """
    writer = _create_overwrite_writer(
        rows.repartition(files) if files else rows, folder
    )
    writer.option("maxRecordsPerFile", 0 if files else _MAX_CSV_ROWS_PER_FILE)
    writer.options(header=header, **_CSV_FORMAT).csv(folder)

    # Spark reads "" as null by default, so set nullValue to a sentinel that is not in the data.
    reader = rows.sparkSession.read.schema(rows.schema).option(
        "nullValue", uuid.uuid4().hex
    )
    # The parser drops NUL characters if this option is left at its default.
    reader = reader.option("charToEscapeQuoteEscaping", '"')
    return reader.options(header=header, multiLine=True, **_CSV_FORMAT).csv(folder)


def export_parquet(
    rows: DataFrame, folder: str, split_by: str | None = None
) -> DataFrame:
    """Write Parquet, optionally partitioned by ``split_by``, and read it back."""
    _create_overwrite_writer(rows, folder, split_by).parquet(
        folder, partitionBy=split_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def export_json_lines(rows: DataFrame, folder: str) -> DataFrame:
    """Write JSON Lines, omitting null fields, and read it back."""
    _create_overwrite_writer(rows, folder).json(folder, ignoreNullFields=True)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**PARSER_OPTIONS)
        .json(folder)
    )


def _create_overwrite_writer(
    rows: DataFrame, folder: str, split_by: str | None = None
) -> DataFrameWriter:
    partition_prefixes = (f"{split_by}=",) if split_by else ()
    require_replaceable(
        rows.sparkSession, folder, _SPARK_OUTPUT_PREFIXES + partition_prefixes
    )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
