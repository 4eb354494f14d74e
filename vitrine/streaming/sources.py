"""Streaming file sources. Each file is read only once, so it must be complete when it lands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vitrine.sources.csv_files import MAX_WHOLE_FILE_BYTES
from vitrine.sources.loose_files import file_name, modified_at

MAX_BATCH_BYTES = 16 * 2**30

# By default Spark skips files over a week older than the newest, which could drop late exports.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _create_stream_reader(
    spark: SparkSession, max_bytes: int | None = MAX_BATCH_BYTES
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    max_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet landing directory or a single Parquet file as a stream."""
    # Spark can stream a single file only if its path is a glob pattern.
    parent, separator, name = location.rstrip("/").rpartition("/")
    return (
        _create_stream_reader(spark, max_bytes)
        .schema(schema)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def watch_catalogue_files(
    spark: SparkSession, folder: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Stream CSV exports, returning the ``body`` of small files and only the ``path`` of large ones.

    The file modification time is used as ``exported_at``.
    """
    source_cols = F.xxhash64("_metadata.file_path").alias(
        "file_id"
    ), modified_at().alias("exported_at")
    is_small = F.col("_metadata.file_size") <= max_whole_file_bytes
    file_contents = _create_stream_reader(spark).text(folder, wholetext=True)
    file_listing = (
        _create_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder)
    )
    small_files = file_contents.filter(is_small).select(
        *source_cols, F.col("value").alias("body")
    )
    large_files = file_listing.filter(~is_small).select(*source_cols, "path")
    return small_files.unionByName(large_files, allowMissingColumns=True)


def watch_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON documents from ``folder``, one document per file."""
    files = _create_stream_reader(spark).text(folder, wholetext=True)
    return files.select(file_name(), modified_at(), F.col("value").alias("body"))


def read_text_stream(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Stream text lines as a single feed, using the file modification time as ``arrived_at``."""
    lines = _create_stream_reader(spark).text(folder)
    return lines.select(
        F.lit(feed).alias("feed"), modified_at().alias("arrived_at"), "value"
    )
