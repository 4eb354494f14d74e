"""Read and parse the type dictionary from single-line CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.cells import is_blank
from vitrine.schema import (
    CLASS,
    CONSERVATION_INTERVAL,
    ENTRY_ID,
    REGULAR_INTERVAL,
    TERM,
)
from vitrine.sources.csv_files import cells_to_columns
from vitrine.sources.tables import SCHEMAS, is_table

_DICTIONARY_COLUMNS = (TERM, CLASS, REGULAR_INTERVAL, CONSERVATION_INTERVAL)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_dictionary(lines_df: DataFrame) -> DataFrame:
    """Parse dictionary entries from numbered CSV lines. The lowest ``line_no`` is the header.

    The line number becomes the entry ID. A malformed integer is set to null and flagged in
    ``bad_integer``; the rest of the entry is kept.
    """
    header_line_no = lines_df.select(F.min("line_no")).scalar()
    rows_df = lines_df.filter(
        (F.col("line_no") > header_line_no) & ~is_blank(F.col("line"))
    ).select(F.col("line_no").alias(ENTRY_ID), F.col("line").alias("row"))
    raw_interval = F.col(CONSERVATION_INTERVAL)
    days = F.when(raw_interval.rlike(_INTEGER_PATTERN), raw_interval.try_cast("int"))
    return cells_to_columns(rows_df, _DICTIONARY_COLUMNS).withColumns(
        {
            CONSERVATION_INTERVAL: days,
            "bad_integer": raw_interval.isNotNull() & days.isNull(),
        }
    )


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read dictionary entries from one CSV file or a Parquet table of numbered CSV lines."""
    if is_table(path):
        return parse_dictionary(
            spark.read.schema(SCHEMAS["object_type_lines"]).parquet(path)
        )
    lines = F.posexplode(F.split("value", r"\r?\n")).alias("index", "line")
    indexed_df = spark.read.text(path, wholetext=True).select(lines)
    return parse_dictionary(
        indexed_df.withColumn("line_no", F.col("index").cast("long") + 1)
    )
