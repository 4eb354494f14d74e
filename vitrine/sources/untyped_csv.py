"""Schema inference and parsing for single-line CSV files."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.csv import csv_cells, strip_byte_order_mark
from vitrine.operators.partitioning import spread
from vitrine.sources.csv_files import cells_to_columns

_LINE_PATTERN = r"[^\r\n]++"

# Candidate types, narrowest first, with the regex that values of each type must match.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_NUMERIC_TYPES = ("int", "bigint", "double")


def parse_untyped_files(files_df: DataFrame) -> DataFrame:
    """Parse whole CSV files ``(file_id, body)`` into one DataFrame with an inferred schema.

    Column names come from the header with the lowest ``file_id``, and fields map by position. Type
    inference scans every value in every file, since a single value can widen a column's type.
    """
    body = strip_byte_order_mark(F.col("body"))
    headers_df = files_df.select(
        "file_id", F.regexp_extract(body, _LINE_PATTERN, 0).alias("header")
    )
    first_header_df = (
        headers_df.orderBy(F.col("header") == "", "file_id")
        .limit(1)
        .filter("header <> ''")
    )
    column_names = [
        name
        for row in first_header_df.select(csv_cells(F.col("header"))).take(1)
        for name in row[0]
    ]

    lines = F.posexplode(F.regexp_extract_all(body, F.lit(_LINE_PATTERN), 0)).alias(
        "index", "row"
    )
    rows_df = spread(
        files_df.select("file_id", lines).filter(F.col("index") > 0), "file_id", "index"
    )
    raw_df = cells_to_columns(
        rows_df.select("row"), [f"_{position}" for position in range(len(column_names))]
    )
    cast_exprs = [
        f"CAST({name} AS {dtype})"
        for name, dtype in zip(raw_df.columns, infer_types(raw_df))
    ]
    return raw_df.selectExpr(*cast_exprs).toDF(*column_names)


def infer_types(df: DataFrame) -> list[str]:
    """Infer the narrowest type for each string column, using 'string' for all-null columns."""
    cell = F.col("cell")
    candidate_types = (
        F.when(cell.rlike(rf"\A{pattern}\z") & cell.try_cast(dtype).isNotNull(), dtype)
        for dtype, pattern in _TYPE_PATTERNS.items()
    )
    cells_df = df.select(F.posexplode(F.array("*")).alias("position", "cell"))
    narrowest_type = F.coalesce(*candidate_types, F.lit("string"))
    observed_types_df = (
        cells_df.filter(cell.isNotNull()).select("position", narrowest_type).distinct()
    )

    types_by_position = defaultdict(set)
    for position, dtype in observed_types_df.collect():
        types_by_position[position].add(dtype)
    return [
        _common_type(types_by_position[position]) for position in range(len(df.columns))
    ]


def _common_type(dtypes: set[str]) -> str:
    if dtypes and dtypes <= set(_NUMERIC_TYPES):
        return max(dtypes, key=_NUMERIC_TYPES.index)
    return dtypes.pop() if len(dtypes) == 1 else "string"
