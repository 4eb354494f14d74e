"""Packing and cleaning of catalogue cells.

The catalogue has two kinds of missing value. A merged cell is ``''`` if nothing was entered, and
null if the cataloguer entered the sentinel ``NA`` to mark the field as not applicable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.json import constant
from vitrine.schema import VALUE_COLUMNS

NULL_SENTINEL = "NA"
CELLS = "cells"

# Lossy re-encoding turns text in other scripts into runs of '?'. A single '?' is real punctuation.
_ENCODING_ERROR_PATTERN = r"\?{2,}"


def pack_cells(df: DataFrame) -> DataFrame:
    """Pack the 49 value columns into a single array column, ``cells``.

    Shuffles, sorts and windows copy an array as one block, which is several times faster than
    copying column by column. Cell expressions are also compiled once instead of 49 times.
    """
    other_columns = [name for name in df.columns if name not in VALUE_COLUMNS]
    return df.selectExpr(
        *other_columns, f"array({', '.join(VALUE_COLUMNS)}) AS {CELLS}"
    )


def unpack_cells(df: DataFrame) -> DataFrame:
    """Expand ``cells`` into the 49 value columns at the same position in the schema."""
    value_exprs = [
        f"get({CELLS}, {index}) AS {name}" for index, name in enumerate(VALUE_COLUMNS)
    ]
    cells_index = df.columns.index(CELLS)
    return df.selectExpr(
        *df.columns[:cells_index], *value_exprs, *df.columns[cells_index + 1 :]
    )


def column_name_at(index: Column) -> Column:
    """Return the column name for an index into ``cells``."""
    return F.get(constant(VALUE_COLUMNS, "array<string>"), index)


def has_encoding_errors(cell: Column) -> Column:
    """Check whether a cell contains consecutive question marks."""
    return cell.contains("??")


def is_blank(cell: Column) -> Column:
    """Check whether a cell is empty or contains only spaces."""
    return F.trim(cell) == ""


def _strip_encoding_errors(cell: Column) -> Column:
    # Encoding errors are rare, so guard the regex with a much cheaper substring check.
    cleaned = F.regexp_replace(cell, _ENCODING_ERROR_PATTERN, "")
    return F.when(has_encoding_errors(cell), cleaned).otherwise(cell)


def clean_cell(cell: Column) -> Column:
    """Trim spaces, then remove runs of question marks. ``'x ??'`` becomes ``'x '``."""
    return _strip_encoding_errors(F.trim(cell))


def clean_cell_fully(cell: Column) -> Column:
    """Remove runs of question marks, then trim spaces. Return null if the result is empty."""
    return F.nullif(F.trim(_strip_encoding_errors(cell)), F.lit(""))


def meaningful_value(cell: Column) -> Column:
    """Apply ``clean_cell``, returning null if the result is empty or the null sentinel."""
    cleaned = clean_cell(cell)
    return F.when((cell != NULL_SENTINEL) & ~cleaned.isin("", NULL_SENTINEL), cleaned)


def sentinel_to_null(cell: Column) -> Column:
    """Replace the null sentinel with null, only where it matches the entire cell."""
    return F.nullif(cell, F.lit(NULL_SENTINEL))


def join_values(values: Column) -> Column:
    """Concatenate distinct values into one cell, sorted to be independent of row order."""
    return F.trim(F.concat_ws(" ", F.sort_array(values)))


def merge_cell_values(value_sets: Column) -> Column:
    """Merge each array of distinct values into a cell. Cells equal to the sentinel become null."""
    return F.transform(F.transform(value_sets, join_values), sentinel_to_null)
