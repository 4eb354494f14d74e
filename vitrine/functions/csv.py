"""Parse RFC 4180 CSV text in a string column into rows and cells.

A cell is quoted if it starts with a double quote; a quote anywhere else is a literal character.
Unlike ``from_csv``, these functions preserve every character of a cell in truncated rows. All
regex quantifiers are possessive, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the contents of a quoted cell, one per quote-escaping style.
DOUBLED_QUOTES = r'(?:[^"]++|"")*+'
BACKSLASHED_QUOTES = r'(?:[^"\\]++|\\["\\]?+)*+'

_OPENING_QUOTE = r'(?<![^,\r\n])"'
_CELL_PATTERN = rf'(?:"{DOUBLED_QUOTES}"?+)?+[^,]*+'
_ROW_PATTERN = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{DOUBLED_QUOTES}"?+|")++'
_EMPTY_CELL_PATTERN = r',|""(?![^,\r\n])|"\z'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that spreadsheet programs write."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def csv_rows(text: Column) -> Column:
    """Split CSV text into non-empty rows.

    Quoted line breaks are preserved, and an unclosed quote consumes the rest of the text.
    """
    return F.regexp_extract_all(text, F.lit(_ROW_PATTERN), 0)


def split_csv_row_groups(text: Column) -> Column:
    """Split CSV text into groups of a row and its continuation rows (empty first cell)."""
    return F.regexp_extract_all(
        text,
        F.lit(rf"{_ROW_PATTERN}(?:[\r\n]++(?={_EMPTY_CELL_PATTERN}){_ROW_PATTERN})*+"),
        0,
    )


def csv_cells(row: Column) -> Column:
    """Split a row into unquoted cell values."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), row), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.when(row.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(row, ",")
    )


def format_csv_row(cells: Column) -> Column:
    """Format an array of cells as a CSV row, writing nulls as empty strings."""
    escaped = F.transform(cells, lambda cell: F.replace(cell, F.lit('"'), F.lit('""')))
    return F.concat(F.lit('"'), F.array_join(escaped, '","', ""), F.lit('"'))


def first_cell(text: Column) -> Column:
    """Return the first cell of a row or row group without parsing the rest, or null if empty."""
    raw_cell = F.regexp_extract(text, rf'(?:"{DOUBLED_QUOTES}"?+)?+[^,\r\n]*+', 0)
    return F.when(~text.startswith(","), F.nullif(_unquote(raw_cell), F.lit("")))


def cell_count(row: Column) -> Column:
    """Count the cells in a row, including empty ones."""
    non_delimiter_pattern = rf'[^",]++|{_OPENING_QUOTE}{DOUBLED_QUOTES}"?+|"'
    return F.length(F.regexp_replace(row, non_delimiter_pattern, "")) + 1


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text ends inside an unclosed quoted cell."""
    return ~text.rlike(
        rf'\A(?:[^"]++|{_OPENING_QUOTE}{DOUBLED_QUOTES}"|(?<=[^,\r\n])")*+\z'
    )


def backslashed_rows(text: Column, width: int) -> Column:
    """Split text into rows as Spark's multi-line CSV reader does with its default escape.

    Rows are truncated to ``width`` cells. The reader infers the line separator from the first line
    ending and normalises it to LF inside quotes. If the separator is not LF, an LF still ends a
    row unless it occurs in the middle of an unquoted cell.
    """

    def split_rows(
        line_sep: str, until_line_sep: str, until_line_sep_or_lf: str
    ) -> Column:
        quoted_pattern = rf'"{BACKSLASHED_QUOTES}"?+{until_line_sep_or_lf}'
        cell_pattern = (
            rf"(?>{quoted_pattern}|(?!\n){until_line_sep}(?!\z)|{until_line_sep_or_lf})"
        )
        row_pattern = rf"({cell_pattern}(?:,{cell_pattern}){{0,{width - 1}}}+)(?:,{cell_pattern})*+"
        rows = F.array_remove(F.regexp_extract_all(text, F.lit(row_pattern), 1), "")
        return F.transform(
            rows, lambda row: F.replace(row, F.lit(line_sep), F.lit("\n"))
        )

    first_line_sep = F.regexp_extract(text, r"\r\n?|\n", 0)
    crlf_rows = split_rows(
        "\r\n", r"(?:[^,\r]++|\r(?!\n))*+", r"(?:[^,\r\n]++|\r(?!\n))*+"
    )
    return (
        F.when(first_line_sep == "\r\n", crlf_rows)
        .when(first_line_sep == "\r", split_rows("\r", r"[^,\r]*+", r"[^,\r\n]*+"))
        .otherwise(split_rows("\n", r"[^,\n]*+", r"[^,\n]*+"))
    )


def _unquote(cell: Column) -> Column:
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, r'\A"|"(")?', "$1")
    ).otherwise(cell)
