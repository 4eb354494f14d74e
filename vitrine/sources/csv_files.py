"""Read multi-line CSV files as numbered rows: ``file_id``, ``row_no`` and the raw ``row`` text.

The header is row 0. Spark's built-in reader processes each multi-line file in a single task,
regardless of its size, and cannot read files that are stored in a table.
"""

from codecs import BOM_UTF8
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.csv import (
    csv_cells,
    csv_rows,
    ends_inside_quotes,
    strip_byte_order_mark,
)
from vitrine.operators.running import Aggregate, with_running_aggregates
from vitrine.storage import materialize

MAX_WHOLE_FILE_BYTES = 32 * 2**20
LINES_PER_CHUNK = 4_096


def split_files_into_rows(
    files_df: DataFrame, split_rows: Callable[[Column], Column] = csv_rows
) -> DataFrame:
    """Explode each file's ``body`` into numbered rows, preserving the other columns."""
    rows = split_rows(strip_byte_order_mark(F.col("body")))
    numbered_df = files_df.select("*", F.posexplode(rows).alias("row_no", "row")).drop(
        "body"
    )
    return numbered_df.withColumn("row_no", F.col("row_no").cast("long"))


def cells_to_columns(rows_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace ``row`` with its parsed fields, mapped to ``column_names`` by position.

    Empty and missing fields become null, and extra fields are dropped.
    """
    other_cols = [name for name in rows_df.columns if name != "row"]
    cells = F.transform(csv_cells(F.col("row")), lambda cell: F.when(cell != "", cell))
    column_exprs = [
        f"get(cells, {index}) AS {name}" for index, name in enumerate(column_names)
    ]
    return rows_df.withColumn("cells", cells).selectExpr(*other_cols, *column_exprs)


def read_small_files(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Read the full ``body`` of each file up to ``max_bytes``, using its path as ``file_id``."""
    files_df = spark.read.text(path, wholetext=True).filter(_file_size() <= max_bytes)
    return files_df.select(_file_id(), F.col("value").alias("body"))


def read_large_files(
    spark: SparkSession,
    path: str | list[str],
    above_bytes: int,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame | None:
    """Read files larger than ``above_bytes`` as numbered rows, or return None if there are none.

    The files are read line by line, with one task per input split, and the CSV rows are then
    reassembled from the lines.
    """
    lines_df = spark.read.text(path, lineSep="\n").filter(_file_size() > above_bytes)
    if lines_df.isEmpty():
        return None
    # Spark assigns a file's splits to partitions in order, so these IDs increase within each file.
    line_id = F.monotonically_increasing_id().alias("line_id")
    chunks_df = _group_lines_into_chunks(
        lines_df.select(_file_id(), _file_size(), line_id, "value"), lines_per_chunk
    )
    return _reassemble_rows(_with_final_line_break(chunks_df))


def _file_id() -> Column:
    return F.col("_metadata.file_path").alias("file_id")


def _file_size() -> Column:
    return F.col("_metadata.file_size")


def _group_lines_into_chunks(lines_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    chunk_id = F.expr(f"line_id DIV {lines_per_chunk}").alias("chunk")
    text = _join_lines("line_id", "value").alias("text")
    return materialize(lines_df.groupBy("file_id", "file_size", chunk_id).agg(text))


def _with_final_line_break(chunks_df: DataFrame) -> DataFrame:
    """Append an empty chunk to each file that ends with a newline.

    An unterminated quoted field must keep that newline. The line reader strips it, along with any
    byte-order mark, so both are detected by comparing the file size with the bytes read.
    """
    bytes_read = F.sum(F.octet_length("text") + 1) - 1
    file_stats_df = chunks_df.groupBy("file_id").agg(
        (F.max("chunk") + 1).alias("chunk"),
        (F.max("file_size") - bytes_read).alias("hidden"),
    )
    trailing_chunks_df = file_stats_df.filter(
        F.col("hidden").isin(1, 1 + len(BOM_UTF8))
    )
    return chunks_df.drop("file_size").union(
        trailing_chunks_df.select("file_id", "chunk", F.lit(""))
    )


def _join_lines(order_col: str, line_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, line_col)))[line_col], "\n"
    )


def _prepend_open_quote(text: Column) -> Column:
    """Prepend a quote so that the text parses as if it started inside a quoted field."""
    return F.concat(F.lit('"'), text)


def _resolve_chunk_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's quote state (``starts_inside``, ``ends_inside``) and ``rows_before``.

    Each chunk is parsed for both possible start states: outside and inside quotes. A chunk either
    preserves the quote state, toggles it, or resets it to a fixed value. Its start state is
    therefore the value of the most recent reset, inverted once for each toggle since.
    """

    def aggregate_preceding(
        df: DataFrame, column: str, value: Column, agg_func: Aggregate
    ) -> DataFrame:
        input_df = df.withColumn(column, value)
        running_df = with_running_aggregates(
            input_df, {column: agg_func}, "chunk", ["file_id"], inclusive=False
        )
        return materialize(running_df)

    def summarize_chunk(text: Column) -> Column:
        row_count = F.size(csv_rows(text))
        return F.struct(ends_inside_quotes(text).alias("open"), row_count.alias("rows"))

    text = F.col("text")
    unquoted = F.col("plain")
    quoted = F.col("quoted")
    parsed_df = chunks_df.withColumns(
        {
            "plain": summarize_chunk(text),
            "quoted": summarize_chunk(_prepend_open_quote(text)),
        }
    )
    summary_df = materialize(parsed_df.drop("text"))
    summary_df = aggregate_preceding(
        summary_df, "flips", (unquoted.open & ~quoted.open).cast("int"), F.sum
    )

    is_toggled = F.zeroifnull("flips") % 2 == 1
    reset_state = F.struct("chunk", (unquoted.open != is_toggled).alias("open"))
    summary_df = aggregate_preceding(
        summary_df, "settled", F.when(unquoted.open == quoted.open, reset_state), F.max
    )

    starts_in_quotes = F.coalesce("settled.open", F.lit(False)) != is_toggled
    new_row_count = F.when(starts_in_quotes, quoted.rows - 1).otherwise(unquoted.rows)
    return aggregate_preceding(summary_df, "rows_before", new_row_count, F.sum).select(
        "file_id",
        "chunk",
        starts_in_quotes.alias("starts_inside"),
        F.when(starts_in_quotes, quoted.open)
        .otherwise(unquoted.open)
        .alias("ends_inside"),
        F.zeroifnull("rows_before").alias("rows_before"),
    )


def _reassemble_rows(chunks_df: DataFrame) -> DataFrame:
    """Reassemble chunks into numbered rows. Only rows that cross a chunk boundary are shuffled."""
    text = F.col("text")
    starts_in_quotes = F.col("starts_inside")
    index = F.col("index")
    is_continuation = starts_in_quotes & (index == 0)
    is_unterminated = F.col("ends_inside") & (index == F.col("last"))
    fragments_df = (
        chunks_df.join(_resolve_chunk_boundaries(chunks_df), ["file_id", "chunk"])
        .withColumn(
            "pieces",
            csv_rows(
                F.when(starts_in_quotes, _prepend_open_quote(text)).otherwise(text)
            ),
        )
        .withColumn("last", F.size("pieces") - 1)
        .select("*", F.posexplode("pieces").alias("index", "piece"))
        .select(
            "file_id",
            "chunk",
            (F.col("rows_before") + index - starts_in_quotes.cast("int")).alias(
                "row_no"
            ),
            F.substr("piece", is_continuation.cast("int") + 1).alias("row"),
            (is_continuation | is_unterminated).alias("is_partial"),
        )
    )
    complete_df = fragments_df.filter(~F.col("is_partial")).select(
        "file_id", "row_no", "row"
    )
    fragments_by_row = fragments_df.filter("is_partial").groupBy("file_id", "row_no")
    return complete_df.unionByName(
        fragments_by_row.agg(_join_lines("chunk", "row").alias("row"))
    )
