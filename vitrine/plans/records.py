"""Build records from raw rows: forward-fill keys, merge by key and maintain the master table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.cells import (
    CELLS,
    column_name_at,
    clean_cell,
    clean_cell_fully,
    meaningful_value,
    merge_cell_values,
    pack_cells,
    sentinel_to_null,
    unpack_cells,
)
from vitrine.functions.keys import is_valid_key, strip_key
from vitrine.operators.ordering import add_sorted_positions
from vitrine.operators.running import forward_fill
from vitrine.operators.value_sets import (
    SOURCE_ROWS,
    VALUE_SETS,
    collect_distinct_values,
)
from vitrine.schema import KEY, VALUE_COLUMNS
from vitrine.sinks.exports import export_parquet
from vitrine.sinks.tables import VersionedTable


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records, or keyed rows, whose key is valid for export."""
    return records.filter(is_valid_key(F.col(KEY)))


def forward_fill_sheet_keys(rows: DataFrame) -> DataFrame:
    """Forward-fill keys into continuation rows within each sheet."""
    return forward_fill(rows, KEY, order_by="row_id", within=["sheet_id"])


def forward_fill_delivery_keys(rows: DataFrame) -> DataFrame:
    """Forward-fill keys into continuation rows, ignoring sheet boundaries."""
    return forward_fill(rows, KEY, order_by="row_id")


def collect_values(
    keyed_rows: DataFrame,
    group_by: Sequence[str] = (KEY,),
    clean: Callable[[Column], Column] = clean_cell,
    cells: Column | str = CELLS,
) -> DataFrame:
    """Collect each record's distinct cleaned values for every column packed in ``cells``.

    Rows with a null key are dropped.
    """
    rows = keyed_rows.filter(F.col(KEY).isNotNull())
    return collect_distinct_values(
        rows, group_by, F.transform(cells, clean), len(VALUE_COLUMNS)
    )


def finalize_records(collected: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Merge collected values into the 50 columns, plus any ``extra_columns``. A lone 'NA' becomes null."""
    key = sentinel_to_null(F.col(KEY)).alias(KEY)
    cells = merge_cell_values(F.col(VALUE_SETS)).alias(CELLS)
    return unpack_cells(collected.select(key, cells, *extra_columns))


def merge_sheets(rows: DataFrame) -> DataFrame:
    """Merge rows into one record per exact key, including invalid keys, with a ``source_rows`` count."""
    return finalize_records(
        collect_values(forward_fill_sheet_keys(pack_cells(rows))), SOURCE_ROWS
    )


def merge_sheets_leniently(rows: DataFrame) -> DataFrame:
    """Merge rows into one record per valid key, ignoring whitespace around keys and values."""
    # Append the raw key as an extra cell so the same aggregation collects its distinct spellings.
    width = len(VALUE_COLUMNS)
    cells = F.array_append(F.transform(CELLS, clean_cell_fully), F.col("spelling"))
    keyed_rows = forward_fill_sheet_keys(pack_cells(rows))
    normalized = keyed_rows.withColumns(
        {KEY: strip_key(F.col(KEY)), "spelling": F.col(KEY)}
    )
    collected = collect_distinct_values(
        filter_valid_records(normalized), [KEY], cells, width + 1
    )
    spelling_count = F.size(F.col(VALUE_SETS)[width]).cast("long")
    return finalize_records(collected, spelling_count.alias("key_spellings"))


def collect_facet_values(rows: DataFrame) -> DataFrame:
    """Collect the meaningful values per key and column as a sorted array instead of concatenating them."""
    collected = collect_values(
        forward_fill_sheet_keys(pack_cells(rows)), clean=meaningful_value
    )
    return (
        collected.select(KEY, F.posexplode(VALUE_SETS).alias("index", "values"))
        .filter(F.size("values") > 0)
        .select(
            KEY,
            column_name_at(F.col("index")).alias("column_name"),
            F.sort_array("values").alias("cell_values"),
        )
    )


def _collect_delivery_values(rows: DataFrame) -> DataFrame:
    return collect_values(
        filter_valid_records(forward_fill_sheet_keys(pack_cells(rows)))
    )


def preview_delivery(rows: DataFrame, current_records: DataFrame) -> DataFrame:
    """Count, per column, the changes that ``apply_delivery`` would make to existing records.

    A delivered record replaces the whole row, so a sparse delivery erases existing values. Of the
    ``replaced`` cells, this counts those that go from empty to populated (``filled``), change value
    (``rewritten``) and become empty (``erased``).
    """
    delivered = _collect_delivery_values(rows).select(
        KEY, merge_cell_values(F.col(VALUE_SETS)).alias("new")
    )
    # Force a sort-merge join: Spark estimates an array's size as that of one element, so it would
    # broadcast packed tables far above the broadcast threshold.
    cells = delivered.join(pack_cells(current_records).hint("merge"), KEY).select(
        F.posexplode(F.arrays_zip(F.col(CELLS).alias("old"), "new")).alias(
            "index", "cell"
        )
    )
    old, new = (
        F.coalesce(F.col("cell")[version], F.lit("")) for version in ("old", "new")
    )
    counts = {
        "replaced": F.count("*"),
        "filled": F.count_if((old == "") & (new != "")),
        "rewritten": F.count_if((old != "") & (new != "") & (old != new)),
        "erased": F.count_if((old != "") & (new == "")),
    }
    per_column = cells.groupBy("index").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return per_column.select(
        column_name_at(F.col("index")).alias("column_name"), *counts
    )


def apply_delivery(
    rows: DataFrame, initial_records: DataFrame, master: VersionedTable
) -> DataFrame:
    """Merge a delivery, upsert it into the master table and return the table with each row's action.

    If the master table has no version yet, it is initialized from ``initial_records``.
    """
    delivered = finalize_records(_collect_delivery_values(rows))
    keys = filter_valid_records(rows).select(KEY).distinct()
    return master.upsert(delivered, initial_records, changed_keys=keys)


def write_descending(records: DataFrame, folder: str) -> DataFrame:
    """Write the records in descending key order, nulls last."""
    return export_parquet(records.orderBy(F.desc(KEY)), folder)


def write_with_positions(records: DataFrame, folder: str) -> DataFrame:
    """Write the records in descending key order and return them with their ``position``."""
    return add_sorted_positions(write_descending(records, folder), [F.desc(KEY)])
