"""Helpers for building small test tables and comparing results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from vitrine.schema import KEY
from vitrine.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table for a known schema from tuples or dicts. Missing columns are null."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir, **rows):
    """Write every table in ``SCHEMAS`` to ``data_dir`` as Parquet; omitted tables are empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            table_path(data_dir, table_name),
        )
    return str(data_dir)


def record(key, **cells):
    return {KEY: key, **cells}


def delivery(spark, *sheets):
    rows = [
        {"sheet_id": sheet_id, **row}
        for sheet_id, sheet in enumerate(sheets)
        for row in sheet
    ]
    return make_df(
        spark, "catalogue_rows", [{"row_id": i, **row} for i, row in enumerate(rows)]
    )


def run_sql(data_dir, query):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-insensitive comparison."""
    return Counter(
        map(_to_comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def index_by_key(rows, key=KEY):
    """Collect a DataFrame into a dict of rows by ``key``, asserting that the key is unique."""
    collected = rows.collect()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected)
    return rows_by_key


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
