"""Queries for ingesting source files and running the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans.full_run import run_catalogue
from vitrine.plans.history import write_history
from vitrine.plans.ingest import copy_with_nulls_filled, ingest
from vitrine.plans.quality import audit_files
from vitrine.plans.spills import find_misparsed_records
from vitrine.queries import AS_OF
from vitrine.queries.shared_sql import IS_VALID, MERGED_CELLS, render_per_column
from vitrine.schema import CATALOGUE_COLUMNS, ENTRY_ID
from vitrine.sources.catalogue import (
    parse_files,
    parse_with_backslash_escape,
    read_catalogue,
)
from vitrine.sources.dictionary import read_dictionary
from vitrine.sources.tables import read_repartitioned, read_table, table_path
from vitrine.storage import scratch_folder

_CELL_PATTERN = r'(?:"(?:[^"]|"")*(?:"|\z)|[^,\r\n]*)'
_LINE_CELLS_SQL = rf"""list_transform(
    regexp_extract_all(',' || line, ',({_CELL_PATTERN})', 1),
    lambda cell: nullif(CASE WHEN starts_with(cell, '"')
        THEN replace(regexp_extract(cell, '"((?:[^"]|"")*)', 1), '""', '"') ELSE cell END, '')
)"""


def _parse_rows_sql(files_table: str) -> str:
    return f"""(
        SELECT file_id, row_no, line, {_LINE_CELLS_SQL} AS cells
        FROM (
            SELECT file_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line
            FROM (
                SELECT file_id, list_filter(
                    regexp_extract_all(ltrim(body, chr(65279)), '{_CELL_PATTERN}(?:,{_CELL_PATTERN})*'),
                    lambda line: line <> ''
                ) AS lines
                FROM {files_table}
            )
        )
    )"""


def catalogue_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the documents, catalogue table and predicted cleaning schedule from raw CSV."""
    outputs = run_catalogue(
        spark,
        table_path(data_dir, "catalogue_files"),
        table_path(data_dir, "object_type_lines"),
        scratch_folder(spark, "catalogue-run"),
        AS_OF,
    )
    return outputs.summary()


def parse_catalogue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source CSV files into numbered data rows with the 50-column schema."""
    return parse_files(read_table(spark, data_dir, "catalogue_files"))


PARSED_ROWS_SQL = f"""
SELECT file_id, row_no, {render_per_column("cells[{position}] AS {name}", CATALOGUE_COLUMNS)}
FROM {_parse_rows_sql("catalogue_files")} WHERE row_no > 0
"""


def parse_backslash_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source CSV files with legacy backslash escaping, reproducing its column shifts."""
    return parse_with_backslash_escape(read_table(spark, data_dir, "catalogue_files"))


def find_backslash_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that the legacy parser corrupted, dropped or incorrectly created."""
    return find_misparsed_records(read_table(spark, data_dir, "catalogue_files"))


def ingest_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source CSV files into one cleaned record per accession number."""
    rows_df = read_catalogue(spark, table_path(data_dir, "catalogue_files"))
    return ingest(rows_df, scratch_folder(spark, "records"))


INGESTED_RECORDS_SQL = f"""
SELECT {MERGED_CELLS}
FROM (
    SELECT * REPLACE (
        last_value(accession_no_csv IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY row_no)
        AS accession_no_csv
    )
    FROM ({PARSED_ROWS_SQL})
) AS keyed
WHERE keyed.accession_no_csv IS NOT NULL
GROUP BY keyed.accession_no_csv
"""


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from the dated exports, with validity periods and changed columns."""
    files_df = read_table(spark, data_dir, "catalogue_files")
    return write_history(files_df, scratch_folder(spark, "history"))


RECORDS_PER_FILE_SQL = f"""
SELECT * FROM (
    SELECT {MERGED_CELLS}, file_id, exported_at
    FROM (
        SELECT * REPLACE (
            last_value(accession_no_csv IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY row_no)
            AS accession_no_csv
        )
        FROM ({PARSED_ROWS_SQL}) JOIN catalogue_files USING (file_id)
    ) AS keyed
    GROUP BY keyed.accession_no_csv, file_id, exported_at
)
WHERE {IS_VALID}
"""

_CHANGED_COLUMNS_SQL = render_per_column(
    "if({name} IS DISTINCT FROM before[{position} - 1], '{name}', NULL)"
)
RECORD_VERSIONS_SQL = f"""
SELECT accession_no_csv, {render_per_column("{name}")},
       CAST(row_number() OVER in_time AS INT) AS version, file_id, exported_at AS valid_from,
       lead(exported_at) OVER in_time AS valid_to,
       list_filter([{_CHANGED_COLUMNS_SQL}], lambda name: name IS NOT NULL AND before IS NOT NULL)
           AS changed_columns
FROM (
    SELECT *, lag(cells) OVER (PARTITION BY accession_no_csv ORDER BY exported_at) AS before
    FROM (
        SELECT *, [{render_per_column("{name}")}] AS cells FROM ({RECORDS_PER_FILE_SQL})
        QUALIFY file_id = max(file_id) OVER (PARTITION BY accession_no_csv, exported_at)
    )
)
WHERE cells IS DISTINCT FROM before
WINDOW in_time AS (PARTITION BY accession_no_csv ORDER BY exported_at)
"""


def audit_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for header drift, wrong field counts, truncation and duplicate delivery."""
    return audit_files(read_repartitioned(spark, data_dir, "catalogue_files"))


FILE_AUDIT_SQL = f"""
SELECT file_id,
       coalesce(bool_or(
           row_no = 0 AND list_transform(cells, lambda c: lower(c)) = {list(CATALOGUE_COLUMNS)}
       ), false) AS header_matches,
       count(*) FILTER (row_no > 0) AS data_rows,
       count(*) FILTER (row_no > 0 AND len(cells) < 50) AS short_rows,
       count(*) FILTER (row_no > 0 AND len(cells) > 50) AS long_rows,
       coalesce(bool_or(regexp_full_match(
           regexp_extract_all(',' || line, ',({_CELL_PATTERN})', 1)[-1], '"(?:[^"]|"")*'
       )), false) AS cut_off,
       nullif(original, file_id) AS repeat_of
FROM (SELECT file_id, min(file_id) OVER (PARTITION BY body) AS original FROM catalogue_files)
LEFT JOIN {_parse_rows_sql("catalogue_files")} USING (file_id)
GROUP BY file_id, original
"""


def read_type_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revised dictionary as typed entries. Those with malformed integers are flagged and kept."""
    entries_df = read_dictionary(spark, table_path(data_dir, "object_type_lines"))
    return entries_df.withColumnRenamed(ENTRY_ID, "line_no")


DICTIONARY_ENTRIES_SQL = f"""
SELECT line_no, cells[1] AS object_type, cells[2] AS artefact_type, cells[3] AS regular_cleaning,
       CASE WHEN regexp_full_match(cells[4], '[+-]?[0-9]+') THEN TRY_CAST(cells[4] AS INT) END
           AS conservation_cleaning,
       cells[4] IS NOT NULL AND conservation_cleaning IS NULL AS bad_integer
FROM (SELECT *, {_LINE_CELLS_SQL} AS cells FROM object_type_lines)
WHERE line_no > (SELECT min(line_no) FROM object_type_lines) AND trim(line, ' ') <> ''
"""


def blank_fill_csv_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy condition reports with an inferred schema and return per-column statistics.

    Nulls in string columns are replaced with empty strings.
    """
    files_df = read_table(spark, data_dir, "survey_files")
    return copy_with_nulls_filled(files_df, scratch_folder(spark, "blank-filled"))


BLANK_FILL_REPORT_SQL = f"""
WITH parsed AS {_parse_rows_sql("survey_files")},
header AS (
    SELECT CAST(generate_subscripts(cells, 1) AS INT) AS position, unnest(cells) AS column_name
    FROM (SELECT cells FROM parsed WHERE row_no = 0 ORDER BY file_id LIMIT 1)
),
filled AS (
    SELECT * FROM (
        SELECT generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
        FROM parsed WHERE row_no > 0
    ) WHERE cell IS NOT NULL
),
typed AS (
    SELECT position, column_name, count(cell) AS present,
           bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AS whole,
           CASE WHEN present = 0 THEN 'string'
                WHEN whole AND count(TRY_CAST(cell AS INT)) = present THEN 'int'
                WHEN whole AND count(TRY_CAST(cell AS BIGINT)) = present THEN 'bigint'
                WHEN count(TRY_CAST(cell AS DOUBLE)) = present THEN 'double'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                WHEN count(try_strptime(cell, '%Y-%m-%d')) = present THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM header LEFT JOIN filled USING (position) GROUP BY position, column_name
)
SELECT position, coalesce(column_name, '') AS column_name, inferred_type, total AS row_count,
       CASE WHEN inferred_type = 'string' THEN total - present ELSE 0 END AS filled_cells,
       CASE WHEN inferred_type = 'string' THEN 0 ELSE total - present END AS null_cells
FROM (SELECT *, (SELECT count(*) FROM parsed WHERE row_no > 0) AS total FROM typed)
"""
