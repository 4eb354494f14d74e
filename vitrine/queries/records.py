"""Queries for forward-filling keys, merging rows and maintaining the master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import accessions, quality, records, spills
from vitrine.queries import AS_OF
from vitrine.queries.shared_sql import (
    IS_VALID,
    MERGED_CELLS,
    unpivot_cells_sql,
    render_per_column,
    trim_key_sql,
)
from vitrine.schema import KEY, TITLE
from vitrine.sinks.tables import VersionedTable
from vitrine.sources.tables import read_table
from vitrine.storage import scratch_folder

_FILLED_ROWS = """(
    SELECT * REPLACE (
        last_value(accession_no_csv IGNORE NULLS) OVER (PARTITION BY sheet_id ORDER BY row_id)
        AS accession_no_csv
    )
    FROM catalogue_rows
)"""
_FILLED_KEY = """
    last_value(r.accession_no_csv IGNORE NULLS) OVER so_far AS accession_no_csv,
    max(CASE WHEN r.accession_no_csv IS NOT NULL THEN row_id END) OVER so_far AS key_row_id
"""


def fill_keys_per_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill accession numbers within each sheet, tracking each key's source row."""
    filled_df = records.forward_fill_sheet_keys(
        read_table(spark, data_dir, "catalogue_rows")
    )
    return filled_df.select(
        "row_id", "sheet_id", KEY, F.col("filled_from").alias("key_row_id")
    )


SHEET_KEYS_SQL = f"""
SELECT row_id, sheet_id, {_FILLED_KEY}
FROM catalogue_rows AS r WINDOW so_far AS (PARTITION BY sheet_id ORDER BY row_id)
"""


def fill_keys_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number rows and forward-fill accession numbers across the delivery, ignoring sheet boundaries."""
    filled_df = records.forward_fill_delivery_keys(
        read_table(spark, data_dir, "catalogue_rows")
    )
    return filled_df.select(
        "row_id", "position", KEY, F.col("filled_from").alias("key_row_id")
    )


DELIVERY_KEYS_SQL = f"""
SELECT row_id, row_number() OVER so_far AS position, {_FILLED_KEY}
FROM catalogue_rows AS r WINDOW so_far AS (ORDER BY row_id)
"""


def keys_leaking_across_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose key differs between a global and a per-sheet forward fill."""
    return quality.find_cross_sheet_key_leaks(
        read_table(spark, data_dir, "catalogue_rows")
    )


CROSS_SHEET_KEY_LEAKS_SQL = f"""
SELECT row_id, sheet_id, by_sheet.accession_no_csv AS sheet_key,
       as_one.accession_no_csv AS consolidated_key
FROM ({SHEET_KEYS_SQL}) AS by_sheet JOIN ({DELIVERY_KEYS_SQL}) AS as_one USING (row_id)
WHERE sheet_key IS DISTINCT FROM consolidated_key
"""


def merge_catalogue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery's sparse rows into one cleaned record per accession number."""
    return records.merge_sheets(read_table(spark, data_dir, "catalogue_rows"))


MERGED_RECORDS_SQL = f"""
SELECT {MERGED_CELLS}, count(*) AS source_rows
FROM {_FILLED_ROWS} AS keyed
WHERE keyed.accession_no_csv IS NOT NULL GROUP BY keyed.accession_no_csv
"""


def merge_under_trimmed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows, deduplicating keys and values that differ only in surrounding whitespace."""
    return records.merge_sheets_leniently(read_table(spark, data_dir, "catalogue_rows"))


_TRIMMED_CELLS = render_per_column(
    "nullif(coalesce(array_to_string(list_sort(list_distinct(list("
    "nullif(trim(regexp_replace({name}, '[?][?]+', '', 'g'), ' '), '')))), ' '), ''), 'NA')"
    " AS {name}"
)
LENIENTLY_MERGED_RECORDS_SQL = f"""
SELECT accession_no_csv, {_TRIMMED_CELLS}, count(DISTINCT spelling) AS key_spellings
FROM (
    SELECT * REPLACE ({trim_key_sql("accession_no_csv")} AS accession_no_csv),
           keyed.accession_no_csv AS spelling
    FROM {_FILLED_ROWS} AS keyed
)
WHERE {IS_VALID} GROUP BY accession_no_csv
"""


def record_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each record's distinct values per column into an array for search facets."""
    return records.collect_facet_values(read_table(spark, data_dir, "catalogue_rows"))


VALUE_SETS_SQL = f"""
WITH keyed AS {_FILLED_ROWS}
SELECT accession_no_csv, column_name, list_sort(list(DISTINCT cleaned)) AS cell_values
FROM (
    SELECT *, regexp_replace(trim(cell, ' '), '[?][?]+', '', 'g') AS cleaned
    FROM {unpivot_cells_sql("keyed")}
)
WHERE accession_no_csv IS NOT NULL AND position > 1 AND cleaned NOT IN ('', 'NA')
GROUP BY accession_no_csv, column_name
"""


def reopened_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accession numbers in the raw rows."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "catalogue_rows"))


DUPLICATE_KEYS_SQL = """
SELECT accession_no_csv, count(*) AS openings, count(DISTINCT sheet_id) AS sheets,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT nullif(nullif(trim(title_text, ' '), ''), 'NA')) AS titles,
       first(title_text ORDER BY row_id) AS first_title
FROM catalogue_rows WHERE accession_no_csv IS NOT NULL
GROUP BY accession_no_csv HAVING count(*) > 1
"""


def quarantine_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that would be excluded from all exports, with a reason for each."""
    rows_df = read_table(spark, data_dir, "catalogue_rows")
    quarantined_df = quality.quarantine_rows(rows_df, scratch_folder(spark, "triage"))
    return quarantined_df.select("row_id", "sheet_id", KEY, "reason")


QUARANTINED_ROWS_SQL = f"""
SELECT row_id, sheet_id, accession_no_csv,
       CASE WHEN accession_no_csv IS NULL THEN 'no_key'
            WHEN trim(accession_no_csv, ' ') = '' THEN 'blank_key'
            WHEN accession_no_csv = 'NA' THEN 'sentinel_key'
            ELSE 'invalid_key' END AS reason
FROM {_FILLED_ROWS} WHERE {IS_VALID} IS NOT TRUE
"""


def preview_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master table cells that a delivery would fill, overwrite or clear, per column."""
    return records.preview_delivery(
        read_table(spark, data_dir, "catalogue_rows"),
        read_table(spark, data_dir, "catalogue_records"),
    )


DELIVERY_PREVIEW_SQL = f"""
SELECT column_name, count(*) AS replaced,
       count(*) FILTER (old_text = '' AND new_text <> '') AS filled,
       count(*) FILTER (old_text <> '' AND new_text NOT IN ('', old_text)) AS rewritten,
       count(*) FILTER (old_text <> '' AND new_text = '') AS erased
FROM (
    SELECT unnest([{render_per_column("'{name}'")}]) AS column_name,
           unnest([{render_per_column("coalesce(master.{name}, '')")}]) AS old_text,
           unnest([{render_per_column("coalesce(delivery.{name}, '')")}]) AS new_text
    FROM ({MERGED_RECORDS_SQL}) AS delivery
    JOIN catalogue_records AS master USING (accession_no_csv)
    WHERE {IS_VALID}
)
GROUP BY column_name
"""


def upsert_catalogue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new delivery, upsert it into the master table and return the updated table."""
    return records.apply_delivery(
        read_table(spark, data_dir, "catalogue_rows"),
        read_table(spark, data_dir, "catalogue_records"),
        VersionedTable(spark, scratch_folder(spark, "master"), KEY),
    )


UPDATED_MASTER_SQL = f"""
WITH delivery AS (SELECT * EXCLUDE (source_rows) FROM ({MERGED_RECORDS_SQL}) WHERE {IS_VALID})
SELECT *, CASE WHEN accession_no_csv IN (SELECT accession_no_csv FROM catalogue_records)
               THEN 'replaced' ELSE 'inserted' END AS action
FROM delivery
UNION ALL
SELECT *, 'kept' FROM catalogue_records ANTI JOIN delivery USING (accession_no_csv)
"""


def sort_catalogue_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue in descending key order, with row numbers for pagination."""
    records_df = read_table(spark, data_dir, "catalogue_records")
    numbered_df = records.write_with_positions(
        records_df, scratch_folder(spark, "sorted")
    )
    return numbered_df.select(KEY, TITLE, "position")


DESCENDING_POSITIONS_SQL = """
SELECT accession_no_csv, title_text, row_number() OVER (ORDER BY accession_no_csv DESC) AS position
FROM catalogue_records
"""


def linked_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records linked by set membership, paired keys or citations."""
    return accessions.group_linked_records(
        read_table(spark, data_dir, "catalogue_records")
    )


def suggest_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for invalid keys that exclude records from the exports."""
    return accessions.key_repairs(
        read_table(spark, data_dir, "catalogue_records"), AS_OF.year
    )


KEY_REPAIRS_SQL = f"""
SELECT accession_no_csv,
       CASE WHEN part.digits = '' THEN 'no_number'
            WHEN {trim_key_sql("part.prefix")} <> '' THEN 'prefix'
            WHEN length(part.digits) = 2 THEN 'short_year'
            WHEN part.prefix <> '' THEN 'leading_space'
            WHEN part.mark = '/' THEN 'slash'
            ELSE 'wide_digits' END AS fault,
       CASE length(part.digits)
            WHEN 2 THEN if(part.digits > '{AS_OF:%y}', '19', '20') WHEN 4 THEN ''
       END || part.digits || '-' || part.rest AS suggested_key,
       suggested_key IS NOT NULL AND (
           suggested_key IN (SELECT accession_no_csv FROM catalogue_records)
           OR count(*) OVER (PARTITION BY suggested_key) > 1
       ) AS taken
FROM (
    SELECT accession_no_csv, regexp_extract(
        translate(accession_no_csv, '０１２３４５６７８９', '0123456789'),
        '(?s)^([^0-9]*)([0-9]{{4}}|[0-9]{{2}})([-/])([0-9].*)',
        ['prefix', 'digits', 'mark', 'rest']
    ) AS part
    FROM catalogue_records WHERE NOT {IS_VALID}
)
"""


def missing_set_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find piece numbers in each set that have no valid record, for physical inventory checks."""
    return accessions.find_missing_pieces(
        read_table(spark, data_dir, "catalogue_records")
    )


MISSING_PIECES_SQL = """
SELECT set_number, lag(piece, 1, 0) OVER (PARTITION BY set_number ORDER BY piece) + 1
           AS first_missing,
       piece - 1 AS last_missing
FROM (
    SELECT DISTINCT regexp_extract(accession_no_csv, '^[0-9]+-[0-9]+') AS set_number,
           coalesce(
               TRY_CAST(regexp_extract(accession_no_csv, '^[0-9]+-[0-9]+-([0-9]+)', 1) AS BIGINT),
               9223372036854775807
           ) AS piece
    FROM catalogue_records
    WHERE regexp_matches(accession_no_csv, '^[0-9]{4}-[0-9]+-[0-9]')
)
QUALIFY first_missing <= last_missing
"""


def find_quote_spills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records where a misparsed quoted field was split across subsequent columns."""
    return spills.find_spills(read_table(spark, data_dir, "catalogue_records"))


QUOTE_SPILLS_SQL = f"""
SELECT accession_no_csv, column_name AS start_column, end_column, shift
FROM (
    SELECT *, lead(column_name) OVER onward AS end_column,
           lead(position) OVER onward - position AS shift
    FROM {unpivot_cells_sql("catalogue_records")}
    WHERE position > 1 AND len(regexp_extract_all(cell, '"')) % 2 = 1
    WINDOW onward AS (PARTITION BY accession_no_csv ORDER BY position)
)
WHERE starts_with(cell, '"')
QUALIFY row_number() OVER (PARTITION BY accession_no_csv ORDER BY position) = 1
"""


def repair_shifted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table with split descriptions reassembled and shifted columns realigned."""
    return spills.repair_spills(read_table(spark, data_dir, "catalogue_records"))
