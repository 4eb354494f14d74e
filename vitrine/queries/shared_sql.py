"""DuckDB SQL fragments shared by the reference SQL of several queries."""

from collections.abc import Iterable

from vitrine.schema import CATALOGUE_COLUMNS, VALUE_COLUMNS, get_published_name


def render_per_column(
    template: str, columns: Iterable[str] = VALUE_COLUMNS, separator: str = ", "
) -> str:
    """Render the template for each column and join the results.

    Placeholders are ``{name}``, ``{published}`` (the published name) and ``{position}`` (1-based).
    """
    return separator.join(
        template.format(
            name=name,
            published=get_published_name(name),
            position=CATALOGUE_COLUMNS.index(name) + 1,
        )
        for name in columns
    )


def unpivot_cells_sql(table: str) -> str:
    """Build SQL that unpivots a table's catalogue columns into one row per cell."""
    select_template = "SELECT accession_no_csv, '{name}' AS column_name, {position} AS position, {name} AS cell"
    return f"({render_per_column(f'{select_template} FROM {table}', CATALOGUE_COLUMNS, ' UNION ALL ')})"


def days(interval_column: str) -> str:
    """Build SQL that parses a dictionary interval as a number of days, or null if invalid."""
    trimmed_expr = f"trim(CAST({interval_column} AS VARCHAR), ' ')"
    return f"CASE WHEN regexp_full_match({trimmed_expr}, '[+-]?[0-9]{{1,5}}') THEN CAST({trimmed_expr} AS INT) END"


def join_best_entry_sql(
    relation: str, key_column: str, dictionary_table: str = "object_types"
) -> str:
    """Build SQL that left-joins each row to the longest dictionary match in its type text."""
    return f"""(
        SELECT * FROM {relation} AS r LEFT JOIN {dictionary_table} AS d
          ON contains(object_work_type, object_type)
         AND object_type <> '' AND artefact_type IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key_column} ORDER BY length(object_type) DESC, entry_id
        ) = 1
    )"""


IS_VALID = "regexp_matches(accession_no_csv, '^[0-9]{4}-')"
VALID_RECORDS = f"(SELECT * FROM catalogue_records WHERE {IS_VALID})"
OBJECTS = f"""(
    SELECT accession_no_csv, object_work_type FROM {VALID_RECORDS} WHERE object_work_type <> ''
)"""
LABELS = f"""(
    SELECT * FROM {OBJECTS} JOIN object_types ON contains(object_work_type, object_type)
    WHERE object_type <> '' AND artefact_type IS NOT NULL
)"""
BEST_LABELS = join_best_entry_sql(OBJECTS, "accession_no_csv")

# Unicode lower-cases the dotted capital I to 'i' and a combining dot; DuckDB would drop the dot.
_LOWERCASE_TYPE_TEXT = "lower(replace(object_work_type, chr(304), 'i' || chr(775)))"
TOKENS = f"regexp_extract_all({_LOWERCASE_TYPE_TEXT}, '[a-z0-9_]+')"
FILTERED_TOKENS = f"list_filter({TOKENS}, lambda token: token <> 'na')"


def trim_key_sql(key_column: str) -> str:
    """Build SQL that trims leading and trailing whitespace from a key."""
    return rf"regexp_replace({key_column}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def document_id_sql(key_column: str = "accession_no_csv") -> str:
    """Build SQL that derives the document id from a key."""
    return rf"regexp_replace({trim_key_sql(key_column)}, '[\n\r,]', '__', 'g')"


MERGED_CELLS = "nullif(accession_no_csv, 'NA') AS accession_no_csv, " + render_per_column(
    "nullif(trim(coalesce(array_to_string(list_sort(list_distinct(list("
    "regexp_replace(trim({name}, ' '), '[?][?]+', '', 'g')))), ' '), ''), ' '), 'NA') AS {name}"
)
