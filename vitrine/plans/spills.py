"""Detect and repair spills: quoted CSV cells that were split across subsequent columns.

Older releases parsed CSV with a backslash as the quote escape character. A cell such as
``"Lettered ""A, B"" by hand."`` was then split at its comma: it kept its opening quote, the rest
went to the next column, and the row's remaining cells shifted right.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.cells import (
    NULL_SENTINEL,
    column_name_at,
    join_values,
    merge_cell_values,
    pack_cells,
    sentinel_to_null,
    unpack_cells,
)
from vitrine.functions.json import constant
from vitrine.operators.partitioning import salted_join
from vitrine.operators.value_sets import VALUE_SETS
from vitrine.plans.ingest import collect_file_values
from vitrine.plans.records import filter_valid_records
from vitrine.schema import KEY, VALUE_COLUMNS
from vitrine.sources.catalogue import keyed_rows, misread_keyed_rows
from vitrine.storage import materialize

# An odd-length run of quotes at the end of a word. After a digit it is treated as an inch mark.
_CLOSING_QUOTE_PATTERN = r'(?<![0-9"])(?:"")*+"(?= |\z)'

_REPAIR_STATUSES = ["sound", "repaired", "truncated", "unclosed"]


def _has_unbalanced_quotes(cell: Column) -> Column:
    quote_count = F.octet_length(cell) - F.octet_length(F.replace(cell, F.lit('"')))
    return quote_count % 2 == 1


def _find_first_cell_index(
    predicate: Callable[[Column], Column], after: Column | int = -1
) -> Column:
    """Return the first index in ``cells`` past ``after`` whose cell matches ``predicate``, or null."""
    matches = F.transform(
        "cells", lambda cell, index: (index > after) & predicate(cell)
    )
    position = F.array_position(matches, True)
    return F.nullif(position.cast("int") - 1, F.lit(-1))


def _opens_quote(cell: Column) -> Column:
    return cell.startswith('"') & _has_unbalanced_quotes(cell)


def _closes_quote(cell: Column) -> Column:
    return _has_unbalanced_quotes(cell) & cell.rlike(_CLOSING_QUOTE_PATTERN)


def _splits_quotation(cell: Column) -> Column:
    """Check whether a cell has only one of the two doubled quotes around a quotation."""
    return F.regexp_count(cell, F.lit('""')) % 2 == 1


def _may_have_spill() -> Column:
    """Build a cheap pre-filter that lets most records skip spill detection."""
    return F.expr(
        " OR ".join(f"""startswith({name}, '"') <=> true""" for name in VALUE_COLUMNS)
    )


def find_spills(records: DataFrame) -> DataFrame:
    """Return the start column, next unbalanced column and their offset for each record with a spill."""
    spill_bounds = (
        pack_cells(records.filter(_may_have_spill()))
        .withColumn("start", _find_first_cell_index(_opens_quote))
        .withColumn(
            "end", _find_first_cell_index(_has_unbalanced_quotes, after=F.col("start"))
        )
    )
    return spill_bounds.filter(F.col("start").isNotNull()).select(
        KEY,
        column_name_at(F.col("start")).alias("start_column"),
        column_name_at(F.col("end")).alias("end_column"),
        (F.col("end") - F.col("start")).alias("shift"),
    )


def find_misparsed_records(files: DataFrame) -> DataFrame:
    """Find the valid records that older releases misparsed from these files and that must be resent.

    ``damage`` is 'altered', with the ``columns`` that differ; 'lost' if the record was parsed as
    part of another cell; or 'invented' if a cell fragment was parsed as a key.
    """

    def merge_values(collected: DataFrame, output_column: str) -> DataFrame:
        return collected.select(
            KEY, merge_cell_values(F.col(VALUE_SETS)).alias(output_column)
        )

    legacy_values = collect_file_values(filter_valid_records(misread_keyed_rows(files)))
    correct_values = collect_file_values(filter_valid_records(keyed_rows(files)))
    joined = merge_values(correct_values, "right").join(
        merge_values(legacy_values, "wrong"), KEY, "full"
    )

    column_names = constant(VALUE_COLUMNS, "array<string>")
    diff_columns = F.filter(
        column_names, lambda _, i: ~F.equal_null(F.get("right", i), F.get("wrong", i))
    )
    damage = (
        F.when(F.col("wrong").isNull(), "lost")
        .when(F.col("right").isNull(), "invented")
        .otherwise("altered")
    )
    return joined.filter(~F.equal_null("right", "wrong")).select(
        KEY,
        damage.alias("damage"),
        F.when(damage == "altered", diff_columns).alias("columns"),
    )


def repair_spills(records: DataFrame) -> DataFrame:
    """Return all records, with spills rejoined one at a time and shifted cells realigned.

    ``repair`` holds each record's most severe status: 'sound'; 'repaired'; 'truncated' if a
    description lost its closing quote, and possibly trailing text, and was ended at the cell that
    completes its quotation; or 'unclosed' if the end of a spill was not found, so it was left
    unchanged. The last column is never moved: a shifted row lost its trailing cells, so any text
    there came from another row of the record.
    """
    start = F.col("start")
    end = F.col("end")
    last_index = len(VALUE_COLUMNS) - 1
    candidates = pack_cells(records.filter(_may_have_spill())).select(
        KEY, "cells", F.lit(-1).alias("start"), F.lit(0).alias("outcome")
    )
    candidates = materialize(_with_next_spill(candidates))
    while not candidates.filter(start.isNotNull()).isEmpty():
        outcome = (
            F.when(F.col("is_closed"), 1)
            .when(end.isNotNull(), 2)
            .when(start.isNotNull(), 3)
        )
        realigned = candidates.join(
            _recover_original_values(candidates, records), KEY, "left"
        ).select(
            KEY,
            F.when(end.isNotNull(), _realign_cells())
            .otherwise(F.col("cells"))
            .alias("cells"),
            F.coalesce(start, F.lit(last_index)).alias("start"),
            F.greatest("outcome", outcome).alias("outcome"),
        )
        candidates = materialize(_with_next_spill(realigned))

    repaired = candidates.select(
        KEY, "cells", F.lit(_REPAIR_STATUSES)[F.col("outcome")].alias("repair")
    )
    unaffected = records.filter(~_may_have_spill()).withColumn(
        "repair", F.lit(_REPAIR_STATUSES[0])
    )
    return unaffected.unionByName(unpack_cells(repaired))


def _with_next_spill(candidates: DataFrame) -> DataFrame:
    """Advance ``start`` to the next spill and add its ``end``, which must precede any later spill."""
    start = F.col("start")
    next_start = _find_first_cell_index(
        lambda cell: _opens_quote(cell) & ~_closes_quote(cell), after=start
    )

    def find_end_index(is_end: Callable[[Column], Column]) -> Column:
        end = _find_first_cell_index(is_end, after=start)
        return F.when(next_start.isNull() | (end < next_start), end)

    quotation_end = F.when(
        _splits_quotation(F.get("cells", start)), find_end_index(_splits_quotation)
    )
    return (
        candidates.withColumn(
            "start", _find_first_cell_index(_opens_quote, after=start)
        )
        .withColumn("end", find_end_index(_closes_quote))
        .withColumns(
            {"is_closed": F.isnotnull("end"), "end": F.coalesce("end", quotation_end)}
        )
    )


def _recover_original_values(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Build a per-record map from the index of each cell containing spilled text to its original value.

    The merge concatenated the spilled text with that column's values from the record's other rows.
    The original is assumed to be the longest whole-word prefix that equals a complete value of the
    same column in an unaffected record.
    """
    affected_cells = candidates.withColumn(
        "index", F.explode(F.sequence(F.col("start") + 1, "end"))
    )
    known_values = (
        pack_cells(records.filter(~_may_have_spill()))
        .select(F.posexplode("cells").alias("index", "value"))
        .join(F.broadcast(affected_cells.select("index").distinct()), "index")
        .na.fill(NULL_SENTINEL)
        .distinct()
        .transform(materialize)
    )

    # A prefix longer than every known value cannot match, so there is no need to generate it.
    max_lengths = known_values.groupBy("index").agg(
        F.max(F.length("value")).alias("longest")
    )
    max_prefix = F.left(
        F.substring_index(F.get("cells", "index"), '"', 1), F.col("longest") + 1
    )
    prefixes = (
        affected_cells.join(F.broadcast(max_lengths), "index")
        .select(KEY, "index", max_prefix.alias("reach"))
        .select("*", F.posexplode(F.split("reach", " ")).alias("words", "next_word"))
        .filter(F.col("words") > 0)
        .selectExpr(KEY, "index", "substring_index(reach, ' ', words) AS value")
    )
    return (
        salted_join(prefixes, known_values, ["index", "value"])
        .groupBy(KEY, "index")
        .agg(F.max("value").alias("value"))
        .groupBy(KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("index", "value"))).alias(
                "residents"
            )
        )
    )


def _realign_cells() -> Column:
    start = F.col("start")
    end = F.col("end")
    last_index = len(VALUE_COLUMNS) - 1

    def get_text_before_spill(index: Column) -> Column:
        return F.try_element_at("residents", index)

    def get_text_after_spill(index: Column) -> Column:
        suffix = F.regexp_extract(
            F.get("cells", index), rf"(?s){_CLOSING_QUOTE_PATTERN}(.*)", 1
        )
        return F.when(index == end, suffix).otherwise("")

    def get_spilled_text(index: Column) -> Column:
        cell = F.get("cells", index)
        without_suffix = F.left(
            cell, F.length(cell) - F.length(get_text_after_spill(index))
        )
        return F.substr(
            without_suffix,
            F.coalesce(F.length(get_text_before_spill(index)) + 2, F.lit(1)),
        )

    quoted = F.array_join(F.transform(F.sequence(start, end), get_spilled_text), ", ")
    outer_quotes = F.when(F.col("is_closed"), r'\A"|"\z').otherwise(r'\A"')
    description = F.replace(
        F.regexp_replace(quoted, outer_quotes, ""), F.lit('""'), F.lit('"')
    )

    def realign_cell(cell: Column, index: Column) -> Column:
        source_index = index + end - start
        shifted_value = F.when(
            source_index < last_index, F.get("cells", source_index)
        ).otherwise("")
        values = F.array(
            get_text_before_spill(index),
            F.trim(get_text_after_spill(index)),
            F.coalesce(shifted_value, F.lit(NULL_SENTINEL)),
        )
        return (
            F.when(index < start, cell)
            .when(index == start, description)
            .when(index <= end, sentinel_to_null(join_values(F.array_distinct(values))))
            .when(index < last_index, shifted_value)
            .otherwise(cell)
        )

    return F.transform("cells", realign_cell)
