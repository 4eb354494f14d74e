"""Accession number analysis of the master table: malformed keys, missing pieces, linked records."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.keys import accession_numbers, is_valid_key, strip_key
from vitrine.operators.components import connected_components
from vitrine.operators.partitioning import broadcast_or_salted_join, salted_join
from vitrine.operators.running import with_running_aggregates
from vitrine.plans.records import filter_valid_records
from vitrine.schema import KEY
from vitrine.storage import materialize

_FULLWIDTH_DIGITS = "".join(
    chr(ord("\N{FULLWIDTH DIGIT ZERO}") + digit) for digit in range(10)
)
_KEY_PARTS_PATTERN = r"(?s)\A([^0-9]*+)([0-9]{4}|[0-9]{2})([-/])([0-9].*)"
_SET_AND_PIECE_PATTERN = r"\A([0-9]{4}-[0-9]++)-([0-9]++)"
_MAX_PIECE_NUMBER = 2**63 - 1


def key_repairs(records_df: DataFrame, current_year: int) -> DataFrame:
    """Suggest a corrected key for each record excluded from all exports by an invalid key.

    ``fault`` is the first match among 'no_number' (no suggestion), 'prefix', 'short_year',
    'leading_space', 'slash' and 'wide_digits'. A two-digit year expands to the latest matching year
    up to ``current_year``. ``taken`` flags a collision with another existing or suggested key.
    """
    key = F.col(KEY)
    normalized_key = F.translate(key, _FULLWIDTH_DIGITS, string.digits)
    prefix, year, separator, suffix = (
        F.regexp_extract(normalized_key, _KEY_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    is_short_year = F.length(year) == 2
    fault = (
        F.when(year == "", "no_number")
        .when(strip_key(prefix) != "", "prefix")
        .when(is_short_year, "short_year")
        .when(prefix != "", "leading_space")
        .when(separator == "/", "slash")
        .otherwise("wide_digits")
    )
    expanded_year = current_year - F.pmod(
        current_year - year.try_cast("int"), F.lit(100)
    )
    full_year = F.when(is_short_year, expanded_year.cast("string")).when(
        year != "", year
    )
    repairs_df = records_df.filter(~is_valid_key(key)).select(
        key,
        fault.alias("fault"),
        F.concat(full_year, F.lit("-"), suffix).alias("suggested_key"),
    )

    all_keys_df = repairs_df.select("suggested_key").union(
        filter_valid_records(records_df).select(key)
    )
    duplicate_keys_df = (
        all_keys_df.dropna().groupBy("suggested_key").count().filter("count > 1")
    )
    joined_df = broadcast_or_salted_join(
        repairs_df, materialize(duplicate_keys_df), ["suggested_key"], "left"
    )
    return joined_df.select(*repairs_df.columns, F.isnotnull("count").alias("taken"))


def find_missing_pieces(records_df: DataFrame) -> DataFrame:
    """Return each set's ranges of missing piece numbers, between 1 and its highest piece.

    A piece number that overflows a 64-bit integer sorts last.
    """
    piece_number = F.regexp_extract(KEY, _SET_AND_PIECE_PATTERN, 2).try_cast("long")
    pieces_df = records_df.filter(F.col(KEY).rlike(_SET_AND_PIECE_PATTERN)).select(
        F.regexp_extract(KEY, _SET_AND_PIECE_PATTERN, 1).alias("set_number"),
        F.coalesce(piece_number, F.lit(_MAX_PIECE_NUMBER)).alias("piece"),
    )
    distinct_df = pieces_df.distinct().withColumn("previous", F.col("piece"))
    lagged_df = with_running_aggregates(
        distinct_df, {"previous": F.max}, "piece", ["set_number"], inclusive=False
    )
    gaps_df = lagged_df.select(
        "set_number",
        (F.zeroifnull("previous") + 1).alias("first_missing"),
        (F.col("piece") - 1).alias("last_missing"),
    )
    return gaps_df.filter("first_missing <= last_missing")


def group_linked_records(records_df: DataFrame) -> DataFrame:
    """Group valid records linked by shared accession numbers, directly or transitively.

    The graph's nodes are accession numbers. Each record links its first number to its others, so a
    number cited by millions of records costs one edge per record rather than one per pair.
    """
    cited_numbers = F.array_distinct(accession_numbers(F.concat_ws(" ", KEY, "image")))
    citations_df = filter_valid_records(records_df).select(
        KEY, cited_numbers.alias("numbers")
    )
    record_nodes_df = citations_df.withColumn(
        "node", F.coalesce(F.get("numbers", 0), KEY)
    )
    edges_df = record_nodes_df.select(
        F.col("node").alias("a"), F.explode("numbers").alias("b")
    )

    components_df = connected_components(edges_df)
    joined_df = salted_join(
        record_nodes_df.select(KEY, "node"), components_df, ["node"], "left"
    )
    members_df = materialize(
        joined_df.select(KEY, F.coalesce("component", "node").alias("component"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min(KEY).alias("group_key"), F.count("*").alias("group_size")
    )
    return salted_join(members_df, groups_df, ["component"], size="group_size").drop(
        "component"
    )
