"""Substring joins that avoid a cross join between texts and terms.

Matching is literal and case-sensitive. An empty term matches every text; a null term or text
matches nothing. A dictionary measured to be small is inlined in the query plan as a literal, so the
texts are not shuffled. Larger dictionaries use ``find_terms``, which is an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vitrine.operators.bloom import apply_bloom_filter
from vitrine.operators.keyed import get_top_row_per_key
from vitrine.operators.partitioning import salted_join

MAX_INLINE_ENTRIES = 1_000
MAX_BROADCAST_PREFIXES = 2_000_000

_MAX_INLINE_ENTRY_BYTES = 2_000
_PREFIX_WIDTHS = (8, 4, 1)
_TEXT_ID = "_text_id"

# UTF-32 uses four bytes per code point, so slicing costs the same at any offset in a long text.
_ENCODING = "UTF-32"
_CODE_POINT_BYTES = 4


def substring_join(
    df: DataFrame,
    text_col: str,
    entries_df: DataFrame,
    term_col: str,
    max_inline: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Inner join each row to every entry whose ``term_col`` is a substring of ``text_col``."""
    entries_literal = _as_literal(entries_df, max_inline)
    if entries_literal is not None:
        return df.select(
            "*", F.inline(_filter_matching_entries(entries_literal, text_col, term_col))
        )
    return _join_on_text(
        df, text_col, _match_distinct_texts(df, text_col, entries_df, term_col), "inner"
    )


def join_best_match(
    df: DataFrame,
    text_col: str,
    entries_df: DataFrame,
    term_col: str,
    rank: Column,
    max_inline: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Left join each row to the matching entry with the highest ``rank``."""
    ranked_df = entries_df.select(rank.alias("_rank"), "*")
    entries_literal = _as_literal(ranked_df, max_inline)
    if entries_literal is not None:
        best_match = F.array_max(
            _filter_matching_entries(entries_literal, text_col, term_col)
        )
        return df.select("*", F.inline_outer(F.array(best_match))).drop("_rank")
    matches_df = _match_distinct_texts(df, text_col, ranked_df, term_col)
    best_matches_df = get_top_row_per_key(matches_df, [_TEXT_ID], F.col("_rank")).drop(
        "_rank"
    )
    return _join_on_text(df, text_col, best_matches_df, "left")


def find_terms(
    texts_df: DataFrame,
    key_col: str,
    text_col: str,
    entries_df: DataFrame,
    term_col: str,
    max_prefixes: int = MAX_BROADCAST_PREFIXES,
) -> DataFrame:
    """Find the terms that occur in each text, for any dictionary size and text length.

    Returns ``key_col``, which must uniquely identify a text, the matching entry's columns, and
    ``first_position``, a 1-based code point index.

    Every position in a text is looked up in an index of term prefixes. A hit gives the lengths of
    the terms with that prefix; substrings of those lengths are extracted and equi-joined to the
    terms. A prefix yields one candidate per length however many terms share it, so the cost scales
    with the texts rather than with texts times terms.

    Up to ``max_prefixes`` prefixes are broadcast. Beyond that, positions are shuffled as hashes and
    only the hits are joined back to the texts. Bloom filters drop most non-matching positions and
    candidates before the shuffles, and adaptive query execution handles skew from common terms.
    """
    terms_df = entries_df.filter(F.col(term_col).isNotNull()).withColumn(
        "_piece", F.encode(term_col, _ENCODING)
    )
    prefixes_df = _count_term_prefixes(terms_df)
    stats_df = prefixes_df.agg(
        F.count("*"), F.zeroifnull(F.sum("count")), F.collect_set("_width")
    )
    prefix_count, term_count, widths = stats_df.first()
    prefixes_df = prefixes_df.drop("_width", "count")

    encoded_df = texts_df.select(key_col, F.encode(text_col, _ENCODING).alias("_text"))
    ngrams_df = _hash_ngrams(encoded_df, sorted(widths))
    if prefix_count <= max_prefixes:
        hits_df = ngrams_df.join(F.broadcast(prefixes_df), "_head")
    else:
        hashes_df = ngrams_df.select(key_col, "_start", "_head")
        filtered_df = apply_bloom_filter(hashes_df, prefixes_df, "_head", prefix_count)
        matched_df = filtered_df.join(prefixes_df.hint("merge"), "_head")
        spans = F.collect_list(F.struct("_start", "_length")).alias("_spans")
        text_spans_df = matched_df.groupBy(key_col).agg(spans).join(encoded_df, key_col)
        hits_df = text_spans_df.select(key_col, "_text", F.inline("_spans"))

    start, length = F.col("_start"), F.col("_length")
    candidates_df = hits_df.filter(
        start + length <= _count_code_points("_text")
    ).select(key_col, start, _slice_code_points("_text", start, length).alias("_piece"))
    return (
        apply_bloom_filter(candidates_df, terms_df, "_piece", term_count)
        .groupBy(key_col, "_piece")
        .agg((F.min(start) + 1).alias("first_position"))
        .join(terms_df, "_piece")
        .select(key_col, *entries_df.columns, "first_position")
    )


def _count_code_points(encoded_col: str) -> Column:
    return (F.length(encoded_col) / _CODE_POINT_BYTES).cast("int")


def _slice_code_points(encoded_col: str, start: Column, length: Column) -> Column:
    return F.substr(
        encoded_col, start * _CODE_POINT_BYTES + 1, length * _CODE_POINT_BYTES
    )


def _count_term_prefixes(terms_df: DataFrame) -> DataFrame:
    """Count terms by prefix hash and term length, using the widest prefix that fits each term."""
    length = _count_code_points("_piece")
    prefix_width = F.coalesce(
        *(F.when(length >= width, width) for width in _PREFIX_WIDTHS), F.lit(0)
    )
    return terms_df.groupBy(
        F.xxhash64(_slice_code_points("_piece", F.lit(0), prefix_width)).alias("_head"),
        prefix_width.alias("_width"),
        length.alias("_length"),
    ).count()


def _hash_ngrams(encoded_df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each text into one hashed character n-gram per width and ``_start`` offset."""
    width = F.col("_width")
    length = _count_code_points("_text")
    last_start = F.when(width == 0, 0).otherwise(length - width)
    return (
        encoded_df.withColumn("_width", F.explode(F.lit(widths).cast("array<int>")))
        .filter(width <= length)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn(
            "_head", F.xxhash64(_slice_code_points("_text", F.col("_start"), width))
        )
    )


def _as_literal(entries_df: DataFrame, max_entries: int) -> Column | None:
    """Return the entries as a literal array of structs, or None if too many or too large."""
    entry_json = F.to_json(F.struct("*"))
    bounded_json = F.when(
        F.octet_length(entry_json) <= _MAX_INLINE_ENTRY_BYTES, entry_json
    )
    json_rows = [
        row[0] for row in entries_df.select(bounded_json).take(max_entries + 1)
    ]
    if len(json_rows) > max_entries or None in json_rows:
        return None
    return F.from_json(F.lit(f"[{','.join(json_rows)}]"), ArrayType(entries_df.schema))


def _filter_matching_entries(entries: Column, text_col: str, term_col: str) -> Column:
    return F.filter(entries, lambda entry: F.col(text_col).contains(entry[term_col]))


def _with_text_id(df: DataFrame, text_col: str) -> DataFrame:
    """Add the text's hash as a join key, so that long texts are not copied into every match."""
    return df.withColumn(_TEXT_ID, F.unhex(F.sha2(text_col, 256)))


def _match_distinct_texts(
    df: DataFrame, text_col: str, entries_df: DataFrame, term_col: str
) -> DataFrame:
    texts_df = _with_text_id(df.select(text_col).distinct(), text_col)
    return find_terms(texts_df, _TEXT_ID, text_col, entries_df, term_col).drop(
        "first_position"
    )


def _join_on_text(
    df: DataFrame, text_col: str, matches_df: DataFrame, how: str
) -> DataFrame:
    return salted_join(_with_text_id(df, text_col), matches_df, [_TEXT_ID], how).drop(
        _TEXT_ID
    )
