"""Reports for the curators who maintain the type dictionary.

Reports that read the collection operate on its distinct type texts, weighted by object count.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.intervals import interval_days
from vitrine.functions.text import ascii_lower, contains_as_word, distinct_tokens
from vitrine.operators.substring import substring_join
from vitrine.plans.labelling import (
    count_class_tokens,
    filter_labelling_entries,
    count_type_texts,
    with_best_label,
)
from vitrine.schema import (
    CLASS,
    CONSERVATION_INTERVAL,
    ENTRY_ID,
    REGULAR_INTERVAL,
    TERM,
    TYPE_TEXT,
)


def audit_entries(dictionary: DataFrame) -> DataFrame:
    """Return a row per entry and ``issue`` that could drop, duplicate or corrupt matches or dates."""
    checks = {
        "no_term": F.col(TERM) != "",
        "no_class": F.col(CLASS) != "",
        "bad_regular": interval_days(F.col(REGULAR_INTERVAL)) >= 1,
        "bad_conservation": interval_days(F.col(CONSERVATION_INTERVAL)) >= 1,
    }
    violations = {
        issue: dictionary.filter(~is_valid.eqNullSafe(True))
        for issue, is_valid in checks.items()
    }

    complete = dictionary.filter(checks["no_term"] & checks["no_class"])
    first_entries = complete.groupBy(TERM, CLASS).agg(F.min(ENTRY_ID).alias(ENTRY_ID))
    violations["repeated"] = complete.join(first_entries, ENTRY_ID, "left_anti")
    violations["term_overlap"] = _find_cross_class_overlaps(complete, TERM)
    violations["class_overlap"] = _find_cross_class_overlaps(complete, CLASS)

    issue_dfs = (
        entries.select(ENTRY_ID, F.lit(issue).alias("issue"))
        for issue, entries in violations.items()
    )
    return reduce(DataFrame.union, issue_dfs)


def _find_cross_class_overlaps(entries: DataFrame, column: str) -> DataFrame:
    """Return the ids of entries whose ``column`` contains that of an entry in another class."""
    substrings = entries.groupBy(F.col(column).alias("part")).agg(
        F.min(CLASS).alias("lowest_class"), F.max(CLASS).alias("highest_class")
    )
    is_cross_class = (F.col(CLASS) != F.col("lowest_class")) | (
        F.col(CLASS) != F.col("highest_class")
    )
    overlaps = substring_join(entries, column, substrings, "part").filter(
        is_cross_class
    )
    return overlaps.select(ENTRY_ID).distinct()


def _find_unlabelled_texts(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    texts = count_type_texts(records)
    return (
        with_best_label(texts, dictionary)
        .filter(F.col(CLASS).isNull())
        .select(texts.columns)
    )


def find_unmatched_texts(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return unlabelled type texts, flagged ``case_only`` if they match case-insensitively."""
    lowercased = _find_unlabelled_texts(records, dictionary).select(
        F.struct("*").alias("original"), ascii_lower(F.col(TYPE_TEXT)).alias(TYPE_TEXT)
    )
    relabelled = with_best_label(
        lowercased, dictionary.withColumn(TERM, ascii_lower(F.col(TERM)))
    )
    return relabelled.select("original.*", F.col(CLASS).isNotNull().alias("case_only"))


def compute_term_usage(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the objects each entry labels, labels exclusively, and matches only inside a word."""
    terms = (
        filter_labelling_entries(dictionary)
        .groupBy(TERM)
        .agg(F.count("*").alias("entries"))
    )
    matches = substring_join(count_type_texts(records), TYPE_TEXT, terms, TERM).select(
        TERM,
        "objects",
        (F.sum("entries").over(Window.partitionBy(TYPE_TEXT)) == 1).alias("is_sole"),
        contains_as_word(F.col(TYPE_TEXT), F.col(TERM)).alias("is_word"),
    )
    usage = matches.groupBy(F.col(TERM).alias("used_term")).agg(
        F.sum("objects").alias("objects"),
        F.sum(F.when(F.col("is_sole"), F.col("objects"))).alias("sole_objects"),
        F.sum(F.when(~F.col("is_word"), F.col("objects"))).alias("inside_word"),
    )
    join_condition = (F.col(TERM) == F.col("used_term")) & F.col(CLASS).isNotNull()
    count_cols = ["objects", "sole_objects", "inside_word"]
    per_entry = dictionary.join(usage, join_condition, "left").select(
        ENTRY_ID, TERM, *count_cols
    )
    return per_entry.fillna(0, count_cols)


def compute_revision_impact(
    records: DataFrame, current: DataFrame, revised: DataFrame
) -> DataFrame:
    """Count objects and texts by their class under the ``current`` and ``revised`` dictionaries."""
    baseline = with_best_label(count_type_texts(records), current).select(
        TYPE_TEXT, "objects", F.col(CLASS).alias("old_class")
    )
    return (
        with_best_label(baseline, revised)
        .groupBy("old_class", F.col(CLASS).alias("new_class"))
        .agg(F.sum("objects").alias("objects"), F.count("*").alias("texts"))
    )


def suggest_terms(
    records: DataFrame,
    dictionary: DataFrame,
    min_share: float = 0.8,
    min_objects: int = 5,
) -> DataFrame:
    """Suggest new terms: tokens that occur in unlabelled objects and are predictive of a class.

    A token is predictive of a class if at least ``min_objects``, and at least ``min_share``, of
    the labelled objects containing it have that class.
    """
    predictive_tokens = count_class_tokens(records, dictionary).filter(
        (F.col("share") >= min_share) & (F.col("objects") >= min_objects)
    )
    unlabelled_counts = (
        _find_unlabelled_texts(records, dictionary)
        .select(F.explode(distinct_tokens(F.col(TYPE_TEXT))).alias("token"), "objects")
        .groupBy("token")
        .agg(F.sum("objects").alias("unlabelled_objects"))
    )
    return predictive_tokens.withColumnRenamed("objects", "labelled_objects").join(
        unlabelled_counts, "token"
    )
