"""Classify objects with the type dictionary, and find thesaurus terms in descriptions.

An *object* is a valid record with a type text. A dictionary entry *labels* an object if it has a
class and its term, which must not be empty, occurs in that text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import distinct_tokens, kept_tokens, tokens
from vitrine.operators.substring import join_best_match, find_terms, substring_join
from vitrine.plans.records import filter_valid_records
from vitrine.schema import CLASS, ENTRY_ID, KEY, TERM, TYPE_TEXT


def objects(records: DataFrame) -> DataFrame:
    """Return the key and type text of every valid record with a non-empty type text."""
    return (
        filter_valid_records(records)
        .filter(F.col(TYPE_TEXT) != "")
        .select(KEY, TYPE_TEXT)
    )


def count_type_texts(records: DataFrame) -> DataFrame:
    """Count the ``objects`` per distinct type text, with the lowest key as ``example_key``."""
    return (
        objects(records)
        .groupBy(TYPE_TEXT)
        .agg(F.count("*").alias("objects"), F.min(KEY).alias("example_key"))
    )


def filter_labelling_entries(dictionary: DataFrame) -> DataFrame:
    """Return the entries with a non-empty term and a non-null class."""
    return dictionary.filter((F.col(TERM) != "") & F.col(CLASS).isNotNull())


def specificity_rank() -> Column:
    """Build a sort key that ranks the longest term highest, breaking ties by lowest entry id."""
    return F.struct(
        F.length(TERM).alias("length"), F.bitwise_not(ENTRY_ID).alias("seniority")
    )


def with_labels(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join each row to every entry that labels its type text."""
    return substring_join(df, TYPE_TEXT, filter_labelling_entries(dictionary), TERM)


def with_best_label(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the most specific entry that labels each row's type text; nulls if there is none."""
    return join_best_match(
        df, TYPE_TEXT, filter_labelling_entries(dictionary), TERM, specificity_rank()
    )


def match_entries(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join objects to every entry whose term occurs in their text, including invalid entries."""
    matches = substring_join(objects(records), TYPE_TEXT, dictionary, TERM)
    return matches.select(KEY, ENTRY_ID, TYPE_TEXT, TERM, CLASS)


def match_thesaurus(records: DataFrame, thesaurus: DataFrame) -> DataFrame:
    """Find the first occurrence of each thesaurus term in each record's description."""
    terms = thesaurus.select("term_id", "term")
    return find_terms(records, KEY, "physical_appearance", terms, "term")


def find_ambiguous_objects(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return objects labelled with multiple classes, with the class of the most specific entry."""
    return (
        with_labels(objects(records), dictionary)
        .groupBy(KEY)
        .agg(
            F.sort_array(F.collect_set(CLASS)).alias("classes"),
            F.count("*").alias("entries"),
            F.max_by(CLASS, specificity_rank()).alias("best_class"),
        )
        .filter(F.size("classes") > 1)
    )


def get_top_type_texts(records: DataFrame, top_k: int = 50) -> DataFrame:
    """Return the ``top_k`` most frequent type texts with their ``position``; ties sort by text."""
    order = [F.desc("objects"), TYPE_TEXT]
    top = (
        count_type_texts(records)
        .select(TYPE_TEXT, "objects")
        .orderBy(*order)
        .limit(top_k)
    )
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def tokenize(records: DataFrame) -> DataFrame:
    """Return each object's ``tokens`` and the ``kept_tokens`` used as classifier input."""
    text = F.col(TYPE_TEXT)
    return objects(records).select(
        KEY, tokens(text).alias("tokens"), kept_tokens(text).alias("kept_tokens")
    )


def count_class_tokens(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count objects per class and token, with their ``share`` of the token's labelled objects."""
    texts = (
        with_labels(count_type_texts(records), dictionary)
        .groupBy(TYPE_TEXT, "objects")
        .agg(F.collect_set(CLASS).alias("classes"))
    )
    # Every text is also counted once under the null class, which gives each token's total.
    counts = (
        texts.withColumn("token", F.explode(distinct_tokens(F.col(TYPE_TEXT))))
        .withColumn(
            CLASS, F.explode(F.array_append("classes", F.lit(None).cast("string")))
        )
        .groupBy(CLASS, "token")
        .agg(F.sum("objects").alias("objects"))
    )
    total = F.max("objects").over(Window.partitionBy("token"))
    return counts.withColumn("share", F.col("objects") / total).filter(
        F.col(CLASS).isNotNull()
    )
