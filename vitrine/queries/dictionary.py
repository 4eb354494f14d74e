"""Queries that match objects against the type dictionary and thesaurus, and report on the dictionary."""

import string

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import dictionary, labelling
from vitrine.queries.ingest import DICTIONARY_ENTRIES_SQL
from vitrine.queries.shared_sql import (
    BEST_LABELS,
    FILTERED_TOKENS,
    LABELS,
    OBJECTS,
    TOKENS,
    join_best_entry_sql,
    days,
)
from vitrine.sources.dictionary import read_dictionary
from vitrine.sources.tables import (
    read_records_and_dictionary,
    read_repartitioned,
    read_table,
    table_path,
)


def match_object_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join objects to every dictionary entry whose term occurs in their type text."""
    return labelling.match_entries(*read_records_and_dictionary(spark, data_dir))


ENTRY_MATCHES_SQL = f"""
SELECT accession_no_csv, entry_id, object_work_type, object_type, artefact_type
FROM {OBJECTS} JOIN object_types ON contains(object_work_type, object_type)
"""


def match_thesaurus_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all thesaurus terms in the descriptions. The thesaurus grows with the collection."""
    return labelling.match_thesaurus(
        read_repartitioned(spark, data_dir, "catalogue_records"),
        read_table(spark, data_dir, "thesaurus_terms"),
    )


THESAURUS_MATCHES_SQL = """
SELECT accession_no_csv, term_id, term,
       CAST(instr(physical_appearance, term) AS INT) AS first_position
FROM catalogue_records JOIN thesaurus_terms ON contains(physical_appearance, term)
"""


def ambiguous_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that match multiple dictionary classes, with the class of the longest matching term."""
    return labelling.find_ambiguous_objects(
        *read_records_and_dictionary(spark, data_dir)
    )


AMBIGUOUS_OBJECTS_SQL = f"""
SELECT accession_no_csv, list_sort(list(DISTINCT artefact_type)) AS classes, count(*) AS entries,
       first(artefact_type ORDER BY length(object_type) DESC, entry_id) AS best_class
FROM {LABELS} GROUP BY accession_no_csv HAVING len(classes) > 1
"""


def top_object_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent type texts."""
    return labelling.get_top_type_texts(
        read_table(spark, data_dir, "catalogue_records")
    )


TOP_TYPE_TEXTS_SQL = f"""
SELECT object_work_type, count(*) AS objects,
       CAST(row_number() OVER (ORDER BY count(*) DESC, object_work_type) AS INT) AS position
FROM {OBJECTS} GROUP BY object_work_type QUALIFY position <= 50
"""


def tokenize_object_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each object's type text, returning the tokens before and after stop word removal."""
    return labelling.tokenize(read_table(spark, data_dir, "catalogue_records"))


OBJECT_TOKENS_SQL = f"""
SELECT accession_no_csv, {TOKENS} AS tokens, {FILTERED_TOKENS} AS kept_tokens FROM {OBJECTS}
"""


def class_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects per class and token, to identify predictive words and candidate dictionary terms."""
    return labelling.count_class_tokens(*read_records_and_dictionary(spark, data_dir))


CLASS_TOKENS_SQL = f"""
WITH held AS (
    SELECT DISTINCT accession_no_csv, artefact_type, unnest({FILTERED_TOKENS}) AS token FROM {LABELS}
)
SELECT artefact_type, token, count(*) AS objects, count(*) / holders AS share
FROM held
JOIN (SELECT token, count(DISTINCT accession_no_csv) AS holders FROM held GROUP BY token)
USING (token)
GROUP BY artefact_type, token, holders
"""


def audit_type_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dictionary entries that would cause missing, duplicate or ambiguous matches and cleaning dates."""
    return dictionary.audit_entries(read_table(spark, data_dir, "object_types"))


ENTRY_ISSUES_SQL = f"""
WITH complete AS (SELECT * FROM object_types WHERE object_type <> '' AND artefact_type <> '')
SELECT entry_id, 'no_term' AS issue FROM object_types WHERE coalesce(object_type, '') = ''
UNION SELECT entry_id, 'no_class' FROM object_types WHERE coalesce(artefact_type, '') = ''
UNION SELECT entry_id, 'bad_regular' FROM object_types
      WHERE coalesce({days("regular_cleaning")}, 0) < 1
UNION SELECT entry_id, 'bad_conservation' FROM object_types
      WHERE coalesce({days("conservation_cleaning")}, 0) < 1
UNION SELECT a.entry_id, 'repeated' FROM complete AS a
      JOIN complete AS b USING (object_type, artefact_type) WHERE b.entry_id < a.entry_id
UNION SELECT a.entry_id, 'term_overlap' FROM complete AS a JOIN complete AS b
      ON contains(a.object_type, b.object_type) AND a.artefact_type <> b.artefact_type
UNION SELECT a.entry_id, 'class_overlap' FROM complete AS a JOIN complete AS b
      ON contains(a.artefact_type, b.artefact_type) AND a.artefact_type <> b.artefact_type
"""


def unmatched_object_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find type texts that the dictionary cannot label, so that curators can add the missing terms."""
    return dictionary.find_unmatched_texts(
        *read_records_and_dictionary(spark, data_dir)
    )


_ASCII_LOWERCASE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
UNMATCHED_TEXTS_SQL = f"""
SELECT object_work_type, count(*) AS objects, min(accession_no_csv) AS example_key,
       EXISTS (
           SELECT 1 FROM object_types WHERE object_type <> '' AND artefact_type IS NOT NULL
           AND contains(translate(object_work_type, {_ASCII_LOWERCASE_ARGS}), translate(object_type, {_ASCII_LOWERCASE_ARGS}))
       ) AS case_only
FROM {OBJECTS} ANTI JOIN {LABELS} USING (accession_no_csv) GROUP BY object_work_type
"""


def suggest_dictionary_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new terms: words that are predictive of a class and would match unlabelled objects."""
    return dictionary.suggest_terms(*read_records_and_dictionary(spark, data_dir))


SUGGESTED_TERMS_SQL = f"""
SELECT token, artefact_type, objects AS labelled_objects, share, unlabelled_objects
FROM ({CLASS_TOKENS_SQL})
JOIN (
    SELECT token, count(*) AS unlabelled_objects
    FROM (
        SELECT unnest(list_distinct({FILTERED_TOKENS})) AS token
        FROM {OBJECTS} ANTI JOIN {LABELS} USING (accession_no_csv)
    )
    GROUP BY token
) USING (token)
WHERE share >= 0.8 AND objects >= 5
"""


def dictionary_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects each entry matches: in total, as the sole match, and only inside a longer word."""
    return dictionary.compute_term_usage(*read_records_and_dictionary(spark, data_dir))


TERM_USAGE_SQL = f"""
SELECT entry_id, object_type, count(labels) AS objects,
       count(*) FILTER (labels = 1) AS sole_objects,
       count(*) FILTER (NOT as_word) AS inside_word
FROM object_types LEFT JOIN (
    SELECT entry_id, count(*) OVER (PARTITION BY accession_no_csv) AS labels,
           regexp_matches(
               object_work_type, '(^|[^A-Za-z])' || regexp_escape(object_type) || '($|[^A-Za-z])'
           ) AS as_word
    FROM {LABELS}
) USING (entry_id)
GROUP BY entry_id, object_type
"""


def dictionary_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how objects would be reclassified under the revised dictionary."""
    revised_dictionary = read_dictionary(
        spark, table_path(data_dir, "object_type_lines")
    )
    return dictionary.compute_revision_impact(
        *read_records_and_dictionary(spark, data_dir), revised_dictionary
    )


REVISION_IMPACT_SQL = f"""
WITH revised AS (SELECT line_no AS entry_id, * FROM ({DICTIONARY_ENTRIES_SQL}))
SELECT earlier.artefact_type AS old_class, later.artefact_type AS new_class,
       count(*) AS objects, count(DISTINCT earlier.object_work_type) AS texts
FROM {BEST_LABELS} AS earlier
JOIN {join_best_entry_sql(OBJECTS, "accession_no_csv", "revised")} AS later USING (accession_no_csv)
GROUP BY old_class, new_class
"""
