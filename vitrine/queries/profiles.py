"""Queries for data profiling, word counts and correlations."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import correlation
from vitrine.plans import profiles
from vitrine.queries.shared_sql import IS_VALID, unpivot_cells_sql
from vitrine.sources.tables import read_repartitioned, read_table

MEASUREMENTS_PER_OBJECT = 12


def profile_catalogue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for non-null, sentinel and corrupted values and maximum length."""
    return profiles.profile_columns(read_table(spark, data_dir, "catalogue_rows"))


COLUMN_PROFILE_SQL = rf"""
SELECT column_name, position, count(*) AS row_count, count(cell) AS non_null,
       count(*) FILTER (trim(cell, ' ') = '') AS blank,
       count(*) FILTER (cell = 'NA') AS sentinel,
       count(*) FILTER (contains(cell, '??')) AS with_marks,
       count(*) FILTER (regexp_matches(cell, '[\r\n]')) AS with_line_break,
       CAST(max(length(cell)) AS INT) AS max_length
FROM {unpivot_cells_sql("catalogue_rows")} GROUP BY column_name, position
"""


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the raw delivery."""
    return profiles.estimate_cardinalities(
        read_table(spark, data_dir, "catalogue_rows")
    )


def approx_cell_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of cell length in the merged records."""
    return profiles.estimate_length_percentiles(
        read_table(spark, data_dir, "catalogue_records")
    )


def field_completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness metrics per accession year and column."""
    return profiles.compute_completeness_by_year(
        read_table(spark, data_dir, "catalogue_records")
    )


COMPLETENESS_SQL = f"""
SELECT CAST(accession_no_csv[:4] AS INT) AS accession_year, column_name,
       count(*) FILTER (cell IS NULL) AS not_applicable,
       count(*) FILTER (cell = '') AS not_entered,
       count(*) FILTER (cell <> '') AS with_text,
       count(*) FILTER (list_contains(string_split(cell, ' '), 'NA')) AS mixed_sentinel
FROM {unpivot_cells_sql("catalogue_records")} WHERE {IS_VALID} AND position > 1
GROUP BY accession_year, column_name
"""


def batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the stored corpus, using the same tokenization as the line feeds."""
    return profiles.count_words(read_repartitioned(spark, data_dir, "documents"))


WORD_COUNTS_SQL = """
SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count
FROM (
    SELECT doc_id, unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE rtrim(line, ' ') <> ''
)
GROUP BY word
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words over each feed's full history, with bounded count error."""
    return profiles.estimate_frequent_words(read_table(spark, data_dir, "feed_lines"))


def _load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors_df = read_repartitioned(spark, data_dir, "feature_vectors")
    return profiles.vectors_to_columns(vectors_df, MEASUREMENTS_PER_OBJECT)


def _correlations_sql(score_expr: str) -> str:
    return f"""
    WITH usable AS (
        SELECT * FROM feature_vectors
        WHERE dims = 12 AND len(list_filter(vals, lambda v: isfinite(v))) = len(vals)
          AND CASE WHEN indices IS NULL THEN len(vals) = 12
                   ELSE len(indices) = len(vals) AND indices = list_sort(list_distinct(
                       list_filter(indices, lambda i: i BETWEEN 0 AND 11))) END
    ),
    cells AS (
        SELECT vector_id, CAST(dim AS INT) AS dim,
               coalesce(vals[if(indices IS NULL, dim + 1, list_position(indices, dim))], 0) AS x
        FROM (SELECT *, unnest(range(12)) AS dim FROM usable)
    ),
    scores AS (SELECT vector_id, dim, {score_expr} AS score FROM cells)
    SELECT a.dim AS dim_a, b.dim AS dim_b,
           CASE WHEN a.dim = b.dim THEN 1
                WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
                THEN corr(a.score, b.score) END AS coefficient
    FROM scores AS a JOIN scores AS b USING (vector_id) GROUP BY a.dim, b.dim
    """


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of measurements."""
    return correlation.pearson(_load_measurements(spark, data_dir).drop("vector_id"))


PEARSON_SQL = _correlations_sql("x")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation for every pair of measurements."""
    return correlation.spearman(_load_measurements(spark, data_dir), "vector_id")


SPEARMAN_SQL = _correlations_sql(
    "rank() OVER (PARTITION BY dim ORDER BY x) + (count(*) OVER (PARTITION BY dim, x) - 1) / 2"
)


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Spearman correlations for data where exact ranking is too expensive."""
    return correlation.approx_spearman(
        _load_measurements(spark, data_dir).drop("vector_id")
    )
