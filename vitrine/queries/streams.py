"""Streaming queries that run over stored tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.ml.classifier import TextClassifier
from vitrine.plans.classification import labelled_objects, train
from vitrine.queries.ingest import RECORDS_PER_FILE_SQL
from vitrine.queries.publishing import READABLE_DOCUMENTS
from vitrine.queries.shared_sql import join_best_entry_sql, days
from vitrine.sources.tables import (
    SCHEMAS,
    read_records_and_dictionary,
    read_table,
    table_path,
)
from vitrine.storage import scratch_folder
from vitrine.streaming.catalogue import FileIngestJob, RowMergeJob
from vitrine.streaming.documents import DocumentIndexer
from vitrine.streaming.requests import ClassRecommender, DictionaryTagger
from vitrine.streaming.sources import read_parquet_stream
from vitrine.streaming.words import (
    EventTimeWordCounts,
    TopWords,
    WordTotals,
    count_words_per_feed,
)

FEEDS = ("a", "b")
NUM_MICRO_BATCHES = 3


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def _explode_words_sql(relation: str) -> str:
    return f"""(
        SELECT *, unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM {relation}
        WHERE value = '' OR rtrim(value, ' ') <> ''
    )"""


def _windowed_word_counts_sql(relation: str, time_col: str) -> str:
    return f"""
    SELECT feed, time_bucket(INTERVAL 5 SECONDS, {time_col}) AS window_start, word,
           count(*) AS occurrences
    FROM {_explode_words_sql(relation)} GROUP BY feed, window_start, word
    """


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in five-second windows, with a separate stream for each feed."""
    lines_df = _read_table_stream(spark, data_dir, "feed_lines")
    return count_words_per_feed(lines_df, FEEDS, scratch_folder(spark, "word-counts"))


ARRIVAL_WORD_COUNTS_SQL = _windowed_word_counts_sql("feed_lines", "arrived_at")


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent words per feed and five-second window."""
    job = TopWords(spark, scratch_folder(spark, "top-words"))
    return job.catch_up(_read_table_stream(spark, data_dir, "feed_lines"))


TOP_WORDS_SQL = f"""
SELECT feed, window_start,
       CAST(row_number() OVER (
           PARTITION BY feed, window_start ORDER BY occurrences DESC, word
       ) AS INT) AS position,
       word, occurrences
FROM ({ARRIVAL_WORD_COUNTS_SQL}) QUALIFY position <= 30
"""


def stream_event_time_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in event-time windows, dropping duplicates and quarantining late lines."""
    job = EventTimeWordCounts(spark, scratch_folder(spark, "sent-word-counts"))
    return job.catch_up(_read_table_stream(spark, data_dir, "feed_lines"))


EVENT_TIME_WORD_COUNTS_SQL = _windowed_word_counts_sql(
    "(SELECT DISTINCT * FROM feed_lines WHERE arrived_at <= ts + INTERVAL 30 SECONDS)",
    "ts",
)


def stream_word_totals_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word totals per feed across stream restarts."""
    job = WordTotals(spark, scratch_folder(spark, "word-totals"))
    arrival_micros = F.unix_micros(F.col("arrived_at").cast("timestamp"))
    return job.replay(
        read_table(spark, data_dir, "feed_lines"), arrival_micros, NUM_MICRO_BATCHES
    )


WORD_TOTALS_SQL = f"""
SELECT feed, word, count(*) AS occurrences,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM {_explode_words_sql("(SELECT DISTINCT * FROM feed_lines)")} GROUP BY feed, word
"""


def stream_ingest_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive, keeping the most recently exported record per key."""
    job = FileIngestJob(spark, scratch_folder(spark, "file-ingest"))
    return job.catch_up(_read_table_stream(spark, data_dir, "catalogue_files"))


LATEST_RECORDS_SQL = f"""
SELECT * FROM ({RECORDS_PER_FILE_SQL})
QUALIFY row_number() OVER (
    PARTITION BY accession_no_csv ORDER BY exported_at DESC, file_id DESC
) = 1
"""


def stream_merge_catalogue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of ragged rows into records, including records that span micro-batches."""
    job = RowMergeJob(spark, scratch_folder(spark, "row-merge"))
    return job.replay(
        read_table(spark, data_dir, "catalogue_rows"),
        F.col("row_id"),
        NUM_MICRO_BATCHES,
    )


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored documents into an index table, keeping the latest version per ID."""
    job = DocumentIndexer(spark, scratch_folder(spark, "document-index"))
    index_df = job.catch_up(_read_table_stream(spark, data_dir, "stored_documents"))
    return index_df.select("id", "file_name", "modified_at", "title", "versions")


LATEST_DOCUMENTS_SQL = f"""
SELECT id, file_name, modified_at, doc ->> 'title' AS title,
       count(*) OVER (PARTITION BY id) AS versions
FROM (SELECT *, doc ->> 'id' AS id FROM {READABLE_DOCUMENTS}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, file_name) = 1
"""


def stream_dictionary_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a stream of requests with their dictionary class and next cleaning dates."""
    dictionary_df = read_table(spark, data_dir, "object_types")
    job = DictionaryTagger(spark, scratch_folder(spark, "tagging"), dictionary_df)
    return job.catch_up(_read_table_stream(spark, data_dir, "type_requests"))


TAGGED_REQUESTS_SQL = f"""
WITH requests AS (
    SELECT DISTINCT request_id, sent_at,
           CASE WHEN json_type(doc, '$.object_work_type') = 'VARCHAR'
                THEN nullif(doc ->> 'object_work_type', '') END AS object_work_type
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM type_requests)
)
SELECT request_id,
       CASE WHEN object_work_type IS NULL THEN 'unreadable'
            WHEN artefact_type IS NULL THEN 'unmatched' ELSE 'matched' END AS status,
       artefact_type,
       CAST(sent_at AS DATE) + {days("regular_cleaning")} AS next_reg_cleaning_on,
       CAST(sent_at AS DATE) + {days("conservation_cleaning")} AS next_conservation_cleaning_on
FROM {join_best_entry_sql("requests", "request_id")}
"""


def stream_type_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a classifier, then recommend a class for each streamed request."""
    model_path = scratch_folder(spark, "model")
    train(labelled_objects(*read_records_and_dictionary(spark, data_dir))).save(
        model_path
    )
    classifier = TextClassifier.load(model_path)
    job = ClassRecommender(spark, scratch_folder(spark, "recommendations"), classifier)
    return job.catch_up(_read_table_stream(spark, data_dir, "type_requests"))
