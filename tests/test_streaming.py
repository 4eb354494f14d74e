"""Tests that streaming results are independent of input order, batch boundaries and failures."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import BASE_TIMESTAMP
from tests.helpers import to_multiset, index_by_key, delivery, record, run_sql, make_df
from vitrine.plans.classification import labelled_objects, predict, train
from vitrine.plans.labelling import with_labels
from vitrine.plans.records import collect_values
from vitrine.queries import records, streams
from vitrine.schema import CLASS, KEY, TYPE_TEXT
from vitrine.sinks.tables import AppendOnlyTable, IncrementalTable
from vitrine.sources.tables import SCHEMAS, read_records_and_dictionary, read_table
from vitrine.streaming.catalogue import FileIngestJob, FolderIngest, RowMergeJob
from vitrine.streaming.documents import DocumentIndexer
from vitrine.streaming.requests import (
    ClassRecommender,
    DictionaryTagger,
    parse_requests,
)
from vitrine.streaming.sources import read_parquet_stream, watch_catalogue_files
from vitrine.streaming.words import (
    ArrivalTimeWordCounts,
    EventTimeWordCounts,
    TopWords,
    WordTotals,
)


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job over a table in three batches, failing the second batch after one write."""

    def fail_after(add):
        def add_then_fail(self, batch_id, rows):
            add(self, batch_id, rows)
            raise ConnectionError("made-up outage")

        return add_then_fail

    def run(job, table_name, batch_expr=None):
        input_df = read_table(spark, awkward_dir, table_name)
        landing_dir = str(tmp_path / "inbox")
        if batch_expr is None:
            batch_expr = F.monotonically_increasing_id() % 3
        batched_df = input_df.withColumn("batch", batch_expr)
        for batch_no in range(3):
            batched_df.filter(F.col("batch") == batch_no).drop("batch").write.parquet(
                landing_dir, "append"
            )
            stream_df = read_parquet_stream(spark, landing_dir, SCHEMAS[table_name])
            if batch_no == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    for table_cls in (AppendOnlyTable, IncrementalTable):
                        patch.setattr(table_cls, "add", fail_after(table_cls.add))
                    job.catch_up(stream_df)
            else:
                job.catch_up(stream_df)
        return job.result()

    return run


@pytest.fixture
def check(awkward_dir):
    def assert_matches_sql(result_df, sql):
        columns, expected = run_sql(awkward_dir, sql)
        assert expected and to_multiset(result_df.select(columns)) == to_multiset(
            expected
        )

    return assert_matches_sql


def test_top_words_and_underlying_counts_match_reference_sql(
    spark, folder, run_roughly, check
):
    job = TopWords(spark, folder)
    check(run_roughly(job, "feed_lines"), streams.TOP_WORDS_SQL)
    check(job.counts.read(), streams.ARRIVAL_WORD_COUNTS_SQL)


def test_event_time_counts_quarantine_late_lines_exactly_once(
    spark, folder, run_roughly, check
):
    job = EventTimeWordCounts(spark, folder)
    check(run_roughly(job, "feed_lines"), streams.EVENT_TIME_WORD_COUNTS_SQL)
    check(
        job.late_lines.read(),
        "SELECT DISTINCT * FROM feed_lines"
        " WHERE ts IS NULL OR arrived_at > ts + INTERVAL 30 SECONDS",
    )


def test_word_totals_ignore_replays_after_restart(spark, folder, run_roughly, check):
    check(run_roughly(WordTotals(spark, folder), "feed_lines"), streams.WORD_TOTALS_SQL)


def stream_feed_lines(job, landing_dir, hours):
    lines = [
        (hour, "a", None, BASE_TIMESTAMP + timedelta(hours=hour), "word")
        for hour in hours
    ]
    make_df(job.spark, "feed_lines", lines).write.parquet(landing_dir, "append")
    query = job.start(
        read_parquet_stream(job.spark, landing_dir, SCHEMAS["feed_lines"])
    )
    query.awaitTermination()
    return query


def test_deduplication_uses_rocksdb_in_new_session_and_accepts_late_lines(
    spark, tmp_path, folder
):
    job = WordTotals(spark.newSession(), folder)
    for hours in ([0, 0], [9000], [0, 1]):
        query = stream_feed_lines(job, str(tmp_path / "inbox"), hours)

    assert to_multiset(job.result().select("word", "occurrences")) == to_multiset(
        [("word", 3)]
    )
    assert "rocksdb" in str(query.lastProgress.stateOperators[0].customMetrics)


def test_hot_key_duplicates_do_not_skew_stateful_deduplication(spark, tmp_path, folder):
    job = WordTotals(spark, folder)
    query = stream_feed_lines(job, str(tmp_path / "inbox"), [0] * 30_000 + [1, 2])

    assert to_multiset(job.result().select("word", "occurrences")) == to_multiset(
        [("word", 3)]
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 30
    )


def test_late_line_reranks_only_its_own_window(spark, tmp_path, folder):
    job = TopWords(spark, folder)
    for hours in ([0, 1, 2], [0, 3]):
        stream_feed_lines(job, str(tmp_path / "inbox"), hours)
    window_batches_df = job.lists.read().select(F.hour("window_start"), "batch_id")
    assert to_multiset(window_batches_df) == to_multiset(
        [(0, 1), (1, 0), (2, 0), (3, 1)]
    )


def test_late_file_does_not_overwrite_newer_export(spark, folder, run_roughly, check):
    check(
        run_roughly(FileIngestJob(spark, folder), "catalogue_files"),
        streams.LATEST_RECORDS_SQL,
    )


def test_large_file_is_read_by_path_and_keeps_modification_time(
    spark, tmp_path, folder
):
    exports = {
        "oldest.csv": "key,image\n2016-1,oldest\n2016-3,kept\n",
        "large [1] {a}+%20*.csv": 'key,image\n2016-1,"two\nlines"\n,more\n2016-2,outdated\n',
        "newest.csv": "key,image\n2016-2,newest\n",
    }
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for mtime, (name, text) in enumerate(exports.items(), 1_000):
        (landing_dir / name).write_text(text)
        os.utime(landing_dir / name, (mtime, mtime))

    stream_df = watch_catalogue_files(spark, str(landing_dir), max_whole_file_bytes=40)
    assert to_multiset(
        FolderIngest(spark, folder).catch_up(stream_df).select(KEY, "image")
    ) == to_multiset(
        [("2016-1", "more two\nlines"), ("2016-2", "newest"), ("2016-3", "kept")]
    )


def test_records_are_merged_across_batches(spark, folder, run_roughly, check):
    batch_by_row_id = F.expr(
        "CASE WHEN row_id < -20 THEN 0 WHEN row_id < 20 THEN 1 ELSE 2 END"
    )
    merged_df = run_roughly(
        RowMergeJob(spark, folder), "catalogue_rows", batch_by_row_id
    )
    check(merged_df, records.MERGED_RECORDS_SQL)


def test_batch_is_fully_cached_before_merge(spark, folder, monkeypatch):
    cache_loaded_flags = []

    def spy_collect_values(keyed_df):
        cached_relation = (
            keyed_df._jdf.queryExecution().withCachedData().collectLeaves().head()
        )
        cache_loaded_flags.append(
            cached_relation.cacheBuilder().isCachedColumnBuffersLoaded()
        )
        return collect_values(keyed_df)

    # Force the worst-case ordering: the merge step finishes before the other step starts.
    def run_sequentially(_, *steps):
        return [step() for step in steps]

    monkeypatch.setattr(
        "vitrine.streaming.catalogue.collect_values", spy_collect_values
    )
    monkeypatch.setattr("vitrine.streaming.catalogue.side_by_side", run_sequentially)
    RowMergeJob(spark, folder).process(
        delivery(spark, [record("2016-1"), record(None)]), 0
    )
    assert cache_loaded_flags == [True]


def test_edge_case_batches_are_merged_after_failure_between_table_writes(
    spark, folder, monkeypatch
):
    batches = [
        [
            (0, 1, "2016-1", "a"),
            (1, None, "2016-2", "b"),
            (2, None, None, "c"),
            (3, 2, None, "d"),
        ],
        [],
        [*[(4, 1, None, "e")] * 2, (5, None, None, "f"), (6, 1, "2016-3", None)],
        [(7, 1, None, "")],
    ]

    def simulate_outage(_):
        raise ConnectionError("made-up outage")

    for batch_id, rows in enumerate(batches):
        batch_df = make_df(spark, "catalogue_rows", rows)
        if batch_id == 2:
            with monkeypatch.context() as patch, pytest.raises(ConnectionError):
                patch.setattr(
                    "vitrine.streaming.catalogue.collect_values", simulate_outage
                )
                RowMergeJob(spark, folder).process(batch_df, batch_id)
        RowMergeJob(spark, folder).process(batch_df, batch_id)

    merged_df = RowMergeJob(spark, folder).result().select(KEY, "image", "source_rows")
    assert to_multiset(merged_df) == to_multiset(
        [("2016-1", "a e", 3), ("2016-2", "b c", 2), ("2016-3", "", 2)]
    )


def test_documents_are_indexed_or_rejected_exactly_once(
    spark, awkward_dir, folder, run_roughly, check
):
    job = DocumentIndexer(spark, folder)
    check(run_roughly(job, "stored_documents"), streams.LATEST_DOCUMENTS_SQL)

    documents_by_name = index_by_key(
        read_table(spark, awkward_dir, "stored_documents"), "file_name"
    )
    indexed = job.result().collect()
    rejected = job.rejected.read().collect()
    assert sum(entry.versions for entry in indexed) + len(rejected) == len(
        documents_by_name
    )
    assert all(
        row.body == documents_by_name[row.file_name].body for row in indexed + rejected
    )


def test_requests_are_tagged_exactly_once(
    spark, awkward_dir, folder, run_roughly, check
):
    job = DictionaryTagger(
        spark, folder, read_table(spark, awkward_dir, "object_types")
    )
    check(run_roughly(job, "type_requests"), streams.TAGGED_REQUESTS_SQL)
    check(spark.read.parquet(job.answers.folder), streams.TAGGED_REQUESTS_SQL)


def test_recommendations_match_batch_predictions(
    spark, awkward_dir, folder, run_roughly
):
    classifier = train(
        labelled_objects(*read_records_and_dictionary(spark, awkward_dir))
    )
    recommendations_df = run_roughly(
        ClassRecommender(spark, folder, classifier), "type_requests"
    )

    requests_df = parse_requests(
        read_table(spark, awkward_dir, "type_requests").distinct()
    )
    expected = {
        row.request_id: (row.request_id, None, None) for row in requests_df.collect()
    }
    predictions_df = predict(classifier, requests_df.dropna(subset=TYPE_TEXT)).select(
        recommendations_df.columns
    )
    assert to_multiset(recommendations_df) == to_multiset(
        (expected | index_by_key(predictions_df, "request_id")).values()
    )


def test_recommendations_mostly_match_dictionary_labels(spark, medium_dir):
    recommendations_df = streams.stream_type_recommendations(spark, medium_dir)
    labelled_df = with_labels(
        recommendations_df, read_table(spark, medium_dir, "object_types")
    )
    correct_df = labelled_df.filter(F.col(CLASS) == F.col("predicted_class"))
    total_count, correct_count = (
        df.select("request_id").distinct().count() for df in (labelled_df, correct_df)
    )
    assert correct_count / total_count > 0.7


def test_running_job_processes_new_files(spark, awkward_dir, tmp_path, folder, check):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    job = ArrivalTimeWordCounts(spark, folder)
    query = job.start(
        read_parquet_stream(spark, str(landing_dir), SCHEMAS["feed_lines"]),
        every="1 second",
    )
    try:
        read_table(spark, awkward_dir, "feed_lines").write.parquet(
            str(landing_dir), "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    check(job.result(), streams.ARRIVAL_WORD_COUNTS_SQL)
