"""Compare every SQL-expressible query with its reference SQL run in DuckDB."""

import re

import pytest

from tests.helpers import to_multiset, get_executed_plan, run_sql
from vitrine.queries import (
    classification,
    dictionary,
    ingest,
    profiles,
    publishing,
    records,
    schedules,
    streams,
)

STATEMENTS = {
    ingest.parse_catalogue_csv: ingest.PARSED_ROWS_SQL,
    ingest.ingest_catalogue_files: ingest.INGESTED_RECORDS_SQL,
    ingest.record_version_history: ingest.RECORD_VERSIONS_SQL,
    ingest.audit_catalogue_files: ingest.FILE_AUDIT_SQL,
    ingest.read_type_dictionary: ingest.DICTIONARY_ENTRIES_SQL,
    ingest.blank_fill_csv_copy: ingest.BLANK_FILL_REPORT_SQL,
    records.fill_keys_per_sheet: records.SHEET_KEYS_SQL,
    records.fill_keys_whole_table: records.DELIVERY_KEYS_SQL,
    records.keys_leaking_across_sheets: records.CROSS_SHEET_KEY_LEAKS_SQL,
    records.merge_catalogue_rows: records.MERGED_RECORDS_SQL,
    records.merge_under_trimmed_keys: records.LENIENTLY_MERGED_RECORDS_SQL,
    records.record_value_sets: records.VALUE_SETS_SQL,
    records.reopened_keys: records.DUPLICATE_KEYS_SQL,
    records.quarantine_unusable_rows: records.QUARANTINED_ROWS_SQL,
    records.preview_delivery_changes: records.DELIVERY_PREVIEW_SQL,
    records.upsert_catalogue_records: records.UPDATED_MASTER_SQL,
    records.sort_catalogue_descending: records.DESCENDING_POSITIONS_SQL,
    records.suggest_key_repairs: records.KEY_REPAIRS_SQL,
    records.find_quote_spills: records.QUOTE_SPILLS_SQL,
    publishing.csv_to_json_documents: publishing.DOCUMENTS_FROM_FILES_SQL,
    publishing.flatten_record_content: publishing.FLAT_CONTENT_SQL,
    publishing.file_name_collisions: publishing.NAME_COLLISIONS_SQL,
    publishing.read_stored_documents: publishing.DOCUMENT_STATUS_SQL,
    publishing.restore_records_from_documents: publishing.RESTORED_RECORDS_SQL,
    publishing.sync_document_folder: publishing.SYNC_ACTIONS_SQL,
    publishing.document_field_changes: publishing.FIELD_CHANGES_SQL,
    dictionary.match_object_types: dictionary.ENTRY_MATCHES_SQL,
    dictionary.match_thesaurus_terms: dictionary.THESAURUS_MATCHES_SQL,
    dictionary.ambiguous_objects: dictionary.AMBIGUOUS_OBJECTS_SQL,
    dictionary.top_object_types: dictionary.TOP_TYPE_TEXTS_SQL,
    dictionary.tokenize_object_types: dictionary.OBJECT_TOKENS_SQL,
    dictionary.class_token_counts: dictionary.CLASS_TOKENS_SQL,
    dictionary.audit_type_dictionary: dictionary.ENTRY_ISSUES_SQL,
    dictionary.unmatched_object_texts: dictionary.UNMATCHED_TEXTS_SQL,
    dictionary.suggest_dictionary_terms: dictionary.SUGGESTED_TERMS_SQL,
    dictionary.dictionary_term_usage: dictionary.TERM_USAGE_SQL,
    dictionary.dictionary_revision_impact: dictionary.REVISION_IMPACT_SQL,
    schedules.schedule_one_per_object: schedules.SCHEDULE_PER_OBJECT_SQL,
    schedules.rescheduled_objects: schedules.SCHEDULE_CHANGES_SQL,
    schedules.cleaning_workload_calendar: schedules.WORKLOAD_SQL,
    profiles.profile_catalogue_columns: profiles.COLUMN_PROFILE_SQL,
    profiles.field_completeness_by_year: profiles.COMPLETENESS_SQL,
    profiles.batch_word_counts: profiles.WORD_COUNTS_SQL,
    profiles.pearson_matrix: profiles.PEARSON_SQL,
    profiles.spearman_matrix: profiles.SPEARMAN_SQL,
    classification.index_class_labels: classification.CLASS_INDEX_SQL,
    streams.stream_word_counts: streams.ARRIVAL_WORD_COUNTS_SQL,
    streams.stream_top_words: streams.TOP_WORDS_SQL,
    streams.stream_event_time_word_counts: streams.EVENT_TIME_WORD_COUNTS_SQL,
    streams.stream_word_totals_restart: streams.WORD_TOTALS_SQL,
    streams.stream_ingest_catalogue_files: streams.LATEST_RECORDS_SQL,
    streams.stream_index_documents: streams.LATEST_DOCUMENTS_SQL,
    streams.stream_dictionary_tagging: streams.TAGGED_REQUESTS_SQL,
    streams.stream_merge_catalogue_rows: records.MERGED_RECORDS_SQL,
}


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_matches_sql(spark, data_dir, query, reference_sql):
    columns, expected = run_sql(data_dir, reference_sql)
    result_df = query(spark, data_dir)

    assert expected
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
    )


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(spark, data_dir, query, STATEMENTS[query])


def test_missing_set_pieces_matches_reference_sql(spark, medium_dir, awkward_dir):
    # Skip the small dataset because it has no incomplete sets.
    for input_dir in (medium_dir, awkward_dir):
        assert_matches_sql(
            spark, input_dir, records.missing_set_pieces, records.MISSING_PIECES_SQL
        )


def test_exported_schedule_matches_reference_sql_excluding_ids(spark, data_dir):
    columns, expected = run_sql(data_dir, schedules.SCHEDULE_WITHOUT_IDS_SQL)
    result_df = schedules.export_schedule_csv(spark, data_dir)

    assert result_df.columns == ["id", *columns]
    assert to_multiset(result_df.drop("id")) == to_multiset(expected)
    assert result_df.select("id").distinct().count() == len(expected)
