"""Test queries on stored tables: held-out accuracy, edge-case and empty input, and the pipeline."""

import hashlib
import re

import pytest

import corpus_pipeline
from tests.helpers import to_multiset, index_by_key
from tests.llm.corpora import (
    LONG,
    EDGE_CASE_ROWS,
    REPEATED,
    SHARED_ID,
    read_rows,
    write_table,
)
from vitrine.llm import queries
from vitrine.storage import materialize

QUERIES = [
    queries.repeated_passages,
    queries.pseudo_likelihoods,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.near_duplicate_components,
    queries.benchmark_leaks,
    queries.language_predictions,
    queries.quality_scores,
    queries.source_mix,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row(
    spark, odd_corpus_dir, empty_corpus_dir, query
):
    edge_case_df = query(spark, odd_corpus_dir)
    empty_df = query(spark, empty_corpus_dir)
    assert to_multiset((row.doc_id,) for row in edge_case_df.collect()) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes


@pytest.mark.parametrize(
    "query, table, truth, guess",
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted"),
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.language_predictions, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_recall_is_high_for_every_class(
    spark, data_root, query, table, truth, guess
):
    data_dir = str(data_root / "sf0.1")
    held_out = index_by_key(query(spark, data_dir).filter("held_out"), "doc_id")
    labelled = [row for row in read_rows(data_dir, table) if row["doc_id"] in held_out]
    if truth == "toxic":
        # Noise has overwritten the insults in some low-quality documents still labelled toxic.
        labelled = [row for row in labelled if row["quality"] or not row["toxic"]]
    for label in {row[truth] for row in labelled}:
        predictions = [
            held_out[row["doc_id"]][guess] for row in labelled if row[truth] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions)


def test_secret_findings_report_spans_and_their_digest(spark, medium_dir):
    findings = index_by_key(queries.secret_findings(spark, medium_dir), "doc_id")
    assert sum(row.n_assign for row in findings.values()) > 0
    for doc in read_rows(medium_dir, "documents"):
        row = findings[doc["doc_id"]]
        base_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        hex_matches = (
            match
            for match in re.finditer("[0-9a-f]+", doc["text"])
            if len(match[0]) >= 16
        )
        expected = [f"hex:{match.start()}:{match.end()}" for match in hex_matches]
        assert [span for span in base_spans if span.startswith("hex")] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)


def test_secret_findings_start_assignment_spans_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    cases = {
        '\U0001f600 API_Key" = "correct-horse"': "assign:2:27",
        "passwd=" + "ab" * 8: "assign:0:23,hex:7:23",
        "0" * 16 + "apikey: AKIA" + "EXAMPLE" * 2: "hex:0:17,assign:16:42,access:24:42",
        "token=password=correct-horse": "assign:0:28",
        "password = elevenchars": "",
        None: "",
    }
    write_table(tmp_path, "documents", enumerate(cases), doc_id="int64", text="string")
    findings = index_by_key(queries.secret_findings(spark, str(tmp_path)), "doc_id")

    for doc_id, spans in enumerate(cases.values()):
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert findings[doc_id][1:6] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_stages_filter_edge_case_rows_and_preserve_schema(
    spark, odd_docs, odd_corpus_dir
):
    common_rows = [(5, LONG), EDGE_CASE_ROWS[-1][:2]]
    expected = {
        "language_id": [
            (4, REPEATED),
            (4, REPEATED),
            (None, REPEATED),
            (4, SHARED_ID),
            *common_rows,
        ],
        "near_duplicates": [(4, REPEATED), (4, SHARED_ID), *common_rows],
        "decontamination": [(4, REPEATED), *common_rows],
        "secret_scan": [(4, REPEATED), *common_rows],
    }
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_corpus_dir))
        assert docs.dtypes == odd_docs.dtypes
        assert to_multiset(docs.select("doc_id", "text")) == to_multiset(expected[name])


def test_texts_without_words_are_not_dropped_as_duplicates_or_leaks(
    spark, odd_docs, odd_corpus_dir
):
    no_words_df = odd_docs.filter("doc_id < 4 OR text IS NULL")
    for stage in (
        corpus_pipeline.drop_near_duplicates,
        corpus_pipeline.drop_benchmark_leaks,
    ):
        assert to_multiset(stage(spark, no_words_df, odd_corpus_dir)) == to_multiset(
            no_words_df
        )


def test_pipeline_handles_empty_corpus(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()


def test_interrupted_pipeline_resumes_at_failed_stage(
    spark, odd_corpus_dir, folder, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error(concat('lost ', doc_id))) AS text")

    def run_stages(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run_with_checkpoints(
            spark, odd_corpus_dir, folder
        ).collect()

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_stages(corpus_pipeline.keep_known_languages, failing_stage)
    report = run_stages(failing_stage, corpus_pipeline.drop_benchmark_leaks)

    assert [row[:2] for row in report] == [
        ("input", len(EDGE_CASE_ROWS)),
        ("first", 6),
        ("second", 5),
    ]
    assert report[1].n_chars - report[2].n_chars == len(SHARED_ID)
    assert run_stages(failing_stage, failing_stage) == report


def test_pipeline_output_has_no_duplicates_leaks_or_secrets(spark, medium_dir):
    rows = corpus_pipeline.run(spark, medium_dir).collect()
    texts = [row.text for row in rows if row.repetition == 1]

    assert (
        len(texts) == len(set(texts)) > 600 and max(row.repetition for row in rows) <= 3
    )
    corpus_text = "\0".join(texts)
    assert not any(
        item["text"] in corpus_text for item in read_rows(medium_dir, "benchmark")
    )
    assert "[SECRET]" in corpus_text and not re.search("[0-9a-f]{16}", corpus_text)


@pytest.mark.parametrize("job", [queries.repeated_passages, corpus_pipeline.run])
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, small_dir, configure, monkeypatch, job
):
    expected = to_multiset(job(spark, small_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("vitrine.operators.partitioning.MAX_BROADCAST_BYTES", -1)
    assert to_multiset(job(spark, small_dir)) == expected
