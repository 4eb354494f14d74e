"""End-to-end pipeline and CLI tests, plus an empty-input test for every query."""

import csv
import json
import os
import re
from pathlib import Path

import pytest

from tests.helpers import to_multiset, index_by_key, record, run_sql, write_tables
from vitrine.cli import main, discover_queries
from vitrine.ml.classifier import TextClassifier
from vitrine.queries import ingest
from vitrine.queries.shared_sql import IS_VALID, document_id_sql
from vitrine.schema import KEY
from vitrine.sinks.tables import VersionedTable
from vitrine.sources.tables import table_path

CATALOGUE_CSV = """Number,Image,Type,Title
,,pots,before any key
2016-1,,glazed pots,"A ""tall"", thin pot"
,,NA,
"2016-2
(no image)",,earrings,NA
2016-3,,,Untyped
TBC,,pots,Not numbered
"""
DICTIONARY_CSV = """term,class,regular,conservation
pots,Clay,30,365
jugs,Clay,soon,730
"""


def read_csv(folder):
    (part_file,) = Path(folder).glob("*.csv")
    with part_file.open(newline="") as file:
        header, *rows = csv.reader(file)
    return header, sorted(row[1:] for row in rows)


def test_cli_run_on_csv_files_overwrites_outputs(spark, tmp_path, folder):
    catalogue = tmp_path / "catalogue.csv"
    dictionary = tmp_path / "types.csv"
    dictionary.write_text(DICTIONARY_CSV)
    options = ["--as-of=2024-07-01", "--csv-files=1", f"--model={folder}/model"]
    for text in (CATALOGUE_CSV + "2020-9,,pots,Withdrawn later\n", CATALOGUE_CSV):
        catalogue.write_text(text)
        main(["run", str(catalogue), str(dictionary), folder, *options])
    assert TextClassifier.load(f"{folder}/model").classes == ["Clay"]

    header, rows = read_csv(f"{folder}/catalogue")
    assert header == ["id", "accession_no_csv", "object_work_type", "title_text"]
    assert rows == [
        ["2016-1", "NA glazed pots", 'A "tall", thin pot'],
        ["2016-2\n(no image)", "earrings", ""],
        ["2016-3", "", "Untyped"],
    ]

    header, schedule = read_csv(f"{folder}/schedule")
    assert header[3:] == [
        "artefact_type",
        "next_reg_cleaning_on",
        "next_conservation_cleaning_on",
    ]
    assert schedule == [
        [key, text, "Clay", *dates]
        for key, text, _ in rows[:2]
        for dates in (["", "2026-07-01"], ["2024-07-31", "2025-07-01"])
    ]

    part_files = Path(folder, "documents").glob("part-*")
    file_names = [
        json.loads(line)["file_name"] for part in part_files for line in part.open()
    ]
    assert sorted(file_names) == [
        "2016-1.json",
        "2016-2__(no image).json",
        "2016-3.json",
    ]

    main(["unpack", f"{folder}/documents", f"{folder}/files"])
    assert sorted(os.listdir(f"{folder}/files")) == sorted(file_names)


def test_saved_model_classifies_catalogue_without_training_data(
    spark, tmp_path, folder
):
    catalogue = tmp_path / "catalogue.csv"
    dictionary = tmp_path / "types.csv"
    dictionary.write_text(DICTIONARY_CSV)
    for text, option in (
        (CATALOGUE_CSV, "--model"),
        ("h\n2021-1,,vases\n", "--use-model"),
    ):
        catalogue.write_text(text)
        model_arg = f"{option}={tmp_path}/model"
        main(
            ["run", str(catalogue), str(dictionary), folder, "--csv-files=1", model_arg]
        )

    _, schedule = read_csv(f"{folder}/schedule")
    assert [row[:3] for row in schedule] == [["2021-1", "vases", "Clay"]] * 2


def test_cli_upserts_master_and_syncs_documents(spark, tmp_path, capsys):
    master, documents, seed_dir = (
        tmp_path / name for name in ("master", "documents", "old")
    )
    seed_dir.mkdir()
    (seed_dir / "1999-9.json").write_text("{}")
    sync_args = ["sync", str(master), str(documents), f"--start-from={seed_dir}"]
    with pytest.raises(SystemExit):
        main(sync_args)

    for titles in ({"2016-1": "a", "2016-2": "b"}, {"2016-2": "c", "2016-3": "d"}):
        rows = [
            record(key, row_id=row_id, sheet_id=1, title_text=title)
            for row_id, (key, title) in enumerate(titles.items())
        ]
        delivery_path = table_path(
            write_tables(tmp_path, catalogue_rows=rows), "catalogue_rows"
        )
        main(["upsert", delivery_path, str(master)])
        capsys.readouterr()
        main(sync_args)

    synced_df = VersionedTable(spark, str(documents), "file_name").read()
    assert to_multiset(
        synced_df.selectExpr("json_tuple(body, 'id', 'title')")
    ) == to_multiset([("2016-1", "a"), ("2016-2", "c"), ("2016-3", "d")])
    action_counts = dict(re.findall(r"([a-z]+)\| *([0-9]+)", capsys.readouterr().out))
    assert action_counts == {"keep": "1", "rewrite": "1", "add": "1"}


def test_run_summary_matches_records_and_dictionary(spark, medium_dir):
    summary = index_by_key(ingest.catalogue_run_end_to_end(spark, medium_dir))
    _, entries = run_sql(medium_dir, ingest.DICTIONARY_ENTRIES_SQL)
    _, records = run_sql(
        medium_dir,
        f"SELECT accession_no_csv, object_work_type, title_text, {document_id_sql()} || '.json'"
        f" FROM ({ingest.INGESTED_RECORDS_SQL}) WHERE {IS_VALID}",
    )

    assert sorted(row[:4] for row in summary.values()) == sorted(records)
    classes = [entry[2] for entry in entries if entry[2] is not None]
    for row in summary.values():
        assert row.predicted_class in (classes if row.object_work_type else [None])
        assert row.schedule_rows == sum(
            name in (row.predicted_class or "") for name in classes
        )


class TestWatching:
    @pytest.fixture
    def watch(self, spark, tmp_path, folder):
        """Return a helper that writes an input file with a given mtime and runs the watch job."""
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def ingest_file(stream_type, file_name, text, mtime):
            (input_dir / file_name).write_text(text)
            os.utime(input_dir / file_name, (mtime, mtime))
            main(
                [
                    "watch",
                    stream_type,
                    str(input_dir),
                    str(tmp_path / "job"),
                    "--output",
                    folder,
                ]
            )
            return spark.read.parquet(folder)

        return ingest_file

    def test_late_arriving_export_inserts_without_overwriting_newer_records(
        self, watch
    ):
        watch("catalogue", "new.csv", "key,image\n2016-1,new\n,er\n", 1_700_000_000)
        records_df = watch(
            "catalogue", "old.csv", "key,image\n2016-1,old\n2016-2,old\n", 1_000_000
        )
        assert to_multiset(records_df.select(KEY, "image")) == to_multiset(
            [("2016-1", "er new"), ("2016-2", "old")]
        )

    def test_index_keeps_latest_document_version(self, watch):
        watch("documents", "a.json", '{\n"id": "1", "title": "first"\n}', 1_000)
        index_df = watch(
            "documents", "a (2).json", '{"id": "1", "title": "second"}', 2_000
        )
        result_df = index_df.select("file_name", "title", "versions")
        assert to_multiset(result_df) == to_multiset([("a (2).json", "second", 2)])

    def test_word_counts_accumulate_within_window(self, watch):
        watch("words", "1.txt", "a b\nb\n", 1_000)
        top_words_df = watch("words", "2.txt", "a a\n", 1_004)
        assert to_multiset(
            top_words_df.select("position", "word", "occurrences")
        ) == to_multiset([(1, "a", 3), (2, "b", 2)])


def test_cli_lists_and_runs_queries(spark, small_dir, folder, capsys):
    main(["list"])
    assert "top_object_types" in capsys.readouterr().out

    main(["query", "top_object_types", small_dir, "--output", folder])
    assert spark.read.parquet(folder).count() == 50


EMPTY_INPUT_ROW_COUNTS = {
    "profile_catalogue_columns": 50,
    "approx_column_cardinalities": 50,
    "pearson_matrix": 144,
    "spearman_matrix": 144,
    "approx_spearman_matrix": 144,
}


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(
        discover_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
