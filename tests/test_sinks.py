"""Tests for export and table sinks, including interrupted and repeated writes."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import awkward
from tests.helpers import to_multiset
from vitrine.concurrency import side_by_side
from vitrine.sinks import files
from vitrine.sinks.exports import export_csv, export_json_lines, export_parquet
from vitrine.sinks.tables import IncrementalTable, VersionedTable
from vitrine.storage import (
    CHECKPOINT_SETTING,
    exists,
    materialize,
    create_small_dataframe,
    temporary_scope,
)


def inject_failure(df):
    return df.filter(F.raise_error(F.lit("stopped")).isNull())


def test_csv_export_round_trips_all_values(spark, folder):
    rng = random.Random(4)
    values = [None, "", '""', "x" * 70_000, *awkward.TEXT_FRAGMENTS]
    values += [awkward.text(rng) for _ in range(3000)]
    rows = [(str(n), value, rng.choice(values)) for n, value in enumerate(values)]
    written_df = export_csv(
        spark.createDataFrame(rows, "id string, a string, b string"), folder
    )
    assert to_multiset(written_df) == to_multiset(rows)


def test_csv_export_supports_single_file_with_header(spark, folder):
    export_csv(spark.range(3), folder, files=1)
    (part,) = Path(folder).glob("*.csv")
    header, *lines = part.read_text().splitlines()
    assert (header, sorted(lines)) == ("id", ["0", "1", "2"])


@pytest.mark.parametrize("export", [export_csv, export_json_lines, export_parquet])
def test_export_overwrites_previous_output(spark, folder, export):
    export(spark.range(100), folder)
    assert to_multiset(export(spark.range(1), folder)) == to_multiset([(0,)])


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    paths = materialize(spark.range(5)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)


def test_temporary_scope_removes_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(5))
    with temporary_scope(spark):
        (scoped_paths,) = side_by_side(
            spark, lambda: materialize(unscoped_df).inputFiles()
        )
    assert (
        unscoped_df.count() == 5
        and scoped_paths
        and not any(exists(spark, path) for path in scoped_paths)
    )


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, folder):
        table = VersionedTable(spark, folder, "id", buckets=8)
        assert table.read() is None
        self.put(table, 0, "first")
        return table

    def put(self, table, key, value):
        df = table.spark.range(100).withColumn("value", F.lit("old"))
        return table.upsert(
            df.filter(df.id == key).withColumn("value", F.lit(value)), df
        )

    def test_single_key_upsert_rewrites_one_bucket(self, table):
        files_before = set(table.read().inputFiles())
        reopened_table = VersionedTable(table.spark, table.folder, "id", buckets=3)
        action_counts_df = (
            self.put(reopened_table, 7, "new").groupBy("value", "action").count()
        )

        assert (
            len(files_before) == 8
            and len(set(table.read().inputFiles()) - files_before) == 1
        )
        assert to_multiset(action_counts_df) == to_multiset(
            [("first", "kept", 1), ("old", "kept", 98), ("new", "replaced", 1)]
        )

    def test_failed_write_preserves_previous_version(self, table):
        before_df = table.read()
        with pytest.raises(PySparkException):
            table.upsert(
                inject_failure(before_df),
                before_df,
                changed_keys=before_df.select("id"),
            )
        assert to_multiset(table.read()) == to_multiset(before_df)
        assert self.put(table, 1, "new").filter("value = 'old'").count() == 98

    def test_instance_removes_only_its_own_superseded_buckets(self, table):
        reopened_table = VersionedTable(table.spark, table.folder, "id")
        for value in "abcd":
            self.put(reopened_table, 7, value)
        assert len(list(Path(table.folder).glob("*/bucket=*"))) == 8 + 2
        assert to_multiset(table.read().filter("value <> 'old'")) == to_multiset(
            [(0, "first"), (7, "d")]
        )


class TestIncrementalTable:
    @pytest.fixture
    def table(self, spark, folder):
        def sum_by_key(df):
            return df.groupBy("k").agg(F.sum("n").alias("n"))

        return IncrementalTable(spark, folder, "k string, n long", sum_by_key, fan_in=2)

    @pytest.fixture
    def batch(self, spark):
        return lambda batch_id: spark.sql(f"SELECT 'k' AS k, {10**batch_id}L AS n")

    def test_is_initially_empty(self, table):
        assert table.read().columns == ["k", "n"] and table.read().isEmpty()

    def test_compaction_and_replayed_batches_preserve_totals(self, table, batch):
        for batch_id in (0, 1, 1, 2, 3, 3, 4):
            table.add(batch_id, batch(batch_id))

        assert to_multiset(table.read()) == to_multiset([("k", 11111)])
        assert len(table.read().inputFiles()) == 2
        assert to_multiset(table.read(through=2)) == to_multiset([("k", 111)])

    def test_instance_removes_only_its_own_compacted_directories(
        self, table, batch, folder
    ):
        def list_stored_spans():
            return {
                (path.parts[-3], int(path.name[:12]))
                for path in Path(folder).glob("*/*/*")
            }

        table.add(0, batch(0))
        restarted_table = replace(table, retained=2)
        for batch_id in (1, 2, 2, 3, 4, 5):
            restarted_table.add(batch_id, batch(batch_id))

        assert list_stored_spans() == {
            *(("span-1", n) for n in (0, 4, 5)),
            ("span-2", 4),
            ("span-4", 0),
        }
        assert [restarted_table.read(n).first().n for n in (3, 4, 5)] == [
            1111,
            11111,
            111111,
        ]

    def test_failed_batch_is_counted_only_after_retry(self, table, batch):
        table.add(0, batch(0))
        with pytest.raises(PySparkException):
            table.add(1, inject_failure(batch(1)))
        assert to_multiset(table.read()) == to_multiset([("k", 1)])

        table.add(1, batch(1))
        assert to_multiset(table.read()) == to_multiset([("k", 11)])


def documents(spark, rows):
    return create_small_dataframe(
        spark, rows, "file_name string, body string"
    ).coalesce(1)


def read_files_recursively(folder):
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_text() for path in paths}


def test_files_are_staged_across_multiple_directories(spark, folder, monkeypatch):
    bodies = {f"2016-{number}.json": str(number) for number in range(200)}
    monkeypatch.setattr(files, "remove_own_folder", lambda *_: None)
    files.export_files(documents(spark, bodies.items()), folder)

    staging_dirs = {
        Path(folder, files._get_staging_path(name)).parent for name in bodies
    }
    assert len(staging_dirs) > 10 and staging_dirs == set(Path(folder).glob(".*/*"))
    assert read_files_recursively(folder) == bodies


@pytest.mark.parametrize(
    "rows, written, left_out",
    [
        ([], {}, []),
        (
            [("a.json", None), (None, "x"), *[("b.json", "b")] * 2, (".drafts", "x")],
            {"a.json": "", "b.json": "b"},
            [(".drafts", "x")],
        ),
    ],
)
def test_edge_case_rows_produce_only_expected_files(
    spark, folder, rows, written, left_out
):
    assert to_multiset(
        files.export_files(documents(spark, rows), folder)
    ) == to_multiset(left_out)
    assert {path.name: path.read_text() for path in Path(folder).iterdir()} == written


def test_failed_file_export_cleans_up_staging_files(spark, folder):
    Path(folder, "b.json").mkdir(parents=True)
    with pytest.raises(PySparkException):
        files.export_files(documents(spark, [("a.json", "a"), ("b.json", "b")]), folder)
    assert {path.name for path in Path(folder).rglob("*")} == {"a.json", "b.json"}


def test_rerun_overwrites_stale_staging_file_and_preserves_unrelated_files(
    spark, folder
):
    staging_path = Path(folder, files._get_staging_path("a.json"))
    staging_path.parent.mkdir(parents=True)
    # Simulate a truncated file left by a killed export.
    staging_path.write_text('{"id": "a very long')
    Path(folder, ".drafts/notes.txt").write_text("keep")

    files.export_files(documents(spark, [("a.json", "{}")]), folder)
    assert read_files_recursively(folder) == {
        "a.json": "{}",
        ".drafts/notes.txt": "keep",
    }
