"""Streaming ingestion of catalogue records from files and rows."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.concurrency import side_by_side
from vitrine.functions.cells import CELLS, pack_cells
from vitrine.operators.keyed import get_top_row_per_key
from vitrine.operators.value_sets import SOURCE_ROWS, VALUE_SETS, merge_value_sets
from vitrine.plans.ingest import collect_file_values
from vitrine.plans.records import (
    collect_values,
    forward_fill_sheet_keys,
    finalize_records,
    filter_valid_records,
)
from vitrine.schema import CATALOGUE_DDL, KEY
from vitrine.sinks.tables import IncrementalTable
from vitrine.sources.catalogue import build_keyed_rows, keyed_rows
from vitrine.sources.csv_files import read_large_files
from vitrine.storage import cached
from vitrine.streaming.job import StreamJob

_SOURCE_FILE_DDL = "file_id long, exported_at timestamp_ntz"


def _get_latest_records(records: DataFrame) -> DataFrame:
    return get_top_row_per_key(records, [KEY], F.struct("exported_at", "file_id"))


def _get_last_key_per_sheet(openings: DataFrame) -> DataFrame:
    return get_top_row_per_key(openings, ["sheet_id"], F.col("row_id"))


@dataclass(frozen=True)
class FileIngestJob(StreamJob):
    """Merges rows within each incoming CSV file, keeping the latest record per valid key."""

    @property
    def records(self) -> IncrementalTable:
        """The most recently exported record for each key, with its source file metadata."""
        return self._table(
            "records",
            f"{CATALOGUE_DDL}, {_SOURCE_FILE_DDL}",
            combine=_get_latest_records,
        )

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Parse a batch of files into keyed rows, each with its file's ``exported_at``."""
        return keyed_rows(files)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        source_cols = ["file_id", "exported_at"]
        collected = collect_file_values(
            filter_valid_records(self.rows_of(batch)), by=[KEY, *source_cols]
        )
        self.records.add(
            batch_id, finalize_records(_get_latest_records(collected), *source_cols)
        )

    def result(self) -> DataFrame:
        return self.records.read()


@dataclass(frozen=True)
class FolderIngest(FileIngestJob):
    """Ingests the ``watch_catalogue_files`` stream, splitting large files across tasks."""

    def rows_of(self, files: DataFrame) -> DataFrame:
        small_file_rows = keyed_rows(files.filter(F.isnull("path")).drop("path"))
        # Safe to collect: batches have a byte limit, so each contains few large files.
        large_files = (
            files.filter(F.isnotnull("path"))
            .select("path", "file_id", "exported_at")
            .toArrow()
        )
        if not len(large_files):
            return small_file_rows

        spark = files.sparkSession
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
            for path in large_files["path"].to_pylist()
        ]
        parsed = build_keyed_rows(read_large_files(spark, escaped_paths, above_bytes=0))
        file_metadata = F.broadcast(
            spark.createDataFrame(large_files.drop_columns("path"), _SOURCE_FILE_DDL)
        )
        large_file_rows = parsed.withColumn("file_id", F.xxhash64("file_id")).join(
            file_metadata, "file_id", "left"
        )
        return small_file_rows.unionByName(large_file_rows)


@dataclass(frozen=True)
class RowMergeJob(StreamJob):
    """Merges ragged rows into records, including records that span micro-batches.

    Each sheet's rows must arrive in ``row_id`` order. The result matches that of ``merge_sheets``.
    """

    @property
    def openings(self) -> IncrementalTable:
        """The last row with a non-null key in each sheet, used to forward-fill the next batch."""
        schema = f"sheet_id long, row_id long, {KEY} string"
        return self._table("openings", schema, combine=_get_last_key_per_sheet)

    @property
    def records(self) -> IncrementalTable:
        """Partial records, with cells stored as value sets so that later rows can be merged in."""
        schema = f"{KEY} string, {VALUE_SETS} array<array<string>>, {SOURCE_ROWS} long"
        return self._table(
            "records", schema, combine=lambda df: merge_value_sets(df, [KEY])
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Packing cells earlier would hide the batch's on-disk size, which sets the task count.
        batch = pack_cells(batch)
        # Micro-batches support column pruning only when cached, and most passes need just the keys.
        with cached(batch):
            key_rows = batch.filter(F.col(KEY).isNotNull()).select(
                "sheet_id", "row_id", KEY
            )
            # Concurrent scans of a cold cache each read the files, on different executors. Warm it
            # with the single-pass key write while the multi-pass merge is only being planned.
            filled_rows, _ = side_by_side(
                batch.sparkSession,
                lambda: self._keyed(batch, batch_id),
                lambda: self.openings.add(batch_id, _get_last_key_per_sheet(key_rows)),
            )
            self.records.add(batch_id, collect_values(filled_rows))

    def _keyed(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Forward-fill keys, seeding each sheet with its previous key as a row with null cells."""
        sheet_ids = batch.select("sheet_id").distinct()
        previous_keys = self.openings.read(batch_id - 1).join(
            sheet_ids, "sheet_id", "left_semi"
        )
        rows = batch.unionByName(previous_keys, allowMissingColumns=True)
        return forward_fill_sheet_keys(rows).filter(F.col(CELLS).isNotNull())

    def result(self) -> DataFrame:
        return finalize_records(self.records.read(), SOURCE_ROWS)
