"""Parquet tables with atomic commits.

Each write goes to its own subfolder and becomes visible only once committed, so readers never see
a partial write. Each table supports a single writer at a time.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators.keyed import upsert
from vitrine.storage import (
    exists,
    list_names,
    move,
    write_text_atomically,
    read_text,
    remove_own_folder,
)


def _has_success_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def _list_numbers_descending(
    spark: SparkSession, folder: str, prefix: str
) -> list[int]:
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)", name) for name in list_names(spark, folder)
    )
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def _write_parquet(df: DataFrame, folder: str) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(folder)


@dataclass(frozen=True)
class _VersionManifest:
    """Manifest for one table version, mapping each non-empty bucket to its data folder."""

    number: int
    schema: StructType
    buckets: int
    folders: dict[int, str]


@dataclass(frozen=True)
class VersionedTable:
    """A hash-bucketed table with one row per ``key``. The first write fixes the bucket count.

    An upsert rewrites only the affected buckets, then commits a manifest that lists the folder of
    every bucket. The previous version remains readable. Older bucket folders are deleted if this
    instance wrote them; those from earlier runs are left to the storage retention policy.
    """

    spark: SparkSession
    folder: str
    key: str
    buckets: int = 16
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def read(self) -> DataFrame | None:
        """Read the latest version, or return None if no version has been committed."""
        latest_version = self._newest()
        return latest_version and self._scan(latest_version, latest_version.folders)

    def upsert(
        self,
        updates_df: DataFrame,
        initial_df: DataFrame,
        insert_action: str = "inserted",
        changed_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert full rows and return the table with the ``upsert`` operator's ``action`` column.

        If no version exists yet, the updates are applied to ``initial_df``. Rows whose key is in
        ``changed_keys`` but not in ``updates_df`` are deleted.
        """
        keys_df = updates_df.select(self.key) if changed_keys is None else changed_keys
        if base_version := self._newest():
            affected_buckets = {
                row[0]
                for row in keys_df.select(self._bucket(base_version))
                .distinct()
                .collect()
            }
            current_df = self._scan(base_version, affected_buckets)
        else:
            base_version = _VersionManifest(0, updates_df.schema, self.buckets, {})
            affected_buckets = set(range(self.buckets))
            current_df = initial_df

        new_version = base_version
        if affected_buckets:
            new_version = self._rewrite(
                base_version,
                affected_buckets,
                upsert(current_df, updates_df, self.key, insert_action, keys_df),
            )
        unchanged_df = self._scan(
            new_version, new_version.folders.keys() - affected_buckets
        )
        rewritten_df = self._scan(
            new_version, affected_buckets, StructType.fromDDL("action string")
        )
        return rewritten_df.unionByName(
            unchanged_df.withColumn("action", F.lit("kept"))
        )

    def _bucket(self, version: _VersionManifest) -> Column:
        return F.pmod(F.xxhash64(self.key), version.buckets).alias("bucket")

    def _manifest(self, version_number: int) -> str:
        return f"{self.folder}/version-{version_number:06d}"

    def _newest(self) -> _VersionManifest | None:
        for version_number in _list_numbers_descending(
            self.spark, self.folder, "version"
        ):
            manifest = json.loads(read_text(self.spark, self._manifest(version_number)))
            folders = {
                int(bucket): folder for bucket, folder in manifest["folders"].items()
            }
            schema = StructType.fromJson(manifest["schema"])
            return _VersionManifest(
                version_number, schema, manifest["buckets"], folders
            )
        return None

    def _scan(
        self, version: _VersionManifest, buckets: Collection[int], extra_fields=()
    ) -> DataFrame:
        paths = [
            f"{self.folder}/{name}"
            for n, name in version.folders.items()
            if n in buckets
        ]
        reader = self.spark.read.schema(StructType([*version.schema, *extra_fields]))
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _rewrite(
        self, base_version: _VersionManifest, affected_buckets: set[int], df: DataFrame
    ) -> _VersionManifest:
        # The random suffix avoids collisions with output left by an interrupted attempt.
        attempt_folder = f"rows-{base_version.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        bucketed_df = df.select("*", self._bucket(base_version)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.parquet(
            f"{self.folder}/{attempt_folder}", partitionBy="bucket"
        )
        new_folders = {
            int(name.removeprefix("bucket=")): f"{attempt_folder}/{name}"
            for name in list_names(self.spark, f"{self.folder}/{attempt_folder}")
            if name.startswith("bucket=")
        }
        folders = {
            n: name
            for n, name in base_version.folders.items()
            if n not in affected_buckets
        } | new_folders
        manifest = {
            "schema": base_version.schema.jsonValue(),
            "buckets": base_version.buckets,
            "folders": folders,
        }
        write_text_atomically(
            self.spark, self._manifest(base_version.number + 1), json.dumps(manifest)
        )

        for name in self._written - {*base_version.folders.values(), *folders.values()}:
            remove_own_folder(self.spark, f"{self.folder}/{name}")
            self._written.remove(name)
        self._written.update(new_folders.values())
        return _VersionManifest(
            base_version.number + 1, base_version.schema, base_version.buckets, folders
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """A plain Parquet table, partitioned by ``batch``, with idempotent micro-batch appends."""

    spark: SparkSession
    folder: str
    schema: str

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Append a batch. A replayed batch gets a no-op write so that Spark commits its state."""
        target_path = f"{self.folder}/batch={batch_id}"
        if exists(self.spark, target_path):
            batch_df.write.format("noop").mode("append").save()
        else:
            # Parquet readers skip folders whose names start with an underscore.
            staging_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
            batch_df.write.parquet(staging_path)
            move(self.spark, staging_path, target_path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [self.folder] if exists(self.spark, self.folder) else []
        return self.spark.read.schema(self.schema).parquet(*paths).drop("batch")


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table for streaming upserts.

    Each batch writes only its own rows, so its cost does not grow with the table. ``combine``
    merges rows across batches, for example by summing counts or keeping the latest row per key.
    It must be associative and preserve the schema. It runs on read, and whenever ``fan_in``
    folders of equal batch span are compacted into one, which limits read amplification.

    Snapshots for the last ``retained`` batches remain readable. Folders that none of them needs
    are deleted if this instance wrote them; those from earlier runs are left untouched.
    """

    spark: SparkSession
    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 16
    retained: int = 100
    _last_batch_of: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write a batch whose rows have already been combined within the batch.

        Every batch must be added, in order from 0. A replayed batch is written again, because Spark
        commits streaming state only if the batch is evaluated. Readers use one copy of each batch.
        """
        self._write_span(batch_id, 1, batch_df)

        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        first_batch = batch_id + 1 - span
        if span > 1 and len(folders := self._folders(first_batch, batch_id)) > 1:
            self._write_span(first_batch, span, self._combined(folders))
            self._retire(batch_id - self.retained)

    def read(self, through: float = math.inf) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the retained batch ``through``."""
        return self._combined(self._folders(0, through))

    def _shelf(self, first_batch: int, span: int) -> str:
        """Return the parent folder of a compaction group. Grouping keeps file listings small."""
        return f"{self.folder}/span-{span}/from-{first_batch - first_batch % (span * self.fan_in)}"

    def _write_span(self, first_batch: int, span: int, df: DataFrame) -> None:
        # The random suffix avoids collisions with output left by an interrupted attempt.
        folder = f"{self._shelf(first_batch, span)}/{first_batch:012d}-{uuid.uuid4().hex[:8]}"
        _write_parquet(df, folder)
        self._last_batch_of[folder] = first_batch + span - 1

    def _retire(self, cutoff_batch: int) -> None:
        """Delete folders written by this instance and already compacted as of ``cutoff_batch``."""
        candidates = {
            folder
            for folder, last_batch in self._last_batch_of.items()
            if last_batch <= cutoff_batch
        }
        for folder in candidates.difference(self._folders(0, cutoff_batch)):
            remove_own_folder(self.spark, folder)
            del self._last_batch_of[folder]

    def _combined(self, folders: list[str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return self.combine(df).select(df.columns) if len(folders) > 1 else df

    def _folders(self, first_batch: int, last_batch: float) -> list[str]:
        """Return the fewest committed folders that cover ``first_batch`` through ``last_batch``."""
        folders = []
        for span in _list_numbers_descending(self.spark, self.folder, "span"):
            group_folder = self._shelf(first_batch, span)
            for name in list_names(self.spark, group_folder):
                is_next = (
                    name.startswith(f"{first_batch:012d}-")
                    and first_batch + span - 1 <= last_batch
                )
                if is_next and _has_success_marker(
                    self.spark, f"{group_folder}/{name}"
                ):
                    folders.append(f"{group_folder}/{name}")
                    first_batch += span
        return folders
