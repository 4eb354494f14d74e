"""File-per-row sink for consumers that expect each document in its own named file.

Executors access the files through PyArrow, which supports local and mounted file systems, HDFS, S3
and GCS. Millions of small files are slow on all of them, so no other job depends on this layout.
"""

import hashlib

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.keys import DOCUMENT_SUFFIX
from vitrine.storage import to_arrow_uri, create_folder, exists, remove_own_folder

_MAX_NAME_BYTES = 255
_FILE_READ_BATCH_SIZE = 256

# Creating a file locks its folder, so other writers busy-wait. Shard staged files across subfolders
# to reduce contention. These are inside the target folder because a rename cannot cross volumes.
_STAGING_FOLDER = ".drafts"
_NUM_STAGING_FOLDERS = 16


def is_valid_file_name(name: Column) -> Column:
    """Check whether ``name`` is a valid document file name."""
    is_safe_name = ~name.rlike(r"[/\x00]") & (F.octet_length(name) <= _MAX_NAME_BYTES)
    return name.endswith(DOCUMENT_SUFFIX) & is_safe_name


def export_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``body`` to ``file_name`` in ``folder``, overwriting the file if it exists.

    File names must be unique, and other files are left untouched. Each file is staged in a hidden
    subfolder and then renamed, so readers never see a partial write. A rerun reuses the staging
    paths of an interrupted run. Returns the rows skipped because of an invalid file name.
    """
    spark = rows.sparkSession
    create_folder(spark, folder)
    uri = to_arrow_uri(spark, folder)

    def write_partition(batches):
        file_system, root = FileSystem.from_uri(uri)
        for shard in range(_NUM_STAGING_FOLDERS):
            file_system.create_dir(f"{root}/{_STAGING_FOLDER}/{shard}")
        for batch in batches:
            for name, body in zip(*batch.to_pydict().values()):
                staging_path = f"{root}/{_get_staging_path(name)}"
                with file_system.open_output_stream(
                    staging_path, compression=None
                ) as file:
                    file.write(body or b"")
                file_system.move(staging_path, f"{root}/{name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    has_valid_name = is_valid_file_name(F.col("file_name"))
    valid_df = rows.filter(has_valid_name).select(
        "file_name", F.col("body").cast("binary")
    )
    owns_staging_folder = not exists(spark, f"{folder}/{_STAGING_FOLDER}")
    try:
        valid_df.mapInArrow(write_partition, "files long").write.format("noop").mode(
            "append"
        ).save()
    finally:
        if owns_staging_folder:
            remove_own_folder(spark, f"{folder}/{_STAGING_FOLDER}")
    return rows.filter(~has_valid_name)


def _get_staging_path(name: str) -> str:
    """Return a file's deterministic staging path, relative to the target folder."""
    digest = hashlib.sha256(name.encode()).digest()
    return f"{_STAGING_FOLDER}/{digest[0] % _NUM_STAGING_FOLDERS}/{digest.hex()}"


def with_file_bodies(rows: DataFrame, folder: str) -> DataFrame:
    """Add a ``body`` column with the contents of each ``file_name``, without listing ``folder``."""
    uri = to_arrow_uri(rows.sparkSession, folder)

    def read_partition(batches):
        file_system, root = FileSystem.from_uri(uri)

        def read_body(name: str) -> str:
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as file:
                return file.read().decode()

        for batch in batches:
            for offset in range(0, batch.num_rows, _FILE_READ_BATCH_SIZE):
                chunk = batch.slice(offset, _FILE_READ_BATCH_SIZE)
                yield chunk.append_column(
                    "body", pa.array(map(read_body, chunk["file_name"].to_pylist()))
                )

    return rows.mapInArrow(
        read_partition, StructType(list(rows.schema)).add("body", "string")
    )
