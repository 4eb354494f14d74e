"""Shared storage utilities for file operations, temporary directories and intermediate results."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    file_system, path = _get_fs_and_path(spark, source)
    if not file_system.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def require_replaceable(
    spark: SparkSession, folder: str, output_prefixes: tuple[str, ...]
) -> None:
    """Raise ``FileExistsError`` if ``folder`` has entries not matching ``output_prefixes``."""
    for name in list_names(spark, folder):
        if not name.startswith(output_prefixes):
            raise FileExistsError(
                f"Will not replace {folder}: {name!r} is not earlier output."
            )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a fully qualified URI that PyArrow file systems accept."""
    file_system, path = _get_fs_and_path(spark, location)
    return re.sub(
        r"^s3a:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    file_system, path = _get_fs_and_path(spark, temp_location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    move(spark, temp_location, location)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory, shared by all executors.

    Only local sessions may leave the checkpoint directory unset. They use ``spark.local.dir``.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(SparkFiles.getRootDirectory())
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Create a directory that is deleted when its ``temporary_scope`` or the application exits."""
    folder = scratch_folder(spark, "temporary")
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary directories created inside a ``with`` block when it exits."""
    token = _scoped_folders.set(created_folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            remove_own_folder(spark, folder)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that survives executor loss.

    This truncates the lineage and gives later reads column pruning and an accurate size estimate.
    """
    spark = rows.sparkSession
    folder = temporary_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
