"""Apply vectorised kernels to the texts of a corpus and join the results back to its rows."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm.arrays import SLICE_BYTES, iter_slices
from vitrine.operators.partitioning import broadcast_or_salted_join, estimate_size_bytes

# Composite join key that distinguishes rows even when ids are null or duplicated.
IDENTITY_COLUMNS = ("id_key", "text_key")

# Maps a batch of texts to named columns of equal length.
Kernel = Callable[[pa.Array], Mapping[str, Any]]

_MIN_BYTES_PER_CORE = 4 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def identity_columns() -> list[Column]:
    """Build the ``IDENTITY_COLUMNS`` expressions. They are non-null and equal for identical rows."""
    return [
        F.zeroifnull(F.col("doc_id").cast("long")).alias("id_key"),
        F.hash(F.isnull("doc_id"), F.isnull("text"), "text").alias("text_key"),
    ]


def prepare_corpus(docs_df: DataFrame) -> DataFrame:
    """Prepare a corpus so that Python tasks run on all cores and receive small Arrow batches.

    The corpus is repartitioned only if it is too small to be read in parallel. The batch size is
    a session-level config and is not overridden if already set.
    """
    conf = docs_df.sparkSession.conf
    cores = docs_df.sparkSession.sparkContext.defaultParallelism
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, "8m"))
    return (
        docs_df.repartition(cores)
        if estimate_size_bytes(docs_df) < cores * _MIN_BYTES_PER_CORE
        else docs_df
    )


def map_texts(
    kernel: Kernel, schema_ddl: str, text: Column, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply a kernel that emits one row per text, returning a struct matching ``schema_ddl``."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(
                kernel(texts[row_slice]), arrow_schema
            ).to_struct_array()
            for row_slice in iter_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    return F.arrow_udf(apply, spark_schema)(text.cast("string"))


def flat_map_texts(docs_df: DataFrame, kernel: Kernel, schema_ddl: str) -> DataFrame:
    """Apply a kernel that emits zero or more rows matching ``schema_ddl`` for each ``text``.

    All other columns of ``docs_df`` are passed through. The kernel must also return a ``row``
    column with the index of the input text for each output row.
    """
    passthrough_schema = docs_df.drop("text").schema
    result_schema = StructType.fromDDL(schema_ddl)
    passthrough_names = passthrough_schema.names
    arrow_schema = to_arrow_schema(result_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                output = kernel(batch["text"][row_slice])
                passthrough = (
                    batch[row_slice]
                    .select(passthrough_names)
                    .take(pa.array(output["row"], pa.int64()))
                )
                results = pa.RecordBatch.from_pydict(output, arrow_schema)
                yield pa.record_batch(
                    passthrough.columns + results.columns,
                    passthrough_names + arrow_schema.names,
                )

    input_df = docs_df.withColumn("text", F.col("text").cast("string"))
    return input_df.mapInArrow(
        apply, StructType(passthrough_schema.fields + result_schema.fields)
    )


def join_annotations(docs_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join documents to their materialised annotations on ``IDENTITY_COLUMNS``.

    Unmatched rows get null annotations. The document columns are nested in a ``doc`` struct to
    avoid name collisions.
    """
    return broadcast_or_salted_join(
        docs_df.select(F.struct("*").alias("doc"), *identity_columns()),
        annotations_df,
        IDENTITY_COLUMNS,
        "left",
    )


# Schema of the sparse vector entries (index and value) aggregated by ``sum_sparse_entries``.
SPARSE_ENTRY_SCHEMA = "cell int, value double"


def to_sparse_entries(vector: np.ndarray) -> pa.RecordBatch:
    """Return the non-zero entries of a task's partial sum as ``SPARSE_ENTRY_SCHEMA`` rows."""
    indices = np.flatnonzero(vector)
    values = vector.ravel()[indices].astype(np.float64)
    return pa.record_batch({"cell": indices.astype(np.int32), "value": values})


def sum_sparse_entries(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum sparse entries on the cluster and collect them into a dense vector of length ``size``."""
    totals = entries_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return vector


def count_slots(
    docs_df: DataFrame, get_slots: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Count how often ``get_slots`` returns each index in ``[0, size)`` across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                np.add.at(counts, get_slots(batch["text"][row_slice]), 1)
        yield to_sparse_entries(counts)

    return sum_sparse_entries(
        docs_df.select(F.col("text").cast("string")).mapInArrow(
            count_partition, SPARSE_ENTRY_SCHEMA
        ),
        size,
    )
