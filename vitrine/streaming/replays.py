"""Deduplication for streaming sources with at-least-once delivery."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitrine.streaming.job import StreamJob


@dataclass(frozen=True)
class DeduplicatingJob(StreamJob):
    """Deduplicates rows by ``id_column`` across micro-batches and restarts.

    IDs stay in on-disk state indefinitely, so late rows are never dropped or double-counted.
    """

    id_column: ClassVar[str]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_arrow_batches(stream, self.id_column).dropDuplicates(
            [self.id_column]
        )


def deduplicate_arrow_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ``id_column`` within each Arrow batch, without a shuffle.

    Spark does no map-side combine before streaming deduplication. Without this step, every copy
    of a row that a faulty producer keeps resending would be shuffled to a single task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return df.mapInArrow(drop_duplicates, df.schema)
