"""Base class for streaming jobs, covering query startup, backlog processing and table replay."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.partitioning import estimate_size_bytes
from vitrine.sinks.tables import AppendOnlyTable, IncrementalTable
from vitrine.storage import exists, move, temporary_folder, temporary_scope
from vitrine.streaming.sources import MAX_BATCH_BYTES, read_parquet_stream

# Keep deduplication state on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_MICRO_BATCHES = 10_000


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``.

    Restarting with the same folder resumes from the checkpoint. Spark may then redeliver the
    last micro-batch, so the tables use the batch ID to keep writes idempotent.
    """

    spark: SparkSession
    folder: str
    _tables: dict[str, IncrementalTable] = field(
        default_factory=dict, init=False, repr=False
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply any stateful streaming transformations before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or run on an interval such as ``every='5 seconds'``.

        State is stored in RocksDB unless the session configures another state store provider.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        for name, value in _STATE_STORE_SETTINGS.items():
            stream.sparkSession.conf.set(
                name, stream.sparkSession.conf.get(name, value)
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_scope(self.spark):
                self.process(batch, batch_id)

        return (
            self.prepare(stream)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def replay(
        self, history: DataFrame, order_col: Column, target_batches: int
    ) -> DataFrame:
        """Replay a stored table through the job in ``order_col`` order and return the result.

        Rows are delivered unchanged in about ``target_batches`` similarly sized batches, or more
        if they would exceed the batch size limit. The job restarts for each batch, as if a
        scheduler ran it once per delivery. ``order_col`` must be numeric and non-null.
        """
        num_batches = min(
            target_batches + estimate_size_bytes(history) // MAX_BATCH_BYTES,
            _MAX_MICRO_BATCHES,
        )
        percentiles = [i / num_batches for i in range(1, num_batches + 1)]
        bounds = F.lit(
            history.agg(F.percentile_approx(order_col, percentiles)).first()[0] or [0]
        )
        batched_rows = history.withColumn(
            "waiting", F.size(F.filter(bounds, lambda bound: bound < order_col))
        )
        folder = temporary_folder(self.spark)
        batched_rows.write.parquet(folder, "append", partitionBy="waiting")

        # Quantiles are doubles, so rounding can put a very large integer above the last bound.
        for batch_index in range(num_batches + 1):
            if exists(self.spark, f"{folder}/waiting={batch_index}"):
                move(
                    self.spark,
                    f"{folder}/waiting={batch_index}",
                    f"{folder}/landed-{batch_index}",
                )
                stream = read_parquet_stream(
                    self.spark, f"{folder}/landed-*", history.schema, None
                )
                self.start(stream).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: str, **options) -> IncrementalTable:
        """Get or create a table instance, reused because it tracks the directories it wrote."""
        table = IncrementalTable(self.spark, f"{self.folder}/{name}", schema, **options)
        return self._tables.setdefault(name, table)

    def _log(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema)
