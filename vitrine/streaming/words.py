"""Streaming word counts over feeds of text lines.

Counts are additive, so each micro-batch writes partial counts and the table sums them. Windows
need no streaming state or watermark, and can be updated by arbitrarily late lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import words
from vitrine.operators.keyed import get_top_row_per_key
from vitrine.sinks.tables import AppendOnlyTable, IncrementalTable
from vitrine.sources.tables import SCHEMAS
from vitrine.storage import cached
from vitrine.streaming.job import StreamJob
from vitrine.streaming.replays import DeduplicatingJob

WINDOW_DURATION = "5 seconds"

_WINDOW_KEY = ["feed", "window_start"]
_COUNTS_SCHEMA = (
    "feed string, window_start timestamp_ntz, word string, occurrences long"
)


def _explode_words(lines: DataFrame) -> DataFrame:
    return lines.withColumn("word", F.explode(words(F.col("value"))))


def _count_words_per_window(
    lines: DataFrame, time_col: str, window_duration: str
) -> DataFrame:
    windowed = _explode_words(
        lines.withColumn("window_start", F.window(time_col, window_duration)["start"])
    )
    return windowed.groupBy(*_WINDOW_KEY, "word").agg(F.count("*").alias("occurrences"))


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW_KEY, "word").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _get_latest_rankings(lists: DataFrame) -> DataFrame:
    return get_top_row_per_key(lists, [*_WINDOW_KEY, "position"], F.col("batch_id"))


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("feed", "word").agg(
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


@dataclass(frozen=True)
class ArrivalTimeWordCounts(StreamJob):
    """Counts words per feed and arrival-time window, without deduplicating redelivered lines."""

    window: str = WINDOW_DURATION

    @property
    def counts(self) -> IncrementalTable:
        """Occurrences per feed, window and word."""
        return self._table("counts", _COUNTS_SCHEMA, combine=_sum_window_counts)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.add(
            batch_id, _count_words_per_window(batch, "arrived_at", self.window)
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def count_words_per_feed(
    lines: DataFrame, feeds: Sequence[str], folder: str
) -> DataFrame:
    """Count words in available data with one concurrent query per feed, so none blocks another.

    The last query also processes lines from any feed not listed in ``feeds``.
    """
    feed_col = F.col("feed")
    dedicated_feeds = list(feeds[:-1])
    predicates = [
        *(feed_col == name for name in dedicated_feeds),
        ~feed_col.isin(dedicated_feeds),
    ]
    jobs = [
        ArrivalTimeWordCounts(lines.sparkSession, f"{folder}/feed-{feed_index}")
        for feed_index in range(len(predicates))
    ]
    for query in [
        job.start(lines.filter(predicate)) for job, predicate in zip(jobs, predicates)
    ]:
        query.awaitTermination()
    return reduce(DataFrame.union, (job.result() for job in jobs))


@dataclass(frozen=True)
class TopWords(ArrivalTimeWordCounts):
    """Maintains a top-N ranking of words by frequency for each feed and window."""

    length: int = 30

    @property
    def lists(self) -> IncrementalTable:
        """The word rankings. Rankings never shrink, so the latest row per position is current."""
        return self._table(
            "lists",
            f"{_COUNTS_SCHEMA}, position int, batch_id long",
            combine=_get_latest_rankings,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)

        # Re-rank only the windows in this batch. The time range filter is pushed down to the
        # Parquet scan, which skips files outside the range.
        window_start = F.window("arrived_at", self.window)["start"].alias(
            "window_start"
        )
        windows = batch.select("feed", window_start).distinct()
        time_range = windows.selectExpr(
            "string(min(window_start))", "string(max(window_start))"
        )
        min_start, max_start = (
            F.lit(bound).cast("timestamp_ntz") for bound in time_range.first()
        )
        counts_in_range = self.counts.read(batch_id).filter(
            F.col("window_start").between(min_start, max_start)
        )
        affected_counts = counts_in_range.join(windows, _WINDOW_KEY, "left_semi")

        # Spark applies the limit before and after the shuffle, so no task ranks a whole window.
        rank_window = Window.partitionBy(*_WINDOW_KEY).orderBy(
            F.desc("occurrences"), "word"
        )
        rankings = (
            affected_counts.withColumn("position", F.row_number().over(rank_window))
            .filter(F.col("position") <= self.length)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        self.lists.add(batch_id, rankings)

    def result(self) -> DataFrame:
        return self.lists.read().select(*_WINDOW_KEY, "position", "word", "occurrences")


@dataclass(frozen=True)
class EventTimeWordCounts(DeduplicatingJob, ArrivalTimeWordCounts):
    """Counts words in deduplicated lines per event-time window, storing late lines separately.

    Lateness is based on each line's event and arrival times rather than a watermark, so results
    do not depend on micro-batch boundaries.
    """

    id_column = "line_id"

    allowed_delay: timedelta = timedelta(seconds=30)

    @property
    def late_lines(self) -> AppendOnlyTable:
        """The lines that exceeded ``allowed_delay`` or have no event time."""
        return self._log("late_lines", SCHEMAS["feed_lines"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_on_time = (
            F.col("arrived_at") - F.col("ts") <= self.allowed_delay
        ).eqNullSafe(True)
        with cached(batch):
            self.late_lines.add(batch_id, batch.filter(~is_on_time))
            self.counts.add(
                batch_id,
                _count_words_per_window(batch.filter(is_on_time), "ts", self.window),
            )


@dataclass(frozen=True)
class WordTotals(DeduplicatingJob):
    """Maintains running totals per feed and word over deduplicated lines."""

    id_column = "line_id"

    @property
    def totals(self) -> IncrementalTable:
        """Total occurrences and first and last arrival times per feed and word."""
        schema = (
            "feed string, word string, occurrences long,"
            " first_seen timestamp_ntz, last_seen timestamp_ntz"
        )
        return self._table("totals", schema, combine=_aggregate_totals)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrival_time = F.col("arrived_at")
        word_occurrences = _explode_words(batch).withColumns(
            {
                "occurrences": F.lit(1),
                "first_seen": arrival_time,
                "last_seen": arrival_time,
            }
        )
        self.totals.add(batch_id, _aggregate_totals(word_occurrences))

    def result(self) -> DataFrame:
        return self.totals.read()
