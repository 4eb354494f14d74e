"""Deduplicate passages across documents using content-defined chunking with a gear rolling hash.

Chunk boundaries are placed at local maxima of the gear hash (Xia et al., 2014). Boundaries depend
only on nearby bytes, so a passage yields the same chunks regardless of what is inserted before it.
Chunks are compared by digest, and each is owned by the lowest ``doc_id`` that contains it. Runs of
chunks owned by other documents are removed if they reach a minimum length, which preserves short
common phrases. Partial chunks at either end of a passage are kept.

Duplicates within a document, or across rows with the same id, are kept. Null ids rank last. Null
and empty texts have no chunks and are returned unchanged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import arrays
from vitrine.llm.arrays import Texts
from vitrine.llm.corpus import (
    IDENTITY_COLUMNS,
    flat_map_texts,
    identity_columns,
    join_annotations,
)
from vitrine.operators.partitioning import salted_join
from vitrine.storage import materialize

# The gear table maps each byte to a pseudorandom value. The hash is ``(hash << 1) + gear[byte]``
# in 16 bits, so a byte is shifted out after 16 steps.
_GEAR_TABLE = arrays.splitmix64(np.arange(256)).astype(np.uint16)
_GEAR_WINDOW = 16

_MAX_RANK = 2**63 - 1
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _is_continuation(data: np.ndarray) -> np.ndarray:
    return data >> 6 == 0b10


@dataclass(frozen=True)
class Chunker:
    """Split texts where the hash is a local maximum within ``radius`` bytes on each side.

    Chunks average ``2 * radius`` bytes. Boundaries prefer a nearby word start and never split a
    UTF-8 character. A region with no local maximum is split every ``max_bytes``.
    """

    radius: int = 16
    max_bytes: int = 128

    def __call__(self, batch: pa.Array) -> dict[str, np.ndarray]:
        """Return each chunk's ``row``, ``start`` and ``end`` byte offsets, and ``digest``."""
        texts = Texts.of(batch)
        boundaries = np.sort(np.concatenate((self._peaks(texts), texts.offsets)))
        chunk_counts = -(-np.diff(boundaries) // self.max_bytes)
        split_offsets = arrays.positions_in_run(chunk_counts) * self.max_bytes
        starts = np.repeat(boundaries[:-1], chunk_counts) + split_offsets
        for _ in range(3):
            starts -= _is_continuation(texts.data[starts]) & (split_offsets > 0)
        ends = np.append(starts, len(texts.data))[1:]
        rows = np.searchsorted(texts.offsets, starts, side="right") - 1
        return {
            "row": rows,
            "start": starts - texts.offsets[rows],
            "end": ends - texts.offsets[rows],
            "digest": arrays.hash_spans(texts.data, starts, ends).view(np.int64),
        }

    def _peaks(self, texts: Texts) -> np.ndarray:
        # Zero-pad each text so that adjacent texts do not affect its hashes or windows.
        padding = _GEAR_WINDOW + self.radius
        data = np.insert(texts.data, np.repeat(texts.offsets, padding), 0)
        hashes = _GEAR_TABLE.take(data)
        for step in (1, 2, 4, 8):
            hashes[step:] += hashes[:-step] << np.uint16(step)

        # Score the boundary after each byte, then take a forward sliding max of width ``radius``.
        scores = hashes | ((data <= ord(" ")).astype(np.uint32) << 16)
        scores[:-1] *= ~_is_continuation(data[1:])
        window_max, width = scores, 1
        while width < self.radius:
            step = min(width, self.radius - width)
            window_max = np.maximum(window_max[:-step], window_max[step:])
            width = width + step
        neighbour_max = np.maximum(
            window_max[: -self.radius - 1], window_max[self.radius + 1 :]
        )
        peaks = (
            np.flatnonzero(scores[self.radius : -self.radius] > neighbour_max)
            + self.radius
            + 1
        )

        padded_starts = texts.offsets + padding * np.arange(1, len(texts.offsets) + 1)
        rows = np.searchsorted(padded_starts[1:-1], peaks, side="right")
        return np.clip(
            peaks - padding * (rows + 1), texts.offsets[rows], texts.offsets[rows + 1]
        )


def remove_repeated_passages(
    docs_df: DataFrame, min_bytes: int = 180, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing passages found in an earlier document.

    A passage is a run of chunks totalling at least ``min_bytes``. ``removed_spans`` lists the
    removed byte ranges and ``removed_bytes`` is their total length. ``shared_bytes`` also counts
    passages kept as the first occurrence, and ``has_repeats`` flags rows with either kind.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)).alias("rank")

    def extract_chunks(*columns: Column, schema_ddl: str) -> DataFrame:
        return flat_map_texts(docs_df.select(*columns, "text"), chunker, schema_ddl)

    duplicate_digests_df = materialize(
        extract_chunks(rank, schema_ddl="digest long")
        .groupBy("digest")
        .agg(
            F.min("rank").alias("first"),
            F.max("rank").alias("last"),
            F.count("*").alias("uses"),
        )
        .filter(F.col("first") < F.col("last"))
        .drop("last")
    )
    chunks_df = extract_chunks(
        rank, *identity_columns(), schema_ddl="start int, end int, digest long"
    )
    span = F.struct("start", "end")
    passages_df = (
        salted_join(chunks_df, duplicate_digests_df, ["digest"], size="uses")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.collect_set(span).alias("shared"),
            F.collect_set(F.when(F.col("rank") > F.col("first"), span)).alias(
                "removed"
            ),
        )
        .withColumns(
            {
                name: _merge_adjacent_chunks(F.col(name), min_bytes)
                for name in ("shared", "removed")
            }
        )
        .filter(F.array_size("shared") > 0)
    )

    annotated_df = join_annotations(
        docs_df.select("doc_id", "text"), materialize(passages_df)
    )
    shared_spans, removed_spans = (
        F.coalesce(name, F.array().cast(_SPANS_SCHEMA))
        for name in ("shared", "removed")
    )
    return annotated_df.select(
        "doc.doc_id",
        F.isnotnull("shared").alias("has_repeats"),
        _total_length(shared_spans).alias("shared_bytes"),
        _total_length(removed_spans).alias("removed_bytes"),
        removed_spans.alias("removed_spans"),
        _remove_spans(F.col("doc.text"), removed_spans).alias("text"),
    )


def _merge_adjacent_chunks(chunks: Column, min_bytes: int) -> Column:
    """Merge adjacent chunks into spans, keeping those of at least ``min_bytes``.

    Span starts are the start offsets that are not also end offsets, and vice versa for span ends.
    """
    starts = F.sort_array(F.array_except(chunks["start"], chunks["end"]))
    ends = F.sort_array(F.array_except(chunks["end"], chunks["start"]))
    spans = F.arrays_zip(starts, ends).cast(_SPANS_SCHEMA)
    return F.filter(spans, lambda span: span["end"] - span["start"] >= min_bytes)


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    text_bytes = text.cast("binary")
    retained_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(text_bytes)),
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    return F.when(
        F.array_size(spans) > 0, F.array_join(retained_segments, "")
    ).otherwise(text)
