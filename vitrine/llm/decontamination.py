"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Items are split into passages, weighted by the corpus IDF and indexed with a randomised SVD. Every
window of every document is projected into that space, and those with a high cosine similarity
become candidates. A candidate is confirmed as a leak if the surrounding words share a long common
subsequence with the passage, or share a moderate one and also contain the item's answer. The SVD is
fitted to the benchmark because the corpus's leading components capture its topics, not the rare
words that distinguish items.

A benchmark has an ``item_id``, a ``text`` and an optional ``answer``. A missing answer defaults to
the item's last sentence if that has at least three words. Null and empty texts on either side match
nothing. Duplicate items count once, and a document is flagged for every item it matches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import arrays, latent
from vitrine.llm.arrays import Tokens
from vitrine.llm.corpus import IDENTITY_COLUMNS, identity_columns, map_texts
from vitrine.llm.latent import WINDOW_WORDS, tokenize_words
from vitrine.operators.partitioning import broadcast_or_salted_join
from vitrine.storage import materialize

_PASSAGE_WORDS = 2 * WINDOW_WORDS

# Shorter common subsequences are treated as coincidental unless they cover the whole passage.
_MIN_COMMON_WORDS = 8


@dataclass(frozen=True)
class Settings:
    """Leak detection settings.

    ``min_cosine`` is relative to the cosine similarity of a verbatim copy of the passage. The
    overlap thresholds are fractions of the passage's word count. Items shorter than
    ``min_item_words`` are ignored as common phrases. The benchmark is indexed in blocks of about
    ``passages_per_index`` passages, and each corpus scan searches ``indexes_per_scan`` blocks.
    Together, these two limit the amount of data sent to each task.
    """

    rank: int = 128
    min_cosine: float = 0.45
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_item_words: int = 5
    passages_per_index: int = 1000
    indexes_per_scan: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the matching ``item_ids``.

    ``overlap``, ``cosine`` and ``has_answer`` hold the strongest evidence, or 0 and false if there
    is no match.
    """
    return _with_leak_evidence(docs, F.col("doc_id"), benchmark, settings).select(
        "doc_id",
        (F.array_size("leaks") > 0).alias("contaminated"),
        F.sort_array(F.array_distinct(F.array_compact("leaks.item_id"))).alias(
            "item_ids"
        ),
        F.zeroifnull(F.array_max("leaks.overlap")).alias("overlap"),
        F.zeroifnull(F.array_max("leaks.cosine")).alias("cosine"),
        F.array_contains("leaks.has_answer", True).alias("has_answer"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving all columns."""
    annotated = _with_leak_evidence(
        docs, F.struct("*").alias("doc"), benchmark, settings
    )
    return annotated.filter(F.array_size("leaks") == 0).select("doc.*")


def common_subsequence_length(left: Sequence, right: Sequence) -> int:
    """Return the longest common subsequence length, using bit vectors (Crochemore et al.)."""
    position_masks = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := unmatched & position_masks.get(word, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


def _with_leak_evidence(
    docs: DataFrame, passthrough_col: Column, benchmark: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``passthrough_col`` and a ``leaks`` array with the evidence for each matched passage.

    If one scan covers the benchmark, the corpus is searched without a shuffle. Otherwise, each
    scan's matches are materialized, and the combined result is joined back to the corpus once.
    """
    passages = materialize(_split_into_passages(benchmark, settings.min_item_words))
    num_blocks = max(math.ceil(passages.count() / settings.passages_per_index), 1)
    block_id = F.pmod(F.xxhash64(*passages.columns), num_blocks)
    idf = latent.compute_idf(docs)

    def search_blocks(block_ids: Sequence[int]) -> Column:
        return _search_passage_blocks(
            [passages.filter(block_id == i) for i in block_ids], idf, settings
        )

    if num_blocks <= settings.indexes_per_scan:
        return docs.select(
            passthrough_col, search_blocks(range(num_blocks)).alias("leaks")
        )
    scan_results = (
        materialize(
            docs.select(
                *identity_columns(), F.explode(search_blocks(block_ids)).alias("leak")
            )
        )
        for block_ids in batched(range(num_blocks), settings.indexes_per_scan)
    )
    by_row = reduce(DataFrame.union, scan_results).groupBy(*IDENTITY_COLUMNS)
    leaks = materialize(by_row.agg(F.collect_set("leak").alias("leaks")))
    joined = broadcast_or_salted_join(
        docs.select(passthrough_col, *identity_columns()),
        leaks,
        IDENTITY_COLUMNS,
        "left",
    )
    return joined.withColumn("leaks", F.coalesce("leaks", F.array()))


def _split_into_passages(benchmark: DataFrame, min_item_words: int) -> DataFrame:
    """Split items into evenly sized passages with ``item_id``, hashed ``words`` and ``answer``.

    The answer is stored as a fingerprint (``size``, ``first`` word and ``digest``), so rows stay
    small regardless of item length.
    """

    def hash_words(texts: pa.Array) -> dict:
        words = tokenize_words(texts)
        return {
            "words": arrays.to_list_array(words.hashes.view(np.int64), words.counts)
        }

    def compute_fingerprints(texts: pa.Array) -> dict:
        words = tokenize_words(texts)
        answers = np.split(words.hashes.view(np.int64), np.cumsum(words.counts)[:-1])
        return {
            "size": words.counts,
            "first": [answer[0] if len(answer) else None for answer in answers],
            "digest": [xxhash.xxh3_64_digest(answer) for answer in answers],
        }

    def fingerprint_answer(text: Column) -> Column:
        return map_texts(
            compute_fingerprints, "size long, first long, digest binary", text
        )

    sentences = F.filter(
        F.split("text", r"[.!?]\s|\n"), lambda part: part.rlike(r"[\p{L}\p{N}]")
    )
    hashed = benchmark.select(
        "item_id",
        map_texts(hash_words, "words array<long>", F.col("text"))["words"].alias(
            "words"
        ),
        fingerprint_answer(
            F.col("answer") if "answer" in benchmark.columns else F.lit(None)
        ).alias("given"),
        fingerprint_answer(F.try_element_at(sentences, F.lit(-1))).alias("closing"),
    )
    items = materialize(hashed).filter(F.array_size("words") >= max(min_item_words, 1))

    fallback_answer = F.when(
        (F.col("given.size") == 0) & (F.col("closing.size") >= 3), F.col("closing")
    )
    num_words = F.array_size("words").cast("long")
    passage_idx = F.col("piece")
    num_passages = F.ceil(num_words / _PASSAGE_WORDS)
    start, end = (
        F.floor(num_words * i / num_passages).cast("int")
        for i in (passage_idx, passage_idx + 1)
    )
    return (
        items.withColumn("piece", F.explode(F.sequence(F.lit(0), num_passages - 1)))
        .select(
            "item_id",
            F.slice("words", start + 1, end - start).alias("words"),
            F.coalesce(fallback_answer, "given").alias("answer"),
        )
        .distinct()
    )


def _search_passage_blocks(
    blocks: Sequence[DataFrame], idf: np.ndarray, settings: Settings
) -> Column:
    """Index the passage blocks and return the leaks found in ``text`` as an array of structs."""
    indexed_blocks = [
        _PassageBlock(
            latent.build_index(block, rows["words"], idf, settings.rank),
            rows.to_pylist(),
        )
        for block in blocks
        if len(rows := block.toArrow())
    ]

    def search_batch(texts: pa.Array) -> dict:
        words = tokenize_words(texts)
        leaks = [[] for _ in range(len(texts))]
        for block in indexed_blocks:
            for row, leak in block.leaks(words, settings):
                leaks[row].append(leak)
        return {"leaks": leaks}

    item_id_type = blocks[0].schema["item_id"].dataType.simpleString()
    fields = (
        f"item_id: {item_id_type}, overlap: double, has_answer: boolean, cosine: double"
    )
    return map_texts(search_batch, f"leaks array<struct<{fields}>>", F.col("text"))[
        "leaks"
    ]


@dataclass(frozen=True)
class _PassageBlock:
    """A block of rows from ``_split_into_passages`` and its latent index."""

    index: latent.LatentIndex
    passages: list[dict]

    def leaks(self, words: Tokens, settings: Settings) -> Iterator[tuple[int, tuple]]:
        """Yield the row index and strongest evidence for each matching (text, passage) pair."""
        sizes = np.array([len(passage["words"]) for passage in self.passages])
        verbatim_cosines = np.sqrt(
            np.minimum(sizes, WINDOW_WORDS) / np.maximum(sizes, WINDOW_WORDS)
        )
        hashes = words.hashes.view(np.int64)
        offsets = arrays.counts_to_offsets(words.counts)
        best = {}
        for row, start, passage_idx, cosine in self.index.search(
            words, settings.min_cosine * verbatim_cosines
        ):
            text_hashes = hashes[offsets[row] : offsets[row + 1]]
            if evidence := _verify_leak(
                self.passages[passage_idx], text_hashes, start, settings
            ):
                best[row, passage_idx] = max(
                    (*evidence, round(cosine, 4)), best.get((row, passage_idx), ())
                )
        for (row, passage_idx), evidence in best.items():
            yield row, (self.passages[passage_idx]["item_id"], *evidence)


def _verify_leak(
    passage: dict, text_hashes: np.ndarray, window_start: int, settings: Settings
) -> tuple[float, bool] | None:
    """Return ``(overlap, has_answer)`` if the text around a window leaks the passage, else None."""
    passage_words = passage["words"]
    start = max(0, window_start - len(passage_words))
    end = window_start + WINDOW_WORDS + len(passage_words)
    lcs_length = common_subsequence_length(
        passage_words, text_hashes[start:end].tolist()
    )
    overlap = lcs_length / len(passage_words)
    if lcs_length < min(_MIN_COMMON_WORDS, len(passage_words)):
        return None
    has_answer = _contains_answer(passage["answer"], text_hashes, start, end + 1)
    threshold = settings.min_overlap_with_answer if has_answer else settings.min_overlap
    return (overlap, has_answer) if overlap >= threshold else None


def _contains_answer(
    answer: dict, text_hashes: np.ndarray, start: int, end: int
) -> bool:
    """Check whether the text contains the full answer, starting within ``[start, end)``."""
    if not answer["size"]:
        return False
    positions = start + np.flatnonzero(text_hashes[start:end] == answer["first"])
    candidates = (
        text_hashes[position : position + answer["size"]] for position in positions
    )
    return answer["digest"] in map(xxhash.xxh3_64_digest, candidates)
