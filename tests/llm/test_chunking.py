"""Tests for content-defined chunking and chunk-based passage deduplication."""

import numpy as np
import pyarrow as pa

from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    REPEATED,
    collect_column,
    make_corpus,
    generate_text,
)
from vitrine.llm.chunking import Chunker, remove_repeated_passages


def split_into_chunks(*texts):
    spans = Chunker()(pa.array(texts, pa.string()))
    chunks = [[] for _ in texts]
    for row, start, end in zip(spans["row"], spans["start"], spans["end"]):
        chunks[row].append(texts[row].encode()[start:end].decode())
    return chunks


def test_chunks_are_valid_utf8_size_bounded_and_lossless():
    texts = [
        generate_text(1, 900, "el"),
        "",
        "x",
        "\u4e2d" * 500,
        "\U0001f600a" * 300,
        "ab" * 999,
    ]
    for text, chunks in zip(texts, split_into_chunks(*texts)):
        assert "".join(chunks) == text
        assert all(0 < len(chunk.encode()) <= 128 + 3 for chunk in chunks)
    assert 25 < np.mean([len(chunk) for chunk in split_into_chunks(texts[0])[0]]) < 45


def test_chunking_is_independent_of_batching():
    texts = [generate_text(seed, seed) for seed in range(40)]
    assert split_into_chunks(*texts) == [split_into_chunks(text)[0] for text in texts]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2000)
    before, after = split_into_chunks(text, text[:5001] + "an insertion" + text[5001:])
    assert len(before) > 400 and len(set(before) - set(after)) <= 3


def test_passage_removal_matches_reference_implementation(spark):
    passages = [
        generate_text(f"passage {i}", num_words, "el")
        for i, num_words in enumerate([8, 25, 55, 200])
    ]
    texts = [
        f"{generate_text(i, i * 3)} {passages[i % 4]} {generate_text(-i - 99, 20)}"
        for i in range(40)
    ]
    seen, expected = set(), []
    for chunks in split_into_chunks(*texts):
        deduped, duplicate_run = "", ""
        for chunk in [*chunks, ""]:
            if chunk in seen:
                duplicate_run += chunk
            else:
                deduped, duplicate_run = (
                    deduped
                    + (duplicate_run if len(duplicate_run.encode()) < 180 else "")
                    + chunk,
                    "",
                )
        expected.append(deduped)
        seen.update(chunks)

    result = remove_repeated_passages(make_corpus(spark, texts), min_bytes=180)
    assert collect_column(result, "text") == expected
    assert collect_column(result, "removed_bytes") == [
        len(text.encode()) - len(deduped.encode())
        for text, deduped in zip(texts, expected)
    ]
    has_repeats = collect_column(result, "has_repeats")
    assert not any(has_repeats[0::4]) and all(has_repeats[2::4] + has_repeats[3::4])


def test_edge_case_rows_drop_only_passages_seen_at_lower_id(odd_docs, no_docs):
    expected = [
        (doc_id, "" if (doc_id, text) == (None, REPEATED) else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        remove_repeated_passages(odd_docs).select("doc_id", "text")
    ) == to_multiset(expected)
    assert remove_repeated_passages(no_docs).isEmpty()
