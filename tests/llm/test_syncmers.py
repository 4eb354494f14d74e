"""Test syncmer fingerprints against their definition."""

import hashlib

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpora import LONG, EDGE_CASE_ROWS, REPEATED, make_corpus, generate_text
from vitrine.llm import syncmers
from vitrine.storage import create_small_dataframe


@pytest.mark.parametrize("k, s", [(32, 5), (13, 3), (3, 2)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    texts = [
        generate_text(1, 60, "el"),
        "a" * 50,
        "ab" * 40,
        *(generate_text(2, 20)[:n] for n in range(70)),
    ]
    encoded = [text.encode() for text in texts]
    smers = {
        (data[offset : offset + s],) for data in encoded for offset in range(len(data))
    }
    hash_rows = (
        create_small_dataframe(spark, smers, "smer binary")
        .select("smer", F.hash("smer"))
        .collect()
    )
    hash_by_smer = {bytes(smer): smer_hash for smer, smer_hash in hash_rows}

    expected = []
    for doc_id, data in enumerate(encoded):
        for offset in range(len(data) - k + 1):
            hashes = [
                hash_by_smer[data[start : start + s]]
                for start in range(offset, offset + k - s + 1)
            ]
            if min(hashes) in (hashes[0], hashes[-1]):
                digest = xxhash.xxh64_digest(data[offset : offset + k], seed=42)
                expected.append((doc_id, offset, int.from_bytes(digest, signed=True)))
    assert to_multiset(
        syncmers.find_anchors(make_corpus(spark, texts), k, s)
    ) == to_multiset(expected)


def compare_fingerprints(spark, left, right):
    fingerprints_df = syncmers.fingerprint_documents(make_corpus(spark, [left, right]))
    a, b = (F.max(F.when(F.col("doc_id") == n, F.col("anchors"))) for n in (0, 1))
    pair_df = fingerprints_df.agg(a.alias("a"), b.alias("b"))
    matches = syncmers.matching_positions(pair_df.a, pair_df.b)
    return pair_df.select(
        syncmers.anchor_similarity(pair_df.a, pair_df.b), matches
    ).first()


def test_shifted_passage_matches_at_constant_offset(spark):
    passage = generate_text("passage", 100)
    prefix = generate_text("opening", 33)
    similarity, matches = compare_fingerprints(
        spark, passage + generate_text(1, 100), prefix + passage
    )

    assert 0.3 < similarity < 0.55 and len(matches) > 30
    assert {match.right - match.left for match in matches} == {len(prefix)}


@pytest.mark.parametrize(
    "left, right, expected",
    [(None, "", 1), ("a", "a", 1), ("a", "b", 0), ("", REPEATED, 0)],
)
def test_similarity_of_empty_and_short_texts(spark, left, right, expected):
    assert compare_fingerprints(spark, left, right)[0] == expected


def test_edge_case_fingerprints_match_iff_texts_match(odd_docs, no_docs):
    fingerprints_df = syncmers.fingerprint_documents(odd_docs)
    rows = fingerprints_df.collect()

    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (i, len(text or "")) for i, text, *_ in EDGE_CASE_ROWS
    )
    texts = {text or "" for _, text, *_ in EDGE_CASE_ROWS}
    assert len({(row.sha256, row.fingerprint) for row in rows}) == len(texts)
    assert len({row.fingerprint for row in rows}) == len(texts)
    assert all(bool(row.anchors) == bool(row.n_chars) for row in rows)
    (long_doc,) = (row for row in rows if row.doc_id == 5)
    assert long_doc.anchors[-1].position >= len(LONG) - 2 * syncmers.KMER_LENGTH
    assert "Python" not in get_executed_plan(
        fingerprints_df
    ) and "Arrow" not in get_executed_plan(fingerprints_df)
    assert syncmers.fingerprint_documents(no_docs).isEmpty()


@pytest.mark.parametrize("unique_by", [(), ["line"], ["line", "doc_id"]])
def test_edge_case_rows_preserve_keys_and_anchors_regardless_of_unique_by(
    spark, unique_by
):
    rows = [
        (line or None, doc_id, text)
        for line, (doc_id, text, *_) in enumerate(EDGE_CASE_ROWS)
    ]
    docs = create_small_dataframe(
        spark, rows, "line long, doc_id long, text string"
    ).coalesce(2)
    all_anchors = syncmers.find_anchors(
        docs.withColumn("doc_id", F.col("line"))
    ).collect()

    expected = []
    for line, doc_id, text in rows:
        data = (text or "").encode()
        fallback_anchors = [(0, xxhash.xxh64_intdigest(data, seed=42))] if data else []
        row_anchors = (
            sorted(anchor[1:] for anchor in all_anchors if anchor.doc_id == line)
            or fallback_anchors
        )
        anchors = [(offset, digest % 2**32) for offset, digest in row_anchors]
        expected.append(
            (line, doc_id, len(text or ""), hashlib.sha256(data).hexdigest(), anchors)
        )

    fingerprints_df = syncmers.fingerprint_documents(
        docs, ["line", "doc_id"], unique_by=unique_by
    )
    assert to_multiset(fingerprints_df.drop("fingerprint")) == to_multiset(expected)
