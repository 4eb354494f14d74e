"""Tests for randomised SVD against exact SVD, and for leak detection on injected leaks."""

import math
import random
import re

import numpy as np
import pytest

from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpora import (
    LONG,
    EDGE_CASE_ROWS,
    REPEATED,
    collect_column,
    make_corpus,
    generate_text,
    read_rows,
)
from vitrine.llm import latent, queries
from vitrine.llm.decontamination import (
    Settings,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
)
from vitrine.storage import create_small_dataframe

BENCHMARK_SCHEMA = "item_id long, text string"


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(200):
        left, right = (rng.choices("abcd", k=rng.randrange(90)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for a in left:
            prev_row, row = row, [0]
            for j, b in enumerate(right):
                row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
        assert common_subsequence_length(left, right) == row[-1]


def test_distributed_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    idf = rng.uniform(1, 3, 60)
    passage_terms = [
        (i % 3 * 20 + rng.choice(20, 12, replace=False)).tolist() for i in range(90)
    ]
    matrix = np.array([np.isin(np.arange(60), terms) * idf for terms in passage_terms])
    _, exact_values, exact_vectors = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )

    rows = [([term << 44 for term in terms],) for terms in passage_terms]
    passages = create_small_dataframe(spark, rows, "words array<long>").repartition(3)
    singular_values, basis = latent.right_singular_vectors(
        passages, np.arange(60), idf, 3, seed=0, passes=3
    )
    np.testing.assert_allclose(singular_values, exact_values[:3], rtol=1e-3)
    np.testing.assert_allclose(
        basis @ basis.T, exact_vectors[:3].T @ exact_vectors[:3], atol=1e-2
    )


@pytest.mark.parametrize(
    "settings", [Settings(), Settings(rank=64, passages_per_index=200)]
)
def test_detects_verbatim_and_reworded_items_without_false_positives(spark, settings):
    rng = random.Random(1)
    items = [
        generate_text(f"item {i}", rng.choice([8, 15, 30, 60, 150]), "el")
        for i in range(250)
    ]

    def reword(item):
        return " ".join(
            "other" if i % 6 == 5 else word for i, word in enumerate(item.split())
        )

    leaked_ids = [i for i, item in enumerate(items) if i < 100 or len(item.split()) > 8]
    injected_items = [
        items[i] if i < 100 else reword(items[i]).upper() for i in leaked_ids
    ]
    texts = [
        f"{generate_text(i, i % 50)} {item} {generate_text(-i, i % 7)}"
        for i, item in enumerate(injected_items)
    ]
    texts += [generate_text(f"clean {i}", 300, "el") for i in range(100)]
    texts += [" ".join(reversed(item.split())) for item in items[:20]]

    benchmark = create_small_dataframe(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    detected_ids = collect_column(
        find_leaks(make_corpus(spark, texts), benchmark, settings), "item_ids"
    )
    assert detected_ids == [[i] for i in leaked_ids] + [[]] * 120


def test_index_has_high_paraphrase_recall_against_exhaustive_search(spark):
    rng = random.Random(2)
    items = [generate_text(f"item {i}", rng.randint(20, 60), "el") for i in range(150)]

    def paraphrase(words):
        edit_rate = rng.uniform(0.1, 0.4)
        edits = (
            rng.choices([word, "", "other"], [2 - 2 * edit_rate, edit_rate, edit_rate])
            for word in words
        )
        return " ".join(edit[0] for edit in edits)

    texts = [
        f"{generate_text(i, i % 40)} {paraphrase(item.split())}"
        for i, item in enumerate(items)
    ]
    docs = make_corpus(spark, texts)
    benchmark = create_small_dataframe(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    indexed_ids, exhaustive_ids = (
        {
            row.doc_id
            for row in find_leaks(docs, benchmark, settings).collect()
            if row.contaminated
        }
        for settings in (Settings(), Settings(min_cosine=-math.inf))
    )
    assert len(exhaustive_ids) > 120 and indexed_ids <= exhaustive_ids
    assert len(indexed_ids) >= 0.9 * len(exhaustive_ids)


def test_single_scan_avoids_shuffle_and_matches_multi_scan(spark, odd_docs):
    items = [
        LONG[-200:],
        REPEATED[:150],
        REPEATED[-150:],
        *(generate_text(i, 30, "el") for i in range(6)),
    ]
    benchmark = create_small_dataframe(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    single_scan, multi_scan = (
        Settings(passages_per_index=5, indexes_per_scan=count) for count in (2, 1)
    )
    clean_docs = drop_contaminated(odd_docs, benchmark, single_scan)

    assert "Exchange" not in get_executed_plan(clean_docs)
    assert to_multiset(clean_docs) == to_multiset(
        row for row in odd_docs.collect() if row.text not in (LONG, REPEATED)
    )
    assert to_multiset(
        drop_contaminated(odd_docs, benchmark, multi_scan)
    ) == to_multiset(clean_docs)
    single_scan_leaks = to_multiset(find_leaks(odd_docs, benchmark, single_scan))
    assert to_multiset(find_leaks(odd_docs, benchmark, multi_scan)) == single_scan_leaks


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    words = generate_text("question", 30).split()
    swapped = " ".join(words[15:] + words[:15])
    benchmark = create_small_dataframe(
        spark, [(7, " ".join(words), "Forty two")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    leaks = find_leaks(
        make_corpus(spark, [f"{swapped}: forty-two", f"{swapped}: two forty"]),
        benchmark,
    )
    assert to_multiset(leaks.drop("cosine")) == to_multiset(
        [(0, True, [7], 0.5, True), (1, False, [], 0.0, False)]
    )


def test_long_answer_requires_full_match_and_does_not_widen_match_window(spark):
    words = generate_text("question", 30).split()
    answer = generate_text("answer", 5000)
    first_half = " ".join(words[:15])
    second_half = " ".join(words[15:])
    benchmark = create_small_dataframe(
        spark,
        [(7, f"{first_half} {second_half}", answer)],
        f"{BENCHMARK_SCHEMA}, answer string",
    )
    suffixes = [answer, answer[:-20], f"{generate_text('between', 3000)} {second_half}"]
    leaks = find_leaks(
        make_corpus(spark, [f"{first_half} {suffix}" for suffix in suffixes]), benchmark
    )
    assert collect_column(leaks, "contaminated") == [True, False, False]


def test_detects_excerpt_of_long_single_sentence_item(spark):
    words = generate_text("essay", 20_000).replace(".", "").split()
    docs = make_corpus(spark, [" ".join(words[12_345:12_500]), REPEATED])
    leaks = find_leaks(
        docs, create_small_dataframe(spark, [(7, " ".join(words))], BENCHMARK_SCHEMA)
    )
    assert collect_column(leaks, "item_ids") == [[7], []]


def test_detects_all_verbatim_leaks_in_stored_documents(spark, data_root):
    def normalize(text):
        return " " + " ".join(re.findall(r"\w+", text.lower())) + " "

    data_dir = str(data_root / "sf0.1")
    items = [normalize(item["text"]) for item in read_rows(data_dir, "benchmark")]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_rows(data_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    detected_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir).collect()
        if row[1]
    }
    assert (
        verbatim_ids
        and verbatim_ids <= detected_ids
        and len(detected_ids) <= 1.02 * len(verbatim_ids)
    )


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "Ka."),
        (4, LONG[-200:]),
        *[(5, REPEATED[:150])] * 2,
    ]
    leaks = find_leaks(odd_docs, create_small_dataframe(spark, items, BENCHMARK_SCHEMA))
    assert to_multiset(leaks.select("doc_id", "item_ids")) == to_multiset(
        (doc_id, {LONG: [4], REPEATED: [5]}.get(text, []))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert not any(
        row[1]
        for row in find_leaks(
            odd_docs, create_small_dataframe(spark, [], BENCHMARK_SCHEMA)
        ).collect()
    )
