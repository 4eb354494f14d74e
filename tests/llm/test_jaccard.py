"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    REPEATED,
    make_corpus,
    generate_text,
    read_rows,
    write_table,
)
from vitrine.llm import jaccard, queries, signature_tree
from vitrine.llm.shingles import bucket_signatures, shingle_sets
from vitrine.llm.tree_join import TreeJoin
from vitrine.sources.tables import table_path

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(sets, percent):
    return {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * len(sets[a] | sets[b])
    }


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed, count=120):
    """Generate texts by lightly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(f"{seed} {num_words}", num_words).split()
        for num_words in (2, 9, 33, 66, 70, 130)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng.random(), rng.randrange(4)
            ).split()
        texts.append(words)
    return [rng.choice([" ", "\t\n"]).join(words) for words in texts]


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
class TestInsideATask:
    @pytest.fixture(autouse=True)
    def sets(self, percent):
        texts = [text for text in generate_near_duplicates(percent, 300) if text]
        self.hashed = shingle_sets(pa.array(texts), 4)
        self.expected = brute_force_similar_pairs(
            [reference_shingles(text, 4) for text in texts], percent
        )

    def test_similar_sets_share_a_signature(self, percent):
        set_indices, signatures = bucket_signatures(self.hashed, Fraction(percent, 100))
        signatures_by_set = [
            set(signatures[set_indices == i]) for i in range(len(self.hashed))
        ]
        assert self.expected and all(
            signatures_by_set[a] & signatures_by_set[b] for a, b in self.expected
        )

    @pytest.mark.parametrize("max_bits", [1, 2**16])
    def test_tree_finds_all_pairs_regardless_of_bitmap_saturation(
        self, monkeypatch, percent, max_bits
    ):
        monkeypatch.setattr(signature_tree, "_MAX_BITS", max_bits)
        num_sets = len(self.hashed)
        threshold = Fraction(percent, 100)

        def find_edges(spanning):
            pairs = signature_tree.find_similar_pairs(
                self.hashed, np.arange(num_sets), threshold, spanning
            )
            return [(min(a, b), max(a, b)) for a, b, _ in pairs]

        assert to_multiset(find_edges(False)) == to_multiset(self.expected)
        labels = reference_components(num_sets, self.expected)
        assert reference_components(num_sets, find_edges(True)) == labels
        assert len(find_edges(True)) == num_sets - len(set(labels))


def test_tree_prunes_dissimilar_sets_without_comparing_them(monkeypatch):
    sets = shingle_sets(
        pa.array([REPEATED + generate_text(i, 100) for i in range(200)]), 4
    )
    monkeypatch.setattr(np, "intersect1d", None)
    assert not list(
        signature_tree.find_similar_pairs(sets, np.arange(200), Fraction(4, 5), False)
    )


@pytest.mark.parametrize("block_shingles", [2**18, 200])
def test_components_are_independent_of_block_size(spark, block_shingles):
    texts = (
        generate_near_duplicates(1)
        + [f"{REPEATED} {i}" for i in range(60)]
        + ["\xc9 a", "\xe9 a", "\xc9\x0bA"]
    )
    sets = [reference_shingles(text, 4) for text in texts]
    labels = reference_components(len(sets), brute_force_similar_pairs(sets, 85))

    similarity = jaccard.Similarity(4, 0.85, block_shingles)
    assert to_multiset(
        jaccard.similarity_components(make_corpus(spark, texts), similarity)
    ) == to_multiset(
        (i, len(sets[i]), label, labels.count(label)) for i, label in enumerate(labels)
    )


def test_long_chain_of_overlapping_texts_avoids_joining_distant_blocks(
    spark, monkeypatch
):
    words = generate_text("chain", 1250).split()
    starts = [*range(0, 1200, 3), *range(1, 1200, 60)]
    texts = [" ".join(words[start : start + 32]) for start in starts]
    labels = reference_components(
        len(texts),
        brute_force_similar_pairs([reference_shingles(text, 4) for text in texts], 85),
    )
    assert 1 < len(set(labels)) < len(texts)

    monkeypatch.setattr(TreeJoin, "links", None)
    components = jaccard.similarity_components(
        make_corpus(spark, texts), jaccard.Similarity(4, 0.85, 2048)
    )
    assert to_multiset(components.select("doc_id", "component_id")) == to_multiset(
        enumerate(labels)
    )


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    texts = [*generate_near_duplicates(2, 70), "a b c d e f g h", "a b c d e f g h i"]
    sets = [reference_shingles(text, 5) for text in texts]
    pairs, doc_digests = jaccard.similar_pairs(
        make_corpus(spark, texts), jaccard.Similarity(5, 0.8, 500)
    )
    digest_by_id = dict(doc_digests.collect())

    expected = {
        (
            *sorted((digest_by_id[a], digest_by_id[b])),
            len(sets[a] & sets[b]),
            len(sets[a] | sets[b]),
        )
        for a, b in brute_force_similar_pairs(sets, 80)
        if sets[a] != sets[b]
    }
    assert (4, 5) in {pair[2:] for pair in expected}
    assert to_multiset(
        (*sorted(pair[:2]), *pair[2:]) for pair in pairs.collect()
    ) == to_multiset(expected)


def test_components_match_brute_force_on_stored_documents(spark, medium_dir):
    docs = sorted(read_rows(medium_dir, "documents"), key=lambda doc: doc["doc_id"])
    sets = [reference_shingles(doc["text"], 4) for doc in docs]
    labels = reference_components(len(sets), brute_force_similar_pairs(sets, 85))
    assert to_multiset(
        queries.near_duplicate_components(spark, medium_dir).drop("component_size")
    ) == to_multiset(
        (doc["doc_id"], len(shingles), docs[label]["doc_id"])
        for doc, shingles, label in zip(docs, sets, labels)
    )


def test_components_match_reference_sql(spark, small_dir, tmp_path):
    texts = [doc["text"] for doc in read_rows(small_dir, "documents")]
    texts += [
        *generate_near_duplicates(3),
        None,
        "",
        "",
        " \t",
        "Two words",
        "two\x0bWORDS",
        "\xc9",
        "\xe9",
    ]
    write_table(
        tmp_path, "documents", enumerate(texts), doc_id=pa.int64(), text=pa.string()
    )
    documents = duckdb.read_parquet(table_path(tmp_path, "documents"))
    expected = documents.query("documents", queries.NEAR_DUPLICATE_COMPONENTS_SQL)

    actual = queries.near_duplicate_components(spark, str(tmp_path))
    assert actual.columns == expected.columns and to_multiset(actual) == to_multiset(
        expected.fetchall()
    )


def test_edge_case_rows_are_clustered_by_text_only(odd_docs):
    assert to_multiset(jaccard.similarity_components(odd_docs)) == to_multiset(
        (
            doc_id,
            len(reference_shingles(text, 5)),
            *((4, 3) if text == REPEATED else (doc_id, 1)),
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
