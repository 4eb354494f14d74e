"""Compare distributed operators with brute-force results, using low thresholds to cover all paths."""

import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, index_by_key, get_executed_plan
from vitrine.operators.bloom import apply_bloom_filter
from vitrine.operators.components import connected_components
from vitrine.operators.keyed import get_top_row_per_key, upsert
from vitrine.operators.neighbours import nearest_neighbours
from vitrine.operators.ordering import add_sorted_positions
from vitrine.operators.partitioning import broadcast_or_salted_join, salted_join, spread
from vitrine.operators.running import LEVELS, forward_fill
from vitrine.operators.substring import join_best_match, find_terms, substring_join
from vitrine.operators.value_sets import collect_distinct_values, merge_value_sets
from vitrine.storage import materialize


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.mark.parametrize("levels", [(), (2, 3), LEVELS])
@pytest.mark.parametrize("within", [[], ["sheet"]])
def test_forward_fill_propagates_across_empty_blocks(spark, draw, levels, within):
    ids = sorted(
        {*draw.sample(range(-400, 400), 500), -(2**63), 2**63 - 1, 2**20, 2**45}
    )
    rows = [
        (i, draw.choice([0, 0, 1]), draw.choice([None] * 40 + ["", "NA", str(i)]))
        for i in ids
    ]
    state, expected = {}, []
    for row_id, sheet, key in rows:
        group = sheet if within else None
        last_non_null, position = state.get(group, ((None, None), 0))
        state[group] = (last_non_null if key is None else (key, row_id), position + 1)
        expected.append((row_id, *state[group][0], position + 1))

    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, sheet int, key string")
    filled_df = forward_fill(df, "key", "id", within, levels)
    assert to_multiset(
        filled_df.select("id", "key", "filled_from", "position")
    ) == to_multiset(expected)


def test_sorted_positions_are_consecutive_across_files(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxRecordsPerFile", "17")
    keys = ["1", "1\uff5e", *(f"{number}\U0001f600" for number in range(300))]

    sorted_df = materialize(
        spark.createDataFrame(zip(keys), "key string").orderBy(F.desc("key"))
    )
    numbered_df = add_sorted_positions(sorted_df, [F.desc("key")])
    assert len(numbered_df.inputFiles()) > 8
    assert to_multiset(numbered_df.select("position", "key")) == to_multiset(
        enumerate(sorted(keys, reverse=True), 1)
    )


@pytest.mark.parametrize("size", [None, "count"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_skewed_key(
    spark, configure, how, size
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3000).selectExpr(
        "IF(id < 1500, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 40 AS key", "id AS fact")
    if size:
        lookup_df = skewed_df.filter("key < 40").groupBy("key").count()

    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], how, rows_per_salt=50, size=size
    )
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))
    key_partitions = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) > 4


@pytest.mark.parametrize("length, is_broadcast", [(10, True), (2**20, False)])
def test_lookup_table_is_broadcast_only_when_small(
    spark, configure, length, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(20).selectExpr(
        "id", f"repeat('x', int(id) + {length}) AS fact"
    )
    joined_df = broadcast_or_salted_join(
        spark.range(30), lookup_df, ["id"], "left"
    ).select("id", F.length("fact"))

    assert to_multiset(joined_df) == to_multiset(
        (n, length + n if n < 20 else None) for n in range(30)
    )
    assert ("BroadcastHashJoin [id" in get_executed_plan(joined_df)) == is_broadcast


def test_spread_repartitions_only_small_inputs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    small_df = spark.range(0, 10_000, 1, 1)
    large_df = spark.range(10**13)

    assert (
        spread(small_df, "id").select(F.spark_partition_id()).distinct().count()
        == parallelism
    )
    assert spread(large_df, "id") is large_df


@pytest.mark.parametrize(
    "count, max_words", [(50, 2**20), (200_000, 2**20), (5_000, 512)]
)
def test_bloom_filter_bounds_false_positive_rate_across_key_counts(
    spark, count, max_words
):
    df = spark.range(-20_000, 50)
    keys_df = spark.range(count)
    candidates = index_by_key(
        apply_bloom_filter(df, keys_df, "id", count, max_words), "id"
    )
    assert set(candidates) >= set(range(50)) and len(candidates) <= 50 + 0.03 * 20_000


@pytest.mark.parametrize("max_group_rows", [1000, 100])
def test_distinct_values_match_with_and_without_skew_handling(
    spark, draw, max_group_rows
):
    def generate_cells():
        values = [
            draw.choice([None, "", "a", str(draw.randrange(30))]) for _ in range(4)
        ]
        return draw.choice([values] * 8 + [values[:1], [], None])

    rows = [
        (draw.choice([None, "lot", "lot", str(n % 50)]), generate_cells())
        for n in range(900)
    ]
    expected = defaultdict(lambda: [set(), set(), set(), 0])
    for key, values in rows:
        expected[key][3] += 1
        for value_set, value in zip(expected[key][:3], values or []):
            value_set.update({value} - {None})

    df = spark.createDataFrame(rows, "key string, cells array<string>")
    sets_df = collect_distinct_values(df, ["key"], df.cells, 3, max_group_rows)
    for result_df, copies in (
        (sets_df, 1),
        (merge_value_sets(sets_df.union(sets_df), ["key"]), 2),
    ):
        assert to_multiset(
            (key, *map(sorted, sets), n) for key, sets, n in result_df.collect()
        ) == to_multiset(
            (key, *map(sorted, sets), n * copies)
            for key, (*sets, n) in expected.items()
        )


def test_get_top_row_per_key_returns_entire_row(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 1, "x")]
    top_df = get_top_row_per_key(
        spark.createDataFrame(rows, ["k", "at", "v"]), ["k"], F.col("at")
    )
    assert to_multiset(top_df) == to_multiset([("a", 2, None), (None, 1, "x")])


def test_upsert_replaces_entire_rows(spark):
    target_df = spark.createDataFrame(
        [("a", "old"), ("b", "old")], "k string, v string"
    )
    updates_df = spark.createDataFrame(
        [("b", None), ("c", "new")], "k string, v string"
    )
    assert to_multiset(upsert(target_df, updates_df, "k")) == to_multiset(
        [("a", "old", "kept"), ("b", None, "replaced"), ("c", "new", "inserted")]
    )


def test_small_upsert_uses_broadcast_anti_join_to_avoid_shuffle(spark):
    target_df = spark.range(10**12).selectExpr("id", "string(id) AS text")
    result_df = upsert(
        target_df, spark.range(5).selectExpr("id", "'new' AS text"), "id"
    )
    assert re.search(r"BroadcastHashJoin .* LeftAnti", get_executed_plan(result_df))


class TestSubstrings:
    @pytest.fixture(autouse=True)
    def tables(self, spark, draw):
        def make_text(length):
            return "".join(draw.choices("aab \U0001f600\ufeff", k=length))

        texts = [
            None,
            "",
            "a",
            "ab",
            "ab",
            *(make_text(draw.randrange(60)) for _ in range(40)),
        ]
        terms = [
            None,
            "",
            "a",
            "a",
            "%",
            ".",
            *(make_text(draw.randrange(2, 7)) for _ in range(30)),
        ]
        terms += [
            text[draw.randrange(9) :][: draw.randrange(8, 60)] for text in texts[5:25]
        ]
        self.texts = spark.createDataFrame(
            list(enumerate(texts)), "id int, text string"
        )
        self.terms = spark.createDataFrame(
            list(enumerate(terms)), "term_id int, term string"
        )
        self.matches = [
            (text_id, text, term_id, term)
            for text_id, text in enumerate(texts)
            for term_id, term in enumerate(terms)
            if None not in (text, term) and term in text
        ]

    @pytest.mark.parametrize("max_inline", [1000, 0])
    def test_join(self, max_inline):
        joined_df = substring_join(self.texts, "text", self.terms, "term", max_inline)
        assert to_multiset(
            joined_df.select("id", "text", "term_id", "term")
        ) == to_multiset(self.matches)
        assert "NestedLoop" not in get_executed_plan(
            joined_df
        ) and "Cartesian" not in get_executed_plan(joined_df)

    def test_small_dictionary_avoids_shuffle(self):
        assert "Exchange" not in get_executed_plan(
            substring_join(self.texts, "text", self.terms, "term")
        )

    @pytest.mark.parametrize("max_inline", [1000, 0])
    def test_best_match(self, max_inline):
        terms_df = self.terms.filter("term <> ''")
        best_df = join_best_match(
            self.texts, "text", terms_df, "term", F.col("term_id"), max_inline
        )
        expected = dict.fromkeys(range(self.texts.count()))
        expected |= {
            text_id: term_id for text_id, _, term_id, term in self.matches if term
        }
        assert to_multiset(best_df.select("id", "term_id")) == to_multiset(
            expected.items()
        )

    @pytest.mark.parametrize("max_heads", [1000, 40, 0])
    def test_first_match_position_is_measured_in_code_points(self, max_heads):
        matches_df = find_terms(self.texts, "id", "text", self.terms, "term", max_heads)
        assert to_multiset(matches_df) == to_multiset(
            (text_id, term_id, term, text.index(term) + 1)
            for text_id, text, term_id, term in self.matches
        )

    def test_finds_long_term_at_end_of_long_text(self, spark):
        term = "needle" * 1000
        texts_df = spark.createDataFrame(
            [(1, "\xe9" * 300_000 + term)], "id int, text string"
        )
        terms_df = spark.createDataFrame([(term,)], "term string")
        assert to_multiset(
            find_terms(texts_df, "id", "text", terms_df, "term")
        ) == to_multiset([(1, term, 300_001)])
        assert substring_join(texts_df, "text", terms_df, "term").count() == 1


@pytest.mark.parametrize("edges_per_task", [10_000, 100])
def test_connected_components_of_chain_star_ring_and_pair(spark, draw, edges_per_task):
    nodes = [f"n{number}" for number in draw.sample(range(10_000), 700)]
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:697]
    pair = nodes[697:699]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(ring + ring),
    ]
    edges += [tuple(pair), tuple(reversed(pair)), (nodes[-1], nodes[-1])]

    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), edges_per_task
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert to_multiset(members for _, members in groups) == to_multiset(
        map(sorted, [chain, star, ring, pair])
    )
    assert all(component in members for component, members in groups)


@pytest.mark.parametrize("size, vectors_per_block", [(700, 1000), (700, 30), (4, 1)])
def test_nearest_neighbours_are_exact(spark, size, vectors_per_block):
    vectors = np.random.default_rng(3).normal(size=(size, 6))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(size)

    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, v array<double>"
    )
    actual = index_by_key(nearest_neighbours(df, "id", "v", 0, vectors_per_block), "id")
    assert [actual[i].nearest for i in range(size)] == list(similarities.argmax(axis=1))
    assert [actual[i].similarity for i in range(size)] == pytest.approx(
        similarities.max(axis=1)
    )


def test_single_vector_has_no_neighbour(spark):
    df = spark.createDataFrame([("a", [1.0])], "id string, v array<double>")
    assert to_multiset(nearest_neighbours(df, "id", "v")) == to_multiset(
        [("a", [1.0], None, None)]
    )
