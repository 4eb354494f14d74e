"""Test water-filling against a reference implementation and the sampled mix against its targets."""

from collections import Counter, defaultdict

import pytest

from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, read_rows
from vitrine.llm import mixing, queries
from vitrine.storage import create_small_dataframe

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def water_fill(sizes, weights, total, max_epochs):
    targets = {}
    while uncapped := [name for name in sizes if name not in targets]:
        level = (total - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = [
            name
            for name in uncapped
            if level * weights[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            return targets | {name: level * weights[name] for name in uncapped}
        targets |= {name: max_epochs * sizes[name] for name in over_cap}
    return targets


def check_standard_mix(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + index % 3 for index, name in enumerate(names)}
    targets = water_fill(sizes, weights, sizes.total(), 3)

    by_source = defaultdict(list)
    for row in plan.collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    for name, source_rows in by_source.items():
        target_error = abs(sum(row.taken for row in source_rows) - targets[name])
        assert target_error <= max(row.size for row in source_rows) + 1e-6
        epochs = targets[name] / max(sizes[name], 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[name],
                pytest.approx(targets[name]),
            )
            assert (
                abs(row.repetitions - epochs) < 1
                and row.taken == row.repetitions * row.size
            )


def test_source_mix_meets_targets_on_stored_documents(spark, medium_dir):
    docs = read_rows(medium_dir, "documents")
    plan = queries.source_mix(spark, medium_dir)
    check_standard_mix(
        plan, [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs]
    )
    assert "Python" not in get_executed_plan(plan)


def test_caps_cascade_and_sampling_depends_on_seed_not_partitioning(spark):
    counts = {"a": 400, "B": 2, "\uff5e": 55, "\U0001f600": 40, "": 9, None: 64}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [(n, "word\xa0s " * (5 + n % 3), name) for n, name in enumerate(sources)]
    docs = create_small_dataframe(spark, rows, SOURCE_DOCS_SCHEMA)

    plan = mixing.plan_mix(docs, queries.STANDARD_MIX)
    check_standard_mix(plan, rows)
    assert to_multiset(
        mixing.plan_mix(docs.repartition(7), queries.STANDARD_MIX)
    ) == to_multiset(plan)
    reseeded_config = mixing.MixConfig(queries.STANDARD_MIX.weigh, seed=1)
    assert to_multiset(mixing.plan_mix(docs, reseeded_config)) != to_multiset(plan)


def test_short_documents_fill_remaining_budget(spark):
    lengths = [1000] * 3 + [10] * 200
    rows = [(n, "word " * word_count, "only") for n, word_count in enumerate(lengths)]
    docs = create_small_dataframe(spark, rows, SOURCE_DOCS_SCHEMA)
    for seed in range(3):
        config = mixing.MixConfig(
            mixing.named_weights({"only": 1}), budget=0.19, seed=seed
        )
        assert sum(row.taken for row in mixing.plan_mix(docs, config).collect()) == 950


@pytest.mark.parametrize("budget, taken", [(0.4, 0), (0.6, 10), (1.6, 20)])
def test_overshooting_document_is_sampled_if_it_reduces_target_error(
    spark, budget, taken
):
    docs = create_small_dataframe(
        spark, [(1, "word " * 10, "only")], SOURCE_DOCS_SCHEMA
    )
    config = mixing.MixConfig(mixing.named_weights({"only": 1}), budget)
    assert mixing.plan_mix(docs, config).first().taken == taken


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = create_small_dataframe(
        spark,
        [(1, "a b", "x"), (2, "c", None), (3, "d", "unnamed")],
        SOURCE_DOCS_SCHEMA,
    )
    config = mixing.MixConfig(
        mixing.named_weights({"x": 1, None: 2.5}), budget=100, max_epochs=2
    )
    mixed_df = mixing.mix_sources(docs, config)
    assert to_multiset(mixed_df.select("doc_id", "repetition")) == to_multiset(
        [(1, 1), (1, 2), (2, 1), (2, 2)]
    )

    with pytest.raises(ValueError):
        mixing.plan_mix(docs, mixing.MixConfig(mixing.named_weights({"x": -1})))


def test_mix_matches_plan_for_edge_case_rows(odd_docs):
    plan = mixing.plan_mix(odd_docs, queries.STANDARD_MIX)
    check_standard_mix(
        plan, [(doc_id, text, source) for doc_id, text, _, source, _ in EDGE_CASE_ROWS]
    )

    mixed_df = mixing.mix_sources(odd_docs, queries.STANDARD_MIX)
    assert mixed_df.columns == [*odd_docs.columns, "repetition"]
    assert to_multiset(mixed_df.select("doc_id", "source")) == to_multiset(
        (row.doc_id, row.source)
        for row in plan.collect()
        for _ in range(row.repetitions)
    )
