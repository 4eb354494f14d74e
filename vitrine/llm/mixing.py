"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

The word budget is allocated in proportion to the weights. A source whose allocation would exceed
``max_epochs`` epochs is capped, and the excess is redistributed to the others by weight until no
source exceeds its cap. Every document is then included once per full epoch of its source. For the
remaining fractional epoch, documents are sampled in seeded hash order until one does not fit.
Shorter documents later in that order fill the gap, so a source misses its target by at most half a
document, and usually by a few words.

A null source is treated as a separate source. Null and empty texts count as zero words, and a
source with no words is allocated none. Rows with the same id and text are sampled as one document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ordering import add_sorted_positions
from vitrine.operators.partitioning import broadcast_or_salted_join
from vitrine.operators.running import with_running_aggregates
from vitrine.storage import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Split the running sum over a source's 64-bit sampling hashes into 65,536 blocks, and those into 256.
_DRAW_LEVELS = (48, 8)

# Maximum extra documents per source to try for the remaining gap, which is less than one document.
_MAX_FILLER_CANDIDATES = 256


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    map_args = [
        part for item in weights.items() if item[0] is not None for part in item
    ]

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(*map(F.lit, map_args)).cast("map<string, double>")
        weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
            weight_map[F.col("source")]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(default)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = [F.asc_nulls_last("source")]
        ranked = add_sorted_positions(materialize(sources.orderBy(*order)), order)
        index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[index]
        ).drop("position")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``budget`` is the output size as a multiple of the corpus word count."""

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan for each input row.

    The columns are ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``,
    ``taken`` (words sampled, including repeats), ``repetitions`` and ``source``.
    """
    sizes = _compute_document_sizes(docs, config)
    planned = broadcast_or_salted_join(
        sizes, _build_source_plans(sizes, config), ["source_key"]
    )
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * _repetition_count()).alias("taken"),
        _repetition_count().alias("repetitions"),
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy, numbered from 1 in ``repetition``.

    An existing ``repetition`` column in ``docs`` is overwritten.
    """
    plans = _build_source_plans(_compute_document_sizes(docs, config), config)
    keyed_docs = docs.select(F.struct("*").alias("doc"), *_sampling_columns(config))
    sampled = broadcast_or_salted_join(keyed_docs, plans, ["source_key"]).filter(
        _repetition_count() > 0
    )
    repeated = sampled.select(
        "doc", F.explode(F.sequence(F.lit(1), _repetition_count())).alias("number")
    )
    numbered_doc = F.col("doc").withField("repetition", F.col("number"))
    return repeated.select(numbered_doc.alias("doc")).select("doc.*")


def _sampling_columns(config: MixConfig) -> list[Column]:
    source = F.col("source").cast("string")
    return [
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw"),
    ]


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )
    source = F.col("source").cast("string")
    return materialize(
        docs.select(
            "doc_id", source, word_count.alias("size"), *_sampling_columns(config)
        )
    )


def _repetition_count() -> Column:
    is_sampled = (F.col("draw") <= F.col("last_draw")) | F.array_contains(
        "fillers", F.col("draw")
    )
    return F.col("epochs") + F.when(is_sampled, 1).otherwise(0)


def _build_source_plans(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and fractional-epoch sample.

    The sample consists of all sampling hashes up to ``last_draw``, plus those in ``fillers``.
    """
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _allocate_targets(materialize(config.weigh(sources)), config)
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    plans = targets.select(
        "source_key", "source_size", "target", epochs.alias("epochs")
    )

    cumulative_sizes = _with_cumulative_sizes(sizes)
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = (
        broadcast_or_salted_join(cumulative_sizes, plans, ["source_key"])
        .filter(F.col("drawn") <= remaining_words)
        .groupBy("source_key")
        .agg(
            *(F.max(name).alias(f"last_{name}") for name in ("draw", "drawn", "place"))
        )
    )
    plans_with_cutoffs = materialize(plans.join(cutoffs, "source_key", "left"))
    candidates = (
        broadcast_or_salted_join(cumulative_sizes, plans_with_cutoffs, ["source_key"])
        .filter(
            (F.col("place") - F.zeroifnull("last_place")).between(
                1, _MAX_FILLER_CANDIDATES
            )
        )
        .groupBy("source_key")
        .agg(F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("trials"))
    )
    fillers = _select_fillers(
        F.col("trials"), remaining_words - F.zeroifnull("last_drawn")
    ).alias("fillers")
    plans_with_candidates = plans_with_cutoffs.join(candidates, "source_key", "left")
    return materialize(
        plans_with_candidates.select(*plans.columns, "last_draw", fillers)
    )


def _with_cumulative_sizes(sizes: DataFrame) -> DataFrame:
    """Compute each non-empty document's rank (``place``) and running size (``drawn``) by source."""
    sizes_by_hash = (
        sizes.filter("size > 0")
        .groupBy("source_key", "draw")
        .agg(F.sum("size").alias("size"))
    )
    running_totals = with_running_aggregates(
        sizes_by_hash.withColumns({"drawn": F.col("size"), "place": F.lit(1)}),
        {"drawn": F.sum, "place": F.sum},
        "draw",
        ["source_key"],
        _DRAW_LEVELS,
        max_unsplit_bytes=0,
    )
    return materialize(running_totals)


def _select_fillers(candidates: Column, gap: Column) -> Column:
    """Greedily select sampling hashes to get closest to ``gap`` words; the last may overshoot."""

    def make_selection(remaining: Column, hashes: Column) -> Column:
        return F.struct(remaining.alias("left"), hashes.alias("draws"))

    def make_accumulator(within_budget: Column, closest: Column) -> Column:
        return F.struct(within_budget.alias("fitting"), closest.alias("closest"))

    def try_candidate(acc: Column, candidate: Column) -> Column:
        within_budget = acc["fitting"]
        closest = acc["closest"]
        remaining = within_budget["left"] - candidate["size"]
        extended = make_selection(
            remaining, F.array_append(within_budget["draws"], candidate["draw"])
        )
        return make_accumulator(
            F.when(remaining >= 0, extended).otherwise(within_budget),
            F.when(F.abs(remaining) < F.abs(closest["left"]), extended).otherwise(
                closest
            ),
        )

    initial = make_selection(gap, F.array().cast("array<long>"))
    return F.aggregate(candidates, make_accumulator(initial, initial), try_candidate)[
        "closest"
    ]["draws"]


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target``, raising words per unit weight until no more sources are capped."""
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, num_capped, capped_words, uncapped_weight, min_weight = (
            sources.agg(
                F.sum("source_size"),
                F.count_if(is_capped),
                F.zeroifnull(F.sum(F.when(is_capped, cap))),
                F.sum(F.when(~is_capped, weight)),
                F.zeroifnull(F.min(weight)),
            ).first()
        )
        if min_weight < 0:
            raise ValueError("Source weights must not be negative.")
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = (
            config.budget * total_words - capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped
