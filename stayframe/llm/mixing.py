"""Mix sources to target weights, producing shards that each approximate a random sample of the whole mix.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split
into blocks of equal word count. This determines its exact block quota. A binary tree then splits the
quotas across shards: each node assigns a multivariate hypergeometric sample of its blocks to its left
child and the remainder to its right child. Shards get the same distribution of counts as a global shuffle
of all blocks, without running that shuffle. Each shard takes a contiguous range of every source's
permuted blocks and shuffles its documents locally.

Only DataFrame expressions are used. Randomness comes from seeded hashes, so reruns and retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stayframe.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE_TOKEN_PATTERN,
    doc_key_columns,
    join_decisions,
)
from stayframe.operators.ordering import with_running_columns
from stayframe.session import shuffle_partitions
from stayframe.workspace import materialize_as_table

# Capped because the sources table is broadcast and each tree node holds a count per source.
MAX_SOURCES = 200_000

# Multiplying by a prime larger than any quota, modulo the quota, permutes the block numbers.
_PRIME = 10**18 + 3
_LEVELS_PER_STAGE = 6
# Sampling is truncated to this many standard deviations from the mean; the tails are negligible at double precision.
_MAX_STD_DEVIATIONS = 9


class MixPlan(NamedTuple):
    """The sampling and sharding plan for a mix. Contains no document text.

    documents: `doc_id`, `digest`, `source_no` and `size` in words.
    sources: `source`, `source_no`, `source_size`, `weight` and `target` in words.
    placements: one row per sampled copy: `doc_id`, `digest`, `size`, `words` used, `shard`, and the sort key `rank`.
    """

    documents: DataFrame
    sources: DataFrame
    placements: DataFrame
    n_shards: int


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    whole_documents: bool = True,
    block_words: int = 4_096,
    shard_words: int = 4_000_000,
    seed: int = 0,
) -> MixPlan:
    """Plan how many times each document (`doc_id`, `text`, `source`) is sampled and which shards it goes to.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order, nulls last. `budget` times the total word count is split
    across sources by weight. Each source is capped at `max_epochs` times its own word count, and any excess
    is redistributed among the others.

    With `whole_documents`, each source ends up within half a document of its target. Otherwise its last
    document is truncated to meet the target exactly. Null sources and null ids are treated as regular values.
    Null, empty and blank texts have size 0 and are never sampled. Rows are deduplicated by id and text,
    keeping the source that sorts first. Other columns are ignored, and empty input produces an empty mix.
    """
    word_count = zeroifnull(regexp_count("text", lit(WHITESPACE_TOKEN_PATTERN))).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        *doc_key_columns(), col("source").cast("string"), word_count.alias("size")
    )
    unique_docs = materialize_as_table(
        doc_sizes.groupBy(*DOC_KEY_COLUMNS, "size").agg(F.min("source").alias("source"))
    )
    source_sizes = materialize_as_table(
        unique_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if (n_sources := source_sizes.count()) > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES} sources, not {n_sources}. Group them first."
        )

    target_words = F.round("target").cast("bigint")
    quota_cols = {"wanted": target_words, "quota": ceil(target_words / block_words)}
    sources = materialize_as_table(
        _compute_source_targets(source_sizes, weights, budget, max_epochs).withColumns(
            quota_cols
        )
    )
    source_lookup = broadcast(sources.select(col("source").alias("name"), "source_no"))
    documents = unique_docs.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    ).select(*DOC_KEY_COLUMNS, "source_no", "size")

    n_blocks = sources.agg(zeroifnull(F.sum("quota"))).first()[0]
    n_shards = max(1, math.ceil(n_blocks * block_words / shard_words))
    allocations = split_quotas(sources, n_shards, seed)
    copies = _copies(documents, sources, max_epochs, whole_documents, seed)
    with_blocks = copies.withColumn("block", floor(col("start") / block_words))
    # Force a sort-merge join: the planner estimates the tree's size from its single root row and would broadcast all blocks.
    placements = with_blocks.join(
        _assign_blocks_to_shards(allocations, sources, seed).hint("merge"),
        ["source_no", "block"],
    )
    rank = xxhash64(lit(seed), "epoch", *DOC_KEY_COLUMNS).alias("rank")
    return MixPlan(
        documents,
        sources.drop(*quota_cols),
        placements.select(*DOC_KEY_COLUMNS, "size", "words", "shard", rank),
        n_shards,
    )


def apply_mix_plan(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row of `docs` per placement, with each shard in a single partition and its rows in random order.

    Partially sampled texts are truncated to their planned word count. Other columns are unchanged.
    """
    # Explode the copies after the join so that the join shuffles each text only once.
    grouped_placements = plan.placements.groupBy(*DOC_KEY_COLUMNS, "size")
    per_document = grouped_placements.agg(
        collect_list(struct("shard", "rank", "words")).alias("copies")
    )
    copies = join_decisions(docs, per_document, once=True).select(
        "row", "size", inline("copies")
    )
    tokens = split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    truncated_row = col("row").withField(
        "text", array_join(F.slice(tokens, 1, col("words").cast("int")), "")
    )
    rows = copies.withColumn(
        "row", when(col("words") < col("size"), truncated_row).otherwise(col("row"))
    )
    n_partitions = min(plan.n_shards, shuffle_partitions(docs.sparkSession))
    return (
        rows.repartitionById(n_partitions, col("shard"))
        .sortWithinPartitions("shard", "rank")
        .select("row.*")
    )


def _compute_source_targets(
    source_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets min(cap, level * weight) at the level that exhausts it."""
    name_window = Window.orderBy(col("source").asc_nulls_last())
    numbered = source_sizes.withColumn("source_no", row_number().over(name_window) - 1)
    weighted = numbered.withColumn("weight", _source_weight(weights))

    cap = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    saturation_window = Window.orderBy(try_divide(cap, "weight"), "source_no")
    preceding_rows = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = budget * F.sum("source_size").over(all_rows) - zeroifnull(
        F.sum(cap).over(preceding_rows)
    )
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    # Candidate level if only the preceding sources were capped. Wrong candidates always underestimate, so take the max.
    candidate_levels = weighted.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(cap.cast("double"), F.max("level").over(all_rows) * col("weight"))
    return candidate_levels.withColumn("target", target).drop("level")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none of them negative.")
    if not isinstance(weights, Mapping):
        return lit([float(value) for value in values])[col("source_no") % len(values)]
    map_entries = (
        (lit(name), lit(float(value)))
        for name, value in weights.items()
        if name is not None
    )
    mapped_weight = zeroifnull(
        try_element_at(
            create_map(*chain(*map_entries)).cast("map<string,double>"), "source"
        )
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _copies(
    documents: DataFrame,
    sources: DataFrame,
    max_epochs: int,
    whole_documents: bool,
    seed: int,
) -> DataFrame:
    """Return the document copies that fill each source's target, each with its `start` word offset in the source."""
    shuffled = materialize_as_table(
        documents.where("size > 0").withColumn(
            "lot", xxhash64(lit(seed), *DOC_KEY_COLUMNS)
        )
    )
    with_offsets = with_running_columns(
        shuffled, ["source_no"], ["lot", *DOC_KEY_COLUMNS], totals={"end": col("size")}
    )
    epochs = with_offsets.join(
        broadcast(sources.select("source_no", "source_size", "wanted")), "source_no"
    ).withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    copies = epochs.withColumn(
        "start", col("epoch") * col("source_size") + col("end") - col("size")
    )
    remaining_words = col("wanted") - col("start")
    if whole_documents:
        return copies.where(2 * remaining_words >= col("size")).withColumn(
            "words", col("size")
        )
    return copies.where(remaining_words > 0).withColumn(
        "words", least("size", remaining_words)
    )


def split_quotas(sources: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Split each `source_no`'s `quota` across shards, giving each `shard` `count` slots starting at `first`.

    Every slot of a source is assigned exactly once, and shard totals differ by at most one.
    """
    allocation = struct(
        "source_no",
        lit(0).cast("bigint").alias("first"),
        col("quota").cast("bigint").alias("count"),
    )
    nodes = sources.where("quota > 0").agg(
        lit(0).alias("shard"),
        lit(n_shards).alias("n_shards"),
        zeroifnull(F.sum("quota")).alias("n_blocks"),
        sort_array(collect_list(allocation)).alias("shares"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _expand_tree_level(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(2**level, n_shards), "shard")
    return nodes.select("shard", inline("shares"))


def _expand_tree_level(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into its children to form the next tree level. A leaf carries over as its own right child."""
    n_shards = col("n_shards")
    n_blocks = col("n_blocks")
    left_shards = shiftright(n_shards, 1)
    left_blocks = call_function("div", n_blocks * left_shards, n_shards)

    def sample_next_source(acc: Column, allocation: Column) -> Column:
        seed_hash = xxhash64(lit(seed), "shard", n_shards, allocation["source_no"])
        sampled_count = array(
            sample_hypergeometric(
                acc["population"], allocation["count"], acc["room"], seed_hash
            )
        )
        return transform(
            sampled_count,
            lambda count: struct(
                (acc["population"] - allocation["count"]).alias("population"),
                (acc["room"] - count).alias("room"),
                array_append(acc["counts"], count).alias("counts"),
            ),
        )[0]

    def build_child(
        first_shard: Column, shard_count: Column, block_count: Column, take_slots
    ) -> Column:
        allocations = F.filter(
            zip_with("shares", "drawn", take_slots),
            lambda allocation: allocation["count"] > 0,
        )
        return struct(
            *(
                value.alias(name)
                for name, value in zip(
                    nodes.columns, (first_shard, shard_count, block_count, allocations)
                )
            )
        )

    def take_left_slots(allocation: Column, left_count: Column) -> Column:
        return allocation.withField("count", left_count)

    def take_right_slots(allocation: Column, left_count: Column) -> Column:
        return allocation.withField(
            "first", allocation["first"] + left_count
        ).withField("count", allocation["count"] - left_count)

    # Sampling each source's count in turn, conditioned on the previous counts, is equivalent to one multivariate draw.
    empty_counts = array().cast("array<bigint>").alias("counts")
    initial_state = struct(
        n_blocks.alias("population"), left_blocks.alias("room"), empty_counts
    )
    sample = aggregate("shares", initial_state, sample_next_source)
    left = build_child(col("shard"), left_shards, left_blocks, take_left_slots)
    right = build_child(
        col("shard") + left_shards,
        n_shards - left_shards,
        n_blocks - left_blocks,
        take_right_slots,
    )
    return (
        nodes.withColumn("drawn", sample["counts"])
        .select(inline(array(left, right)))
        .where("n_shards > 0")
    )


def sample_hypergeometric(
    population: Column, n_successes: Column, n_draws: Column, seed_hash: Column
) -> Column:
    """Sample the number of successes in `n_draws` draws without replacement, deterministically from `seed_hash`.

    Uses weighted reservoir sampling over the possible counts in ascending order: each replaces the current
    sample with probability pmf(count) / cdf(count). This needs only the ratio of consecutive probabilities.
    """
    mean = n_successes.cast("double") * n_draws / population
    max_deviation = _MAX_STD_DEVIATIONS * (sqrt(mean) + 1)
    min_count = greatest(
        lit(0), n_draws - (population - n_successes), floor(mean - max_deviation)
    )
    max_count = least(n_successes, n_draws, ceil(mean + max_deviation))

    def update_sample(acc: Column, count: Column) -> Column:
        pmf_ratio = (
            (n_successes - count + 1)
            / count
            * (n_draws - count + 1)
            / (population - n_successes - n_draws + count)
        )
        odds = pmf_ratio * acc["share"]
        replace_prob = when(count == min_count, 1.0).otherwise(odds / (1 + odds))
        uniform = shiftrightunsigned(xxhash64(seed_hash, count), 11) / 2.0**53
        return struct(
            replace_prob.alias("share"),
            when(uniform < replace_prob, count).otherwise(acc["pick"]).alias("pick"),
        )

    initial_state = struct(lit(1.0).alias("share"), min_count.alias("pick"))
    return aggregate(sequence(min_count, max_count), initial_state, update_sample)[
        "pick"
    ]


def _assign_blocks_to_shards(
    allocations: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign every `block` of each source to a `shard`, mapping slots to blocks with a seeded permutation."""
    slots = allocations.join(
        broadcast(sources.select("source_no", "quota")), "source_no"
    ).withColumn("slot", explode(sequence("first", col("first") + col("count") - 1)))
    permuted = pmod(
        col("slot").cast("decimal(18,0)") * _PRIME + xxhash64(lit(seed), "source_no"),
        "quota",
    )
    return slots.select("source_no", permuted.cast("bigint").alias("block"), "shard")
