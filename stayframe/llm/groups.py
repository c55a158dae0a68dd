"""Skew-tolerant operations on candidate buckets and duplicate groups, which may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_set,
    count,
    least,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from stayframe.operators.graphs import find_component_representatives
from stayframe.operators.joins import salted_join
from stayframe.workspace import materialize_as_table


def split_buckets_into_blocks(
    members: DataFrame, bucket_cols: Sequence[str], block_fraction: Column
) -> DataFrame:
    """Collect each bucket's distinct `node`s into sorted `nodes` arrays, one per `block` of its `n_blocks`.

    `block_fraction` is the fraction of a block that a member occupies. Bucket sizes are computed first, and
    oversized buckets are hash-partitioned into as many blocks as needed, so row size doesn't grow with bucket size.
    """
    block_counts = members.groupBy(*bucket_cols).agg(
        ceil(F.sum(least(block_fraction, lit(1)))).alias("n_blocks")
    )
    oversized_buckets = materialize_as_table(block_counts.where("n_blocks > 1"))
    with_block_counts = salted_join(
        members, oversized_buckets, bucket_cols, "left"
    ).fillna({"n_blocks": 1})
    blocks = with_block_counts.groupBy(
        *bucket_cols, "n_blocks", pmod(xxhash64("node"), "n_blocks").alias("block")
    )
    return blocks.agg(sort_array(collect_set("node")).alias("nodes"))


def merge_connected_nodes(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each item's `node` with the representative of its connected component in `edges`."""
    joined = salted_join(items, find_component_representatives(edges), ["node"], "left")
    return joined.withColumn("node", coalesce("leader", "node")).drop("leader")


def with_group_min_and_count(items: DataFrame, order: Column) -> DataFrame:
    """Add the minimum `order` (`first`) and the row count (`n_items`) of each item's `node` group."""
    items = materialize_as_table(items)
    group_stats = items.groupBy("node").agg(
        F.min(order).alias("first"), count("*").alias("n_items")
    )
    # Once materialized, this side is read directly from a shuffle, so Spark can also split skewed groups too small to salt.
    joined = salted_join(
        items, materialize_as_table(group_stats.where("n_items > 1")), ["node"], "left"
    )
    return joined.withColumn("first", coalesce("first", order)).fillna({"n_items": 1})
