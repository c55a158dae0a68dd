"""Verify candidates in the same bucket by exact Jaccard similarity, without materializing all pairs.

Each bucket member is first compared with the bucket's pivot, its oldest member. This resolves a bucket of
near-duplicates of any size in linear time. Only members dissimilar to the pivot are then compared with all
the others, one pair of blocks (a tile) per row, and each row emits only a spanning forest of its similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    struct,
    xxhash64,
)

from stayframe.llm.groups import split_buckets_into_blocks
from stayframe.llm.words import lengths_to_offsets
from stayframe.operators.joins import salted_join, detect_hot_keys
from stayframe.workspace import materialize_as_table

# Approximate number of shingles per block.
BLOCK_SHINGLES = 1 << 16


def find_colliding_buckets(members: DataFrame) -> DataFrame:
    """Return each `node` of a multi-member `bucket`, with the bucket's size `n` and `pivot` (the node of lowest `age`)."""
    pivot = F.min(struct("age", "node"))["node"]
    buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("n"), pivot.alias("pivot"))
        .where("n > 1")
    )
    return materialize_as_table(
        salted_join(members.drop("age"), materialize_as_table(buckets), ["bucket"])
    )


def find_similarity_edges(
    collisions: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs within each bucket.

    `collisions` is the output of `find_colliding_buckets`. `shingle_sets` has one row per `node` in it,
    with that node's distinct `shingles`.
    """
    comparisons = _compare_with_pivots(collisions, shingle_sets, similarity)
    non_pivots = (
        collisions.where("n > 2")
        .join(comparisons, ["node", "pivot"])
        .select("bucket", "is_like", "node", "size")
    )
    # Force a sort-merge join: the planner can't estimate the exploded tiles' row count and might broadcast them.
    members = (
        _build_comparison_tiles(materialize_as_table(non_pivots))
        .hint("merge")
        .join(shingle_sets, "node")
    )
    tiles = members.groupBy("tile").agg(
        collect_list(struct("node", "shingles")).alias("members")
    )
    forests = tiles.select("members").mapInArrow(
        partial(_compute_spanning_edges, similarity), "node bigint, other bigint"
    )
    return forests.union(comparisons.where("is_like").select("node", "pivot"))


def _compare_with_pivots(
    collisions: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    pairs = (
        collisions.where("node != pivot")
        .select("node", "pivot")
        .repartition("node")
        .distinct()
    )
    pivots = shingle_sets.toDF("pivot", "pivot_shingles")
    joined = salted_join(
        pairs.join(shingle_sets, "node"),
        pivots,
        ["pivot"],
        hot_left=detect_hot_keys(collisions, ["pivot"]),
    )
    intersection_size = F.size(array_intersect("shingles", "pivot_shingles"))
    size = F.size("shingles")
    is_similar = _is_similar(
        intersection_size, size + F.size("pivot_shingles"), similarity
    )
    return materialize_as_table(
        joined.select("node", "pivot", size.alias("size"), is_similar.alias("is_like"))
    )


def _build_comparison_tiles(non_pivots: DataFrame) -> DataFrame:
    """Return the `node`s of each `tile`: a block dissimilar to its pivot, paired with any block of the same bucket."""
    blocks = materialize_as_table(
        split_buckets_into_blocks(
            non_pivots, ["bucket", "is_like"], col("size") / BLOCK_SHINGLES
        )
    )
    dissimilar_blocks = blocks.where("NOT is_like").selectExpr(
        "bucket", "block AS unlike_block", "nodes AS unlike_nodes"
    )
    block_pairs = dissimilar_blocks.join(blocks, "bucket").where(
        "is_like OR unlike_block <= block"
    )
    tiles = block_pairs.select(
        sort_array(array_union("unlike_nodes", "nodes")).alias("nodes")
    ).distinct()
    return (
        tiles.where("size(nodes) > 1")
        .withColumn("tile", xxhash64("nodes"))
        .select("tile", explode("nodes").alias("node"))
    )


def _is_similar(
    intersection_size: Column | np.ndarray,
    size_sum: Column | np.ndarray,
    similarity: float,
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return intersection_size / (size_sum - intersection_size) >= similarity


def _compute_spanning_edges(
    similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for members in batch["members"]
            for edge in _build_spanning_forest(members.values, similarity)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )


def _build_spanning_forest(
    members: pa.StructArray, similarity: float
) -> Iterator[tuple[int, int]]:
    """Traverse the similarity graph, yielding an edge from each member to its unvisited neighbours."""
    nodes = members.field("node").to_numpy()
    shingle_sets = members.field("shingles")
    sizes = shingle_sets.value_lengths().to_numpy()
    offsets, (shingle_ids, unique_shingles) = lengths_to_offsets(sizes), pd.factorize(
        shingle_sets.flatten().to_numpy()
    )
    is_unvisited = np.ones(len(nodes), bool)
    stack = []
    while is_unvisited.any():
        current = stack.pop() if stack else is_unvisited.argmax()
        is_unvisited[current] = False
        shingle_mask = np.zeros(len(unique_shingles), np.int32)
        shingle_mask[shingle_ids[offsets[current] : offsets[current + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            shingle_mask.take(shingle_ids), offsets[:-1]
        )
        for neighbour in np.flatnonzero(
            is_unvisited
            & _is_similar(intersection_sizes, sizes + sizes[current], similarity)
        ):
            is_unvisited[neighbour] = False
            stack.append(neighbour)
            yield nodes[current], nodes[neighbour]
