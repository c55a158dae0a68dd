"""Connected components and PageRank using joins and aggregations. Each iteration is materialized to shared storage."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    try_divide,
    zeroifnull,
)

from stayframe.operators.joins import (
    salted_join,
    add_salt,
    detect_hot_keys,
    replicate_per_salt,
)
from stayframe.session import shuffle_partitions
from stayframe.workspace import materialize_as_table

# Maximum number of edges a task processes at a time (about 100 MB of memory).
EDGES_PER_CHUNK = 1_000_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each bigint `node` with its component's smallest node ID (`component`) and node count (`size`)."""
    labelled = _resolve_representatives(
        [
            nodes.select("node", col("node").alias("leader")),
            find_component_representatives(edges),
        ]
    )
    components = labelled.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(labelled, components, ["leader"]).drop("leader")


def find_component_representatives(edges: DataFrame) -> DataFrame:
    """Map each bigint `node` that has an edge to another node to its component's representative (`leader`).

    The graph is contracted until no edges remain. Merging each node into the lowest-hash node among
    itself and its neighbours eliminates a constant fraction of the nodes, regardless of topology
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). This implementation
    extends the search to all nodes reachable within a task's chunk of edges, so it usually converges
    in a few iterations.
    """
    contractions = []
    remaining_edges = _deduplicate_edges(edges.toDF("node", "other"))
    while True:
        n_chunks = max(1, math.ceil(remaining_edges.count() / EDGES_PER_CHUNK))
        propose = partial(_propose_representatives, len(contractions), EDGES_PER_CHUNK)
        proposals = remaining_edges.coalesce(n_chunks).mapInArrow(
            propose, "node bigint, leader bigint, hash bigint"
        )
        if n_chunks == 1:
            return _resolve_representatives(
                [*contractions, materialize_as_table(proposals.drop("hash"))]
            )
        representatives = materialize_as_table(
            proposals.groupBy("node").agg(min_by("leader", "hash").alias("leader"))
        )
        contractions.append(representatives)
        half_relabelled = salted_join(
            remaining_edges, representatives, ["node"]
        ).select("other", col("leader").alias("node"))
        hot_keys = detect_hot_keys(remaining_edges, ["other"])
        relabelled = salted_join(
            half_relabelled,
            representatives.toDF("other", "leader"),
            ["other"],
            hot_left=hot_keys,
        )
        remaining_edges = _deduplicate_edges(
            relabelled.select("node", col("leader").alias("other"))
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    return materialize_as_table(
        edges.where(col("node") != col("other")).select(*endpoints).distinct()
    )


def _propose_representatives(
    seed: int, chunk_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk of edges to the lowest-hash node reachable within that chunk."""
    for chunk in _rechunk_batches(batches, chunk_size):
        endpoint_indices, nodes = pd.factorize(
            np.concatenate([column.to_numpy() for column in chunk.columns])
        )
        hashes = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)).view(
            np.int64
        )
        hash_order = np.argsort(hashes)
        root_indices = hash_order[
            _label_local_components(
                len(nodes), *np.argsort(hash_order)[endpoint_indices].reshape(2, -1)
            )
        ]
        yield pa.record_batch(
            {
                "node": nodes[hash_order],
                "leader": nodes[root_indices],
                "hash": hashes[root_indices],
            }
        )


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _label_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the lowest index in its component, given edge endpoints `a` and `b`."""
    root = np.arange(n_nodes)
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _resolve_representatives(mappings: list[DataFrame]) -> DataFrame:
    """Resolve the first mapping's nodes through all (node, leader) mappings, joining from the last (smallest) one."""
    resolved = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = salted_join(
            mapping, resolved.toDF("leader", "final"), ["leader"], "left"
        )
        resolved = materialize_as_table(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return resolved


def pagerank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from distinct edges (`source`, `target`, `weight`).

    Every node must have a self-loop, with weight 0 unless it really links to itself. Dangling nodes
    (no outgoing weight) distribute their score uniformly over all nodes, so the scores always sum to 1.
    """
    edges = materialize_as_table(
        edges.select(col("source").alias("node"), "target", "weight")
    )
    out_weights = materialize_as_table(
        edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    n_nodes = max(1, out_weights.count())
    hot_keys = detect_hot_keys(edges, ["node"])
    transitions = salted_join(edges, out_weights, ["node"], hot_left=hot_keys).select(
        "node", "target", zeroifnull(try_divide("weight", "outgoing")).alias("share")
    )
    # Partition, sort and cache the edges once, so that each iteration shuffles only the scores.
    join_keys = ["node", "_piece"]
    transitions = add_salt(transitions, ["node"], hot_keys, "_piece").repartition(
        shuffle_partitions(edges.sparkSession), *join_keys
    )
    transitions = transitions.sortWithinPartitions(*join_keys).persist()
    try:
        scores = out_weights.select("node", lit(1 / n_nodes).alias("score"))
        for _ in range(iterations):
            contributions = transitions.join(
                replicate_per_salt(scores, ["node"], hot_keys, "_piece"), join_keys
            )
            damped_inflow = F.sum(col("score") * col("share") * damping).alias("inflow")
            inflows = materialize_as_table(
                contributions.groupBy(col("target").alias("node")).agg(damped_inflow)
            )
            residual_mass = 1 - inflows.agg(F.sum("inflow")).scalar()
            scores = inflows.select(
                "node", (col("inflow") + residual_mass / n_nodes).alias("score")
            )
        return scores
    finally:
        transitions.unpersist()
