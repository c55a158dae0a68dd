"""Exact top-k inner product search, using branch and bound over a columnar layout.

Based on de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically decomposed data" (2002).
Scores are accumulated a few dimensions at a time. The contribution of the remaining dimensions is bounded
by the product of the two vectors' remaining norms, so candidates that can no longer reach the kth best
score are pruned without reading those dimensions.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stayframe.session import shuffle_partitions

# Approximate number of vector components per block. A task holds one query block and one candidate block.
BLOCK_COMPONENTS = 1 << 19

_DIMENSION_BLOCKS = 8
# Bounds are doubles, so widen them by this fraction of the maximum possible score to absorb rounding error.
_TOLERANCE = 1e-9
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to the integer floor(scale * x). Returns null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top k candidates for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer array `vector`; other columns are ignored. A query never
    matches the candidate with its own id, and ties are broken by the smaller id. Rows with a null id, vector
    or component are dropped, duplicate ids keep their lexicographically greatest vector, and short vectors
    are zero-padded. The result is empty if either input is. Norms large enough that a score could overflow
    64 bits raise an error.

    Each pair of query block and candidate block is searched independently and yields k rows per query.
    Nothing is broadcast, so either side can be arbitrarily large.
    """
    (queries, n_query_blocks), (candidates, n_candidate_blocks) = _assign_blocks(
        queries
    ), _assign_blocks(candidates)
    n_partitions = min(
        n_query_blocks * n_candidate_blocks, shuffle_partitions(queries.sparkSession)
    )

    def group_by_tile(
        blocks: DataFrame, block_col: str, other_block_col: str, n_other_blocks: int
    ):
        replicated = blocks.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        tile_keys = ["query_block", "candidate_block"]
        return (
            replicated.withColumnRenamed("block", block_col)
            .repartition(n_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    tiles = group_by_tile(
        queries, "query_block", "candidate_block", n_candidate_blocks
    ).cogroup(
        group_by_tile(candidates, "candidate_block", "query_block", n_query_blocks)
    )
    tile_top_k = tiles.applyInArrow(
        lambda left, right: _search_top_k(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a `block` column, and the number of blocks."""
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid = typed.where(col("vec_id").isNotNull() & forall("vector", isnotnull))
    n_rows, n_dims = valid.agg(count("*"), zeroifnull(F.max(size("vector")))).first()
    n_blocks = max(1, math.ceil(n_rows * max(1, n_dims) / BLOCK_COMPONENTS))
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return (
        deduplicated.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _search_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (queries, candidates)
    )
    dim_offsets = np.unique(np.linspace(0, n_dims, _DIMENSION_BLOCKS + 1).astype(int))
    query_vectors = _ColumnarVectors(queries, dim_offsets)
    candidate_vectors = _ColumnarVectors(candidates, dim_offsets)
    rows = [
        {"query_id": query_id, "vec_id": vec_id, "score": score}
        for query_id, query, remaining_norms in zip(
            query_vectors.ids, query_vectors.components.T, query_vectors.remaining.T
        )
        for vec_id, score in candidate_vectors.best(query_id, query, remaining_norms, k)
    ]
    return pa.Table.from_pylist(rows, _NEIGHBOURS_SCHEMA)


class _ColumnarVectors:
    """Vectors in dimension-major order, with each vector's remaining norm from every dimension offset onwards."""

    def __init__(self, table: pa.Table, dim_offsets: np.ndarray):
        padded = np.zeros((len(table), dim_offsets[-1]), np.int64)
        has_value = (
            np.arange(dim_offsets[-1])
            < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        padded[has_value] = pc.list_flatten(table["vector"]).to_numpy()
        self.ids = table["vec_id"].to_numpy()
        self.cuts = dim_offsets
        self.components = np.ascontiguousarray(padded.T)
        self.remaining = np.array(
            [np.linalg.norm(self.components[offset:], axis=0) for offset in dim_offsets]
        )

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        query_remaining_norms: np.ndarray,
        k: int,
    ) -> list[tuple[int, int]]:
        """Return the ids and scores of the k vectors with the largest inner product with `query`."""
        active = np.flatnonzero(self.ids != query_id)
        max_possible_score = query_remaining_norms[0] * self.remaining[0, active].max(
            initial=0
        )
        if max_possible_score >= 2**63:
            raise OverflowError(
                f"The inner products of vector {query_id} may not fit 64 bits."
            )
        scores = np.zeros(len(active), np.int64)
        for step, (start, end) in enumerate(pairwise(self.cuts), 1):
            scores += np.einsum(
                "d,dn->n",
                query[start:end],
                self.components[start:end].take(active, axis=1),
            )
            if len(active) > k:
                # Fully scoring the current top k gives a lower bound on the final kth best score.
                top_k = np.argpartition(scores, -k)[-k:]
                lower_bound = (
                    scores[top_k] + query[end:] @ self.components[end:, active[top_k]]
                ).min()
                upper_bounds = (
                    scores
                    + query_remaining_norms[step] * self.remaining[step, active]
                    + _TOLERANCE * max_possible_score
                )
                unpruned = np.flatnonzero(upper_bounds >= lower_bound)
                active = active[unpruned]
                scores = scores[unpruned]
        order = np.lexsort((self.ids[active], -scores))[:k]
        return list(zip(self.ids[active[order]], scores[order]))
