"""Tests for branch-and-bound top-k vector search against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from stayframe.llm import vector_search
from stayframe.llm.queries import nearest_vectors
from stayframe.llm.vector_search import quantize, top_inner_products
from stayframe.registry import get_reference_sql
from tests.helpers import assert_matches_sql, assert_rows_equal, physical_plan


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    return vectors_df.withColumns(
        {name: lit("clash") for name in ("block", "score", "rank", "query_id")}
    )


def brute_force_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], vectors[i]))
            for i in vectors
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        yield from ((query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1))


def test_sample_search_matches_reference_sql_without_cross_join(spark, sample_dir):
    result_df = nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, get_reference_sql(nearest_vectors), sample_dir)
    assert "Join" not in physical_plan(result_df) and "Cartesian" not in physical_plan(
        result_df
    )


@pytest.mark.parametrize("largest", [1, 200, 400_000_000])
def test_handles_multiple_blocks_ties_and_scores_beyond_double_precision(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 600)
    rng = random.Random(largest)
    vectors = {
        i: [rng.randint(-largest, largest) for _ in range(19)] for i in range(-20, 100)
    }
    vectors |= {i: vectors[0] for i in range(100, 160)}
    vectors_df = table(spark, list(vectors.items()))
    query_ids = [i for i in vectors if i % 3 == 0]
    assert_rows_equal(
        top_inner_products(vectors_df.where("vec_id % 3 = 0"), vectors_df),
        list(brute_force_top_k(query_ids, vectors, 5)),
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_vectors = {1: [1, 2, 3], 2: [-5], 3: [], 4: [0, 0, 0], 5: [2, 2]}
    vectors_df = table(
        spark,
        [
            *valid_vectors.items(),
            (1, [1, 2, 3]),
            (5, [1, 9]),
            (None, [9]),
            (6, None),
            (7, [1, None]),
        ],
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, k=9),
        list(brute_force_top_k(valid_vectors, valid_vectors, 9)),
    )
    assert (
        top_inner_products(vectors_df, vectors_df.limit(0)).collect()
        == top_inner_products(vectors_df.limit(0), vectors_df).collect()
        == []
    )


def test_quantizes_only_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([1.0, None],),
        (None,),
    ]
    actual = (
        spark.createDataFrame(rows, "x array<float>")
        .select(quantize(col("x")))
        .collect()
    )
    assert [vector for (vector,) in actual] == [[128, -1], None, None, None, None]


def test_raises_when_scores_may_overflow(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()
