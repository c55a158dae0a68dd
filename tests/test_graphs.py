"""Tests for connected components and PageRank against single-machine reference implementations."""

from collections import Counter
from itertools import pairwise

import pytest

from stayframe.operators import graphs
from stayframe.plans import travellers
from tests.helpers import assert_rows_equal, current_reviews, group_rows, read_rows


def test_components_connect_listings_with_shared_guests(spark, data_dir):
    reviews = [
        row for row in read_rows(data_dir, "reviews") if row["listing_id"] is not None
    ]
    components = {row["listing_id"]: {row["listing_id"]} for row in reviews}
    for guest, rows in group_rows(reviews, lambda row: row["reviewer_id"]).items():
        if guest is not None:
            merged = set().union(*(components[row["listing_id"]] for row in rows))
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (listing, min(component), len(component))
        for listing, component in components.items()
    ]
    assert_rows_equal(travellers.traveller_components(spark, data_dir), expected)


@pytest.mark.parametrize("edges_per_chunk", [graphs.EDGES_PER_CHUNK, 100])
def test_components_converge_on_long_chains(spark, monkeypatch, edges_per_chunk):
    monkeypatch.setattr(graphs, "EDGES_PER_CHUNK", edges_per_chunk)
    nodes = spark.range(2_001).toDF("node")
    edges = spark.range(1_999).where("id != 999").selectExpr("id", "id + 1")
    expected = [(node, node // 1_000 * 1_000, 1_000) for node in range(2_000)] + [
        (2_000, 2_000, 1)
    ]
    assert_rows_equal(graphs.connected_components(nodes, edges), expected)


def test_listing_pagerank_matches_reference(spark, data_dir):
    reviews = [
        row
        for row in current_reviews(data_dir).values()
        if None not in (row["listing_id"], row["reviewer_id"], row["date"])
    ]
    reviews.sort(key=lambda row: (row["reviewer_id"], row["date"], row["id"]))
    edges = [
        (a["listing_id"], b["listing_id"])
        for a, b in pairwise(reviews)
        if a["reviewer_id"] == b["reviewer_id"] and a["listing_id"] != b["listing_id"]
    ]
    out_degree = Counter(source for source, _ in edges)
    nodes = {row["listing_id"] for row in reviews}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(10):
        dangling_mass, inflow = (
            sum(scores[node] for node in nodes if not out_degree[node]),
            Counter(),
        )
        for source, target in edges:
            inflow[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * (inflow[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    assert_rows_equal(travellers.listing_pagerank(spark, data_dir), scores.items())
