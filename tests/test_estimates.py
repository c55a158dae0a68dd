"""Tests that approximate results stay within their stated error bounds."""

import math
from collections import Counter
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, pmod, sqrt, when, xxhash64

from stayframe.operators.bootstrap import bootstrap_mean
from stayframe.plans import estimates, timings
from stayframe.plans.views import read_listings, read_reviews
from tests.helpers import assert_rows_equal, current_listings, group_rows, read_rows


def assert_within_rank_error(estimate, values, quantile, error):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - error) * n))
    max_rank = min(n, math.ceil((quantile + error) * n) + 1)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def load_timing_samples(data_dir):
    distinct_rows = {
        tuple(row.values()): row for row in read_rows(data_dir, "timing_samples")
    }.values()
    valid_rows = [
        row
        for row in distinct_rows
        if row["ended_at"] and row["ended_at"] >= row["started_at"]
    ]
    return [
        {**row, "ms": (row["ended_at"] - row["started_at"]) / timedelta(milliseconds=1)}
        for row in valid_rows
    ]


def test_price_quantiles(spark, data_dir):
    priced_listings = [
        listing
        for listing in current_listings(data_dir).values()
        if listing["price"] is not None
    ]
    groups = group_rows(
        [listing for listing in priced_listings if 0 <= listing["price"] < math.inf],
        lambda listing: (listing["smart_location"], listing["property_type"]),
    )
    rows = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(listings)) for key, listings in groups.items()],
    )
    for row in rows:
        for estimate, quantile in zip(row[3:], (0.1, 0.5, 0.9), strict=True):
            assert_within_rank_error(
                estimate,
                [listing["price"] for listing in groups[row[:2]]],
                quantile,
                0.01,
            )


def test_latency_percentiles(spark, data_dir):
    groups = group_rows(
        load_timing_samples(data_dir),
        lambda row: (
            row["query"],
            row["target"],
            row["started_at"].date().replace(day=1),
        ),
    )
    rows = timings.approx_latency_percentiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [(*key, len(samples)) for key, samples in groups.items()],
    )
    for row in rows:
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99), strict=True):
            assert_within_rank_error(
                estimate, [sample["ms"] for sample in groups[row[:3]]], quantile, 0.002
            )


def test_approx_distinct_reviewers(spark, data_dir):
    locations = {
        id_: listing["smart_location"]
        for id_, listing in current_listings(data_dir).items()
    }
    reviews = [
        (locations[row["listing_id"]], year, row["reviewer_id"])
        for row in read_rows(data_dir, "reviews")
        if None
        not in (row["reviewer_id"], row["date"], locations.get(row["listing_id"]))
        for year in (row["date"].year, None)
    ]
    groups = group_rows(reviews, lambda review: review[:2])
    rows = estimates.approx_distinct_reviewers(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for row in rows:
        assert row.n_reviewers == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )


def assert_frequent_guests(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        guest for guest, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for guest, estimate in estimated_counts.items():
        assert exact_counts[guest] >= 0.001 * total
        assert abs(estimate - exact_counts[guest]) <= 0.001 * total


def test_frequent_guests(spark, data_dir):
    counts = Counter(
        row["reviewer_id"]
        for row in read_rows(data_dir, "reviews")
        if row["reviewer_id"] is not None
    )
    assert_frequent_guests(
        dict(estimates.approx_frequent_travellers(spark, data_dir).collect()), counts
    )


def test_frequent_guests_when_cardinality_exceeds_sketch_capacity(spark):
    guest = when(
        col("id") % 3 == 0, floor(sqrt(pmod(xxhash64("id"), 60_000)))
    ).otherwise(col("id") + 999)
    reviews = spark.range(400_000, numPartitions=70).select(guest.alias("reviewer_id"))
    exact_counts = Counter(reviews.toPandas()["reviewer_id"])
    estimated_counts = dict(estimates.find_frequent_guests(reviews).collect())
    assert estimated_counts
    assert_frequent_guests(estimated_counts, exact_counts)


def test_sample_includes_all_rows_of_sampled_listings(spark, data_dir):
    listings = [row for row in read_rows(data_dir, "listings") if row["id"] is not None]
    scrape_counts = Counter(row["id"] for row in listings)
    review_counts = Counter(row["listing_id"] for row in read_rows(data_dir, "reviews"))
    rows = estimates.sample_listings_with_reviews(spark, data_dir).collect()
    sampled_ids = {row.id for row in rows}
    assert_rows_equal(
        rows, [(id_, scrape_counts[id_], review_counts[id_]) for id_ in sampled_ids]
    )
    for group in [listings, *group_rows(listings, lambda row: row["city"]).values()]:
        ids = {row["id"] for row in group}
        assert (
            abs(len(ids & sampled_ids) - 0.1 * len(ids))
            <= 1.5 * math.sqrt(len(ids)) + 2
        )


def test_sample_has_no_orphans_and_is_stable_as_input_grows(
    spark, awkward_dir, tmp_path
):
    listings = read_listings(spark, awkward_dir)
    reviews = read_reviews(spark, awkward_dir)

    def sample_ids(df):
        estimates.write_sample(df, reviews, str(tmp_path), fraction=0.5)
        return {row.id for row in read_listings(spark, str(tmp_path)).collect()}

    before = sample_ids(listings.where("id < 100"))
    after = sample_ids(listings.repartition(5))
    assert before == {id_ for id_ in after if id_ < 100}
    assert_rows_equal(
        read_reviews(spark, str(tmp_path)),
        reviews.where(col("listing_id").isin(after)).collect(),
    )


def test_confidence_intervals(spark, data_dir):
    runs = group_rows(
        load_timing_samples(data_dir),
        lambda row: (row["query"], row["target"], row["run_id"]),
    )
    series = group_rows(
        [(key[:2], fmean(row["ms"] for row in rows)) for key, rows in runs.items()],
        lambda run: run[0],
    )
    rows = timings.timing_confidence_intervals(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [
            (*key, len(group), fmean(ms for _, ms in group))
            for key, group in series.items()
        ],
    )
    for row in rows:
        means = [ms for _, ms in series[row[:2]]]
        resampled = (
            np.random.default_rng(1).choice(means, (40_000, len(means))).mean(axis=1)
        )
        bounds = np.percentile(resampled, [0.5, 5, 95, 99.5]) + [
            -1e-6,
            1e-6,
            -1e-6,
            1e-6,
        ]
        assert (
            bounds[0] <= row.low_ms <= bounds[1]
            and bounds[2] <= row.high_ms <= bounds[3]
        )


def test_bootstrap_handles_group_spanning_multiple_blocks(spark):
    group = when(col("id") == 0, "alone").otherwise("large").alias("group")
    values = spark.range(20_001).select(
        "id", group, col("id").cast("double").alias("value")
    )
    singleton, large = (
        bootstrap_mean(values, ["group"], "id", "value").orderBy("group").collect()
    )
    assert (singleton.n, singleton.mean, singleton.low, singleton.high) == (1, 0, 0, 0)
    standard_error = 20_000 / math.sqrt(12) / math.sqrt(20_000)
    assert large.mean == 10_000.5
    assert large.high - large.low == pytest.approx(2 * 1.96 * standard_error, rel=0.1)
    assert_rows_equal(
        bootstrap_mean(values.repartition(3), ["group"], "id", "value"),
        [singleton, large],
    )
