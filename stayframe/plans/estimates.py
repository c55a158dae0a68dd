"""Approximate queries using sketches and samples, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
    year,
)

from stayframe.functions.numbers import is_finite
from stayframe.operators.joins import salted_join
from stayframe.plans.views import current_listings, read_listings, read_reviews
from stayframe.registry import query
from stayframe.sources.tables import stored_table
from stayframe.storage.tables import StoredTable
from stayframe.workspace import materialize, scratch_folder

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error under 1%.
_REGISTER_BITS = 14
_SKETCH_MERGERS = 64
_SAMPLE_BUCKETS = 1 << 32


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    value_column: str,
    quantiles: Mapping[str, float],
    count: str,
) -> DataFrame:
    """Return each group's exact `count` and its named quantiles, with a relative rank error of at most 1/10,000."""
    estimates = percentile_approx(
        value_column, list(quantiles.values()), accuracy=10_000
    )
    summary = df.groupBy(*keys).agg(F.count("*").alias(count), estimates.alias("_at"))
    return summary.withColumns(
        {name: col("_at")[index] for index, name in enumerate(quantiles)}
    ).drop("_at")


def price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles of current listings per location and property type."""
    current = current_listings(listings, "smart_location", "property_type", "price")
    valid_prices = current.where((col("price") >= 0) & is_finite("price"))
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return approx_quantiles(
        valid_prices,
        ["smart_location", "property_type"],
        "price",
        quantiles,
        count="n_listings",
    )


def guest_sketches(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of the guests per location and year."""
    locations = (
        current_listings(listings, "smart_location")
        .dropna()
        .withColumnRenamed("id", "listing_id")
    )
    valid_reviews = reviews.select(
        "row_id", "listing_id", "reviewer_id", "date"
    ).dropna()
    reviews_with_location = salted_join(valid_reviews, locations, ["listing_id"])
    return reviews_with_location.groupBy(
        "smart_location", year("date").alias("year")
    ).agg(
        F.count("*").alias("n_rows"),
        hll_sketch_agg("reviewer_id", _REGISTER_BITS).alias("guests"),
    )


def estimate_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per location and year from sketches. Rows with a null year are per-location totals."""
    grouped = sketches.groupingSets(
        [["smart_location", "year"], ["smart_location"]], "smart_location", "year"
    )
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("guests")).alias("n_reviewers"),
    )


def find_frequent_guests(reviews: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all guests with at least `min_share` of the reviews that have a reviewer ID, and none below half of that.

    A single pass builds frequent-items sketches, whose count error is less than a quarter of `min_share`.
    Only one sketch per task is shuffled, not the rows, and merging is spread over a few dozen tasks.
    """
    max_items_tracked = math.ceil(16 / min_share)
    valid_reviews = reviews.where(col("reviewer_id").isNotNull())
    sketches = valid_reviews.groupBy(pmod(spark_partition_id(), _SKETCH_MERGERS)).agg(
        F.count("*").alias("n_rows"),
        expr(
            f"approx_top_k(reviewer_id, {max_items_tracked}, {max_items_tracked})"
        ).alias("counts"),
    )
    sketches = materialize(sketches)
    by_guest = sketches.select(inline("counts")).groupBy(
        col("item").alias("reviewer_id")
    )
    threshold = sketches.agg(F.sum("n_rows")).scalar() * min_share * 0.75
    return by_guest.agg(F.sum("count").alias("n_reviews")).where(
        col("n_reviews") >= threshold
    )


def is_sampled(listing_id: str, fraction: float, seed: int = 0) -> Column:
    """Return whether a listing is in the sample. Membership is based on a hash of its ID, so is stable as tables grow."""
    bucket = pmod(xxhash64(lit(seed), listing_id), _SAMPLE_BUCKETS)
    return col(listing_id).isNotNull() & (bucket < fraction * _SAMPLE_BUCKETS)


def write_sample(
    listings: DataFrame,
    reviews: DataFrame,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> None:
    """Write a sample of the listings to `data_dir`, including all rows and reviews of each sampled listing."""
    spark = listings.sparkSession
    sampled_listings = listings.where(is_sampled("id", fraction, seed))
    stored_table(spark, data_dir, "listings").replace(sampled_listings)
    # The ID filter drops most reviews at the scan; the join only removes reviews with no matching listing.
    candidates = reviews.where(is_sampled("listing_id", fraction, seed))
    sampled_reviews = salted_join(
        candidates,
        sampled_listings.select(col("id").alias("listing_id")).distinct(),
        ["listing_id"],
    )
    stored_table(spark, data_dir, "reviews").replace(
        sampled_reviews.select(*reviews.columns)
    )


@query
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 nightly prices per location and property type."""
    return price_quantiles(read_listings(spark, data_dir))


@query
def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests per location and year from stored sketches that can be merged across years."""
    sketch_table = StoredTable(spark, scratch_folder(spark, "guest-sketches"))
    sketch_table.replace(
        guest_sketches(read_listings(spark, data_dir), read_reviews(spark, data_dir))
    )
    return estimate_distinct_guests(sketch_table.read())


@query
def approx_frequent_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guests who wrote at least 0.2% of all reviews, with estimated review counts."""
    return find_frequent_guests(read_reviews(spark, data_dir))


@query
def sample_listings_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of the listings with all their reviews, and count the listing and review rows per listing."""
    sample_dir = scratch_folder(spark, "sample")
    write_sample(
        read_listings(spark, data_dir), read_reviews(spark, data_dir), sample_dir
    )
    listing_counts = (
        read_listings(spark, sample_dir)
        .groupBy("id")
        .count()
        .toDF("id", "n_listing_rows")
    )
    review_counts = (
        read_reviews(spark, sample_dir)
        .groupBy("listing_id")
        .count()
        .toDF("id", "n_review_rows")
    )
    return listing_counts.join(review_counts, "id", "left").fillna({"n_review_rows": 0})
