"""Views and column expressions shared across queries, such as current listings and stays.

The tables retain every load, so a listing has one row per scrape and a review has one row per load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, max_by

from stayframe.functions.numbers import is_above, is_at_least
from stayframe.functions.text import contains_any
from stayframe.operators.groups import latest_per_key
from stayframe.operators.joins import salted_join, detect_hot_keys
from stayframe.sources.tables import read_table

# Sort key for a listing's rows; the highest value identifies its current row.
SCRAPE_ORDER = ("last_scraped", "row_id")
# Sort key for a listing's reviews; the highest value identifies its latest review.
REVIEW_ORDER = ("date", "id", "row_id")
# A calendar counts as recently updated if the free-text `calendar_updated` contains one of these words.
RECENT_WORDS = ("today", "yesterday", "days")
PREMIUM_PRICE = 1000


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings table without deduplicating."""
    return read_table(spark, data_dir, "listings")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews table without deduplicating."""
    return read_table(spark, data_dir, "reviews")


def current_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return `id` and the given columns from each listing's latest scrape, breaking ties by latest load."""
    scrapes = listings.where(col("id").isNotNull()).select(
        *dict.fromkeys(["id", *SCRAPE_ORDER, *columns])
    )
    return latest_per_key(scrapes, ["id"], SCRAPE_ORDER).select("id", *columns)


def current_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return `id` and the given columns from each review's latest load.

    Row ids are unique and non-null, so a per-column `max_by` takes every value from the same row. Unlike
    aggregating a struct, this lets numeric and date columns use hash aggregation and avoid a sort.
    """
    per_review = reviews.where(col("id").isNotNull()).groupBy("id")
    return per_review.agg(*(max_by(name, "row_id").alias(name) for name in columns))


def stays(reviews: DataFrame, listings: DataFrame, how: str = "inner") -> DataFrame:
    """Join deduplicated reviews (`id`, `listing_id`, `reviewer_id`, `date`) to their listing's columns.

    `listings` must have one row per `id`. A 'left' join keeps reviews with no matching listing.
    """
    return salted_join(
        current_reviews(reviews, "listing_id", "reviewer_id", "date"),
        listings.withColumnRenamed("id", "listing_id"),
        ["listing_id"],
        how,
        hot_left=detect_hot_keys(reviews, ["listing_id"]),
    )


def location() -> Column:
    """Return a listing's 'neighbourhood, city, state', or null if either source column is null."""
    return concat("neighbourhood_cleansed", lit(", "), "smart_location").alias(
        "location"
    )


def has_valid_coordinates() -> Column:
    """Return whether a listing has valid coordinates; (0, 0) is a placeholder for unknown."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def is_recent_house() -> Column:
    """Return whether a listing is a house with a recently updated calendar."""
    return (col("property_type") == "House") & contains_any(
        "calendar_updated", RECENT_WORDS
    )


def is_strict() -> Column:
    """Return whether the cancellation policy is a strict variant, or null if the policy is null."""
    return col("cancellation_policy").contains("strict")


def is_rated_premium(price_threshold: float = PREMIUM_PRICE) -> Column:
    """Return whether a listing's price exceeds `price_threshold` and its host's response rate is known."""
    return is_above("price", price_threshold) & is_at_least("host_response_rate", 0)
