"""Document-style lookups between listings and reviews, with nested or flattened results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from stayframe.operators import documents
from stayframe.plans.views import location, read_listings, read_reviews
from stayframe.registry import query

REVIEWS_PER_PAGE = 100


def listings_with_reviews(
    listings: DataFrame, reviews: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Nest each listing row's reviews in a `matches` array, optionally paginated. The join on id is null-safe."""
    keyed_reviews = reviews.select(col("listing_id").alias("id"), "row_id", "date")
    nested = documents.lookup_nested(
        listings.select("row_id", "id"),
        keyed_reviews,
        "id",
        "matches",
        page_size=page_size,
    )
    n_matches = size("matches").cast("bigint").alias("n_matches")
    return nested.select(*nested.drop("matches").columns, n_matches, "matches")


def reviews_with_listings(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each review row to every stored row of its listing. The join on listing id is null-safe."""
    left = reviews.select(
        col("row_id").alias("review_row_id"), "listing_id", "date", "reviewer_id"
    )
    right = listings.select(
        col("id").alias("listing_id"), "row_id", "host_name", location()
    )
    return documents.lookup_flat(left, right, "listing_id", "listing").select(
        "review_row_id",
        col("listing.row_id").alias("listing_row_id"),
        "listing_id",
        "date",
        "reviewer_id",
        "listing.host_name",
        "listing.location",
    )


@query
def lookup_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing with all its reviews nested in one array."""
    return listings_with_reviews(
        read_listings(spark, data_dir), read_reviews(spark, data_dir)
    )


@query
def lookup_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each listing's reviews in pages of 100, for listings with too many to fit in one row."""
    return listings_with_reviews(
        read_listings(spark, data_dir), read_reviews(spark, data_dir), REVIEWS_PER_PAGE
    )


@query
def lookup_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to every stored row of its listing."""
    return reviews_with_listings(
        read_listings(spark, data_dir), read_reviews(spark, data_dir)
    )


@query
def unwind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode amenities into one row per listing and amenity, so listings can be searched by amenity."""
    amenities = read_listings(spark, data_dir).select("row_id", "id", "amenities")
    return documents.unwind(amenities, "amenities", "amenity").select(
        "row_id", "position", "id", "amenity"
    )
