"""Sort and search reviews, and reconcile them against listings and replicas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from stayframe.functions.numbers import percentage
from stayframe.functions.text import contains_any
from stayframe.operators.compare import reconcile
from stayframe.operators.ordering import with_global_row_number
from stayframe.plans.views import (
    REVIEW_ORDER,
    current_listings,
    current_reviews,
    read_listings,
    read_reviews,
)
from stayframe.registry import query
from stayframe.schemas import REVIEW_FIELDS

COMPLAINT_WORDS = ("refund", "noisy", "broken")


def rank_reviews_by_recency(reviews: DataFrame) -> DataFrame:
    """Assign each review row a global row number, `position`, newest first with null dates last."""
    df = reviews.select("row_id", "id", "listing_id", "date")
    return with_global_row_number(
        df, [desc(name) for name in REVIEW_ORDER], "position"
    ).select("position", *df.columns)


def search_comments(
    reviews: DataFrame, keywords: Sequence[str] = COMPLAINT_WORDS
) -> DataFrame:
    """Return listings with a review containing any keyword, and the percentage of their reviews that match.

    Comments are matched during the scan, so only a flag per row is shuffled instead of the text.
    """
    flagged = current_reviews(
        reviews.withColumn("hit", contains_any("comments", keywords)),
        "listing_id",
        "date",
        "hit",
    )
    per_listing = flagged.where(col("listing_id").isNotNull()).groupBy("listing_id")
    return per_listing.agg(
        count("*").alias("n_reviews"),
        count_if("hit").alias("n_matching"),
        percentage(count_if("hit"), count("*")).alias("pct_matching"),
        F.max(when(col("hit"), struct("date", "id"))).id.alias("latest_match_id"),
    ).where(col("n_matching") > 0)


def audit_review_counts(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each listing id's stored review count with the number of reviews that reference it."""
    stored_counts = current_listings(listings, "number_of_reviews").toDF(
        "listing_id", "stored_count"
    )
    per_listing = reviews.where(col("listing_id").isNotNull()).groupBy("listing_id")
    actual_counts = per_listing.agg(
        count("*").alias("n_rows"), count_distinct("id").alias("n_reviews")
    )
    joined = stored_counts.withColumn("is_known", lit(True)).join(
        actual_counts, "listing_id", "full"
    )
    stored_count = col("stored_count")
    status = (
        when(col("is_known").isNull(), "orphan")
        .when(col("n_rows").isNull(), "unreviewed")
        .when(stored_count.isNull() | (stored_count < 0), "no_counter")
        .when(stored_count == col("n_reviews"), "match")
        .otherwise("mismatch")
    )
    count_columns = ["n_rows", "n_reviews"]
    return joined.select(
        "listing_id", status.alias("status"), "stored_count", *count_columns
    ).fillna(0, count_columns)


def reconcile_reviews(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the review ids that differ between two targets, ignoring row ids and load times."""
    return reconcile(a, b, "id", [name for name in REVIEW_FIELDS if name != "id"])


@query
def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all reviews, newest first, for pagination."""
    return rank_reviews_by_recency(read_reviews(spark, data_dir))


@query
def review_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose reviews mention refunds, noise or broken items."""
    return search_comments(read_reviews(spark, data_dir))


@query
def review_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orphan reviews, unreviewed listings and incorrect review counts."""
    return audit_review_counts(
        read_listings(spark, data_dir), read_reviews(spark, data_dir)
    )
