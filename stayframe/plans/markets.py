"""Market metrics by city and state: supply, most reviewed listings and monthly review volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from stayframe.functions.numbers import percentage
from stayframe.operators.documents import union_tagged
from stayframe.operators.groups import top_rows_per_key
from stayframe.plans import views
from stayframe.plans.views import (
    current_listings,
    current_reviews,
    read_listings,
    read_reviews,
)
from stayframe.registry import query


def summarise_markets(listings: DataFrame) -> DataFrame:
    """Aggregate the standard metrics for current listings at each `level`: 'city', 'state' and 'all'."""
    derived_columns = {
        "is_large": col("bedrooms") > 2,
        "is_recent": views.is_recent_house(),
        "is_strict": views.is_strict(),
        "premium_rate": when(views.is_rated_premium(), col("host_response_rate")),
    }
    homes = current_listings(
        listings.withColumns(derived_columns), "state", "city", *derived_columns
    )
    city_stats = homes.groupBy("state", "city").agg(
        count("*").alias("n_listings"),
        count_if("is_large").alias("n_large"),
        count_if("is_recent").alias("n_recent"),
        count_if(col("is_recent") & col("is_strict")).alias("n_strict"),
        count("premium_rate").alias("n_rates"),
        F.sum("premium_rate").alias("rates"),
    )
    metrics = [
        *(zeroifnull(F.sum(name)).alias(name) for name in ("n_listings", "n_large")),
        percentage(F.sum("n_strict"), F.sum("n_recent")).alias("pct_strict"),
        try_divide(F.sum("rates"), F.sum("n_rates")).alias("premium_response_rate"),
    ]
    # Unlike a rollup, the union returns a grand total row even when there are no listings.
    levels = {"city": ["state", "city"], "state": ["state"], "all": []}
    return union_tagged(
        {
            level: city_stats.groupBy(*keys).agg(*metrics)
            for level, keys in levels.items()
        },
        "level",
    )


def favourites_per_city(
    listings: DataFrame, reviews: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` listings per city by distinct review count."""
    review_counts = reviews.groupBy("listing_id").agg(
        count_distinct("id").alias("n_reviews"), F.max("date").alias("latest_date")
    )
    homes = current_listings(listings, "state", "city").join(
        review_counts.where(col("n_reviews") > 0).withColumnRenamed("listing_id", "id"),
        "id",
    )
    ranked = top_rows_per_key(homes, ["state", "city"], [desc("n_reviews"), "id"], k)
    return ranked.select("state", "city", "rank", "id", "n_reviews", "latest_date")


def monthly_review_volume(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews per location and month, zero-filling gaps, with a trailing 12-month sum and a 12-month lag.

    Reviews are pre-aggregated before the join, and each window partition has one row per calendar month.
    """
    valid_reviews = current_reviews(reviews, "listing_id", "date").dropna()
    per_listing = valid_reviews.groupBy(
        "listing_id", trunc("date", "month").alias("month")
    ).count()
    locations = (
        current_listings(listings, "smart_location")
        .dropna()
        .withColumnRenamed("id", "listing_id")
    )
    per_location = (
        per_listing.join(locations, "listing_id")
        .groupBy("smart_location", "month")
        .agg(F.sum("count").alias("count"))
    )

    month_window = Window.partitionBy("smart_location").orderBy("month")
    gap = coalesce(
        months_between(lead("month").over(month_window), "month").cast("int"), lit(1)
    )
    gap_filled = (
        per_location.withColumn("gap", gap)
        .withColumn("later", explode(sequence(lit(0), col("gap") - 1)))
        .select(
            "smart_location",
            add_months("month", "later").alias("month"),
            when(col("later") == 0, col("count")).otherwise(0).alias("n_reviews"),
        )
    )
    return gap_filled.withColumns(
        {
            "trailing_12": F.sum("n_reviews").over(month_window.rowsBetween(-11, 0)),
            "year_ago": lag("n_reviews", 12).over(month_window),
        }
    )


@query
def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listing counts, strict policy share and premium response rate by city, by state and overall."""
    return summarise_markets(read_listings(spark, data_dir))


@query
def top_listings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five most reviewed listings, counting actual reviews rather than `number_of_reviews`."""
    return favourites_per_city(
        read_listings(spark, data_dir), read_reviews(spark, data_dir)
    )


@query
def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly review counts per location, with the trailing 12-month total and the prior-year month."""
    return monthly_review_volume(
        read_listings(spark, data_dir), read_reviews(spark, data_dir)
    )
