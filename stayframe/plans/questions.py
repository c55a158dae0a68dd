"""Standard analytical queries on listings and reviews. Counts use rows as stored, including duplicates."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    when,
)

from stayframe.functions.cells import as_double
from stayframe.functions.numbers import percentage
from stayframe.operators import joins
from stayframe.operators.groups import latest_per_key, most_frequent, top_rows
from stayframe.operators.ordering import with_running_columns
from stayframe.plans import views
from stayframe.plans.views import read_listings, read_reviews
from stayframe.registry import query
from stayframe.workspace import materialize_as_table

# Maps each budget's nightly price limit to its minimum stay in nights.
BUDGETS = {20: 1, 100: 7, 700: 31}
CITY = "Portland"
CITY_ZIP_RANGE = (97201, 97210)

STAY_COLUMNS = (
    "id",
    "price",
    "neighbourhood_cleansed",
    "accommodates",
    "smart_location",
    "minimum_nights_avg_ntm",
)


def filter_stays_by_budget(
    listings: DataFrame, budgets: Mapping[int, int] = BUDGETS
) -> DataFrame:
    """Return the listing rows that match each budget, tagged with its `price_limit`, in a single scan."""
    conditions = {
        limit: (col("price") <= limit) & (col("minimum_nights_avg_ntm") == nights)
        for limit, nights in budgets.items()
    }
    limit_exprs = [when(condition, limit) for limit, condition in conditions.items()]
    # A row can match multiple budgets only if they have the same minimum stay.
    limits = (
        coalesce(*limit_exprs)
        if len(set(budgets.values())) == len(budgets)
        else explode(array(*limit_exprs))
    )
    matches = listings.where(reduce(operator.or_, conditions.values())).withColumn(
        "price_limit", limits
    )
    return matches.where(col("price_limit").isNotNull()).select(
        "price_limit", "row_id", *STAY_COLUMNS
    )


def rank_stays_by_price(
    listings: DataFrame, budgets: Mapping[int, int] = BUDGETS
) -> DataFrame:
    """Rank the stays within each budget by ascending price, adding a `position` column."""
    stays = filter_stays_by_budget(listings, budgets)
    numbered = with_running_columns(
        stays, ["price_limit"], ["price", "id", "row_id"], number="position"
    )
    return numbered.select("price_limit", "position", *STAY_COLUMNS)


def count_large_listings(
    listings: DataFrame,
    *,
    zip_range: tuple[int, int] | None = None,
    city: str | None = None,
    bedrooms_above: int = 2,
) -> DataFrame:
    """Count large listings in an inclusive zip code range, falling back to `city` if no valid range is given."""
    if zip_range is not None and zip_range[0] >= 0 and zip_range[1] > 0:
        in_area = as_double(col("zipcode")).between(*zip_range)
    elif city:
        in_area = col("city") == city
    else:
        raise ValueError("Give a valid range of zip codes or a city.")
    return listings.where((col("bedrooms") > bedrooms_above) & in_area).agg(
        count("*").alias("n_listings")
    )


def most_reviewed(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` rows by `number_of_reviews`."""
    valid_listings = listings.where(col("number_of_reviews") >= 0).select(
        "row_id", "id", "number_of_reviews", "property_type", "city", "state"
    )
    return top_rows(
        valid_listings, [desc("number_of_reviews"), "id", "row_id"], k
    ).drop("row_id")


def strict_share(listings: DataFrame) -> DataFrame:
    """Count recently updated houses, with the number and percentage that have a strict cancellation policy."""
    n_recent = count("*")
    n_strict = count_if(views.is_strict())
    return listings.where(views.is_recent_house()).agg(
        n_recent.alias("n_recent"),
        n_strict.alias("n_strict"),
        percentage(n_strict, n_recent).alias("pct_strict"),
    )


def mean_response_rate(
    listings: DataFrame, price_above: float = views.PREMIUM_PRICE
) -> DataFrame:
    """Compute the mean of the valid host response rates for rows priced above `price_above`."""
    return listings.where(views.is_rated_premium(price_above)).agg(
        avg("host_response_rate").alias("avg_response_rate")
    )


def latest_reviews(
    listings: DataFrame,
    reviews: DataFrame,
    *,
    city: str = CITY,
    property_type: str = "House",
    bedrooms_above: int = 3,
    details: Sequence[str] = ("reviewer_id", "reviewer_name", "comments"),
) -> DataFrame:
    """Return the latest review, with its `details` columns, for each reviewed listing that matches the filters.

    Reviews are reduced to one per listing before the join to avoid skew from heavily reviewed listings.
    """
    homes = listings.where(
        (col("city") == city)
        & (col("property_type") == property_type)
        & (col("bedrooms") > bedrooms_above)
    ).select(col("id").alias("listing_id"), "row_id", "host_name")
    candidates = reviews.select("listing_id", *views.REVIEW_ORDER, *details)
    latest = latest_per_key(
        joins.prefilter_by_keys(candidates, homes.select("listing_id")),
        ["listing_id"],
        views.REVIEW_ORDER,
    )
    hosts = latest_per_key(homes, ["listing_id"], ["row_id"])
    return hosts.join(latest, "listing_id").select(
        col("listing_id").alias("id"),
        "host_name",
        col("id").alias("review_id"),
        col("date").alias("review_date"),
        *details,
    )


def top_traveller_stays(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the locations where the guest with the most reviews stayed, numbered in date order.

    The guest is selected before the join, so reviews with no matching listing are counted but produce no rows.
    """
    top_reviewer_id, n_reviews = most_frequent(reviews, "reviewer_id").first() or (
        None,
        0,
    )
    guest_reviews = reviews.where(col("reviewer_id") == top_reviewer_id).select(
        "listing_id", *views.REVIEW_ORDER, "reviewer_name"
    )
    locations = listings.select(
        col("id").alias("listing_id"),
        col("row_id").alias("listing_row_id"),
        views.location(),
    )
    if n_reviews <= joins.ROWS_FOR_ONE_TASK:
        with_traveller = guest_reviews.withColumn(
            "traveller", F.min("reviewer_name").over(Window.partitionBy())
        )
        joined = locations.join(broadcast(with_traveller), "listing_id")
    else:
        guest_reviews = materialize_as_table(guest_reviews)
        with_traveller = guest_reviews.withColumn(
            "traveller", guest_reviews.agg(F.min("reviewer_name")).scalar()
        )
        joined = joins.salted_join(
            with_traveller,
            locations,
            ["listing_id"],
            hot_right=joins.detect_hot_keys(locations, ["listing_id"]),
        )
    numbered = with_running_columns(
        materialize_as_table(joined),
        [],
        [*views.REVIEW_ORDER, "listing_row_id"],
        number="seq",
    )
    return numbered.select("seq", "traveller", "reviewer_name", "date", "location")


@query
def affordable_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stays by ascending price within three budgets, each defined by a price limit and a minimum stay."""
    return rank_stays_by_price(read_listings(spark, data_dir))


@query
def count_by_zip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with more than two bedrooms in central Portland's zip codes."""
    return count_large_listings(
        read_listings(spark, data_dir), zip_range=CITY_ZIP_RANGE
    )


@query
def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Portland listings with more than two bedrooms."""
    return count_large_listings(read_listings(spark, data_dir), city=CITY)


@query
def most_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five listings by `number_of_reviews`."""
    return most_reviewed(read_listings(spark, data_dir))


@query
def strict_policy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of recently updated houses with a strict cancellation policy."""
    return strict_share(read_listings(spark, data_dir))


@query
def premium_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean host response rate for listings priced above 1000 per night."""
    return mean_response_rate(read_listings(spark, data_dir))


@query
def latest_review_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each Portland house with more than three bedrooms."""
    return latest_reviews(read_listings(spark, data_dir), read_reviews(spark, data_dir))


@query
def frequent_traveller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations where the guest with the most reviews stayed, numbered in date order."""
    return top_traveller_stays(
        read_listings(spark, data_dir), read_reviews(spark, data_dir)
    )
