"""Nested host documents and per-host listing and guest metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from stayframe.functions.numbers import is_at_least
from stayframe.operators.documents import lookup_nested
from stayframe.plans.views import current_listings, read_listings, read_reviews, stays
from stayframe.registry import query
from stayframe.storage.exports import export_json_lines
from stayframe.workspace import materialize, scratch_folder

HOME_FIELDS = ("city", "property_type", "bedrooms")
HOMES_PER_PAGE = 100


def nest_listings_by_host(
    listings: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Nest each host's current listings in a `homes` array sorted by id, with one row per `page` if paginated."""
    current = current_listings(listings, "host_id", "host_name", *HOME_FIELDS)
    homes = materialize(current.where(col("host_id").isNotNull()))
    hosts = homes.groupBy("host_id").agg(
        F.min("host_name").alias("host_name"), count("*").alias("n_listings")
    )
    return lookup_nested(
        hosts,
        homes.drop("host_name"),
        "host_id",
        "homes",
        match_nulls=False,
        page_size=page_size,
    )


def score_hosts(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each host's mean response rate and counts of listings, reviews, guests and returning guests."""
    homes = current_listings(listings, "host_id", "host_response_rate").where(
        col("host_id").isNotNull()
    )
    valid_rate = when(is_at_least("host_response_rate", 0), col("host_response_rate"))
    hosts = homes.groupBy("host_id").agg(
        count("*").alias("n_listings"), avg(valid_rate).alias("avg_response_rate")
    )

    host_stays = stays(reviews, homes.select("id", "host_id"))
    guests = host_stays.groupBy("host_id", "reviewer_id").agg(
        count("*").alias("n"), F.max("date").alias("date")
    )
    has_reviewer_id = col("reviewer_id").isNotNull()
    review_stats = guests.groupBy("host_id").agg(
        F.sum("n").alias("n_reviews"),
        count_if(has_reviewer_id).alias("n_guests"),
        count_if(has_reviewer_id & (col("n") > 1)).alias("n_returning"),
        F.max("date").alias("latest_date"),
    )
    return hosts.join(review_stats, "host_id", "left").fillna(
        0, ["n_reviews", "n_guests", "n_returning"]
    )


@query
def host_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest listings into one document per host, export them as JSON Lines and read them back."""
    documents = nest_listings_by_host(read_listings(spark, data_dir))
    return spark.read.json(
        export_json_lines(documents, scratch_folder(spark, "hosts")),
        schema=documents.schema,
    )


@query
def host_documents_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each host's listings in pages of 100, for hosts with too many to fit in one document."""
    return nest_listings_by_host(read_listings(spark, data_dir), HOMES_PER_PAGE)


@query
def host_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each host's listings, response rate, reviews and returning guests."""
    return score_hosts(read_listings(spark, data_dir), read_reviews(spark, data_dir))
