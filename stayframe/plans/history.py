"""Listing version history, point-in-time joins and a current-state table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, struct

from stayframe.functions.numbers import nan_to_null
from stayframe.operators.groups import latest_per_key
from stayframe.operators.ordering import as_of_join
from stayframe.plans.views import SCRAPE_ORDER, read_listings, read_reviews
from stayframe.registry import query
from stayframe.storage.tables import MergedTable

TRACKED_COLUMNS = ("price", "cancellation_policy")


def _scrapes(listings: DataFrame) -> DataFrame:
    cleaned = listings.dropna(subset=["id", "last_scraped"]).withColumn(
        "price", nan_to_null("price")
    )
    return cleaned.select("id", "last_scraped", "row_id", *TRACKED_COLUMNS)


def daily_terms(listings: DataFrame) -> DataFrame:
    """Return the tracked columns per listing and scrape date, keeping the most recently loaded row."""
    return latest_per_key(_scrapes(listings), ["id", "last_scraped"], ["row_id"])


def build_terms_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's price and cancellation policy, with validity periods.

    Scrapes are first deduplicated by listing and date, so each window partition has at most one row per day.
    """
    scrapes = daily_terms(listings)
    scrape_window = Window.partitionBy("id").orderBy("last_scraped")
    terms = struct(*TRACKED_COLUMNS)
    versions = (
        scrapes.withColumn("is_new", ~terms.eqNullSafe(lag(terms).over(scrape_window)))
        .withColumn("version_no", count_if("is_new").over(scrape_window).cast("int"))
        .groupBy("id", "version_no", *TRACKED_COLUMNS)
        .agg(
            F.min("last_scraped").alias("valid_from"),
            count("*").cast("int").alias("n_scrapes"),
        )
    )
    valid_to = lead("valid_from").over(Window.partitionBy("id").orderBy("version_no"))
    return versions.select(
        "id",
        "version_no",
        "valid_from",
        valid_to.alias("valid_to"),
        "n_scrapes",
        *TRACKED_COLUMNS,
    )


def join_terms_as_of_review(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each review row to its listing's terms from the latest scrape on or before the review date."""
    scrapes = _scrapes(listings).withColumnsRenamed(
        {"id": "listing_id", "last_scraped": "date"}
    )
    events = reviews.select("row_id", "listing_id", "date")
    return as_of_join(
        events, scrapes, key="listing_id", time="date", tie="row_id", name="scrape"
    ).select(
        *events.columns,
        col("scrape.row_id").alias("listing_row_id"),
        col("scrape.date").alias("last_scraped"),
        *(f"scrape.{column}" for column in TRACKED_COLUMNS),
    )


class CurrentListings:
    """A stored table with the latest row per listing. Late-arriving older scrapes never overwrite newer ones.

    Merges are idempotent and order-independent. Rows with a null id are stored in `without_id`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = MergedTable(
            spark,
            f"{location}/current",
            partial(latest_per_key, keys=["id"], order=SCRAPE_ORDER),
        )
        self.without_id = MergedTable(
            spark, f"{location}/without_id", lambda df: df.dropDuplicates(["row_id"])
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, inserting new listings and updating existing ones only when the incoming row is newer."""
        self.without_id.merge(batch.where(col("id").isNull()))
        self.table.merge(batch.where(col("id").isNotNull()))


@query
def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's price and cancellation policy history from its scrapes."""
    return build_terms_history(read_listings(spark, data_dir))


@query
def review_listing_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the latest scrape of its listing as of the review date."""
    return join_terms_as_of_review(
        read_listings(spark, data_dir), read_reviews(spark, data_dir)
    )
