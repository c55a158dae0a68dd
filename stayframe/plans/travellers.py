"""Guest rankings, itineraries and graph analysis of transitions between stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    stack,
    struct,
    when,
)

from stayframe.operators.graphs import connected_components, pagerank
from stayframe.operators.joins import salted_join, detect_hot_keys
from stayframe.operators.ordering import with_running_columns, rank_descending
from stayframe.plans.views import (
    current_listings,
    current_reviews,
    location,
    read_listings,
    read_reviews,
    stays,
)
from stayframe.registry import query
from stayframe.workspace import materialize, materialize_as_table

_GUEST_KEYS = ["reviewer_id"]


def _with_stay_sequence(visits: DataFrame, **columns) -> DataFrame:
    """Add `columns` using `with_running_columns`, partitioned by guest and ordered by date and review id."""
    return with_running_columns(
        materialize_as_table(visits), _GUEST_KEYS, ["date", "id"], **columns
    )


def rank_guests(reviews: DataFrame) -> DataFrame:
    """Rank guests by review count, keeping each one's minimum `reviewer_name`. Anonymous reviews form one group."""
    totals = reviews.groupBy("reviewer_id").agg(
        count("*").alias("n_reviews"), F.min("reviewer_name").alias("reviewer_name")
    )
    return rank_descending(materialize(totals), "n_reviews", "rank")


def build_itineraries(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Number each guest's stays chronologically, with their location and the days since the previous stay."""
    locations = current_listings(
        listings.withColumn("location", location()), "location"
    )
    visits = (
        stays(reviews, locations, "left")
        .where(col("reviewer_id").isNotNull())
        .drop("listing_id")
    )
    ordered = _with_stay_sequence(
        visits, number="seq", previous={"last_date": col("date")}
    )
    days_since_previous = datediff("date", "last_date").alias("days_since_previous")
    return ordered.select(
        "reviewer_id",
        "seq",
        col("id").alias("review_id"),
        "date",
        "location",
        days_since_previous,
    )


def count_place_transitions(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count transitions between consecutive stays in different locations, per origin-destination pair."""
    locations = current_listings(listings, "smart_location").withColumnRenamed(
        "smart_location", "place"
    )
    visits = stays(reviews, locations).dropna().drop("listing_id")
    ordered = _with_stay_sequence(visits, previous={"last": struct("place", "date")})
    flows = materialize(
        ordered.where(col("last.place") != col("place"))
        .groupBy(col("last.place").alias("from_place"), col("place").alias("to_place"))
        .agg(
            count("*").alias("n_moves"),
            count_distinct("reviewer_id").alias("n_travellers"),
            avg(datediff("date", "last.date")).alias("mean_days"),
        )
    )
    outbound_totals = flows.groupBy("from_place").agg(F.sum("n_moves").alias("leaving"))
    return flows.join(outbound_totals, "from_place").select(
        *flows.columns, (col("n_moves") / col("leaving")).alias("share")
    )


def find_shared_guest_components(reviews: DataFrame) -> DataFrame:
    """Assign each listing to its connected component in the graph of listings linked by shared guests.

    Each of a guest's listings is linked to the one with the minimum id, which avoids generating all pairs.
    """
    visits = reviews.select("reviewer_id", "listing_id").dropna()
    anchors = visits.groupBy("reviewer_id").agg(F.min("listing_id").alias("anchor"))
    edges = salted_join(
        visits.distinct(),
        anchors,
        _GUEST_KEYS,
        hot_left=detect_hot_keys(visits, _GUEST_KEYS),
    )
    nodes = reviews.select(col("listing_id").alias("node")).dropna().distinct()
    components = connected_components(nodes, edges.select("listing_id", "anchor"))
    return components.select(
        col("node").alias("listing_id"), "component", col("size").alias("n_listings")
    )


def compute_listing_pagerank(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each listing's PageRank in the graph of guest transitions between consecutive listings."""
    visits = current_reviews(reviews, "listing_id", "reviewer_id", "date").dropna()
    ordered = _with_stay_sequence(visits, previous={"last": col("listing_id")})
    target = col("listing_id")
    source = when(col("last") != target, col("last"))
    # Emit a transition edge per stay, plus a zero-weight self-loop so that isolated listings are still nodes.
    raw_edges = ordered.select(
        target.alias("target"),
        stack(lit(2), source, lit(1), target, lit(0)).alias("source", "weight"),
    )
    edges = (
        raw_edges.dropna()
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    return pagerank(edges, iterations).withColumnRenamed("node", "listing_id")


@query
def reviewer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's review count, representative name and rank."""
    return rank_guests(read_reviews(spark, data_dir))


@query
def traveller_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveller's numbered stays, with locations and the days between stays."""
    return build_itineraries(
        read_listings(spark, data_dir), read_reviews(spark, data_dir)
    )


@query
def city_to_city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and mean days between stays for each origin-destination pair."""
    return count_place_transitions(
        read_listings(spark, data_dir), read_reviews(spark, data_dir)
    )


@query
def traveller_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of listings linked by shared guests."""
    return find_shared_guest_components(read_reviews(spark, data_dir))


@query
def listing_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score listings by PageRank over travellers' transitions between consecutive stays."""
    return compute_listing_pagerank(read_reviews(spark, data_dir))
