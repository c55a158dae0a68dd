"""Geospatial queries that locate listings by coordinates rather than by reported place names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from stayframe.functions.numbers import is_finite
from stayframe.operators.polygons import join_points_to_shapes
from stayframe.operators.proximity import sum_within_radius
from stayframe.plans.views import current_listings, has_valid_coordinates, read_listings
from stayframe.registry import query
from stayframe.sources.tables import read_table


def assign_neighbourhoods(listings: DataFrame, shapes: DataFrame) -> DataFrame:
    """Left join each current listing to every polygon that contains it. Unmatched listings appear once with nulls."""
    points = current_listings(listings, "longitude", "latitude")
    matched = join_points_to_shapes(
        points, shapes.select("shape_id", "neighbourhood", "geojson")
    )
    return points.select("id").join(matched, "id", "left")


def compare_with_neighbours(
    listings: DataFrame, radius_metres: float = 100
) -> DataFrame:
    """For each priced listing, return the count and mean price of other nearby listings of the same room type."""
    valid_listings = current_listings(
        listings, "price", "room_type", "latitude", "longitude"
    ).where(
        (col("price") > 0)
        & is_finite("price")
        & col("room_type").isNotNull()
        & has_valid_coordinates()
    )
    mean_price = try_divide("sum_others", "n_others")
    return sum_within_radius(
        valid_listings, "room_type", "price", radius_metres
    ).select(
        "id",
        "price",
        col("n_others").alias("n_neighbours"),
        mean_price.alias("mean_neighbour_price"),
    )


@query
def listings_in_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to the GeoJSON neighbourhood polygons that contain it."""
    return assign_neighbourhoods(
        read_listings(spark, data_dir),
        read_table(spark, data_dir, "neighbourhood_shapes"),
    )


@query
def nearby_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with the mean for other listings of the same room type within 100 metres."""
    return compare_with_neighbours(read_listings(spark, data_dir))
