"""Cluster listings into geographic markets using k-means on their coordinates."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, col, lit, struct, transform

from stayframe.plans.views import current_listings, has_valid_coordinates, read_listings
from stayframe.registry import query
from stayframe.workspace import materialize

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_POINTS_PER_TASK = 1_000_000
_MIN_TASKS = 8
_CENTRE_SCHEMA = "struct<centre_latitude: double, centre_longitude: double>"


def find_centres(listings: DataFrame, k: int) -> list[tuple[float, float]]:
    """Return at most `k` sorted cluster centres, fitted to minimize the sum of squared distances in degrees."""
    location_counts = materialize(listings.groupBy(*_COORDINATE_COLUMNS).count())
    n_locations = location_counts.count()
    if n_locations <= k:
        return sorted(map(tuple, location_counts.select(*_COORDINATE_COLUMNS).take(k)))
    # K-means samples its initial centres per partition, so partitioning must depend only on the data.
    n_partitions = max(_MIN_TASKS, math.ceil(n_locations / _POINTS_PER_TASK))
    partitioned_df = location_counts.repartition(
        n_partitions, *_COORDINATE_COLUMNS
    ).sortWithinPartitions(*_COORDINATE_COLUMNS)
    points = partitioned_df.select(
        array_to_vector(array(*_COORDINATE_COLUMNS)).alias("features"), "count"
    )
    model = KMeans(
        k=k, weightCol="count", seed=0, initSteps=4, maxIter=50, tol=1e-6
    ).fit(points)
    # Round because the least significant digits depend on the order in which partial sums are merged.
    return sorted(
        {
            (round(float(lat), 10), round(float(lon), 10))
            for lat, lon in model.clusterCenters()
        }
    )


def assign_markets(listings: DataFrame, k: int = 20) -> DataFrame:
    """Return the nearest market `cluster` and its centre for each current listing with valid coordinates."""
    valid_listings = materialize(
        current_listings(listings, *_COORDINATE_COLUMNS).where(has_valid_coordinates())
    )
    centre_structs = [
        struct(lit(latitude), lit(longitude))
        for latitude, longitude in find_centres(valid_listings, k)
    ]
    centres = array(*centre_structs).cast(f"array<{_CENTRE_SCHEMA}>")

    def build_distance_struct(centre: Column, cluster_id: Column) -> Column:
        delta_lat = centre.centre_latitude - col("latitude")
        delta_lon = centre.centre_longitude - col("longitude")
        return struct(
            (delta_lat * delta_lat + delta_lon * delta_lon).alias("distance"),
            cluster_id.alias("cluster"),
            centre.alias("centre"),
        )

    assigned_df = valid_listings.withColumn(
        "nearest", array_min(transform(centres, build_distance_struct))
    )
    return assigned_df.select("id", "nearest.cluster", "nearest.centre.*")


@query
def listing_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into 20 geographic markets without relying on city names."""
    return assign_markets(read_listings(spark, data_dir))
