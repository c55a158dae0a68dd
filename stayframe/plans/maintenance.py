"""Table maintenance jobs: updates, storage layouts and table lifecycle checks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stayframe.functions.numbers import is_above
from stayframe.operators.documents import union_by_name, update_where
from stayframe.operators.ordering import rank_descending
from stayframe.plans.questions import CITY
from stayframe.plans.views import read_listings, read_reviews
from stayframe.registry import query
from stayframe.session import create_local_df
from stayframe.storage.layouts import LayoutManager
from stayframe.storage.tables import StoredTable
from stayframe.storage.warehouse import Warehouse
from stayframe.workspace import scratch_folder

VERIFICATION_COLUMN = "require_guest_phone_verification"
WELL_REVIEWED_THRESHOLD = 50


def is_large_home(city: str = CITY) -> Column:
    """Return a predicate for listings in `city` with more than two bedrooms and more than two bathrooms."""
    return (col("city") == city) & (col("bedrooms") > 2) & is_above("bathrooms", 2)


def with_verification(listings: DataFrame, city: str = CITY) -> DataFrame:
    """Return the listings with guest phone verification required for large homes in `city`."""
    return update_where(listings, is_large_home(city), {VERIFICATION_COLUMN: lit(True)})


def require_verification(table: StoredTable, city: str = CITY) -> None:
    """Apply `with_verification` to a stored table. Readers see the old rows until all new ones are written."""
    table.replace(with_verification(table.read(), city))


def count_join_pairs(
    listing_parts: Sequence[DataFrame], review_parts: Sequence[DataFrame]
) -> DataFrame:
    """Return the number of (listing row, review row) pairs and the latest review date per listing id.

    Each argument holds the parts of a join layout. Both sides are pre-aggregated and their counts
    multiplied, so the pairs are never materialized and bucketed parts need no shuffle.
    """
    scrape_counts = [
        part.groupBy("id").agg(count("*").alias("n_scrapes")) for part in listing_parts
    ]
    review_counts = [
        part.groupBy("listing_id").agg(
            count("*").alias("n_reviews"), F.max("date").alias("latest_date")
        )
        for part in review_parts
    ]
    joined = union_by_name(
        left.join(right, col("id") == col("listing_id"))
        for left, right in product(scrape_counts, review_counts)
    )
    return joined.select(
        "id", (col("n_scrapes") * col("n_reviews")).alias("n_pairs"), "latest_date"
    )


def smoke_test_table_lifecycle(
    warehouse: Warehouse, name: str, df: DataFrame
) -> DataFrame:
    """Run each lifecycle operation on an unused table name and return the result and row count per step.

    Use this before a real load to verify that the session can create, append to and drop warehouse tables.
    """
    if warehouse.exists(name):
        raise ValueError(f"The table {name} is in use.")
    actions = {
        "exists": lambda: warehouse.exists(name),
        "open": lambda: warehouse.open(name) is not None,
        "create": lambda: warehouse.create(name, df.schema),
        "append": lambda: warehouse.append(name, df),
        "drop": lambda: warehouse.drop(name),
    }
    steps = [
        "exists",
        "open",
        "create",
        "append",
        "create",
        "exists",
        "open",
        "drop",
        "drop",
    ]
    results = [
        (step_no, step, actions[step](), warehouse.count(name))
        for step_no, step in enumerate(steps, 1)
    ]
    return create_local_df(
        warehouse.spark,
        results,
        "step_no int, action string, ok boolean, n_rows bigint",
    )


def _scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark, f"scratch_{uuid.uuid4().hex}", scratch_folder(spark, "warehouse")
    )


@query
def require_phone_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listings with phone verification required for large Portland homes, and flag the changed rows."""
    is_changed = (
        is_large_home() & ~col(VERIFICATION_COLUMN).eqNullSafe(True)
    ).eqNullSafe(True)
    table = StoredTable(spark, scratch_folder(spark, "listings"))
    table.replace(
        with_verification(
            read_listings(spark, data_dir).withColumn("changed", is_changed)
        )
    )
    return table.read().select(
        "row_id", "id", "city", "bedrooms", VERIFICATION_COLUMN, "changed"
    )


@query
def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test the exists, create, append, open, count and drop operations on a listings table."""
    return smoke_test_table_lifecycle(
        _scratch_warehouse(spark), "listings", read_listings(spark, data_dir)
    )


@query
def layout_for_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket listings and reviews by their join key, and count join pairs per listing from the bucketed copies."""
    warehouse = _scratch_warehouse(spark)
    listing_layouts = LayoutManager(warehouse, "listings")
    review_layouts = LayoutManager(warehouse, "reviews")
    listing_layouts.create_for_join("id", read_listings(spark, data_dir))
    review_layouts.create_for_join("listing_id", read_reviews(spark, data_dir))
    return count_join_pairs(
        listing_layouts.read_for_join("id"), review_layouts.read_for_join("listing_id")
    )


@query
def layout_for_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of the listings sorted by `number_of_reviews`, and use it to rank those with at least 50."""
    layouts = LayoutManager(_scratch_warehouse(spark), "listings")
    layouts.create_for_ranking("number_of_reviews", read_listings(spark, data_dir))
    eligible = layouts.read_for_ranking("number_of_reviews").where(
        col("number_of_reviews") >= WELL_REVIEWED_THRESHOLD
    )
    return rank_descending(
        eligible.select("row_id", "id", "number_of_reviews"),
        "number_of_reviews",
        "rank",
    )
