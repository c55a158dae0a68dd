"""Export tables and query results as CSV, JSON and text reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stayframe.functions.text import format_line
from stayframe.plans.questions import BUDGETS, filter_stays_by_budget
from stayframe.plans.timings import PLATFORMS
from stayframe.plans.views import read_listings, read_reviews
from stayframe.registry import query
from stayframe.schemas import REVIEW_FIELDS
from stayframe.session import run_in_parallel
from stayframe.sources.csv_files import read_csv_files
from stayframe.sources.folders import list_files
from stayframe.sources.tables import ensure_parallelism
from stayframe.storage.exports import ReportStore, export_csv, export_numbered_json
from stayframe.workspace import scratch_folder


def format_stay_line() -> Column:
    """Format a stay as a human-readable report line."""
    suffix = when(
        col("accommodates").isNotNull(),
        format_line(", which accommodates %s people", "accommodates"),
    )
    return format_line(
        "Book out at listing #%s in %s - %s%s",
        "id",
        "neighbourhood_cleansed",
        "smart_location",
        suffix,
    )


def write_stay_reports(
    listings_by_target: Mapping[str, DataFrame],
    store: ReportStore,
    budgets: Mapping[int, int] = BUDGETS,
) -> list[tuple[str, str]]:
    """Write one report of stays per target and budget, sorted by price. Return each report's (target, query)."""
    line = format_stay_line()

    def write_report(target: str, limit: int) -> tuple[str, str]:
        stays = filter_stays_by_budget(
            listings_by_target[target], {limit: budgets[limit]}
        )
        store.write(
            target,
            f"stays_{limit}",
            stays.orderBy("price", "id", "row_id").select(line),
        )
        return target, f"stays_{limit}"

    return run_in_parallel(
        store.spark,
        write_report,
        [(target, limit) for target in listings_by_target for limit in budgets],
    )


@query
def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews to CSV, including free-text columns, and read them back with the importer's CSV reader."""
    fields = {"row_id": "bigint", **REVIEW_FIELDS}
    folder = export_csv(
        ensure_parallelism(read_reviews(spark, data_dir)), scratch_folder(spark, "csv")
    )
    return read_csv_files(list_files(spark, folder).ending(".csv"), fields).select(
        *fields
    )


@query
def export_json_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export listings as numbered JSON files for the loader and return each file's row count and row id range."""
    folder = export_numbered_json(
        read_listings(spark, data_dir),
        scratch_folder(spark, "json"),
        "listings",
        ["row_id"],
    )
    exported = spark.read.json(
        folder, schema="row_id bigint", multiLine=True, mode="FAILFAST"
    )
    return exported.groupBy("_metadata.file_name").agg(
        count("*").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )


@query
def write_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one text report of affordable stays per platform and budget, and read the lines back."""
    store = ReportStore(spark, scratch_folder(spark, "reports"))
    return store.read(
        write_stay_reports(
            dict.fromkeys(PLATFORMS, read_listings(spark, data_dir)), store
        )
    )
