"""Example queries, one for each document store operation.

Most of these operations are plain Spark and need no helper. This module shows the Spark equivalent of
each on the project's tables, including how to handle nulls, NaN, ties and missing fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    nanvl,
    size,
    transform,
)

from stayframe.functions import cells, json_values, text
from stayframe.functions.numbers import is_above, is_at_least, percentage
from stayframe.ingest.archives import storage_path
from stayframe.operators import documents, groups
from stayframe.operators.ordering import with_running_columns
from stayframe.operators.records import to_typed_records, with_fields
from stayframe.plans import suite, timings, views
from stayframe.plans.questions import CITY, count_large_listings
from stayframe.plans.views import read_listings, read_reviews
from stayframe.registry import query
from stayframe.schemas import LISTING_FIELDS
from stayframe.sources.json_files import parse_json_documents, json_table_records
from stayframe.sources.tables import count_rows, read_table, ensure_parallelism
from stayframe.storage.tables import StoredTable
from stayframe.workspace import scratch_folder


def _read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "import_files").where(
        col("path").endswith(".json")
    )


def _read_json_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "json_exports")
    ).withColumnRenamed("file_name", "path")


def _read_timing_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return timings.get_successful_samples(timings.read_timings(spark, data_dir))


# Reading and projecting


@query
def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the listings table."""
    return read_listings(spark, data_dir)


@query
def read_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all JSON tables, in either supported format, and return each row as a map of its populated fields."""
    records = to_typed_records(
        json_table_records(_read_json_tables(spark, data_dir), {}), {}
    )
    return records.select(col("path").alias("file_name"), col("extra").alias("fields"))


@query
def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each listing's size columns. Columns missing from the schema do not raise an error."""
    return documents.project(
        read_listings(spark, data_dir),
        ["id", "bedrooms", "accommodates", "square_feet"],
    )


@query
def project_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of the minimum stay at each listing."""
    cost = nanvl(col("price") * col("minimum_nights_avg_ntm"), lit(None))
    return read_listings(spark, data_dir).select(
        "row_id", col("id").alias("listing_id"), cost.alias("least_cost")
    )


@query
def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested host name from each JSON file, if present."""
    host_name = json_values.get_typed_value(col("document"), "$.host.name", "string")
    return parse_json_documents(_read_json_files(spark, data_dir)).select(
        "path", host_name.alias("host_name")
    )


# Filtering


@query
def filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that can be booked for a single night."""
    return (
        read_listings(spark, data_dir)
        .where(col("minimum_nights_avg_ntm") == 1)
        .select("row_id", "id", "city")
    )


@query
def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced above 1000 per night, excluding NaN prices."""
    return (
        read_listings(spark, data_dir)
        .where(is_above("price", views.PREMIUM_PRICE))
        .select("row_id", "id", "price")
    )


@query
def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced between 50 and 150 per night, inclusive."""
    return (
        read_listings(spark, data_dir)
        .where(col("price").between(50, 150))
        .select("row_id", "id", "price")
    )


@query
def filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Portland houses with more than three bedrooms."""
    condition = (
        (col("city") == CITY)
        & (col("property_type") == "House")
        & (col("bedrooms") > 3)
    )
    return (
        read_listings(spark, data_dir)
        .where(condition)
        .select("row_id", "id", "bedrooms")
    )


@query
def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose calendar was updated today, yesterday or a number of days ago."""
    is_recent = text.matches(
        "calendar_updated", "today|yesterday|days", ignore_case=True
    )
    return (
        read_listings(spark, data_dir)
        .where(is_recent)
        .select("row_id", "id", "calendar_updated")
    )


@query
def filter_valid_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a valid host response rate: not null, negative or NaN."""
    has_valid_rate = is_at_least("host_response_rate", 0)
    return (
        read_listings(spark, data_dir)
        .where(has_valid_rate)
        .select("row_id", "id", "host_response_rate")
    )


@query
def field_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records with and without an `accommodates` value per source file."""
    records = with_fields(read_table(spark, data_dir, "csv_records"), ["accommodates"])
    return records.groupBy("source_file").agg(
        count("accommodates").alias("n_with"),
        count_if(col("accommodates").isNull()).alias("n_without"),
    )


@query
def rows_of_top_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews of the most reviewed listing."""
    reviews = read_reviews(spark, data_dir).select("row_id", "listing_id", "date")
    return groups.rows_of_most_frequent(reviews, "listing_id")


# Aggregating


@query
def count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the listings table, returning 0 if it does not exist."""
    return count_rows(spark, data_dir, "listings")


@query
def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count review rows with a null `reviewer_id`."""
    return (
        read_reviews(spark, data_dir)
        .where(col("reviewer_id").isNull())
        .agg(count("*").alias("n_rows"))
    )


@query
def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean nightly price, ignoring null, negative and NaN prices."""
    return (
        read_listings(spark, data_dir)
        .where(is_at_least("price", 0))
        .agg(avg("price").alias("mean_price"))
    )


@query
def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count review rows per listing. Rows with a null `listing_id` form one group."""
    return (
        read_reviews(spark, data_dir)
        .groupBy("listing_id")
        .agg(count("*").alias("n_rows"))
    )


@query
def group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per host, taking the minimum `host_name` in code point order."""
    return (
        read_listings(spark, data_dir)
        .groupBy("host_id")
        .agg(F.min("host_name").alias("host_name"))
    )


@query
def group_first_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each guest."""
    reviews = read_reviews(spark, data_dir).select(
        "reviewer_id", *views.REVIEW_ORDER, "listing_id"
    )
    return groups.latest_per_key(reviews, ["reviewer_id"], views.REVIEW_ORDER)


@query
def conditional_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of large homes that require guest phone verification, in a single scan."""
    pct_verifying = percentage(count_if("require_guest_phone_verification"), count("*"))
    return (
        read_listings(spark, data_dir)
        .where(col("bedrooms") > 2)
        .agg(pct_verifying.alias("pct_verifying"))
    )


@query
def mean_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the untrimmed mean duration per run, target and query."""
    return timings.compute_run_means(timings.read_timings(spark, data_dir)).drop(
        "started_at"
    )


@query
def trimmed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration per run and series, excluding the fastest and slowest repetitions."""
    trimmed_ms = (groups.trimmed_mean(col("micros")) / 1000).alias("trimmed_ms")
    return (
        _read_timing_samples(spark, data_dir)
        .groupBy("run_id", *timings.SERIES_KEYS)
        .agg(trimmed_ms)
    )


# Ordering


@query
def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each listing's reviews in chronological order, regardless of group size."""
    reviews = read_reviews(spark, data_dir).select("listing_id", *views.REVIEW_ORDER)
    return with_running_columns(
        reviews, ["listing_id"], views.REVIEW_ORDER, number="review_no"
    )


@query
def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive listing rows."""
    valid_listings = (
        read_listings(spark, data_dir)
        .where(is_at_least("price", 0))
        .select("row_id", "id", "price")
    )
    return groups.top_rows(valid_listings, [desc("price"), "row_id"], 10)


@query
def most_frequent_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest with the most review rows."""
    return groups.most_frequent(
        read_reviews(spark, data_dir),
        "reviewer_id",
        F.min("reviewer_name").alias("name"),
    )


# Unions and writes


@query
def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored listings by column name with the raw records, which have `source_file` but no `row_id`."""
    stored = read_listings(spark, data_dir).select("row_id", "id", "city", "bedrooms")
    fields = {name: LISTING_FIELDS[name] for name in ("bedrooms", "city", "id")}
    raw = to_typed_records(read_table(spark, data_dir, "csv_records"), fields).select(
        "source_file", *fields
    )
    return documents.union_by_name([stored, raw])


@query
def union_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count large Portland listings in each platform's stored copy, tagging the results by platform."""
    locations = {name: scratch_folder(spark, "target") for name in timings.PLATFORMS}
    targets = suite.load_targets(
        spark, locations, {"listings": read_listings(spark, data_dir)}
    )
    return suite.query_all_targets(
        targets, lambda listings: count_large_listings(listings, city=CITY), "listings"
    )


@query
def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listings with negative `number_of_reviews` set to null (the source uses -1 for unknown)."""
    is_unknown = col("number_of_reviews") < 0
    table = StoredTable(spark, scratch_folder(spark, "listings"))
    table.replace(
        documents.update_where(
            read_listings(spark, data_dir), is_unknown, {"number_of_reviews": lit(None)}
        )
    )
    return table.read().select("row_id", "id", "number_of_reviews")


@query
def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the review labels, assigning a unique surrogate row id to every row, including duplicates."""
    table = StoredTable(spark, scratch_folder(spark, "judgements"))
    table.insert(read_table(spark, data_dir, "review_labels"))
    return table.read()


# Scalar functions


@query
def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty cells in each raw record. Cells containing only spaces count as non-empty."""
    non_empty_cells = array_compact(transform("cells", cells.empty_to_null))
    return read_table(spark, data_dir, "csv_records").select(
        "record_id", size(non_empty_cells).alias("n_filled")
    )


@query
def strip_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's original price and the same value with the dollar sign stripped."""
    records = with_fields(read_table(spark, data_dir, "csv_records"), ["price"])
    return records.select(
        "record_id", "price", cells.strip_currency(col("price")).alias("amount")
    )


@query
def concat_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each listing's full location, returning null if any component is null."""
    return read_listings(spark, data_dir).select("row_id", views.location())


@query
def file_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files in the import folders by extension."""
    extension = text.file_extension(col("path")).alias("extension")
    return (
        read_table(spark, data_dir, "import_files")
        .groupBy(extension)
        .agg(count("*").alias("n_files"))
    )


@query
def format_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each review as one line of text."""
    line = text.format_line("%s on %s: %s", "reviewer_name", "date", "comments")
    return read_reviews(spark, data_dir).select("row_id", line.alias("line"))


@query
def json_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-level fields in each JSON file, returning null unless it contains a single valid object."""
    return parse_json_documents(_read_json_files(spark, data_dir)).select(
        "path", "n_fields"
    )


@query
def url_to_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each downloaded archive's storage path and parent folder from its URL."""
    archives = read_table(spark, data_dir, "archive_files").select(
        "url", storage_path(col("url")).alias("path")
    )
    return archives.withColumn("folder", text.parent_folder(col("path")))


@query
def elapsed_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each successful repetition in fractional and whole milliseconds."""
    return _read_timing_samples(spark, data_dir).select(
        *timings.REPETITION_KEYS, "ms", floor("ms").alias("whole_ms")
    )
