"""Profile, search, validate and store records that are split into cells but not yet typed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    map_from_entries,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from stayframe.functions.cells import PARSERS, as_double, infer_cell
from stayframe.operators.documents import with_non_inlined_column
from stayframe.operators.records import (
    explode_cells,
    to_typed_records,
    with_entries,
    with_fields,
)
from stayframe.registry import query
from stayframe.schemas import LISTING_FIELDS
from stayframe.sources.tables import read_table, ensure_parallelism
from stayframe.storage.exports import export_text
from stayframe.storage.tables import StoredTable
from stayframe.workspace import scratch_folder

# A listing record is quarantined if any of these fields is present but fails to parse.
VALIDATED_FIELDS = (
    "id",
    "price",
    "bedrooms",
    "number_of_reviews",
    "last_scraped",
    "require_guest_phone_verification",
)


def infer_cell_types(records: DataFrame) -> DataFrame:
    """Infer a type independently for each cell that has a header."""
    cells = explode_cells(records).where(col("position") <= size("cells"))
    typed = cells.withColumn("typed", infer_cell(col("cell")))
    return typed.select("record_id", "position", "field", "typed.*")


def column_types(records: DataFrame) -> DataFrame:
    """Count each field's cells by inferred type, and choose the narrowest column type that fits them all."""
    kinds = ("missing", "int", "double", "string")
    cells = explode_cells(records).where(col("field").isNotNull())
    per_file = cells.groupBy(
        "field", "source_file", infer_cell(col("cell")).kind.alias("kind")
    ).count()
    profile = per_file.groupBy("field").agg(
        count_distinct("source_file").alias("n_files"),
        *(
            F.sum(when(col("kind") == kind, col("count")).otherwise(0)).alias(
                f"n_{kind}"
            )
            for kind in kinds
        ),
    )
    column_type = (
        when(col("n_string") > 0, "string")
        .when(col("n_double") > 0, "double")
        .when(col("n_int") > 0, "bigint")
        .otherwise("string")
    )
    return profile.select(
        "field", column_type.alias("column_type"), *profile.columns[1:]
    )


def compare_header_layouts(records: DataFrame) -> DataFrame:
    """Return each distinct header with the columns added and removed relative to the most common header."""
    names = transform("headers", lambda name: coalesce(name, lit("")))
    per_file = records.groupBy("headers", "source_file").count()
    layouts = per_file.groupBy(names.alias("headers")).agg(
        count_distinct("source_file").alias("n_files"),
        F.sum("count").alias("n_records"),
    )
    most_common = layouts.agg(
        min_by("headers", struct(-col("n_records"), "headers"))
    ).scalar()
    return layouts.withColumn("usual", most_common).select(
        *layouts.columns,
        (col("headers") == col("usual")).alias("is_usual"),
        sort_array(array_except("headers", "usual")).alias("added"),
        sort_array(array_except("usual", "headers")).alias("removed"),
    )


def find_records(
    records: DataFrame, ranges: Mapping[str, tuple[float, float]], fields: Sequence[str]
) -> DataFrame:
    """Filter records by inclusive numeric `ranges`, returning `fields` as string columns.

    As in a document store, non-numeric and missing values fail the predicate without raising an error.
    """
    matches = with_fields(records, {*ranges, *fields})
    for name, (low, high) in ranges.items():
        matches = matches.where(as_double(col(name)).between(low, high))
    return matches.select(*records.drop("headers", "cells").columns, *fields)


def with_validation_errors(
    records: DataFrame,
    fields: Mapping[str, str],
    validated_fields: Sequence[str],
    required: Sequence[str] = ("id",),
) -> DataFrame:
    """Add `problems`, an array of (problem, cell): 'ragged', or the name of a validated field that fails to parse."""

    def build_error(name: str, condition: Column, cell: Column) -> Column:
        return when(condition, struct(lit(name).alias("problem"), cell.alias("cell")))

    errors = [
        build_error(
            "ragged", size("cells") != size("headers"), lit(None).cast("string")
        )
    ]
    for name in validated_fields:
        cell = col(name)
        must_parse = cell.isNotNull() | lit(name in required)
        errors.append(
            build_error(name, must_parse & PARSERS[fields[name]](cell).isNull(), cell)
        )
    validated = with_non_inlined_column(
        with_fields(records, validated_fields),
        "problems",
        array_compact(array(*errors)),
    )
    return validated.select(*records.columns, "problems")


def validate_listings(
    records: DataFrame, clean: StoredTable, quarantine: StoredTable, label: str = ""
) -> None:
    """Write valid records, typed, to `clean`, and invalid records, raw and with their errors, to `quarantine`.

    `label` is an idempotency key: a table that already has a load with that label skips the write.
    """
    validated = with_validation_errors(records, LISTING_FIELDS, VALIDATED_FIELDS)
    quarantine.append(validated.where(size("problems") > 0), label)
    clean.insert(
        to_typed_records(
            validated.where(size("problems") == 0).drop("problems"), LISTING_FIELDS
        ),
        label,
    )


def validate_staged(
    staged: StoredTable, clean: StoredTable, quarantine: StoredTable
) -> None:
    """Validate each load of a staging table exactly once, even across restarts."""
    for name, records in staged.loads().items():
        validate_listings(records, clean, quarantine, label=name)


def append_records(
    records: DataFrame,
    table: StoredTable,
    columns: Sequence[str] = tuple(LISTING_FIELDS),
) -> None:
    """Append untyped records, storing `columns` as string columns and all other fields in the `extra` map.

    Fields that match an existing table column are written to it, and later loads may add new columns.
    """
    reserved_columns = [*records.drop("headers", "cells").columns, "row_id", "extra"]
    existing_columns = (
        table.read().drop(*reserved_columns).columns if table.exists() else []
    )
    table.insert(
        to_typed_records(
            records, dict.fromkeys([*existing_columns, *columns], "string")
        )
    )


def _read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "csv_records"))


@query
def infer_cell_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw cell independently as missing, integer, double or string."""
    return infer_cell_types(_read_staged_records(spark, data_dir))


@query
def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest column type for each raw field, with cell counts by type."""
    return column_types(_read_staged_records(spark, data_dir))


@query
def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each header layout in the imported files differs from the most common one."""
    return compare_header_layouts(read_table(spark, data_dir, "csv_records"))


@query
def row_to_sparse_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with only its non-empty fields, and export the records as JSON Lines."""
    documents = with_entries(_read_staged_records(spark, data_dir))
    export_text(
        documents.select(to_json(map_from_entries("entries"))),
        scratch_folder(spark, "documents"),
    )
    return documents.select("record_id", size("entries").alias("n_fields"), "entries")


@query
def find_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records with a one-night minimum stay, a price from 20 to 700 and a valid review count."""
    ranges = {
        "minimum_nights_avg_ntm": (1, 1),
        "price": (20, 700),
        "number_of_reviews": (0, float("inf")),
    }
    fields = ["id", "price", "city", "accommodates", "square_feet"]
    matches = find_records(_read_staged_records(spark, data_dir), ranges, fields)
    return matches.withColumn("price", as_double(col("price"))).select(
        "record_id", *fields
    )


@query
def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw listing records, and return the validation errors of the quarantined ones."""
    folder = scratch_folder(spark, "validation")
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    validate_listings(
        _read_staged_records(spark, data_dir),
        StoredTable(spark, f"{folder}/listings"),
        quarantine,
    )
    errors = quarantine.read().select("record_id", "source_file", inline("problems"))
    return errors.select("record_id", "problem", "source_file", "cell")
