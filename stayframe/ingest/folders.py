"""Import a folder of CSV and JSON files into a typed table, and report the status of each file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, when, zeroifnull

from stayframe.functions.json_values import get_typed_value
from stayframe.functions.text import file_extension
from stayframe.operators.documents import union_by_name
from stayframe.operators.joins import broadcast_if_small
from stayframe.operators.records import explode_cells, parse_fields, to_typed_records
from stayframe.session import run_in_parallel
from stayframe.sources.csv_files import read_csv_files
from stayframe.sources.encodings import convert_to_utf8
from stayframe.sources.folders import FileSet, list_files, read_texts
from stayframe.sources.json_files import parse_json_documents, json_object_records
from stayframe.storage.tables import StoredTable
from stayframe.workspace import materialize, temporary_folder


def parse_folder_records(
    files: FileSet, fields: Mapping[str, str], *, numbered: bool = False
) -> DataFrame:
    """Parse '.csv' files into typed records, plus one record per '.json' file that holds a valid object.

    Each has its source `path`, the declared `fields`, an `extra` map of other fields, and a `record_no` if `numbered`.
    """
    string_schema = dict.fromkeys(fields, "string")

    def read_records(suffix: str) -> DataFrame:
        if suffix == ".csv":
            return read_csv_files(
                files.ending(suffix), string_schema, numbered=numbered
            )
        records = to_typed_records(
            json_object_records(read_texts(files.ending(suffix)), fields), string_schema
        )
        return records.withColumn("record_no", lit(1)) if numbered else records

    # Run both readers in parallel, since each first blocks on a Spark job that sizes its files.
    csv_records, json_records = run_in_parallel(
        files.listing.sparkSession, read_records, [(".csv",), (".json",)]
    )
    return parse_fields(csv_records.unionByName(json_records), fields)


def read_folder(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """Read a folder's CSV and JSON records as `path`, `record_no` and a map of non-empty `fields`."""
    records = parse_folder_records(
        list_files(spark, folder, recursive=recursive), {}, numbered=True
    )
    return records.withColumnRenamed("extra", "fields")


def import_folder(
    folder: str,
    table: StoredTable,
    fields: Mapping[str, str],
    *,
    recursive: bool = False,
) -> None:
    """Append a folder's typed records to a table, each with its source `path` and a new `row_id`.

    Records are not deduplicated, so importing a folder twice stores them twice. A missing folder, or one
    with no records, raises an error and leaves the table unchanged. Records are not shuffled.
    """
    table.insert(
        parse_folder_records(
            list_files(table.spark, folder, recursive=recursive), fields
        ),
        require_rows=True,
    )


def import_any_encoding(
    folder: str,
    table: StoredTable,
    fields: Mapping[str, str],
    *,
    recursive: bool = False,
) -> None:
    """Append the records, if any, of files that may start with a UTF-8 or UTF-16 byte order mark (BOM).

    Records are stored as in `import_folder`, with additional `record_no` and `encoding` columns.
    """
    files = list_files(table.spark, folder, recursive=recursive).where(
        col("path").rlike(r"\.(csv|json)\z")
    )
    with temporary_folder(table.spark, "utf8") as utf8_folder:
        records = (
            parse_folder_records(part, fields, numbered=True).join(
                broadcast_if_small(part.listing.drop("size")), "path"
            )
            for part in convert_to_utf8(files, utf8_folder)
        )
        table.insert(union_by_name(records))


def build_import_report(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """Report each file's `extension`, import `status` and `n_records` without loading the folder.

    The status is 'imported', 'empty' (CSV), 'invalid' (JSON) or 'unsupported'. A summary row with a
    null `path` holds the total record count and the folder's status, 'imported' or 'failed'.
    """
    files = list_files(spark, folder, recursive=recursive)
    counts = parse_folder_records(files, {}).groupBy("path").count()
    extension = file_extension(col("path"))
    has_records = col("n_records") > 0
    status = (
        when(has_records, "imported")
        .when(extension == ".csv", "empty")
        .when(extension == ".json", "invalid")
        .otherwise("unsupported")
    )
    per_file = materialize(
        files.listing.join(counts, "path", "left")
        .withColumn("n_records", zeroifnull("count"))
        .select(
            "path", extension.alias("extension"), status.alias("status"), "n_records"
        )
    )
    total = per_file.agg(zeroifnull(F.sum("n_records")).alias("n_records"))
    summary = total.withColumn(
        "status", when(has_records, "imported").otherwise("failed")
    )
    return per_file.unionByName(summary, allowMissingColumns=True)


def read_raw_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read every non-empty CSV cell in a folder tree, with its file path, record number and header."""
    records = read_csv_files(
        list_files(spark, folder, recursive=True).ending(".csv"), numbered=True
    )
    return (
        explode_cells(records)
        .where(col("cell") != "")
        .select("path", "record_no", "position", "field", "cell")
    )


def stage_records(folder: str, table: StoredTable, *, recursive: bool = False) -> None:
    """Append a folder's untyped CSV records to a staging table, for profiling and validation before loading."""
    records = read_csv_files(
        list_files(table.spark, folder, recursive=recursive).ending(".csv")
    )
    table.insert(
        records.withColumnRenamed("path", "source_file"),
        id_column="record_id",
        require_rows=True,
    )


def import_documents(folder: str, table: StoredTable) -> None:
    """Store each JSON file in a folder tree as a single variant value, or null if the file is invalid."""
    table.append(
        parse_json_documents(
            read_texts(list_files(table.spark, folder, recursive=True).ending(".json"))
        )
    )


def extract_listing_summary(documents: DataFrame) -> DataFrame:
    """Extract the host, coordinates and amenity count from stored listing documents."""
    document = col("document")
    return documents.select(
        "path",
        document.isNotNull().alias("is_valid"),
        "n_fields",
        get_typed_value(document, "$.host.id", "bigint").alias("host_id"),
        get_typed_value(document, "$.host.name", "string").alias("host_name"),
        get_typed_value(document, "$.geo.coordinates[0]", "double").alias("longitude"),
        get_typed_value(document, "$.geo.coordinates[1]", "double").alias("latitude"),
        array_size(get_typed_value(document, "$.amenities", "array<variant>")).alias(
            "n_amenities"
        ),
    )
