"""Export results as CSV, JSON and text.

Each export atomically replaces the previous one at its location: it is written as the next part of
a `VersionedFolder`, and readers use the latest part. Each writer returns its output folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from stayframe.functions.numbers import is_finite
from stayframe.operators.documents import union_by_name
from stayframe.operators.ordering import with_running_columns
from stayframe.storage.files import write_files
from stayframe.storage.folders import VersionedFolder

# Spark's defaults escape quotes with a backslash and trim cells; RFC 4180 does neither.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def latest_export_path(spark: SparkSession, location: str) -> str:
    """Return the folder containing the latest export at `location`."""
    return VersionedFolder(spark, location).latest()


def export_csv(df: DataFrame, location: str) -> str:
    """Write UTF-8 CSV with a header in every file, dates as yyyy-MM-dd and nulls as empty cells.

    Arrays, maps and structs are serialized as JSON.
    """
    nested_columns = [
        name
        for name, data_type in df.dtypes
        if data_type.startswith(("array", "map", "struct"))
    ]
    df = df.withColumns({name: to_json(name) for name in nested_columns})
    with VersionedFolder(df.sparkSession, location).publish() as folder:
        df.write.options(**_RFC_4180_OPTIONS, **_TIMESTAMP_OPTIONS).csv(
            folder, emptyValue=""
        )
    return folder


def export_json_lines(df: DataFrame, location: str) -> str:
    """Write one JSON object per line, preserving nested structure and null fields."""
    with VersionedFolder(df.sparkSession, location).publish() as folder:
        df.write.options(**_TIMESTAMP_OPTIONS).json(folder, ignoreNullFields=False)
    return folder


def export_text(lines_df: DataFrame, location: str) -> str:
    """Write a single string column as text. Reading the files in name order preserves the row order."""
    with VersionedFolder(lines_df.sparkSession, location).publish() as folder:
        lines_df.write.text(folder)
    return folder


def export_numbered_json(
    df: DataFrame,
    location: str,
    name_suffix: str,
    order: Sequence[str],
    rows_per_file: int = 1_000,
) -> str:
    """Write the rows, sorted by `order`, as JSON array files named 1<name_suffix>.json, 2<name_suffix>.json and so on."""
    sanitized_columns = [
        (
            when(is_finite(name), col(name)).alias(name)
            if data_type in ("float", "double")
            else col(name)
        )
        for name, data_type in df.dtypes
    ]
    documents_df = with_running_columns(df, [], order, number="_number").select(
        "_number",
        to_json(struct(*sanitized_columns), {"ignoreNullFields": "false"}).alias(
            "json"
        ),
    )
    files_df = documents_df.groupBy(
        ceil(col("_number") / rows_per_file).alias("file_no")
    ).agg(sort_array(collect_list(struct("_number", "json"))).alias("documents"))
    path = concat(col("file_no").cast("string"), lit(f"{name_suffix}.json"))
    body = concat(lit("[\n"), array_join("documents.json", ",\n"), lit("\n]\n"))
    with VersionedFolder(df.sparkSession, location).publish() as folder:
        write_files(files_df.select(path.alias("path"), body.alias("body")), folder)
    return folder


class ReportStore:
    """Stores text reports, partitioned by target and query."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def write(self, target: str, query: str, lines_df: DataFrame) -> str:
        """Overwrite one report, even if `lines_df` is empty, leaving the other reports unchanged."""
        return export_text(lines_df, self._place(target, query))

    def read(self, reports: Iterable[tuple[str, str]]) -> DataFrame:
        """Read the given (target, query) reports as rows of `target`, `query` and `line`."""
        return union_by_name(
            self.spark.read.text(
                latest_export_path(self.spark, self._place(target, query))
            ).select(
                lit(target).alias("target"),
                lit(query).alias("query"),
                col("value").alias("line"),
            )
            for target, query in reports
        )

    def _place(self, target: str, query: str) -> str:
        return f"{self.location}/target={quote(target, safe=' ')}/query={quote(query, safe=' ')}"
