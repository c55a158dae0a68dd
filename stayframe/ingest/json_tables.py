"""Load a folder of numbered JSON tables, such as 78listings.json, into typed tables."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, regexp_extract, xxhash64

from stayframe.ingest.ledger import FileLedger
from stayframe.operators.records import to_typed_records
from stayframe.schemas import FIELDS
from stayframe.sources.folders import FileSet, list_files
from stayframe.sources.json_files import json_table_records
from stayframe.sources.json_pieces import read_table_splits
from stayframe.storage.tables import StoredTable


def list_numbered_files(
    spark: SparkSession, folder: str, kind: str, numbers: Iterable[int] | None = None
) -> FileSet:
    """List the files named '<number><kind>.json', optionally filtered to the given `numbers`."""
    files = list_files(spark, folder).where(
        col("path").rlike(rf"^\d+{re.escape(kind)}\.json\z")
    )
    if numbers is None:
        return files
    return files.where(
        regexp_extract("path", r"^\d+", 0).try_cast("bigint").isin(list(numbers))
    )


def read_json_tables(files: FileSet, kind: str) -> DataFrame:
    """Read the files with the 'listings' or 'reviews' schema, adding each row's source `file_name`."""
    records = json_table_records(read_table_splits(files), FIELDS[kind])
    return to_typed_records(
        records.withColumnRenamed("path", "file_name"), FIELDS[kind]
    )


def load_json_tables(
    folder: str, table: StoredTable, kind: str, numbers: Iterable[int] | None = None
) -> None:
    """Append the rows of a folder's numbered files to a table in a single batch, without deduplicating."""
    table.insert(
        read_json_tables(list_numbered_files(table.spark, folder, kind, numbers), kind)
    )


class ResumableLoader:
    """Loads each numbered file into a table exactly once, even across restarts.

    Files are loaded in batches of about `files_per_step`, so an interruption loses at most one batch of work.
    """

    def __init__(self, table: StoredTable, kind: str, files_per_step: int = 100_000):
        self.table = table
        self.kind = kind
        self.files_per_step = files_per_step
        self.ledger = FileLedger(table, f"{table.folder.root}.ledger")

    def run(self, folder: str, numbers: Iterable[int] | None = None) -> int:
        """Load the folder's pending files and return how many were loaded."""
        pending = self.ledger.pending(
            list_numbered_files(self.table.spark, folder, self.kind, numbers)
        )
        n_pending = pending.listing.count()
        n_batches = math.ceil(n_pending / self.files_per_step)
        for batch in range(n_batches):
            files = pending.where(pmod(xxhash64("path"), n_batches) == batch)
            self.ledger.load(files, read_json_tables(files, self.kind))
        return n_pending

    def report(self) -> DataFrame:
        """Return each loaded file's `file_name`, `kind` and row count in the table (`n_rows`)."""
        files = (
            self.ledger.finished().toDF("file_name").withColumn("kind", lit(self.kind))
        )
        if not self.table.exists():
            return files.withColumn("n_rows", lit(0).cast("bigint"))
        counts = self.table.read().groupBy("file_name").agg(count("*").alias("n_rows"))
        return files.join(counts, "file_name", "left").fillna({"n_rows": 0})
