"""Spark catalog table operations that handle missing tables gracefully."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stayframe.storage.folders import OwnedFolders, qualify_path

_NAME_PATTERN = re.compile(r"\w+", re.ASCII)


def _is_valid_name(name: str) -> bool:
    if name is None:
        raise ValueError("A name is required.")
    return _NAME_PATTERN.fullmatch(name) is not None


class Warehouse:
    """A catalog namespace of external Parquet tables stored under `location`.

    An invalid table name, such as '', is treated as a missing table. A name of None raises `ValueError`.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        if not _is_valid_name(namespace):
            raise ValueError(f"Not a valid namespace: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        self.location = qualify_path(spark, location)
        self._own = OwnedFolders(spark)
        self._folder_of: dict[str, str] = {}
        escaped_location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{escaped_location}'"
        )

    def full_name(self, name: str) -> str:
        """Return the table's quoted, namespace-qualified SQL identifier."""
        if not _is_valid_name(name):
            raise ValueError(f"Not a valid table name: {name!r}")
        return f"`{self.namespace}`.`{name}`"

    def names(self) -> list[str]:
        """List all table names, in lowercase."""
        tables_df = self.spark.sql(f"SHOW TABLES IN `{self.namespace}`").where(
            "NOT isTemporary"
        )
        return sorted(row.tableName for row in tables_df.collect())

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return _is_valid_name(name) and self.spark.catalog.tableExists(
            self.full_name(name)
        )

    def open(self, name: str) -> DataFrame | None:
        """Return the table as a DataFrame, or None if it doesn't exist."""
        return self.spark.table(self.full_name(name)) if self.exists(name) else None

    def count(self, name: str) -> int:
        """Return the table's row count, or 0 if it doesn't exist."""
        df = self.open(name)
        return 0 if df is None else df.count()

    def create(self, name: str, schema: StructType) -> bool:
        """Create an empty table. Do nothing and return False if it already exists or the name is invalid."""
        if not _is_valid_name(name) or self.exists(name):
            return False
        self.spark.catalog.createTable(
            self.full_name(name), self._new_folder(name), "parquet", schema
        )
        return True

    def append(self, name: str, df: DataFrame) -> bool:
        """Append rows, creating the table if needed. Return False if the name is invalid."""
        if not _is_valid_name(name):
            return False
        if self.exists(name):
            df.write.saveAsTable(self.full_name(name), format="parquet", mode="append")
        else:
            self.save(name, df.write)
        return True

    def save(self, name: str, writer: DataFrameWriter) -> None:
        """Create a table from a writer, which may specify bucketing. The table must not already exist."""
        writer.saveAsTable(
            self.full_name(name), format="parquet", path=self._new_folder(name)
        )

    def drop(self, name: str) -> bool:
        """Drop the table and return whether it existed. Its files are deleted only if this instance created it."""
        if not self.exists(name):
            return False
        if self.spark.catalog.getTable(self.full_name(name)).tableType != "EXTERNAL":
            raise ValueError(
                f"Dropping {name} would delete files that another job wrote."
            )
        self.spark.sql(f"DROP TABLE {self.full_name(name)}")
        if name.lower() in self._folder_of:
            self._own.remove([self._folder_of.pop(name.lower())])
        return True

    def _new_folder(self, name: str) -> str:
        self._folder_of[name.lower()] = self._own.new(f"{self.location}/{name}-")
        return self._folder_of[name.lower()]
