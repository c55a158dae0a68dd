"""Parquet tables with atomic append, overwrite and merge operations."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod
from pyspark.sql.types import StructType

from stayframe.operators.joins import broadcast_if_small
from stayframe.storage.folders import (
    VersionedFolder,
    read_text_file,
    total_bytes,
    write_text_file,
)

_SCHEMA_FILE = "_schema.json"
_COMPACTION_THRESHOLD = 0.25
_MAX_PARTS = 512
_KEY_BUCKETS = 1 << 14


class EmptyLoadError(ValueError):
    """Raised when a load that requires rows is empty."""


class StoredTable:
    """A path-based Parquet table, created on first write.

    With `forgetful`, only the labels of recent writes are retained, which is enough to detect a replayed batch.
    """

    def __init__(self, spark: SparkSession, location: str, *, forgetful: bool = False):
        self.spark = spark
        self.folder = VersionedFolder(spark, location, forgetful=forgetful)

    def exists(self) -> bool:
        """Return whether the table has any published writes."""
        return bool(self.folder.published())

    def read(self) -> DataFrame:
        """Read the current snapshot. Rows written before a column was added have null in that column."""
        paths = [part.path for part in self.folder.current()]
        if not paths:
            raise FileNotFoundError(f"There is no table at {self.folder.root}")
        return self.spark.read.schema(self._schema(paths[-1])).parquet(*paths)

    def loads(self) -> dict[str, DataFrame]:
        """Return one DataFrame per write in the current snapshot, keyed by a unique name usable as a label."""
        reader = self.spark.read.schema(self._schema(self.folder.latest()))
        return {
            posixpath.basename(part.path): reader.parquet(part.path)
            for part in self.folder.current()
        }

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows, matching columns by name. The write is skipped if `label` has already been used."""
        self._write(df, label, full=False)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, label, full=True)

    def insert(
        self,
        df: DataFrame,
        label: str = "",
        *,
        id_column: str = "row_id",
        require_rows: bool = False,
    ) -> None:
        """Append rows, assigning each a unique surrogate key greater than all existing ones."""
        new_id = monotonically_increasing_id() + self._last_id(id_column) + 1
        self._write(
            df.select(new_id.alias(id_column), "*"),
            label,
            full=False,
            require_rows=require_rows,
        )

    def drop(self) -> bool:
        """Drop the table and return whether it existed. Files from earlier runs are kept and count as superseded."""
        existed = self.exists()
        if existed:
            self.folder.withdraw()
        return existed

    def _write(
        self, df: DataFrame, label: str, *, full: bool, require_rows: bool = False
    ) -> None:
        if label and self.folder.holds(label):
            return
        appends_to_existing = not full and self.exists()
        schema = (
            _merge_schemas(self._schema(self.folder.latest()), df.schema)
            if appends_to_existing
            else df.schema
        )
        with self.folder.publish(full=full, label=label) as path:
            df.write.parquet(path)
            if require_rows and self.spark.read.schema(schema).parquet(path).isEmpty():
                raise EmptyLoadError(f"No records to load into {self.folder.root}")
            # Store the full table schema with each part so readers don't have to scan every Parquet footer.
            write_text_file(self.spark, f"{path}/{_SCHEMA_FILE}", schema.json())

    def _schema(self, part_path: str) -> StructType:
        return StructType.fromJson(
            json.loads(read_text_file(self.spark, f"{part_path}/{_SCHEMA_FILE}"))
        )

    def _last_id(self, id_column: str) -> int:
        for part in reversed(self.folder.current()):
            max_id = (
                self.spark.read.schema(f"{id_column} bigint")
                .parquet(part.path)
                .agg(F.max(id_column))
                .first()[0]
            )
            if max_id is not None:
                return max_id
        return 0


def _merge_schemas(existing_schema: StructType, new_schema: StructType) -> StructType:
    """Append new columns to the existing schema, rejecting changes to a column's type or the case of its name."""
    fields_by_name = {field.name.lower(): field for field in existing_schema}
    for field in new_schema:
        existing_field = fields_by_name.setdefault(field.name.lower(), field)
        if existing_field.simpleString() != field.simpleString():
            raise ValueError(
                f"Can't append {field.simpleString()} to a table that has {existing_field.simpleString()}"
            )
    return StructType(list(fields_by_name.values()))


class MergedTable:
    """A merge-on-read table with one row per key, where the cost of an upsert scales with the size of the changes.

    `combine` reduces any mix of old and new rows to the current rows, regardless of order or
    grouping; typically it keeps the latest row per key. A merge writes only a delta,
    and reads combine the base with the deltas. The table is compacted every `compact_every` merges, unless
    the deltas are still too small relative to the base to justify a full rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self.stored = StoredTable(spark, location, forgetful=True)
        self.combine = combine
        self.compact_every = compact_every

    def exists(self) -> bool:
        """Return whether anything has been merged yet."""
        return self.stored.exists()

    def read(self) -> DataFrame:
        """Read the current merged rows. Immediately after a compaction this is a plain scan."""
        has_deltas = len(self.stored.folder.current()) > 1
        return self.combine(self._uncombined()) if has_deltas else self._uncombined()

    def merge(self, changes_df: DataFrame, label: str = "") -> None:
        """Upsert `changes_df`. The write is skipped if `label` was used recently."""
        self.stored.append(self._arranged(self.combine(changes_df)), label)
        if self._is_due():
            self.compact()

    def compact(self) -> None:
        """Rewrite the base and its deltas as a single merged snapshot."""
        self.stored.replace(self._arranged(self.read()))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _uncombined(self) -> DataFrame:
        return self.stored.read()

    def _is_due(self) -> bool:
        base_path, *delta_paths = (part.path for part in self.stored.folder.current())
        if not delta_paths or len(delta_paths) % self.compact_every:
            return False
        get_size = partial(total_bytes, self.stored.spark)
        return (
            len(delta_paths) >= _MAX_PARTS
            or sum(map(get_size, delta_paths))
            >= get_size(base_path) * _COMPACTION_THRESHOLD
        )


class KeyedTable(MergedTable):
    """A `MergedTable` clustered by a hash of `key`, so that looking up a small set of keys is cheap."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: Callable[[DataFrame], DataFrame],
        key: str,
    ):
        super().__init__(spark, location, combine)
        self.key = key

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored, uncombined rows for the keys in `lookup_df`, pruning row groups by bucket."""
        keys_df = lookup_df.select(self.key)
        bucket_ids = ", ".join(
            str(bucket)
            for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        )
        candidates_df = (
            self.stored.read()
            .where(f"_bucket IN ({bucket_ids or 'NULL'})")
            .drop("_bucket")
        )
        return candidates_df.join(broadcast_if_small(keys_df), self.key, "left_semi")

    def _bucket(self) -> Column:
        return pmod(F.hash(self.key), lit(_KEY_BUCKETS))

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Unlike repartition, the rebalance hint splits buckets that are skewed by a hot key.
        bucketed_df = df.withColumn("_bucket", self._bucket()).hint(
            "rebalance", col("_bucket")
        )
        return bucketed_df.sortWithinPartitions("_bucket")

    def _uncombined(self) -> DataFrame:
        return self.stored.read().drop("_bucket")
