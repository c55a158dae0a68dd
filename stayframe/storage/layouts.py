"""Bucketed or sorted copies of tables, which serve the same purpose as database indexes.

A join layout is bucketed and sorted by a key, so joins and aggregations on that key avoid a
shuffle. A ranking layout is sorted by a column in descending order, so a threshold filter on that column
skips most row groups. Layouts are snapshots: drop and recreate them after the source table changes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from stayframe.operators import joins
from stayframe.session import shuffle_partitions
from stayframe.storage.warehouse import Warehouse

JOIN, RANKING = "join", "ranking"
_OVERFLOW = "overflow"


class Layout(NamedTuple):
    """A physical layout of a table, identified by its kind and its bucketing or sort column."""

    kind: str
    column: str


class LayoutManager:
    """Creates, lists, reads and drops the layouts of one table in a warehouse."""

    def __init__(self, warehouse: Warehouse, table: str):
        self.warehouse = warehouse
        self.table = table

    def existing(self) -> list[Layout]:
        """List the table's layouts."""
        return [layout for layout in self._copies() if layout.kind != _OVERFLOW]

    def has(self, kind: str, column: str) -> bool:
        """Return whether the table has this layout."""
        return self.warehouse.exists(self._name(kind, column))

    def create_for_join(
        self, key: str, df: DataFrame | None = None, num_buckets: int | None = None
    ) -> bool:
        """Write a bucketed copy of the table, or of `df` if given. Return False if the layout already exists.

        Each bucket is read by a single task, so hot keys that would exceed a bucket on their own go to
        an unbucketed overflow table, which Spark can split across tasks.
        """
        if self.has(JOIN, key):
            return False
        df = self._source(df)
        num_buckets = num_buckets or shuffle_partitions(df.sparkSession)
        self.warehouse.drop(self._name(_OVERFLOW, key))
        hot_keys = joins.detect_hot_keys(
            df, [key], max(joins.ROWS_FOR_ONE_TASK, df.count() // num_buckets)
        )
        if hot_keys:
            df, overflow_df = joins.split_by_hot_keys(df, [key], hot_keys)
            self.warehouse.append(self._name(_OVERFLOW, key), overflow_df)
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        self.warehouse.save(self._name(JOIN, key), writer)
        return True

    def create_for_ranking(
        self, column: str, df: DataFrame | None = None, tiebreaker: str = "row_id"
    ) -> bool:
        """Write a sorted copy of the table, or of `df` if given. Return False if the layout already exists.

        The unique `tiebreaker` column lets rows with a skewed value span several files.
        """
        if self.has(RANKING, column):
            return False
        sort_cols = [desc_nulls_last(column), tiebreaker]
        sorted_df = (
            self._source(df)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        return self.warehouse.append(self._name(RANKING, column), sorted_df)

    def read_for_join(self, key: str) -> list[DataFrame]:
        """Return the bucketed table, followed by the overflow table if there is one. Their keys are disjoint."""
        overflow_df = self.warehouse.open(self._name(_OVERFLOW, key))
        return [self._read(JOIN, key)] + ([] if overflow_df is None else [overflow_df])

    def read_for_ranking(self, column: str) -> DataFrame:
        """Read the copy of the table sorted by `column`."""
        return self._read(RANKING, column)

    def drop_all(self) -> bool:
        """Drop all layouts, keeping the source table. Return False if there were none."""
        dropped = [
            self.warehouse.drop(self._name(*layout)) for layout in self._copies()
        ]
        return any(dropped)

    def _name(self, kind: str, column: str) -> str:
        return f"{self.table}__{kind}__{column}"

    def _copies(self) -> list[Layout]:
        table_names = self.warehouse.names()
        prefixes = {
            kind: self._name(kind, "").lower() for kind in (JOIN, RANKING, _OVERFLOW)
        }
        return [
            Layout(kind, name.removeprefix(prefix))
            for kind, prefix in prefixes.items()
            for name in table_names
            if name.startswith(prefix)
        ]

    def _read(self, kind: str, column: str) -> DataFrame:
        return self.warehouse.spark.table(
            self.warehouse.full_name(self._name(kind, column))
        )

    def _source(self, df: DataFrame | None) -> DataFrame:
        return (
            self.warehouse.spark.table(self.warehouse.full_name(self.table))
            if df is None
            else df
        )
