"""An inverted index from the elements of an array column to the rows that contain them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_distinct, col, explode

from stayframe.storage.tables import StoredTable


class InvertedIndex:
    """Maps each distinct non-null element of a stored table's `column` to the `row_id`s that contain it.

    The index has one part per table load, clustered by element so that lookups can skip most of
    the data. It is stored as a separate table, so index operations never modify the source table.
    """

    def __init__(self, table: StoredTable, column: str):
        self.table = table
        self.column = column
        self._entries = StoredTable(table.spark, f"{table.folder.root}.{column}.index")

    def refresh(self) -> None:
        """Incrementally index the table loads that are not yet indexed."""
        elements = explode(array_distinct(array_compact(self.column))).alias("element")
        for load_label, load_df in self.table.loads().items():
            # Unlike repartition, rebalance splits the skewed partitions caused by very common elements.
            entries_df = load_df.select(elements, "row_id").hint(
                "rebalance", col("element")
            )
            self._entries.append(
                entries_df.sortWithinPartitions("element", "row_id"), label=load_label
            )

    def rows_with(self, elements: Iterable[str]) -> DataFrame:
        """Return the `element` and `row_id` of every match. Raises FileNotFoundError if the index is stale."""
        paths_by_label = {
            part.label: part.path for part in self._entries.folder.published()
        }
        loads = self.table.loads()
        if not loads.keys() <= paths_by_label.keys():
            raise FileNotFoundError(
                f"The index of {self.column} lacks some loads; refresh it first."
            )
        reader = self.table.spark.read.schema(self._entries.read().schema)
        return reader.parquet(
            *(paths_by_label[load_label] for load_label in loads)
        ).where(col("element").isin(*elements))

    def drop(self) -> bool:
        """Drop the index. Returns False if it did not exist."""
        return self._entries.drop()
