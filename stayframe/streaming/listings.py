"""Price and policy history per listing, updated incrementally from a stream of scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from stayframe.plans.history import daily_terms, build_terms_history
from stayframe.storage.tables import KeyedTable, MergedTable
from stayframe.streaming.job import StreamJob, foreach_labelled_batch
from stayframe.workspace import materialize_as_table, temporary_folder


class ListingHistory(StreamJob):
    """Maintains an SCD Type 2 table of each listing's prices and cancellation policies, with validity periods.

    A late-arriving scrape may split, merge or renumber a listing's versions. Each micro-batch therefore rebuilds
    the full history of only the affected listings from their stored scrapes, replacing their previous history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._scrapes = KeyedTable(spark, f"{folder}/scrapes", daily_terms, "id")
        self._versions = MergedTable(spark, f"{folder}/versions", _latest_histories)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"history": foreach_labelled_batch(stream_df, self._update)}

    def result(self) -> DataFrame:
        return self._versions.read().drop("batch")

    def _update(self, listings_df: DataFrame, batch_label: str) -> None:
        with temporary_folder(self.spark, "batch") as temp_dir:
            batch_df = materialize_as_table(daily_terms(listings_df), temp_dir)
            self._scrapes.merge(batch_df, batch_label)
            self._versions.merge(
                build_terms_history(self._scrapes.rows_of(batch_df)).withColumn(
                    "batch", lit(batch_label)
                ),
                batch_label,
            )


def _latest_histories(versions: DataFrame) -> DataFrame:
    """Return each listing's versions from the latest batch that updated it, at most one per calendar day."""
    with_latest_batch_df = versions.withColumn(
        "newest", F.max("batch").over(Window.partitionBy("id"))
    )
    return with_latest_batch_df.where("batch = newest").drop("newest")
