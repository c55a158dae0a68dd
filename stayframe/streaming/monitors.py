"""Streaming metrics: share of strict policies per city and query latency per platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, window
from pyspark.sql.streaming import DataStreamWriter

from stayframe.functions.numbers import percentage
from stayframe.operators.groups import latest_per_key
from stayframe.plans.timings import REPETITION_KEYS, SERIES_KEYS, duration_micros
from stayframe.plans.views import SCRAPE_ORDER, is_recent_house, is_strict
from stayframe.storage.tables import KeyedTable, StoredTable
from stayframe.streaming.job import (
    StreamingAggregate,
    StreamJob,
    foreach_labelled_batch,
)
from stayframe.workspace import materialize_as_table, temporary_folder

_COUNT_COLUMNS = ("n_recent", "n_strict")


class PolicyShares(StreamJob):
    """Publishes each city's share of recently updated houses with a strict policy after every micro-batch.

    When a scrape replaces a listing's current row, the old row's contribution is retracted from its city's
    counts. Only the listings in the batch are therefore fetched and shuffled, regardless of table size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._current = KeyedTable(spark, f"{folder}/current", _latest_scrapes, "id")
        self.table = StoredTable(spark, f"{folder}/table", forgetful=True)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        scrapes = stream_df.where(col("id").isNotNull()).select(
            "id",
            *SCRAPE_ORDER,
            "city",
            when(is_recent_house(), 1).otherwise(0).alias("n_recent"),
            when(is_recent_house() & is_strict(), 1).otherwise(0).alias("n_strict"),
        )
        return {"shares": foreach_labelled_batch(scrapes, self._update)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _update(self, scrapes: DataFrame, batch_label: str) -> None:
        with temporary_folder(self.spark, "batch") as temp_dir:
            self._apply(
                materialize_as_table(_latest_scrapes(scrapes), temp_dir), batch_label
            )

    def _apply(self, batch_df: DataFrame, batch_label: str) -> None:
        counts_df = batch_df.select("city", *_COUNT_COLUMNS)
        if self._current.exists():
            previous_df = _latest_scrapes(self._current.rows_of(batch_df))
            retractions_df = previous_df.select(
                "city", *((-col(name)).alias(name) for name in _COUNT_COLUMNS)
            )
            updated_df = _latest_scrapes(previous_df.unionByName(batch_df)).select(
                "city", *_COUNT_COLUMNS
            )
            counts_df = updated_df.unionByName(retractions_df).unionByName(
                self.table.read().drop("pct_strict")
            )
        city_totals_df = (
            counts_df.groupBy("city")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .where("n_recent > 0")
        )
        # Commit the shares first, so a replay that has to recompute them still sees the rows to retract.
        self.table.replace(
            city_totals_df.withColumn(
                "pct_strict", percentage(col("n_strict"), col("n_recent"))
            ),
            batch_label,
        )
        self._current.merge(batch_df, batch_label)


def _latest_scrapes(scrapes: DataFrame) -> DataFrame:
    return latest_per_key(scrapes, ["id"], SCRAPE_ORDER)


class LatencyWindows(StreamJob):
    """Aggregates successes, failures and latency per query and target over sliding windows, after deduplication."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self.length = window_duration
        self.slide = slide_duration
        self._windows = StreamingAggregate(
            spark, f"{folder}/windows", ["window_start", *SERIES_KEYS]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        repetitions_df = stream_df.dropDuplicates(REPETITION_KEYS).withColumn(
            "micros", duration_micros()
        )
        window_start = window("started_at", self.length, self.slide).start.alias(
            "window_start"
        )
        window_stats_df = repetitions_df.groupBy(window_start, *SERIES_KEYS).agg(
            count("micros").alias("n_ok"),
            count_if(col("micros").isNull()).alias("n_failed"),
            (avg("micros") / 1000).alias("mean_ms"),
            (F.max("micros") / 1000).alias("max_ms"),
        )
        return {"windows": self._windows.follow(window_stats_df)}

    def result(self) -> DataFrame:
        return self._windows.read()
