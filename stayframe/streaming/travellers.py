"""Streaming views of guests: a leaderboard of top reviewers, and reviews sessionized into trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lit,
    sequence,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from stayframe.operators.groups import top_rows
from stayframe.operators.joins import salted_join
from stayframe.storage.tables import KeyedTable, StoredTable
from stayframe.streaming.job import StreamJob, foreach_labelled_batch
from stayframe.workspace import materialize_as_table, temporary_folder

TRIP_GAP_DAYS = 14


class Leaderboard(StreamJob):
    """Publishes the guests with the most distinct reviews after each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, size: int = 10):
        super().__init__(spark, folder)
        self.size = size
        self.table = StoredTable(spark, f"{folder}/table", forgetful=True)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_reviews = stream.dropna(subset=["id", "reviewer_id"])
        # A reloaded review is not counted twice, but it may still carry a new reviewer name.
        distinct_reviews = valid_reviews.select("reviewer_id", "id").dropDuplicates()
        combined = distinct_reviews.unionByName(
            valid_reviews.select("reviewer_id", "reviewer_name"),
            allowMissingColumns=True,
        )
        totals = combined.groupBy("reviewer_id").agg(
            F.min("reviewer_name").alias("reviewer_name"),
            count("id").alias("n_reviews"),
        )
        return {"board": foreach_labelled_batch(totals, self._publish)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _publish(self, totals: DataFrame, _batch_label: str) -> None:
        """Re-rank the previous top N with the updated guests, which suffices because counts never decrease."""
        if self.table.exists():
            totals = totals.unionByName(self.table.read().drop("rank"))
        candidates = totals.groupBy("reviewer_id").agg(
            F.min("reviewer_name").alias("reviewer_name"),
            F.max("n_reviews").alias("n_reviews"),
        )
        self.table.replace(
            top_rows(candidates, [desc("n_reviews"), "reviewer_id"], self.size)
        )


class Trips(StreamJob):
    """Sessionizes each guest's reviews into trips, with at most 14 days between consecutive reviews.

    An arbitrarily late review may extend a trip or merge two, which watermarked session windows
    do not support. Each micro-batch reads the history of its own guests, finds the trips affected by
    its dates, and recomputes only those.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._stays = KeyedTable(
            spark, f"{folder}/stays", lambda df: df.distinct(), "reviewer_id"
        )
        self._trips = KeyedTable(
            spark, f"{folder}/trips", _drop_superseded_trips, "reviewer_id"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        stays = stream.dropna(subset=["id", "reviewer_id", "date"]).select(
            "reviewer_id", "date", "id", "listing_id"
        )
        return {"trips": foreach_labelled_batch(stays, self._update)}

    def result(self) -> DataFrame:
        return self._trips.read().drop("batch")

    def _update(self, stays: DataFrame, batch_label: str) -> None:
        with temporary_folder(self.spark, "batch") as temp_dir:
            stays = materialize_as_table(stays, f"{temp_dir}/stays")
            self._stays.merge(stays, batch_label)
            affected_trips = materialize_as_table(
                self._touched_trips(stays), f"{temp_dir}/trips"
            )
            trip_counts = _count_stays(
                affected_trips, self._stays.rows_of(affected_trips)
            )
            self._trips.merge(
                trip_counts.withColumn("batch", lit(batch_label)), batch_label
            )

    def _touched_trips(self, stays: DataFrame) -> DataFrame:
        intervals = stays.select(
            "reviewer_id",
            col("date").alias("first_date"),
            col("date").alias("last_date"),
        )
        intervals = intervals.distinct().withColumn("is_new", lit(True))
        if self._trips.exists():
            existing_trips = self._trips.rows_of(stays).select(
                "reviewer_id", "first_date", "last_date"
            )
            intervals = intervals.unionByName(
                existing_trips.withColumn("is_new", lit(False))
            )
        return _merge_intervals(intervals).where("is_new").drop("is_new")


def _max_preceding_end(*order: Column | str) -> Column:
    """Return the latest end date of a guest's preceding intervals. Partition size is bounded by the date range."""
    preceding_window = (
        Window.partitionBy("reviewer_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("last_date").over(preceding_window)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each guest's date intervals that are at most `TRIP_GAP_DAYS` apart."""
    order = ["first_date", "last_date", "is_new"]
    gap = datediff("first_date", _max_preceding_end(*order))
    trip_no = count_if(col("gap") > TRIP_GAP_DAYS).over(
        Window.partitionBy("reviewer_id").orderBy(*order)
    )
    trips = (
        intervals.withColumn("gap", gap)
        .withColumn("trip_no", trip_no)
        .groupBy("reviewer_id", "trip_no")
    )
    return trips.agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("is_new").alias("is_new"),
    ).drop("trip_no")


def _count_stays(trips: DataFrame, stays: DataFrame) -> DataFrame:
    """Count distinct reviews and listings per trip. Joining on month matches a stay to at most three trips."""
    months = sequence(
        trunc("first_date", "month"), col("last_date"), expr("INTERVAL 1 MONTH")
    )
    candidates = salted_join(
        stays.withColumn("month", trunc("date", "month")),
        trips.withColumn("month", explode(months)),
        ["reviewer_id", "month"],
    )
    matched_stays = candidates.where(
        col("date").between(col("first_date"), col("last_date"))
    )
    return matched_stays.groupBy(*trips.columns).agg(
        count_distinct("id").alias("n_reviews"),
        count_distinct("listing_id").alias("n_listings"),
    )


def _drop_superseded_trips(versions: DataFrame) -> DataFrame:
    """Drop trip versions whose dates are covered by a later version. Trips only grow, so no others are stale."""
    with_max_end = versions.withColumn(
        "reached", _max_preceding_end("first_date", desc("batch"))
    )
    return with_max_end.where(
        col("reached").isNull() | (col("first_date") > col("reached"))
    ).drop("reached")
