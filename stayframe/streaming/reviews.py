"""Streaming tables built from a review stream that contains duplicates, updates and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from stayframe.operators.groups import latest_per_key
from stayframe.plans.views import REVIEW_ORDER, current_listings
from stayframe.storage.tables import MergedTable
from stayframe.streaming.job import (
    StreamingAggregate,
    StreamJob,
    foreach_labelled_batch,
)

MAX_LATENESS_DAYS = 30


class CurrentReviews(StreamJob):
    """Upserts the most recently loaded row for each review and counts the rows seen for it.

    The output table doubles as the job's state, so review text is not duplicated in a state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergedTable(spark, f"{folder}/table", self._combine)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        reviews = stream.where(col("id").isNotNull()).withColumn(
            "n_seen", lit(1).cast("bigint")
        )
        return {"merge": foreach_labelled_batch(reviews, self.table.merge)}

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop("id", "n_seen").columns), "row_id").alias(
            "last"
        )
        return (
            df.groupBy("id")
            .agg(latest_row, F.sum("n_seen").alias("n_seen"))
            .select("id", "last.*", "n_seen")
        )


class LatestReviews(StreamJob):
    """Maintains the latest review for each listing. A late-arriving older review never overwrites it.

    Hosts are joined from the static `listings` at read time, so a batch's cost depends only on its size.
    """

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        super().__init__(spark, folder)
        self.listings = listings
        self.table = MergedTable(
            spark,
            f"{folder}/table",
            lambda df: latest_per_key(df, ["listing_id"], REVIEW_ORDER),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        reviews = stream.where(col("listing_id").isNotNull()).select(
            "listing_id", *REVIEW_ORDER, "reviewer_name"
        )
        return {"merge": foreach_labelled_batch(reviews, self.table.merge)}

    def result(self) -> DataFrame:
        latest_reviews = self.table.read().select(
            col("listing_id").alias("id"),
            col("id").alias("review_id"),
            col("date").alias("review_date"),
            "reviewer_name",
        )
        return current_listings(self.listings, "host_name").join(latest_reviews, "id")


class DailyReviews(StreamJob):
    """Counts reviews by review date and quarantines late and misdated rows.

    A row is late if it was loaded more than 30 days after its date, and misdated if it was loaded
    before its date or its date is null. Classification depends only on the row, not on a watermark.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = StreamingAggregate(spark, f"{folder}/days", ["date"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lag_days = datediff(col("loaded_at").cast("date"), "date")
        arrival = (
            when(lag_days > MAX_LATENESS_DAYS, "late")
            .when(lag_days >= 0, "on_time")
            .otherwise("misdated")
        )
        classified = stream.withColumn("arrival", arrival)
        daily_counts = classified.groupBy("date").agg(
            *(
                count_if(col("arrival") == status).alias(f"n_{status}")
                for status in ("on_time", "late", "misdated")
            )
        )
        quarantine_writer = classified.where(
            col("arrival") != "on_time"
        ).writeStream.format("parquet")
        return {
            "days": self._days.follow(daily_counts),
            "set_aside": quarantine_writer.option("path", f"{self.folder}/set_aside"),
        }

    def set_aside(self) -> DataFrame:
        """Return the quarantined late and misdated rows with their `arrival` status."""
        return self.spark.read.parquet(f"{self.folder}/set_aside")

    def result(self) -> DataFrame:
        return self._days.read()
