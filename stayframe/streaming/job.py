"""Shared streaming job infrastructure: working folder, checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayframe.operators.groups import latest_per_key
from stayframe.session import default_settings
from stayframe.storage.tables import MergedTable

# There is no watermark, so state grows with the number of keys and must be kept on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoints under `folder`.

    Results are independent of row arrival order, micro-batch boundaries and restarts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job. `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        with default_settings(self.spark, _STATE_SETTINGS):
            return [
                writer.trigger(**trigger or {"processingTime": "500 milliseconds"})
                .option("checkpointLocation", f"{self.folder}/progress/{name}")
                .start()
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def foreach_labelled_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `write_batch` with each micro-batch's new or updated rows and a label that sorts in batch order.

    A batch replayed after a failure gets the same label, which tables use to skip the duplicate write.
    """
    return stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, f"batch{batch_id:012d}")
    )


class StreamingAggregate:
    """Materializes a streaming aggregation as a table, upserting only the rows that change."""

    def __init__(self, spark: SparkSession, location: str, keys: list[str]):
        self._table = MergedTable(
            spark, location, lambda df: latest_per_key(df, keys, ["batch"])
        )

    def follow(self, agg_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts `agg_df` into the table."""
        return foreach_labelled_batch(agg_df, self._store)

    def read(self) -> DataFrame:
        """Return the latest values for each key."""
        return self._table.read().drop("batch")

    def _store(self, changes_df: DataFrame, batch_label: str) -> None:
        # Rewriting a replayed batch is idempotent, whereas skipping it would leave its state uncommitted.
        self._table.merge(changes_df.withColumn("batch", lit(batch_label)))
