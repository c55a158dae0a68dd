"""Streaming ingestion of CSV files from a landing folder and of links from refetched pages."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    substring_index,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayframe.ingest.archives import storage_path
from stayframe.ingest.ledger import FileLedger
from stayframe.sources.catalogue import extract_page_links
from stayframe.sources.csv_files import read_csv_files
from stayframe.sources.folders import FileSet, list_files
from stayframe.storage.folders import qualify_path
from stayframe.storage.tables import StoredTable
from stayframe.streaming.job import (
    StreamingAggregate,
    StreamJob,
    foreach_labelled_batch,
)
from stayframe.workspace import materialize_as_table, temporary_folder

# Spark's file source ignores files much older than the newest one, so set maxFileAge high enough to disable that.
_FILE_STREAM_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "maxFileAge": "36500d",
    "recursiveFileLookup": "true",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FolderImport(StreamJob):
    """Ingests each CSV file that lands directly in `landing_dir` into a table, exactly once.

    `fields` maps column names to types. A file must be fully written before it gets its '.csv' extension.
    Spark's file source discovers new files, so each micro-batch contains only those. It ignores names starting
    with '_' or '.'; these hidden files are loaded on each job start instead and tracked in a ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing_dir: str,
        fields: Mapping[str, str],
        table: StoredTable,
    ):
        super().__init__(spark, folder)
        self.inbox = qualify_path(spark, landing_dir)
        self.fields = fields
        self.table = table
        self._hidden = FileLedger(table, f"{folder}/ledger")

    def arrivals(self) -> DataFrame:
        """Return this job's input stream: the `path` and `size` of each new file. File contents are not read."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.inbox)
        files_df = self.spark.readStream.load(
            escaped_path, "binaryFile", _BINARY_FILE_SCHEMA, **_FILE_STREAM_OPTIONS
        )
        file_name = substring_index("path", "/", -1)
        is_top_level = col("path") == concat(lit(f"{self.inbox}/"), file_name)
        return files_df.where(is_top_level).select(
            file_name.alias("path"), col("length").alias("size")
        )

    def start(self, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
        hidden_files = (
            list_files(self.spark, self.inbox)
            .ending(".csv")
            .where(col("path").rlike("^[_.]"))
        )
        pending_files = self._hidden.pending(hidden_files)
        if not (pending_files.listing.isEmpty() and self.table.exists()):
            self._hidden.load(pending_files, read_csv_files(pending_files, self.fields))
        return super().start(stream_df, **trigger)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"import": foreach_labelled_batch(stream_df, self._import)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _import(self, files_df: DataFrame, batch_label: str) -> None:
        # Scope the label to this job, since other jobs may write to the same table with the same batch IDs.
        label = f"{uuid.uuid5(uuid.NAMESPACE_URL, qualify_path(self.spark, self.folder)).hex}-{batch_label}"
        with temporary_folder(self.spark, "batch") as temp_dir:
            new_files = FileSet(self.inbox, materialize_as_table(files_df, temp_dir))
            self.table.insert(read_csv_files(new_files, self.fields), label)


class LinkQueue(StreamJob):
    """Queues deduplicated archive links from catalogue pages and tracks each link's first/last seen time and page count."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sightings = StreamingAggregate(spark, f"{folder}/sightings", ["url"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        links_df = stream_df.select(
            "fetched_at",
            explode(array_distinct(extract_page_links(col("html")).url)).alias("url"),
        )
        new_links_df = (
            links_df.select("url")
            .dropDuplicates()
            .withColumn("path", storage_path(col("url")))
        )
        link_stats_df = links_df.groupBy("url").agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("n_pages"),
        )
        return {
            "queue": new_links_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/queue"
            ),
            "sightings": self._sightings.follow(link_stats_df),
        }

    def queue(self) -> DataFrame:
        """Return the `url` and storage `path` of every link queued so far."""
        return self.spark.read.schema("url string, path string").parquet(
            f"{self.folder}/queue"
        )

    def result(self) -> DataFrame:
        return self._sightings.read()
