"""A durable log of the files ingested into a table, used for exactly-once loading."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame

from stayframe.sources.folders import FileSet
from stayframe.storage.folders import VersionedFolder
from stayframe.storage.tables import StoredTable
from stayframe.workspace import materialize


class FileLedger:
    """Stores the paths of loaded files as Parquet at `location`.

    A load first logs its files and then commits their rows, both under the same label. A file counts
    as loaded only once the table has that label, so its rows become visible and it stops being
    pending in one atomic step.
    """

    def __init__(self, table: StoredTable, location: str):
        self.table = table
        self._entries = VersionedFolder(table.spark, location)

    def finished(self) -> DataFrame:
        """Return the `path` of every loaded file, including files that had no rows."""
        committed_labels = {part.label for part in self.table.folder.published()}
        paths = [
            part.path
            for part in self._entries.published()
            if part.label in committed_labels
        ]
        return self.table.spark.read.schema("path string").parquet(*paths)

    def pending(self, files: FileSet) -> FileSet:
        """Return the files that have not been loaded yet."""
        return replace(
            files,
            listing=materialize(
                files.listing.join(self.finished(), "path", "left_anti")
            ),
        )

    def load(self, files: FileSet, rows: DataFrame) -> None:
        """Atomically insert the rows read from `files` and mark those files as loaded."""
        label = uuid.uuid4().hex
        with self._entries.publish(full=False, label=label) as path:
            files.listing.select("path").write.parquet(path)
        self.table.insert(rows, label)
