"""List a folder's files as a DataFrame, and read small files in full.

Spark's file sources skip empty files and names that start with '_' or '.', but ingestion has to account
for those too. A DataFrame listing can also be joined, for example against already processed files.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stayframe.operators.documents import union_by_name
from stayframe.storage.files import Folder, rows_of
from stayframe.storage.folders import resolve_current_location, is_folder
from stayframe.workspace import materialize_as_table

_MAX_BYTES_PER_TASK = 64 << 20
_MIN_BYTES_PER_TASK = 1 << 20
# Opening a file takes about as long as parsing this many bytes.
_OPEN_COST_BYTES = 16 << 10
# When files must be split, several blocks per task reduce the skew caused by short blocks.
_BLOCKS_PER_TASK = 4
_BATCH_BYTES = 8 << 20
_ENTRIES_PER_BATCH = 10_000


class Workload(NamedTuple):
    """The task count, block size and largest file size used to plan a read."""

    tasks: int
    block_bytes: int
    largest_file: int


@dataclass(frozen=True)
class FileSet:
    """A set of files under `root`. `listing` holds each file's relative `path` and `size` in bytes."""

    root: str
    listing: DataFrame

    def where(self, condition: Column) -> FileSet:
        """Filter the files by a condition on `path` or `size`."""
        return replace(self, listing=self.listing.where(condition))

    def ending(self, suffix: str) -> FileSet:
        """Return the files whose path ends with `suffix` (case-sensitive)."""
        return self.where(col("path").endswith(suffix))

    @cached_property
    def workload(self) -> Workload:
        """Compute the task count and block size for reading these files."""
        file_count, total_bytes, max_file_bytes = (
            self.listing.agg(count("*"), F.sum("size"), F.max("size")).fillna(0).first()
        )
        cost_bytes = total_bytes + file_count * _OPEN_COST_BYTES
        parallelism = self.listing.sparkSession.sparkContext.defaultParallelism
        bytes_per_task = min(
            _MAX_BYTES_PER_TASK,
            max(_MIN_BYTES_PER_TASK, math.ceil(cost_bytes / parallelism)),
        )
        block_bytes = (
            bytes_per_task
            if max_file_bytes <= bytes_per_task
            else bytes_per_task // _BLOCKS_PER_TASK
        )
        return Workload(
            max(1, math.ceil(cost_bytes / bytes_per_task)), block_bytes, max_file_bytes
        )


def list_files(spark: SparkSession, folder: str, *, recursive: bool = False) -> FileSet:
    """List the files in a folder, or in its latest export. Listing runs on the executors, one level at a time."""
    root = resolve_current_location(spark, folder)
    if not is_folder(spark, root):
        raise FileNotFoundError(f"There is no folder {folder}")
    level_dfs = []
    subfolders_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    while True:
        entries_df = subfolders_df.mapInArrow(
            partial(_list_subfolders, root), "path string, size bigint, is_file boolean"
        )
        level_dfs.append(materialize_as_table(entries_df))
        subfolders_df = level_dfs[-1].where(~col("is_file")).select("path")
        if not recursive or subfolders_df.isEmpty():
            return FileSet(
                root, union_by_name(level_dfs).where("is_file").drop("is_file")
            )
        subfolders_df = subfolders_df.repartition(spark.sparkContext.defaultParallelism)


def read_texts(files: FileSet) -> DataFrame:
    """Read each file in full as UTF-8 and return its `path` and `content`."""
    paths_df = files.listing.select("path").repartition(files.workload.tasks)
    return paths_df.mapInArrow(
        partial(_read_texts, files.root), "path string, content string"
    )


def _list_subfolders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    for (subfolder,) in rows_of(batches):
        entries = (
            {
                "path": posixpath.join(subfolder, entry.base_name),
                "size": entry.size or 0,
                "is_file": entry.is_file,
            }
            for entry in folder.entries(subfolder)
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        )
        while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)


def _read_texts(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    buffer = []
    buffered_size = 0
    for (path,) in rows_of(batches):
        with folder.open(path) as stream:
            buffer.append(
                {
                    "path": path,
                    "content": stream.read().decode("utf-8", errors="replace"),
                }
            )
        buffered_size += len(buffer[-1]["content"])
        if buffered_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
