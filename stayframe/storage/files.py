"""Executor-side file I/O for cases that Spark's sources and sinks don't support."""

from __future__ import annotations

import errno
import io
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat_ws,
    count,
    split,
    when,
)

from stayframe.storage.folders import make_folder, qualify_path

INVALID_PATH_MESSAGE = "Names no file inside the folder"

# Errors caused by an invalid file path, which are not retryable.
_INVALID_PATH_ERRNOS = {errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST}


class Folder:
    """Executor-side handle to a folder. `location` must be fully qualified, as returned by `qualify_path`."""

    def __init__(self, location: str):
        scheme, _, remainder = location.partition(":")
        if scheme == "file":
            self.file_system = fs.LocalFileSystem()
            self.base = remainder
        else:
            authority, _, path = remainder.removeprefix("//").partition("/")
            self.file_system, root = fs.FileSystem.from_uri(
                f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
            )
            self.base = f"{root.rstrip('/')}/{path}"

    def entries(self, subfolder: str) -> list[fs.FileInfo]:
        """List the files and folders in `subfolder` non-recursively. Pass '' to list this folder."""
        return self.file_system.get_file_info(
            fs.FileSelector(posixpath.join(self.base, subfolder))
        )

    def open(self, path: str) -> io.BufferedReader:
        """Open a file for buffered, seekable reading."""
        return io.BufferedReader(
            self.file_system.open_input_file(f"{self.base}/{path}"), 1 << 16
        )

    def create(self, path: str) -> pa.NativeFile:
        """Create a file for sequential writing. The parent folder must exist."""
        return self.file_system.open_output_stream(
            f"{self.base}/{path}", compression=None
        )

    def write(self, path: str, chunks: Iterable[bytes]) -> int:
        """Atomically create or overwrite a file and return its size. Missing parent folders are created."""
        target_path = f"{self.base}/{path}"
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        self.file_system.create_dir(parent_dir)
        with self.file_system.open_output_stream(temp_path, compression=None) as stream:
            size = sum(map(stream.write, chunks))
        try:
            self.file_system.move(temp_path, target_path)
        except OSError:
            self.file_system.delete_file(temp_path)
            raise
        return size


def normalize_relative_path(path: Column) -> Column:
    """Resolve '.', '..' and empty segments. Return null if the path escapes its folder or is not a valid file path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1))
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = aggregate(split(path, "/"), array().cast("array<string>"), apply_segment)
    return when(~path.rlike(r"(^|/)\.{0,2}\z|\x00"), array_join(segments, "/"))


def save_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's `body` to its relative `path` under `folder`, on the executors.

    Files are written when the returned DataFrame is evaluated. It contains the `path` and `problem`
    of each file with an invalid path. Other errors fail the task.
    """
    make_folder(files_df.sparkSession, folder)
    normalized_df = files_df.select(
        "path",
        normalize_relative_path(col("path")).alias("file"),
        col("body").cast("binary"),
    )
    return normalized_df.mapInArrow(
        partial(_save_batches, qualify_path(files_df.sparkSession, folder)),
        "path string, problem string",
    )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Run `save_files` eagerly, then raise `OSError` if any file could not be written."""
    failed_df = save_files(files_df, folder)
    failed_count, sample_error = failed_df.agg(
        count("*"), F.min(concat_ws(": ", "path", "problem"))
    ).first()
    if failed_count:
        raise OSError(
            f"{failed_count} files could not be saved under {folder}, such as {sample_error}"
        )


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the Arrow record batches as a tuple of Python values."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _save_batches(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(location)
    for path, normalized_path, body in rows_of(batches):
        if error_message := _try_write_file(folder, normalized_path, body):
            yield pa.record_batch(
                {"path": pa.array([path], pa.string()), "problem": [error_message]}
            )


def _try_write_file(folder: Folder, path: str | None, body: bytes) -> str | None:
    if path is None:
        return INVALID_PATH_MESSAGE
    try:
        folder.write(path, [body])
    except OSError as error:
        if error.errno not in _INVALID_PATH_ERRNOS:
            raise
        return os.strerror(error.errno)
    return None
