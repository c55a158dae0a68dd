"""Versioned folders made up of numbered parts, each committed atomically.

Spark's overwrite mode deletes existing data before writing, and its append mode can leave partial
output behind. Here each write goes to a new subfolder and is then published by an empty commit marker:

    reviews/000001-full-5be1c0de/        full snapshot, replaces all earlier parts
    reviews/000002-more-0ddba115/        incremental append
    reviews/_published/000001-full-5be1c0de
    reviews/_published/000002-more-0ddba115

A 'gone' marker is a tombstone for all earlier parts. One writer and any number of readers may run concurrently.
"""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

_MARKER_DIR = "_published"
_LABEL_PATTERN = r"[\w-]*"
_MARKER_PATTERN = re.compile(
    rf"/{_MARKER_DIR}/((\d+)-(full|more|gone)-[0-9a-f]{{8}}-?({_LABEL_PATTERN}))"
)


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, including the file system scheme, that Spark resolves the location to."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a folder exists at the location."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isDirectory(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def file_version(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a file's modification time and size, for detecting when it is rewritten."""
    file_system, path = _get_fs_and_path(spark, location)
    status = file_system.getFileStatus(path)
    return status.getModificationTime(), status.getLen()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create the folder and its parents if they don't exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under the location."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


class OwnedFolders:
    """Allocates unique folder paths and deletes only those. All folder deletion in the library goes through here."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: set[str] = set()

    def new(self, prefix: str, suffix: str = "") -> str:
        """Allocate an unused path with eight random hex digits between `prefix` and `suffix`."""
        location = f"{prefix}{uuid.uuid4().hex[:8]}{suffix}"
        if exists(self.spark, location):
            raise FileExistsError(location)
        self._made.add(location)
        return location

    def remove(self, locations: Iterable[str]) -> set[str]:
        """Delete the given folders that this instance owns and return their paths."""
        removed = self._made.intersection(locations)
        for location in removed:
            file_system, path = _get_fs_and_path(self.spark, location)
            file_system.delete(path, True)
        self._made -= removed
        return removed

    def remove_all(self) -> None:
        """Delete every folder that this instance owns."""
        self.remove(self._made)


class Part(NamedTuple):
    """A published write. Its `label` is an idempotency key that lets a job skip writes it has already committed."""

    number: int
    kind: str
    label: str
    path: str


class VersionedFolder:
    """Publishes and lists the parts under `root`.

    Only parts written by this instance are cleaned up. Parts from earlier runs remain until their
    owner deletes them; `superseded` lists them. With `forgetful`, a cleaned-up part's marker is deleted
    too. This keeps markers from accumulating in long-running jobs, but the part's label is no longer tracked.
    """

    def __init__(self, spark: SparkSession, root: str, *, forgetful: bool = False):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.forgetful = forgetful
        self._own = OwnedFolders(spark)

    def published(self) -> list[Part]:
        """Return all parts published since the last tombstone, oldest first."""
        parts = self._history()
        return [
            part
            for part in parts[_last_index_of_kinds(parts, "gone") :]
            if part.kind != "gone"
        ]

    def current(self) -> list[Part]:
        """Return the parts of the current version: the last full snapshot and all later appends."""
        parts = self.published()
        return parts[_last_index_of_kinds(parts, "full") :]

    def superseded(self) -> list[str]:
        """Return the paths of obsolete parts, for a retention job to delete."""
        parts = self._history()
        return [
            part.path
            for part in parts[: _last_index_of_kinds(parts, "full", "gone")]
            if is_folder(self.spark, part.path)
        ]

    def latest(self) -> str:
        """Return the path of the latest part."""
        parts = self.published()
        if not parts:
            raise FileNotFoundError(f"Nothing has been written to {self.root}")
        return parts[-1].path

    def holds(self, label: str) -> bool:
        """Return whether a part with this label has been published."""
        return any(part.label == label for part in self.published())

    @contextmanager
    def publish(self, *, full: bool = True, label: str = "") -> Iterator[str]:
        """Yield a new output path and publish it if the block exits without an error."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-': {label!r}"
            )
        parts = self._history()
        path = self._next_part(parts, "full" if full else "more", label)
        yield path
        self._mark(path)
        if full:
            # Retain the previous version for in-flight readers.
            removed = self._own.remove(
                part.path for part in parts[: _last_index_of_kinds(parts, "full")]
            )
            for removed_path in removed if self.forgetful else ():
                file_system, marker = _get_fs_and_path(
                    self.spark, self._marker(removed_path)
                )
                file_system.delete(marker, False)

    def withdraw(self) -> None:
        """Write a tombstone so that the folder reads as empty, and delete the parts this instance wrote."""
        parts = self._history()
        self._mark(self._next_part(parts, "gone"))
        self._own.remove(part.path for part in parts)

    def _next_part(self, parts: list[Part], kind: str, label: str = "") -> str:
        make_folder(self.spark, f"{self.root}/{_MARKER_DIR}")
        number = parts[-1].number + 1 if parts else 1
        return self._own.new(
            f"{self.root}/{number:06d}-{kind}-", f"-{label}" if label else ""
        )

    def _marker(self, path: str) -> str:
        return f"{self.root}/{_MARKER_DIR}/{posixpath.basename(path)}"

    def _mark(self, path: str) -> None:
        write_text_file(self.spark, self._marker(path), "")
        _log.info("Published %s", path)

    def _history(self) -> list[Part]:
        file_system, marker_dir = _get_fs_and_path(
            self.spark, f"{self.root}/{_MARKER_DIR}"
        )
        if not file_system.isDirectory(marker_dir):
            return []
        # Fetch the listing as a single string to avoid several JVM round trips per marker.
        paths = _java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(marker_dir)
        )
        listing = _java_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            Part(int(number), kind, label, f"{self.root}/{name}")
            for name, number, kind, label in _MARKER_PATTERN.findall(listing)
        )


def is_versioned(spark: SparkSession, location: str) -> bool:
    """Return whether a `VersionedFolder` has ever started a write at the location."""
    return is_folder(spark, f"{location}/{_MARKER_DIR}")


def resolve_current_location(spark: SparkSession, location: str) -> str:
    """Return the latest part's path if the location is versioned (as exports are), else the qualified location."""
    return (
        VersionedFolder(spark, location).latest()
        if is_versioned(spark, location)
        else qualify_path(spark, location)
    )


def _last_index_of_kinds(parts: list[Part], *kinds: str) -> int:
    return max(
        (index for index, part in enumerate(parts) if part.kind in kinds), default=0
    )
