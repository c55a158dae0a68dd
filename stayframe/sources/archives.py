"""Decompress gzipped CSV files stored in a binary column."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stayframe.sources.csv_files import iter_record_chunks
from stayframe.storage.files import rows_of

_COLUMNS = ("url", "kind", "header", "run")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Decompress each `body` into one row per chunk of CSV records (`run`), with its `header`, `url` and `kind`.

    Archives are streamed in a single pass, so their uncompressed size doesn't matter. A corrupt or truncated
    archive may only be detected at its end: it then emits a final row with a null `run`, invalidating its other rows.
    """
    return archives.select("url", "kind", "body").mapInArrow(
        _unpack_batches, ", ".join(f"{name} string" for name in _COLUMNS)
    )


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for url, kind, body in rows_of(batches):
        for header, chunk in _read_chunks_or_null(body):
            yield pa.record_batch(
                [pa.array([text], pa.string()) for text in (url, kind, header, chunk)],
                _COLUMNS,
            )


def _read_chunks_or_null(body: bytes | None) -> Iterator[tuple[str | None, str | None]]:
    try:
        if not body:
            raise EOFError
        yield from iter_record_chunks(gzip.open(io.BytesIO(body)))
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield None, None
