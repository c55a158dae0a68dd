"""Detect each file's encoding from its byte order mark (BOM) and transcode it, so readers only handle plain UTF-8."""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql.functions import col

from stayframe.sources.folders import FileSet
from stayframe.storage.files import Folder, rows_of
from stayframe.storage.folders import make_folder, qualify_path
from stayframe.workspace import materialize_as_table

DEFAULT_ENCODING = "utf-8"
# Maps each non-default encoding to its BOM and a codec that strips the BOM when decoding.
_BOM_ENCODINGS = {
    "utf-8-bom": (codecs.BOM_UTF8, "utf-8-sig"),
    "utf-16le": (codecs.BOM_UTF16_LE, "utf-16"),
    "utf-16be": (codecs.BOM_UTF16_BE, "utf-16"),
}
_MAX_BOM_BYTES = 3
_CHUNK_BYTES = 1 << 20


def convert_to_utf8(files: FileSet, copies: str) -> list[FileSet]:
    """Return two file sets: the unchanged files without a BOM, and UTF-8 copies of the rest in the `copies` folder.

    Both listings include each file's original `encoding`. Undecodable bytes in the copies are replaced with U+FFFD.
    """
    spark = files.listing.sparkSession
    make_folder(spark, copies)
    transcode_partition = partial(
        _transcode_files, files.root, qualify_path(spark, copies)
    )
    repartitioned_df = files.listing.select("path", "size").repartition(
        files.workload.tasks
    )
    listing_df = materialize_as_table(
        repartitioned_df.mapInArrow(
            transcode_partition, "path string, size bigint, encoding string"
        )
    )
    is_plain_utf8 = col("encoding") == DEFAULT_ENCODING
    return [
        FileSet(files.root, listing_df.where(is_plain_utf8)),
        FileSet(qualify_path(spark, copies), listing_df.where(~is_plain_utf8)),
    ]


def _transcode_files(
    root: str, copies: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    source, target = Folder(root), Folder(copies)
    for path, size in rows_of(batches):
        with source.open(path) as stream:
            prefix = stream.read(_MAX_BOM_BYTES)
            encoding = next(
                (
                    name
                    for name, (bom, _) in _BOM_ENCODINGS.items()
                    if prefix.startswith(bom)
                ),
                DEFAULT_ENCODING,
            )
            if encoding != DEFAULT_ENCODING:
                stream.seek(0)
                chunks = iter(partial(stream.read, _CHUNK_BYTES), b"")
                size = target.write(
                    path,
                    map(
                        str.encode,
                        codecs.iterdecode(
                            chunks, _BOM_ENCODINGS[encoding][1], "replace"
                        ),
                    ),
                )
        yield pa.record_batch({"path": [path], "size": [size], "encoding": [encoding]})
