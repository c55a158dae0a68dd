"""Read RFC 4180 CSV files, each with its own header.

Spark's CSV source aligns columns across files by position, rewrites line breaks inside cells, and
reads a multiline file in a single task regardless of size. Here, tasks only read chunks of complete
records, each paired with its file's header, and Spark splits the chunks into records and cells.

Large files are split into blocks. A line either starts a record or continues a quoted cell, so each
block is scanned under both assumptions, and a window over the results resolves the actual quote state.
The parsed records are therefore independent of block boundaries, even with unbalanced quotes.
"""

from __future__ import annotations

import codecs
import io
import math
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, last, lit, posexplode, when, zeroifnull

from stayframe.functions.csv_text import split_csv_cells, split_csv_records
from stayframe.operators.records import to_typed_records
from stayframe.sources.blocks import (
    Block,
    split_into_blocks,
    file_block_window,
    measure_blocks,
    read_blocks,
    sum_preceding_blocks,
)
from stayframe.sources.folders import FileSet

_CHUNK_BYTES = 1 << 20
_QUOTED_CELL = rb'"(?<![^,\r\n]")[^"]*(?:""[^"]*)*("?)'


def read_csv_files(
    files: FileSet,
    fields: Mapping[str, str] | None = None,
    *,
    numbered: bool = False,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return each record's `path`, `headers` and `cells`, or the output of `to_typed_records` if `fields` is given.

    A leading BOM and blank lines are ignored. If `numbered` is set, `record_no` is the 1-based record number per file,
    which needs an extra pass over files larger than a block. The default block size depends on the total input size.
    """
    block_bytes = block_bytes or files.workload.block_bytes
    blocks_df = split_into_blocks(files, block_bytes).withColumns(
        {"in_quotes": lit(False), "records_before": lit(0)}
    )
    if files.workload.largest_file > block_bytes:
        blocks_df = _resolve_quote_state(
            measure_blocks(
                files, blocks_df, _scan_quote_states, "if_outside", "if_inside"
            )
        )
        if numbered:
            blocks_df = measure_blocks(files, blocks_df, _count_records, "records")
            blocks_df = blocks_df.withColumn(
                "records_before", sum_preceding_blocks(col("records"))
            )
    read_fn = _iter_numbered_chunks if numbered else _iter_block_chunks
    chunks_df = read_blocks(
        files,
        blocks_df,
        read_fn,
        "header string, run string" + ", first_no bigint" * numbered,
        keep=["path"],
    )
    records_df = parse_csv_chunks(chunks_df, fields)
    if numbered:
        records_df = records_df.select(
            "path",
            (col("first_no") + col("_place")).alias("record_no"),
            *records_df.columns[1:],
        )
    return records_df.drop("first_no", "_place")


def parse_csv_chunks(
    chunks_df: DataFrame, fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each chunk (`header`, `run`) into one row per record, indexed by `_place` and typed by `fields` if given."""

    def explode_records(df: DataFrame) -> DataFrame:
        records_df = df.select(
            posexplode(split_csv_records(col("run"))).alias("_place", "_record"), "*"
        )
        return records_df.select(
            *df.drop("run").columns,
            "_place",
            split_csv_cells(col("_record")).alias("cells"),
        )

    with_headers_df = chunks_df.withColumn(
        "headers", split_csv_cells(col("header"))
    ).drop("header")
    return (
        explode_records(with_headers_df)
        if fields is None
        else to_typed_records(with_headers_df, fields, explode_records)
    )


def iter_record_chunks(stream: BinaryIO) -> Iterator[tuple[str, str]]:
    """Yield (header, chunk of complete records) pairs for an entire UTF-8 stream."""
    header = _read_header(stream)
    return (
        (_decode_utf8(header), _decode_utf8(chunk)) for chunk in _runs(stream, math.inf)
    )


def _resolve_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's initial `in_quotes` state. Every block either resets, preserves or toggles the state."""

    def over_preceding_blocks(aggregate: Column) -> Column:
        return zeroifnull(
            aggregate.over(
                file_block_window().rowsBetween(Window.unboundedPreceding, -1)
            )
        )

    if_outside = col("if_outside")
    if_inside = col("if_inside")
    with_flips_df = blocks_df.withColumn(
        "flips", over_preceding_blocks(count_if(if_outside > if_inside))
    )
    last_reset = over_preceding_blocks(
        last(when(if_outside == if_inside, if_outside + col("flips")), ignorenulls=True)
    )
    return with_flips_df.withColumn("in_quotes", (last_reset + col("flips")) % 2 == 1)


# Nothing depends on the statistics of a file's last block, so it is skipped and small files are read only once.


def _scan_quote_states(stream: BinaryIO, block: Block) -> tuple[int, int]:
    """Return whether the block's lines end inside a quoted cell, when starting outside and inside one respectively."""
    has_lines = (
        block.end < block.size
        and _read_header(stream)
        and _seek_first_line(stream, block)
    )
    lines = (
        stream.read(block.end - stream.tell()) + stream.readline() if has_lines else b""
    )
    return int(_ends_in_quotes(lines)), int(_ends_in_quotes(b'"' + lines))


def _count_records(stream: BinaryIO, block: Block) -> tuple[int]:
    return (
        (
            0
            if block.end == block.size
            else sum(
                _count_chunk_records(chunk)
                for _, chunk in _iter_block_chunks(stream, block)
            )
        ),
    )


def _iter_numbered_chunks(
    stream: BinaryIO, block: Block
) -> Iterator[tuple[str, str, int]]:
    record_offset = block.records_before
    for header, chunk in _iter_block_chunks(stream, block):
        yield header, chunk, record_offset + 1
        record_offset += _count_chunk_records(chunk)


def _iter_block_chunks(stream: BinaryIO, block: Block) -> Iterator[tuple[str, str]]:
    """Yield (header, chunk) pairs for the records starting on the block's lines, without reading past the last one."""
    header = _read_header(stream)
    in_quotes = block.in_quotes
    if _seek_first_line(stream, block):
        while in_quotes and stream.tell() <= block.end and (line := stream.readline()):
            in_quotes = _ends_in_quotes(b'"' + line)
        yield from (
            (_decode_utf8(header), _decode_utf8(chunk))
            for chunk in _runs(stream, block.end)
        )


def _seek_first_line(stream: BinaryIO, block: Block) -> bool:
    """Seek from the header's end to the block's first line, if any. A boundary line belongs to the previous block."""
    if block.start <= stream.tell():
        return stream.tell() < block.end
    stream.seek(block.start)
    return stream.readline(block.end - block.start).endswith(b"\n")


def _read_header(stream: BinaryIO) -> bytes:
    """Read the first record and leave the stream positioned immediately after it."""
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    text = _read_to_record_end(
        stream, next(filter(None, (line.lstrip(b"\r\n") for line in stream)), b"")
    )
    header = re.match(rb"(?:%s|[^\r\n])*" % _QUOTED_CELL, text)[0]
    stream.seek(len(header) - len(text), io.SEEK_CUR)
    return header


def _runs(stream: BinaryIO, end: float) -> Iterator[bytes]:
    while (remaining := end - stream.tell()) >= 0 and (
        lines := stream.read(min(remaining, _CHUNK_BYTES)) + stream.readline()
    ):
        yield _read_to_record_end(stream, lines)


def _read_to_record_end(stream: BinaryIO, lines: bytes) -> bytes:
    """Extend `lines`, which must start at a record boundary, until the last record is complete."""
    parts, in_quotes = [lines], _ends_in_quotes(lines)
    while in_quotes and (line := stream.readline()):
        parts.append(line)
        in_quotes = _ends_in_quotes(b'"' + line)
    return b"".join(parts)


def _ends_in_quotes(lines: bytes) -> bool:
    return re.findall(_QUOTED_CELL, lines)[-1:] == [b""]


def _count_chunk_records(chunk: str) -> int:
    return sum(map(bool, re.sub(_QUOTED_CELL, b"_", chunk.encode()).splitlines()))


def _decode_utf8(data: bytes) -> str:
    return data.decode("utf-8", errors="replace")
