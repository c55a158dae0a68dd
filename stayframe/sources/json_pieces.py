"""Read JSON tables of any size as splits, each of which is a small table with the same structure.

Spark parses a JSON value in a single task and must hold all of it in memory. Here, prefix sums of quote and
bracket counts give the nesting depth at each block of a large file. The file is then split at one comma
per block, between two rows or two values of a column, and the missing brackets are added to each split:

    {"id": {"0": 7, "1": 8}}      becomes      {"id": {"0": 7}}      and      {"id": {"1": 8}}

A file is a valid table if and only if all its splits are. Parsing is left to Spark. For duplicate column
names or row labels, the last value wins, as it does when a file is read in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lead,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from stayframe.sources.blocks import (
    Block,
    split_into_blocks,
    file_block_window,
    measure_blocks,
    read_blocks,
    read_bytes,
    sum_preceding_blocks,
)
from stayframe.sources.folders import FileSet, read_texts
from stayframe.sources.json_files import with_column_names
from stayframe.workspace import materialize

_PEEK_BYTES = 256


class _StructuralTokens(NamedTuple):
    """The brackets and commas in a byte range: their offsets, depth deltas, and whether each is inside a string."""

    offsets: np.ndarray
    steps: np.ndarray
    quoted: np.ndarray
    n_quotes: int


def read_table_splits(files: FileSet, block_bytes: int | None = None) -> DataFrame:
    """Return the `path` and `content` of each small file, and of each split of a large file that is a valid table."""
    block_bytes = block_bytes or files.workload.block_bytes
    if files.workload.largest_file <= block_bytes:
        return read_texts(files)
    small_files = files.where(col("size") <= block_bytes)
    large_files = files.where(col("size") > block_bytes)

    splits_df = materialize(_compute_splits(large_files, block_bytes))
    metadata_df = materialize(
        with_column_names(
            read_blocks(
                large_files, splits_df, _read_split, "content string", splits_df.columns
            )
        )
    )
    valid_df = metadata_df.join(
        metadata_df.where(col("names").isNull()).select("path").distinct(),
        "path",
        "left_anti",
    )
    splits_to_read_df = valid_df.drop("names").join(
        _find_superseded_columns(metadata_df), ["path", "start"], "left"
    )
    texts_df = read_blocks(
        large_files,
        materialize(splits_to_read_df),
        _read_split,
        "content string",
        ["path", "start", "superseded"],
    )
    return texts_df.unionByName(read_texts(small_files), allowMissingColumns=True)


def _find_superseded_columns(metadata_df: DataFrame) -> DataFrame:
    """For each split, collect the names of its columns that a later split redefines."""
    columns_df = metadata_df.select(
        "path", "start", "column_start", posexplode("names").alias("place", "name")
    )
    starts_in_split = (col("place") > 0) | (col("column_start") >= col("start"))
    last_definition_start = F.max(when(starts_in_split, col("start"))).over(
        Window.partitionBy("path", "name")
    )
    superseded_df = columns_df.withColumn(
        "last_beginning", last_definition_start
    ).where("start < last_beginning")
    return superseded_df.groupBy("path", "start").agg(
        collect_set("name").alias("superseded")
    )


def _compute_splits(files: FileSet, block_bytes: int) -> DataFrame:
    """Compute each split's `start` (a comma or the start of the file) and `end`. Either may fall inside a column."""
    blocks_df = split_into_blocks(files, block_bytes)
    blocks_df = measure_blocks(
        files,
        blocks_df,
        _count_quotes_and_depth,
        "quotes",
        "steps_if_outside",
        "steps_if_inside",
    )
    blocks_df = blocks_df.withColumn(
        "in_string", sum_preceding_blocks(col("quotes")) % 2 == 1
    )
    depth_delta = when(col("in_string"), col("steps_if_inside")).otherwise(
        col("steps_if_outside")
    )
    blocks_df = measure_blocks(
        files,
        blocks_df.withColumn("depth", sum_preceding_blocks(depth_delta)),
        _find_last_commas,
        "cut",
        "outer_comma",
    )

    column_start = zeroifnull(F.max("outer_comma").over(file_block_window()))
    split_points_df = blocks_df.select(
        "path", "size", col("cut").alias("at"), column_start.alias("column_start")
    ).dropna()
    file_starts_df = files.listing.select("path", "size", lit(0), lit(0))
    splits_df = split_points_df.union(file_starts_df).withColumnRenamed("at", "start")
    return splits_df.select(
        "*",
        coalesce(lead("start").over(file_block_window()), "size").alias("end"),
        lead(col("column_start") < col("start"))
        .over(file_block_window())
        .alias("ends_in_column"),
    )


def _count_quotes_and_depth(stream: BinaryIO, block: Block) -> tuple[int, int, int]:
    """Return a block's quote count and its net depth change when starting outside and inside a string respectively."""
    tokens = _scan_tokens(stream, block.start, block.end)
    return (
        tokens.n_quotes,
        int(tokens.steps[~tokens.quoted].sum()),
        int(tokens.steps[tokens.quoted].sum()),
    )


def _find_last_commas(stream: BinaryIO, block: Block) -> tuple[int | None, int | None]:
    """Return the offsets of the block's last valid split point and its last top-level comma (between rows or columns)."""
    tokens = _scan_tokens(stream, block.start, block.end)
    is_structural = tokens.quoted == block.in_string
    offsets = tokens.offsets[is_structural]
    depth_deltas = tokens.steps[is_structural]
    depths = block.depth + np.cumsum(depth_deltas)

    def find_last_comma(max_depth: int) -> int | None:
        comma_offsets = offsets[
            (depth_deltas == 0) & (depths >= 1) & (depths <= max_depth)
        ]
        return int(comma_offsets[-1]) if len(comma_offsets) else None

    return find_last_comma(1 if _is_array(stream) else 2), find_last_comma(1)


def _scan_tokens(stream: BinaryIO, start: int, end: int) -> _StructuralTokens:
    """Scan the byte range [`start`, `end`) for structural tokens, assuming `start` is outside a string."""
    data = read_bytes(stream, start, end)
    if _is_escaped(stream, start):
        data = b"_" + data[1:]
    chars = np.frombuffer(data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    offsets = np.flatnonzero(np.isin(chars, list(b'",[]{}'), kind="table"))
    is_quote = chars[offsets] == ord('"')
    quoted = np.logical_xor.accumulate(is_quote)[~is_quote]
    offsets = offsets[~is_quote]
    depth_deltas = np.isin(chars[offsets], list(b"[{")).astype(int) - np.isin(
        chars[offsets], list(b"]}")
    )
    return _StructuralTokens(start + offsets, depth_deltas, quoted, int(is_quote.sum()))


def _is_escaped(stream: BinaryIO, offset: int) -> bool:
    """Return whether the byte at `offset` is preceded by an odd number of backslashes."""
    backslash_start = offset
    while (
        backslash_start > 0
        and read_bytes(stream, backslash_start - 1, backslash_start) == b"\\"
    ):
        backslash_start -= 1
    return (offset - backslash_start) % 2 == 1


def _is_array(stream: BinaryIO) -> bool:
    stream.seek(0)
    stripped_chunks = filter(
        None, map(bytes.lstrip, iter(partial(stream.read, _PEEK_BYTES), b""))
    )
    return next(stripped_chunks, b"").startswith(b"[")


def _read_split(stream: BinaryIO, piece: Block) -> Iterator[tuple[str]]:
    yield (_read_split_bytes(stream, piece).decode("utf-8", errors="replace"),)


def _read_split_bytes(stream: BinaryIO, piece: Block) -> bytes:
    """Read a split and add its missing brackets. Dangling commas are preserved so that invalid JSON stays invalid."""
    opening, closing = (b"[", b"]") if _is_array(stream) else (b"{", b"}")
    text = read_bytes(stream, piece.start, piece.end)
    if piece.end < piece.size:
        dangling_comma = b"," if text.rstrip().endswith((b"[", b"{")) else b""
        text += dangling_comma + closing * (2 if piece.ends_in_column else 1)
    if piece.start == 0:
        return text
    if piece.column_start < piece.start:
        opening = _read_column_prefix(stream, piece.column_start)
    return opening + (text if text[1:].lstrip().startswith((b"]", b"}")) else text[1:])


def _read_column_prefix(stream: BinaryIO, start: int) -> bytes:
    """Return the '{"name": {' prefix of the column at `start`, which is a comma's offset or 0 for the first column."""
    depth = 0 if start == 0 else 1
    length = _PEEK_BYTES
    while True:
        tokens = _scan_tokens(stream, start, start + length)
        nested_offsets = tokens.offsets[~tokens.quoted][
            depth + np.cumsum(tokens.steps[~tokens.quoted]) == 2
        ]
        if len(nested_offsets):
            prefix = read_bytes(stream, start, int(nested_offsets[0]) + 1)
            return prefix if start == 0 else b"{" + prefix[1:]
        length *= 2
