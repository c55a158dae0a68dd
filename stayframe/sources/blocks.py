"""Split large text files into blocks that tasks can read independently.

The parser state at a byte offset can depend on all preceding bytes, for example on whether a quote is open.
Tasks therefore compute a few statistics per block first, and prefix sums over those give each block's initial state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from types import SimpleNamespace as Block
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayframe.sources.folders import FileSet
from stayframe.storage.files import Folder


def split_into_blocks(files: FileSet, block_bytes: int) -> DataFrame:
    """Return one row per block, with the file's `path` and `size` and the byte range [`start`, `end`)."""
    start_offsets = explode(
        sequence(lit(0).cast("bigint"), col("size") - 1, lit(block_bytes))
    )
    blocks_df = files.listing.where(col("size") > 0).select(
        "path", "size", start_offsets.alias("start")
    )
    return blocks_df.withColumn("end", least(col("start") + block_bytes, "size"))


def file_block_window() -> WindowSpec:
    """Return a window over each file's blocks in offset order. A 1 TB file has only tens of thousands of blocks."""
    return Window.partitionBy("path").orderBy("start")


def sum_preceding_blocks(value: Column) -> Column:
    """Sum `value` over the preceding blocks of the same file (an exclusive prefix sum)."""
    return F.sum(value).over(file_block_window()) - value


def read_blocks(
    files: FileSet,
    blocks_df: DataFrame,
    read: Callable[[BinaryIO, Block], Iterable[tuple]],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Call `read` on each block's open file and return the `keep` columns followed by its output, typed by `schema`.

    `read` receives the block's columns as attributes. It should yield a few large rows, since each is its own batch.
    """
    output_schema = StructType(
        [*blocks_df.select(*keep).schema.toNullable(), *StructType.fromDDL(schema)]
    )
    read_partition = partial(
        _read_blocks, files.root, read, list(keep), to_arrow_schema(output_schema)
    )
    return blocks_df.repartition(files.workload.tasks).mapInArrow(
        read_partition, output_schema
    )


def measure_blocks(
    files: FileSet,
    blocks_df: DataFrame,
    stats_fn: Callable[[BinaryIO, Block], tuple],
    *column_names: str,
) -> DataFrame:
    """Call `stats_fn` on each block's open file and append its results as bigint columns named `column_names`."""
    schema = ", ".join(f"{name} bigint" for name in column_names)
    return read_blocks(
        files,
        blocks_df,
        lambda stream, block: [stats_fn(stream, block)],
        schema,
        blocks_df.columns,
    )


def read_bytes(stream: BinaryIO, start: int, end: int) -> bytes:
    """Read the byte range [`start`, `end`) from a stream."""
    stream.seek(start)
    return stream.read(end - start)


def _read_blocks(
    root: str,
    read: Callable,
    keep: list[str],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open(block["path"]) as stream:
            for row in read(stream, Block(**block)):
                yield pa.record_batch(
                    [[value] for value in (*map(block.get, keep), *row)], schema=schema
                )
