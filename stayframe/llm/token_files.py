"""Export a corpus as token ids in Arrow files that a trainer can memory-map, and read them back.

Documents are concatenated and packed into fixed-length sequences. Each file is an Arrow IPC stream
of batches with a fixed number of sequences, plus a footer that indexes the batches. Each sequence has:

    input_ids       fixed-size list of uint16, or uint32 for a large vocabulary
    attention_mask  fixed-size list of bool, false only for the padding of a file's last sequence
    doc_ids         ids of the documents that start in the sequence
    doc_starts      their start offsets in the sequence, since the end id can also occur inside a text

A manifest lists the files written by successful task attempts, and the export is published only once
the manifest is complete. Files left by failed or duplicate attempts are therefore never read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from stayframe.llm.tokenizing import Encoder
from stayframe.llm.words import split_batches_by_bytes, sanitize_text
from stayframe.operators.joins import estimate_size_bytes
from stayframe.operators.ordering import with_running_columns
from stayframe.session import default_settings, shuffle_partitions
from stayframe.storage.files import Folder, rows_of
from stayframe.storage.folders import VersionedFolder, make_folder

TOKENS_PER_BATCH = 1 << 20

_INPUT_BYTES_PER_FILE = 32 << 20
_ENCODE_CHUNK_BYTES = 4 << 20
_MANIFEST_SCHEMA = (
    "file_no int, file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
)

# (concatenated token ids, ids of the documents that start in the chunk, their start offsets)
_TokenChunk = tuple[np.ndarray, pa.Array, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    order: Sequence[Column | str] = (),
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each `text` without truncation, append `end_id`, publish the files and return their manifest.

    `tokenizer_file` is a `tokenizers` JSON file, read on the driver. Rows are sorted by `order`, with ties
    broken by a hash of the text. Without `order`, they are written in input order with no shuffle.

    A null or empty text is encoded as just the end id, and a long text spans multiple sequences. Duplicate
    rows and null `doc_id` values are preserved, other columns are ignored, and empty input produces no files.
    """
    spark = docs.sparkSession
    if order:
        target_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(estimate_size_bytes(docs) / _INPUT_BYTES_PER_FILE),
        )
        order = [*order, xxhash64("text")]
        docs = docs.repartitionByRange(
            min(target_partitions, shuffle_partitions(spark)), *order
        ).sortWithinPartitions(*order)
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    arrow_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_ENCODE_CHUNK_BYTES)
    }
    with VersionedFolder(spark, folder).publish() as export, default_settings(
        spark, arrow_conf
    ):
        make_folder(spark, export)
        write_partition = partial(
            _write_file, export, definition, end_id, sequence_length, TOKENS_PER_BATCH
        )
        texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{export}/manifest"
        )
    return read_manifest(spark, folder)


def _write_file(
    export: str,
    definition: Broadcast,
    end_id: int,
    length: int,
    batch_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches_by_bytes(batches, _ENCODE_CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = Encoder(definition.value)
    id_type = np.uint16 if max(encoder.n_ids, end_id + 1) <= 1 << 16 else np.uint32
    pack = partial(_pack_sequences, length, id_type, end_id)
    encoded = (
        _encode(encoder, end_id, chunk) for chunk in chain([first_chunk], chunks)
    )

    folder = Folder(export)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:8]}.arrow"
    totals = np.zeros(3, np.int64)
    with folder.create(file_name) as file, pa.ipc.new_file(
        file, pack(*_empty_chunk()).schema
    ) as writer:
        for ids, doc_ids, starts in _rechunk(
            encoded, max(1, batch_tokens // length) * length
        ):
            sequences = pack(ids, doc_ids, starts)
            writer.write_batch(sequences)
            totals += len(doc_ids), len(sequences), len(ids)
    counts = dict(zip(("n_documents", "n_sequences", "n_tokens"), totals[:, None]))
    yield pa.record_batch(
        {"file_no": pa.array([partition_id], pa.int32()), "file": [file_name], **counts}
    )


def _encode(encoder: Encoder, end_id: int, chunk: pa.RecordBatch) -> _TokenChunk:
    ids, offsets = encoder.encode(chunk["text"])
    return (
        np.insert(ids, offsets[1:], end_id),
        chunk["doc_id"],
        offsets[:-1] + np.arange(len(chunk)),
    )


def _empty_chunk() -> _TokenChunk:
    return np.zeros(0, np.uint32), pa.array([], pa.int64()), np.zeros(0, np.int64)


def _concat_chunks(chunk: _TokenChunk, next_chunk: _TokenChunk) -> _TokenChunk:
    (ids, doc_ids, starts), (next_ids, next_doc_ids, next_starts) = chunk, next_chunk
    starts = np.concatenate([starts, next_starts + len(ids)])
    return (
        np.concatenate([ids, next_ids]),
        pa.concat_arrays([doc_ids, next_doc_ids]),
        starts,
    )


def _split_chunk(chunk: _TokenChunk, size: int) -> tuple[_TokenChunk, _TokenChunk]:
    ids, doc_ids, starts = chunk
    n_docs = int(np.searchsorted(starts, size))
    return (ids[:size], doc_ids[:n_docs], starts[:n_docs]), (
        ids[size:],
        doc_ids[n_docs:],
        starts[n_docs:] - size,
    )


def _rechunk(chunks: Iterable[_TokenChunk], size: int) -> Iterator[_TokenChunk]:
    """Regroup the tokens into chunks of `size`. Only the last chunk may be shorter."""
    buffer = _empty_chunk()
    for chunk in chunks:
        buffer = _concat_chunks(buffer, chunk)
        while len(buffer[0]) > size:
            full_chunk, buffer = _split_chunk(buffer, size)
            yield full_chunk
    yield buffer


def _pack_sequences(
    length: int,
    id_type: type,
    pad_id: int,
    ids: np.ndarray,
    doc_ids: pa.Array,
    starts: np.ndarray,
):
    n_sequences = math.ceil(len(ids) / length)
    padded = np.pad(
        ids.astype(id_type),
        (0, n_sequences * length - len(ids)),
        constant_values=pad_id,
    )
    list_offsets = np.searchsorted(starts, np.arange(n_sequences + 1) * length).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_starts": pa.ListArray.from_arrays(
                list_offsets, (starts % length).astype(np.int32)
            ),
        }
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of the latest export: `folder`, file name, counts, `first_sequence` and `first_token`."""
    export = VersionedFolder(spark, folder).latest()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{export}/manifest")
    sizes = {"first_sequence": col("n_sequences"), "first_token": col("n_tokens")}
    start_offsets = {name: col(name) - size for name, size in sizes.items()}
    return with_running_columns(manifest, [], ["file_no"], totals=sizes).withColumns(
        {**start_offsets, "folder": lit(export)}
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of the latest export as `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset within the export. `ids` holds little-endian unsigned 32-bit
    integers and includes the end id. Each file is read by a single task, one batch at a time.
    """
    manifest = read_manifest(spark, folder)
    partitioned_files = manifest.repartitionById(
        max(1, manifest.count()), "file_no"
    ).select("folder", "file", "first_token")
    return partitioned_files.mapInArrow(
        _read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for export, file_name, token_offset in rows_of(batches):
        with Folder(export).open(file_name) as file:
            for ids, doc_ids, starts in _iter_document_aligned_chunks(
                pa.ipc.open_file(file)
            ):
                doc_offsets = np.append(starts, len(ids))
                buffers = [
                    None,
                    pa.py_buffer((4 * doc_offsets).astype(np.int32)),
                    pa.py_buffer(ids.astype("<u4")),
                ]
                doc_columns = {
                    "doc_id": doc_ids,
                    "start": token_offset + starts,
                    "n_tokens": np.diff(doc_offsets),
                }
                yield pa.record_batch(
                    {
                        **doc_columns,
                        "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
                    }
                )
                token_offset += len(ids)


def _iter_document_aligned_chunks(
    reader: pa.RecordBatchFileReader,
) -> Iterator[_TokenChunk]:
    """Yield a file's tokens in chunks that end on document boundaries."""
    buffer = _empty_chunk()
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        ids = (
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        sequence_indices = pc.list_parent_indices(batch["doc_starts"]).to_numpy()
        starts = (
            sequence_indices * batch["input_ids"].type.list_size
            + batch["doc_starts"].flatten().to_numpy()
        )
        buffer = _concat_chunks(buffer, (ids, batch["doc_ids"].flatten(), starts))
        if last_start := int(buffer[2][-1]):
            complete_docs, buffer = _split_chunk(buffer, last_start)
            yield complete_docs
    yield buffer


def read_sequence(
    reader: pa.RecordBatchFileReader, number: int
) -> tuple[np.ndarray, pa.BooleanArray]:
    """Return the ids and mask of a file's nth sequence. Zero-copy with `pa.ipc.open_file(pa.memory_map(path))`."""
    batch_index, row_index = divmod(number, reader.get_batch(0).num_rows)
    batch = reader.get_batch(batch_index)
    return (
        batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True),
        batch["attention_mask"][row_index].values,
    )
