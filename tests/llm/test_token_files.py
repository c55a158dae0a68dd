"""Tests that token files match the tokenizer output exactly and support zero-copy random access."""

import os
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stayframe.llm import token_files, tokenizing
from stayframe.llm.queries import token_export
from stayframe.llm.token_files import read_documents, read_sequence, write_token_files
from tests.helpers import assert_rows_equal, read_rows
from tests.llm.corpora import make_corpus, edge_case_rows, random_text

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "東",
    "🙂",
    "7",
    ".",
    "#",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def encode_texts(texts, name="byte_bpe_50k.json", end_ids=(2,)):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end_ids]
        for text in texts
    ]


def to_stored_rows(doc_ids, id_lists):
    starts = accumulate(map(len, id_lists), initial=0)
    packed = (struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists)
    return list(zip(doc_ids, starts, map(len, id_lists), packed))


@pytest.fixture(scope="module")
def encoders():
    return tokenizing.Encoder(
        Path(tokenizer_file()).read_text(encoding="utf-8")
    ), Tokenizer.from_file(tokenizer_file())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=14).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    cached_encoder, reference_tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "CACHE_BYTES", 2000)
        ids, offsets = cached_encoder.encode(pa.array(["before", *texts])[1:])
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_sample_export_round_trips_in_doc_id_order(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    stored_rows = to_stored_rows(
        [row["doc_id"] for row in rows], encode_texts(row["text"] for row in rows)
    )
    assert_rows_equal(
        token_export(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in stored_rows],
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_round_trip_across_batches_and_files(
    spark, tmp_path, monkeypatch, name, end_id
):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 64)
    docs = make_corpus(
        spark,
        [
            *edge_case_rows(),
            (1, "# is the token with id 2 #"),
            *((i, random_text(i, i)) for i in range(2, 30)),
        ],
    )
    sort_cols = [col("doc_id").asc_nulls_last(), "text"]
    write_token_files(
        docs,
        str(tmp_path),
        tokenizer_file(name),
        end_id=end_id,
        order=sort_cols,
        sequence_length=16,
    )
    rows = docs.orderBy(*sort_cols).collect()
    expected = to_stored_rows(
        [row.doc_id for row in rows],
        encode_texts((row.text for row in rows), name, [end_id]),
    )
    assert_rows_equal(read_documents(spark, str(tmp_path)), expected)


def test_reads_any_sequence_zero_copy_from_memory_mapped_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 50)
    texts = [random_text(i, 40) for i in range(5)]
    docs = make_corpus(spark, enumerate(texts)).coalesce(1)
    (file_info,) = write_token_files(
        docs, str(tmp_path), tokenizer_file(), end_id=2, sequence_length=17
    ).collect()
    tokens = [token for ids in encode_texts(texts) for token in ids]
    assert (file_info.n_documents, file_info.n_tokens) == (5, len(tokens)) and len(
        tokens
    ) % 17

    mmap_buffer = pa.memory_map(
        f"{file_info.folder.removeprefix('file:')}/{file_info.file}"
    ).read_buffer()
    for index in reversed(range(file_info.n_sequences)):
        ids, mask = read_sequence(pa.ipc.open_file(mmap_buffer), index)
        assert (
            len(ids) == len(mask) == 17
            and ids[mask.to_pylist()].tolist() == tokens[17 * index : 17 * index + 17]
        )
        assert (
            0
            < ids.ctypes.data - mmap_buffer.address
            < mask.buffers()[1].address - mmap_buffer.address
            < mmap_buffer.size
        )


def test_reads_only_manifest_files_of_last_published_export(
    spark, tmp_path, crash_before_publishing
):
    def export(rows):
        return write_token_files(
            make_corpus(spark, rows), str(tmp_path), tokenizer_file(), end_id=2
        )

    (file_info,) = export([(1, "kept")]).collect()
    Path(
        file_info.folder.removeprefix("file:"), "tokens-000000-deadbeef.arrow"
    ).write_bytes(b"left by a lost task")
    with crash_before_publishing(1):
        export([(2, "never published")])
    assert [row.doc_id for row in read_documents(spark, str(tmp_path)).collect()] == [1]
    assert export([]).collect() == read_documents(spark, str(tmp_path)).collect() == []
