"""Vectorized tokenization and hashing of text, for operators that process every token within a task."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

# Approximate amount of text a task processes at a time. Processing needs about 40x this much memory.
CHUNK_BYTES = 1 << 20

# The code points of kana and Han characters, which are written without spaces.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
_SINGLE_CHAR_TOKEN_FLAG = 1 << 31
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """The tokens of a batch of texts, stored in flat arrays.

    A token is a case-insensitive run of letters and digits. Each kana or Han character, and each
    character in `symbols`, is a token by itself. A line feed is appended to every text. The tokens
    of text i range from `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[str], symbols: str = ""):
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
        lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
        lookup_table[alphabet] = [
            _normalize_char(chr(code_point), symbols) for code_point in alphabet
        ]
        normalized = lookup_table.take(code_points)

        is_token_char = normalized > 0
        is_joinable = is_token_char & (normalized < _SINGLE_CHAR_TOKEN_FLAG)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~(is_joinable[1:] & is_joinable[:-1])
        self._folded = normalized
        self._starts = np.flatnonzero(is_token_char & is_boundary[:-1])
        self._ends = np.flatnonzero(is_token_char & is_boundary[1:]) + 1
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.hashes = hash_ranges(normalized, self._starts, self._ends)
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def start(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the start character offset of each given token within its text."""
        return (
            self._starts[token_indices] - self._text_starts[self.text_of[token_indices]]
        )

    def end(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the exclusive end character offset of each given token within its text."""
        return (
            self._ends[token_indices] - self._text_starts[self.text_of[token_indices]]
        )

    def shingles(self, length: int) -> np.ndarray:
        """Hash every shingle of `length` tokens, indexed by first token. Includes shingles that span texts."""
        starts = np.arange(max(0, len(self.hashes) - length + 1))
        return hash_ranges(self.hashes, starts, starts + length)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of tokens with at least `length` characters, and hashes of their prefixes.

        Each prefix is `length` characters long, and its hash is distinct from whole-token hashes.
        """
        token_indices = np.flatnonzero(self._ends - self._starts >= length)
        starts = self._starts[token_indices]
        prefix_hashes = np.zeros(len(token_indices), np.uint64)
        for position in range(length):
            prefix_hashes = (
                prefix_hashes * np.uint64(_HASH_BASE) + self._folded[starts + position]
            )
        return token_indices, ~splitmix64_finalize(prefix_hashes)


def _normalize_char(character: str, symbols: str) -> int:
    if character in symbols:
        return ord(character) | _SINGLE_CHAR_TOKEN_FLAG
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    return ord(character.lower()[0]) | (
        _SINGLE_CHAR_TOKEN_FLAG if ord(character) in _CJK_CODE_POINTS else 0
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ values >> np.uint64(31)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each range of unsigned values."""
    powers = np.full(len(values) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    inverse_powers = powers[len(values) - starts] * np.uint64(
        pow(_HASH_BASE, -len(values), 1 << 64)
    )
    return splitmix64_finalize(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers
    )


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window. Ties resolve to the first index."""
    packed_mins = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        span = span + step
    return packed_mins.astype(np.uint32).astype(np.int64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all [start, end) ranges."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def _compute_chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
        )
    ]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks holding about `chunk_bytes` of sanitized `text`."""
    for batch in filter(len, batches):
        yield from (
            batch[row_slice]
            for row_slice in _compute_chunk_slices(batch["text"], chunk_bytes)
        )


def apply_text_udf(
    func: Callable[..., Sequence],
    return_type: pa.DataType,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply `func` as an Arrow UDF. It takes a list of texts and a list per extra column, and returns one result per text."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice].to_pylist() for column in columns]
            for row_slice in _compute_chunk_slices(columns[0], CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(func(*chunk), return_type) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into filters and process each text twice.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )
