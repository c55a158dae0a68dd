"""Find benchmark items in documents, word for word or with some words changed, added or left out.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) walks along a text, writes down the word
it stands on, and moves on or stays by a coin that depends on the step and the word. The walks of two
texts a few edits apart soon fall into step again, so edit distance becomes Hamming distance. A few
sampled steps of a walk are a locality-sensitive signature, and walks are repeated until the target
recall is reached. Windows of the documents are joined to the items of their size on these
signatures, and each colliding pair is verified by its exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_or,
    call_function,
    col,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stayframe.llm.documents import DOC_KEY_COLUMNS, doc_key_columns, join_decisions
from stayframe.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    expand_ranges,
    splitmix64_finalize,
)
from stayframe.operators.joins import salted_join, broadcast_if_small
from stayframe.workspace import materialize_as_table

# Walks diverge over many edits, so longer items are split evenly into passages of at most this many words.
PASSAGE_WORDS = 63

_SAMPLED_STEPS = 3
_WINDOWS_PER_SEGMENT = 256
_SIMULATED_PAIRS = 1_000
# Number of 64-bit slots in each of the two broadcast Bloom filters, regardless of the benchmark's size.
_FILTER_SLOTS = 1 << 20

_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
_PASSAGES_TYPE = pa.list_(
    pa.struct({"words": _LONGS, "pairs": _LONGS, "signatures": _LONGS})
)
_SEGMENTS_TYPE = pa.list_(
    pa.struct({"words": _LONGS, "starts": _INTS, "ends": _INTS, "signatures": _LONGS})
)


def signatures(windows: np.ndarray, n_walks: int) -> np.ndarray:
    """Compute one LSH signature per walk for each row of word hashes, by hashing the words at the sampled steps."""
    n_windows, size = windows.shape
    n_steps, walks = 2 * size, np.arange(n_walks)
    multipliers = splitmix64_finalize(
        (walks << 32) + (np.arange(n_steps)[:, None] << 8) + size
    ) | np.uint64(1)
    # Stratify the sample over equal parts of the walk, so that the steps fall on different words.
    offsets = (
        splitmix64_finalize(multipliers[:_SAMPLED_STEPS]) % np.uint64(n_steps)
    ).astype(np.int64)
    sampled_steps = (
        offsets + n_steps * np.arange(_SAMPLED_STEPS)[:, None]
    ) // _SAMPLED_STEPS

    padded = np.pad(windows, ((0, 0), (0, size))).ravel()
    positions = np.repeat(
        n_steps * np.arange(n_windows, dtype=np.uint64)[:, None], n_walks, axis=1
    )
    embedded = np.empty((n_steps, n_windows, n_walks), np.uint64)
    for step_hashes, multiplier in zip(embedded, multipliers):
        np.multiply(padded[positions.view(np.int64)], multiplier, out=step_hashes)
        positions += step_hashes >> 63
    return splitmix64_finalize(
        embedded[sampled_steps, :, walks].sum(axis=0).T + multipliers[0]
    ).view(np.int64)


def estimate_walks_for_recall(max_edit_rate: float, recall: float) -> int:
    """Estimate the walks needed for `recall` by simulating the worst case: the longest passage with maximum edits."""
    rng = np.random.default_rng(0)
    originals = rng.integers(1, 2**64, (_SIMULATED_PAIRS, 2 * PASSAGE_WORDS), np.uint64)
    copies = originals.tolist()
    for copy in copies:
        for position in sorted(
            rng.choice(
                PASSAGE_WORDS, _allowed_edits(PASSAGE_WORDS, max_edit_rate), False
            )
        )[::-1]:
            n_removed, n_added = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            copy[position : position + n_removed] = rng.integers(
                1, 2**64, n_added, np.uint64
            ).tolist()
    pairs = originals[:, :PASSAGE_WORDS], np.array(
        [copy[:PASSAGE_WORDS] for copy in copies], np.uint64
    )

    n_walks, missed = 1, np.arange(_SIMULATED_PAIRS)
    while len(missed) > (1 - recall) * _SIMULATED_PAIRS:
        n_walks = math.ceil(1.5 * n_walks)
        original_signatures, copy_signatures = (
            signatures(windows[missed], n_walks) for windows in pairs
        )
        missed = missed[(original_signatures != copy_signatures).all(axis=1)]
    return n_walks


def _allowed_edits(size: int, max_edit_rate: float) -> int:
    return math.floor(size * max_edit_rate)


def find_closest_span(passage: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the first span of `words` that is closest to `passage`."""
    # Each DP cell packs two values: distance * edit_cost + the start index of its alignment.
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for word in passage:
        next_row = row + edit_cost
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + edit_cost * (words != word))
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(np.argmin(row // edit_cost))
    return *divmod(int(row[end]), edit_cost), end


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_rate: float = 0.2,
    recall: float = 0.95,
    min_words: int = 5,
) -> DataFrame:
    """One row per document and benchmark item (`item_id`, `text`) that it contains, with the closest occurrence.

    Returns `doc_id`, `digest`, `item_id`, the word `edits` needed, the `n_words` searched for, and the
    character offsets `start` and `end`. Case, punctuation and spacing are ignored. An occurrence may have
    up to `max_edit_rate` edits per word. Exact ones are always found, the most edited ones with a
    probability of about `recall` or more, and nothing further off is ever reported. Of a long item any
    one passage counts.

    Items of fewer than `min_words` words, null and empty ones too, would match by chance and are not
    searched for. Null and empty documents are clean. Repeated rows count once on either side, null ids
    are ids, other columns are ignored, and an empty table gives no rows.
    """
    if not (
        0 <= max_edit_rate <= 0.3 and 0 < recall < 1 and 2 <= min_words <= PASSAGE_WORDS
    ):
        raise ValueError(
            f"Edit rates go up to 0.3, recall stays below 1, and min_words is 2 to {PASSAGE_WORDS}."
        )
    n_walks = estimate_walks_for_recall(max_edit_rate, recall)
    passages_col = apply_text_udf(
        partial(_extract_passages, n_walks, min_words), _PASSAGES_TYPE, "text"
    )
    passages = _materialize_with_hash_ids(
        benchmark.select("item_id", passages_col.alias("found")), "passage"
    )
    bit_index = shiftrightunsigned("hash", 58)
    embedder = _WindowEmbedder(
        max_edit_rate,
        n_walks,
        fewest_pairs=dict(
            passages.groupBy(F.size("words"))
            .agg(F.min(F.size(array_distinct("pairs"))))
            .collect()
        ),
        sizes_by_pair=_build_bloom_filter(
            passages.select(explode("pairs").alias("hash"), "words"), F.size("words")
        ),
        indexed=_build_bloom_filter(
            passages.select(explode("signatures").alias("hash")), bit_index
        ),
    )
    scanned = docs.select(
        *doc_key_columns(),
        apply_text_udf(embedder.stretches, _SEGMENTS_TYPE, "text").alias("found"),
    )
    segments = _materialize_with_hash_ids(scanned, "stretch")

    index, probes = (
        materialize_as_table(
            table.select(name, explode("signatures").alias("signature")).distinct()
        )
        for table, name in ((passages, "passage"), (segments, "stretch"))
    )
    collisions = materialize_as_table(
        salted_join(probes, index, ["signature"]).drop("signature").distinct()
    )
    items = passages.select(
        "passage", "item_id", col("words").alias("wanted")
    ).distinct()
    candidates = salted_join(
        segments.drop("signatures"),
        salted_join(collisions, items, ["passage"]),
        ["stretch"],
    )
    return _verify_candidates(candidates, max_edit_rate)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, leaving other rows unchanged, including duplicates."""
    contaminated_keys = materialize_as_table(
        find_leaks(docs, benchmark, **options).select(*DOC_KEY_COLUMNS)
    )
    return join_decisions(
        docs, broadcast_if_small(contaminated_keys), "left_anti"
    ).select("row.*")


def _extract_passages(
    n_walks: int, min_words: int, texts: list[str]
) -> list[list[dict]]:
    words = TokenizedTexts(texts)
    bigrams = words.shingles(2).view(np.int64)

    def split_passages(positions: np.ndarray) -> Iterator[dict]:
        for chunk in np.array_split(
            positions, math.ceil(len(positions) / PASSAGE_WORDS)
        ):
            hashes = words.hashes[chunk]
            (passage_signatures,) = signatures(hashes[None], n_walks)
            yield {
                "words": hashes.view(np.int64),
                "pairs": bigrams[chunk[:-1]],
                "signatures": passage_signatures,
            }

    items = np.split(np.arange(len(words.hashes)), words.bounds[1:-1])
    return [
        list(split_passages(item)) if len(item) >= min_words else [] for item in items
    ]


def _materialize_with_hash_ids(texts: DataFrame, name: str) -> DataFrame:
    """Explode `found` to one row per struct, add a hash of its words as column `name`, and materialize the result."""
    rows = texts.select(*texts.drop("found").columns, inline("found"))
    return materialize_as_table(rows.withColumn(name, xxhash64("words")))


def _build_bloom_filter(entries: DataFrame, bit_index: Column) -> Broadcast:
    """Build and broadcast a fixed-size Bloom filter in which each entry sets one bit in the slot for its `hash`."""
    bitmask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    )
    slots, values = (
        entries.groupBy(pmod("hash", lit(_FILTER_SLOTS))).agg(bitmask).toArrow().columns
    )
    bloom_filter = np.zeros(_FILTER_SLOTS, np.int64)
    bloom_filter[slots.to_numpy()] = values.to_numpy()
    return entries.sparkSession.sparkContext.broadcast(bloom_filter)


class _WindowEmbedder(NamedTuple):
    """Embeds sliding windows over documents, one per word position and distinct passage size.

    Two Bloom filters prune work without false negatives. An edit changes at most two bigrams, so a
    window that shares too few bigrams with the passages of its size is not embedded. Signatures that
    occur in no passage are dropped before the shuffle.
    """

    max_edit_rate: float
    n_walks: int
    fewest_pairs: dict[int, int]
    sizes_by_pair: Broadcast
    indexed: Broadcast

    def stretches(self, texts: list[str]) -> list[list[dict]]:
        """Return each text's segments of consecutive windows, with their words and candidate signatures."""
        words = TokenizedTexts(texts)
        segments = [[] for _ in texts]
        for size, starts in self._runs(words):
            text_index = words.text_of[starts[0]]
            max_end = starts[-1] + size + _allowed_edits(size, self.max_edit_rate)
            positions = np.arange(starts[0], min(max_end, words.bounds[text_index + 1]))
            hashes = words.hashes[positions]
            windows = np.lib.stride_tricks.sliding_window_view(
                np.pad(hashes, (0, size)), size
            )[: len(starts)]
            sigs = signatures(windows, self.n_walks).ravel()
            candidate_sigs = np.unique(
                sigs[
                    self.indexed.value[sigs % _FILTER_SLOTS] >> (sigs >> 58 & 63) & 1
                    == 1
                ]
            )
            if len(candidate_sigs):
                spans = {
                    "starts": words.start(positions).tolist(),
                    "ends": words.end(positions).tolist(),
                }
                segments[text_index].append(
                    {
                        "words": hashes.view(np.int64),
                        "signatures": candidate_sigs,
                        **spans,
                    }
                )
        return segments

    def _runs(self, words: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (size, start positions) for each run of consecutive windows in a text with enough matching bigrams."""
        bigrams = words.shingles(2).view(np.int64)
        size_masks = self.sizes_by_pair.value.take(bigrams & (_FILTER_SLOTS - 1))
        hits = np.flatnonzero(size_masks)
        size_masks = size_masks[hits]
        for size, min_bigrams in self.fewest_pairs.items():
            max_edits = _allowed_edits(size, self.max_edit_rate)
            hits_for_size = hits[size_masks >> size & 1 == 1]
            last = hits_for_size[size - 2 - 2 * max_edits :] + 1
            first = hits_for_size[: len(last)]
            earliest = np.maximum(
                last - (size + max_edits) + 1, words.bounds[words.text_of[last]]
            )
            if not (fits_window := earliest <= first).any():
                continue
            starts = np.unique(
                expand_ranges(earliest[fits_window], first[fits_window] + 1)
            )
            for run in np.split(
                starts, np.flatnonzero(np.diff(starts + words.text_of[starts]) > 1) + 1
            ):
                # Require enough distinct bigrams: repetitive text can only match a similarly repetitive passage.
                if (
                    len(np.unique(bigrams[run[0] : run[-1] + size + max_edits]))
                    >= min_bigrams - 2 * max_edits
                ):
                    chunks = np.array_split(
                        run, math.ceil(len(run) / _WINDOWS_PER_SEGMENT)
                    )
                    yield from ((size, chunk) for chunk in chunks)


def _verify_candidates(candidates: DataFrame, max_edit_rate: float) -> DataFrame:
    """Filter candidates by exact edit distance, and keep the closest match per document and item."""

    def align(passages: pa.Array, segments: pa.Array) -> pa.Array:
        pairs = zip(passages, segments)
        return pa.array(
            [
                find_closest_span(a.values.to_numpy(), b.values.to_numpy())
                for a, b in pairs
            ],
            _INTS,
        )

    aligned = candidates.withColumn(
        "span", arrow_udf(align, "array<int>").asNondeterministic()("wanted", "words")
    )
    edits, start, stop = (col("span")[i] for i in range(3))
    occurrence = struct(
        edits.alias("edits"),
        F.size("wanted").alias("n_words"),
        get("starts", start).alias("start"),
        get("ends", stop - 1).alias("end"),
    )
    matches = aligned.where(edits <= floor(F.size("wanted") * max_edit_rate))
    closest = matches.groupBy(*DOC_KEY_COLUMNS, "item_id").agg(
        F.min(occurrence).alias("occurrence")
    )
    return closest.select(*DOC_KEY_COLUMNS, "item_id", "occurrence.*")
