"""Deduplicate long passages using MinHash LSH over paragraphs.

Identical paragraphs map to the same node. Distinct paragraphs become candidate pairs if any band of their
MinHash signatures collides, and are linked if the exact Jaccard similarity of their shingles meets the
threshold. The first paragraph in each connected component is kept and the rest are removed.

Paragraph matching misses a passage pasted into the middle of an otherwise different paragraph, so each
text is also sampled into content-defined chunks that ignore line breaks. The first occurrence of each chunk
is kept. Later occurrences are removed, along with any surrounding words that also match the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from stayframe.llm.documents import (
    DOC_KEY_COLUMNS,
    corpus_sort_key,
    doc_key_columns,
    join_decisions,
)
from stayframe.llm.groups import merge_connected_nodes, with_group_min_and_count
from stayframe.llm.jaccard import find_colliding_buckets, find_similarity_edges
from stayframe.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    hash_ranges,
    sliding_window_argmin,
    lengths_to_offsets,
    expand_ranges,
    splitmix64_finalize,
)
from stayframe.operators.documents import union_by_name
from stayframe.operators.joins import salted_join, fits_broadcast, detect_hot_keys
from stayframe.workspace import materialize_as_table

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_UNITS_TYPE = pa.list_(
    pa.struct({**_SPAN_FIELDS, "node": pa.int64(), "bands": pa.list_(pa.int64())})
)
_EXCERPTS_TYPE = pa.list_(
    pa.struct(
        {
            "node": pa.int64(),
            "hashes": pa.list_(pa.int64()),
            "reach": pa.list_(pa.int32()),
        }
    )
)


def tune_lsh_bands(
    similarity: float, recall: float, n_hashes: int = 40
) -> tuple[int, int]:
    """Return the number of bands and rows per band needed to reach `recall` for pairs at `similarity`.

    More rows per band means fewer false positives, so bands are as long as the `n_hashes` budget allows.
    """
    if not (0 < similarity < 1 and 0 < recall < 1):
        raise ValueError("Similarity and recall lie strictly between 0 and 1.")
    configs = [
        (math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows))), rows)
        for rows in range(1, n_hashes)
    ]
    return [
        configs[0],
        *(config for config in configs if math.prod(config) <= n_hashes),
    ][-1]


def find_duplicate_spans(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """Return the duplicate spans to remove: `doc_id`, `digest`, character offsets `start` and `end`, and `first_doc_id`.

    A paragraph is a line of at least `min_words` words; case and punctuation are ignored. Pairs at the
    `similarity` threshold are detected with probability `recall`, and more similar pairs with higher probability.
    An exact duplicate of `min_words` words is detected at any position and covered from its first word to its
    last. The exception is an end that also duplicates an even earlier text, where up to a third of `min_words`
    may remain. Duplicates shorter than two thirds of `min_words` are never reported.

    The first occurrence, ordered by doc_id and then position, is kept; `first_doc_id` is the smallest id among
    the documents the span duplicates. Spans never overlap. Null and empty texts produce no spans. Rows with the
    same id and text count as one document, null ids sort last, other columns are ignored, and empty input
    returns an empty result.
    """
    if min_words < shingle_words + 2:
        raise ValueError("A passage must be at least two words longer than a shingle.")
    extract_units = partial(
        _extract_units, min_words, shingle_words, *tune_lsh_bands(similarity, recall)
    )
    units = docs.select(
        *doc_key_columns(),
        apply_text_udf(extract_units, _UNITS_TYPE, "text").alias("units"),
    )
    units = materialize_as_table(units.select(*DOC_KEY_COLUMNS, inline("units")))
    paragraphs = units.where("size(bands) > 0")
    chunks = units.where("size(bands) = 0")

    colliding_buckets, candidate_spans = _find_colliding_paragraphs(paragraphs)
    # Most chunks are unique. Counting just the hashes first filters them out before the sort.
    duplicate_nodes = chunks.groupBy("node").count().where("count > 1").select("node")
    runs = _runs(
        _select_duplicate_units(
            salted_join(
                chunks.drop("bands"), materialize_as_table(duplicate_nodes), ["node"]
            )
        )
    )
    boundaries = materialize_as_table(runs.select(inline("edges")))

    # Fetch both the paragraph shingles and the words adjacent to each run in a single extra scan of the texts.
    requested_spans = (
        boundaries.select(inline(array("own", "first")))
        .distinct()
        .unionByName(candidate_spans)
    )
    excerpts = _fetch_span_hashes(
        docs, materialize_as_table(requested_spans), shingle_words, min_words // 3
    )
    shingle_sets = excerpts.where("reach IS NULL").selectExpr(
        "node", "hashes AS shingles"
    )
    duplicate_paragraphs = _select_duplicate_units(
        merge_connected_nodes(
            paragraphs.drop("bands"),
            find_similarity_edges(colliding_buckets, shingle_sets, similarity),
        )
    )
    span_dfs = (
        duplicate_paragraphs,
        runs,
        _extend_matches(boundaries, excerpts.where("reach IS NOT NULL")),
    )
    return materialize_as_table(
        _merge_overlapping_spans(
            union_by_name(
                df.select(*DOC_KEY_COLUMNS, *_SPAN_FIELDS, "first_doc_id")
                for df in span_dfs
            )
        )
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the `spans` returned by `find_duplicate_spans` from each document's text.

    Returns every row of `docs` as a `row` struct, along with its removed `spans`. Null texts stay null,
    and a document is kept even if all its words are removed.
    """
    docs_with_spans = _join_spans(docs, spans, "left")
    spans = coalesce("spans", array())
    stripped_text = apply_text_udf(
        _strip_spans, pa.string(), when(size(spans) > 0, col("row.text")), spans
    )
    texts = docs_with_spans.select(
        "row", spans.alias("spans"), stripped_text.alias("shortened")
    )
    text = when(size("spans") > 0, col("shortened")).otherwise(col("row.text"))
    return texts.select(col("row").withField("text", text).alias("row"), "spans")


def _strip_spans(texts: list[str], spans: list[list[dict]]) -> list[str]:
    def iter_remaining_segments(text: str, removed_spans: list[dict]) -> Iterator[str]:
        starts = [0, *(span["end"] for span in removed_spans)]
        ends = [*(span["start"] for span in removed_spans), None]
        return (text[start:end] for start, end in zip(starts, ends))

    return ["".join(iter_remaining_segments(*row)) for row in zip(texts, spans)]


def _join_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each `row` of `docs` to a sorted array of its materialized `spans`.

    The spans are broadcast when small enough, to avoid shuffling the texts.
    """
    span = struct("start", "end", *spans.drop(*DOC_KEY_COLUMNS, "start", "end").columns)
    spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return join_decisions(
        docs, broadcast(spans_by_doc) if fits_broadcast(spans) else spans_by_doc, how
    )


def _select_duplicate_units(units: DataFrame) -> DataFrame:
    """Return every unit except the `first` occurrence of each node."""
    sort_key = corpus_sort_key(*_SPAN_FIELDS)
    return (
        with_group_min_and_count(units, sort_key)
        .where(col("first") != sort_key)
        .withColumn("first_doc_id", col("first.doc_id"))
    )


def _runs(chunks: DataFrame) -> DataFrame:
    """Merge overlapping duplicate chunks into runs.

    `edges` holds a run's two boundaries, each pairing its `own` position with the one in the `first` occurrence.
    """

    def build_boundary(chunk: Column, offset_field: str, side: int) -> Column:
        location = [
            *(chunk[name].alias(name) for name in DOC_KEY_COLUMNS),
            chunk[offset_field].alias("start"),
            chunk[offset_field].alias("end"),
        ]
        return struct(
            *location,
            xxhash64(*location, lit(side)).alias("node"),
            lit(side).alias("side"),
        )

    def build_boundary_pair(offset_field: str, side: int) -> Column:
        duplicate, first = (
            build_boundary(chunk, offset_field, side)
            for chunk in (corpus_sort_key(*_SPAN_FIELDS), col("first"))
        )
        return max_by(
            struct(duplicate.alias("own"), first.alias("first")),
            side * col(offset_field),
        )

    return materialize_as_table(
        _merge_overlapping_spans(
            chunks,
            array(
                build_boundary_pair("start", -1), build_boundary_pair("end", 1)
            ).alias("edges"),
        )
    )


def _extend_matches(boundaries: DataFrame, margins: DataFrame) -> DataFrame:
    """Return the span beyond each run boundary whose words still match the first occurrence."""
    duplicate_boundaries = boundaries.select(
        "own.*",
        col("first.node").alias("first"),
        col("first.doc_id").alias("first_doc_id"),
    )
    first_margins = margins.selectExpr("node AS first", "hashes AS first_hashes")
    joined = salted_join(
        duplicate_boundaries.join(margins, "node"),
        first_margins,
        ["first"],
        hot_left=detect_hot_keys(duplicate_boundaries, ["first"]),
    )
    is_match = zip_with(
        "hashes", "first_hashes", lambda left, right: left.eqNullSafe(right)
    )
    match_length = array_position(array_append(is_match, False), False).cast("int") - 1
    extended_offset = get("reach", match_length - 1)
    return joined.withColumns(
        {
            "start": least("start", extended_offset),
            "end": greatest("end", extended_offset),
        }
    )


def _merge_overlapping_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping spans within each document, computing any `extra_aggs` per merged span."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = flagged.withColumn("run", count_if("opens").over(doc_window)).groupBy(
        *DOC_KEY_COLUMNS, "run"
    )
    span_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("first_doc_id").alias("first_doc_id"),
    ]
    return runs.agg(*span_aggs, *extra_aggs).drop("run")


def _extract_units(
    min_words: int, shingle_words: int, n_bands: int, band_rows: int, texts: list[str]
) -> pa.Array:
    """Extract each text's paragraphs and chunks, with their span, content hash and (paragraphs only) LSH band keys."""
    lines = [text.split("\n") for text in texts]
    words = TokenizedTexts([line for text_lines in lines for line in text_lines])
    line_text_indices = np.repeat(np.arange(len(texts)), list(map(len, lines)))
    line_starts = np.concatenate(
        [
            lengths_to_offsets([len(line) + 1 for line in text_lines])[:-1]
            for text_lines in lines
        ]
    )
    line_ends = line_starts + [len(line) for text_lines in lines for line in text_lines]
    shingles = words.shingles(shingle_words)

    paragraph_lines = np.flatnonzero(np.diff(words.bounds) >= min_words)
    first_word = words.bounds[paragraph_lines]
    stop_word = words.bounds[paragraph_lines + 1]
    bands = _compute_band_keys(
        shingles, first_word, stop_word - shingle_words + 1, n_bands, band_rows
    )
    anchor, anchor_stop = _select_minimizer_ranges(
        shingles, line_text_indices[words.text_of], min_words, shingle_words
    )
    chunk_starts = line_starts[words.text_of[anchor]] + words.start(anchor)
    chunk_ends = line_starts[words.text_of[anchor_stop - 1]] + words.end(
        anchor_stop - 1
    )

    nodes = hash_ranges(
        words.hashes, np.append(first_word, anchor), np.append(stop_word, anchor_stop)
    )
    band_offsets = n_bands * np.minimum(
        np.arange(len(nodes) + 1, dtype=np.int32), len(paragraph_lines)
    )
    columns = [
        np.append(line_starts[paragraph_lines], chunk_starts).astype(np.int32),
        np.append(line_ends[paragraph_lines], chunk_ends).astype(np.int32),
        nodes.view(np.int64),
        pa.ListArray.from_arrays(band_offsets, bands.T.ravel().view(np.int64)),
    ]
    unit_text_indices = line_text_indices[
        np.append(paragraph_lines, words.text_of[anchor])
    ]
    units = pa.StructArray.from_arrays(
        columns, fields=_UNITS_TYPE.value_type.fields
    ).take(np.argsort(unit_text_indices, kind="stable"))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(unit_text_indices, minlength=len(texts))).astype(
            np.int32
        ),
        units,
    )


def _compute_band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    n_bands: int,
    band_rows: int,
) -> np.ndarray:
    """Hash each band of the MinHash signature of each shingle range."""
    values = shingles[expand_ranges(starts, stops)].astype(np.uint32)
    offsets = lengths_to_offsets(stops - starts)[:-1]
    multipliers = (
        splitmix64_finalize(np.arange(1, n_bands * band_rows + 1))
        .astype(np.uint32)
        .reshape(band_rows, n_bands)
        | 1
    )
    keys = np.arange(n_bands, dtype=np.uint64)[:, None] << np.uint64(32)
    for row in multipliers:
        keys = splitmix64_finalize(
            keys
            + np.array(
                [
                    np.minimum.reduceat(values * multiplier, offsets)
                    for multiplier in row
                ]
            )
        )
    return keys


def _select_minimizer_ranges(
    shingles: np.ndarray, text_indices: np.ndarray, min_words: int, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Select word ranges so that every window of `min_words` contains one, and identical windows contain the same one.

    Uses mod-minimizers (Groot Koerkamp and Pibiri, 2024): each window selects its chunk by the position of
    its minimum shingle hash modulo a stride, so adjacent windows usually select the same chunk.
    """
    stride = (min_words - shingle_words + 1) // 3
    min_positions = sliding_window_argmin(shingles, 3 * stride)
    window_starts = np.arange(len(min_positions))
    is_within_text = (
        text_indices[window_starts]
        == text_indices[window_starts + 3 * stride + shingle_words - 2]
    )
    anchors = np.flatnonzero(
        np.bincount(
            (window_starts + (min_positions - window_starts) % stride)[is_within_text]
        )
    )
    return anchors, anchors + 2 * stride + shingle_words


def _find_colliding_paragraphs(paragraphs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the colliding LSH buckets of the distinct paragraphs, and one representative span per node in them."""
    first_occurrences = paragraphs.groupBy("node").agg(
        F.min(corpus_sort_key("start", "end", "bands")).alias("earliest")
    )
    distinct_paragraphs = materialize_as_table(
        first_occurrences.select("node", "earliest.*")
    )
    bucket_members = distinct_paragraphs.select(
        "node", col("doc_id").alias("age"), explode("bands").alias("bucket")
    )
    colliding_buckets = find_colliding_buckets(bucket_members)
    candidate_spans = distinct_paragraphs.join(
        colliding_buckets, "node", "left_semi"
    ).select(*DOC_KEY_COLUMNS, *_SPAN_FIELDS, "node")
    return colliding_buckets, candidate_spans.withColumn("side", lit(0))


def _fetch_span_hashes(
    docs: DataFrame, requested_spans: DataFrame, shingle_words: int, margin_words: int
) -> DataFrame:
    """Fetch the `hashes` for each requested `node`: its span's distinct shingles, or the adjacent words on one `side`.

    Adjacent words are ordered nearest first. `reach` holds the offset a span would extend to by including each one.
    """
    excerpts_col = apply_text_udf(
        partial(_extract_excerpts, shingle_words, margin_words),
        _EXCERPTS_TYPE,
        "row.text",
        col("spans"),
    )
    excerpts = _join_spans(
        docs.select("doc_id", "text"), requested_spans, "inner"
    ).select(excerpts_col.alias("found"))
    return materialize_as_table(
        excerpts.select(inline("found")).dropDuplicates(["node"])
    )


def _extract_excerpts(
    shingle_words: int, margin_words: int, texts: list[str], spans: list[list[dict]]
) -> list[list[dict]]:
    words = TokenizedTexts(texts)
    hashes = words.hashes.view(np.int64)
    shingles = words.shingles(shingle_words).view(np.int64)
    starts, ends = (
        get_offsets(np.arange(len(hashes))).astype(np.int32)
        for get_offsets in (words.start, words.end)
    )

    def build_excerpt(span: dict, text_start: int, text_stop: int) -> dict:
        first, stop = text_start + starts[text_start:text_stop].searchsorted(
            np.array([span["start"], span["end"]], np.int32)
        )
        if span["side"] == 0:
            return {
                "node": span["node"],
                "hashes": np.unique(shingles[first : stop - shingle_words + 1]),
            }
        if span["side"] < 0:
            margin = np.arange(max(text_start, first - margin_words), first)[::-1]
            offsets = starts
        else:
            margin = np.arange(stop, min(text_stop, stop + margin_words))
            offsets = ends
        return {
            "node": span["node"],
            "hashes": hashes[margin],
            "reach": offsets[margin],
        }

    return [
        [build_excerpt(span, *bounds) for span in text_spans]
        for text_spans, bounds in zip(spans, pairwise(words.bounds))
    ]
