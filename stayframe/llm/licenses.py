"""Detect license statements in documents, reporting their spans and template coverage.

Each template's shingles are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted index.
Every shingle of a document is looked up in it, so even single-shingle templates are found. Hits on
nearby diagonals form a candidate, which is scored by banded local alignment. The index is small and
is broadcast to every executor, so the scan is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    col,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from stayframe.llm.license_notices import TEMPLATES
from stayframe.llm.words import TokenizedTexts, apply_text_udf, sliding_window_argmin

# Templates are broadcast, so their total word count is capped. The full SPDX list fits within this limit.
MAX_TEMPLATE_WORDS = 2_000_000

SHINGLE_WORDS = 3
# One shingle per window of this size is indexed, so any six consecutive template words produce a hit.
WINNOWING_WINDOW = 4
# Maximum distance, in words, that an alignment may deviate from the diagonals of its hits.
ALIGNMENT_BAND = 8

_MATCH, _EDIT = 2, -1
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "license": pa.string(),
            "coverage": pa.float64(),
            "score": pa.int32(),
        }
    )
)


class Alignment(NamedTuple):
    """The best local alignment of a template to a text: its score, matched word count, and word range in the text."""

    score: int
    matched: int
    first: int
    stop: int


def align(template: Sequence[int], words: Sequence[int], diagonals: range) -> Alignment:
    """Compute a banded Smith-Waterman alignment: template word i may only align to word i + d, for d in `diagonals`."""
    empty_cell = (0, 0, 0)
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for i, template_word in enumerate(template):
        row = {}
        for j in range(
            max(0, i + diagonals.start), min(len(words), i + diagonals.stop)
        ):
            score, matched, first = max(
                prev_row.get(j - 1, empty_cell),
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            )
            cell = (score + _EDIT, matched, first)
            if words[j] == template_word:
                score, matched, first = prev_row.get(j - 1, (0, 0, j))
                cell = max(cell, (score + _MATCH, matched + 1, first))
            if cell[0] > 0:
                row[j] = cell
            if cell[0] > best.score:
                best = Alignment(*cell, j + 1)
        prev_row = row
    return best


class _TemplateIndex:
    """An inverted index from winnowed fingerprints to (template index, offset) postings."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.licenses = []
        self.words = []
        self.n_fingerprints = []
        postings = defaultdict(list)
        for template_idx, (license_id, text) in enumerate(templates):
            words = TokenizedTexts([text])
            shingles = words.shingles(SHINGLE_WORDS)
            if len(shingles) == 0:
                raise ValueError(
                    f"A template has at least {SHINGLE_WORDS} words, unlike this of {license_id}: {text}"
                )
            fingerprint_offsets = np.unique(
                sliding_window_argmin(shingles, min(WINNOWING_WINDOW, len(shingles)))
            ).tolist()
            for offset in fingerprint_offsets:
                postings[shingles[offset]].append((template_idx, offset))
            self.licenses.append(license_id)
            self.words.append(words.hashes.tolist())
            self.n_fingerprints.append(len(fingerprint_offsets))
        if sum(map(len, self.words)) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates have at most {MAX_TEMPLATE_WORDS} words in all. Scan for them in parts."
            )
        self.fingerprints = pd.Index(list(postings), dtype=np.uint64)
        self.postings = list(postings.values())

    def matches(self, texts: list[str]) -> list[list[dict]]:
        """Return, for each text, the alignments whose template coverage is at least `min_coverage`."""
        words = TokenizedTexts(texts)
        results = [[] for _ in texts]
        for text_idx, template_idx, diagonals in self._candidates(words):
            template = self.words[template_idx]
            low = max(words.bounds[text_idx], diagonals.start)
            high = min(words.bounds[text_idx + 1], diagonals.stop + len(template))
            best = align(
                template,
                words.hashes[low:high].tolist(),
                range(diagonals.start - low, diagonals.stop - low),
            )
            if (coverage := best.matched / len(template)) >= self.min_coverage:
                span = {
                    "start": words.start(low + best.first),
                    "end": words.end(low + best.stop - 1),
                }
                results[text_idx].append(
                    dict(
                        span,
                        license=self.licenses[template_idx],
                        coverage=coverage,
                        score=best.score,
                    )
                )
        return results

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, range]]:
        """Yield (text index, template index, alignment band) for each cluster with enough hits on nearby diagonals."""
        posting_indices = self.fingerprints.get_indexer(words.shingles(SHINGLE_WORDS))
        hits = defaultdict(list)
        for position in np.flatnonzero(posting_indices >= 0).tolist():
            if (text_idx := words.text_of[position]) == words.text_of[
                position + SHINGLE_WORDS - 1
            ]:
                for template_idx, offset in self.postings[posting_indices[position]]:
                    hits[text_idx, template_idx].append(position - offset)

        for (text_idx, template_idx), diagonals in hits.items():
            # Each missing word invalidates at most SHINGLE_WORDS fingerprints; require half of the remainder.
            min_hits = (
                self.n_fingerprints[template_idx]
                * (1 - SHINGLE_WORDS * (1 - self.min_coverage))
                / 2
            )
            # The next occurrence can start one template length later and must stay outside this band.
            max_drift = len(self.words[template_idx]) // 3
            for cluster in _cluster_values(sorted(diagonals), max_drift):
                if len(cluster) >= min_hits:
                    yield text_idx, template_idx, range(
                        cluster[0] - min(ALIGNMENT_BAND, max_drift),
                        cluster[-1] + min(ALIGNMENT_BAND, max_drift) + 1,
                    )


def _cluster_values(values: list[int], max_spread: int) -> list[list[int]]:
    clusters = []
    for value in values:
        if not clusters or value - clusters[-1][0] > max_spread:
            clusters.append([])
        clusters[-1].append(value)
    return clusters


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Resolve overlapping matches in position order, keeping the higher score and breaking ties by coverage."""

    def priority(match: Column) -> Column:
        return struct(
            match["score"].alias("score"), match["coverage"].alias("coverage")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        return (
            when(
                last.isNull() | (last["end"] <= match["start"]),
                array_append(acc, match),
            )
            .when(
                priority(match) > priority(last),
                array_append(F.slice(acc, 1, size(acc) - 1), match),
            )
            .otherwise(acc)
        )

    return aggregate(sort_array(matches), F.slice(matches, 1, 0), merge_match)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Return each input row as a `row` struct, with the `matches` in its full `text` and their distinct `licenses`.

    `templates` are (license ID, template text) pairs. Each match has the `license`, the fraction of
    template words that were aligned (`coverage`), the alignment `score`, and the character offsets
    `start` and `end`. Case, punctuation and line breaks are ignored. Matches are sorted by position and
    don't overlap; ties are broken by earliest position, then by license name.

    Null and empty texts have no matches. Every row is scanned, including duplicates and regardless of
    its other columns. Empty input produces empty output.
    """
    raw_matches = apply_text_udf(
        _TemplateIndex(templates, min_coverage).matches, _MATCHES_TYPE, "text"
    )
    scanned = docs.select(struct("*").alias("row"), raw_matches.alias("found"))
    resolved = scanned.select(
        "row", _resolve_overlapping_matches(col("found")).alias("matches")
    )
    return resolved.withColumn(
        "licenses", sort_array(array_distinct("matches.license"))
    )
