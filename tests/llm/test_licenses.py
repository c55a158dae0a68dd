"""Tests for license detection, classification and coverage. The surrounding notices are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayframe.llm.license_notices import TEMPLATES
from stayframe.llm.licenses import align, scan_licenses
from stayframe.llm.queries import license_matches
from tests.helpers import assert_rows_equal, physical_plan, read_rows
from tests.llm.corpora import (
    make_corpus,
    random_words,
    edge_case_rows,
    tokenize_words,
    random_text,
)


@given(
    st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(0, 3), max_size=12)
)
def test_full_band_score_matches_unbanded_local_alignment(template, words):
    scores = {}
    for i, x in enumerate(template):
        for j, y in enumerate(words):
            diagonal, up, left = (
                scores.get(cell, 0) for cell in [(i - 1, j - 1), (i - 1, j), (i, j - 1)]
            )
            scores[i, j] = max(0, diagonal + (2 if x == y else -1), up - 1, left - 1)
    assert align(template, words, range(-12, 13)).score == max(
        scores.values(), default=0
    )


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"Ünï {random_text(i, 30)}. {text.upper()}\n{random_text(-i - 1, 30)}"
        for i, (_, text) in enumerate(TEMPLATES)
    ]
    scanned = scan_licenses(make_corpus(spark, enumerate(texts)))
    for row in scanned.collect():
        (match,), (license_id, template) = row.matches, TEMPLATES[row.row.doc_id]
        assert (match.license, match.coverage) == (license_id, 1.0)
        assert tokenize_words(row.row.text[match.start : match.end]) == tokenize_words(
            template
        )
    assert "Exchange" not in physical_plan(scanned)


def test_coverage_is_fraction_of_template_words_matched(spark):
    words = random_words("terms", 200)
    edited = [
        *words[:50],
        "acme",
        "ltd",
        *words[50:100],
        *words[105:150],
        "other",
        *words[151:],
    ]
    texts = [["//", *edited, "and", "more"], words[:120], words * 2, words[::-1]]
    scanned = scan_licenses(
        make_corpus(spark, enumerate(map(" ".join, texts))), [("Own", " ".join(words))]
    )
    matches_by_doc = dict(scanned.select("row.doc_id", "matches").collect())
    assert [[match.coverage for match in matches_by_doc[i]] for i in range(4)] == [
        [0.97],
        [],
        [1.0, 1.0],
        [],
    ]
    assert (matches_by_doc[0][0].start, matches_by_doc[0][0].end) == (
        3,
        3 + len(" ".join(edited)),
    )


def test_sample_licenses_match_substring_search(spark, sample_dir):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
    }
    phrases |= {"MIT": "MIT License", "Proprietary": "All rights reserved"}
    expected = [
        (
            row["doc_id"],
            [name for name, phrase in phrases.items() if phrase in row["text"]],
        )
        for row in read_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        license_matches(spark, sample_dir).select("doc_id", "licenses"), expected
    )


def test_handles_edge_cases_and_notices_at_document_boundaries(spark):
    rows = [
        *edge_case_rows(),
        (1, f"{random_text(1, 200_000)} All rights reserved"),
        (2, "All rights"),
        (3, "reserved"),
    ]
    docs = make_corpus(spark, rows).coalesce(1)
    results = scan_licenses(docs).collect()
    assert_rows_equal([row.row for row in results], docs.collect())
    assert [(row.row.doc_id, row.licenses) for row in results if row.matches] == [
        (1, ["Proprietary"])
    ]
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(docs, [("Short", "too short")])
