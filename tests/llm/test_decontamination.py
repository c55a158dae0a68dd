"""Tests that benchmark items injected into documents are detected without false positives."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stayframe.llm import decontamination
from stayframe.llm.decontamination import (
    find_closest_span,
    drop_contaminated,
    find_leaks,
)
from stayframe.llm.queries import benchmark_leaks
from tests.helpers import assert_rows_equal, read_rows
from tests.llm.corpora import (
    make_corpus,
    random_words,
    edge_case_rows,
    tokenize_words,
    random_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def edit_distance(a, b, *, anywhere=False):
    row = [0 if anywhere else j for j in range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return min(row) if anywhere else row[-1]


def edited(words, n_edits, rng):
    words = list(words)
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{pos}"], [f"new{pos}", words[pos]]]
        )
    return words


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=8),
    st.lists(st.integers(0, 3), max_size=14),
)
def test_closest_span_minimizes_edit_distance(passage, words):
    edits, start, stop = find_closest_span(np.array(passage), np.array(words))
    assert (
        edits
        == edit_distance(passage, words, anywhere=True)
        == edit_distance(passage, words[start:stop])
    )


def test_meets_target_recall_at_edit_threshold_without_false_positives(
    spark, as_if_large
):
    rng = random.Random(0)
    items = [random_words(seed, rng.randint(5, 63)) for seed in range(50)]
    edit_specs = [
        (i % 50, len(items[i % 50]) // 5 + 2 * (i >= 300)) for i in range(350)
    ]
    copies = [
        " ".join(edited(items[item_id], n_edits, rng))
        for item_id, n_edits in edit_specs
    ]
    texts = [f"{random_text(1000 + i, i % 9)} {copy}" for i, copy in enumerate(copies)]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    actual = set(
        find_leaks(make_corpus(spark, enumerate(texts)), benchmark)
        .select("doc_id", "item_id", "edits")
        .collect()
    )

    distances = [
        edit_distance(items[i % 50], tokenize_words(text), anywhere=True)
        for i, text in enumerate(texts)
    ]
    expected = {
        (i, i % 50, edits)
        for i, edits in enumerate(distances)
        if edits <= len(items[i % 50]) // 5
    }
    assert (
        actual <= expected
        and len(actual) >= 0.95 * len(expected)
        and 300 <= len(expected) < 350
    )


def test_prefilters_do_not_change_results(spark, monkeypatch):
    rng = random.Random(1)
    items = [random_words(i, 10 + 7 * i) for i in range(4)]
    texts = [
        f"{random_text(1000 + i, 40)} {' '.join(edited(items[i % 4], i % 5, rng))} the end"
        for i in range(20)
    ]
    docs = make_corpus(spark, enumerate(texts))
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    filtered = find_leaks(docs, benchmark).collect()
    # A single slot disables the prefilters, so every window is scanned and every signature is joined.
    monkeypatch.setattr(decontamination, "_FILTER_SLOTS", 1)
    assert len(filtered) > 10
    assert_rows_equal(find_leaks(docs, benchmark), filtered)


def test_finds_all_verbatim_leaks_in_sample_with_correct_spans(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    items = {row["item_id"]: row["text"] for row in read_rows(sample_dir, "benchmark")}
    leaks = benchmark_leaks(spark, sample_dir).collect()
    verbatim = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert verbatim and verbatim <= {(row.doc_id, row.item_id) for row in leaks}
    for row in leaks:
        span = tokenize_words(texts[row.doc_id][row.start : row.end])
        assert (
            edit_distance(tokenize_words(items[row.item_id]), span)
            == row.edits
            <= row.n_words // 5
        )


def test_preserves_clean_rows_with_edge_cases_in_both_tables(spark):
    item = random_text("item", 20)
    long_item = random_words("long item", 400)
    cjk_item = "東京は日本の首都ですか"
    items = [
        (None, item),
        (1, " ".join(long_item)),
        (2, None),
        (3, ""),
        (4, "Ünï"),
        (5, cjk_item),
        (5, cjk_item),
    ]
    contaminated_rows = [
        (1, item.upper().replace(" ", ",\n")),
        (None, f"{random_text(1, 50_000)} {item}"),
        (9006, item),
        (2, " ".join(long_item[200:330])),
        (3, f"質問:{cjk_item}答え"),
        (4, f"{item} " * 100),
    ]
    partial_rows = [(5, " ".join(item.split()[:10])), (6, " ".join(item.split()[10:]))]
    clean_docs = drop_contaminated(
        make_corpus(spark, [*edge_case_rows(), *partial_rows, *contaminated_rows]),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    assert_rows_equal(
        clean_docs, make_corpus(spark, [*edge_case_rows(), *partial_rows]).collect()
    )


def test_handles_empty_corpus_or_benchmark(spark):
    docs = make_corpus(spark, [(1, random_text(1, 9))])
    benchmark = spark.createDataFrame([(1, random_text(1, 9))], BENCHMARK_SCHEMA)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
