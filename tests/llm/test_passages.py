"""Tests that deduplication removes repeated paragraphs and passages but keeps first occurrences and short repeats."""

import random
from itertools import combinations

import pytest

from stayframe.llm import jaccard
from stayframe.llm.passages import find_duplicate_spans, remove_spans, tune_lsh_bands
from stayframe.llm.queries import deduplicated_passages
from tests.helpers import assert_rows_equal, read_rows
from tests.llm.corpora import (
    make_corpus,
    random_words,
    edge_case_rows,
    tokenize_words,
    random_text,
)


def components(nodes, edges):
    component = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component[a] | component[b]
        component.update(dict.fromkeys(merged, merged))
    return set(component.values())


def similar_pairs(sets):
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]


def word_ngrams(words, length):
    return set(zip(*(words[shift:] for shift in range(length))))


@pytest.mark.parametrize(
    ("similarity", "recall"), [(0.8, 0.99), (0.5, 0.9), (0.95, 0.999), (0.05, 0.99)]
)
def test_tuned_lsh_bands_reach_target_recall(similarity, recall):
    bands, rows = tune_lsh_bands(similarity, recall)
    assert (
        1 - (1 - similarity**rows) ** bands
        >= recall
        > 1 - (1 - similarity**rows) ** (bands - 1)
    )


def test_large_bucket_components_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 400)
    starts = random.Random(0).sample(range(300), 120)
    shingle_sets = {
        node: set(range(start, start + 45)) for node, start in enumerate(starts)
    }
    members_df = spark.createDataFrame(
        [(node, node, 7) for node in shingle_sets],
        "node bigint, age bigint, bucket bigint",
    )
    shingles_df = spark.createDataFrame(
        [(node, list(shingles)) for node, shingles in shingle_sets.items()],
        "node long, shingles array<long>",
    )
    edges = jaccard.find_similarity_edges(
        jaccard.find_colliding_buckets(members_df), shingles_df, 0.8
    ).collect()
    assert components(shingle_sets, edges) == components(
        shingle_sets, similar_pairs(shingle_sets)
    )


def test_flags_whole_near_duplicate_paragraphs_except_first_in_each_cluster(spark):
    rng, paragraphs = random.Random(1), []
    for cluster in range(30):
        words = random_words(cluster, 100)
        for _ in range(4):
            paragraphs.append(words := list(words))
            for position in rng.sample(range(100), rng.choice([0, 1, 2, 2, 6])):
                words[position] = f"new{len(paragraphs)}"
    texts = [
        f"title {doc_id:03}\n{' '.join(words)}\nend {doc_id}"
        for doc_id, words in enumerate(paragraphs)
    ]
    spans = find_duplicate_spans(make_corpus(spark, enumerate(texts))).collect()
    fully_flagged_ids = {
        row.doc_id
        for row in spans
        if " ".join(paragraphs[row.doc_id]) in texts[row.doc_id][row.start : row.end]
    }
    shingle_sets = {
        doc_id: word_ngrams(words, 5) for doc_id, words in enumerate(paragraphs)
    }
    assert fully_flagged_ids == set(shingle_sets) - set(
        map(min, components(shingle_sets, similar_pairs(shingle_sets)))
    )


def test_removes_fifty_word_repeats_from_sample_and_preserves_unique_texts(
    spark, sample_dir
):
    results_by_id = {
        row.doc_id: row for row in deduplicated_passages(spark, sample_dir).collect()
    }
    seen_long = set()
    seen_short = set()
    seen_output = set()
    for doc in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        words = tokenize_words(doc["text"])
        result = results_by_id.pop(doc["doc_id"])
        long_ngrams = word_ngrams(words, 50)
        short_ngrams = word_ngrams(words, 15)
        output_ngrams = word_ngrams(tokenize_words(result.text), 50)
        assert (
            len(doc["text"]) - len(result.text) == result.removed_chars
            and not output_ngrams & seen_output
        )
        if long_ngrams & seen_long:
            assert result.removed_spans
        elif not short_ngrams & seen_short and len(short_ngrams) >= len(words) - 14:
            assert result.text == doc["text"]
        seen_long |= long_ngrams
        seen_short |= short_ngrams
        seen_output |= output_ngrams
    assert not results_by_id


def test_preserves_edge_case_rows_and_removes_duplicate_passages_at_any_offset(
    spark, as_if_large
):
    passage = random_text("pasted", 25) + "\n" + random_text("on", 25)
    footer = random_text("footer", 30)
    duplicate_rows = [
        (i, f"{random_text(i, i)} {passage} {random_text(-i, 60)}\n{footer}")
        for i in range(1, 30)
    ]
    duplicate_rows += [
        (None, f"{random_text(0, 40_000)} {passage.upper()}"),
        (30, f"{random_text('own', 50)}\n-\n{random_text('own', 50)}"),
    ]
    docs = make_corpus(spark, [*edge_case_rows(), *duplicate_rows])
    actual = remove_spans(docs, find_duplicate_spans(docs)).collect()
    assert_rows_equal(
        [row.row for row in actual if not row.spans],
        make_corpus(spark, [*edge_case_rows(), duplicate_rows[0]]).collect(),
    )
    changed = {row.row.doc_id: row for row in actual if row.spans}
    assert tokenize_words(changed.pop(30).row.text) == random_words("own", 50)
    for doc_id, row in changed.items():
        removed_words = set(tokenize_words(dict(duplicate_rows)[doc_id])) - set(
            tokenize_words(row.row.text)
        )
        assert removed_words == set(tokenize_words(passage)) and [
            s.first_doc_id for s in row.spans
        ] == [1]


def test_removes_duplicate_spans_at_exact_word_boundaries(spark):
    passages = [random_text(f"passage {length}", length) for length in range(50, 90)]
    originals = [
        f"{random_text(f'a{i}', i % 5)} {passage} {random_text(f'b{i}', i % 3)}"
        for i, passage in enumerate(passages)
    ]
    contexts = [
        (random_text(f"c{i}", 40) + " «", "» " + random_text(f"d{i}", i % 4))
        for i in range(len(passages))
    ]
    short_lines = "\n".join(random_text(f"line {i}", 7) for i in range(12))
    texts = [
        *originals,
        short_lines,
        *(passage.join(context) for passage, context in zip(passages, contexts)),
        short_lines,
    ]
    docs = make_corpus(spark, enumerate(texts))
    expected = [*originals, short_lines, *map("".join, contexts), ""]
    assert_rows_equal(
        remove_spans(docs, find_duplicate_spans(docs)).select("row.doc_id", "row.text"),
        list(enumerate(expected)),
    )


def test_empty_corpus_returns_no_rows(spark):
    empty_df = make_corpus(spark, [])
    assert remove_spans(empty_df, find_duplicate_spans(empty_df)).collect() == []
