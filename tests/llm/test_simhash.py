"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from stayframe.llm import simhash
from stayframe.llm.queries import simhash_groups
from tests.helpers import assert_rows_equal, read_rows
from tests.llm.corpora import make_corpus, random_words, edge_case_rows, random_text


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def min_id_per_component(fingerprints):
    component = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in component.items()}


def test_sample_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    components = min_id_per_component(fingerprints)
    assert_rows_equal(
        simhash_groups(spark, sample_dir),
        [(i, f"{fingerprints[i]:016x}", components[i]) for i in fingerprints],
    )


def test_groups_near_duplicates_transitively(spark):
    words = random_words("chain", 3000)
    texts = {
        doc_id: " ".join(words[2 * doc_id : 2 * doc_id + 2000]) for doc_id in range(100)
    }
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    components = min_id_per_component(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[min_id]).bit_count() > 3
        for doc_id, min_id in components.items()
    )
    groups_df = simhash.find_near_duplicate_groups(make_corpus(spark, texts.items()))
    assert_rows_equal(groups_df.select("doc_id", "component_id"), components.items())


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_finds_all_pairs_within_hamming_distance_in_dense_cluster(
    spark, as_if_large, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 8)
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(200)
    }
    signed_to_unsigned = {
        value - (value >> 63 << 64): value
        for value in cluster | {0, 1 << 63, 2**64 - 1}
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_to_unsigned], "fingerprint bigint"
    )
    actual = {
        frozenset(pair)
        for pair in simhash.find_similar_fingerprint_pairs(
            fingerprints_df, distance
        ).collect()
    }
    expected = [
        (a, b)
        for a, b in combinations(signed_to_unsigned, 2)
        if (signed_to_unsigned[a] ^ signed_to_unsigned[b]).bit_count() <= distance
    ]
    assert actual == set(map(frozenset, expected))


def test_edge_case_fingerprints_match_reference(spark):
    rows = [
        *edge_case_rows(),
        (1, "One"),
        (2, "ONE two"),
        (3, "É\x0bé\xa0x"),
        (4, "a a a a b"),
    ]
    actual = simhash.fingerprints(make_corpus(spark, rows)).collect()
    expected = [
        (doc_id, fingerprint(text)) for doc_id, text in {row[:2] for row in rows}
    ]
    assert_rows_equal(
        [(row.doc_id, row.fingerprint % 2**64) for row in actual], expected
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, as_if_large):
    duplicate_rows = [
        (doc_id, random_text("copied", 80)) for doc_id in [None, *range(10, 60)]
    ]
    docs = make_corpus(spark, [*edge_case_rows(), *duplicate_rows])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert_rows_equal(
        [(row.doc_id,) for row in rows],
        [(i,) for i in (10, 9001, None, 9004, 9005, 9006, 9006, 9007)],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_corpus(spark, [])).collect() == []
