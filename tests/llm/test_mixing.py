"""Tests that sources meet their word targets and that shard allocation is distributed like a global shuffle."""

import math
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from stayframe.llm.mixing import (
    sample_hypergeometric,
    apply_mix_plan,
    plan_mix,
    split_quotas,
)
from stayframe.llm.queries import source_mix
from tests.helpers import assert_rows_equal, group_rows, physical_plan, read_rows
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def redistributed_targets(sizes, weights):
    targets, budget = {}, 1.5 * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: 2.0 * sizes[source]
            for source in remaining
            if scale * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def test_source_mix_meets_targets_without_python_udfs(spark, sample_dir):
    by_source = group_rows(
        read_rows(sample_dir, "documents"), lambda row: row["source"]
    )
    sizes = {
        source: sum(size(row["text"]) for row in rows)
        for source, rows in by_source.items()
    }
    targets = redistributed_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    mix_df = source_mix(spark, sample_dir)
    actual = mix_df.collect()
    expected = [
        (row["doc_id"], size(row["text"]), sizes[s], targets[s])
        for s in sizes
        for row in by_source[s]
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    assert all(0 <= row.taken <= 2 * row.size for row in actual)
    for source, rows in group_rows(actual, lambda row: row.source).items():
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 0.5
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(mix_df)
    )


@pytest.mark.parametrize(
    ("population", "marked", "drawn"),
    [(20, 7, 9), (10, 9, 8), (3000, 1000, 1500), (5, 5, 2)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    param_cols = (lit(value).cast("bigint") for value in (population, marked, drawn))
    counts = Counter(
        count
        for (count,) in spark.range(4000)
        .select(sample_hypergeometric(*param_cols, xxhash64("id")))
        .collect()
    )
    cdf_error = 0
    for count in range(drawn + 1):
        n_combinations = math.comb(marked, count) * math.comb(
            population - marked, drawn - count
        )
        cdf_error += counts[count] / 4000 - n_combinations / math.comb(
            population, drawn
        )
        assert abs(cdf_error) < 0.03


def test_split_quotas_assigns_each_slot_once_and_matches_shuffle_variance(spark):
    quotas = {0: 9000, 1: 1, 2: 0, 3: 17_000, 4: 1003}
    allocations = split_quotas(
        spark.createDataFrame(list(quotas.items()), "source_no int, quota bigint"), 300
    ).collect()
    slots = sorted(
        (row.source_no, row["first"] + i)
        for row in allocations
        for i in range(row["count"])
    )
    assert slots == [
        (source, slot) for source, quota in quotas.items() for slot in range(quota)
    ]
    by_shard = group_rows(allocations, lambda row: row.shard)
    assert sorted(by_shard) == list(range(300))
    assert {sum(row["count"] for row in rows) for rows in by_shard.values()} == {90, 91}
    assert statistics.variance(
        row["count"] for row in allocations if row.source_no == 0
    ) == pytest.approx(20, rel=0.25)


def test_whole_document_mix_approximates_targets_and_is_independent_of_partitioning(
    spark, as_if_large
):
    rows = [
        (i, random_text(i, 5 + i % 40), ["hot", "hot", "Zoo", None, "é"][i % 5])
        for i in range(200)
    ] + edge_case_rows(900)
    docs = make_corpus(spark, rows)
    options = {"budget": 1.5, "block_words": 50, "shard_words": 1500}
    mixed_df = apply_mix_plan(docs, plan_mix(docs, (3, 1, 2), **options))
    actual = mixed_df.collect()
    assert (
        mixed_df.dtypes == docs.dtypes
        and set(actual) <= set(docs.collect())
        and max(Counter(actual).values()) == 2
    )
    assert (
        actual
        == apply_mix_plan(
            docs, plan_mix(docs.repartition(5), (3, 1, 2), **options)
        ).collect()
    )

    sizes = {
        source: [size(row[1]) for row in group]
        for source, group in group_rows(set(rows), lambda row: row[2]).items()
    }
    weights = {"Zoo": 3, "books": 1, "hot": 2, "web": 3, "é": 1, None: 2}
    for source, target in redistributed_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, weights
    ).items():
        assert (
            abs(sum(size(row.text) for row in actual if row.source == source) - target)
            <= max(sizes[source]) / 2 + 1
        )
    assert (
        all(size(row.text) for row in actual)
        and len({row.source for row in actual[:20]}) > 2
    )


def test_applies_named_weights_and_truncates_long_document_to_exact_word_count(spark):
    docs = make_corpus(
        spark,
        [
            (1, " " + random_text(1, 90_000), "a"),
            (2, random_text(2, 9000), None),
            (3, random_text(3, 1000), "other"),
        ],
    )
    actual = apply_mix_plan(
        docs, plan_mix(docs, {"a": 4, None: 1}, budget=0.5, whole_documents=False)
    ).collect()
    assert sorted((row.doc_id, size(row.text)) for row in actual) == [
        (1, 40_000),
        (2, 1000),
        (2, 9000),
    ]
    assert " " + random_text(1, 40_000) in [row.text for row in actual]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    docs = make_corpus(spark, rows)
    plan = plan_mix(docs, (3, 1, 2))
    assert apply_mix_plan(docs, plan).collect() == [] and plan.documents.count() == len(
        rows
    )
