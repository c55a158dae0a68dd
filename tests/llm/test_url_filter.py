"""Tests for listed and mined URL rules against brute-force references. All URLs are synthetic."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from stayframe.llm.queries import URL_RULES, url_verdicts
from stayframe.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    drop_blocked,
    classify_urls,
    mine_rules,
)
from tests.helpers import assert_rows_equal, read_rows

EXAMPLES_SCHEMA = "url string, unwanted boolean"


def match_rules_reference(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (h + p, verdict)
        for h, p, verdict in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def generate_examples(seed, count):
    """Yield (url, unwanted) pairs, where only URLs with both host "cheap" and topic "pills" are unwanted."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["cheap", "news", "shop"])
        topic = rng.choice(["pills", "books", "maps"])
        yield f"http://{host}.test/{topic}/{seed}x{i}", (host, topic) == (
            "cheap",
            "pills",
        )


def mine_rules_brute_force(examples):
    labels_by_itemset = {}
    for url, unwanted in examples:
        _, _, host, *path = url.split("/")
        tokens = sorted(
            [
                *(f"host:{word}" for word in host.split(".")),
                *(f"path:{word}" for word in path),
            ]
        )
        for itemset in (
            c for length in (1, 2, 3) for c in combinations(tokens, length)
        ):
            labels_by_itemset.setdefault(itemset, []).append(unwanted)
    candidate_rules = [
        (tokens, sum(labels), sum(labels) / len(labels))
        for tokens, labels in labels_by_itemset.items()
    ]
    return [rule for rule in candidate_rules if rule[1] >= 8 and rule[2] >= 0.8]


def test_sample_verdicts_use_longest_matching_listed_rule(spark, sample_dir):
    expected = {
        row["page_id"]: match_rules_reference(row["url"])
        for row in read_rows(sample_dir, "pages")
    }
    actual = url_verdicts(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:4] for row in actual],
        [(page_id, *row[:3]) for page_id, row in expected.items()],
    )
    assert all(
        row.verdict == expected[row.page_id][3]
        for row in actual
        if row.rule or not row.mined_tokens
    )


def test_handles_edge_case_urls_duplicate_rows_and_column_name_collisions(
    spark, as_if_large
):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://a.com",
        "http://a.com?x=/",
        "HTTP://WWW.Example.COM/en/A#b?c",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://a.example.com/EN/",
        "http://a.net:80/es/",
        "http://É.net/fr/\nx",
    ]
    urls += [
        "x?y=http://net/es/",
        "http://a.org/?u=http://b.com/",
        f"http://{'a.' * 5000}example.com/en/{'b/' * 5000}",
    ]
    urls += ["http://m.example.com/en/"] * 30
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    pages_df = pages_df.withColumns(
        {
            name: lit(None).cast("int")
            for name in ("page_id", "host", "verdict", "page", "key")
        }
    )
    listed_rules = spark.createDataFrame(URL_RULES, LISTED_RULES_SCHEMA)
    empty_mined_rules = mine_rules(spark.createDataFrame([], EXAMPLES_SCHEMA))
    classified_df = classify_urls(pages_df, listed_rules, empty_mined_rules).select(
        "page.url", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        classified_df, [(url, *match_rules_reference(url)) for url in urls]
    )
    empty_df = drop_blocked(pages_df.limit(0), listed_rules.limit(0), empty_mined_rules)
    assert empty_df.collect() == [] and empty_df.dtypes == pages_df.dtypes


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    examples = dict(generate_examples(1, 400))
    mined_rules = mine_rules(
        spark.createDataFrame(
            [*examples.items()] * 2 + [(None, True), ("x", None)], EXAMPLES_SCHEMA
        )
    )
    assert_rows_equal(mined_rules.drop("key"), mine_rules_brute_force(examples.items()))

    unseen_examples = [
        *generate_examples(2, 100),
        ("http://cheap.test/pills/leaflet", False),
        ("http://pills.test/cheap", False),
    ]
    listed_rules = spark.createDataFrame(
        [("cheap.test", "/pills/leaflet", "allow"), (None, "/", "block")],
        LISTED_RULES_SCHEMA,
    )
    allowed_df = drop_blocked(
        spark.createDataFrame(unseen_examples, EXAMPLES_SCHEMA),
        listed_rules,
        mined_rules,
    )
    assert_rows_equal(
        allowed_df, [example for example in unseen_examples if not example[1]]
    )


@pytest.mark.parametrize("tree_depth", [1, 12])
def test_mines_all_rules_when_token_count_exceeds_tree_depth(
    spark, as_if_large, tree_depth
):
    rng, examples = random.Random(3), []
    for i in range(40):
        parts = rng.sample([f"part{part}" for part in range(20)], 14)
        examples.append(
            (
                f"http://shop.test/{'/'.join(parts)}/{i}",
                {"part0", "part1"} <= set(parts),
            )
        )
    mined_rules = mine_rules(
        spark.createDataFrame(examples, EXAMPLES_SCHEMA), tree_depth=tree_depth
    )
    assert_rows_equal(mined_rules.drop("key"), mine_rules_brute_force(examples))


def test_mines_urls_with_many_shared_tokens_in_bounded_time(spark):
    shared_path = "/".join(f"part{i}" for i in range(60))
    examples = [
        (f"http://{'bad' if i % 2 else 'good'}.test/{shared_path}/{i}", bool(i % 2))
        for i in range(40)
    ]
    rules = mine_rules(spark.createDataFrame(examples, EXAMPLES_SCHEMA)).collect()
    assert ["host:bad"] in [rule.tokens for rule in rules] and all(
        "host:bad" in rule.tokens for rule in rules
    )
