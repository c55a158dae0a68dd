"""Allow or block URLs using host and path lists, falling back to association rules mined from labelled URLs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from stayframe.operators.documents import union_by_name
from stayframe.operators.joins import salted_join
from stayframe.session import create_local_df, shuffle_partitions
from stayframe.workspace import materialize_as_table

LISTED_RULES_SCHEMA = "host string, path string, verdict string"
MINED_RULES_SCHEMA = (
    "tokens array<string>, key string, support bigint, confidence double"
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def extract_host(url: Column) -> Column:
    """Return the text from the first :// to the next /, ? or #, with A-Z lowercased. Empty if null or without ://."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to the first ? or #."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct lowercase words of a URL's host, path and query, prefixed by part, e.g. `host:casino`."""

    def tokenize_part(group_index: int, part: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_rules(
    examples: DataFrame,
    *,
    min_support: float = 0.002,
    min_urls: int = 8,
    min_confidence: float = 0.8,
    rule_tokens: int = 3,
    tree_depth: int = 12,
) -> DataFrame:
    """Mine rules "a URL with all these `tokens` is unwanted" from examples with a `url` and a boolean `unwanted`.

    A rule has up to `rule_tokens` tokens. Its `support` is the number of unwanted URLs it matches, which must
    reach both `min_urls` and the fraction `min_support` of all unwanted URLs. Its `confidence` is the fraction
    of its matches that are unwanted. Every qualifying rule is returned, with its rarest token as the join `key`.

    FP-growth would enumerate every subset of the tokens that a group of URLs shares, so the FP-trees hold only
    the `tree_depth` highest-confidence frequent tokens of each URL. Itemsets with any other token are counted
    level by level. The result does not depend on `tree_depth`.

    Examples containing a null are ignored. URLs are deduplicated and count as unwanted by strict majority vote.
    The result is empty if there are too few unwanted URLs.
    """
    spark = examples.sparkSession
    labels_by_url = examples.select("url", "unwanted").dropna().groupBy("url")
    labelled = labels_by_url.agg(
        (avg(col("unwanted").cast("int")) > 0.5).alias("unwanted")
    )
    urls = materialize_as_table(
        labelled.withColumn("url_tokens", tokenize_url(col("url")))
    )
    n_unwanted = urls.where("unwanted").count()
    min_count = max(min_urls, math.ceil(min_support * n_unwanted), 1)
    if n_unwanted < min_count:
        return create_local_df(spark, [], MINED_RULES_SCHEMA)

    metrics = [
        count_if("unwanted").alias("support"),
        avg(col("unwanted").cast("int")).alias("confidence"),
    ]
    occurrences = urls.select("url", "unwanted", explode("url_tokens").alias("token"))
    frequent_tokens = materialize_as_table(
        occurrences.groupBy("token").agg(*metrics).where(col("support") >= min_count)
    )
    ranked_tokens = sort_array(collect_list(struct("confidence", "token")), asc=False)[
        "token"
    ]
    baskets = salted_join(
        occurrences.where("unwanted"), frequent_tokens, ["token"]
    ).groupBy("url")
    baskets = materialize_as_table(baskets.agg(ranked_tokens.alias("ranked")))
    if (n_baskets := baskets.count()) == 0:
        return create_local_df(spark, [], MINED_RULES_SCHEMA)

    n_partitions = min(shuffle_partitions(spark), frequent_tokens.count())
    truncated_baskets = baskets.select(F.slice("ranked", 1, tree_depth).alias("items"))
    fp_itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets, numPartitions=n_partitions)
        .fit(truncated_baskets)
        .freqItemsets
    )
    short_itemsets = fp_itemsets.where(size("items") <= rule_tokens).select("items")
    itemsets = union_by_name(
        [
            short_itemsets,
            *_mine_deep_itemsets(baskets, tree_depth, rule_tokens, min_count),
        ]
    )
    itemset_tokens = itemsets.select(
        sort_array("items").alias("tokens"), explode("items").alias("token")
    )
    rarest_token = min_by(
        "token", struct(col("support") / col("confidence"), "token")
    ).alias("key")
    candidate_rules = materialize_as_table(
        itemset_tokens.join(frequent_tokens, "token")
        .groupBy("tokens")
        .agg(rarest_token)
    )
    scored_rules = (
        _match_mined_rules(urls, candidate_rules).groupBy("tokens", "key").agg(*metrics)
    )
    return materialize_as_table(scored_rules.where(col("confidence") >= min_confidence))


def _mine_deep_itemsets(
    baskets: DataFrame, tree_depth: int, rule_tokens: int, min_count: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets FP-growth may miss, whose last `ranked` token is beyond `tree_depth` in some basket.

    An itemset is extended only with tokens ranked ahead of its own, and only while it remains frequent.
    """

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        exploded = itemsets.select("*", posexplode("ranked").alias("place", "token"))
        updated_columns = {
            "items": array_append("items", col("token")),
            "ranked": F.slice("ranked", 1, col("place")),
        }
        return exploded.withColumns(updated_columns)

    empty_itemset = array().cast("array<string>").alias("items")
    occurrences = extend_itemsets(
        baskets.select(xxhash64("url").alias("basket"), empty_itemset, "ranked")
    )
    frequent_itemsets = (
        occurrences.where(col("place") >= tree_depth).select("items").distinct()
    )
    for _ in range(rule_tokens):
        frequent_itemsets = materialize_as_table(frequent_itemsets)
        if frequent_itemsets.isEmpty():
            return
        yield frequent_itemsets
        occurrences = extend_itemsets(
            salted_join(
                occurrences.drop("place", "token"), frequent_itemsets, ["items"]
            )
        )
        frequent_itemsets = (
            occurrences.groupBy("items")
            .count()
            .where(col("count") >= min_count)
            .select("items")
        )


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules it matches. Only rules whose `key` is one of the URL's tokens are checked."""
    candidate_pairs = salted_join(
        urls.withColumn("key", explode("url_tokens")), rules, ["key"]
    )
    return candidate_pairs.where(size(array_except("tokens", "url_tokens")) == 0)


def _match_longest_listed_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the longest matching listed `rule` and its `verdict` for each URL with a match. Block rules win ties."""
    lowercase_host = translate("host", ascii_uppercase, ascii_lowercase)
    rules = listed_rules.select(
        lowercase_host.alias("domain"), col("path").alias("prefix"), "verdict"
    ).dropna()
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = array_distinct(
        array(
            *(
                substring_index("host", ".", -n_labels)
                for n_labels in range(1, max_labels + 1)
            )
        )
    )
    url_domains = urls.withColumn("host", extract_host(col("url"))).select(
        "url", explode(host_suffixes).alias("domain")
    )
    matches = salted_join(url_domains, rules, ["domain"]).where(
        extract_path(col("url")).startswith(col("prefix"))
    )
    rule_name = concat("domain", "prefix")
    longest_matches = matches.groupBy("url").agg(
        F.max(struct(length(rule_name), "verdict", rule_name.alias("rule"))).alias(
            "best"
        )
    )
    return longest_matches.select("url", "best.rule", "best.verdict")


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return each row of `pages` as a `page` struct, with its URL's `host` and `path`, a `verdict` and the reason.

    A listed rule (`host`, `path`, `verdict`) matches URLs on that host or its subdomains whose path has the
    rule's path as a prefix. The longest match determines the verdict and is reported in `rule`. Any other URL
    is blocked if it matches a mined rule and allowed otherwise. `mined_tokens` and `confidence` describe the
    highest-confidence mined rule that matches.

    A null or malformed URL has an empty host and path and is allowed. Listed rules containing a null are ignored.
    Every row is classified, including duplicates, regardless of other columns. Empty input produces an empty result.
    """
    keyed_pages = pages.select(
        coalesce("url", lit("")).alias("url"), struct("*").alias("page")
    )
    urls = materialize_as_table(keyed_pages.select("url").distinct())
    mined_matches = _match_mined_rules(
        urls.withColumn("url_tokens", tokenize_url(col("url"))), mined_rules
    )
    best_mined_matches = mined_matches.groupBy("url").agg(
        F.max(struct("confidence", -size("tokens"), "tokens")).alias("surest")
    )
    rule_matches = materialize_as_table(
        _match_longest_listed_rule(urls, listed_rules).join(
            best_mined_matches, "url", "full"
        )
    )
    return salted_join(keyed_pages, rule_matches, ["url"], "left").select(
        "page",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        "rule",
        coalesce(
            "verdict", when(col("surest").isNull(), "allow").otherwise("block")
        ).alias("verdict"),
        col("surest.tokens").alias("mined_tokens"),
        "surest.confidence",
    )


def drop_blocked(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return the rows that `classify_urls` allows, unchanged."""
    return (
        classify_urls(pages, listed_rules, mined_rules)
        .where("verdict = 'allow'")
        .select("page.*")
    )
