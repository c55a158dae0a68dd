"""Search listing text with regular expressions, and amenities with an inverted index."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    when,
)

from stayframe.functions.text import build_regex
from stayframe.operators.joins import broadcast_if_small
from stayframe.plans.views import read_listings
from stayframe.registry import query
from stayframe.session import create_local_df
from stayframe.storage.element_index import InvertedIndex
from stayframe.workspace import materialize_as_table


class PatternRule(NamedTuple):
    """A named regular expression for one text column."""

    name: str
    column: str
    pattern: str
    ignore_case: bool = False


RULES = (
    PatternRule("recent", "calendar_updated", "today|yesterday|days", ignore_case=True),
    PatternRule("strict", "cancellation_policy", "strict"),
    PatternRule(
        "this_week",
        "calendar_updated",
        "^(today|yesterday|[1-6] days? ago)$",
        ignore_case=True,
    ),
    PatternRule("zip_plus_four", "zipcode", "[0-9]{5}-[0-9]{4}"),
    PatternRule(
        "by_cafe", "description", "(near|steps from) [^ ]+ CAFÉ", ignore_case=True
    ),
)
# Amenities to search for, by guest segment.
AMENITY_SEARCHES = {
    "work": ["Wifi", "Desk"],
    "family": ["Kitchen", "Washer", "Cot"],
    "spa": ["Pool", "Sauna"],
}


def match_patterns(
    df: DataFrame,
    rules: Sequence[PatternRule] = RULES,
    keep: Sequence[str] = ("row_id", "id"),
) -> DataFrame:
    """Return one row per input row and matching `rule`, with the verbatim `first_match` and the match count.

    All rules are evaluated in a single scan, without a shuffle. Null values never match.
    """

    def evaluate_rule(rule: PatternRule) -> Column:
        text = col(rule.column)
        pattern = build_regex(rule.pattern, ignore_case=rule.ignore_case)
        first_match = regexp_extract(text, pattern, 0)
        n_matches = regexp_count(text, lit(pattern))
        result = struct(
            lit(rule.name).alias("rule"),
            first_match.alias("first_match"),
            n_matches.alias("n_matches"),
        )
        return when(text.rlike(pattern), result)

    results = df.select(*keep, inline(array(*map(evaluate_rule, rules))))
    return results.where(col("rule").isNotNull()).select(
        "rule", *keep, "first_match", "n_matches"
    )


def search_amenities(
    index: InvertedIndex, searches: Mapping[str, Sequence[str]] = AMENITY_SEARCHES
) -> DataFrame:
    """Return one row per `search` and listing row with any of its amenities, with a match count and `has_all` flag.

    Matching uses only the index. The base table is read just to look up ids and locations.
    """
    terms = [
        (search, name, len(set(names)))
        for search, names in searches.items()
        for name in set(names)
    ]
    terms_df = create_local_df(
        index.table.spark, terms, "search string, element string, n_wanted int"
    )
    postings = index.rows_with({name for _, name, _ in terms}).join(
        broadcast(terms_df), "element"
    )
    hits = postings.groupBy("search", "row_id", "n_wanted").agg(
        count("*").cast("int").alias("n_matched")
    )
    locations = index.table.read().select("row_id", "id", "smart_location")
    return locations.join(
        broadcast_if_small(materialize_as_table(hits)), "row_id"
    ).select(
        "search",
        *locations.columns,
        "n_matched",
        (col("n_matched") == col("n_wanted")).alias("has_all"),
    )


@query
def match_listing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match regex rules against listing calendars, policies, zip codes and descriptions."""
    return match_patterns(read_listings(spark, data_dir))
