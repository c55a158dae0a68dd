"""Tests that physical plans include the optimisations that keep queries efficient on large tables."""

import re

import pytest

from stayframe.models import recommendations
from stayframe.operators.joins import salted_join
from stayframe.plans import maintenance, markets, questions, reviews, timings
from stayframe.workspace import materialize, scratch_folder
from tests.helpers import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return lambda query: physical_plan(query(session, sample_dir))


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(questions.count_by_city)
    assert "EqualTo(city,Portland)" in plan and "GreaterThan(bedrooms,2)" in plan
    assert "ReadSchema: struct<city:string,bedrooms:int>" in plan
    assert "GreaterThan(price,1000.0)" in plan_of(questions.premium_response_rate)


def test_strict_policy_share_uses_single_scan(plan_of):
    assert plan_of(questions.strict_policy_share).count("FileScan") == 1


def test_top_n_avoids_full_sort_and_shuffle(plan_of):
    plan = plan_of(questions.most_reviewed_listings)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_top_n_per_city_applies_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(markets.top_listings_per_city)
    )


def test_reviews_are_filtered_and_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of(questions.latest_review_per_listing)
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan) and "partial_max_by" in plan


def test_text_search_does_not_shuffle_comments(plan_of):
    aggregates = [
        line
        for line in plan_of(reviews.review_text_search).splitlines()
        if "Aggregate" in line
    ]
    assert aggregates and not any("comments" in line for line in aggregates)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert materialize(session.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*"))


def test_broadcast_side_is_not_replicated_for_hot_keys(spark):
    large_df = spark.range(10**9).selectExpr("id % 2 AS key")
    small_df = spark.range(2).toDF("key")
    plan = physical_plan(salted_join(large_df, small_df, ["key"]))
    assert "BroadcastHashJoin" in plan and "Generate" not in plan


def test_exploded_side_is_not_broadcast_despite_small_input(spark):
    guests_df = spark.range(1_000).selectExpr(
        "id AS reviewer_id", "id AS circle", "IF(id = 0, 50000000, 3) AS n_stays"
    )
    rankings_df = spark.range(10**9).selectExpr("id % 7 AS circle", "id AS place")
    candidates_df = recommendations._generate_candidate_ranks(guests_df, 5)
    assert "Broadcast" not in physical_plan(
        salted_join(candidates_df, rankings_df, ["circle", "place"], hot_left={})
    )
    assert "Broadcast" not in physical_plan(
        salted_join(
            rankings_df, candidates_df, ["circle", "place"], "left", hot_left={}
        )
    )


def test_timings_are_deduplicated_and_aggregated_in_one_shuffle(plan_of):
    assert (
        plan_of(
            lambda *args: timings.summarise_runs(timings.read_timings(*args))
        ).count("Exchange")
        == 1
    )


def test_update_flags_changed_rows_without_join(plan_of):
    plan = plan_of(maintenance.require_phone_verification)
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_frequent_traveller_name_lookup_does_not_rescan_reviews(plan_of):
    assert "reviews.parquet" not in plan_of(questions.frequent_traveller)
