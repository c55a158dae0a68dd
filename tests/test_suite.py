"""Tests for the benchmark query suite's targets, validation and outputs."""

from pathlib import Path

import pytest

from stayframe.plans import questions, recipes, suite
from stayframe.plans.views import read_listings, read_reviews
from stayframe.sources.tables import read_table
from stayframe.storage.exports import ReportStore, latest_export_path
from tests.helpers import assert_rows_equal, physical_plan


def test_suite_matches_standalone_queries_on_every_target(spark, awkward_dir):
    results = {
        "Total": read_listings(spark, awkward_dir).count(),
        "Query 1": questions.count_by_city(spark, awkward_dir).first().n_listings,
        "Query 2": questions.most_reviewed_listings(spark, awkward_dir)
        .first()
        .number_of_reviews,
        "Query 3": questions.strict_policy_share(spark, awkward_dir).first().pct_strict,
        "Query 4": questions.premium_response_rate(spark, awkward_dir)
        .first()
        .avg_response_rate,
        "Query 6": questions.latest_review_per_listing(spark, awkward_dir).count(),
        "Query 7": questions.frequent_traveller(spark, awkward_dir).count(),
    }
    results |= {f"{name} Index": results[name] for name in ("Query 6", "Query 7")}
    rows = suite.run_query_suite(spark, awkward_dir).collect()
    expected = [
        (target, name, float(result))
        for target in ("GCP", "AWS", "Azure")
        for name, result in results.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(row.benchmark_milliseconds > 0 for row in rows)


def test_empty_target_raises(spark, empty_dir):
    with pytest.raises(suite.EmptyTargetError):
        suite.run_query_suite(spark, empty_dir)


def test_suite_skips_missing_tables_overwrites_outputs_and_drops_tables_only_on_request(
    spark, awkward_dir, tmp_path
):
    locations = {"on-site": str(tmp_path / "on-site")}
    output_dir = str(tmp_path / "output")
    target = suite.Target(spark, "on-site", locations["on-site"])

    first_run_df = suite.run_suite(
        spark, locations, output_dir, {"listings": read_listings(spark, awkward_dir)}
    )
    assert sorted(row.query for row in first_run_df.collect()) == [
        "Query 1",
        "Query 2",
        "Query 3",
        "Query 4",
        "Total",
    ]
    assert target.has("listings") and not target.has("reviews")

    options = {"repetitions": 2, "drop_tables": True}
    second_run_df = suite.run_suite(
        spark,
        locations,
        output_dir,
        {"reviews": read_reviews(spark, awkward_dir)},
        **options,
    )
    results = {row.query: row.answer for row in second_run_df.collect()}
    assert (results["Query 6"], results["Query 7"]) == (
        results["Query 6 Index"],
        results["Query 7 Index"],
    )
    assert not target.has("listings") and not target.has("reviews")
    assert not list((tmp_path / "on-site" / "layouts").iterdir())

    lines = [
        row.value
        for row in spark.read.text(
            latest_export_path(spark, f"{output_dir}/results")
        ).collect()
    ]
    assert (
        lines[0] == "query,benchmark_milliseconds,cloud_platform"
        and len(lines) == 1 + 9
    )
    assert_rows_equal(
        read_table(spark, output_dir, "timing_samples").groupBy("run_id").count(),
        [(1, 5), (2, 18)],
    )
    report_df = ReportStore(spark, f"{output_dir}/reports").read([("on-site", "Total")])
    assert_rows_equal(report_df, [("on-site", "Total", "600 listings are stored.")])
    zip_count = questions.count_by_zip_range(spark, awkward_dir).first().n_listings
    lines = [
        row.line
        for row in ReportStore(spark, f"{output_dir}/reports")
        .read([("on-site", "Query 1")])
        .collect()
    ]
    assert (
        len(lines) == 2
        and f"Zip codes 97201 to 97210 have {zip_count} listings with more than 2 bedrooms."
        in lines
    )

    report_dir = Path(
        latest_export_path(
            spark, f"{output_dir}/reports/target=on-site/query=Query 7"
        ).removeprefix("file:")
    )
    line_numbers = [
        int(line.split(b".")[0])
        for file in sorted(report_dir.glob("part-*"))
        for line in file.open("rb")
    ]
    assert line_numbers == list(range(1, int(results["Query 7"]) + 1))


def test_valid_zip_range_overrides_city_and_one_is_required(spark):
    rows = [
        (3, "97200", "Portland"),
        (3, "97201", "Salem"),
        (3, "97210", "Salem"),
        (3, "97211", "Salem"),
    ]
    listings_df = spark.createDataFrame(
        rows, "bedrooms int, zipcode string, city string"
    )
    assert_rows_equal(
        questions.count_large_listings(
            listings_df, zip_range=(97201, 97210), city="Portland"
        ),
        [(2,)],
    )
    assert_rows_equal(
        questions.count_large_listings(
            listings_df, zip_range=(-1, -1), city="Portland"
        ),
        [(1,)],
    )
    with pytest.raises(ValueError):
        questions.count_large_listings(listings_df, zip_range=(0, 0), city="")


def test_join_repetitions_apply_only_to_join_queries(spark, awkward_dir, tmp_path):
    suite.run_suite(
        spark,
        {"as is": awkward_dir},
        str(tmp_path),
        repetitions=2,
        join_repetitions=1,
        with_layouts=False,
    )
    join_counts_df = (
        read_table(spark, str(tmp_path), "timing_samples")
        .groupBy("query")
        .count()
        .where("count != 2")
    )
    assert_rows_equal(join_counts_df, [("Query 6", 1), ("Query 7", 1)])
    with pytest.raises(ValueError, match="at least once"):
        suite.run_suite(
            spark, {"as is": awkward_dir}, str(tmp_path), join_repetitions=0
        )


def test_target_without_tables_is_skipped(spark, tmp_path):
    assert suite.run_suite(
        spark, {"bare": str(tmp_path / "bare")}, str(tmp_path / "output")
    ).isEmpty()


def test_each_target_queries_its_own_data(spark, tmp_path):
    targets = suite.load_targets(
        spark, {name: str(tmp_path / name) for name in ("GCP", "local")}, {}
    )
    assert_rows_equal(recipes.count_all(spark, targets[0].location), [(0,)])
    for size, target in enumerate(targets, 2):
        target.store("listings", spark.range(size))
    counts_df = suite.query_all_targets(
        targets, lambda df: df.groupBy().count(), "listings"
    )
    assert_rows_equal(counts_df, [("GCP", 2), ("local", 3)])


def test_bucketed_join_avoids_shuffle_despite_hot_key(
    spark, awkward_dir, as_if_large, tmp_path
):
    (target,) = suite.load_targets(
        spark, {"GCP": str(tmp_path)}, suite.read_suite_tables(spark, awkward_dir)
    )
    (latest_review_query,) = [
        query for query in suite.BENCHMARK_QUERIES if query.name == "Query 6"
    ]
    with target.arranged() as (listings, reviews):
        result_df = latest_review_query.ask_layouts(listings, reviews)
        assert len(reviews) == 2
        bucket_join_plan = (
            physical_plan(result_df).split("\n   :- ")[1].split("\n   +- ")[0]
        )
        assert (
            bucket_join_plan.count("Bucketed: true") >= 2
            and "Exchange hashpartitioning" not in bucket_join_plan
        )
        assert_rows_equal(
            result_df, questions.latest_review_per_listing(spark, awkward_dir).collect()
        )
