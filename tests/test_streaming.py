"""Tests that streaming jobs produce correct results regardless of batch boundaries and crashes."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stayframe.schemas import REVIEW_FIELDS
from stayframe.sources.tables import read_table
from stayframe.storage.tables import StoredTable
from stayframe.streaming.imports import FolderImport, LinkQueue
from stayframe.streaming.listings import ListingHistory
from stayframe.streaming.monitors import LatencyWindows, PolicyShares
from stayframe.streaming.reviews import CurrentReviews, DailyReviews, LatestReviews
from stayframe.streaming.travellers import Leaderboard, Trips
from tests.helpers import assert_rows_equal

BASE_TIME = datetime(2019, 1, 1)


def date_at_offset(days):
    return BASE_TIME.date() + timedelta(days=days)


class ParquetInbox:
    """A Parquet streaming source directory that uses the schema of a given DataFrame."""

    def __init__(self, template_df, folder):
        self.spark = template_df.sparkSession
        self.schema = template_df.schema
        self.folder = folder

    def deliver(self, rows):
        df = (
            self.spark.createDataFrame(rows, self.schema).coalesce(1)
            if isinstance(rows, list)
            else rows
        )
        df.write.parquet(str(self.folder / "inbox"), mode="append")

    def run(self, job_type, *args, home="job"):
        """Start a new job instance from its checkpoint and process all available input."""
        job = job_type(self.spark, str(self.folder / home), *args)
        job.catch_up(
            self.spark.readStream.schema(self.schema).parquet(
                str(self.folder / "inbox")
            )
        )
        return job

    def step(self, rows, job_type, *args):
        self.deliver(rows)
        return self.run(job_type, *args)


@pytest.fixture
def feed(spark, empty_dir, tmp_path):
    return lambda table_name: ParquetInbox(
        read_table(spark, empty_dir, table_name), tmp_path
    )


@pytest.mark.parametrize(
    ("job_type", "table", "fatal_write"),
    [
        (CurrentReviews, "reviews", 1),
        (DailyReviews, "reviews", 1),
        (Leaderboard, "reviews", 1),
        (Trips, "reviews", 2),
        (PolicyShares, "listings", 1),
        (PolicyShares, "listings", 2),
        (ListingHistory, "listings", 2),
        (LatencyWindows, "timing_samples", 1),
        (LinkQueue, "catalogue_pages", 1),
    ],
)
def test_random_batches_with_crashes_match_single_run(
    spark, awkward_dir, feed, crash_before_publishing, job_type, table, fatal_write
):
    inbox = feed(table)
    for batch_df in read_table(spark, awkward_dir, table).randomSplit(
        [1.0, 1.0], seed=1
    ):
        inbox.deliver(batch_df)
        with crash_before_publishing(fatal_write):
            inbox.run(job_type)
        resumed_job = inbox.run(job_type)
    single_run_rows = inbox.run(job_type, home="at once").result().collect()
    assert single_run_rows
    assert_rows_equal(resumed_job.result(), single_run_rows)


def test_upsert_keeps_entire_latest_row_regardless_of_arrival_order(feed):
    inbox = feed("reviews")
    inbox.step(
        [{"row_id": 2, "id": 1, "comments": "edited"}, {"row_id": 3}], CurrentReviews
    )
    job = inbox.step(
        [{"row_id": 1, "id": 1, "comments": "first", "reviewer_name": "Ada"}],
        CurrentReviews,
    )
    assert_rows_equal(
        job.result().select("id", "comments", "reviewer_name", "n_seen"),
        [(1, "edited", None, 2)],
    )


def test_older_review_does_not_overwrite_newer_review(spark, feed):
    listings_df = spark.createDataFrame(
        [(1, 7, None, "Ada")],
        "row_id int, id bigint, last_scraped date, host_name string",
    )
    inbox = feed("reviews")
    inbox.step(
        [{"row_id": 1, "id": 1, "listing_id": 7, "date": date_at_offset(5)}],
        LatestReviews,
        listings_df,
    )
    late_rows = [
        {"row_id": 2, "id": 2, "listing_id": 7, "date": date_at_offset(4)},
        {"row_id": 3, "id": 3, "listing_id": 8},
    ]
    assert_rows_equal(
        inbox.step(late_rows, LatestReviews, listings_df).result(),
        [(7, "Ada", 1, date_at_offset(5), None)],
    )


def test_late_and_misdated_reviews_are_quarantined(feed):
    lags = [-1, 0, 30, 31]
    rows = [
        {
            "row_id": lag,
            "date": date_at_offset(0),
            "loaded_at": BASE_TIME + timedelta(days=lag, hours=23),
        }
        for lag in lags
    ]
    job = feed("reviews").step(
        [*rows, {"row_id": 99, "loaded_at": BASE_TIME}], DailyReviews
    )
    assert_rows_equal(job.result(), [(date_at_offset(0), 2, 1, 1), (None, 0, 0, 1)])
    assert_rows_equal(
        job.set_aside().select("row_id", "arrival"),
        [(-1, "misdated"), (31, "late"), (99, "misdated")],
    )


def test_duplicate_review_counts_once_but_can_update_reviewer_name(feed):
    inbox = feed("reviews")
    inbox.step(
        [
            {"id": 1, "reviewer_id": 5, "reviewer_name": "Bo"},
            {"id": 2, "reviewer_id": 4},
        ],
        Leaderboard,
        1,
    )
    second_batch = [
        {"id": 1, "reviewer_id": 5, "reviewer_name": "Ada"},
        {"id": 3, "reviewer_id": 5},
        {"reviewer_id": 4},
    ]
    assert_rows_equal(
        inbox.step(second_batch, Leaderboard, 1).result(), [(1, 5, "Ada", 2)]
    )


def test_late_review_merges_two_trips(feed):
    def make_reviews(*days):
        return [
            {
                "id": day,
                "reviewer_id": 1,
                "date": date_at_offset(day),
                "listing_id": day % 4,
            }
            for day in days
        ]

    inbox = feed("reviews")
    assert inbox.step(make_reviews(0, 28, 43), Trips).result().count() == 3
    expected_trips = [
        (1, date_at_offset(0), date_at_offset(28), 3, 2),
        (1, date_at_offset(43), date_at_offset(43), 1, 1),
    ]
    assert_rows_equal(inbox.step(make_reviews(14, 28), Trips).result(), expected_trips)


def test_city_change_retracts_listing_from_previous_city(feed):
    def make_scrape(row_id, day, city, policy):
        base_row = {"id": 1, "property_type": "House", "calendar_updated": "today"}
        return [
            {
                **base_row,
                "row_id": row_id,
                "last_scraped": date_at_offset(day),
                "city": city,
                "cancellation_policy": policy,
            }
        ]

    inbox = feed("listings")
    assert_rows_equal(
        inbox.step(make_scrape(1, 5, "Salem", "strict"), PolicyShares).result(),
        [("Salem", 1, 1, 100.0)],
    )
    assert_rows_equal(
        inbox.step(make_scrape(2, 9, None, "Strict"), PolicyShares).result(),
        [(None, 1, 0, 0.0)],
    )
    assert_rows_equal(
        inbox.step(make_scrape(3, 7, "Bend", "strict"), PolicyShares).result(),
        [(None, 1, 0, 0.0)],
    )


def test_late_scrapes_split_and_merge_versions_without_leaking_checkpoint_files(
    spark, feed
):
    def make_scrapes(*rows):
        return [
            {
                "row_id": row_id,
                "id": 1,
                "last_scraped": date_at_offset(day),
                "price": price,
            }
            for row_id, day, price in rows
        ]

    inbox = feed("listings")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    inbox.step(make_scrapes((1, 0, 80.0), (2, 9, 80.0)), ListingHistory)
    split_versions = [
        (1, date_at_offset(0), date_at_offset(5), 1, 80.0),
        (2, date_at_offset(5), date_at_offset(9), 1, 95.0),
        (3, date_at_offset(9), None, 1, 80.0),
    ]
    assert_rows_equal(
        inbox.step(make_scrapes((3, 5, 95.0)), ListingHistory).result(),
        [(1, *row, None) for row in split_versions],
    )
    assert_rows_equal(
        inbox.step(make_scrapes((4, 5, 80.0)), ListingHistory).result(),
        [(1, 1, date_at_offset(0), None, 3, 80.0, None)],
    )
    assert set(checkpoint_dir.rglob("part-*")) == files_before


def test_timings_are_deduplicated_and_assigned_to_four_sliding_windows(feed):
    timing = {
        "run_id": 1,
        "query": "q",
        "target": "t",
        "rep": 1,
        "started_at": BASE_TIME,
    }
    successful_timing = {
        **timing,
        "ended_at": BASE_TIME + timedelta(microseconds=1_500),
    }
    inbox = feed("timing_samples")
    inbox.step([successful_timing], LatencyWindows)
    windows_df = inbox.step(
        [successful_timing, {**timing, "rep": 2}], LatencyWindows
    ).result()
    assert_rows_equal(
        windows_df,
        [
            (BASE_TIME - timedelta(hours=hours), "q", "t", 1, 1, 1.5, 1.5)
            for hours in (0, 6, 12, 18)
        ],
    )


def test_link_queue_deduplicates_urls(feed):
    city_html = (
        '<h2>City</h2><tr class="archived"><a href="https://example.com/a.gz"></a></tr>'
    )
    page = {"html": f'<div class="contentContainer">{city_html}{city_html}'}
    next_day = BASE_TIME + timedelta(days=1)
    inbox = feed("catalogue_pages")
    inbox.step([{**page, "page_id": 2, "fetched_at": next_day}], LinkQueue)
    job = inbox.step([{**page, "page_id": 1, "fetched_at": BASE_TIME}], LinkQueue)
    assert_rows_equal(job.queue(), [("https://example.com/a.gz", "./csv_files/a.gz")])
    assert_rows_equal(
        job.result(), [("https://example.com/a.gz", BASE_TIME, next_day, 2)]
    )


def test_new_files_are_imported_exactly_once_despite_crashes(
    spark, tmp_path, crash_before_publishing
):
    inbox = tmp_path / "my [inbox]"
    table = StoredTable(spark, str(tmp_path / "table"))
    inbox.mkdir()

    def run_import():
        job = FolderImport(
            spark, str(tmp_path / "job"), str(inbox), REVIEW_FIELDS, table
        )
        job.catch_up(job.arrivals())

    (inbox / "a.csv").write_text("id,date\n1,2019-01-01\n")
    run_import()
    (inbox / "_b.csv").write_text("mood,id\ncalm,1\n")
    (inbox / "c.csv.part").write_text("id\n3\n")
    (inbox / "old 100% [é].csv").write_text("id\n4\n")
    os.utime(inbox / "old 100% [é].csv", (1, 1))
    (inbox / "day=1").mkdir()
    (inbox / "day=1" / "e.csv").write_text("id\n5\n")
    for fatal_write in (2, 3):
        with crash_before_publishing(fatal_write):
            run_import()
    run_import()
    imported_df = table.read().select("path", "id", "date", col("extra.mood"))
    expected = [
        ("a.csv", 1, date(2019, 1, 1), None),
        ("_b.csv", 1, None, "calm"),
        ("old 100% [é].csv", 4, None, None),
    ]
    assert_rows_equal(imported_df, expected)
