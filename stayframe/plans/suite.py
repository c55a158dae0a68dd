"""The benchmark suite: load each target, run the standard queries, and write reports and timings."""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cache, partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stayframe.functions.text import format_line
from stayframe.operators.documents import union_by_name, union_tagged
from stayframe.plans import questions
from stayframe.plans.timings import INDEXED_SUFFIX, PLATFORMS, summarise_runs
from stayframe.registry import query
from stayframe.session import run_in_parallel, create_local_df
from stayframe.sources.tables import has_table, read_table, stored_table
from stayframe.storage.exports import ReportStore, export_csv
from stayframe.storage.layouts import LayoutManager
from stayframe.storage.warehouse import Warehouse
from stayframe.workspace import materialize, scratch_folder

JOIN_KEYS = {"listings": "id", "reviews": "listing_id"}

_log = logging.getLogger(__name__)
_SAMPLE_SCHEMA = "query string, target string, rep int, started_at timestamp_ntz, ended_at timestamp_ntz, answer double"


class EmptyTargetError(RuntimeError):
    """Raised when a target's listings table is empty, which indicates a failed load."""


@dataclass(frozen=True)
class BenchmarkQuery:
    """A query with its input tables, a SQL aggregate that summarises its result, and a report line template.

    `aside` is an optional supplementary query. Its rows are appended to the report, but it isn't timed.
    """

    name: str
    tables: Sequence[str]
    ask: Callable[..., DataFrame]
    answer: str
    template: str
    order: Sequence[str] = ()
    aside: BenchmarkQuery | None = None
    is_per_listing: bool = False

    def ask_layouts(
        self, listings: Sequence[DataFrame], reviews: Sequence[DataFrame]
    ) -> DataFrame:
        """Run the query on the parts of two bucketed join layouts.

        Unioning a layout's parts loses the bucketing. No listing spans two parts, though, so a
        query with `is_per_listing` set runs on each pair of parts separately.
        """
        if self.is_per_listing:
            return union_by_name(
                self.ask(*parts) for parts in product(listings, reviews)
            )
        return self.ask(union_by_name(listings), union_by_name(reviews))

    def lines(self, df: DataFrame) -> DataFrame:
        """Render the template for each row in order, substituting the {column} placeholders."""
        placeholder = re.compile(r"\{(\w+)\}")
        line = format_line(
            placeholder.sub("%s", self.template.replace("%", "%%")),
            *placeholder.findall(self.template),
        )
        return (df.orderBy(*self.order) if self.order else df).select(line)


_LISTINGS = ("listings",)
_BOTH = ("listings", "reviews")
BENCHMARK_QUERIES = (
    BenchmarkQuery(
        "Total",
        _LISTINGS,
        lambda df: df.groupBy().count(),
        "max(count)",
        "{count} listings are stored.",
    ),
    BenchmarkQuery(
        "Query 1",
        _LISTINGS,
        lambda df: questions.count_large_listings(df, city=questions.CITY),
        "max(n_listings)",
        f"{questions.CITY} has {{n_listings}} listings with more than 2 bedrooms.",
        aside=BenchmarkQuery(
            "Query 1 by zip code",
            _LISTINGS,
            lambda df: questions.count_large_listings(
                df, zip_range=questions.CITY_ZIP_RANGE
            ),
            "max(n_listings)",
            "Zip codes %d to %d have {n_listings} listings with more than 2 bedrooms."
            % questions.CITY_ZIP_RANGE,
        ),
    ),
    BenchmarkQuery(
        "Query 2",
        _LISTINGS,
        questions.most_reviewed,
        "max(number_of_reviews)",
        "{rank}. Listing #{id} ({property_type} in {city}, {state}) has {number_of_reviews} reviews.",
        order=["rank"],
    ),
    BenchmarkQuery(
        "Query 3",
        _LISTINGS,
        questions.strict_share,
        "max(pct_strict)",
        "{n_strict} of {n_recent} recently updated houses are strict about cancellations: {pct_strict}%",
    ),
    BenchmarkQuery(
        "Query 4",
        _LISTINGS,
        questions.mean_response_rate,
        "max(avg_response_rate)",
        "Hosts of premium listings answer {avg_response_rate}% of enquiries.",
    ),
    BenchmarkQuery(
        "Query 6",
        _BOTH,
        questions.latest_reviews,
        "count(*)",
        "Listing #{id} of {host_name}, by {reviewer_name} on {review_date}: {comments}",
        order=["id"],
        is_per_listing=True,
    ),
    BenchmarkQuery(
        "Query 7",
        _BOTH,
        questions.top_traveller_stays,
        "count(*)",
        "{seq}. {traveller} on {date} in {location}",
        order=["seq"],
    ),
)


class Target:
    """A benchmark target: a data folder on one platform's storage, populated by the suite or by any import."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location
        self._stored = cache(partial(stored_table, spark, location))

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return has_table(self.spark, self.location, table)

    def open(self, table: str) -> DataFrame:
        """Read the table."""
        return read_table(self.spark, self.location, table)

    def store(self, table: str, df: DataFrame) -> None:
        """Write the table, overwriting any existing data."""
        self._stored(table).replace(df)

    def check(self) -> None:
        """Raise `EmptyTargetError` if the listings table exists but is empty."""
        if self.has("listings") and self.open("listings").isEmpty():
            raise EmptyTargetError(f"The target {self.name} has no listings.")

    @contextmanager
    def arranged(self) -> Iterator[list[list[DataFrame]]]:
        """Create bucketed join layouts for both tables, yield their parts, and drop them on exit."""
        warehouse = Warehouse(
            self.spark, f"layouts_{uuid.uuid4().hex}", f"{self.location}/layouts"
        )
        layout_managers = {
            table: LayoutManager(warehouse, table) for table in JOIN_KEYS
        }
        try:
            for table, key in JOIN_KEYS.items():
                layout_managers[table].create_for_join(key, self.open(table))
            yield [
                layout_managers[table].read_for_join(key)
                for table, key in JOIN_KEYS.items()
            ]
        finally:
            for manager in layout_managers.values():
                manager.drop_all()

    def drop_tables(self) -> None:
        """Drop both tables."""
        for table in JOIN_KEYS:
            self._stored(table).drop()


class _BenchmarkTrial(NamedTuple):
    """The result of one query on one target, with the start and end time of each repetition."""

    target: Target
    name: str
    question: BenchmarkQuery
    rows: DataFrame
    spans: list[tuple[datetime, datetime]]


def read_suite_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read whichever of the listings and reviews tables exist in a data folder. At least one is required."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in JOIN_KEYS
        if has_table(spark, data_dir, name)
    }
    if not tables:
        raise FileNotFoundError(f"{data_dir} has neither listings nor reviews")
    return tables


def load_targets(
    spark: SparkSession, locations: Mapping[str, str], tables: Mapping[str, DataFrame]
) -> list[Target]:
    """Create a target for each name and data folder, write the tables to each, and return the targets."""
    targets = [Target(spark, name, location) for name, location in locations.items()]
    run_in_parallel(
        spark,
        Target.store,
        [(target, *table) for target, table in product(targets, tables.items())],
    )
    return targets


def query_all_targets(
    targets: Sequence[Target], query_fn: Callable[..., DataFrame], *tables: str
) -> DataFrame:
    """Run a query on each target's tables and union the results, with a leading `target` name column."""
    return union_tagged(
        {target.name: query_fn(*map(target.open, tables)) for target in targets},
        "target",
    )


def run_suite(
    spark: SparkSession,
    locations: Mapping[str, str],
    output: str,
    tables: Mapping[str, DataFrame] | None = None,
    *,
    repetitions: int = 1,
    join_repetitions: int | None = None,
    with_layouts: bool = True,
    drop_tables: bool = False,
) -> DataFrame:
    """Run the benchmark queries on every target, and return each one's `answer` and `benchmark_milliseconds`.

    `locations` maps target names to their data folders. If given, `tables` are first written to each target;
    otherwise the existing data is queried. Queries with a missing input table are skipped.
    `join_repetitions` overrides `repetitions` for the slower join queries, and `with_layouts` also times them
    on bucketed copies, which are dropped afterwards. `reports/` and the CSV `results/` are overwritten
    under `output`, and every repetition is appended to the `timing_samples` table there.
    """
    repetition_counts = {
        _LISTINGS: repetitions,
        _BOTH: repetitions if join_repetitions is None else join_repetitions,
    }
    if min(repetition_counts.values()) < 1:
        raise ValueError("A question has to be asked at least once.")

    targets = load_targets(spark, locations, tables or {})
    for target in targets:
        target.check()

    # Run sequentially so that contention between queries doesn't distort the timings.
    trials = [
        trial
        for target in targets
        for trial in _run_trials(target, repetition_counts, with_layouts)
    ]
    answers = run_in_parallel(
        spark,
        _write_report,
        [(trial, ReportStore(spark, f"{output}/reports")) for trial in trials],
    )
    samples = [
        (trial.name, trial.target.name, rep, *span, answer)
        for trial, answer in zip(trials, answers)
        for rep, span in enumerate(trial.spans, 1)
    ]
    summary = _record(
        create_local_df(spark, samples, _SAMPLE_SCHEMA).coalesce(1), output
    )
    if drop_tables:
        for target in targets:
            target.drop_tables()
    return summary


def _run_trials(
    target: Target, repetition_counts: Mapping[Sequence[str], int], with_layouts: bool
) -> list[_BenchmarkTrial]:
    def time_query(
        benchmark: BenchmarkQuery,
        query_fn: Callable[..., DataFrame],
        tables: Sequence,
        suffix: str = "",
    ) -> _BenchmarkTrial:
        spans = []
        for _ in range(repetition_counts[benchmark.tables]):
            started_at = datetime.now(timezone.utc).replace(tzinfo=None)
            timer_start = time.perf_counter()
            result = materialize(query_fn(*tables))
            spans.append(
                (
                    started_at,
                    started_at + timedelta(seconds=time.perf_counter() - timer_start),
                )
            )
        return _BenchmarkTrial(
            target, benchmark.name + suffix, benchmark, result, spans
        )

    trials = []
    available_tables = {
        table: target.open(table) for table in JOIN_KEYS if target.has(table)
    }
    for benchmark in BENCHMARK_QUERIES:
        if available_tables.keys() >= set(benchmark.tables):
            trials.append(
                time_query(
                    benchmark,
                    benchmark.ask,
                    [available_tables[table] for table in benchmark.tables],
                )
            )
        else:
            _log.warning(
                "Skipping %s on %s: a table is absent.", benchmark.name, target.name
            )
    if with_layouts and available_tables.keys() == JOIN_KEYS.keys():
        with target.arranged() as layouts:
            join_benchmarks = [
                benchmark
                for benchmark in BENCHMARK_QUERIES
                if benchmark.tables == _BOTH
            ]
            trials += [
                time_query(benchmark, benchmark.ask_layouts, layouts, INDEXED_SUFFIX)
                for benchmark in join_benchmarks
            ]
    return trials


def _write_report(trial: _BenchmarkTrial, reports: ReportStore) -> float | None:
    """Write the trial's result rows as a report, and return the value of its `answer` aggregate."""
    benchmark = trial.question
    lines = trial.question.lines(trial.rows)
    if extra_query := benchmark.aside:
        lines = lines.union(
            extra_query.lines(
                extra_query.ask(*map(trial.target.open, extra_query.tables))
            )
        )
    reports.write(trial.target.name, trial.name, lines)
    return trial.rows.agg(expr(benchmark.answer).cast("double")).first()[0]


def _record(samples: DataFrame, output: str) -> DataFrame:
    """Append the run's timing samples, export its result file, and return a summary per target and query."""
    history = stored_table(samples.sparkSession, output, "timing_samples")
    run_id = lit(len(history.folder.published()) + 1).cast("bigint")
    timings = samples.select(
        run_id.alias("run_id"),
        "*",
        col("answer").try_cast("bigint").alias("result_count"),
    )
    history.append(timings.drop("answer"))
    results = materialize(summarise_runs(timings))
    export_csv(
        results.select("query", "benchmark_milliseconds", "cloud_platform"),
        f"{output}/results",
    )
    durations = results.select(
        col("cloud_platform").alias("target"), "query", "benchmark_milliseconds"
    )
    return (
        samples.where("rep = 1")
        .select("target", "query", "answer")
        .join(durations, ["target", "query"])
    )


@query
def run_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both tables to three targets and benchmark the standard queries, rerunning joins on bucketed layouts."""
    folder = scratch_folder(spark, "suite")
    locations = {name: f"{folder}/{name}" for name in PLATFORMS}
    return run_suite(
        spark, locations, f"{folder}/output", read_suite_tables(spark, data_dir)
    )
