"""Statistics over query timing samples from several platforms.

Durations are summed as integer microseconds, so means don't depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expr,
    floor,
    lit,
    rank,
    to_date,
    trunc,
    try_divide,
    when,
)

from stayframe.functions.numbers import array_median, elapsed_micros
from stayframe.operators.bootstrap import bootstrap_mean
from stayframe.operators.groups import trimmed_mean
from stayframe.operators.ordering import exact_median, with_trailing_values
from stayframe.plans.estimates import approx_quantiles
from stayframe.registry import query
from stayframe.sources.tables import read_table
from stayframe.storage.exports import export_csv
from stayframe.storage.folders import resolve_current_location
from stayframe.workspace import materialize, scratch_folder

PLATFORMS = ("GCP", "AWS", "Azure")
# These join queries use a trimmed mean of whole milliseconds, excluding the fastest and slowest samples.
TRIMMED_QUERIES = ("Query 6", "Query 6 Index")
INDEXED_SUFFIX = " Index"

# Deduplication key: rows that match on these columns are duplicates of one repetition.
REPETITION_KEYS = ["run_id", "query", "target", "rep"]
SERIES_KEYS = ["query", "target"]


def read_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all timing samples, including duplicates and failures."""
    return read_table(spark, data_dir, "timing_samples")


def duration_micros() -> Column:
    """Return a repetition's duration in microseconds, or null if it failed or its end precedes its start."""
    return when(
        col("ended_at") >= col("started_at"), elapsed_micros("started_at", "ended_at")
    )


def get_successful_samples(timings: DataFrame) -> DataFrame:
    """Return the deduplicated successful repetitions, with their duration as `micros` and `ms`.

    Each run, query and target has only a few dozen repetitions. Repartitioning by those keys
    lets the deduplication and downstream aggregations share a single shuffle.
    """
    successful = timings.withColumn("micros", duration_micros()).where(
        col("micros").isNotNull()
    )
    repartitioned = successful.repartition("run_id", *SERIES_KEYS)
    return repartitioned.dropDuplicates(REPETITION_KEYS).withColumn(
        "ms", col("micros") / 1000
    )


def _mean_ms() -> Column:
    return F.sum("micros") / count("*") / 1000


def _mean_result_count() -> Column:
    integer_mean = expr(
        "sum(cast(result_count AS decimal(20, 0))) div nullif(count(result_count), 0)"
    )
    return integer_mean.alias("mean_result_count")


def compute_run_means(timings: DataFrame) -> DataFrame:
    """Compute the untrimmed `mean_ms`, integer `mean_result_count` and earliest start per run, query and target."""
    per_run = get_successful_samples(timings).groupBy("run_id", *SERIES_KEYS)
    return per_run.agg(
        _mean_ms().alias("mean_ms"),
        _mean_result_count(),
        F.min("started_at").alias("started_at"),
    )


def summarise_runs(
    timings: DataFrame, trimmed: Sequence[str] = TRIMMED_QUERIES
) -> DataFrame:
    """Build the result file's rows: mean duration and mean result count per run, query and platform."""
    milliseconds = when(
        col("query").isin(*trimmed), trimmed_mean(floor("ms"))
    ).otherwise(_mean_ms())
    per_run = get_successful_samples(timings).groupBy(
        "run_id", "query", col("target").alias("cloud_platform")
    )
    n_samples = count("*").alias("n_samples")
    return per_run.agg(
        n_samples, milliseconds.alias("benchmark_milliseconds"), _mean_result_count()
    )


def read_result_file(spark: SparkSession, path: str) -> DataFrame:
    """Read `query`, `benchmark_milliseconds` and `cloud_platform` from a CSV file, folder or export, ignoring any BOM."""
    df = spark.read.csv(
        resolve_current_location(spark, path), header=True, multiLine=True, escape='"'
    )
    df = df.toDF(*(name.lstrip("\ufeff") for name in df.columns)).fillna(
        "", ["query", "cloud_platform"]
    )
    return df.select(
        "query", col("benchmark_milliseconds").try_cast("double"), "cloud_platform"
    )


def compare_platforms(
    results: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Pivot benchmark results to mean seconds per query, with one column per platform."""
    seconds = col("benchmark_milliseconds") / 1000
    means = {
        name.lower(): avg(when(col("cloud_platform") == name, seconds))
        for name in platforms
    }
    return results.groupBy("query").agg(
        *(mean.alias(f"{name}_seconds") for name, mean in means.items())
    )


def rank_platforms(timings: DataFrame) -> DataFrame:
    """Rank the targets for each query by exact median duration, with each one's ratio to the fastest."""
    medians = exact_median(get_successful_samples(timings), SERIES_KEYS, "micros")
    query_window = Window.partitionBy("query").orderBy("median")
    return medians.select(
        *SERIES_KEYS,
        col("n").alias("n_samples"),
        (col("median") / 1000).alias("median_ms"),
        rank().over(query_window).alias("rank"),
        try_divide("median", F.min("median").over(query_window)).alias("times_fastest"),
    )


def compute_index_speedups(timings: DataFrame) -> DataFrame:
    """Compare each query's mean duration with and without an index, over the runs that measured both."""
    means = materialize(
        compute_run_means(timings).select("run_id", "target", "query", "mean_ms")
    )
    baseline = means.withColumnRenamed("mean_ms", "plain").withColumn(
        "twin", concat("query", lit(INDEXED_SUFFIX))
    )
    pairs = baseline.join(
        means.toDF("run_id", "target", "twin", "indexed"), ["run_id", "target", "twin"]
    )
    summary = pairs.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_runs"),
        avg("plain").alias("plain_ms"),
        avg("indexed").alias("indexed_ms"),
    )
    return summary.withColumn("speedup", try_divide("plain_ms", "indexed_ms"))


def compute_slowdowns(timings: DataFrame, lookback_runs: int = 5) -> DataFrame:
    """Compare each run's mean duration with the rolling median of the preceding `lookback_runs` runs."""
    means = materialize(compute_run_means(timings).drop("mean_result_count"))
    runs = with_trailing_values(
        means, SERIES_KEYS, ["started_at", "run_id"], "mean_ms", lookback_runs, "before"
    )
    with_baseline = runs.select(
        "run_id",
        *SERIES_KEYS,
        "mean_ms",
        array_median(col("before")).alias("baseline_ms"),
    )
    return with_baseline.withColumn("slowdown", try_divide("mean_ms", "baseline_ms"))


def bootstrap_confidence_intervals(timings: DataFrame) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the mean of the run means, per query and target."""
    means = materialize(
        compute_run_means(timings).select("run_id", *SERIES_KEYS, "mean_ms")
    )
    intervals = bootstrap_mean(means, SERIES_KEYS, "run_id", "mean_ms")
    return intervals.toDF(*SERIES_KEYS, "n_runs", "mean_ms", "low_ms", "high_ms")


def monthly_latency(timings: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per query, target and month."""
    month = trunc(to_date("started_at"), "month").alias("month")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return approx_quantiles(
        get_successful_samples(timings),
        [*SERIES_KEYS, month],
        "ms",
        quantiles,
        count="n_samples",
    )


@query
def benchmark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean duration per run, query and platform (trimmed for Query 6), and export the result file."""
    summary = materialize(summarise_runs(read_timings(spark, data_dir)))
    export_csv(summary, scratch_folder(spark, "results"))
    return summary


@query
def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean seconds per query and platform from a result file, for the grouped bar chart."""
    results = summarise_runs(read_timings(spark, data_dir), trimmed=())
    return compare_platforms(
        read_result_file(spark, export_csv(results, scratch_folder(spark, "results")))
    )


@query
def platform_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the platforms by median duration for each query, with their ratio to the fastest."""
    return rank_platforms(read_timings(spark, data_dir))


@query
def index_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speedup from indexing for each query and platform."""
    return compute_index_speedups(read_timings(spark, data_dir))


@query
def timing_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slowdown of each query run relative to the median of the previous five runs."""
    return compute_slowdowns(read_timings(spark, data_dir))


@query
def timing_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chart's error bars: 95% bootstrap intervals for mean duration per query and platform."""
    return bootstrap_confidence_intervals(read_timings(spark, data_dir))


@query
def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency for each query, platform and month."""
    return monthly_latency(read_timings(spark, data_dir))
