"""Tests that skew-resistant operators match native Spark windows and joins, and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lag,
    last,
    lit,
    median,
    pmod,
    rank,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stayframe.operators import documents, groups, joins, ordering
from stayframe.operators.compare import reconcile
from tests.helpers import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, n):
    """Build a DataFrame where a third of the keys are 0 and a sixth are null. Values repeat, and most are null."""
    hash_bucket = pmod(xxhash64("id"), 60)
    key = when(hash_bucket < 20, 0).when(hash_bucket >= 30, hash_bucket)
    value = when(col("id") % 7 == 0, col("id") % 5)
    return spark.range(n).select("id", key.alias("key"), value.alias("value"))


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_global_row_number_matches_window(spark):
    df = make_skewed_df(spark, 900)
    order = [desc("key"), "value", desc("id")]
    expected = df.withColumn("n", row_number().over(Window.orderBy(*order)))
    assert_rows_equal(
        ordering.with_global_row_number(df, order, "n"), expected.collect()
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_carry_state_across_partitions(spark, keys):
    df = make_skewed_df(spark, 900)
    sparse_col = when(col("id") % 400 == 3, col("id"))
    window = Window.partitionBy(*keys).orderBy("id")
    expected = df.select(
        "*",
        row_number().over(window),
        zeroifnull(F.sum("value").over(window)),
        lag(struct("value")).over(window),
        last(sparse_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    previous = {"before": struct("value"), "rare": sparse_col}
    actual = ordering.with_running_columns(
        df, keys, ["id"], number="n", totals={"sum": col("value")}, previous=previous
    )
    assert_rows_equal(actual, expected.collect())


def test_running_columns_spread_single_group_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", col("id") - col("id"))
    numbered_df = ordering.with_running_columns(df, ["key"], ["id"], number="n")
    assert largest_partition_share(numbered_df.where("n = id + 1")) < 0.2
    assert numbered_df.where("n != id + 1").isEmpty()


@pytest.mark.parametrize("n_slices", [2, 5, 37])
@pytest.mark.parametrize(
    "key",
    [
        "timestamp_micros(key)",
        "CASE key % 5 WHEN 0 THEN double('NaN') WHEN 1 THEN -0.0D WHEN 2 THEN 0.0D WHEN 3 THEN double('inf') END",
        "CASE key % 4 WHEN 0 THEN '' WHEN 1 THEN 'a\"' WHEN 2 THEN '😀' WHEN 3 THEN 'Ａ' END",
    ],
    ids=["microseconds", "doubles", "text"],
)
def test_running_columns_support_any_partition_count_and_key_type(spark, n_slices, key):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_slices)
    df = make_skewed_df(session, 900).withColumn("key", expr(key))
    expected = df.select(
        "id", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_rows_equal(
        ordering.with_running_columns(df, ["key"], ["value", "id"], number="n").select(
            "id", "n"
        ),
        expected.collect(),
    )


def test_rank_and_median_match_builtins(spark):
    df = (
        make_skewed_df(spark, 900)
        .dropna(subset="value")
        .withColumn("value", col("value") - 2)
    )
    expected_ranks = df.withColumn("rank", rank().over(Window.orderBy(desc("value"))))
    assert_rows_equal(
        ordering.rank_descending(df, "value", "rank"), expected_ranks.collect()
    )
    expected_medians = df.groupBy("key").agg(count("*"), median("value"))
    assert_rows_equal(
        ordering.exact_median(df, ["key"], "value"), expected_medians.collect()
    )


def test_trailing_values_span_block_boundaries(spark):
    df = make_skewed_df(spark, 30_000)
    trailing_window = Window.partitionBy("key").orderBy("id").rowsBetween(-5, -1)
    expected = df.withColumn("before", collect_list("id").over(trailing_window))
    assert_rows_equal(
        ordering.with_trailing_values(df, ["key"], ["id"], "id", 5, "before"),
        expected.collect(),
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how, match_nulls):
    left = make_skewed_df(spark, 300)
    right = make_skewed_df(spark, 90).select("key", col("id").alias("other"))
    hot_right = joins.detect_hot_keys(right, ["key"]) if how == "inner" else None
    actual = joins.salted_join(
        left, right, ["key"], how, match_nulls=match_nulls, hot_right=hot_right
    )
    expected = left.join(
        right.toDF("twin", "other"),
        expr("key <=> twin" if match_nulls else "key = twin"),
        how,
    )
    assert_rows_equal(
        actual.select("id", "key", "other"),
        expected.select("id", "key", "other").collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left = make_skewed_df(spark, 20_000)
    right = spark.range(60).toDF("key")
    assert largest_partition_share(left.join(right, "key")) > 0.35
    assert largest_partition_share(joins.salted_join(left, right, ["key"])) < 0.25


def test_salt_is_deterministic_across_task_retries(spark):
    df = make_skewed_df(spark, 900)
    hot_keys = joins.detect_hot_keys(df, ["key"])

    def collect_salts(input_df):
        return (
            joins.add_salt(input_df, ["key"], hot_keys, "piece")
            .select("id", "piece")
            .collect()
        )

    reordered_df = df.repartition(3).withColumn("sum", lit(0.1 + 0.2 + 0.3))
    assert_rows_equal(
        collect_salts(reordered_df),
        collect_salts(df.withColumn("sum", lit(0.3 + 0.2 + 0.1))),
    )


def test_hot_keys_match_across_integer_widths(spark):
    left = make_skewed_df(spark, 300)
    right = spark.range(60).select(col("id").cast("int").alias("key"))
    assert_rows_equal(
        joins.salted_join(left, right, ["key"]), left.join(right, "key").collect()
    )


def test_only_keys_larger_than_half_a_partition_are_hot(spark):
    df = make_skewed_df(spark, 20_000)
    regular_df, hot_df = joins.split_by_hot_keys(
        df, ["key"], joins.detect_hot_keys(df, ["key"])
    )
    assert_rows_equal(hot_df.select("key").distinct(), [(0,), (None,)])
    assert regular_df.count() + hot_df.count() == 20_000


def test_fits_broadcast_enforces_row_and_text_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_TEXT_BYTES", 100)
    sizes = [(0, 1), (10, 5), (11, 1), (2, 26)]
    dfs = [
        spark.range(n_rows).withColumn("text", lit("é" * length))
        for n_rows, length in sizes
    ]
    assert list(map(joins.fits_broadcast, dfs)) == [True, True, False, False]


def test_left_join_rejects_salting_right_side(spark):
    df = make_skewed_df(spark, 1)
    with pytest.raises(ValueError):
        joins.salted_join(df, df, ["key"], "left", hot_right={(0,): 2})


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("page_size", [None, 7])
def test_unwound_nested_lookup_matches_flat_lookup(spark, match_nulls, page_size):
    left = make_skewed_df(spark, 40).drop("value")
    right = make_skewed_df(spark, 200)
    nested_df = documents.lookup_nested(
        left, right, "key", "all", match_nulls=match_nulls, page_size=page_size
    )
    flat_df = documents.lookup_flat(left, right, "key", "one", match_nulls=match_nulls)
    assert_rows_equal(
        documents.unwind(nested_df, "all", "one").select("id", "one"),
        flat_df.select("id", "one").collect(),
    )


def test_nested_lookup_spreads_hot_key_pages_across_partitions(spark):
    pages_df = documents.lookup_nested(
        spark.range(60).toDF("key"),
        make_skewed_df(spark, 20_000),
        "key",
        "all",
        page_size=10,
    )
    assert largest_partition_share(pages_df.where("size(all) > 0")) < 0.25


def test_projection_falls_back_on_extra_fields(spark):
    df = spark.createDataFrame(
        [(1, {"permit no.": "7"})], "id int, extra map<string,string>"
    )
    assert_rows_equal(
        documents.project(df, ["id", "permit no.", "absent"]), [(1, "7", None)]
    )


def test_trimmed_mean_drops_exactly_one_min_and_one_max(spark):
    series_df = spark.createDataFrame(
        [([5],), ([1, 3],), ([1, 2, 9],), ([1, 1, 4, 9, 9],)], "all array<int>"
    )
    means_df = (
        series_df.withColumn("ms", explode("all"))
        .groupBy(size("all"))
        .agg(groups.trimmed_mean(col("ms")))
    )
    assert_rows_equal(means_df, [(1, 5.0), (2, 2.0), (3, 2.0), (5, 14 / 3)])


def test_reconcile_classifies_each_difference_type(spark):
    rows_a = [
        (1, "same"),
        (2, "lost"),
        (4, "twice"),
        (4, "twice"),
        (5, None),
        (None, "x"),
    ]
    rows_b = [(1, "same"), (3, "new"), (4, "twice"), (5, ""), (None, "x"), (None, "y")]
    dfs = [
        spark.createDataFrame(rows, "id int, text string") for rows in (rows_a, rows_b)
    ]
    expected = [
        (2, "only_a", 1, 0),
        (3, "only_b", 0, 1),
        (4, "repeats_differ", 2, 1),
        (5, "content_differs", 1, 1),
        (None, "content_differs", 1, 2),
    ]
    assert_rows_equal(reconcile(*dfs, "id", ["text"]), expected)
