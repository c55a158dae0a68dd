"""Per-group row selection and aggregation. Rows are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    max_by,
    row_number,
    struct,
    when,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` values per key, compared lexicographically with nulls lowest."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def top_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with a 1-based `rank` as the first column."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per key by `order`, with a 1-based `rank` column.

    Spark also applies the limit map-side, so even a very large group shuffles only `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def most_frequent(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the most frequent non-null `key` and its row count (`n_rows`), breaking ties by lowest key."""
    key_counts = (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"), *aggregates)
    )
    return key_counts.orderBy(desc("n_rows"), key).limit(1)


def rows_of_most_frequent(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with the most frequent non-null `key`."""
    return df.join(
        broadcast(most_frequent(df, key).select(key)), key, "left_semi"
    ).select(*df.columns)


def trimmed_mean(value: Column) -> Column:
    """Aggregate to the mean, excluding one minimum and one maximum if there are more than two values."""
    count = F.count(value)
    return when(
        count > 2, (F.sum(value) - F.min(value) - F.max(value)) / (count - 2)
    ).otherwise(avg(value))
