"""Reconcile two copies of a table by comparing row contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    least,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)


def reconcile(
    df_a: DataFrame, df_b: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key whose multiset of rows differs between the copies, with row counts `n_a` and `n_b`.

    `status` is 'only_a', 'only_b', 'repeats_differ' if only the duplicate counts differ, or otherwise
    'content_differs'. Comparison is null-safe, and null is distinct from ''. Rows are hashed to
    SHA-256 digests before the shuffle, so long text values are never shuffled.
    """
    digest = unhex(sha2(to_json(struct(*compare_cols)), 256)).alias("_digest")
    combined_df = df_a.select(key, digest, lit(True).alias("_in_a")).union(
        df_b.select(key, digest, lit(False))
    )
    digest_counts = combined_df.groupBy(key, "_digest").agg(
        count_if("_in_a").alias("_a"), count_if(~col("_in_a")).alias("_b")
    )
    key_summary = digest_counts.groupBy(key).agg(
        F.sum("_a").alias("n_a"),
        F.sum("_b").alias("n_b"),
        bool_or(col("_a") != col("_b")).alias("_differs"),
        bool_and(least("_a", "_b") > 0).alias("_all_shared"),
    )
    status = (
        when(col("n_b") == 0, "only_a")
        .when(col("n_a") == 0, "only_b")
        .when(col("_all_shared"), "repeats_differ")
        .otherwise("content_differs")
    )
    return key_summary.where("_differs").select(
        key, status.alias("status"), "n_a", "n_b"
    )
