"""Salted equi-joins for skewed keys, and size-checked broadcast joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case when one side has just been aggregated by the join key. Most joins here have that shape.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from stayframe.session import shuffle_partitions

# Maps the hash of each hot key to its number of salt buckets.
HotKeySaltCounts = dict[int, int]

# Up to this many rows, a single task is faster than parallelizing the work.
ROWS_FOR_ONE_TASK = 25_000
BROADCAST_ROWS = 2_000_000
BROADCAST_TEXT_BYTES = 128 << 20
TINY_BYTES = 1 << 20

_SAMPLES_PER_HOT_KEY = 250
# Salt buckets are hash-partitioned, so load balances only if each is much smaller than an average partition.
_SALTS_PER_HOT_KEY = 4
# These types are unhashable, or may be non-deterministic when a retried task recomputes a sum or collection.
_UNSTABLE_HASH_TYPE_PATTERN = re.compile(r"\b(map|variant|array|float|double)\b")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is reliable for file scans but ignores row-multiplying operators."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _multiplies_rows(df: DataFrame) -> bool:
    generate_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    ).GENERATE()
    return df._jdf.queryExecution().optimizedPlan().containsPattern(generate_pattern)


def _looks_broadcastable(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether file sizes show that `df` is too small to justify a count or sampling job."""
    return estimate_size_bytes(df) < TINY_BYTES and not _multiplies_rows(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, flat DataFrame can be broadcast. Measures row count and text size unless it is tiny."""
    if is_tiny(df):
        return True
    text_columns = [
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    ]
    n_rows, *text_bytes = df.agg(
        F.count("*"), *(zeroifnull(F.sum(octet_length(name))) for name in text_columns)
    ).first()
    return n_rows <= BROADCAST_ROWS and sum(text_bytes) <= BROADCAST_TEXT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough, to avoid shuffling the other side of the join."""
    return broadcast(df) if fits_broadcast(df) else df


def prefilter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter `df` at the scan to the keys in `wanted`, if those keys can be broadcast.

    Otherwise `df` is returned unchanged, so a downstream join must still enforce the filter.
    """
    return (
        df.join(broadcast(wanted), wanted.columns, "left_semi")
        if fits_broadcast(wanted)
        else df
    )


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], row_threshold: int | None = None
) -> HotKeySaltCounts:
    """Estimate from a sample which keys exceed both `row_threshold` rows and half the average partition size.

    This limits the result to fewer than two hot keys per shuffle partition, regardless of table size.
    Hot keys affect only how work is partitioned, never query results.
    """
    if row_threshold is None and is_tiny(df.select(*keys)):
        return {}
    row_threshold = row_threshold or ROWS_FOR_ONE_TASK
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / row_threshold)
    max_hot_keys = 2 * shuffle_partitions(df.sparkSession)

    sample = df.select(xxhash64(*keys).alias("key")).sample(fraction=fraction, seed=0)
    frequent_keys = (
        sample.rollup("key").count().where(col("count") > row_threshold * fraction)
    )
    counts = dict(frequent_keys.orderBy(desc("count")).take(max_hot_keys + 1))
    sample_threshold = max(row_threshold * fraction, counts.pop(None, 0) / max_hot_keys)
    return {
        key: _SALTS_PER_HOT_KEY * 2 ** math.ceil(math.log2(count / sample_threshold))
        for key, count in counts.items()
        if count > sample_threshold
    }


def _salt_count(keys: Sequence[str], hot: HotKeySaltCounts) -> Column:
    """Return the number of salt buckets for a row's key (1 unless it is hot), using one lookup per power of two."""
    n_salts = lit(1)
    for count in sorted(set(hot.values())):
        hashes = [key for key in hot if hot[key] == count]
        n_salts = when(xxhash64(*keys).isin(hashes), count).otherwise(n_salts)
    return n_salts


def add_salt(
    df: DataFrame, keys: Sequence[str], hot: HotKeySaltCounts, name: str
) -> DataFrame:
    """Add a salt column derived from each row's content, so that it is deterministic across task retries."""
    hashable_columns = [
        column
        for column, data_type in df.drop(*keys).dtypes
        if not _UNSTABLE_HASH_TYPE_PATTERN.search(data_type)
    ]
    return df.withColumn(
        name,
        pmod(xxhash64(*keys, *hashable_columns), _salt_count(keys, hot)).cast("int"),
    )


def replicate_per_salt(
    df: DataFrame, keys: Sequence[str], hot: HotKeySaltCounts, name: str
) -> DataFrame:
    """Replicate each row once per salt value of its key. Key types must match those of the salted side."""
    return df.withColumn(name, explode(sequence(lit(0), _salt_count(keys, hot) - 1)))


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot: HotKeySaltCounts
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (rows with non-hot keys, rows with hot keys)."""
    is_hot = xxhash64(*keys).isin(list(hot))
    return df.where(~is_hot), df.where(is_hot)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool,
) -> DataFrame:
    """Inner, left or anti join on shared key columns, keeping one copy of each. Null-safe if `match_nulls` is set."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    hot_left: HotKeySaltCounts | None = None,
    hot_right: HotKeySaltCounts | None = None,
) -> DataFrame:
    """Inner or left join that salts hot keys to spread their rows across tasks.

    Rows with a hot key are salted by a hash of their content, and only the matching rows on the
    other side are replicated per salt. `left` is sampled for hot keys unless `hot_left` is given;
    pass `hot_right` for an inner join whose right side also has duplicate keys.
    """
    if how not in ("inner", "left") or (how == "left" and hot_right):
        raise ValueError(
            "A balanced join is 'inner', or 'left' with hot keys on the left only."
        )
    # A broadcast join doesn't shuffle by key, so salting would only inflate the broadcast side.
    if _looks_broadcastable(right) and not _multiplies_rows(right):
        return join_on(left, broadcast(right), keys, how, match_nulls=match_nulls)
    if how == "inner" and _looks_broadcastable(left) and not _multiplies_rows(left):
        return join_on(broadcast(left), right, keys, how, match_nulls=match_nulls)
    # The planner estimates an exploded side from its input rows, and would broadcast it regardless of its real size.
    is_underestimated = any(
        _looks_broadcastable(side) and _multiplies_rows(side) for side in (left, right)
    )
    if hot_left is None:
        hot_left = detect_hot_keys(left, keys)
    if hot_left or hot_right:
        left, right = _cast_keys_to_common_types(left, right, keys)

    salt_columns = []
    if hot_left:
        salt_columns.append("_left_piece")
        left, right = add_salt(
            left, keys, hot_left, salt_columns[-1]
        ), replicate_per_salt(right, keys, hot_left, salt_columns[-1])
    if hot_right:
        salt_columns.append("_right_piece")
        left, right = replicate_per_salt(
            left, keys, hot_right, salt_columns[-1]
        ), add_salt(right, keys, hot_right, salt_columns[-1])
    right = right.hint("merge") if is_underestimated else right
    return join_on(
        left, right, [*keys, *salt_columns], how, match_nulls=match_nulls
    ).drop(*salt_columns)


def _cast_keys_to_common_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast the join keys to common types so that equal keys hash equally (int and bigint hash differently)."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)
