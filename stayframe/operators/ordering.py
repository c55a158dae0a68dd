"""Row numbers, running totals and lagged values for groups of any size.

A standard window sorts each group in a single task. Here rows are range-partitioned by group and
order into evenly sized slices, one per task, so a large group spans many slices. Window functions run
within each slice, and a one-row summary per slice carries their state across slice boundaries. Each
row is shuffled once.

Computing the boundaries and summaries takes extra passes over a few columns, so `materialize` the
input first unless it is a plain scan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    from_json,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from stayframe.operators import joins
from stayframe.session import shuffle_partitions
from stayframe.workspace import materialize, materialize_as_table

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1
_SAMPLES_PER_SLICE = 100
_TRAILING_BLOCK_SIZE = 4_096


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers. `order` may mix ascending and descending columns but must have no ties."""
    # Spark chooses range boundaries by sampling, so materialize to give both reads the same partitioning.
    sliced = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    # This window is unpartitioned, but processes only one row per slice.
    preceding_slices = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy("_slice")
        .count()
        .select("_slice", F.sum("count").over(preceding_slices).alias("_offset"))
    )
    row_number = zeroifnull("_offset") + col(name).bitwiseAND(_PARTITION_ROW_MASK) + 1
    return sliced.join(broadcast(offsets), "_slice").select(
        *df.columns, row_number.alias(name)
    )


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    number: str | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns computed from the preceding rows of each group.

    Rows are sorted by `order`, ascending with nulls first, and must have no ties within a group.
    `number` names a 1-based row number column. `totals` are running sums that include the current row.
    `previous` are the last non-null values from preceding rows; wrap a value in a struct to get it
    from the immediately preceding row even if it is null.
    """
    totals = {**({number: lit(1)} if number else {}), **(totals or {})}
    previous = previous or {}
    n_rows = 0 if joins.is_tiny(df) else df.count()
    n_slices = min(
        shuffle_partitions(df.sparkSession), math.ceil(n_rows / joins.ROWS_FOR_ONE_TASK)
    )
    if n_slices <= 1:
        return _apply_window_functions(df, keys, order, totals, previous)

    boundaries, boundary_group_hashes = _sample_slice_boundaries(
        df, keys, order, n_rows, n_slices
    )

    # Assign one slice per task; hash partitioning would give some tasks several slices and others none.
    sliced = _with_slice_id(df, [*keys, *order], boundaries).repartitionById(
        n_slices, "_slice"
    )
    windowed = _apply_window_functions(
        sliced, ["_slice", *keys], order, totals, previous
    )
    # Only groups that contain a boundary can span multiple slices.
    boundary_groups = _with_slice_id(
        df.where(_group_hash(*keys).isin(boundary_group_hashes)),
        [*keys, *order],
        boundaries,
    )
    carry_state = _compute_slice_carry_state(
        boundary_groups, keys, order, totals, previous
    )
    return joins.join_on(
        windowed, broadcast(carry_state), ["_slice", *keys], "left", match_nulls=True
    ).select(
        *df.columns,
        *((col(name) + zeroifnull(f"_carried.{name}")).alias(name) for name in totals),
        *(coalesce(name, f"_carried.{name}").alias(name) for name in previous),
    )


def _apply_window_functions(
    df: DataFrame,
    partition_keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "*",
        *(
            F.sum(zeroifnull(value)).over(cumulative_window).alias(name)
            for name, value in totals.items()
        ),
        *(
            last(value, ignorenulls=True).over(preceding_window).alias(name)
            for name, value in previous.items()
        ),
    )


def _group_hash(*keys: Column | str) -> Column:
    return xxhash64(lit(0), *keys)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n_rows: int, n_slices: int
) -> tuple[list[str], list[int]]:
    """Return the ascending lower bounds (as JSON) of all slices but the first, and the hashes of their groups."""
    sort_keys = df.select(*keys, *order)
    sample = sort_keys.sample(
        fraction=min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows), seed=0
    )
    sorted_sample = sample.agg(sort_array(collect_list(struct("*"))).alias("sample"))

    def get_boundary(number: Column) -> Column:
        return to_json(get("sample", (number / n_slices * size("sample")).cast("int")))

    def hash_boundary_group(boundary_json: Column) -> Column:
        return _group_hash(
            *(from_json(boundary_json, sort_keys.schema)[key] for key in keys)
        )

    boundaries = sorted_sample.select(
        transform(sequence(lit(1), lit(n_slices - 1)), get_boundary).alias("cuts")
    )
    return tuple(
        boundaries.select(
            "cuts", array_distinct(transform("cuts", hash_boundary_group))
        ).first()
    )


def _with_slice_id(
    df: DataFrame, sort_columns: Sequence[str], boundaries: list[str]
) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before each row, using a binary search in generated code.

    The boundaries are embedded in the plan as literals, so slices are identical across stages and task retries.
    """
    boundaries_type = ArrayType(df.select(*sort_columns).schema)
    sliced = df.withColumns({"_position": struct(*sort_columns), "_slice": lit(0)})
    for level in reversed(range(len(boundaries).bit_length())):
        step = 2**level
        midpoints = from_json(
            lit("[" + ",".join(boundaries[step - 1 :: 2 * step]) + "]"), boundaries_type
        )
        in_upper_half = when(get(midpoints, "_slice") <= col("_position"), 1).otherwise(
            0
        )
        sliced = sliced.withColumn("_slice", 2 * col("_slice") + in_upper_half)
    return sliced.drop("_position")


def _compute_slice_carry_state(
    boundary_groups: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute the state carried into each slice by groups that span slices. Returns at most two rows per boundary."""
    summaries = boundary_groups.groupBy("_slice", *keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            max_by(value, when(value.isNotNull(), struct(*order))).alias(name)
            for name, value in previous.items()
        ),
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in totals),
        *(
            last(name, ignorenulls=True).over(preceding_slices).alias(name)
            for name in previous
        ),
    )
    return summaries.select("_slice", *keys, state.alias("_carried"))


def rank_descending(df: DataFrame, value_column: str, name: str) -> DataFrame:
    """Add a 1-based descending rank by `value_column`, a non-null integer. Ties share a rank and leave gaps.

    Only the distinct values are sorted, never the rows themselves.
    """
    histogram = materialize_as_table(
        df.groupBy(value_column).agg(count("*").alias("_rows"))
    )
    with_sort_key = histogram.withColumn("_falling", bitwise_not(value_column))
    cumulative = with_running_columns(
        with_sort_key, [], ["_falling"], totals={"_reached": col("_rows")}
    )
    ranks = cumulative.select(
        value_column, (col("_reached") - col("_rows") + 1).alias(name)
    )
    if joins.fits_broadcast(histogram):
        return df.join(broadcast(ranks), value_column).select(*df.columns, name)
    return joins.salted_join(df, ranks, [value_column]).select(*df.columns, name)


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's non-null count `n` and exact `median`, without collecting the group in one task."""
    non_null = df.where(col(value_column).isNotNull())
    histogram = materialize_as_table(
        non_null.groupBy(*keys, value_column).agg(count("*").alias("_rows"))
    )
    cumulative = with_running_columns(
        histogram, keys, [value_column], totals={"_reached": col("_rows")}
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_rows").alias("n"))
    joined = joins.salted_join(
        cumulative,
        group_sizes,
        keys,
        match_nulls=True,
        hot_left=joins.detect_hot_keys(histogram, keys),
    )
    is_middle = col("n").between(
        2 * (col("_reached") - col("_rows")), 2 * col("_reached")
    )
    return (
        joined.where(is_middle)
        .groupBy(*keys, "n")
        .agg(avg(value_column).alias("median"))
    )


def with_trailing_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    n: int,
    name: str,
) -> DataFrame:
    """Add an array of the `value_column` values from up to `n` preceding rows in each group.

    Groups are split into blocks by row number, and each block also gets a copy of the `n` rows before it.
    """
    block_size = max(n, _TRAILING_BLOCK_SIZE)
    current_block = floor(col("_number") / block_size)
    next_block = floor((col("_number") + n) / block_size)
    blocks = with_running_columns(df, keys, order, number="_number").withColumn(
        "_block", explode(sequence(current_block, next_block))
    )
    trailing_window = (
        Window.partitionBy(*keys, "_block").orderBy("_number").rowsBetween(-n, -1)
    )
    trailing = blocks.withColumn(name, collect_list(value_column).over(trailing_window))
    return trailing.where(col("_block") == current_block).select(*df.columns, name)


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time: str, tie: str, name: str
) -> DataFrame:
    """Attach to each event, as a struct column `name`, the latest state for its key at or before its time.

    Both sides must have the columns `key`, `time` and `tie`, a tiebreaker that is unique on each side.
    Among states with equal time, the greatest `tie` is used. Null keys and times never match. The sides
    are unioned and sorted instead of joined, so the cost scales with their sum rather than their product.
    """
    valid_states = states.dropna(subset=[key, time]).select(
        key, time, tie, struct("*").alias("_state")
    )
    unioned = events.withColumn("_is_event", lit(True)).unionByName(
        valid_states.withColumn("_is_event", lit(False)), allowMissingColumns=True
    )
    matched = with_running_columns(
        unioned, [key], [time, "_is_event", tie], previous={name: col("_state")}
    )
    return matched.where("_is_event").select(*events.columns, name)
