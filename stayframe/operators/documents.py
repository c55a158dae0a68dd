"""Document-style operators: project, lookup, nest, unwind, update and union."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from stayframe.operators.joins import (
    salted_join,
    detect_hot_keys,
    join_on,
    split_by_hot_keys,
)
from stayframe.operators.ordering import with_running_columns


def project(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the given fields. A field that isn't a column is read from the `extra` map, or is null."""

    def resolve_field(name: str) -> Column:
        if name in df.columns:
            return df["`" + name.replace("`", "``") + "`"]
        return (
            try_element_at("extra", lit(name))
            if "extra" in df.columns
            else lit(None).cast("string")
        )

    return df.select(*(resolve_field(name).alias(name) for name in fields))


def with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that the optimizer won't inline into downstream filters and expressions."""
    return df.withColumn(name, explode(array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a `tag_col` column with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows where `condition` is true. Rows where it is null are unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def unwind(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an array into one row per element, with a 1-based `position`. Null and empty arrays yield no rows."""
    exploded_df = df.select(
        "*", posexplode(array_col).alias("position", output_col)
    ).drop(array_col)
    return exploded_df.withColumn("position", col("position") + 1)


def nest(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Group by key, collecting the remaining columns into a sorted array of structs.

    A hot key's rows are range-partitioned, then sorted and collected in parallel, so only the partial
    arrays are merged. The final array must still fit in one Spark row (2 GB); `nest_in_pages` has no
    such limit.
    """
    sorted_structs = sort_array(collect_list(struct(*df.drop(key).columns))).alias(
        output_col
    )
    hot_keys = detect_hot_keys(df, [key])
    if not hot_keys:
        return df.groupBy(key).agg(sorted_structs)
    regular_df, hot_df = split_by_hot_keys(df, [key], hot_keys)
    partial_arrays_df = (
        hot_df.repartitionByRange(key, *df.drop(key).columns)
        .withColumn("_range", spark_partition_id())
        .groupBy(key, "_range")
        .agg(sorted_structs)
    )
    hot_nested_df = partial_arrays_df.groupBy(key).agg(
        flatten(sort_array(collect_list(output_col))).alias(output_col)
    )
    return regular_df.groupBy(key).agg(sorted_structs).unionByName(hot_nested_df)


def nest_in_pages(
    df: DataFrame, key: str, output_col: str, page_size: int
) -> DataFrame:
    """Like `nest`, but split each array into rows of up to `page_size` elements, numbered by `page`."""
    fields = df.drop(key).columns
    numbered_df = with_running_columns(df, [key], fields, number="_number")
    return numbered_df.groupBy(key, ceil(col("_number") / page_size).alias("page")).agg(
        sort_array(collect_list(struct(*fields))).alias(output_col)
    )


def lookup_nested(
    left: DataFrame,
    right: DataFrame,
    key: str,
    output_col: str,
    *,
    match_nulls: bool = True,
    page_size: int | None = None,
) -> DataFrame:
    """Add a sorted array of the matching right rows to each left row, empty if there are no matches.

    With `page_size`, a left row is repeated for each `page` of its matches, which keeps row size
    bounded.
    """
    if page_size is None:
        joined_df = salted_join(
            left, nest(right, key, output_col), [key], "left", match_nulls=match_nulls
        )
    else:
        # Including the page in the join key keeps a hot key's pages spread across the partitions that built them.
        page_counts = right.groupBy(key).agg(
            ceil(count("*") / page_size).alias("_pages")
        )
        left_with_counts = salted_join(
            left, page_counts, [key], "left", match_nulls=match_nulls
        )
        left_pages = left_with_counts.withColumn(
            "page", explode(sequence(lit(1), coalesce("_pages", lit(1))))
        )
        right_pages = nest_in_pages(right, key, output_col, page_size)
        joined_df = join_on(
            left_pages.drop("_pages"),
            right_pages,
            [key, "page"],
            "left",
            match_nulls=match_nulls,
        )
        joined_df = joined_df.select(*left.columns, "page", output_col)
    return joined_df.withColumn(output_col, coalesce(output_col, array()))


def lookup_flat(
    left: DataFrame,
    right: DataFrame,
    key: str,
    output_col: str,
    *,
    match_nulls: bool = True,
) -> DataFrame:
    """Inner join on `key`, returning each matching right row as a struct in `output_col`.

    Equivalent to `lookup_nested` followed by `unwind`, without building the intermediate arrays.
    """
    right_structs = right.select(
        key, struct(*right.drop(key).columns).alias(output_col)
    )
    return salted_join(
        left,
        right_structs,
        [key],
        match_nulls=match_nulls,
        hot_right=detect_hot_keys(right, [key]),
    )
