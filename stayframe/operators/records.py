"""Operators on raw records: rows that store their own `headers` and string `cells` as two arrays.

Every source produces this schema, so files with different layouts share one query plan. Field names
are matched exactly, and a field's value is the first non-empty cell with that header.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    col,
    expr,
    from_json,
    get,
    lit,
    map_from_entries,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from stayframe.functions.arrays import let
from stayframe.functions.cells import PARSERS, empty_to_null


def _has_duplicate_headers() -> Column:
    return size(array_distinct("headers")) < size("headers")


def _with_unique_headers(
    records: DataFrame, has_duplicates: Column | None = None
) -> DataFrame:
    """Add `_names`: the headers, with each duplicate name kept only at its first non-empty cell."""
    populated_headers = zip_with(
        "headers", "cells", lambda name, cell: when(cell != "", name)
    )

    def keep_first_occurrences(names: Column) -> Column:
        return transform(
            names,
            lambda name, index: when(array_position(names, name) == index + 1, name),
        )

    has_duplicates = (
        _has_duplicate_headers() if has_duplicates is None else has_duplicates
    )
    return records.withColumn(
        "_names",
        when(has_duplicates, let(populated_headers, keep_first_occurrences)).otherwise(
            col("headers")
        ),
    )


def _field_value(name: str) -> Column:
    return empty_to_null(get("cells", array_position("_names", name).cast("int") - 1))


def _entries(exclude: Iterable[str] = ()) -> Column:
    pairs = arrays_zip(col("_names").alias("field"), col("cells").alias("cell"))
    return F.filter(
        pairs,
        lambda pair: ~pair.field.isin(*exclude)
        & pair.field.isNotNull()
        & (pair.cell != ""),
    )


def with_fields(records: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a string column for each named field, null where the field is missing or empty."""
    return (
        _with_unique_headers(records)
        .withColumns({name: _field_value(name) for name in names})
        .drop("_names")
    )


def with_entries(records: DataFrame) -> DataFrame:
    """Add `entries`: the non-empty (field, cell) pairs, in header order."""
    return (
        _with_unique_headers(records).withColumn("entries", _entries()).drop("_names")
    )


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode to one row per header, with its 1-based `position`, `field` and `cell` (null if the record is short)."""
    exploded = records.select("*", posexplode("headers").alias("position", "field"))
    return exploded.withColumns(
        {"cell": get("cells", "position"), "position": col("position") + 1}
    )


def to_typed_records(
    records: DataFrame,
    fields: Mapping[str, str],
    unpack: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace `headers` and `cells` with typed columns for the declared `fields` and an `extra` map of all others.

    If an input row holds multiple records that share its `headers`, `unpack` explodes it into one row with
    `cells` per record. Header positions are then resolved once for all of those records.
    """
    declared_names = from_json(lit(json.dumps(list(fields))), "array<string>")

    def find_field_indices(header_column: str) -> Column:
        return transform(
            declared_names,
            lambda name: array_position(header_column, name).cast("int") - 1,
        )

    has_extra_fields = size(array_except("headers", declared_names)) > 0
    layout_columns = {
        "_places": find_field_indices("headers"),
        "_repeats": _has_duplicate_headers(),
        "_has_others": has_extra_fields,
    }
    with_layout = records.withColumns(layout_columns)
    rows = _with_unique_headers(
        unpack(with_layout) if unpack else with_layout, col("_repeats")
    )
    rows = rows.withColumn(
        "_places",
        when(col("_repeats"), find_field_indices("_names")).otherwise(col("_places")),
    )
    untyped = rows.select(
        *rows.drop("headers", "cells", "_names", *layout_columns).columns,
        *(
            expr(f"nullif(get(cells, _places[{index}]), '')").alias(name)
            for index, name in enumerate(fields)
        ),
        map_from_entries(
            when(col("_has_others"), _entries(fields)).otherwise(array())
        ).alias("extra"),
    )
    return parse_fields(untyped, fields)


def parse_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse the string columns in `fields` into their declared types."""
    return df.withColumns(
        {
            name: PARSERS[field_type](col(name))
            for name, field_type in fields.items()
            if field_type != "string"
        }
    )
