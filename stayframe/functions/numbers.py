"""Numeric predicates and ratios. Spark orders NaN above every number, but these predicates are all false for NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_sort,
    col,
    get,
    isnan,
    lit,
    nanvl,
    shiftright,
    size,
    try_divide,
)


def is_above(column: str, threshold: float) -> Column:
    """Check `column > threshold`, excluding NaN. The comparison is still pushed down to the Parquet scan."""
    return (col(column) > threshold) & ~isnan(column)


def is_at_least(column: str, threshold: float) -> Column:
    """Check `column >= threshold`, excluding NaN. A threshold of 0 selects non-null, non-negative numbers."""
    return (col(column) >= threshold) & ~isnan(column)


def is_finite(column: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite."""
    value = col(column) if isinstance(column, str) else column
    return (value > -math.inf) & (value < math.inf)


def nan_to_null(column: str) -> Column:
    """Convert NaN to null."""
    return nanvl(column, lit(None))


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, or null if `total` is 0."""
    return try_divide(part * 100.0, total)


def array_median(values: Column) -> Column:
    """Return the median of a small array, averaging the two middle values for even lengths, or null if empty."""
    sorted_values = array_sort(values)
    count = size(values)
    return (
        get(sorted_values, shiftright(count - 1, 1))
        + get(sorted_values, shiftright(count, 1))
    ) / 2


def elapsed_micros(start: str, end: str) -> Column:
    """Return the whole microseconds between two timestamps, independent of the session time zone."""
    seconds = (col(end) - col(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")
