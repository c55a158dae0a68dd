"""Array expressions that avoid the quadratic cost of a naive implementation with Spark built-ins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, sort_array, struct, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), func)[0]


def last_per_key(entries: Column) -> Column:
    """Deduplicate an array of structs by `key`, keeping the last occurrence. The result is sorted by key."""

    def keep_last_positions(sorted_positions: Column) -> Column:
        return F.filter(
            sorted_positions,
            lambda pos, i: ~pos.key.eqNullSafe(get(sorted_positions, i + 1).key),
        )

    def deduplicate(items: Column) -> Column:
        positions = sort_array(
            transform(
                items, lambda item, i: struct(item.key.alias("key"), i.alias("at"))
            )
        )
        return transform(let(positions, keep_last_positions), lambda pos: items[pos.at])

    return let(entries, deduplicate)
